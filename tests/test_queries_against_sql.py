"""Tests that each query with a SQL equivalent matches its reference SQL on typical and edge-case data."""

import importlib

import pytest

from hazecast.plans.catalog import named_queries
from tests.building import make_registry_entry, write_tables
from tests.comparing import assert_same_rows, run_query, run_sql

QUERIES = named_queries()
EXPECTED_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# These queries sort entire groups, so they switch to a different plan when a group is very large.
ORDERED_QUERIES = [
    "future_targets",
    "lag_features",
    "location_ranking",
    "payload_flatten_strict",
    "profile_describe",
    "series_gaps",
    "source_check",
    "stream_late_data",
    "supervised_dataset",
    "time_series_folds",
    "trailing_rows",
]
FIXED_ROW_COUNT_QUERIES = [
    "dataset_extent",
    "feature_table_versions",
    "profile_describe",
    "profile_nulls",
]


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_data, name):
    expected = run_sql(awkward_data, EXPECTED_SQL[name])
    assert len(expected) > 0
    assert_same_rows(run_query(QUERIES[name], spark, awkward_data), expected)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_sql_on_typical_data(spark, small_data, name):
    assert_same_rows(
        run_query(QUERIES[name], spark, small_data),
        run_sql(small_data, EXPECTED_SQL[name]),
    )


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_matches_sql_when_series_are_split_into_blocks(
    spark, awkward_data, tiny_blocks, name
):
    assert_same_rows(
        run_query(QUERIES[name], spark, awkward_data),
        run_sql(awkward_data, EXPECTED_SQL[name]),
    )


@pytest.mark.parametrize(
    "name",
    [
        *FIXED_ROW_COUNT_QUERIES,
        "incremental_refresh",
        "stream_features",
        "stream_daily_trend",
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path, model_registry=[make_registry_entry("aqi_champion_24h", 1, ["co"])]
    )
    assert_same_rows(
        run_query(QUERIES[name], spark, data_dir), run_sql(data_dir, EXPECTED_SQL[name])
    )
