"""Shuffle counts for full observation rows when neither side of a join is small enough to broadcast."""

import re

import pytest

from hazecast.models import diagnostics as model_diagnostics
from hazecast.operators import incremental
from hazecast.operators.cleaning import get_latest_observations
from hazecast.operators.features import with_features
from hazecast.operators.ordered import apply_per_group
from hazecast.plans import diagnostics
from hazecast.plans.dataset import Dataset
from hazecast.schema import LOCATION_KEY
from hazecast.storage import materialize
from tests.building import column, make_reading, write_tables
from tests.comparing import assert_same_rows


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_shuffle_keys(df) -> list[list[str]]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    ]


def features_of(readings, layout):
    return with_features(get_latest_observations(readings), layout)


def test_features_need_one_shuffle_without_skew(spark, small_data):
    dataset = Dataset(spark, small_data)
    features_df = apply_per_group(dataset.table("readings"), LOCATION_KEY, features_of)
    assert get_shuffle_keys(features_df) == [["location_id"]]
    assert_same_rows(features_df, dataset.features())


def test_location_skewed_by_duplicates_stays_distributed(spark, tmp_path, tiny_blocks):
    readings = [make_reading(1, 1, 2, "busy")] * 100 + [make_reading(2, 1, 3, "quiet")]
    locations_by_strategy = {}

    def spy_on_features(subset_df, layout):
        locations_by_strategy["spread" if layout is None else "gathered"] = set(
            column(subset_df, "location_id")
        )
        return features_of(subset_df, layout)

    readings_df = Dataset(spark, write_tables(tmp_path, readings=readings)).table(
        "readings"
    )
    assert apply_per_group(readings_df, LOCATION_KEY, spy_on_features).count() == 2
    assert locations_by_strategy == {"spread": {"busy"}, "gathered": {"quiet"}}


def test_feature_recompute_shuffles_stored_rows_once(spark, small_data):
    stored_df = materialize(Dataset(spark, small_data).features(), "stored")
    repairs_df = materialize(stored_df.where("hour = 3"), "repairs")
    assert get_shuffle_keys(
        incremental.recompute_affected_features(stored_df, repairs_df)
    ) == [["location_id"]]


def test_serving_skew_join_adds_no_shuffle(spark, small_data, monkeypatch):
    shuffle_keys = []
    monkeypatch.setattr(
        model_diagnostics,
        "materialize",
        lambda df, _: shuffle_keys.extend(get_shuffle_keys(df)),
    )
    diagnostics.serving_skew(spark, small_data)
    # One shuffle for each side of the join, and one for the per-location aggregation.
    assert shuffle_keys == [["location_id"]] * 3
