"""Tests for scoring and recursive forecasts against row-by-row evaluation of the stored model parameters."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_schema

from hazecast.frames import create_local_df
from hazecast.models.forecasting import (
    forecast_recursively,
    forecast_with_local_models,
    get_latest_features,
)
from hazecast.models.model import Model, Term
from hazecast.operators.published import aggregate_daily_forecasts
from hazecast.plans import sql_parts as sql
from hazecast.plans.dataset import Dataset
from hazecast.plans.source_sql import BACKFILL_SCAN
from hazecast.schema import MODEL_PARAMETERS_SCHEMA
from hazecast.sources.registry import LOCAL_MODEL_SCHEMA
from tests import brute_force
from tests.awkward_tables import generate_random_tree
from tests.building import column, hour, make_leaf, make_registry_entry, split
from tests.comparing import assert_same_rows, run_sql

INPUTS = ["pm10", "hour", "aqi_lag_1h"]


def entry_to_model(entry: dict) -> Model:
    return Model.from_arrow(
        pa.Table.from_pylist([entry], to_arrow_schema(MODEL_PARAMETERS_SCHEMA))
    )


def load_clean_features(data_dir: str) -> pd.DataFrame:
    return run_sql(
        data_dir,
        f"SELECT * FROM ({sql.FEATURES}) WHERE {sql.IS_CLEAN} ORDER BY timestamp",
    )


def load_forecast_origins(data_dir: str) -> pd.DataFrame:
    return load_clean_features(data_dir).groupby("location_id").tail(1)


@settings(max_examples=60, deadline=None, database=None)
@given(
    seed=st.integers(0, 10**6),
    depth=st.integers(0, 7),
    n_trees=st.integers(0, 6),
    n_rows=st.integers(0, 40),
)
def test_batch_scoring_matches_row_by_row_tree_traversal(seed, depth, n_trees, n_rows):
    rng = random.Random(seed)
    entry = make_registry_entry(
        "m",
        1,
        INPUTS,
        2.0,
        {"hour": 0.1},
        [generate_random_tree(rng, INPUTS, depth) for _ in range(n_trees)],
    )
    values = [
        [rng.uniform(0, 80), rng.randrange(6), rng.randrange(6)] for _ in range(n_rows)
    ]
    features = pd.DataFrame(values, columns=INPUTS)
    expected = brute_force.predict_all(entry, features)
    for model in (
        entry_to_model(entry),
        Model.from_arrow(entry_to_model(entry).to_arrow()),
    ):
        np.testing.assert_allclose(
            model.predict(features.to_numpy(float)), expected, atol=1e-12
        )


@pytest.mark.parametrize(
    "tree",
    [
        pytest.param(
            [
                split("hour", 2, 1, 2),
                make_leaf(1),
                split("pm10", 2, 1, 3),
                make_leaf(2),
            ],
            id="shared leaf",
        ),
        pytest.param(
            [split("hour", 2, 3, 1), make_leaf(1), make_leaf(50), make_leaf(2)],
            id="unreachable leaf",
        ),
        pytest.param(
            [
                split("hour", 2, 4, 3),
                make_leaf(1),
                make_leaf(2),
                make_leaf(3),
                split("pm10", 2, 2, 1),
            ],
            id="children first",
        ),
    ],
)
def test_scores_trees_with_nonstandard_node_layouts(tree):
    entry = make_registry_entry("m", 1, INPUTS, trees=[tree, tree])
    features = pd.DataFrame(
        [[a, b, 0] for a in (1, 2, 3) for b in (1, 2, 3)], columns=INPUTS
    )
    np.testing.assert_allclose(
        entry_to_model(entry).predict(features.to_numpy(float)),
        brute_force.predict_all(entry, features),
    )


def test_recursive_forecast_updates_lag_and_rolling_mean(spark):
    inputs = ("aqi_lag_1h", "aqi_roll_24h")
    model = Model(
        "ridge", inputs, 1, 1.0, tuple(Term(name, 0.0, 1.0, 0.25) for name in inputs)
    )
    origin_df = spark.createDataFrame(
        [("a", hour(10), 4.0, 4.0)], ["location_id", "timestamp", *inputs]
    )
    hourly_df = forecast_recursively(origin_df, model)
    assert column(hourly_df, "predicted_aqi", "step") == [
        2 + 0.5**step for step in range(72)
    ]
    assert column(aggregate_daily_forecasts(hourly_df), "n_hours", "date") == [
        13,
        24,
        24,
        11,
    ]


def test_forecasts_each_location_with_its_local_model(spark, awkward_data):
    entries = brute_force.registry(awkward_data, "aqi_champion_24h") * 2
    origins = load_forecast_origins(awkward_data)
    local_models = [
        entry | {"location_id": location}
        for entry, location in zip(entries, origins.location_id, strict=True)
    ]
    expected = pd.concat(
        brute_force.forecast(entry, origins.iloc[[i]])
        for i, entry in enumerate(local_models)
    )
    features_df = get_latest_features(Dataset(spark, awkward_data).features())
    assert_same_rows(
        forecast_with_local_models(
            features_df, create_local_df(spark, local_models, LOCAL_MODEL_SCHEMA)
        ).drop("model_key"),
        expected,
    )
