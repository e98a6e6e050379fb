"""Tests for input importance and the nightly backtest against a row-by-row reference implementation."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from hazecast.plans import diagnostics
from hazecast.plans import sql_parts as sql
from tests import brute_force
from tests.building import (
    make_leaf,
    make_reading,
    records,
    make_registry_entry,
    split,
    write_tables,
)
from tests.comparing import assert_same_rows, run_query, run_sql, to_pandas

INPUTS = ["pm10", "hour", "month", "co", "hour"]
CHAMPIONS = {
    "linear": make_registry_entry(
        "aqi_champion_24h", 1, INPUTS, 1.0, {"pm10": 0.05, "hour": 0.01, "month": 0.1}
    ),
    "trees": make_registry_entry(
        "aqi_champion_24h",
        1,
        INPUTS,
        trees=[
            [
                split("pm10", 40, 1, 2),
                make_leaf(2),
                split("hour", 6, 3, 4),
                make_leaf(3),
                make_leaf(5),
            ]
        ],
        horizon_hours=72,
    ),
}


@pytest.mark.parametrize("kind", CHAMPIONS)
def test_input_importance(spark, tmp_path, awkward_data, kind):
    champion = CHAMPIONS[kind]
    readings = pq.read_table(f"{awkward_data}/readings.parquet").to_pylist()
    examples = run_sql(awkward_data, sql.examples(champion["horizon_hours"]))
    baseline = brute_force.predict_all(champion, examples)
    expected = []
    for name in set(INPUTS):
        masked = brute_force.predict_all(
            champion, examples.assign(**{name: examples[name].mean()})
        )
        rmses = [
            brute_force.metrics(examples.target, predicted)["rmse"]
            for predicted in (baseline, masked)
        ]
        expected.append(
            (
                name,
                len(examples),
                examples[name].mean(),
                *rmses,
                np.abs(masked - baseline).mean(),
            )
        )

    data_dir = write_tables(tmp_path, readings=readings, model_registry=[champion])
    actual = to_pandas(run_query(diagnostics.input_importance, spark, data_dir))
    columns = ["input_name", "n_rows", "mean", "rmse", "masked_rmse", "mean_shift"]
    assert_same_rows(actual, pd.DataFrame(expected, columns=columns))
    assert set(actual.query("mean_shift == 0 and masked_rmse == rmse").input_name) == {
        "month",
        "co",
    }
    assert actual.rmse.nunique() == 1


def test_input_importance_without_rows_or_champion(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "short",
        readings=[make_reading(1, 0)],
        model_registry=[CHAMPIONS["trees"]],
    )
    actual = records(
        run_query(diagnostics.input_importance, spark, data_dir), "input_name"
    )
    assert [tuple(row.values()) for row in actual] == [
        (name, 0, None, None, None, None) for name in sorted(set(INPUTS))
    ]
    assert run_query(diagnostics.nightly_retrain_backtest, spark, data_dir).isEmpty()
    with pytest.raises(LookupError, match="no model named"):
        run_query(diagnostics.input_importance, spark, write_tables(tmp_path / "empty"))


def test_nightly_backtest_has_no_label_leakage(spark, any_data):
    label_times_sql = f"""SELECT location_id, timestamp, lead(timestamp, 24) OVER ({sql.LOCATION_TIME_WINDOW}) AS known_at
        FROM ({sql.CLEAN_OBSERVATIONS})"""
    examples = run_sql(any_data, sql.examples()).merge(
        run_sql(any_data, label_times_sql)
    )
    expected = []
    for date, test in examples.groupby(examples.timestamp.dt.date):
        if len(train := examples[examples.known_at.dt.date < date]):
            predicted = brute_force.predict_all(brute_force.ridge(train), test)
            predicted = np.where(
                np.abs(predicted - test.target) <= 1e-9, test.target, predicted
            )
            persistence = {
                "persistence_rmse": brute_force.metrics(
                    test.target, test.aqi.to_numpy()
                )["rmse"]
            }
            sizes = {"date": date, "n_train": len(train), "n_test": len(test)}
            expected.append(
                sizes | brute_force.metrics(test.target, predicted) | persistence
            )
    assert_same_rows(
        run_query(diagnostics.nightly_retrain_backtest, spark, any_data),
        pd.DataFrame(expected),
    )
