"""Tests for cleaning, features, labels and folds on time series with hand-computed expected results."""

import pytest
from pyspark.sql import functions as F

from hazecast.operators.cleaning import (
    clean_observations,
    get_latest_observations,
    drop_invalid,
)
from hazecast.operators.examples import build_training_set
from hazecast.operators.features import with_features
from hazecast.operators.folds import (
    InsufficientTimestampsError,
    build_time_series_folds,
)
from hazecast.operators.ordered import (
    has_skewed_groups,
    with_preceding_max,
    with_window_columns,
    with_position,
)
from hazecast.schema import MODEL_INPUTS
from tests.building import column, hour, make_reading, table
from tests.comparing import assert_same_rows


def build_features(spark, readings):
    return with_features(get_latest_observations(table(spark, "readings", readings)))


def test_deduplicates_to_latest_reading_before_validation(spark):
    invalidated = [make_reading(1, 0, 3), make_reading(2, 0, 9)]
    corrected = [make_reading(3, 1, 2, no2=-0.1), make_reading(4, 1, 5, no2=None)]
    clean_df = clean_observations(
        table(
            spark,
            "readings",
            [*invalidated, *corrected, make_reading(5, 2, 1, no2=0.0)],
        )
    )
    assert column(clean_df, "aqi", "timestamp") == [5, 1]
    assert_same_rows(drop_invalid(clean_df), clean_df)


def test_cleaning_skips_rules_for_missing_columns(spark):
    readings_df = table(
        spark,
        "readings",
        [
            make_reading(1, 0, 9),
            make_reading(2, 1, co=-1.0),
            make_reading(3, 2, no=-1.0),
        ],
    )
    assert column(
        drop_invalid(readings_df.select("ingest_seq", "co")), "ingest_seq"
    ) == [1, 3]


def test_lags_use_row_offsets_across_time_gaps(spark):
    features_df = build_features(
        spark, [make_reading(h, h, pm2_5=100.0 + h) for h in range(26) if h != 10]
    )
    assert column(features_df, "pm2_5_lag_24h", "timestamp") == [None] * 24 + [100.0]


@pytest.mark.parametrize(
    ("first", "twelfth", "thirteenth"), [(1.0, 6.5, 7.0), (None, None, 7.5)]
)
def test_rolling_mean_requires_twelve_non_null_values(
    spark, first, twelfth, thirteenth
):
    values = [first, *map(float, range(2, 26))]
    features_df = build_features(
        spark, [make_reading(h, h, pm2_5=value) for h, value in enumerate(values)]
    )
    means = column(features_df, "pm2_5_roll_24h", "timestamp")
    assert (means[:11], means[11], means[12], means[24]) == (
        [None] * 11,
        twelfth,
        thirteenth,
        13.5,
    )


def test_extreme_aqi_values_do_not_overflow(spark):
    features_df = build_features(
        spark, [make_reading(h, h, (-1) ** h * (2**63 - 1)) for h in range(14)]
    )
    assert column(features_df, "aqi_change", "timestamp")[1] == -(2.0**64)


@pytest.mark.parametrize(
    ("horizon", "inputs", "n_rows"),
    [(24, MODEL_INPUTS, 52), (72, MODEL_INPUTS, 4), (24, ("co",), 76)],
)
def test_training_set_excludes_warm_up_and_unlabelled_rows(
    spark, horizon, inputs, n_rows
):
    training_set = build_training_set(
        build_features(spark, [make_reading(h, h) for h in range(100)]), horizon, inputs
    )
    assert (training_set.rows.count(), training_set.inputs, training_set.horizon) == (
        n_rows,
        inputs,
        horizon,
    )


def test_folds_split_on_distinct_timestamps(spark):
    readings_df = table(
        spark,
        "readings",
        [make_reading(h, h) for h in range(10)]
        + [make_reading(10, 4, location_id="b")],
    )
    assert [
        (fold.test_start, fold.test_end, fold.n_train, fold.n_test)
        for fold in build_time_series_folds(readings_df)
    ] == [
        (hour(4), hour(5), 4, 3),
        (hour(6), hour(7), 7, 2),
        (hour(8), hour(9), 9, 2),
    ]
    with pytest.raises(
        InsufficientTimestampsError, match="at least 4 distinct timestamps"
    ):
        build_time_series_folds(readings_df.where("ingest_seq IN (3, 4, 5, 10)"))


@pytest.mark.parametrize(("back", "ahead"), [(1, 0), (0, 3), (4, 2), (50, 0), (30, 45)])
def test_splitting_skewed_groups_into_blocks_preserves_window_results(
    spark, tiny_blocks, back, ahead
):
    df = spark.range(600).selectExpr(
        "CASE WHEN id % 97 = 0 THEN 'sparse' ELSE 'long' END AS name", "id * id AS at"
    )

    def build_window_columns(window):
        return {"around": F.sum("at").over(window.rowsBetween(-back, ahead))}

    assert has_skewed_groups(df, ["name"], "at") and not has_skewed_groups(
        df.where("name = 'sparse'"), ["name"], "at"
    )
    result_df = with_window_columns(
        df, ["name"], "at", build_window_columns, back=back, ahead=ahead
    )
    result_df = result_df.join(with_position(df, ["name"], "at"), ["name", "at"])
    result_df = result_df.join(
        with_preceding_max(df, ["name"], "at", "peak", F.col("at") % 1009),
        ["name", "at"],
    )

    expected = df.toPandas().sort_values("at")
    grouped = expected.groupby("name")["at"]
    expected["around"] = grouped.transform(
        lambda series: [
            series.iloc[max(0, i - back) : i + ahead + 1].sum()
            for i in range(len(series))
        ]
    )
    expected["position"] = grouped.cumcount()
    expected["peak"] = grouped.transform(
        lambda series: (series % 1009).cummax().shift()
    )
    assert_same_rows(result_df, expected)
