"""Queries that derive features, labels and cross-validation folds from the raw readings."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from hazecast.frames import create_local_df
from hazecast.operators.examples import DEFAULT_HORIZON, get_future_values
from hazecast.operators.features import (
    build_calendar_features,
    build_lag_features,
    build_rolling_means,
)
from hazecast.operators.folds import FOLD_SCHEMA, build_time_series_folds
from hazecast.operators.scaling import standardise
from hazecast.plans.dataset import Dataset
from hazecast.schema import MODEL_INPUTS
from hazecast.storage import materialize


def hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed, versioned feature table from all observations, and return it as stored."""
    return (
        Dataset(spark, data_dir)
        .workspace(features=True)
        .existing_feature_table()
        .read()
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return epoch seconds, date and calendar features for each observation key, in UTC."""
    return build_calendar_features(Dataset(spark, data_dir).table("readings"))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's differences and lags, plus the time spanned by the 24-row lag, including gaps."""
    return build_lag_features(Dataset(spark, data_dir).observations())


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24-row rolling means and non-null counts of AQI and PM2.5 for each observation."""
    return build_rolling_means(Dataset(spark, data_dir).observations())


def future_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean observation's labels for the one-hour, one-day and three-day horizons."""
    return get_future_values(Dataset(spark, data_dir).clean_observations())


def supervised_dataset(
    spark: SparkSession,
    data_dir: str,
    horizon: int = DEFAULT_HORIZON,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Build the training set from clean feature rows with no missing inputs and a label `horizon` rows ahead."""
    return Dataset(spark, data_dir).examples(horizon, inputs).rows


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges and sizes of the training set's three walk-forward folds."""
    timestamps_df = materialize(
        Dataset(spark, data_dir).examples().rows.select("timestamp"), "example-times"
    )
    return create_local_df(
        spark, map(asdict, build_time_series_folds(timestamps_df)), FOLD_SCHEMA
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the training set's features using statistics from the last fold's training split."""
    training_set = Dataset(spark, data_dir).examples().materialized()
    return standardise(training_set, build_time_series_folds(training_set.rows)[-1])
