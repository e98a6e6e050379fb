"""Model diagnostic queries: feature importance, backtesting and training-serving skew."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.frames import create_empty_df
from hazecast.models.diagnostics import (
    backtest_nightly,
    importance_by_masking,
    measure_serving_skew,
)
from hazecast.operators.cleaning import get_latest_observations
from hazecast.operators.examples import DEFAULT_HORIZON, TrainingSet, select_horizon
from hazecast.operators.features import with_features
from hazecast.operators.ordered import Layout, apply_per_group
from hazecast.plans.dataset import Dataset
from hazecast.schema import LOCATION_KEY
from hazecast.streaming.marks import WATERMARK_SCHEMA, on_time


def input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's effect on the champion model's predictions and accuracy, to guide feature selection."""
    dataset = Dataset(spark, data_dir)
    champion = dataset.champion()
    return importance_by_masking(
        dataset.examples(champion.horizon).materialized().rows, champion
    )


def nightly_retrain_backtest(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Compute the daily accuracy of a ridge model retrained each midnight on the labels available at that time."""
    examples_df = select_horizon(
        Dataset(spark, data_dir).labelled([horizon], timed=True), horizon
    )
    return backtest_nightly(TrainingSet(examples_df, horizon=horizon).materialized())


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare features and forecasts served on arrival with those later recomputed for training, per location."""
    dataset = Dataset(spark, data_dir)
    champion = dataset.champion()

    def compute_skew(readings_df: DataFrame, layout: Layout | None) -> DataFrame:
        served_df = with_features(
            on_time(readings_df, create_empty_df(spark, WATERMARK_SCHEMA), layout),
            layout,
        )
        return measure_serving_skew(
            served_df,
            with_features(get_latest_observations(readings_df), layout),
            champion,
        )

    return apply_per_group(dataset.table("readings"), LOCATION_KEY, compute_skew)
