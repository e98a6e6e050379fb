"""Dashboard queries."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.categories import display_columns
from hazecast.jobs.dashboard import publish_dashboard
from hazecast.operators import reports
from hazecast.operators.ordered import with_position
from hazecast.operators.series import get_latest_rows
from hazecast.plans.dataset import Dataset
from hazecast.schema import LOCATION_KEY


def latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observed AQI per location, with its category, label and emoji."""
    latest_df = reports.latest_arrival(Dataset(spark, data_dir).table("readings"))
    return latest_df.drop("ingest_seq").withColumns(display_columns("aqi"))


def trailing_rows(
    spark: SparkSession, data_dir: str, n_rows: int = reports.RECENT_ROWS
) -> DataFrame:
    """Return the latest `n_rows` observations per location (default 720), with their position in the full series."""
    return get_latest_rows(
        with_position(
            Dataset(spark, data_dir).observations(), LOCATION_KEY, "timestamp"
        ),
        n_rows,
    )


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean AQI and its category over each location's latest 720 observations."""
    return reports.recent_trend(Dataset(spark, data_dir).observations())


def category_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of clean observations across the five AQI categories, per location and month."""
    return reports.monthly_category_shares(
        Dataset(spark, data_dir).clean_observations()
    )


def calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's hourly weekday and weekend profiles, which the calendar features should capture."""
    return reports.typical_day(Dataset(spark, data_dir).clean_observations())


def location_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations from worst to best mean AQI over their latest 720 clean observations."""
    return reports.rank_locations(Dataset(spark, data_dir).clean_observations())


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard job and return each location's observation, forecast, model metrics and chart row counts."""
    dataset = Dataset(spark, data_dir)
    return publish_dashboard(
        dataset.workspace(features=True, registry=True), dataset.table("artifact_files")
    ).snapshot
