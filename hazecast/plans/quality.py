"""Data quality queries that clean and profile the raw readings."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators import profile
from hazecast.operators.cleaning import (
    count_arrivals,
    get_flagged_observations,
    count_removals_by_rule,
)
from hazecast.operators.series import get_earliest_rows, find_gaps
from hazecast.plans.dataset import Dataset
from hazecast.schema import FEATURE_SCHEMA, OBSERVATION_KEY, MEASUREMENTS, POLLUTANTS


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each location and timestamp, with the number of readings received for that key."""
    return count_arrivals(Dataset(spark, data_dir).table("readings"))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per key if it has an AQI from 1 to 5 and no negative pollutant values."""
    return Dataset(spark, data_dir).clean_observations()


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning rule per location, to identify faulty collectors."""
    return count_removals_by_rule(Dataset(spark, data_dir).table("readings"))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each clean series. Gaps lengthen the time span of row-based lags and identify ranges to backfill."""
    return find_gaps(
        get_flagged_observations(Dataset(spark, data_dir).table("readings"))
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's first five observations."""
    return get_earliest_rows(Dataset(spark, data_dir).observations())


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics, including quartiles, for each numeric column in the feature table."""
    numeric_cols = [
        name for name in FEATURE_SCHEMA.names if name not in OBSERVATION_KEY
    ]
    return profile.describe(Dataset(spark, data_dir).features(), numeric_cols).drop(
        "n_rows"
    )


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the non-null and null counts for each column in the feature table."""
    return profile.count_filled(Dataset(spark, data_dir).features())


def profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute measurement statistics with approximate quartiles, for tables too large to sort."""
    return profile.describe_approximately(
        Dataset(spark, data_dir).observations(), MEASUREMENTS
    )


def location_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each pollutant and location from clean observations."""
    return profile.quartiles_by_location(
        Dataset(spark, data_dir).clean_observations(), POLLUTANTS
    )


def daily_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows and approximate distinct locations and keys per day, to monitor coverage and redelivery."""
    return profile.daily_coverage(Dataset(spark, data_dir).table("readings"))


def dataset_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, location count and time range at each stage from raw readings to the training set."""
    dataset = Dataset(spark, data_dir)
    return profile.extent_by_stage(
        raw=dataset.table("readings"),
        stored=dataset.observations(),
        cleaned=dataset.clean_observations(),
        training=dataset.examples().rows,
    )
