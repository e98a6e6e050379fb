"""Earliest rows, latest rows and gap detection for each location's time series. Input must have one row per key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.utc import hours_between
from hazecast.operators.ordered import with_preceding_max
from hazecast.schema import LOCATION_KEY


def get_earliest_rows(series_df: DataFrame, n: int = 5) -> DataFrame:
    """Return each location's `n` earliest rows, with a zero-based `position` as the first column."""
    row_number = F.row_number().over(
        Window.partitionBy(*LOCATION_KEY).orderBy("timestamp")
    )
    earliest_df = series_df.withColumn("_place", row_number).where(F.col("_place") <= n)
    return earliest_df.select(
        (F.col("_place") - 1).alias("position"), *series_df.columns
    )


def get_latest_rows(series_df: DataFrame, n: int = 1) -> DataFrame:
    """Return each location's `n` latest rows. Spark applies the limit per partition before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*LOCATION_KEY).orderBy(F.desc("timestamp"))
    )
    return (
        series_df.withColumn("_place", row_number)
        .where(F.col("_place") <= n)
        .drop("_place")
    )


def find_gaps(flagged_df: DataFrame) -> DataFrame:
    """Find gaps of more than an hour between consecutive `is_clean` rows, and count the invalid rows in each gap."""
    clean_timestamp = F.when(F.col("is_clean"), F.col("timestamp"))
    # Each `gap_start` group contains the invalid rows following a clean row, plus the next clean row.
    return (
        with_preceding_max(
            flagged_df, LOCATION_KEY, "timestamp", "gap_start", clean_timestamp
        )
        .groupBy(*LOCATION_KEY, "gap_start")
        .agg(
            F.max(clean_timestamp).alias("gap_end"),
            hours_between("gap_start", F.max(clean_timestamp)).alias("gap_hours"),
            F.count_if(~F.col("is_clean")).alias("n_invalid"),
        )
        .where(F.col("gap_hours") > 1)
    )
