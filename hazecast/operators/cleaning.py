"""Deduplicate and validate raw readings to produce one observation per location and timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.categories import BEST, WORST
from hazecast.schema import (
    OBSERVATION_KEY,
    LOCATION_KEY,
    OBSERVATION_SCHEMA,
    POLLUTANTS,
)


def has_valid_index() -> Column:
    return F.expr(f"(aqi BETWEEN {BEST} AND {WORST}) IS TRUE")


def has_negative_pollutant(pollutants: Sequence[str] = POLLUTANTS) -> Column:
    """Check whether any pollutant is negative. Null and NaN do not count as negative."""
    return F.expr(
        " OR ".join(f"({name} < 0) IS TRUE" for name in pollutants) or "FALSE"
    )


def is_clean() -> Column:
    return has_valid_index() & ~has_negative_pollutant()


def drop_invalid(df: DataFrame) -> DataFrame:
    """Drop rows with a missing or out-of-range AQI, or a negative pollutant value.

    A rule is skipped if its column is not in `df`.
    """
    valid_df = df.where(has_valid_index()) if "aqi" in df.columns else df
    return valid_df.where(
        ~has_negative_pollutant([name for name in df.columns if name in POLLUTANTS])
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns, so missing values have a single representation."""
    return df.selectExpr(
        *(
            f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )


def keep_last(
    df: DataFrame, order_col: str, key_cols: Sequence[str] = OBSERVATION_KEY
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_col`. Tied rows must be exact duplicates.

    Uses an aggregation rather than a window, so partial aggregation reduces heavily duplicated keys to one
    row per partition before the shuffle.
    """
    return _one_per_key(df, "max_by", order_col, key_cols)


def keep_first(
    df: DataFrame, order_col: str, key_cols: Sequence[str] = OBSERVATION_KEY
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest `order_col`."""
    return _one_per_key(df, "min_by", order_col, key_cols)


def get_latest_observations(readings: DataFrame) -> DataFrame:
    """Return the most recently ingested reading for each key, whether or not it is valid."""
    return nan_to_null(
        keep_last(readings, "ingest_seq").select(*OBSERVATION_SCHEMA.names)
    )


def get_flagged_observations(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each key with an `is_clean` flag.

    Validation runs before deduplication, so queries that don't need the pollutant columns avoid shuffling them.
    """
    flagged = keep_last(readings.withColumn("is_clean", is_clean()), "ingest_seq")
    return nan_to_null(flagged.select(*OBSERVATION_SCHEMA.names, "is_clean"))


def clean_observations(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each key, dropping the key entirely if that reading fails validation."""
    return get_flagged_observations(readings).where("is_clean").drop("is_clean")


def count_arrivals(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each key with its `ingest_seq` and the key's number of distinct readings."""
    latest = _one_per_key(
        readings.distinct(),
        "max_by",
        "ingest_seq",
        OBSERVATION_KEY,
        n_arrivals=F.count("*"),
    )
    return nan_to_null(
        latest.select(*OBSERVATION_SCHEMA.names, "ingest_seq", "n_arrivals")
    )


def count_removals_by_rule(readings: DataFrame) -> DataFrame:
    """Count the rows removed by each cleaning rule and the rows remaining, per location."""
    valid = has_valid_index()
    flagged = readings.select(
        *OBSERVATION_KEY,
        "ingest_seq",
        valid.alias("valid"),
        has_negative_pollutant().alias("negative"),
    )
    latest = _one_per_key(
        flagged, "max_by", "ingest_seq", OBSERVATION_KEY, n_rows=F.count("*")
    )
    return latest.groupBy(*LOCATION_KEY).agg(
        F.sum("n_rows").alias("n_raw"),
        F.sum(F.col("n_rows") - 1).alias("n_superseded"),
        F.count_if(~F.col("valid")).alias("n_bad_aqi"),
        F.count_if(F.col("valid") & F.col("negative")).alias("n_negative"),
        F.count_if(F.col("valid") & ~F.col("negative")).alias("n_clean"),
    )


def _one_per_key(
    df: DataFrame,
    agg_func: str,
    order_col: str,
    key_cols: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    # One aggregate per column keeps the buffer fixed-width for hash aggregation; a struct would force sort aggregation.
    exprs = [
        F.expr(f"{agg_func}(`{name}`, `{order_col}`) AS `{name}`")
        for name in df.columns
        if name not in key_cols
    ]
    extra_exprs = [column.alias(name) for name, column in extra_aggs.items()]
    return df.groupBy(*key_cols).agg(*exprs, *extra_exprs)
