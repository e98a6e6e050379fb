"""Watermark-based incremental ingestion and handling of late-arriving data."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from hazecast.functions.utc import (
    add_hours,
    as_utc,
    calendar_columns,
    timestamp_literal,
)
from hazecast.operators.cleaning import keep_last
from hazecast.operators.features import (
    HISTORY_ROWS,
    compute_incremental_features,
    history_columns,
    recent_history,
    with_features,
)
from hazecast.operators.ordered import Layout, apply_per_group, with_window_columns
from hazecast.schema import (
    FEATURE_SCHEMA,
    OBSERVATION_KEY,
    LOCATION_KEY,
    MEASUREMENTS,
    OBSERVATION_SCHEMA,
)
from hazecast.storage import materialize

# Lookback for locations with no stored rows, and the overlap with stored data that each fetch re-reads.
INITIAL_LOOKBACK = timedelta(days=7)
OVERLAP_HOURS = 24

# Broadcast per-location timestamps for up to this many locations (about 100 MB).
MAX_BROADCAST_LOCATIONS = 1_000_000


def deduplicate_items(items_df: DataFrame) -> DataFrame:
    """Keep the observation from the latest response for each key. Keys must be unique within a response."""
    return keep_last(items_df, "payload_id").select(
        *OBSERVATION_SCHEMA.names, *items_df.drop(*OBSERVATION_SCHEMA.names).columns
    )


def between(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return rows with a timestamp between `start` and `end`, inclusive."""
    return df.where(
        F.col("timestamp").between(timestamp_literal(start), timestamp_literal(end))
    )


def filter_trailing_days(df: DataFrame, as_of: datetime, days: int) -> DataFrame:
    return between(df, as_utc(as_of) - timedelta(days=days), as_of)


def get_stored_watermarks(stored_df: DataFrame) -> DataFrame:
    """Return the latest stored timestamp for each location as its watermark (`mark`)."""
    return stored_df.groupBy(*LOCATION_KEY).agg(F.max("timestamp").alias("mark"))


def get_location_watermarks(
    locations_df: DataFrame, stored_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Add each served location's watermark, defaulting to a week before `as_of` if it has no stored rows."""
    return locations_df.join(
        get_stored_watermarks(stored_df), LOCATION_KEY, "left"
    ).withColumns(
        {
            "mark": F.coalesce(
                "mark", timestamp_literal(as_utc(as_of) - INITIAL_LOOKBACK)
            ),
            "is_default": F.col("mark").isNull(),
        }
    )


def with_fetch_range(watermarks_df: DataFrame, as_of: datetime) -> DataFrame:
    """Add the inclusive start and end of each location's next source request, in epoch seconds."""
    return watermarks_df.withColumns(
        {
            "start_ts": F.unix_seconds(overlap_start()) + 1,
            "end_ts": F.unix_seconds(timestamp_literal(as_of)),
        }
    )


def overlap_start() -> Column:
    """Return the exclusive lower bound of the fetch range for a row's watermark."""
    return add_hours("mark", -OVERLAP_HOURS)


def get_fetched_observations(
    watermarked_items_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return deduplicated observations within their watermark's fetch range, filtering before the shuffle."""
    timestamp = F.col("timestamp")
    return deduplicate_items(
        watermarked_items_df.where(
            (timestamp > overlap_start()) & (timestamp <= timestamp_literal(as_of))
        )
    )


def filter_after_watermark(df: DataFrame) -> DataFrame:
    """Keep rows that are strictly after their watermark or have a null watermark."""
    return df.where(F.col("mark").isNull() | (F.col("timestamp") > F.col("mark"))).drop(
        "mark"
    )


def build_new_features_from_overlap(fetched_df: DataFrame) -> DataFrame:
    """Build features after the watermark using only the fetched overlap as history. Gaps in it cause null lags."""
    return filter_after_watermark(with_features(fetched_df)).select(
        *FEATURE_SCHEMA.names
    )


def build_new_features_from_history(
    fetched_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Build features after the watermark using recent stored history, so the results match a full rebuild."""
    return compute_incremental_features(history_df, filter_after_watermark(fetched_df))


def summarize_fetch_status(
    fetched_df: DataFrame, watermarks_df: DataFrame
) -> DataFrame:
    """Return the row counts, fetch status and next watermark for each location in `watermarks_df`."""
    counts_df = fetched_df.groupBy(*LOCATION_KEY).agg(
        F.count("*").alias("n_fetched"),
        F.count_if(F.col("timestamp") > F.col("mark")).alias("n_new"),
        F.max("timestamp").alias("newest"),
    )
    status = (
        F.when(F.col("n_fetched") == 0, "no_data")
        .when(F.col("n_new") == 0, "nothing_new")
        .otherwise("new_rows")
    )
    return (
        watermarks_df.join(counts_df, LOCATION_KEY, "left")
        .fillna(0, ["n_fetched", "n_new"])
        .withColumns({"status": status, "next_mark": F.greatest("mark", "newest")})
        .select(*LOCATION_KEY, "mark", "n_fetched", "n_new", "status", "next_mark")
    )


def detect_corrections(
    source_df: DataFrame, stored_df: DataFrame, watermarks_df: DataFrame
) -> DataFrame:
    """Find source observations at or before their watermark that are `missing` from `stored_df` or `corrected`.

    `changed` lists the measurements that differ, and `stored_aqi` is the AQI value that would be overwritten.
    """
    joined_df = source_df.join(
        stored_df.select(*OBSERVATION_KEY, F.struct(*MEASUREMENTS).alias("stored")),
        OBSERVATION_KEY,
        "left",
    )
    changed_columns_sql = ", ".join(
        f"IF(stored IS NULL OR {name} <=> stored.{name}, NULL, '{name}')"
        for name in MEASUREMENTS
    )
    corrections_df = joined_df.select(
        *OBSERVATION_SCHEMA.names,
        F.when(F.col("stored").isNull(), "missing")
        .otherwise("corrected")
        .alias("kind"),
        F.expr(f"array_compact(array({changed_columns_sql}))").alias("changed"),
        F.col("stored.aqi").alias("stored_aqi"),
    ).where((F.col("kind") == "missing") | (F.size("changed") > 0))
    return (
        corrections_df.join(watermarks_df, LOCATION_KEY)
        .where(F.col("timestamp") <= F.col("mark"))
        .select(*corrections_df.columns)
    )


def recompute_affected_features(
    stored_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Recompute features for each corrected key and the 24 rows that follow it."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        lookback_window = window.rowsBetween(-HISTORY_ROWS, 0)
        return history_columns(window) | {
            "is_reached": F.max("is_repair").over(lookback_window)
        }

    def apply_corrections(series_df: DataFrame, layout: Layout | None) -> DataFrame:
        corrected_df = keep_last(series_df, "is_repair")
        return with_window_columns(
            corrected_df,
            LOCATION_KEY,
            "timestamp",
            build_columns,
            back=HISTORY_ROWS,
            layout=layout,
        )

    first_corrections_df = materialize(
        corrections_df.groupBy(*LOCATION_KEY).agg(
            F.min("timestamp").alias("first_repair")
        ),
        "firsts",
    )
    if first_corrections_df.count() <= MAX_BROADCAST_LOCATIONS:
        first_corrections_df = F.broadcast(first_corrections_df)
    affected_df = stored_df.join(first_corrections_df, LOCATION_KEY)
    is_before_correction = F.col("timestamp") < F.col("first_repair")
    history_df = materialize(
        recent_history(affected_df.where(is_before_correction)), "history"
    )
    existing_df = (
        affected_df.where(~is_before_correction)
        .select(*OBSERVATION_SCHEMA.names)
        .unionByName(history_df, allowMissingColumns=True)
    )
    updates_df = corrections_df.select(
        *OBSERVATION_SCHEMA.names, F.lit(True).alias("is_repair")
    )
    recomputed_df = apply_per_group(
        updates_df.unionByName(existing_df.withColumn("is_repair", F.lit(False))),
        LOCATION_KEY,
        apply_corrections,
    )
    return (
        recomputed_df.where("is_reached")
        .withColumns(calendar_columns())
        .select(*FEATURE_SCHEMA.names)
    )
