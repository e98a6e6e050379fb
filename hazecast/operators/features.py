"""Calendar, lag and rolling features.

Offsets and window frames are row-based and gaps are not filled, so a "24h" lag can span more than 24 hours.
Features are computed before cleaning, so invalid values affect the features of subsequent rows.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazecast.functions.utc import (
    calendar_columns,
    hours_between,
    utc_date,
    utc_midnight,
)
from hazecast.operators.ordered import Layout, with_window_columns
from hazecast.operators.series import get_latest_rows
from hazecast.schema import FEATURE_SCHEMA, OBSERVATION_KEY, LOCATION_KEY
from hazecast.storage import materialize

HISTORY_ROWS = 24
MIN_ROLLING_VALUES = 12

# Source columns for the lag and rolling features.
HISTORY_COLUMNS = ("aqi", "pm2_5")


def lag_columns(window: WindowSpec) -> dict[str, Column]:
    previous_aqi = F.lag("aqi").over(window).cast("double")
    return {
        "aqi_change": F.col("aqi") - previous_aqi,
        "aqi_lag_1h": previous_aqi,
        "aqi_lag_24h": F.lag("aqi", HISTORY_ROWS).over(window).cast("double"),
        "pm2_5_lag_24h": F.lag("pm2_5", HISTORY_ROWS).over(window),
    }


def rolling_columns(window: WindowSpec) -> dict[str, Column]:
    frame = _rolling_frame(window)
    return {
        f"{name}_roll_24h": F.when(
            F.count(name).over(frame) >= MIN_ROLLING_VALUES, F.avg(name).over(frame)
        )
        for name in HISTORY_COLUMNS
    }


def history_columns(window: WindowSpec) -> dict[str, Column]:
    """Return the six lag and rolling feature expressions over `window`."""
    return lag_columns(window) | rolling_columns(window)


def aqi_change_or_zero(window: WindowSpec) -> Column:
    """Return the change in AQI from the previous row, or 0 if either value is null."""
    return F.coalesce(
        F.col("aqi").cast("double") - F.lag("aqi").over(window), F.lit(0.0)
    )


def with_features(observations: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Add the eleven derived feature columns. `observations` must have one row per key."""
    with_calendar = observations.withColumns(calendar_columns())
    return with_window_columns(
        with_calendar,
        LOCATION_KEY,
        "timestamp",
        history_columns,
        back=HISTORY_ROWS,
        layout=layout,
    )


def compute_incremental_features(
    history: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compute features for new `observations`. `history` supplies the lookback and must precede them in every series."""
    lookback = history.select(
        *OBSERVATION_KEY, *HISTORY_COLUMNS, F.lit(False).alias("is_new")
    )
    series = observations.withColumn("is_new", F.lit(True)).unionByName(
        lookback, allowMissingColumns=True
    )
    return with_features(series).where("is_new").select(*FEATURE_SCHEMA.names)


def recent_history(series: DataFrame) -> DataFrame:
    """Return the last 24 rows of each series, the lookback required by `compute_incremental_features`."""
    return get_latest_rows(
        series.select(*OBSERVATION_KEY, *HISTORY_COLUMNS), HISTORY_ROWS
    )


def get_latest_features(observations: DataFrame) -> DataFrame:
    """Compute the latest feature row for each location, using only that observation and its lookback rows."""
    window = Window.partitionBy(*LOCATION_KEY).orderBy("timestamp")
    recent_rows = get_latest_rows(observations, HISTORY_ROWS + 1)
    return get_latest_rows(
        recent_rows.withColumns(calendar_columns() | history_columns(window))
    )


def get_latest_clean_features(
    observations: DataFrame, clean_df: DataFrame
) -> DataFrame:
    """Compute features for each location's latest row in `clean_df`, using the 25 observations ending at that row."""
    cutoffs = materialize(
        clean_df.groupBy(*LOCATION_KEY).agg(F.max("timestamp").alias("end")),
        "clean-ends",
    )
    return get_latest_features(
        observations.join(cutoffs, LOCATION_KEY)
        .where(F.col("timestamp") <= F.col("end"))
        .drop("end")
    )


def build_features_per_response(items: DataFrame) -> DataFrame:
    """Compute features within each response. Duplicate timestamps count toward windows, but only the last is kept.

    Responses ingested more than once are deduplicated in the shuffle that the window already requires.
    """
    items = items.repartition("payload_id").distinct()
    window = Window.partitionBy("payload_id").orderBy("timestamp", "position")
    is_repeated = F.lead("timestamp").over(window).eqNullSafe(F.col("timestamp"))
    features = items.withColumns(
        calendar_columns() | history_columns(window) | {"is_repeated": is_repeated}
    )
    return features.where(~F.col("is_repeated")).select(
        "payload_id", *FEATURE_SCHEMA.names
    )


def build_calendar_features(df: DataFrame) -> DataFrame:
    """Return each distinct key with its epoch seconds, UTC date, start of day and calendar features."""
    date = utc_date("timestamp")
    date_cols = {
        "epoch_seconds": F.unix_seconds("timestamp"),
        "date": date,
        "day_start": utc_midnight(date),
    }
    return (
        df.select(*OBSERVATION_KEY)
        .distinct()
        .withColumns(date_cols | calendar_columns())
    )


def build_lag_features(observations: DataFrame) -> DataFrame:
    """Compute the lag features and the actual number of hours spanned by the 24-row lag."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        span_hours = hours_between(
            F.lag("timestamp", HISTORY_ROWS).over(window), "timestamp"
        )
        return lag_columns(window) | {
            "aqi_change_filled": aqi_change_or_zero(window),
            "lag_span_hours": span_hours,
        }

    return with_window_columns(
        observations, LOCATION_KEY, "timestamp", build_columns, back=HISTORY_ROWS
    ).select(
        *OBSERVATION_KEY,
        "aqi_lag_1h",
        "aqi_change",
        "aqi_change_filled",
        "aqi_lag_24h",
        "pm2_5_lag_24h",
        "lag_span_hours",
    )


def build_rolling_means(observations: DataFrame) -> DataFrame:
    """Compute the rolling means and the number of non-null values in each window."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        counts = {
            f"n_{name}": F.count(name).over(_rolling_frame(window)).cast("int")
            for name in HISTORY_COLUMNS
        }
        return rolling_columns(window) | counts

    values = observations.select(*OBSERVATION_KEY, *HISTORY_COLUMNS)
    return with_window_columns(
        values, LOCATION_KEY, "timestamp", build_columns, back=HISTORY_ROWS
    ).drop(*HISTORY_COLUMNS)


def _rolling_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(1 - HISTORY_ROWS, Window.currentRow)
