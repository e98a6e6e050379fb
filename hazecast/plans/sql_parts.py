"""Shared DuckDB SQL fragments for the `*_sql` modules.

Each input table must be registered as a view with the same name. The SQL favors readability over performance,
and shares no logic with the Spark code that it is compared with.
"""

from hazecast.schema import MEASUREMENTS, MODEL_INPUTS, POLLUTANTS

AS_OF = "TIMESTAMPTZ '2024-05-01 00:00:00+00'"
OBSERVATION_COLUMNS = ", ".join(
    f'"{name}"' for name in ("timestamp", "location_id", *MEASUREMENTS)
)
UTC = "timezone('UTC', timestamp)"
UTC_DATE = f"CAST({UTC} AS DATE)"
LOCATION_TIME_WINDOW = "PARTITION BY location_id ORDER BY timestamp"
RECENCY_RANK = f"row_number() OVER ({LOCATION_TIME_WINDOW} DESC)"
POLLUTANTS_NON_NEGATIVE = " AND ".join(
    f'coalesce("{name}" >= 0, true)' for name in POLLUTANTS
)
IS_CLEAN = f"(coalesce(aqi BETWEEN 1 AND 5, false) AND {POLLUTANTS_NON_NEGATIVE})"
CALENDAR = f"""
    hour({UTC})::INT AS hour, day({UTC})::INT AS day, month({UTC})::INT AS month,
    (isodow({UTC}) - 1)::INT AS day_of_week, (isodow({UTC}) >= 6)::INT AS is_weekend"""
FIT_METRICS = """
    sqrt(avg((actual - predicted) ^ 2)) AS rmse,
    avg(abs(actual - predicted)) AS mae,
    CASE WHEN count(actual) < 2 THEN NULL
         WHEN count(DISTINCT actual) = 1 THEN bool_and(actual = predicted)::DOUBLE
         ELSE 1 - sum((actual - predicted) ^ 2) / (count(actual) * var_pop(actual)) END AS r2"""


def each(template: str, names: tuple[str, ...], separator: str = ", ") -> str:
    """Substitute each name for every `@` in the template, and join the results with `separator`."""
    return separator.join(template.replace("@", name) for name in names)


# Parquet statistics exclude NaN, so DuckDB can wrongly infer that `isnan` is always false.
DISTINCT_READINGS = f"""SELECT DISTINCT * REPLACE ({each('if(isfinite("@"), "@", NULL) AS "@"', POLLUTANTS)}) FROM readings"""
LATEST_READINGS = f"""
    SELECT {OBSERVATION_COLUMNS}, ingest_seq, count(*) OVER (PARTITION BY location_id, timestamp) AS n_arrivals
    FROM ({DISTINCT_READINGS}) QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY location_id, timestamp)"""
OBSERVATIONS = f"SELECT {OBSERVATION_COLUMNS} FROM ({LATEST_READINGS})"
CLEAN_OBSERVATIONS = f"SELECT * FROM ({OBSERVATIONS}) WHERE {IS_CLEAN}"


def later(timestamp: str, hours: int | str) -> str:
    return f"({timestamp} + to_hours({hours}))"


def number(text_expr: str) -> str:
    """Build SQL that parses a string as a finite decimal number, or yields null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({text_expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST({text_expr} AS DOUBLE)) THEN TRY_CAST({text_expr} AS DOUBLE) END"""


def category(aqi_expr: str) -> str:
    return f"CASE WHEN {aqi_expr} IS NOT NULL THEN round_even(greatest(1, least(5, {aqi_expr}::DOUBLE)), 0)::INT END"


def label(aqi_expr: str) -> str:
    return f"['Good', 'Fair', 'Moderate', 'Poor', 'Very Poor'][{category(aqi_expr)}]"


def symbol(aqi_expr: str) -> str:
    return f"['🟢', '🟡', '🟠', '🔴', '🟣'][{category(aqi_expr)}]"


def display_columns(aqi_expr: str) -> str:
    return f"{category(aqi_expr)} AS category, {label(aqi_expr)} AS label, {symbol(aqi_expr)} AS emoji"


def features(query: str, window: str = LOCATION_TIME_WINDOW) -> str:
    """Build SQL that adds the eleven derived feature columns to `query`."""
    return f"""
    SELECT *, {CALENDAR},
        aqi::DOUBLE - lag(aqi) OVER w AS aqi_change,
        (lag(aqi) OVER w)::DOUBLE AS aqi_lag_1h,
        (lag(aqi, 24) OVER w)::DOUBLE AS aqi_lag_24h,
        lag(pm2_5, 24) OVER w AS pm2_5_lag_24h,
        CASE WHEN count(aqi) OVER last_24 >= 12 THEN avg(aqi) OVER last_24 END AS aqi_roll_24h,
        CASE WHEN count(pm2_5) OVER last_24 >= 12 THEN avg(pm2_5) OVER last_24 END AS pm2_5_roll_24h
    FROM ({query}) WINDOW w AS ({window}), last_24 AS ({window} ROWS 23 PRECEDING)"""


FEATURES = features(OBSERVATIONS)


def examples(horizon: int | str = 24) -> str:
    return f"""
    SELECT * FROM (
        SELECT *, (lead(aqi, {horizon}) OVER ({LOCATION_TIME_WINDOW}))::DOUBLE AS target FROM ({FEATURES}) WHERE {IS_CLEAN}
    ) WHERE {each('"@" IS NOT NULL', (*MODEL_INPUTS, "target"), " AND ")}"""


def summary_statistics(query: str, columns: tuple[str, ...], by: str = "") -> str:
    """Build SQL for per-column counts, moments and exact quartiles. If given, `by` must end with a comma."""
    return f"""
    SELECT {by} column_name, count(*) AS n_rows, count(value) AS n_values,
        avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS p25,
        quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max
    FROM (
        SELECT {by} unnest([{each("'@'", columns)}]) AS column_name,
            unnest([{each('"@"::DOUBLE', columns)}]) AS value
        FROM ({query})
    ) GROUP BY ALL"""
