"""DuckDB SQL equivalents of the exact (non-approximate) `hazecast.plans.quality` queries."""

from hazecast import schema
from hazecast.plans import sql_parts as sql

DEDUPE_KEEP_LAST = sql.LATEST_READINGS

CLEAN_READINGS = sql.CLEAN_OBSERVATIONS

CLEANING_REPORT = f"""
    SELECT location_id, n_raw, n_raw - count(*) AS n_superseded,
        count(*) FILTER (aqi IS NULL OR aqi NOT BETWEEN 1 AND 5) AS n_bad_aqi,
        count(*) FILTER (aqi BETWEEN 1 AND 5 AND NOT ({sql.POLLUTANTS_NON_NEGATIVE})) AS n_negative,
        count(*) FILTER ({sql.IS_CLEAN}) AS n_clean
    FROM ({sql.OBSERVATIONS})
    JOIN (SELECT location_id, count(*) AS n_raw FROM readings GROUP BY ALL) USING (location_id)
    GROUP BY location_id, n_raw"""

SERIES_GAPS = f"""
    SELECT g.location_id, gap_start, gap_end, gap_hours, count(o.timestamp) AS n_invalid
    FROM (
        SELECT location_id, lag(timestamp) OVER ({sql.LOCATION_TIME_WINDOW}) AS gap_start, timestamp AS gap_end,
            (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours
        FROM ({sql.CLEAN_OBSERVATIONS}) QUALIFY gap_hours > 1) g
    LEFT JOIN ({sql.OBSERVATIONS}) o
        ON o.location_id = g.location_id AND o.timestamp > gap_start AND o.timestamp < gap_end
    GROUP BY ALL"""

PREVIEW_ROWS = f"""
    SELECT (row_number() OVER ({sql.LOCATION_TIME_WINDOW}) - 1)::INT AS position, *
    FROM ({sql.OBSERVATIONS}) QUALIFY position < 5"""

PROFILE_DESCRIBE = f"""
    SELECT * EXCLUDE (n_rows) FROM ({sql.summary_statistics(sql.FEATURES, ("aqi", *schema.MODEL_INPUTS))})"""

_COMPLETENESS_BY_COLUMN = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
        count("{field.name}") AS n_values, count(*) - n_values AS n_missing FROM features"""
    for field in schema.FEATURE_SCHEMA
)
PROFILE_NULLS = f"WITH features AS ({sql.FEATURES}) {_COMPLETENESS_BY_COLUMN}"

_STAGES = {
    "raw": "SELECT * FROM readings",
    "stored": sql.OBSERVATIONS,
    "cleaned": sql.CLEAN_OBSERVATIONS,
    "training": sql.examples(),
}
DATASET_EXTENT = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT location_id) AS n_locations,
        min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp FROM ({stage_sql})"""
    for stage, stage_sql in _STAGES.items()
)
