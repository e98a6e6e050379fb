"""DuckDB SQL equivalents of the `hazecast.plans.imports` queries."""

from hazecast.plans.sql_parts import IS_CLEAN, OBSERVATION_COLUMNS, each, number
from hazecast.schema import MEASUREMENTS

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?"
_PARSED_COLUMNS = ("timestamp", *MEASUREMENTS)

_PARSED = f"""
    SELECT row_id,
        TRY_CAST(CASE
            WHEN regexp_full_match(trim(t.timestamp), '{_DATE_PATTERN}') THEN trim(t.timestamp) || ' 00:00:00Z'
            WHEN regexp_full_match(trim(t.timestamp), '{_DATE_PATTERN}{_TIME_PATTERN}') THEN trim(t.timestamp) || 'Z'
            WHEN regexp_full_match(trim(t.timestamp), '{_DATE_PATTERN}{_TIME_PATTERN}(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])')
                THEN trim(t.timestamp)
        END AS TIMESTAMPTZ) AS timestamp,
        location_id,
        {each(number('t."@"') + ' AS "@"', MEASUREMENTS)},
        list_count([{each('''nullif(trim(t."@", ' '), '')''', _PARSED_COLUMNS)}]) AS n_written
    FROM (SELECT DISTINCT * FROM text_readings) t"""

SCHEMA_CONFORM = f"""
    SELECT row_id, {OBSERVATION_COLUMNS}, (n_written - list_count([{each('"@"::VARCHAR', _PARSED_COLUMNS)}]))::INT AS n_unreadable
    FROM (SELECT * REPLACE (TRY_CAST(trunc(aqi) AS BIGINT) AS aqi) FROM ({_PARSED}))"""

TEXT_IMPORT = f"""
    SELECT {OBSERVATION_COLUMNS}, row_id FROM ({_PARSED}) WHERE location_id <> '' AND timestamp IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY location_id, timestamp) AND {IS_CLEAN}"""

VALIDATION_CSV_SCAN = f"""
    SELECT location_id, TRY_CAST(trim(fields[1]) AS DATE) AS date, {number("fields[2]")} AS actual,
        {number("fields[3]")} AS predicted, {number("fields[4]")} AS abs_error
    FROM (
        SELECT location_id, string_split(unnest(regexp_split_to_array(content, '\\r?\\n')[2:]), ',') AS fields
        FROM artifact_files WHERE file_name = 'last_split_predictions_daily.csv')
    WHERE len(fields) = 4 AND regexp_full_match(fields[1], ' *{_DATE_PATTERN} *') AND date IS NOT NULL"""


def _summary_field(
    name: str, sql_type: str, json_types: str, default: str = "NULL"
) -> str:
    return f"""CASE WHEN NOT json_exists(summary, '$.{name}') THEN {default}
        WHEN json_type(summary, '$.{name}') SIMILAR TO '{json_types}'
        THEN TRY_CAST(json_extract_string(summary, '$.{name}') AS {sql_type}) END AS {name}"""


RUN_ARTIFACTS_SCAN = f"""
    SELECT location_id, summary IS NOT NULL AS has_metrics,
        {_summary_field("best_model_key", "VARCHAR", "VARCHAR")},
        {_summary_field("best_model_name", "VARCHAR", "VARCHAR", "'aqi_champion_24h'")},
        {each(_summary_field("@", "DOUBLE", "DOUBLE|U?BIGINT", "0"), ("rmse", "mae", "r2"))},
        {_summary_field("horizon_hours", "INT", "U?BIGINT")},
        {_summary_field("n_rows_train", "BIGINT", "U?BIGINT")},
        json_extract_string(inputs, '$[*]') AS feature_cols
    FROM locations
    LEFT JOIN (
        SELECT location_id, TRY_CAST(content AS JSON) AS summary FROM artifact_files
        WHERE file_name = 'metrics.json' AND len(json_keys(summary)) > 0) USING (location_id)
    LEFT JOIN (
        SELECT location_id, TRY_CAST(content AS JSON) AS inputs FROM artifact_files
        WHERE file_name = 'feature_cols.json' AND list_distinct(json_type(inputs, '$[*]')) = ['VARCHAR']
    ) USING (location_id)"""
