"""DuckDB reference queries for `hazecast.plans.upkeep`."""

from hazecast.plans import sql_parts as sql
from hazecast.plans.source_sql import BACKFILL_SCAN, SOURCE_OBSERVATIONS
from hazecast.schema import MEASUREMENTS


def _select_watermarks(stored_table: str, as_of: str = sql.AS_OF) -> str:
    return f"""
    SELECT location_id, lat, lon, coalesce(max(timestamp), {sql.later(as_of, -7 * 24)}) AS mark,
        max(timestamp) IS NULL AS is_default
    FROM locations LEFT JOIN {stored_table} USING (location_id) GROUP BY location_id, lat, lon"""


def _select_fetched_observations(stored_table: str, as_of: str = sql.AS_OF) -> str:
    return f"""
    SELECT {sql.OBSERVATION_COLUMNS}, payload_id, mark
    FROM ({SOURCE_OBSERVATIONS}) JOIN ({_select_watermarks(stored_table, as_of)}) USING (location_id)
    WHERE timestamp > {sql.later("mark", -24)} AND timestamp <= {as_of}"""


def _select_refreshed_features(stored_table: str, as_of: str = sql.AS_OF) -> str:
    return f"""
    SELECT * FROM {stored_table} UNION ALL
    SELECT * EXCLUDE (payload_id, mark) FROM ({sql.features(_select_fetched_observations(stored_table, as_of))}) WHERE timestamp > mark"""


HIGH_WATER_MARK = f"""
    SELECT *, floor(epoch(mark))::BIGINT - 86400 + 1 AS start_ts, epoch({sql.AS_OF})::BIGINT AS end_ts
    FROM ({_select_watermarks("readings")})"""

NEW_ROWS_ONLY = f"SELECT * EXCLUDE (mark) FROM ({_select_fetched_observations('readings')}) WHERE timestamp > mark"

BATCH_STATUS = f"""
    SELECT location_id, mark, count(timestamp) AS n_fetched, count(*) FILTER (timestamp > mark) AS n_new,
        CASE WHEN n_fetched = 0 THEN 'no_data' WHEN n_new = 0 THEN 'nothing_new' ELSE 'new_rows' END AS status,
        coalesce(max(timestamp) FILTER (timestamp > mark), mark) AS next_mark
    FROM ({_select_watermarks("readings")}) LEFT JOIN ({_select_fetched_observations("readings")}) USING (location_id, mark)
    GROUP BY location_id, mark"""

_CHANGED_COLUMNS = sql.each(
    """CASE WHEN s."@" IS DISTINCT FROM o."@" THEN '@' END""", MEASUREMENTS
)
LATE_CORRECTIONS = f"""
    SELECT location_id, timestamp, if(o.ingest_seq IS NULL, 'missing', 'corrected') AS kind,
        if(kind = 'missing', [], list_filter([{_CHANGED_COLUMNS}], lambda name: name IS NOT NULL)) AS changed,
        o.aqi AS stored_aqi, s.aqi AS source_aqi
    FROM ({SOURCE_OBSERVATIONS}) s
    JOIN (SELECT location_id, max(timestamp) AS mark FROM readings GROUP BY ALL) USING (location_id)
    LEFT JOIN ({sql.LATEST_READINGS}) o USING (location_id, timestamp)
    WHERE timestamp <= mark AND (kind = 'missing' OR len(changed) > 0)"""

INCREMENTAL_REFRESH = (
    f"WITH start AS ({sql.FEATURES}) {_select_refreshed_features('start')}"
)

INCREMENTAL_REFRESH_RESTART = f"""
    WITH start AS ({sql.FEATURES}),
    first_run AS ({_select_refreshed_features("start", sql.later(sql.AS_OF, -48))}),
    second_run AS ({_select_refreshed_features("first_run", sql.later(sql.AS_OF, -24))})
    {_select_refreshed_features("second_run")}"""

_STORED_AND_NEW_ROWS = (
    f"SELECT *, NULL AS payload_id FROM ({sql.OBSERVATIONS}) UNION ALL {NEW_ROWS_ONLY}"
)
INCREMENTAL_STORED_CONTEXT = f"""
    SELECT * EXCLUDE (payload_id) FROM ({sql.features(_STORED_AND_NEW_ROWS)}) WHERE payload_id IS NOT NULL"""

_REPAIRED = f"""
    SELECT * FROM (
        SELECT *, false AS is_repair FROM ({sql.OBSERVATIONS}) UNION ALL
        SELECT {sql.OBSERVATION_COLUMNS}, true
        FROM ({SOURCE_OBSERVATIONS}) SEMI JOIN ({LATE_CORRECTIONS}) USING (location_id, timestamp))
    QUALIFY is_repair = bool_or(is_repair) OVER (PARTITION BY location_id, timestamp)"""
FEATURE_REPAIR = f"""
    SELECT * EXCLUDE (is_repair) FROM ({sql.features(_REPAIRED)})
    QUALIFY bool_or(is_repair) OVER ({sql.LOCATION_TIME_WINDOW} ROWS 24 PRECEDING)"""

FEATURE_UPSERT = f"""
    SELECT * EXCLUDE (in_batch), CASE WHEN NOT in_batch THEN 'kept'
        WHEN count(*) OVER same_key = 2 THEN 'replaced' ELSE 'inserted' END AS action
    FROM (
        SELECT *, false AS in_batch FROM ({sql.FEATURES}) UNION ALL
        SELECT * EXCLUDE (payload_id), true FROM ({sql.features(BACKFILL_SCAN)}) WHERE {sql.IS_CLEAN})
    WINDOW same_key AS (PARTITION BY location_id, timestamp)
    QUALIFY in_batch = bool_or(in_batch) OVER same_key"""

FEATURE_TABLE_VERSIONS = f"""
    SELECT 'aqi_features' AS name, 1 AS version, 22 AS n_columns, count(*) AS n_rows,
        count(DISTINCT location_id) AS n_locations, count(DISTINCT {sql.UTC_DATE}) AS n_dates,
        min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
    FROM ({sql.OBSERVATIONS})
    UNION ALL SELECT 'aqi_features', 2, 22, 0, 0, 0, NULL, NULL"""
