"""DuckDB reference queries for the final results of `hazecast.plans.streams`, computed without micro-batches."""

from hazecast.plans import sql_parts as sql
from hazecast.plans.forecasts_sql import DISTINCT_FORECASTS, scored
from hazecast.plans.source_sql import PAYLOAD_FEATURES

_WITH_WATERMARK = f"""
    SELECT *, max(timestamp) OVER (
        PARTITION BY location_id ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM ({sql.DISTINCT_READINGS})"""
_ON_TIME_READINGS = f"SELECT {sql.OBSERVATION_COLUMNS} FROM ({_WITH_WATERMARK}) WHERE mark IS NULL OR timestamp > mark"

STREAM_FEATURES = sql.features(_ON_TIME_READINGS)

STREAM_DIRECT_FORECAST = f"""
    SELECT * EXCLUDE (aqi), {sql.label("predicted_aqi")} AS label FROM ({scored(STREAM_FEATURES)})"""

STREAM_LATE_DATA = f"""
    SELECT ingest_seq, location_id, timestamp, mark,
        CASE WHEN mark IS NULL OR timestamp > mark THEN 'accepted' WHEN timestamp = mark THEN 'at_mark'
            ELSE 'late' END AS status
    FROM ({_WITH_WATERMARK})"""

STREAM_UPSERT = f"SELECT * EXCLUDE (n_arrivals) FROM ({sql.LATEST_READINGS})"

STREAM_PAYLOAD_INGEST = f"""
    SELECT * EXCLUDE (payload_id), payload_id FROM ({PAYLOAD_FEATURES})
    QUALIFY coalesce(timestamp > max(timestamp) OVER (
        PARTITION BY location_id ORDER BY payload_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)"""

_LIVE_ROWS = f"""
    SELECT *, count(*) OVER (PARTITION BY payload_id) AS n_added
    FROM ({STREAM_PAYLOAD_INGEST})
    LEFT JOIN (SELECT location_id, max(timestamp) AS mark FROM readings GROUP BY ALL) USING (location_id)
    WHERE mark IS NULL OR timestamp > mark QUALIFY timestamp = max(timestamp) OVER (PARTITION BY payload_id)"""

STREAM_LANDING_FORECAST = f"""
    WITH newest AS MATERIALIZED ({_LIVE_ROWS})
    SELECT payload_id, location_id, n_added, timestamp, newest.aqi,
        {sql.label("newest.aqi")} AS label, {sql.symbol("newest.aqi")} AS emoji,
        version, target_timestamp, missing_inputs, predicted_aqi, round_even(predicted_aqi, 0)::BIGINT AS forecast_aqi,
        {sql.label("predicted_aqi")} AS forecast_label, {sql.symbol("predicted_aqi")} AS forecast_emoji
    FROM newest JOIN ({scored("SELECT * FROM newest")}) USING (location_id, timestamp)"""

STREAM_LATEST_OBSERVATION = f"""
    SELECT location_id, timestamp, ingest_seq, aqi, {sql.label("aqi")} AS label
    FROM ({sql.LATEST_READINGS}) QUALIFY {sql.RECENCY_RANK} = 1"""

STREAM_DAILY_TREND = f"""
    SELECT location_id, {sql.UTC_DATE} AS date, count(*) AS n_rows, avg(aqi) AS mean_aqi
    FROM ({sql.CLEAN_OBSERVATIONS}) GROUP BY ALL"""

STREAM_FORECAST_ERRORS = f"""
    SELECT location_id, issued_at, timestamp, predicted_aqi, aqi, predicted_aqi - aqi AS error
    FROM ({DISTINCT_FORECASTS}) JOIN ({_ON_TIME_READINGS}) USING (location_id, timestamp)
    WHERE predicted_aqi IS NOT NULL AND aqi BETWEEN 1 AND 5"""
