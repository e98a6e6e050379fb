"""DuckDB SQL equivalents of the `hazecast.plans.features` queries."""

from hazecast.plans import sql_parts as sql
from hazecast.schema import MODEL_INPUTS

HOURLY_FEATURES = sql.FEATURES

CALENDAR_FEATURES = f"""
    SELECT DISTINCT location_id, timestamp, epoch(date_trunc('second', {sql.UTC}))::BIGINT AS epoch_seconds,
        {sql.UTC_DATE} AS date, timezone('UTC', {sql.UTC_DATE}::TIMESTAMP) AS day_start, {sql.CALENDAR}
    FROM readings"""

LAG_FEATURES = f"""
    SELECT location_id, timestamp, aqi_lag_1h, aqi_change, coalesce(aqi_change, 0) AS aqi_change_filled,
        aqi_lag_24h, pm2_5_lag_24h,
        (epoch_us(timestamp) - epoch_us(lag(timestamp, 24) OVER ({sql.LOCATION_TIME_WINDOW}))) / 3600e6 AS lag_span_hours
    FROM ({sql.FEATURES})"""

ROLLING_MEANS = f"""
    SELECT location_id, timestamp, aqi_roll_24h, pm2_5_roll_24h,
        (count(aqi) OVER last_24)::INT AS n_aqi, (count(pm2_5) OVER last_24)::INT AS n_pm2_5
    FROM ({sql.FEATURES}) WINDOW last_24 AS ({sql.LOCATION_TIME_WINDOW} ROWS 23 PRECEDING)"""

FUTURE_TARGETS = " UNION ALL ".join(
    f"""SELECT location_id, timestamp, {horizon} AS horizon,
        (lead(aqi, {horizon}) OVER ({sql.LOCATION_TIME_WINDOW}))::DOUBLE AS target,
        lead(timestamp, {horizon}) OVER ({sql.LOCATION_TIME_WINDOW}) AS target_timestamp
    FROM ({sql.CLEAN_OBSERVATIONS})""" for horizon in (1, 24, 72)
)

SUPERVISED_DATASET = sql.examples()

TIME_SERIES_FOLDS = f"""
    WITH numbered AS (SELECT timestamp, dense_rank() OVER (ORDER BY timestamp) - 1 AS place FROM ({sql.examples()})),
    sides AS (
        SELECT fold, timestamp, place < n - (3 - fold) * (n // 4) AS trains,
            NOT trains AND place < n - (2 - fold) * (n // 4) AS tests
        FROM (SELECT *, unnest([0, 1, 2]) AS fold, (SELECT max(place) + 1 FROM numbered) AS n FROM numbered))
    SELECT fold, min(timestamp) FILTER (trains) AS train_start, max(timestamp) FILTER (trains) AS train_end,
        min(timestamp) FILTER (tests) AS test_start, max(timestamp) FILTER (tests) AS test_end,
        count(*) FILTER (trains) AS n_train, count(*) FILTER (tests) AS n_test
    FROM sides GROUP BY fold"""

_DEVIATION = """stddev_pop(e."@") FILTER (split = 'train') OVER ()"""
_SCALED = f"""(e."@" - avg(e."@") FILTER (split = 'train') OVER ())
    / CASE WHEN {_DEVIATION} < 1e-9 THEN 1 ELSE {_DEVIATION} END AS "@" """
STANDARD_SCALE = f"""
    SELECT location_id, timestamp, split, {sql.each(_SCALED, MODEL_INPUTS)}
    FROM (
        SELECT *, if(timestamp <= (SELECT max(train_end) FROM ({TIME_SERIES_FOLDS})), 'train', 'test') AS split
        FROM ({sql.examples()})) e"""
