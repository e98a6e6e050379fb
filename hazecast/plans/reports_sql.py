"""DuckDB reference queries for `hazecast.plans.reports`."""

from hazecast.plans import sql_parts as sql
from hazecast.plans.forecasts_sql import SCORED_LATEST_ROWS
from hazecast.plans.imports_sql import RUN_ARTIFACTS_SCAN, VALIDATION_CSV_SCAN

LATEST_OBSERVATION = f"""
    SELECT location_id, timestamp, aqi, {sql.display_columns("aqi")} FROM ({sql.OBSERVATIONS}) QUALIFY {sql.RECENCY_RANK} = 1"""

TRAILING_ROWS = f"""
    SELECT *, row_number() OVER ({sql.LOCATION_TIME_WINDOW}) - 1 AS position
    FROM ({sql.OBSERVATIONS}) QUALIFY {sql.RECENCY_RANK} <= 720"""

DAILY_TREND = f"""
    SELECT *, {sql.category("mean_aqi")} AS category, {sql.label("mean_aqi")} AS label
    FROM (
        SELECT location_id, {sql.UTC_DATE} AS date, count(*) AS n_rows, avg(aqi) AS mean_aqi
        FROM ({TRAILING_ROWS}) GROUP BY ALL)"""

CATEGORY_HOURS = f"""
    SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY location_id, month_start) AS share
    FROM (
        SELECT location_id, date_trunc('month', {sql.UTC})::DATE AS month_start, aqi,
            {sql.label("aqi")} AS label, count(*) AS n_rows
        FROM ({sql.CLEAN_OBSERVATIONS}) GROUP BY ALL)"""

CALENDAR_PROFILE = f"""
    SELECT location_id, is_weekend, hour, count(*) AS n_rows, avg(aqi) AS mean_aqi, avg(pm2_5) AS mean_pm2_5
    FROM (SELECT *, {sql.CALENDAR} FROM ({sql.CLEAN_OBSERVATIONS})) GROUP BY ALL"""

LOCATION_RANKING = f"""
    SELECT *, {sql.label("mean_aqi")} AS label, rank() OVER (ORDER BY mean_aqi DESC) AS rank
    FROM (
        SELECT location_id, count(*) AS n_rows, max(timestamp) AS last_timestamp, sum(aqi) / count(*) AS mean_aqi
        FROM (SELECT * FROM ({sql.CLEAN_OBSERVATIONS}) QUALIFY {sql.RECENCY_RANK} <= 720) GROUP BY ALL)"""

DASHBOARD_SNAPSHOT = f"""
    WITH locations AS (SELECT DISTINCT location_id FROM readings)
    SELECT location_id, timestamp, aqi, {sql.label("aqi")} AS label, predicted_aqi,
        {sql.label("predicted_aqi")} AS forecast_label, missing_inputs, best_model_name, rmse, mae, r2,
        coalesce(n_lines, 0) AS n_validation_days, n_trend_days
    FROM ({SCORED_LATEST_ROWS})
    JOIN ({RUN_ARTIFACTS_SCAN}) USING (location_id)
    JOIN (SELECT location_id, count(*) AS n_trend_days FROM ({DAILY_TREND}) GROUP BY ALL) USING (location_id)
    LEFT JOIN (SELECT location_id, count(*) AS n_lines FROM ({VALIDATION_CSV_SCAN}) GROUP BY ALL) USING (location_id)"""
