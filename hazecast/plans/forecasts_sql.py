"""DuckDB SQL equivalents of `hazecast.plans.forecasts`, excluding recursive forecasts and queries that fit a model."""

from hazecast.plans import sql_parts as sql
from hazecast.schema import MODEL_INPUTS

CHAMPION = "SELECT * FROM model_registry WHERE name = 'aqi_champion_24h' ORDER BY version DESC LIMIT 1"
_INPUT_VALUES = f"""[{sql.each('"@"::DOUBLE', MODEL_INPUTS)}]"""
_VALUE_OF_FEATURE = (
    f"""inputs[list_position([{sql.each("'@'", MODEL_INPUTS)}], feature)]"""
)
_MISSING_INPUTS = (
    f"list_filter(feature_cols, lambda feature: {_VALUE_OF_FEATURE} IS NULL)"
)

DISTINCT_FORECASTS = """
    SELECT DISTINCT * REPLACE (if(isfinite(predicted_aqi), predicted_aqi, NULL) AS predicted_aqi)
    FROM issued_forecasts"""


def _with_inputs(features_sql: str) -> str:
    return f"""
    SELECT *, {_MISSING_INPUTS} AS missing FROM (
        SELECT *, {_INPUT_VALUES} AS inputs, (SELECT feature_cols FROM ({CHAMPION})) AS feature_cols
        FROM ({features_sql}))"""


def scored(features_sql: str) -> str:
    """Build SQL that scores feature rows with the champion model, traversing its trees with a recursive CTE."""
    return f"""
    WITH RECURSIVE champion AS MATERIALIZED ({CHAMPION}),
    subjects AS MATERIALIZED (SELECT *, row_number() OVER () AS subject FROM ({_with_inputs(features_sql)})),
    nodes AS MATERIALIZED (
        SELECT tree, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
        FROM (SELECT generate_subscripts(trees, 1) AS tree, unnest(trees) AS nodes FROM champion)),
    walk AS (
        SELECT subject, unnest((SELECT list(DISTINCT tree) FROM nodes)) AS tree, 0 AS node FROM subjects
        UNION ALL
        SELECT subject, tree, if({_VALUE_OF_FEATURE} <= threshold, left_node, right_node)
        FROM walk JOIN nodes USING (tree, node) JOIN subjects USING (subject) WHERE feature IS NOT NULL),
    parts AS (
        SELECT subject, leaf_value AS part FROM walk JOIN nodes USING (tree, node) WHERE feature IS NULL
        UNION ALL
        SELECT subject, weight * ({_VALUE_OF_FEATURE} - mean) / scale
        FROM (SELECT subject, inputs, unnest((SELECT terms FROM champion), recursive := true) FROM subjects))
    SELECT location_id, timestamp, aqi,
        {sql.later("timestamp", "(SELECT horizon_hours FROM champion)")} AS target_timestamp,
        (SELECT version FROM champion) AS version, len(missing) > 0 AS missing_inputs,
        if(len(missing) > 0, NULL, (SELECT intercept FROM champion) + coalesce(total, 0)) AS predicted_aqi
    FROM subjects LEFT JOIN (SELECT subject, sum(part) AS total FROM parts GROUP BY ALL) USING (subject)"""


MISSING_FEATURES = f"""
    SELECT location_id, timestamp, missing, len(missing) = 0 AS ready,
        max(timestamp) FILTER (len(missing) = 0) OVER (PARTITION BY location_id) AS last_ready_timestamp
    FROM ({_with_inputs(sql.FEATURES)}) QUALIFY {sql.RECENCY_RANK} = 1"""

SCORED_LATEST_ROWS = scored(
    f"SELECT * FROM ({sql.FEATURES}) QUALIFY {sql.RECENCY_RANK} = 1"
)

DIRECT_FORECAST = f"""
    SELECT * EXCLUDE (aqi), {sql.category("predicted_aqi")} AS category, {sql.label("predicted_aqi")} AS label
    FROM ({SCORED_LATEST_ROWS})"""

SCORE_HISTORY = f"""
    SELECT * EXCLUDE (aqi, version), {sql.category("predicted_aqi")} AS category
    FROM ({scored(f"SELECT * FROM ({sql.FEATURES}) WHERE {sql.IS_CLEAN}")})"""

DAILY_FORECAST = f"""
    SELECT location_id, issued_at, {sql.UTC_DATE} AS date, count(*) AS n_hours, avg(predicted_aqi) AS predicted_aqi
    FROM ({DISTINCT_FORECASTS}) GROUP BY ALL"""

CURRENT_FORECAST = f"""
    SELECT location_id, timestamp, issued_at, predicted_aqi, {sql.display_columns("predicted_aqi")}
    FROM ({DISTINCT_FORECASTS}) QUALIFY issued_at = max(issued_at) OVER (PARTITION BY location_id)"""

FORECAST_ACCURACY = f"""
    SELECT ceil((epoch_us(timestamp) - epoch_us(issued_at)) / 3600e6)::INT AS lead_hours, count(*) AS n_pairs,
        sqrt(avg((predicted_aqi - aqi) ^ 2)) AS rmse, avg(abs(predicted_aqi - aqi)) AS mae,
        avg(predicted_aqi - aqi) AS bias, count(*) FILTER ({sql.category("predicted_aqi")} = aqi) AS n_hits
    FROM ({DISTINCT_FORECASTS}) JOIN ({sql.CLEAN_OBSERVATIONS}) USING (location_id, timestamp)
    WHERE predicted_aqi IS NOT NULL AND timestamp > issued_at GROUP BY ALL"""
