"""DuckDB reference queries for `hazecast.plans.runs`."""

from hazecast.plans import sql_parts as sql

_VALID_PREDICTIONS = "SELECT DISTINCT * FROM fold_predictions WHERE isfinite(actual) AND isfinite(predicted)"
_LAST_FOLDS = f"SELECT * FROM ({_VALID_PREDICTIONS}) QUALIFY fold = max(fold) OVER (PARTITION BY run_id, model_key)"

FOLD_METRICS = f"""
    SELECT run_id, model_key, fold, count(*) AS n_rows, {sql.FIT_METRICS}
    FROM ({_VALID_PREDICTIONS}) GROUP BY run_id, model_key, fold"""

MODEL_LEADERBOARD = f"""
    SELECT *, row_number() OVER (
            PARTITION BY run_id
            ORDER BY round(rmse, 12), list_position(['ridge', 'rf', 'gbr'], model_key) NULLS LAST, model_key
        )::INT AS rank, rank = 1 AS is_champion
    FROM (
        SELECT run_id, model_key,
            CASE model_key WHEN 'ridge' THEN 'Ridge Regression' WHEN 'rf' THEN 'Random Forest'
                WHEN 'gbr' THEN 'Gradient Boosting' ELSE model_key END AS model_name,
            count(*)::INT AS n_folds, avg(rmse) AS rmse, avg(mae) AS mae,
            CASE WHEN bool_and(r2 IS NOT NULL) THEN avg(r2) END AS r2
        FROM ({FOLD_METRICS}) GROUP BY run_id, model_key)"""

_CHAMPIONS = f"SELECT * FROM ({MODEL_LEADERBOARD}) WHERE is_champion"

CHAMPION_HOLDOUT = f"""
    SELECT run_id, model_key, fold, location_id, timestamp, actual, predicted
    FROM ({_LAST_FOLDS}) SEMI JOIN ({_CHAMPIONS}) USING (run_id, model_key)"""

DAILY_ACTUAL_VS_PREDICTED = f"""
    SELECT *, if(abs(actual - predicted) < 1e-9, 0, abs(actual - predicted)) AS abs_error
    FROM (
        SELECT run_id, model_key, location_id, {sql.UTC_DATE} AS date, count(*) AS n_rows,
            avg(actual) AS actual, avg(predicted) AS predicted
        FROM ({_LAST_FOLDS}) GROUP BY ALL)"""

CATEGORY_CONFUSION = f"""
    SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY run_id, model_key, actual_category) AS share
    FROM (
        SELECT run_id, model_key, {sql.category("actual")} AS actual_category,
            {sql.category("predicted")} AS predicted_category, count(*) AS n_rows
        FROM ({_VALID_PREDICTIONS}) GROUP BY ALL)"""

RUN_SUMMARY = f"""
    SELECT run_id, model_key AS best_model_key, model_name AS best_model_name, rmse, mae, r2,
        horizon_hours, n_rows_train, feature_cols
    FROM ({_CHAMPIONS}) LEFT JOIN training_runs USING (run_id)"""

_NEXT_VERSION = """((SELECT coalesce(max(version), 0) FROM model_registry r WHERE r.name = n.name)
    + row_number() OVER (PARTITION BY name ORDER BY run_id))::INT AS version"""

REGISTER_MODELS = f"""
    SELECT name, version, NULL::BIGINT AS run_id, model_key, rmse, mae, r2, description FROM model_registry
    UNION ALL
    SELECT name, {_NEXT_VERSION}, run_id, model_key, rmse, mae, r2, model_name || ' from training run ' || run_id
    FROM (SELECT *, 'aqi_' || model_key || '_24h' AS name FROM ({MODEL_LEADERBOARD})) n"""

CHAMPION_PROMOTE = f"""
    SELECT run_id, name, {_NEXT_VERSION}, model_key, rmse, mae, r2,
        coalesce(lag(rmse) OVER (ORDER BY run_id), (
            SELECT if(isfinite(r.rmse), r.rmse, NULL) FROM model_registry r
            WHERE r.name = n.name ORDER BY r.version DESC LIMIT 1)) AS previous_rmse
    FROM (SELECT *, 'aqi_champion_24h' AS name FROM ({_CHAMPIONS})) n"""

MODEL_LATEST = """
    SELECT name, version, model_id, model_key, horizon_hours, feature_cols, rmse, mae, r2,
        len(terms)::INT AS n_terms, len(trees)::INT AS n_trees
    FROM model_registry QUALIFY version = max(version) OVER (PARTITION BY name)"""
