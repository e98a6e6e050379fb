"""DuckDB reference query for the only result in `hazecast.plans.training` that requires no model fitting."""

from hazecast.plans import sql_parts as sql
from hazecast.plans.features_sql import TIME_SERIES_FOLDS

BASELINE_METRICS = f"""
    WITH examples AS ({sql.examples()}),
    folds AS (
        SELECT *, (SELECT avg(target) FROM examples WHERE timestamp <= train_end) AS train_mean
        FROM ({TIME_SERIES_FOLDS}))
    SELECT baseline, fold, count(*) AS n_test, {sql.FIT_METRICS}
    FROM (
        SELECT fold, target AS actual, unnest(['train_mean', 'persistence', 'rolling_mean']) AS baseline,
            unnest([train_mean, aqi, aqi_roll_24h]) AS predicted
        FROM examples JOIN folds ON timestamp BETWEEN test_start AND test_end)
    GROUP BY baseline, fold"""
