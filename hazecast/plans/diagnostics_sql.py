"""DuckDB SQL equivalents of the `hazecast.plans.diagnostics` queries that do not require model fitting."""

from hazecast.plans import sql_parts as sql
from hazecast.plans.forecasts_sql import CHAMPION, scored
from hazecast.plans.streams_sql import STREAM_FEATURES
from hazecast.schema import MODEL_INPUTS

_INPUT_DIFFERS = f"""
    list_contains((SELECT feature_cols FROM ({CHAMPION})), '@')
    AND coalesce(abs(served."@" - rebuilt."@") > 1e-9, served."@" IS DISTINCT FROM rebuilt."@")"""

SERVING_SKEW = f"""
    WITH served AS MATERIALIZED ({STREAM_FEATURES}), rebuilt AS MATERIALIZED ({sql.FEATURES})
    SELECT location_id, count(*) FILTER (was_served) AS n_served, count(*) FILTER (NOT was_served) AS n_unserved,
        count(*) FILTER (was_served AND differs) AS n_changed, count(shift) AS n_scored,
        avg(if(shift < 1e-9, 0, shift)) AS mean_shift, max(if(shift < 1e-9, 0, shift)) AS max_shift,
        count(*) FILTER (shown_otherwise) AS n_category_changes
    FROM (
        SELECT location_id, served.hour IS NOT NULL AS was_served,
            {sql.each(_INPUT_DIFFERS, MODEL_INPUTS, " OR ")} AS differs,
            abs(earlier.predicted_aqi - later.predicted_aqi) AS shift,
            {sql.category("earlier.predicted_aqi")} <> {sql.category("later.predicted_aqi")} AS shown_otherwise
        FROM rebuilt
        LEFT JOIN served USING (location_id, timestamp)
        LEFT JOIN ({scored("SELECT * FROM served")}) earlier USING (location_id, timestamp)
        LEFT JOIN ({scored("SELECT * FROM rebuilt")}) later USING (location_id, timestamp)
    ) GROUP BY ALL"""
