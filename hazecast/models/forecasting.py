"""Direct and recursive forecasts for all locations at once, and backtests of stored models.

A location with a missing input gets a flagged null prediction instead of failing the job.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.metrics import error_metrics, fit_metrics
from hazecast.functions.utc import add_hours, utc_date, utc_midnight
from hazecast.models.model import Model
from hazecast.models.scoring import (
    FEEDBACK_INPUTS,
    predict_local_trajectory,
    prediction,
    predict_trajectory,
)
from hazecast.operators.cleaning import drop_invalid
from hazecast.operators.examples import has_missing_inputs, missing_inputs, target_name
from hazecast.operators.series import get_latest_rows
from hazecast.schema import OBSERVATION_KEY, LOCATION_KEY

log = logging.getLogger(__name__)

FORECAST_STEPS = 72


def check_forecast_readiness(features: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Report the inputs missing from each location's latest row, and the timestamp of its last complete row."""
    latest = F.max(F.struct("timestamp", missing_inputs(inputs).alias("missing")))
    return features.groupBy(*LOCATION_KEY).agg(
        latest["timestamp"].alias("timestamp"),
        latest["missing"].alias("missing"),
        (F.size(latest["missing"]) == 0).alias("ready"),
        F.max(F.when(~has_missing_inputs(inputs), F.col("timestamp"))).alias(
            "last_ready_timestamp"
        ),
    )


def with_direct_forecast(features: DataFrame, model: Model) -> DataFrame:
    """Add one prediction per row, for the row's timestamp plus the model's horizon."""
    return features.withColumns(
        {
            "target_timestamp": add_hours("timestamp", model.horizon),
            "model_key": F.lit(model.key),
            "version": F.lit(model.version).cast("int"),
            "missing_inputs": has_missing_inputs(model.inputs),
            "predicted_aqi": prediction(model),
        }
    )


def get_latest_features(features: DataFrame) -> DataFrame:
    """Return each location's latest valid feature row, used as the origin of a recursive forecast."""
    return get_latest_rows(drop_invalid(features))


def forecast_recursively(
    origins: DataFrame,
    model: Model,
    steps: int = FORECAST_STEPS,
    feedback_inputs: Sequence[str] = FEEDBACK_INPUTS,
) -> DataFrame:
    """Return one row per forecast origin and `step`. Each step advances one hour, regardless of the model's horizon.

    Only a model trained with horizon 1 actually predicts the next hour. For other models, the timestamps are nominal.
    """
    if model.horizon != 1:
        log.warning(
            "A model that predicts %d rows ahead is being rolled forward hour by hour",
            model.horizon,
        )
    return _explode_hourly_steps(
        origins, predict_trajectory(model, steps, feedback_inputs)
    )


def forecast_with_local_models(
    origins: DataFrame, local_models: DataFrame, steps: int = FORECAST_STEPS
) -> DataFrame:
    """Forecast recursively with each location's own model. Locations without a model are omitted."""
    return _explode_hourly_steps(
        local_models.join(origins, LOCATION_KEY),
        predict_local_trajectory(steps),
        "model_key",
    )


def backtest_recursion(
    features: DataFrame, actuals: DataFrame, model: Model, steps: int = FORECAST_STEPS
) -> DataFrame:
    """Forecast from every valid, complete row at UTC midnight, and measure each step's error against `actuals`."""
    is_midnight = F.col("timestamp") == utc_midnight(utc_date("timestamp"))
    origins = drop_invalid(features).where(
        is_midnight & ~has_missing_inputs(model.inputs)
    )
    pairs = forecast_recursively(origins, model, steps).join(actuals, OBSERVATION_KEY)
    errors = pairs.groupBy("step").agg(
        *error_metrics(F.col("predicted_aqi") - F.col("aqi"))
    )
    all_steps = features.sparkSession.range(1, steps + 1, numPartitions=1).selectExpr(
        "int(id) AS step"
    )
    return all_steps.join(errors, "step", "left").fillna({"n_pairs": 0})


def backtest_versions(labelled: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Evaluate each model on the `labelled` rows that have a target at its horizon, scoring all models in one pass.

    Models with no examples at their horizon are omitted.
    """
    prediction_structs = [
        F.struct(
            F.lit(model.version).alias("version"),
            F.col(target_name(model.horizon)).alias("actual"),
            prediction(model).alias("predicted"),
        )
        for model in models
    ]
    return (
        labelled.select(F.inline(F.array(*prediction_structs)))
        .where(F.col("actual").isNotNull())
        .groupBy("version")
        .agg(F.count("*").alias("n_rows"), *fit_metrics())
    )


def _explode_hourly_steps(
    origins: DataFrame, predictions: Column, *extra_cols: str
) -> DataFrame:
    step = F.col("index") + 1
    return origins.select(
        *OBSERVATION_KEY,
        *extra_cols,
        F.posexplode(predictions).alias("index", "predicted_aqi")
    ).select(
        *LOCATION_KEY,
        *extra_cols,
        step.alias("step"),
        add_hours("timestamp", step).alias("timestamp"),
        "predicted_aqi"
    )
