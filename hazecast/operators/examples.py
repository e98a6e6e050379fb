"""Build training examples by labelling clean feature rows with the AQI a given number of rows ahead."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from hazecast.operators.cleaning import drop_invalid
from hazecast.operators.ordered import Layout, with_window_columns
from hazecast.schema import OBSERVATION_KEY, LOCATION_KEY, MODEL_INPUTS
from hazecast.storage import materialize

DEFAULT_HORIZON = 24

# One hour, one day and three days ahead, assuming an hourly series with no gaps.
STANDARD_HORIZONS = (1, 24, 72)


@dataclass(frozen=True)
class TrainingSet:
    """Examples with a `target` column, the ordered inputs available to a model, and the forecast horizon."""

    rows: DataFrame
    inputs: tuple[str, ...] = MODEL_INPUTS
    horizon: int = DEFAULT_HORIZON

    def where(self, condition: Column) -> "TrainingSet":
        return replace(self, rows=self.rows.where(condition))

    def materialized(self) -> "TrainingSet":
        """Return a materialized copy to avoid recomputing the examples on each training and evaluation pass."""
        return replace(self, rows=materialize(self.rows, "examples"))


def target_name(horizon: int) -> str:
    return f"target_{horizon}"


def missing_inputs(inputs: Sequence[str]) -> Column:
    """Return an array with the names of the `inputs` that are null or NaN in the row, in input order."""
    names = ", ".join(f"IF({_is_missing(name)}, '{name}', NULL)" for name in inputs)
    return F.expr(f"array_compact(CAST(array({names}) AS ARRAY<STRING>))")


def has_missing_inputs(inputs: Sequence[str]) -> Column:
    return F.expr(" OR ".join(map(_is_missing, inputs)) or "FALSE")


def label_horizons(
    features: DataFrame,
    horizons: Sequence[int],
    inputs: Sequence[str] = MODEL_INPUTS,
    layout: Layout | None = None,
    include_known_at: bool = False,
) -> DataFrame:
    """Return clean feature rows with no missing inputs, adding one target column per horizon in a single sort.

    Horizons are offsets over clean rows, including rows later dropped for missing inputs. If `include_known_at`
    is set, also add `known_at`, the timestamp of the target at the longest horizon.
    """

    def build_targets(window: WindowSpec) -> dict[str, Column]:
        time_cols = (
            {"known_at": F.lead("timestamp", max(horizons)).over(window)}
            if include_known_at
            else {}
        )
        return {
            target_name(h): F.lead("aqi", h).over(window).cast("double")
            for h in horizons
        } | time_cols

    clean = drop_invalid(features)
    labelled = with_window_columns(
        clean,
        LOCATION_KEY,
        "timestamp",
        build_targets,
        ahead=max(horizons),
        layout=layout,
    )
    return labelled.dropna(subset=list(inputs))


def select_horizon(labelled: DataFrame, horizon: int) -> DataFrame:
    """Rename the `label_horizons` column for `horizon` to `target` and drop rows where it is null."""
    return labelled.withColumnRenamed(target_name(horizon), "target").where(
        F.col("target").isNotNull()
    )


def get_settings_error(horizon: int, inputs: Sequence[str]) -> str | None:
    """Return the first validation error for the horizon and input list, or None if both are valid."""
    checks = {
        "a horizon below 1": horizon < 1,
        "an empty input list": not inputs,
        "a repeated input": len(set(inputs)) < len(inputs),
        "an unknown input": not set(inputs) <= set(MODEL_INPUTS),
    }
    return next((error for error, failed in checks.items() if failed), None)


def build_training_set(
    features: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> TrainingSet:
    """Build a training set from clean, complete feature rows, using the AQI `horizon` rows ahead as `target`."""
    if error := get_settings_error(horizon, inputs):
        raise ValueError(f"Can't train with {error}")
    return TrainingSet(
        select_horizon(label_horizons(features, [horizon], inputs), horizon),
        tuple(inputs),
        horizon,
    )


def get_future_values(
    series: DataFrame, horizons: Sequence[int] = STANDARD_HORIZONS
) -> DataFrame:
    """Return one row per observation and horizon, with the AQI and timestamp that many rows ahead."""

    def build_targets(window: WindowSpec) -> dict[str, Column]:
        targets = [
            F.struct(
                F.lit(horizon).alias("horizon"),
                F.lead("aqi", horizon).over(window).cast("double").alias("target"),
                F.lead("timestamp", horizon).over(window).alias("target_timestamp"),
            )
            for horizon in horizons
        ]
        return {"targets": F.array(*targets)}

    labelled = with_window_columns(
        series.select(*OBSERVATION_KEY, "aqi"),
        LOCATION_KEY,
        "timestamp",
        build_targets,
        ahead=max(horizons),
    )
    return labelled.select(*OBSERVATION_KEY, F.inline("targets"))


def _is_missing(name: str) -> str:
    return f"(`{name}` IS NULL OR isnan(`{name}`))"
