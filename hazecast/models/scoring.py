"""Column expressions for model scoring. Rows are scored independently, so no shuffle is needed."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.models.model import Model, ModelBatch, roll_forward
from hazecast.operators.examples import has_missing_inputs
from hazecast.schema import MODEL_INPUTS, MODEL_PARAMETERS_SCHEMA

# A recursive forecast replaces these inputs with its previous prediction. All other inputs are held constant.
FEEDBACK_INPUTS = ("aqi_lag_1h", "aqi_roll_24h")


def prediction(model: Model, condition: Column | bool = True) -> Column:
    """Return the model's prediction for each row, or null if an input is missing or `condition` is false.

    Linear models use plain SQL. Trees are scored on Arrow batches, because an expression with thousands of
    nodes would exceed Spark's code generation limits.
    """
    should_score = ~has_missing_inputs(model.inputs) & condition
    if not model.trees:
        terms = [
            f"{t.weight!r}D * (`{t.feature}` - {t.mean!r}D) / {t.scale!r}D"
            for t in model.terms
        ]
        return F.when(
            should_score, F.expr(" + ".join([f"{model.intercept!r}D", *terms]))
        )

    @F.arrow_udf("double")
    def predict(rows: pa.Array) -> pa.Array:
        x, is_valid = _to_input_matrix(rows, model)
        predicted = np.zeros(len(rows))
        predicted[is_valid] = model.predict(x)
        return pa.array(predicted, mask=~is_valid)

    return predict(F.when(should_score, _input_array(model)))


def predict_masked(model: Model, replacements: dict[str, float | None]) -> Column:
    """Return the baseline prediction (`ordinary`) and the predictions with one input replaced at a time (`masked`)."""

    @F.arrow_udf("struct<ordinary:double,masked:array<double>>")
    def predict(rows: pa.Array) -> pa.Array:
        x, is_valid = _to_input_matrix(rows, model)
        baseline = np.zeros(len(rows))
        deltas = np.zeros((len(rows), len(replacements)))
        baseline[is_valid], deltas[is_valid] = (
            model.predict(x),
            model.shifts(x, replacements).T,
        )
        fields = pa.array(baseline, mask=~is_valid), _to_list_array(
            baseline[:, None] + deltas, is_valid
        )
        return pa.StructArray.from_arrays(fields, ["ordinary", "masked"])

    return predict(F.when(~has_missing_inputs(model.inputs), _input_array(model)))


def predict_trajectory(
    model: Model, steps: int, feedback: Sequence[str] = FEEDBACK_INPUTS
) -> Column:
    """Return an array of `steps` recursive predictions, fed back unrounded. All are null if an input is missing."""

    @F.arrow_udf("array<double>")
    def forecast(rows: pa.Array) -> pa.Array:
        x, is_valid = _to_input_matrix(rows, model)
        trajectories = np.zeros((len(rows), steps))
        trajectories[is_valid] = model.roll_forward(x, steps, feedback)
        return _to_list_array(trajectories, is_valid)

    return forecast(F.when(~has_missing_inputs(model.inputs), _input_array(model)))


def predict_local_trajectory(
    steps: int, feedback: Sequence[str] = FEEDBACK_INPUTS
) -> Column:
    """Like `predict_trajectory`, but read the model parameters from each feature row to avoid broadcasting models."""

    @F.arrow_udf("array<double>")
    def forecast(rows: pa.Array) -> pa.Array:
        models = ModelBatch(rows)
        x = np.column_stack(
            [rows.field(name).to_numpy(zero_copy_only=False) for name in MODEL_INPUTS]
        )
        trajectories = roll_forward(models.predict, x, MODEL_INPUTS, steps, feedback)
        return _to_list_array(trajectories, ~(np.isnan(x) & models.needed).any(axis=1))

    return forecast(F.struct(*MODEL_PARAMETERS_SCHEMA.names, *MODEL_INPUTS))


def predict_local_linear(inputs: Sequence[str]) -> Column:
    """Score each row using its `intercept` and `terms` columns, which must have one term per input, in order."""
    terms = [
        f"terms[{i}].weight * (`{name}` - terms[{i}].mean) / terms[{i}].scale"
        for i, name in enumerate(inputs)
    ]
    return F.expr(" + ".join(["intercept", *terms]))


def _to_list_array(matrix: np.ndarray, is_valid: np.ndarray) -> pa.ListArray:
    n_rows, n_cols = matrix.shape
    values = pa.array(matrix.ravel(), mask=~is_valid.repeat(n_cols))
    return pa.ListArray.from_arrays(
        pa.array(np.arange(n_rows + 1) * n_cols, pa.int32()), values
    )


def _input_array(model: Model) -> Column:
    return F.expr(
        f"CAST(array({', '.join(f'`{name}`' for name in model.inputs)}) AS ARRAY<DOUBLE>)"
    )


def _to_input_matrix(rows: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row per non-null input array, and the validity mask of `rows`."""
    is_valid = rows.is_valid().to_numpy(zero_copy_only=False)
    return (
        rows.flatten().to_numpy().reshape(is_valid.sum(), len(model.inputs)),
        is_valid,
    )
