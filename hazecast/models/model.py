"""A common representation of fitted regressors, used by all jobs to store, load and score models."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hazecast.models.trees import LEAF, Trees
from hazecast.schema import MODEL_INPUTS, MODEL_PARAMETERS_SCHEMA

_ARROW_PARAMETER_SCHEMA = to_arrow_schema(MODEL_PARAMETERS_SCHEMA)

# Multiples of this step sum without floating-point rounding error as long as the sum stays below 128.
_EXACT_STEP = 2.0**-46


class Term(NamedTuple):
    feature: str
    mean: float
    scale: float
    weight: float


@dataclass(frozen=True)
class Model:
    """A regressor that sums an intercept, `weight * (value - mean) / scale` per term, and one leaf value per tree."""

    key: str
    inputs: tuple[str, ...]
    horizon: int
    intercept: float = 0.0
    terms: tuple[Term, ...] = ()
    trees: Trees | None = None
    # `version` is set for models loaded from a registry; `n_rows_train` is set for newly fitted ridge models.
    version: int | None = None
    n_rows_train: int | None = None

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Score a batch whose columns match `inputs`. Each row's prediction is independent of its batch."""
        total = np.full(len(x), self.intercept)
        for feature, mean, scale, weight in self.terms:
            total += weight * (x[:, self.inputs.index(feature)] - mean) / scale
        return total + self.trees.leaf_sums(x) if self.trees else total

    def shifts(self, x: np.ndarray, replacements: dict[str, float]) -> np.ndarray:
        """Return the change in each row's prediction when the inputs in `replacements` are replaced one at a time."""
        deltas = np.zeros((len(replacements), len(x)))
        replacements_by_index = {
            self.inputs.index(name): value for name, value in replacements.items()
        }
        for delta, (index, value) in zip(
            deltas, replacements_by_index.items(), strict=True
        ):
            if slope := sum(
                term.weight / term.scale
                for term in self.terms
                if term.feature == self.inputs[index]
            ):
                delta += slope * (value - x[:, index])
        return (
            deltas + self.trees.shifts(x, replacements_by_index)
            if self.trees
            else deltas
        )

    def roll_forward(
        self, x: np.ndarray, steps: int, feedback: Sequence[str]
    ) -> np.ndarray:
        """Recursively forecast `steps` values per row, using each prediction as the next step's `feedback` inputs."""
        return roll_forward(
            lambda current_x, rows: self.predict(current_x[rows]),
            x,
            self.inputs,
            steps,
            feedback,
        )

    def averaging(
        self, trees: Trees, centre: float | None = None, n_trees: int | None = None
    ) -> "Model":
        """Return a copy that averages `trees`, or gives their contribution to an `n_trees` average around `centre`.

        Leaf values are centred on the intercept, divided by the tree count and truncated toward zero so that they
        sum exactly. This prevents rounding error from pushing a prediction outside the training target range.
        """
        centre = (
            np.median(trees.value[trees.feature == LEAF]) if centre is None else centre
        )
        centre = float(centre) // _EXACT_STEP * _EXACT_STEP
        contributions = (
            np.trunc((trees.value - centre) / (n_trees or len(trees)) / _EXACT_STEP)
            * _EXACT_STEP
        )
        return replace(
            self, intercept=centre, trees=replace(trees, value=contributions)
        )

    @classmethod
    def from_arrow(cls, row: pa.Table) -> "Model":
        """Deserialize a model from a single-row table, including its `version` if present."""
        params = row.drop_columns("trees").to_pylist()[0]
        inputs = tuple(params["feature_cols"])
        return cls(
            key=params["model_key"],
            inputs=inputs,
            horizon=params["horizon_hours"],
            intercept=params["intercept"],
            terms=tuple(Term(**term) for term in params["terms"]),
            trees=Trees.from_arrow(row["trees"][0].values, inputs) or None,
            version=params.get("version"),
        )

    def to_arrow(self) -> pa.Table:
        """Serialize the model parameters to a single-row table."""
        trees = self.trees.to_arrow(self.inputs) if self.trees else None
        columns = {
            "model_key": [self.key],
            "horizon_hours": [self.horizon],
            "feature_cols": [list(self.inputs)],
            "intercept": [self.intercept],
            "terms": [[term._asdict() for term in self.terms]],
            "trees": (
                pa.ListArray.from_arrays([0, len(trees)], trees) if trees else [[]]
            ),
        }
        return pa.table(columns, _ARROW_PARAMETER_SCHEMA)


def roll_forward(
    predict: Callable[[np.ndarray, np.ndarray], np.ndarray],
    x: np.ndarray,
    inputs: Sequence[str],
    steps: int,
    feedback: Sequence[str],
) -> np.ndarray:
    """Recursively forecast all rows at once. `predict` receives the current inputs and the row indices to score."""
    x = x.copy()
    feedback_indices = [index for index, name in enumerate(inputs) if name in feedback]
    trajectories = np.empty((len(x), steps))
    latest = np.full(len(x), np.nan)
    active_rows = np.arange(len(x))
    for step in range(steps):
        predicted = predict(x, active_rows)
        x[np.ix_(active_rows, feedback_indices)] = predicted[:, None]
        # A repeated prediction is a fixed point, so stop scoring that row. Tree models converge quickly.
        changed = predicted != latest[active_rows]
        latest[active_rows] = predicted
        active_rows = active_rows[changed]
        trajectories[:, step] = latest
    return trajectories


class ModelBatch:
    """A batch of stored models as flat arrays. Each model scores one input row, with columns in `MODEL_INPUTS` order."""

    def __init__(self, stored: pa.StructArray):
        def get_feature_indices(names: pa.Array) -> np.ndarray:
            return pc.index_in(names, pa.array(MODEL_INPUTS)).to_numpy()

        def get_model_indices(name: str) -> np.ndarray:
            return np.repeat(np.arange(len(stored)), stored.field(name).value_lengths())

        self.needed = np.zeros((len(stored), len(MODEL_INPUTS)), bool)
        self.needed[
            get_model_indices("feature_cols"),
            get_feature_indices(stored.field("feature_cols").flatten()),
        ] = True
        self._intercepts = stored.field("intercept").to_numpy()
        feature, *params = stored.field("terms").flatten().flatten()
        self._terms = (
            get_model_indices("terms"),
            get_feature_indices(feature),
            *(param.to_numpy() for param in params),
        )
        self._tree_owners = get_model_indices("trees")
        self._trees = Trees.from_arrow(stored.field("trees").flatten(), MODEL_INPUTS)

    def predict(self, x: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        model_index, feature, mean, scale, weight = self._terms
        tree_indices = np.flatnonzero(np.isin(self._tree_owners, row_indices))
        leaf_values = self._trees.own_leaves(
            tree_indices, x, self._tree_owners[tree_indices]
        )
        linear = np.bincount(
            model_index, weight * (x[model_index, feature] - mean) / scale, len(x)
        )
        return (
            self._intercepts
            + linear
            + np.bincount(self._tree_owners[tree_indices], leaf_values, len(x))
        )[row_indices]


# A fit function that runs inside a Spark task. Takes an unfitted model (key, inputs and horizon), one series' inputs
# and targets, and a list of training sizes. Returns one model per size n, fitted on the first n rows.
SeriesFit = Callable[[Model, np.ndarray, np.ndarray, Sequence[int]], list[Model]]


def models_to_df(spark: SparkSession, models: Sequence[Model]) -> DataFrame:
    """Return a DataFrame with one row of parameters per model."""
    return spark.createDataFrame(
        pa.concat_tables(model.to_arrow() for model in models), MODEL_PARAMETERS_SCHEMA
    )
