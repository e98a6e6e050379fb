"""Regression metrics as aggregate expressions, so that any grouping computes them in one pass."""

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("rmse", "mae", "r2")


def rmse(error: Column) -> Column:
    # When all errors are equal, floating-point rounding could otherwise put the RMSE slightly below the MAE.
    return F.greatest(F.sqrt(F.avg(error * error)), mae(error))


def mae(error: Column) -> Column:
    return F.avg(F.abs(error))


def r2(actual: Column, error: Column) -> Column:
    """Compute R-squared. Null for fewer than two rows; a constant label scores 1 if predicted exactly, otherwise 0."""
    return (
        F.when(F.count(error) < 2, F.lit(None))
        .when(F.min(actual) == F.max(actual), (F.max(F.abs(error)) == 0).cast("double"))
        .otherwise(1 - F.try_divide(F.avg(error * error), F.var_pop(actual)))
    )


def fit_metrics(actual: str = "actual", predicted: str = "predicted") -> list[Column]:
    """Return `rmse`, `mae` and `r2` aggregates for a group of predictions."""
    error = F.col(predicted) - F.col(actual)
    return [
        rmse(error).alias("rmse"),
        mae(error).alias("mae"),
        r2(F.col(actual), error).alias("r2"),
    ]


def error_metrics(error: Column) -> list[Column]:
    """Return `n_pairs`, `rmse`, `mae` and `bias` aggregates for a group of forecast errors."""
    return [
        F.count(error).alias("n_pairs"),
        rmse(error).alias("rmse"),
        mae(error).alias("mae"),
        F.avg(error).alias("bias"),
    ]


def mean_metrics() -> list[Column]:
    """Return the unweighted mean of each metric across folds, or null if the metric is null in any fold."""
    return [
        F.when(F.count(name) == F.count("*"), F.avg(name)).alias(name)
        for name in METRICS
    ]
