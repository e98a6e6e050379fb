"""Compute metrics, build leaderboards and select champion models from test predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.categories import category
from hazecast.functions.metrics import METRICS, fit_metrics, mean_metrics
from hazecast.functions.utc import utc_date
from hazecast.schema import LOCATION_KEY

# Candidate models and their display names, in tie-breaking priority order.
MODEL_NAMES = {
    "ridge": "Ridge Regression",
    "rf": "Random Forest",
    "gbr": "Gradient Boosting",
}

# Differences below this tolerance are floating-point noise on the AQI scale of 1 to 5.
NEGLIGIBLE = 1e-9

RUN_KEY = ["run_id"]
RUN_MODEL_KEY = ["run_id", "model_key"]


def get_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return the distinct logged test predictions that have both an actual and a predicted value."""
    return predictions.dropna(subset=["actual", "predicted"]).distinct()


def snap_to_actual(predicted: Column, actual: Column) -> Column:
    """Return `actual` if `predicted` is within the `NEGLIGIBLE` tolerance of it, otherwise `predicted`."""
    return F.when(F.abs(predicted - actual) <= NEGLIGIBLE, actual).otherwise(predicted)


def score_folds(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute RMSE, MAE and R-squared per group, model and fold."""
    return predictions.groupBy(*group_cols, "model_key", "fold").agg(
        F.count("*").alias("n_rows"), *fit_metrics()
    )


def model_name() -> Column:
    """Return the display name for `model_key`, falling back to the key itself if it is unknown."""
    names = F.map_from_arrays(
        F.lit(list(MODEL_NAMES)), F.lit(list(MODEL_NAMES.values()))
    )
    return F.coalesce(F.try_element_at(names, F.col("model_key")), "model_key")


def rank_models(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each model's `rank` within its group by ascending `rmse`, and flag the best with `is_champion`."""
    # Round the RMSE: the last digits of a distributed sum depend on task order and must not break ties.
    rounded_rmse = F.format_string("%.11e", "rmse").try_cast("double")
    priority = F.nullifzero(
        F.array_position(F.lit(list(MODEL_NAMES)), F.col("model_key"))
    )
    window = Window.partitionBy(*group_cols).orderBy(
        rounded_rmse, priority.asc_nulls_last(), "model_key"
    )
    return scores.withColumn("rank", F.row_number().over(window)).withColumn(
        "is_champion", F.col("rank") == 1
    )


def build_leaderboard(
    fold_scores: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank the models in each group by the unweighted mean of their fold RMSEs."""
    mean_scores = fold_scores.groupBy(
        *group_cols, "model_key", model_name().alias("model_name")
    ).agg(F.count("*").cast("int").alias("n_folds"), *mean_metrics())
    return rank_models(mean_scores, group_cols)


def get_last_fold_predictions(
    predictions: DataFrame, fold_scores: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the predictions for each model's highest-numbered fold in `fold_scores`."""
    last_folds = fold_scores.groupBy(*group_cols, "model_key").agg(
        F.max("fold").alias("fold")
    )
    return predictions.join(last_folds, last_folds.columns, "left_semi")


def aggregate_daily_validation(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Average actual and predicted values by day. `abs_error` compares these means; it is not the mean hourly error."""
    abs_error = F.abs(F.avg("actual") - F.avg("predicted"))
    return predictions.groupBy(
        *group_cols, *LOCATION_KEY, utc_date("timestamp").alias("date")
    ).agg(
        F.count("*").alias("n_rows"),
        F.avg("actual").alias("actual"),
        F.avg("predicted").alias("predicted"),
        F.when(abs_error < NEGLIGIBLE, 0.0).otherwise(abs_error).alias("abs_error"),
    )


def build_confusion_matrix(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count rows by actual and predicted category, with each cell's `share` of its actual category."""
    cells = predictions.groupBy(
        *group_cols,
        category("actual").alias("actual_category"),
        category("predicted").alias("predicted_category")
    ).agg(F.count("*").alias("n_rows"))
    category_window = Window.partitionBy(*group_cols, "actual_category")
    return cells.withColumn(
        "share", F.col("n_rows") / F.sum("n_rows").over(category_window)
    )


def summarise_runs(leaderboard: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's champion model and metrics, with its logged horizon, training row count and features."""
    return (
        leaderboard.where("is_champion")
        .join(runs, RUN_KEY, "left")
        .withColumnsRenamed(
            {"model_key": "best_model_key", "model_name": "best_model_name"}
        )
        .select(
            *RUN_KEY,
            "best_model_key",
            "best_model_name",
            *METRICS,
            "horizon_hours",
            "n_rows_train",
            "feature_cols"
        )
    )
