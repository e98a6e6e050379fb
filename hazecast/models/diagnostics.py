"""Model diagnostics: feature importance, nightly retraining backtests and training-serving skew."""

from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from hazecast.frames import create_local_df
from hazecast.functions.categories import category
from hazecast.functions.metrics import fit_metrics, rmse
from hazecast.functions.utc import utc_date
from hazecast.models.model import Model
from hazecast.models.ridge import Ridge, cumulative_moments, solve_ridge
from hazecast.models.scoring import predict_masked, predict_local_linear, prediction
from hazecast.operators.evaluation import NEGLIGIBLE, snap_to_actual
from hazecast.operators.examples import TrainingSet
from hazecast.schema import (
    OBSERVATION_KEY,
    LOCATION_KEY,
    MODEL_PARAMETERS_SCHEMA,
    build_schema,
)
from hazecast.storage import materialize

_NEEDS_WHOLE_KEY = "spark.sql.requireAllClusterKeysForCoPartition"
_NIGHTLY_MODEL = build_schema(
    MODEL_PARAMETERS_SCHEMA, epoch_day=IntegerType(), n_train=LongType()
)


def importance_by_masking(examples: DataFrame, model: Model) -> DataFrame:
    """Measure how predictions and RMSE change when each model input in turn is replaced by its mean.

    One pass computes the means and another scores all variants. Empty input gives zero counts and null metrics.
    """
    inputs = list(dict.fromkeys(model.inputs))
    # Use a constant column's value as its mean to avoid floating-point error in the sum.
    mean_exprs = [
        F.when(F.min(name) == F.max(name), F.min(name)).otherwise(F.avg(name))
        for name in inputs
    ]
    means = dict(zip(inputs, examples.agg(*mean_exprs, F.count("*")).first()))
    metrics = (
        examples.select("target", predict_masked(model, means).alias("scored"))
        .select(
            "target",
            "scored.ordinary",
            F.posexplode("scored.masked").alias("place", "masked"),
        )
        .groupBy("place")
        .agg(
            F.count("*").alias("n_rows"),
            rmse(F.col("ordinary") - F.col("target")).alias("rmse"),
            rmse(F.col("masked") - F.col("target")).alias("masked_rmse"),
            F.avg(F.abs(F.col("masked") - F.col("ordinary"))).alias("shift"),
        )
        .withColumn("input_name", F.get(F.lit(inputs).cast("array<string>"), "place"))
    )
    mean_rows = [{"input_name": name, "mean": mean} for name, mean in means.items()]
    means_df = create_local_df(
        examples.sparkSession,
        mean_rows,
        build_schema(input_name=StringType(), mean=DoubleType()),
    )
    # There is one row per input. Their baseline RMSEs differ only by floating-point error, so use one value for all.
    baseline_rmse = F.max("rmse").over(Window.partitionBy("n_rows"))
    return means_df.join(metrics, "input_name", "left").select(
        "input_name",
        F.zeroifnull("n_rows").alias("n_rows"),
        "mean",
        baseline_rmse.alias("rmse"),
        F.when(F.col("shift") == 0, baseline_rmse)
        .otherwise(F.col("masked_rmse"))
        .alias("masked_rmse"),
        _zero_if_negligible(F.col("shift")).alias("mean_shift"),
    )


def backtest_nightly(examples: TrainingSet, estimator: Ridge = Ridge()) -> DataFrame:
    """For each UTC date, evaluate a ridge model fitted on the examples whose label was `known_at` an earlier date.

    All nightly fits share one scan, since each only adds one day's moments to the previous cumulative moments.
    """
    rows = examples.rows.withColumn("epoch_day", F.unix_date(utc_date("timestamp")))
    moments_by_day = cumulative_moments(examples, F.unix_date(utc_date("known_at")))
    label_days = list(moments_by_day)
    unfitted_model = Model(estimator.key, examples.inputs, examples.horizon)
    nightly_models = []
    for (day,) in rows.select("epoch_day").distinct().collect():
        if num_prior_days := bisect_left(label_days, day):
            model = solve_ridge(
                unfitted_model,
                moments_by_day[label_days[num_prior_days - 1]],
                estimator.alpha,
            )
            nightly_models.append(
                model.to_arrow().to_pylist()[0]
                | {"epoch_day": day, "n_train": model.n_rows_train}
            )

    return (
        rows.join(
            create_local_df(rows.sparkSession, nightly_models, _NIGHTLY_MODEL),
            "epoch_day",
        )
        .withColumn(
            "predicted",
            snap_to_actual(predict_local_linear(examples.inputs), F.col("target")),
        )
        .groupBy(F.date_from_unix_date("epoch_day").alias("date"), "n_train")
        .agg(
            F.count("*").alias("n_test"),
            *fit_metrics(actual="target"),
            rmse(F.col("aqi") - F.col("target")).alias("persistence_rmse"),
        )
        .withColumn("r2", snap_to_actual(F.col("r2"), F.lit(0.0)))
    )


def measure_serving_skew(
    served: DataFrame, recomputed: DataFrame, model: Model
) -> DataFrame:
    """Measure the per-location skew between the feature rows `served` on arrival and the `recomputed` ones.

    Only pairs whose inputs differ are scored, since identical inputs give identical predictions.
    """
    inputs = list(dict.fromkeys(model.inputs))
    values = F.array(*inputs).cast("array<double>")
    served_values = F.col("then")
    recomputed_values = F.col("now")
    pairs = recomputed.select(*OBSERVATION_KEY, values.alias("now")).join(
        served.select(*OBSERVATION_KEY, values.alias("then")), OBSERVATION_KEY, "left"
    )
    for side in ("then", "now"):
        pairs = pairs.withColumns(
            {name: F.col(side)[index] for index, name in enumerate(inputs)}
        )
        pairs = pairs.withColumn(
            f"predicted_{side}", prediction(model, served_values != recomputed_values)
        )

    mismatches = F.zip_with(
        served_values,
        recomputed_values,
        lambda a, b: F.coalesce(F.abs(a - b) > NEGLIGIBLE, a.isNull() != b.isNull()),
    )
    is_scored = F.forall(F.concat(served_values, recomputed_values), F.isnotnull)
    distance = F.zeroifnull(F.abs(F.col("predicted_then") - F.col("predicted_now")))
    shift = F.when(is_scored, _zero_if_negligible(distance))
    skew = pairs.groupBy(*LOCATION_KEY).agg(
        F.count(served_values).alias("n_served"),
        F.count_if(served_values.isNull()).alias("n_unserved"),
        F.count_if(F.array_contains(mismatches, True)).alias("n_changed"),
        F.count(shift).alias("n_scored"),
        F.avg(shift).alias("mean_shift"),
        F.max(shift).alias("max_shift"),
        F.count_if(category("predicted_then") != category("predicted_now")).alias(
            "n_category_changes"
        ),
    )
    with _allow_copartitioned_joins(skew.sparkSession):
        return materialize(skew, "serving-skew")


@contextmanager
def _allow_copartitioned_joins(spark: SparkSession) -> Iterator[None]:
    """Temporarily let Spark join DataFrames co-partitioned by location without shuffling on the full join key."""
    previous_value = spark.conf.get(_NEEDS_WHOLE_KEY)
    spark.conf.set(_NEEDS_WHOLE_KEY, "false")
    try:
        yield
    finally:
        spark.conf.set(_NEEDS_WHOLE_KEY, previous_value)


def _zero_if_negligible(distance: Column) -> Column:
    return F.when(distance < NEGLIGIBLE, 0.0).otherwise(distance)
