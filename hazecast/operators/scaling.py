"""Feature standardisation using statistics from the training split only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.operators.examples import TrainingSet
from hazecast.operators.folds import Fold
from hazecast.schema import OBSERVATION_KEY

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
MIN_STDDEV = 1e-9


def standardise(training_set: TrainingSet, fold: Fold) -> DataFrame:
    """Centre and scale all examples' features using the fold's training statistics, and add a `split` column.

    Uses the population standard deviation, whereas MLlib's `StandardScaler` uses the sample standard deviation.
    """
    stats_df = training_set.rows.where(fold.trains_on()).selectExpr(
        *(
            f"struct(avg(`{name}`), stddev_pop(`{name}`))"
            for name in training_set.inputs
        )
    )
    scaled_columns = [
        ((F.col(name) - mean) / (stddev if stddev >= MIN_STDDEV else 1.0)).alias(name)
        for name, (mean, stddev) in zip(
            training_set.inputs, stats_df.first(), strict=True
        )
    ]
    split = F.when(fold.trains_on(), "train").otherwise("test")
    return training_set.rows.select(
        *OBSERVATION_KEY, split.alias("split"), *scaled_columns
    )
