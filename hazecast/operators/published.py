"""Daily aggregation, latest-forecast selection and accuracy metrics for published hourly forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.categories import category
from hazecast.functions.metrics import error_metrics
from hazecast.functions.utc import hours_between, utc_date
from hazecast.operators.cleaning import nan_to_null
from hazecast.schema import OBSERVATION_KEY, LOCATION_KEY


def deduplicate_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Replace NaN predictions with null and drop duplicate forecast rows."""
    return nan_to_null(forecasts_df).distinct()


def aggregate_daily_forecasts(
    hourly_df: DataFrame, group_cols: Sequence[str] = LOCATION_KEY
) -> DataFrame:
    """Average predictions by group and UTC date. Partial days are included, so 72 hours usually span four dates."""
    return hourly_df.groupBy(*group_cols, utc_date("timestamp").alias("date")).agg(
        F.count("*").alias("n_hours"), F.avg("predicted_aqi").alias("predicted_aqi")
    )


def get_latest_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Return each location's most recently issued forecast, which supersedes earlier ones even if it is shorter."""
    recency_rank = F.rank().over(
        Window.partitionBy(*LOCATION_KEY).orderBy(F.desc("issued_at"))
    )
    return (
        forecasts_df.withColumn("recency", recency_rank)
        .where(F.col("recency") == 1)
        .drop("recency")
    )


def compute_accuracy_by_lead_time(
    forecasts_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Compute error metrics and category matches against observations, by lead time rounded up to whole hours."""
    valid_forecasts_df = forecasts_df.where(
        F.col("predicted_aqi").isNotNull() & (F.col("timestamp") > F.col("issued_at"))
    )
    lead_hours = F.ceil(hours_between("issued_at", "timestamp")).cast("int")
    return (
        valid_forecasts_df.join(observations_df, OBSERVATION_KEY)
        .groupBy(lead_hours.alias("lead_hours"))
        .agg(
            *error_metrics(F.col("predicted_aqi") - F.col("aqi")),
            F.count_if(category("predicted_aqi") == F.col("aqi")).alias("n_hits"),
        )
    )
