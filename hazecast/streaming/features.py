"""Streaming feature computation and forecasting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from hazecast.functions.categories import label
from hazecast.models.forecasting import with_direct_forecast
from hazecast.operators.features import compute_incremental_features, recent_history
from hazecast.operators.incremental import get_stored_watermarks
from hazecast.schema import FEATURE_SCHEMA, build_schema
from hazecast.sources.registry import ModelRegistry, load_model
from hazecast.storage import materialize
from hazecast.streaming.batch_log import BatchLog
from hazecast.streaming.job import StreamJob
from hazecast.streaming.marks import on_time
from hazecast.streaming.state import LocationStateStore

HISTORY = build_schema(
    location_id=StringType(),
    timestamp=TimestampType(),
    aqi=LongType(),
    pm2_5=DoubleType(),
)
FORECAST = build_schema(
    location_id=StringType(),
    timestamp=TimestampType(),
    target_timestamp=TimestampType(),
    version=IntegerType(),
    missing_inputs=BooleanType(),
    predicted_aqi=DoubleType(),
    label=StringType(),
)


class FeatureStream(StreamJob):
    """Emits a feature row for every on-time reading.

    The state holds the last 24 rows per location. These feed the lags and rolling means after a gap of any length,
    and their latest timestamp is the location's watermark. A micro-batch uses only the state of its own locations.
    """

    output_schema = FEATURE_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.history = LocationStateStore(self.folder / "history", HISTORY)
        self.output = BatchLog(self.folder / "output", self.output_schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        history = materialize(self.history.before(batch_id, batch_df), "history")
        on_time_readings = materialize(
            on_time(batch_df, get_stored_watermarks(history)), "on-time"
        )
        self.output.deliver(
            batch_id,
            self.output_rows(compute_incremental_features(history, on_time_readings)),
        )
        self.history.save(
            batch_id,
            recent_history(
                history.unionByName(on_time_readings.select(*HISTORY.names))
            ),
        )

    def output_rows(self, features: DataFrame) -> DataFrame:
        return features

    def result(self) -> DataFrame:
        return self.output.read()


class ForecastStream(FeatureStream):
    """Scores the on-time readings in each micro-batch, using the latest champion model as of query start."""

    output_schema = FORECAST

    def __init__(self, spark: SparkSession, folder: str, registry: ModelRegistry):
        super().__init__(spark, folder)
        self.registry = registry
        self.champion = None

    def prepare(self, readings: DataFrame) -> DataFrame:
        self.champion = load_model(self.registry.entries())
        return readings

    def output_rows(self, features: DataFrame) -> DataFrame:
        return with_direct_forecast(features, self.champion).withColumn(
            "label", label("predicted_aqi")
        )
