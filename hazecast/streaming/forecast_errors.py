"""Errors of published forecasts, computed as soon as both the forecast and the observation are available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from hazecast.operators.cleaning import has_valid_index
from hazecast.operators.incremental import filter_after_watermark
from hazecast.schema import OBSERVATION_KEY, LOCATION_KEY, build_schema
from hazecast.sources.inputs import SCHEMAS
from hazecast.sources.keyed_table import KeyedTable, TableSpec
from hazecast.sources.snapshots import Snapshots
from hazecast.storage import materialize
from hazecast.streaming.dashboard import AQI_READING_SCHEMA
from hazecast.streaming.job import StreamJob
from hazecast.streaming.marks import WATERMARK_SCHEMA, advance, on_time

ISSUED_FORECAST_SCHEMA = SCHEMAS["issued_forecasts"]
OBSERVED_TABLE = TableSpec(
    "observed",
    1,
    AQI_READING_SCHEMA,
    description="The valid indexes that arrived on time",
)
ERROR_TABLE = TableSpec(
    "forecast_errors",
    1,
    build_schema(ISSUED_FORECAST_SCHEMA, aqi=LongType(), error=DoubleType()),
    key=("location_id", "issued_at", "timestamp"),
    description="Every forecast hour that has been observed, with prediction minus observation",
)


class ForecastErrors(StreamJob):
    """Joins a stream of readings with a stream of forecasts. Either side may arrive first, with unbounded delay.

    Without a time bound, a stream-stream join would keep both streams in executor state indefinitely. Instead,
    observations are stored in a table that is read by date, and a forecast row stays pending only until its
    location's watermark reaches it. By then, its on-time reading has either arrived or never will.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.marks = Snapshots(self.folder / "marks", WATERMARK_SCHEMA)
        self.waiting = Snapshots(self.folder / "waiting", ISSUED_FORECAST_SCHEMA)
        self.observed = KeyedTable.get_or_create(spark, folder, OBSERVED_TABLE)
        self.errors = KeyedTable.get_or_create(spark, folder, ERROR_TABLE)

    def prepare(self, readings: DataFrame, forecasts: DataFrame) -> DataFrame:
        predictions = forecasts.dropna(subset=["predicted_aqi"])
        return readings.select(*AQI_READING_SCHEMA.names).unionByName(
            predictions, allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        readings = batch_df.where(F.col("issued_at").isNull()).select(
            *AQI_READING_SCHEMA.names
        )
        forecasts = batch_df.where(F.col("issued_at").isNotNull()).select(
            *ISSUED_FORECAST_SCHEMA.names
        )

        previous_watermarks = self.marks.before(batch_id)
        self.observed.upsert(
            on_time(readings, previous_watermarks).where(has_valid_index())
        )
        watermarks = self.marks.save(batch_id, advance(previous_watermarks, readings))

        pending_forecasts = (
            self.waiting.before(batch_id).unionByName(forecasts).distinct()
        )
        pending_with_watermark = materialize(
            pending_forecasts.join(watermarks, LOCATION_KEY, "left"), "unpaired"
        )
        due_forecasts = pending_with_watermark.where(
            F.col("timestamp") <= F.col("mark")
        )
        matched_forecasts = due_forecasts.join(
            self.observed.read(self.observed.dates_of(due_forecasts)), OBSERVATION_KEY
        )
        self.errors.upsert(
            matched_forecasts.withColumn("error", F.col("predicted_aqi") - F.col("aqi"))
        )
        self.waiting.save(batch_id, filter_after_watermark(pending_with_watermark))

    def result(self) -> DataFrame:
        return self.errors.read()
