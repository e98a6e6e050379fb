"""Streaming tables for the dashboard. Readings may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from hazecast.functions.categories import label
from hazecast.functions.utc import utc_date, utc_midnight
from hazecast.operators.cleaning import is_clean
from hazecast.operators.reports import latest_arrival
from hazecast.schema import OBSERVATION_KEY, LOCATION_KEY, build_schema
from hazecast.sources.keyed_table import KeyedTable, TableSpec
from hazecast.streaming.job import StreamJob
from hazecast.streaming.state import LocationStateStore

AQI_READING_SCHEMA = build_schema(
    location_id=StringType(),
    timestamp=TimestampType(),
    ingest_seq=LongType(),
    aqi=LongType(),
)
CONTRIBUTIONS_TABLE = TableSpec(
    "contributions",
    1,
    AQI_READING_SCHEMA,
    sequence="ingest_seq",
    description="The index that each key's last arrival adds to its day, or null if that arrival is invalid",
)
DAILY_MEANS_TABLE = TableSpec(
    "daily_means",
    1,
    build_schema(
        location_id=StringType(),
        midnight=TimestampType(),
        n_rows=LongType(),
        mean_aqi=DoubleType(),
    ),
    key=("location_id", "midnight"),
    event_time="midnight",
    description="Each location's number of clean readings and their mean index, per UTC day",
)


class LatestObservations(StreamJob):
    """Serves the latest AQI per location from a streaming aggregation with one state row per location."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.served = LocationStateStore(
            self.folder / "latest", build_schema(AQI_READING_SCHEMA, label=StringType())
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        return latest_arrival(readings).withColumn("label", label("aqi"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.served.save(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.served.latest()


class DailyMeans(StreamJob):
    """Serves the daily mean AQI of clean readings per location.

    A correction must retract its key's previous contribution, regardless of age. Contributions are therefore stored
    in a table, and each micro-batch recomputes only the affected (location, day) pairs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.contributions = KeyedTable.get_or_create(
            spark, folder, CONTRIBUTIONS_TABLE
        )
        self.days = KeyedTable.get_or_create(spark, folder, DAILY_MEANS_TABLE)

    def prepare(self, readings: DataFrame) -> DataFrame:
        return readings.select(
            *OBSERVATION_KEY,
            "ingest_seq",
            F.when(is_clean(), F.col("aqi")).alias("aqi")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.contributions.upsert(batch_df)
        contributions = self.contributions.read(self.contributions.dates_of(batch_df))
        day_start = utc_midnight(utc_date("timestamp"))
        daily_key = [*LOCATION_KEY, "midnight"]
        affected_keys = (
            batch_df.withColumn("midnight", day_start).select(daily_key).distinct()
        )
        daily_groups = (
            contributions.withColumn("midnight", day_start)
            .join(affected_keys, daily_key, "left_semi")
            .groupBy(daily_key)
        )
        # Also upsert days with no clean rows, so a day whose last clean row was invalidated is still overwritten.
        self.days.upsert(
            daily_groups.agg(
                F.count("aqi").alias("n_rows"), F.avg("aqi").alias("mean_aqi")
            )
        )

    def result(self) -> DataFrame:
        daily_means = self.days.read().where(F.col("n_rows") > 0)
        return daily_means.select(
            *LOCATION_KEY, utc_date("midnight").alias("date"), "n_rows", "mean_aqi"
        )
