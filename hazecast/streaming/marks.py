"""Per-location high watermarks for a stream of readings that arrive in ascending `ingest_seq` order.

A reading is on time if its timestamp is later than that of every previous reading for its location. There is no
grace period, and one location's progress never makes another's readings late.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from hazecast.operators.cleaning import keep_first, nan_to_null
from hazecast.operators.incremental import filter_after_watermark, get_stored_watermarks
from hazecast.operators.ordered import Layout, with_preceding_max
from hazecast.schema import OBSERVATION_KEY, LOCATION_KEY, build_schema
from hazecast.storage import materialize
from hazecast.streaming.batch_log import BatchLog
from hazecast.streaming.job import StreamJob
from hazecast.streaming.state import LocationStateStore

WATERMARK_SCHEMA = build_schema(location_id=StringType(), mark=TimestampType())
LATE_DATA_AUDIT_SCHEMA = build_schema(
    ingest_seq=LongType(),
    location_id=StringType(),
    timestamp=TimestampType(),
    mark=TimestampType(),
    status=StringType(),
)


def with_high_watermark(
    df: DataFrame, order_col: str, watermarks: DataFrame, layout: Layout | None = None
) -> DataFrame:
    """Add `mark`, the greater of the location's stored watermark and its maximum preceding timestamp in the batch."""
    running_max_df = with_preceding_max(
        df, LOCATION_KEY, order_col, "in_batch", F.col("timestamp"), layout
    )
    return (
        running_max_df.join(watermarks, LOCATION_KEY, "left")
        .withColumn("mark", F.greatest("mark", "in_batch"))
        .drop("in_batch")
    )


def on_time(
    readings: DataFrame, watermarks: DataFrame, layout: Layout | None = None
) -> DataFrame:
    """Return the batch's on-time readings.

    Only the first record per key can be on time, so duplicates are dropped before any shuffle.
    """
    return nan_to_null(
        filter_after_watermark(
            with_high_watermark(
                keep_first(readings, "ingest_seq"), "ingest_seq", watermarks, layout
            )
        )
    )


def advance(watermarks: DataFrame, df: DataFrame) -> DataFrame:
    """Advance each location's watermark to its latest timestamp in `df`, if that is later."""
    return (
        watermarks.unionByName(get_stored_watermarks(df))
        .groupBy(*LOCATION_KEY)
        .agg(F.max("mark").alias("mark"))
    )


class LateDataAudit(StreamJob):
    """Classifies every reading as `accepted`, `at_mark` or `late`, and records the watermark at its arrival."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.marks = LocationStateStore(
            self.folder / "marks", build_schema(WATERMARK_SCHEMA, last_seq=LongType())
        )
        self.verdicts = BatchLog(self.folder / "verdicts", LATE_DATA_AUDIT_SCHEMA)

    def prepare(self, readings: DataFrame) -> DataFrame:
        return readings.select("ingest_seq", *OBSERVATION_KEY)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        watermarks = materialize(self.marks.before(batch_id, batch_df), "marks")
        # `ingest_seq` is ascending, so a row at or below the location's `last_seq` is a duplicate.
        is_new_record = F.col("last_seq").isNull() | (
            F.col("ingest_seq") > F.col("last_seq")
        )
        new_records = with_high_watermark(
            batch_df.distinct(), "ingest_seq", watermarks
        ).where(is_new_record)
        self.verdicts.deliver(
            batch_id, new_records.withColumn("status", _arrival_status())
        )
        candidate_watermarks = batch_df.withColumnsRenamed(
            {"timestamp": "mark", "ingest_seq": "last_seq"}
        ).unionByName(watermarks)
        updated_watermarks = candidate_watermarks.groupBy(*LOCATION_KEY).agg(
            F.max("mark").alias("mark"), F.max("last_seq").alias("last_seq")
        )
        self.marks.save(batch_id, updated_watermarks)

    def result(self) -> DataFrame:
        return self.verdicts.read()


def _arrival_status() -> Column:
    timestamp = F.col("timestamp")
    watermark = F.col("mark")
    return (
        F.when(timestamp < watermark, "late")
        .when(timestamp == watermark, "at_mark")
        .otherwise("accepted")
    )
