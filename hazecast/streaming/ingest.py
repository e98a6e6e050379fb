"""Streaming jobs that upsert into a keyed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hazecast.operators.cleaning import nan_to_null
from hazecast.operators.features import build_features_per_response
from hazecast.operators.incremental import filter_after_watermark, get_stored_watermarks
from hazecast.schema import (
    FEATURE_SCHEMA,
    LOCATION_KEY,
    OBSERVATION_SCHEMA,
    build_schema,
)
from hazecast.sources import responses
from hazecast.sources.keyed_table import KeyedTable, TableSpec
from hazecast.storage import materialize
from hazecast.streaming.job import StreamJob
from hazecast.streaming.marks import WATERMARK_SCHEMA, with_high_watermark
from hazecast.streaming.state import LocationStateStore

OBSERVATION_TABLE = TableSpec(
    "observations",
    1,
    build_schema(OBSERVATION_SCHEMA, ingest_seq=LongType()),
    sequence="ingest_seq",
    description="The last arrival of every observation",
)
INGESTED_TABLE = TableSpec(
    "ingested_features",
    1,
    build_schema(FEATURE_SCHEMA, payload_id=LongType()),
    description="Feature rows with the response that supplied them",
)


class ObservationUpsert(StreamJob):
    """Upserts the latest record per key by `ingest_seq`. Idempotent and independent of batch order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable.get_or_create(spark, folder, OBSERVATION_TABLE)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(nan_to_null(batch_df))

    def result(self) -> DataFrame:
        return self.table.read()


class ResponseIngest(StreamJob):
    """Streaming version of the hourly ingest. Responses must arrive in ascending `payload_id` order.

    Each response is treated as one ingest call: features are computed from that response alone, and only rows
    after the watermark are stored.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable.get_or_create(spark, folder, INGESTED_TABLE)
        self.marks = LocationStateStore(self.folder / "marks", WATERMARK_SCHEMA)
        self.quarantine = self.folder / "quarantine"

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = responses.parse_and_quarantine_responses(
            batch_df, self.quarantine.path
        )
        new_features = build_new_features(parsed, self.marks.before(batch_id, parsed))
        self.table.upsert(new_features)
        self.marks.save(batch_id, get_stored_watermarks(new_features))

    def result(self) -> DataFrame:
        return self.table.read()


def build_new_features(parsed: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return each response's feature rows after the watermark, as advanced by earlier responses in the batch."""
    last_timestamps = responses.audit_responses(parsed).select(
        "payload_id", *LOCATION_KEY, F.col("last_timestamp").alias("timestamp")
    )
    response_watermarks = with_high_watermark(
        last_timestamps, "payload_id", watermarks
    ).select("payload_id", "mark")
    return materialize(
        filter_after_watermark(
            build_features_per_response(responses.flatten(parsed)).join(
                response_watermarks, "payload_id"
            )
        ),
        "new-rows",
    )
