"""A persistent cache of parsed responses, so the hourly ingest never reparses a response body."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from hazecast.frames import conform_to_schema, create_empty_df
from hazecast.functions.utc import timestamp_literal
from hazecast.operators.incremental import overlap_start
from hazecast.schema import LOCATION_KEY, build_schema
from hazecast.sources.responses import (
    BODY,
    time_range_columns,
    flatten_deduplicated_items,
    deduplicate_responses,
    parse_and_quarantine_responses,
)
from hazecast.storage import Folder, materialize

PARSED_RESPONSE_SCHEMA = build_schema(
    payload_id=LongType(),
    location_id=StringType(),
    status=StringType(),
    first_timestamp=TimestampType(),
    last_timestamp=TimestampType(),
    items=BODY["list"].dataType,
)


class ParsedResponseTable:
    """An append-only table with one row per response. If lost, it can be rebuilt from the raw responses."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)

    def read(self) -> DataFrame:
        if not self.folder.exists():
            return create_empty_df(self.spark, PARSED_RESPONSE_SCHEMA)
        return self.spark.read.schema(PARSED_RESPONSE_SCHEMA).parquet(self.folder.path)

    def take_in(self, responses: DataFrame, quarantine_folder: str) -> None:
        """Parse and append responses with new ids, regardless of arrival order. Rejected responses are quarantined."""
        new_ids_df = (
            responses.select("payload_id")
            .distinct()
            .join(self.read(), "payload_id", "left_anti")
        )
        if (new_df := _filter_by_ids(responses, new_ids_df)) is not None:
            parsed_df = deduplicate_responses(
                parse_and_quarantine_responses(new_df, quarantine_folder)
            )
            self.folder.append_parquet(
                conform_to_schema(
                    parsed_df.withColumns(time_range_columns()), PARSED_RESPONSE_SCHEMA
                ).write
            )

    def items_near(self, watermarks_df: DataFrame, as_of: datetime) -> DataFrame:
        """Return the items of responses that overlap their location's fetch range, with its watermark (`mark`).

        Overlap is based on item timestamps, never on the requested range or the fetch time.
        """
        overlaps = (F.col("last_timestamp") > overlap_start()) & (
            F.col("first_timestamp") <= timestamp_literal(as_of)
        )
        joined_df = self.read().join(
            watermarks_df.select(*LOCATION_KEY, "mark"), LOCATION_KEY
        )
        overlapping_df = _filter_by_ids(
            self.read(), joined_df.where(overlaps).select("payload_id", "mark")
        )
        return flatten_deduplicated_items(
            joined_df.limit(0) if overlapping_df is None else overlapping_df, "mark"
        )


def _filter_by_ids(responses: DataFrame, ids_df: DataFrame) -> DataFrame | None:
    """Join `responses` to a small id set, or return None if it is empty. The range filter prunes older row groups."""
    ids_df = materialize(ids_df, "response-ids")
    min_id, max_id = ids_df.agg(F.min("payload_id"), F.max("payload_id")).first()
    return (
        None
        if min_id is None
        else responses.where(F.col("payload_id").between(min_id, max_id)).join(
            ids_df, "payload_id"
        )
    )
