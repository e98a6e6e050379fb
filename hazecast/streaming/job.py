"""Base class for streaming jobs with a working folder, a checkpoint and idempotent micro-batch processing.

Spark's watermark is global to the stream, so it can't track progress per location, and `applyInPandasWithState`
sends all of a location's rows in a batch to one Python task. State is therefore stored in a table and joined to
each micro-batch, and streams use the same pre-aggregating operators as the batch jobs.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazecast.storage import Folder, scratch_scope


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and output in one shared folder.

    On restart, Spark replays the uncommitted micro-batch with the same ID. `process` is idempotent, which gives
    exactly-once output.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        after_batch: Callable[[int], None] | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        `every` is the trigger interval. If omitted, the query processes all available data and stops.
        `after_batch` is called with each batch ID after the output is written but before the batch is committed.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.process(batch_df, batch_id)
            if after_batch:
                after_batch(batch_id)

        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        ).start()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are passed to `process`. Called on every query start."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the output and state for one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""
