"""Replay a stored log through a streaming job to backfill its state or test restart recovery."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from hazecast.jobs.drills import InjectedFailure
from hazecast.sources.exports import JSON_OPTIONS
from hazecast.sources.responses import stream_landed_responses
from hazecast.storage import Folder, create_scratch_dir
from hazecast.streaming.job import StreamJob

DEFAULT_BATCHES = 3


class ReplayFeed:
    """Splits a table into batches by consecutive ranges of `order` and moves them to a landing folder one at a time.

    Each batch is a folder with one file per input partition, which avoids a shuffle or coalesce.
    """

    def __init__(self, rows: DataFrame, order: str, n_batches: int = DEFAULT_BATCHES):
        self.spark = rows.sparkSession
        self.schema = rows.schema
        self.n_batches = n_batches
        folder = Folder(self.spark, create_scratch_dir(self.spark, "feed"))
        self._slices = folder / "slices"
        self._inbox = (folder / "inbox").create()

        quantiles = F.percentile_approx(
            order, [(i + 1) / n_batches for i in range(n_batches)], 100
        )
        upper_bounds = (
            rows.select(F.col(order).cast("double")).agg(quantiles).first()[0] or []
        )
        batch_index = sum(
            (
                (F.col(order).cast("double") > bound).cast("int")
                for bound in upper_bounds[:-1]
            ),
            F.lit(0),
        )
        self._write(rows.withColumn("slice", batch_index).write.partitionBy("slice"))

    def stream(self) -> DataFrame:
        return (
            self.spark.readStream.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(self._inbox.path)
        )

    def land(self, batch_index: int) -> None:
        staged_dir = self._slices / f"slice={batch_index}"
        if staged_dir.exists():
            staged_dir.rename_to(self._inbox / f"batch-{batch_index}")

    def _write(self, writer: DataFrameWriter) -> None:
        writer.parquet(self._slices.path, compression="zstd")


class ResponseReplayFeed(ReplayFeed):
    """Replays responses as JSON Lines in ascending `payload_id` order, matching the real source."""

    def __init__(self, responses: DataFrame, n_batches: int = DEFAULT_BATCHES):
        super().__init__(responses, "payload_id", n_batches)

    def stream(self) -> DataFrame:
        return stream_landed_responses(self.spark, self._inbox.path)

    def _write(self, writer: DataFrameWriter) -> None:
        writer.options(**JSON_OPTIONS).json(self._slices.path)


def replay(
    job: StreamJob, *feeds: ReplayFeed, interrupt_batch: int | None = None
) -> DataFrame:
    """Run `job` over the feeds and return its result, restarting from the checkpoint between batches.

    A failure is injected into `interrupt_batch` between writing its output and committing, so it runs twice.
    """
    for batch_index in range(max(feed.n_batches for feed in feeds)):
        for feed in feeds:
            feed.land(batch_index)
        streams = [feed.stream() for feed in feeds]
        if batch_index == interrupt_batch:
            _run_and_stop_before_commit(job, streams)
        job.start(*streams).awaitTermination()
    return job.result()


def _run_and_stop_before_commit(job: StreamJob, streams: list[DataFrame]) -> None:
    interrupted_batch_ids = []

    def inject_failure(batch_id: int) -> None:
        interrupted_batch_ids.append(batch_id)
        raise InjectedFailure(f"Batch {batch_id} is written but not recorded")

    try:
        job.start(*streams, after_batch=inject_failure).awaitTermination()
    except StreamingQueryException:
        if not interrupted_batch_ids:
            raise
