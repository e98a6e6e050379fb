"""Live service that ingests responses into the feature table and publishes labelled forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from hazecast.functions.categories import aqi_summary_columns
from hazecast.jobs.workspace import Workspace
from hazecast.models.forecasting import with_direct_forecast
from hazecast.operators.cleaning import keep_last
from hazecast.operators.incremental import get_stored_watermarks
from hazecast.schema import build_schema
from hazecast.sources.registry import load_model
from hazecast.sources.responses import parse_and_quarantine_responses
from hazecast.sources.series_ends import SeriesEnds
from hazecast.streaming.batch_log import BatchLog
from hazecast.streaming.ingest import build_new_features
from hazecast.streaming.job import StreamJob
from hazecast.streaming.marks import WATERMARK_SCHEMA
from hazecast.streaming.state import LocationStateStore

PUBLISHED_FORECAST_SCHEMA = build_schema(
    payload_id=LongType(),
    location_id=StringType(),
    n_added=LongType(),
    timestamp=TimestampType(),
    aqi=LongType(),
    label=StringType(),
    emoji=StringType(),
    version=IntegerType(),
    target_timestamp=TimestampType(),
    missing_inputs=BooleanType(),
    predicted_aqi=DoubleType(),
    forecast_aqi=LongType(),
    forecast_label=StringType(),
    forecast_emoji=StringType(),
)


class LiveForecastStream(StreamJob):
    """Upserts new rows into the workspace's feature table and publishes a forecast for every response that adds rows.

    Responses must arrive in ascending `payload_id` order. The first micro-batch initialises the watermarks from the
    table, after which this job must be its only writer. Scoring uses the latest champion model as of query start.
    """

    def __init__(self, workspace: Workspace, folder: str):
        super().__init__(workspace.spark, folder)
        self.workspace = workspace
        self.table = workspace.feature_table()
        # State version 0 holds the table's initial watermarks, so batch `n` is saved as version `n + 1`.
        self.marks = LocationStateStore(self.folder / "marks", WATERMARK_SCHEMA)
        self.forecasts = BatchLog(self.folder / "forecasts", PUBLISHED_FORECAST_SCHEMA)
        self.champion = None

    def prepare(self, responses: DataFrame) -> DataFrame:
        self.champion = load_model(self.workspace.registry().entries())
        return responses

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.marks.last_batch() < 0:
            self.table.recover()
            self.marks.save(
                0, get_stored_watermarks(SeriesEnds.newest_keys(self.table).rows)
            )
        parsed = parse_and_quarantine_responses(
            batch_df, self.workspace.quarantine("responses")
        )
        new_features = build_new_features(
            parsed, self.marks.before(batch_id + 1, parsed)
        )
        self.table.upsert(new_features)

        counts = new_features.groupBy("payload_id").agg(F.count("*").alias("n_added"))
        latest_features = keep_last(
            new_features, "timestamp", ["payload_id", "location_id"]
        ).join(counts, "payload_id")
        self.forecasts.deliver(
            batch_id,
            with_direct_forecast(latest_features, self.champion).withColumns(
                aqi_summary_columns()
            ),
        )
        self.marks.save(batch_id + 1, get_stored_watermarks(new_features))

    def result(self) -> DataFrame:
        return self.forecasts.read()
