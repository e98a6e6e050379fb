"""Queries that replay the stored logs through a streaming job, with a restart between batches."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.plans.dataset import Dataset
from hazecast.storage import create_scratch_dir
from hazecast.streaming.dashboard import DailyMeans, LatestObservations
from hazecast.streaming.features import FeatureStream, ForecastStream
from hazecast.streaming.forecast_errors import ForecastErrors
from hazecast.streaming.ingest import ObservationUpsert, ResponseIngest
from hazecast.streaming.live import LiveForecastStream
from hazecast.streaming.marks import LateDataAudit
from hazecast.streaming.replay import ReplayFeed, ResponseReplayFeed, replay

_INDEX_ONLY = ("ingest_seq", "location_id", "timestamp", "aqi")


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows for all on-time readings."""
    return replay(
        FeatureStream(spark, create_scratch_dir(spark, "stream")),
        _build_readings_feed(spark, data_dir),
    )


def stream_direct_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion model's forecast from each on-time reading."""
    registry = Dataset(spark, data_dir).workspace(registry=True).registry()
    return replay(
        ForecastStream(spark, create_scratch_dir(spark, "stream"), registry),
        _build_readings_feed(spark, data_dir),
    )


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the watermark at its arrival and its status: `accepted`, `at_mark` or `late`."""
    return replay(
        LateDataAudit(spark, create_scratch_dir(spark, "stream")),
        _build_readings_feed(spark, data_dir, _INDEX_ONLY),
    )


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per key after a streaming upsert in which one batch is delivered twice."""
    job = ObservationUpsert(spark, create_scratch_dir(spark, "stream"))
    return replay(job, _build_readings_feed(spark, data_dir), interrupt_batch=1)


def stream_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table built by streaming the responses in arrival order."""
    response_feed = ResponseReplayFeed(Dataset(spark, data_dir).table("payloads"))
    return replay(
        ResponseIngest(spark, create_scratch_dir(spark, "stream")), response_feed
    )


def stream_landing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live service's labelled forecast for each response that adds rows to the feature table."""
    dataset = Dataset(spark, data_dir)
    job = LiveForecastStream(
        dataset.workspace(features=True, registry=True),
        create_scratch_dir(spark, "stream"),
    )
    return replay(job, ResponseReplayFeed(dataset.table("payloads")))


def stream_latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of the latest AQI and label per location."""
    return replay(
        LatestObservations(spark, create_scratch_dir(spark, "stream")),
        _build_readings_feed(spark, data_dir, _INDEX_ONLY),
    )


def stream_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of daily mean AQI per location, with all corrections applied."""
    return replay(
        DailyMeans(spark, create_scratch_dir(spark, "stream")),
        _build_readings_feed(spark, data_dir),
    )


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error for each published forecast hour that has a valid, on-time reading."""
    forecast_feed = ReplayFeed(
        Dataset(spark, data_dir).table("issued_forecasts"), "issued_at"
    )
    job = ForecastErrors(spark, create_scratch_dir(spark, "stream"))
    return replay(
        job, _build_readings_feed(spark, data_dir, _INDEX_ONLY), forecast_feed
    )


def _build_readings_feed(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("*",)
) -> ReplayFeed:
    return ReplayFeed(
        Dataset(spark, data_dir).table("readings").select(*columns), "ingest_seq"
    )
