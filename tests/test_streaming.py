"""Tests that streaming results are unaffected by micro-batch boundaries, redelivery and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hazecast.cli import main
from hazecast.frames import create_local_df
from hazecast.jobs.ingest import load_readings
from hazecast.operators.cleaning import get_latest_observations
from hazecast.operators.features import with_features
from hazecast.plans import streams_sql
from hazecast.plans.dataset import Dataset
from hazecast.plans.source_sql import PAYLOAD_AUDIT
from hazecast.sources.responses import land_responses
from hazecast.storage import Folder
from hazecast.streaming import features
from hazecast.streaming.dashboard import DailyMeans, LatestObservations
from hazecast.streaming.features import FeatureStream, ForecastStream
from hazecast.streaming.forecast_errors import ForecastErrors
from hazecast.streaming.ingest import ObservationUpsert, ResponseIngest
from hazecast.streaming.live import LiveForecastStream
from hazecast.streaming.marks import WATERMARK_SCHEMA, LateDataAudit
from hazecast.streaming.replay import ReplayFeed, replay
from hazecast.streaming.state import LocationStateStore
from tests.building import (
    column,
    get_file_mtimes,
    hour,
    item,
    make_reading,
    records,
    make_registry_entry,
    response,
    table,
)
from tests.comparing import assert_same_rows, run_sql


def deliver(job, batch_id: int, *batch_dfs) -> None:
    job.process(job.prepare(*batch_dfs), batch_id)


@pytest.mark.parametrize(
    ("job", "order", "sql"),
    [
        (FeatureStream, "ingest_seq", streams_sql.STREAM_FEATURES),
        (LateDataAudit, "ingest_seq", streams_sql.STREAM_LATE_DATA),
        (ObservationUpsert, "shuffled", streams_sql.STREAM_UPSERT),
        (LatestObservations, "shuffled", streams_sql.STREAM_LATEST_OBSERVATION),
        (DailyMeans, "shuffled", streams_sql.STREAM_DAILY_TREND),
    ],
    ids=["features", "late data", "upsert", "latest", "daily"],
)
def test_result_is_unaffected_by_batch_boundaries_and_replay(
    spark, tmp_path, awkward_data, job, order, sql
):
    readings_df = (
        Dataset(spark, awkward_data)
        .table("readings")
        .withColumn("shuffled", F.hash("ingest_seq"))
    )
    result_df = replay(
        job(spark, str(tmp_path)),
        ReplayFeed(readings_df, order, n_batches=4),
        interrupt_batch=2,
    )
    assert_same_rows(result_df, run_sql(awkward_data, sql))


def test_replayed_responses_are_stored_and_quarantined_once(
    spark, tmp_path, awkward_data
):
    job = ResponseIngest(spark, str(tmp_path))
    feed = ReplayFeed(
        Dataset(spark, awkward_data).table("payloads"), "payload_id", n_batches=2
    )
    assert_same_rows(
        replay(job, feed, interrupt_batch=1),
        run_sql(awkward_data, streams_sql.STREAM_PAYLOAD_INGEST),
    )
    rejected_sql = f"SELECT payload_id, status AS reason FROM ({PAYLOAD_AUDIT}) WHERE status NOT IN ('ok', 'empty')"
    quarantined_df = spark.read.parquet(job.quarantine.path).select(
        "payload_id", "reason"
    )
    assert_same_rows(quarantined_df, run_sql(awkward_data, rejected_sql))


def test_in_order_feature_stream_matches_batch_job_with_bounded_state(spark, tmp_path):
    readings_df = table(
        spark,
        "readings",
        [make_reading(i, i, 1 + i % 5, pm2_5=i / 3) for i in range(90)],
    )
    job = FeatureStream(spark, str(tmp_path))
    assert_same_rows(
        replay(job, ReplayFeed(readings_df, "ingest_seq")),
        with_features(get_latest_observations(readings_df)),
    )
    assert job.history.latest().count() == 24


def test_late_data_audit_deduplicates_across_batches(spark, tmp_path):
    job = LateDataAudit(spark, str(tmp_path))
    deliver(job, 0, table(spark, "readings", [make_reading(1, 10)]))
    next_readings = [
        make_reading(1, 10),
        make_reading(2, 9),
        make_reading(3, 10),
        make_reading(4, 11),
        make_reading(5, 0, location_id="b"),
    ]
    deliver(job, 1, table(spark, "readings", next_readings))
    assert column(job.result(), "status", "ingest_seq") == [
        "accepted",
        "late",
        "at_mark",
        "accepted",
        "accepted",
    ]


def test_redelivered_batch_does_not_overwrite_newer_data(spark, tmp_path):
    job = ObservationUpsert(spark, str(tmp_path))
    first_df, second_df = (
        table(spark, "readings", [make_reading(seq, 0, aqi)])
        for seq, aqi in [(1, 2), (2, None)]
    )
    for batch_id, batch_df in enumerate([first_df, second_df, first_df]):
        deliver(job, batch_id, batch_df)
    assert column(job.result(), "aqi") == [None]


def test_daily_mean_drops_day_when_correction_leaves_no_valid_rows(spark, tmp_path):
    job = DailyMeans(spark, str(tmp_path))
    deliver(
        job,
        0,
        table(spark, "readings", [make_reading(1, 0, 2), make_reading(2, 24, 4)]),
    )
    assert column(job.result(), "mean_aqi") == [2, 4]
    deliver(job, 1, table(spark, "readings", [make_reading(3, 0, 9)]))
    assert column(job.result(), "mean_aqi") == [4]


def test_forecasts_join_observations_regardless_of_arrival_order(spark, tmp_path):
    def make_batch(readings, forecast_hours):
        forecasts = [
            {
                "location_id": "a",
                "issued_at": hour(issue_hour),
                "timestamp": hour(target_hour),
                "predicted_aqi": 3.5,
            }
            for issue_hour, target_hour in forecast_hours
        ]
        return table(spark, "readings", readings), table(
            spark, "issued_forecasts", forecasts
        )

    job = ForecastErrors(spark, str(tmp_path))
    deliver(
        job, 0, *make_batch([make_reading(1, 0, 1)], [(-5, 0), (-5, 900), (-5, 901)])
    )
    for _ in range(2):
        deliver(
            job,
            1,
            *make_batch(
                [make_reading(2, 0, 5), make_reading(3, 900, 2)], [(-5, 0), (2000, 0)]
            ),
        )
    assert column(job.result(), "error", "issued_at", "timestamp") == [2.5, 1.5, 2.5]
    assert column(job.waiting.latest(), "timestamp") == [hour(901)]


def test_restart_uses_new_champion_without_rewriting_existing_forecasts(
    spark, workspace, tmp_path
):
    def promote_model(run_id: int, intercept: float) -> None:
        entry_df = table(
            spark,
            "model_registry",
            [make_registry_entry("aqi_champion_24h", 0, ["co"], intercept)],
        )
        workspace.registry().register(entry_df.withColumn("run_id", F.lit(run_id)))

    job = ForecastStream(spark, str(tmp_path / "stream"), workspace.registry())
    promote_model(1, 2.0)
    deliver(job, 0, table(spark, "readings", [make_reading(1, 0)]))
    promote_model(2, 4.0)
    deliver(job, 0, table(spark, "readings", [make_reading(1, 0)]))
    deliver(job, 1, table(spark, "readings", [make_reading(2, 1)]))
    assert [
        (row["version"], row["label"]) for row in records(job.result(), "timestamp")
    ] == [(1, "Fair"), (2, "Poor")]


@pytest.mark.parametrize("kind", [FeatureStream, LateDataAudit, LatestObservations])
def test_single_location_batch_does_not_window_or_rewrite_other_locations(
    spark, tmp_path, monkeypatch, kind
):
    job = kind(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    windowed_ids = set()

    def run_batch(readings) -> None:
        batch_df = table(spark, "readings", readings)
        batch_df.write.mode("append").parquet(input_dir)
        job.start(
            spark.readStream.schema(batch_df.schema).parquet(input_dir)
        ).awaitTermination()

    run_batch(
        [
            make_reading(seq, 0, location_id=location)
            for seq, location in enumerate("abcd")
        ]
    )
    mtimes_before = get_file_mtimes(tmp_path / "job")
    original_recent_history = features.recent_history
    monkeypatch.setattr(
        features,
        "recent_history",
        lambda df: windowed_ids.update(column(df, "location_id"))
        or original_recent_history(df),
    )
    run_batch([make_reading(9, 1, location_id="b")])
    written_paths = [
        path
        for path, _ in get_file_mtimes(tmp_path / "job").items() - mtimes_before.items()
        if path.suffix == ".parquet"
    ]
    assert (
        {
            location
            for path in written_paths
            for location in pq.read_table(path)["location_id"].to_pylist()
        }
        == {"b"}
        >= windowed_ids
    )
    assert set(column(job.result(), "location_id")) == set("abcd")


def test_state_is_consistent_across_compactions_and_repeated_saves(spark, tmp_path):
    state_store, expected = (
        LocationStateStore(
            Folder(spark, str(tmp_path)), WATERMARK_SCHEMA, fold_every=2
        ),
        {},
    )
    assert state_store.latest().isEmpty()
    for batch_id, locations in enumerate(["ab", "b", "c", "", "ac", "b"]):
        updates = {
            location: {"location_id": location, "mark": hour(batch_id)}
            for location in locations
        }
        batch_df = create_local_df(spark, updates.values(), WATERMARK_SCHEMA)
        for _ in range(2):
            previous_state = records(
                state_store.before(batch_id, batch_df), "location_id"
            )
            assert previous_state == [
                expected[location] for location in locations if location in expected
            ]
            state_store.save(batch_id, batch_df)
        expected |= updates
        assert records(state_store.latest(), "location_id") == list(expected.values())


def test_live_service_bootstraps_from_stored_table_and_publishes_once(
    spark, workspace, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    job = LiveForecastStream(workspace, f"{workspace.folder}/streams/live")
    load_readings(
        workspace, table(spark, "readings", [make_reading(i, i) for i in range(5)])
    )
    first_df = table(
        spark,
        "payloads",
        [response(1, [item(3), item(4)]), response(2, [item(4), item(5), item(6, 9)])],
    )
    land_responses(first_df, landing_dir)
    with pytest.raises(LookupError, match="no model named"):
        main(["serve", landing_dir, "--workspace", workspace.folder])

    workspace.registry().start_from(
        table(
            spark,
            "model_registry",
            [make_registry_entry("aqi_champion_24h", 1, ["co"], 6.5)],
        )
    )
    deliver(job, 0, first_df)
    main(["serve", landing_dir, "--workspace", workspace.folder])
    land_responses(
        table(
            spark,
            "payloads",
            [response(3, "<html>"), response(4, [item(6), item(7, co=None)])],
        ),
        landing_dir,
    )
    main(["serve", landing_dir, "--workspace", workspace.folder])

    published_df = job.result().select(
        "payload_id", "n_added", "aqi", "emoji", "forecast_aqi", "forecast_label"
    )
    assert sorted(map(tuple, published_df.collect())) == [
        (2, 2, 9, "🟣", 6, "Very Poor"),
        (4, 1, 3, "🟠", None, None),
    ]
    assert column(workspace.feature_table().read(), "aqi", "timestamp") == [3] * 6 + [
        9,
        3,
    ]
    assert column(
        spark.read.parquet(workspace.quarantine("responses")), "payload_id"
    ) == [3]


def test_cli_streams_landed_responses(spark, workspace, tmp_path):
    land_responses(
        table(spark, "payloads", [response(1, [item(0), item(1)])]),
        str(tmp_path / "landed"),
    )
    main(
        [
            "stream",
            "ingest",
            "--landed",
            str(tmp_path / "landed"),
            "--data",
            "",
            "--workspace",
            workspace.folder,
        ]
    )
    assert (
        ResponseIngest(spark, f"{workspace.folder}/streams/ingest").result().count()
        == 2
    )
