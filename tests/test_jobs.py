"""Tests for scheduled jobs: table writes, exports and idempotency."""

import csv
from pathlib import Path

import pytest

from hazecast.cli import main
from hazecast.jobs.backfill import EmptyBackfillError, backfill
from hazecast.jobs.ingest import ingest_hourly, load_readings, repair_late_values
from hazecast.jobs.source_check import check_source
from hazecast.operators.cleaning import get_latest_observations
from hazecast.operators.features import recent_history, with_features
from hazecast.plans import sql_parts as sql
from hazecast.plans.dataset import AS_OF, Dataset
from hazecast.plans.upkeep_sql import INCREMENTAL_REFRESH
from hazecast.schema import MODEL_INPUTS
from hazecast.sources import responses
from hazecast.sources.responses import land_responses
from hazecast.streaming.features import FeatureStream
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
from tests.comparing import assert_same_rows, run_sql, to_pandas


def aqi_at(hour_offset: int) -> int:
    return 1 + hour_offset % 5


def make_readings(spark, hours):
    return table(
        spark,
        "readings",
        [make_reading(h, h, aqi_at(h), pm2_5=float(h)) for h in hours],
    )


def make_responses(spark, hours):
    valid_response = response(1, [item(h, aqi_at(h), pm2_5=h) for h in hours])
    return table(
        spark,
        "payloads",
        [valid_response, response(2, "<html>"), response(2, "<html>")],
    )


def build_expected_features(spark, hours):
    return with_features(get_latest_observations(make_readings(spark, hours)))


def read_csv_rows(folder: Path) -> list[dict]:
    return [
        row
        for part in folder.glob("part-*")
        for row in csv.DictReader(part.read_text().splitlines(keepends=True))
    ]


@pytest.fixture
def locations(spark):
    return table(spark, "locations", [{"location_id": "a", "lat": 0.0, "lon": 0.0}])


@pytest.mark.parametrize("context", ["overlap", "stored"])
def test_ingest_is_incremental_and_idempotent(spark, workspace, locations, context):
    load_readings(workspace, make_readings(spark, range(40)))
    assert (
        ingest_hourly(
            workspace, locations, make_responses(spark, range(60)), hour(49), context
        )
        == 10
    )
    assert_same_rows(
        workspace.feature_table().read(), build_expected_features(spark, range(50))
    )

    mtimes_before = get_file_mtimes(workspace.folder)
    assert (
        ingest_hourly(
            workspace, locations, make_responses(spark, range(60)), hour(49), context
        )
        == 0
    )
    assert get_file_mtimes(workspace.folder) == mtimes_before
    quarantined = records(spark.read.parquet(workspace.quarantine("responses")))
    assert [(row["payload_id"], row["reason"], row["body"]) for row in quarantined] == [
        (2, "malformed", "<html>")
    ]


def test_ingest_parses_each_response_once_and_uses_only_item_timestamps(
    spark, workspace, locations, monkeypatch
):
    parsed_ids = []
    original_parse = responses.parse_responses
    monkeypatch.setattr(
        responses,
        "parse_responses",
        lambda df: parsed_ids.append(column(df, "payload_id")) or original_parse(df),
    )
    payloads = [response(5, [item(h) for h in range(10)]), response(6, "<html>")]
    assert (
        ingest_hourly(workspace, locations, table(spark, "payloads", payloads), hour(4))
        == 5
    )
    assert (
        ingest_hourly(workspace, locations, table(spark, "payloads", payloads), hour(6))
        == 2
    )
    payloads.append(
        response(1, [item(10), item(11)]) | {"end_ts": 0, "fetched_at": hour(-900)}
    )
    assert (
        ingest_hourly(
            workspace, locations, table(spark, "payloads", payloads), hour(20)
        )
        == 5
    )
    assert parsed_ids == [[5, 6], [1]]


def test_late_data_repair_matches_full_rebuild(spark, workspace):
    load_readings(workspace, make_readings(spark, [h for h in range(100) if h != 30]))
    assert (
        repair_late_values(workspace, make_responses(spark, range(20, 40))).count()
        == 25
    )
    assert_same_rows(
        workspace.feature_table().read(), build_expected_features(spark, range(100))
    )


def test_backfill_overwrites_exports_and_is_idempotent(spark, workspace):
    workspace.registry().start_from(
        table(
            spark,
            "model_registry",
            [make_registry_entry("aqi_champion_24h", 1, ["co"], 2.0)],
        )
    )
    backfill(workspace, make_responses(spark, range(48)), hour(47))
    mtimes_before = get_file_mtimes(f"{workspace.folder}/tables")
    backfill(workspace, make_responses(spark, range(48)), hour(47))
    assert get_file_mtimes(f"{workspace.folder}/tables") == mtimes_before
    export_dir = Path(workspace.folder, "exports/forecast")
    assert len(read_csv_rows(export_dir / "hourly.csv")) == 72
    assert [
        (row["n_hours"], row["predicted_aqi"])
        for row in read_csv_rows(export_dir / "daily.csv")
    ] == [("24", "2.0")] * 3
    with pytest.raises(EmptyBackfillError):
        backfill(workspace, make_responses(spark, range(48)), hour(500), days=2)


def test_source_check_reports_missing_key(spark, workspace):
    incomplete_item = item(9)
    del incomplete_item["components"]["so2"]
    bodies = [
        [item(h, so2=None) for h in range(7)],
        [item(8), incomplete_item],
        "{}",
        [],
    ]
    report = check_source(
        workspace,
        table(spark, "payloads", [response(*pair) for pair in enumerate(bodies)]),
        hour(9),
    )
    assert column(report.responses, "status", "payload_id") == [
        "ok",
        "missing_key",
        "missing_key",
        "empty",
    ]
    quarantined_df = spark.read.parquet(workspace.quarantine("strict_responses"))
    assert column(quarantined_df, "detail", "payload_id") == ["components.so2", "list"]
    assert column(report.preview, "position") == [0, 1, 2, 3, 4]
    assert column(report.columns.where("n_missing = 7"), "column_name") == ["so2"]


def test_cli_ingests_landed_responses(spark, workspace, tmp_path, awkward_data):
    land_responses(
        Dataset(spark, awkward_data).table("payloads"), str(tmp_path / "landed")
    )
    common_args = ["--data", awkward_data, "--workspace", workspace.folder]
    main(["load", *common_args])
    main(
        [
            "ingest",
            *common_args,
            "--landed",
            str(tmp_path / "landed"),
            "--as-of",
            "2024-05-01T02:00+02:00",
        ]
    )
    assert_same_rows(
        workspace.feature_table().read(), run_sql(awkward_data, INCREMENTAL_REFRESH)
    )


def test_cli_writes_named_query_output(spark, tmp_path, awkward_data):
    main(
        [
            "query",
            "clean_readings",
            "--data",
            awkward_data,
            "--output",
            str(tmp_path / "clean"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "clean")),
        run_sql(awkward_data, sql.CLEAN_OBSERVATIONS),
    )


def test_cli_resumes_stream(spark, workspace, tmp_path):
    for hours in (range(20), range(20, 40)):
        make_readings(spark, hours).write.mode("append").parquet(
            str(tmp_path / "readings.parquet")
        )
        main(
            [
                "stream",
                "features",
                "--data",
                str(tmp_path),
                "--workspace",
                workspace.folder,
            ]
        )
    assert_same_rows(
        FeatureStream(spark, f"{workspace.folder}/streams/features").result(),
        build_expected_features(spark, range(40)),
    )
