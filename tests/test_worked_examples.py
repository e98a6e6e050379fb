"""Query tests on small synthetic inputs, with expected results calculated by hand instead of by SQL."""

import math
from datetime import date

import pytest

from hazecast.plans import imports, quality, reports, upkeep
from hazecast.plans.dataset import Dataset
from tests.building import hour, item, make_reading, records, response, write_tables


@pytest.fixture
def result(spark, tmp_path, workspace, monkeypatch):
    """Provide a function that runs a query on the given tables in the test's workspace and returns sorted rows."""
    monkeypatch.setattr(Dataset, "workspace", lambda _: workspace)

    def run_query(query, *args, **tables) -> list[tuple]:
        return collect_sorted_rows(
            query(spark, write_tables(tmp_path / "data", **tables), *args)
        )

    return run_query


def collect_sorted_rows(df) -> list[tuple]:
    return [tuple(row.values()) for row in records(df, *df.columns)]


def make_file_records(
    file_name: str, *location_contents: tuple[str, str | None]
) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "location_id": location,
            "file_name": file_name,
            "content": content,
        }
        for file_id, (location, content) in enumerate(location_contents)
    ]


def test_late_corrections(result):
    readings = [
        make_reading(1, 0),
        make_reading(2, 1, co=math.nan),
        make_reading(3, 3),
        make_reading(4, 4, no=None),
    ]
    items = [item(0), item(1, co=None), item(2, 4), item(3, 5, o3=2), item(4), item(5)]
    payloads = [
        response(2, items),
        response(1, [item(0, 1)]),
        response(3, [item(0)], "unstored"),
    ]
    assert result(upkeep.late_corrections, readings=readings, payloads=payloads) == [
        ("a", hour(2), "missing", [], None, 4),
        ("a", hour(3), "corrected", ["o3", "aqi"], 3, 5),
        ("a", hour(4), "corrected", ["no"], 3, 3),
    ]


def test_batch_status(result):
    fetched_hours = {
        "a": [176, 177, 200, 201, 201, 210, 211],
        "b": [199],
        "c": [176],
        "d": [42, 43],
    }
    tables = {
        "locations": [{"location_id": location} for location in fetched_hours],
        "readings": [make_reading(1, 200, None, location) for location in "abc"],
        "payloads": [
            response(ord(location), list(map(item, hours)), location)
            for location, hours in fetched_hours.items()
        ],
    }
    assert result(upkeep.batch_status, hour(210), **tables) == [
        ("a", hour(200), 4, 2, "new_rows", hour(210)),
        ("b", hour(200), 1, 0, "nothing_new", hour(200)),
        ("c", hour(200), 0, 0, "no_data", hour(200)),
        ("d", hour(42), 2, 1, "new_rows", hour(43)),
    ]


def test_series_gaps(result):
    aqi_by_hour = {-3: 9, 0: 3, 1: 3, 2: None, 3: 0, 4: 3, 5.5: 3, 6.5: 3, 9: 9}
    readings = [
        make_reading(seq, hour_offset, aqi)
        for seq, (hour_offset, aqi) in enumerate(aqi_by_hour.items())
    ]
    assert result(quality.series_gaps, readings=readings) == [
        ("a", hour(1), hour(4), 3.0, 2),
        ("a", hour(4), hour(5.5), 1.5, 0),
    ]


def test_location_ranking(result):
    aqi_by_location = {
        "a": [2, 3],
        "b": [1, 4, 2, 3],
        "c": [5] + [1] * 720,
        "d": [4, 9],
        "e": [0],
    }
    readings = [
        make_reading(i, i, aqi, location)
        for location, series in aqi_by_location.items()
        for i, aqi in enumerate(series)
    ]
    assert result(reports.location_ranking, readings=readings) == [
        ("a", 2, hour(1), 2.5, "Fair", 2),
        ("b", 4, hour(3), 2.5, "Fair", 2),
        ("c", 720, hour(720), 1.0, "Good", 4),
        ("d", 1, hour(0), 4.0, "Poor", 1),
    ]


def test_run_artifacts_scan(result):
    metrics_json = '{"best_model_key": "rf", "rmse": 1.5, "mae": null, "horizon_hours": "24", "n_rows_train": 7}'
    artifact_files = make_file_records(
        "metrics.json",
        ("a", metrics_json),
        ("b", metrics_json),
        ("b", metrics_json[:-1]),
        ("c", "{}"),
    )
    artifact_files += make_file_records(
        "feature_cols.json", ("a", "[]"), ("b", '["no", "co"]')
    )
    locations = [{"location_id": location} for location in "abc"]
    assert result(
        imports.run_artifacts_scan, locations=locations, artifact_files=artifact_files
    ) == [
        ("a", True, "rf", "aqi_champion_24h", 1.5, None, 0.0, None, 7, None),
        ("b", False, *[None] * 7, ["no", "co"]),
        ("c", False, *[None] * 8),
    ]


def test_validation_csv_scan_parses_valid_lines_and_quarantines_invalid(
    spark, workspace, result
):
    content = "2024-01-01,0,0,0\r\n2024-01-02, 1.5 ,nan,9\r\n\n2024-02-30,1,1,0\n2024-01-03,1,1\n2024-01-04,,2,1e0"
    artifact_files = make_file_records(
        "last_split_predictions_daily.csv", ("a", content), ("b", None)
    )
    assert result(imports.validation_csv_scan, artifact_files=artifact_files) == [
        ("a", date(2024, 1, 2), 1.5, None, 9.0),
        ("a", date(2024, 1, 4), None, 2.0, 1.0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(workspace.quarantine("validation")).select(
            "location_id", "line", "reason"
        )
    ) == [
        ("a", "2024-01-03,1,1", "wrong_field_count"),
        ("a", "2024-02-30,1,1,0", "unreadable_date"),
    ]


def test_text_import_loads_valid_rows_and_quarantines_invalid_keys(
    spark, workspace, result
):
    raw_rows = [
        ("a", "2024-04-20 00:00:00", "1", "1"),
        ("a", "2024-04-20T02:00:00+02:00", "7,5", " 2.5 "),
        ("a", "2024-04-20 01:00:00", "1", "1"),
        ("a", "2024-04-20 01:00:00", "-1", "1"),
        ("a", "2024-04-20 02:00:00", "1", "5.5"),
        ("", "2024-04-20", "1", "1"),
        ("a", "20/04/2024", "1 µg", "1"),
    ]
    columns = ["location_id", "timestamp", "co", "aqi"]
    rows = [
        {"row_id": row_id} | dict(zip(columns, row, strict=True))
        for row_id, row in enumerate(raw_rows)
    ]
    assert result(imports.text_import, text_readings=rows * 2) == [
        (hour(0), "a", *[None] * 8, 2.5, 1)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(workspace.quarantine("text_readings")).select(
            *columns, "reason"
        )
    ) == [
        (*raw_rows[5], "no_location"),
        (*raw_rows[6], "unreadable_timestamp"),
    ]
