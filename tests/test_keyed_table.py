"""Tests for KeyedTable upserts: results, which files are rewritten, and failure recovery."""

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import LongType, StringType, TimestampType

from hazecast.frames import create_local_df
from hazecast.schema import build_schema
from hazecast.sources import keyed_table
from hazecast.sources.keyed_table import KeyedTable, TableSpec, IncompleteUpsertError
from hazecast.sources.retries import RetryPolicy
from tests.building import get_file_mtimes, hour, records

SPEC = TableSpec(
    "values",
    1,
    build_schema(location_id=StringType(), timestamp=TimestampType(), value=LongType()),
)


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable.get_or_create(spark, str(tmp_path), SPEC)
    table.retries = RetryPolicy(pause_seconds=0)
    upsert(table, {0: 1, 1: 2, 24: 3})
    return table


def upsert(table: KeyedTable, values) -> None:
    pairs = values.items() if isinstance(values, dict) else values
    rows = [
        {"location_id": "a", "timestamp": hour(h), "value": value} for h, value in pairs
    ]
    table.upsert(create_local_df(table.spark, rows, SPEC.schema))


def values(table: KeyedTable) -> list:
    return [row["value"] for row in records(table.read(), "timestamp")]


def inject_failures(
    monkeypatch, method: str, errors: list[Exception], after_effect: bool = False
) -> None:
    original = getattr(KeyedTable, method)

    def failing_method(*args):
        if not errors:
            return original(*args)
        if after_effect:
            original(*args)
        raise errors.pop()

    monkeypatch.setattr(KeyedTable, method, failing_method)


def test_upsert_replaces_entire_rows_and_rewrites_only_changed_partitions(
    table, tmp_path
):
    second_day_mtimes = get_file_mtimes(
        tmp_path / "values/v1/data/event_date=2024-04-21"
    )
    upsert(table, {1: None, 2: 4, 24: 3, 25: 5})
    assert values(table) == [1, None, 4, 3, 5]
    assert (
        second_day_mtimes
        and second_day_mtimes.items() <= get_file_mtimes(tmp_path).items()
    )


def test_update_rewrites_only_affected_file_once(table, tmp_path):
    def get_parquet_files_by_inode() -> dict[int, Path]:
        return {path.stat().st_ino: path for path in tmp_path.rglob("*.parquet")}

    upsert(table, {2: 4, 3: 5})
    upsert(table, {4: 6})
    files_before = get_parquet_files_by_inode()
    upsert(table, {2: 40, 4: 6})
    files_after = get_parquet_files_by_inode()
    [new_file] = [
        files_after[inode] for inode in files_after.keys() - files_before.keys()
    ]
    [moved_file] = [
        files_after[inode]
        for inode in files_before
        if files_after[inode] != files_before[inode]
    ]
    assert (
        pq.read_table(new_file)["value"].to_pylist() == [40, 5]
        and "history" in moved_file.parts
    )
    assert values(table) == [1, 2, 40, 5, 6, 3]


def test_repeated_and_empty_batches_write_nothing(table, tmp_path):
    upsert(table, {1: None})
    mtimes_before = get_file_mtimes(tmp_path)
    upsert(table, {0: 1, 1: None})
    upsert(table, {})
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_upsert_deduplicates_batch(table):
    upsert(table, [(2, 7), (2, 7)])
    assert values(table) == [1, 2, 7, 3]


def test_upsert_keeps_highest_sequence_within_and_across_batches(spark, tmp_path):
    table = KeyedTable.get_or_create(
        spark, str(tmp_path), replace(SPEC, sequence="value")
    )
    upsert(table, {})
    upsert(table, [(0, 5), (0, 3), (1, 1)])
    upsert(table, {0: 4, 1: 2})
    assert values(table) == [5, 2]


def test_versions_are_isolated_and_specs_are_immutable(spark, table, tmp_path):
    root = str(tmp_path)
    assert KeyedTable.open(spark, root, "values", 1).spec == SPEC
    with pytest.raises(LookupError):
        KeyedTable.open(spark, root, "values", 2)
    assert values(KeyedTable.get_or_create(spark, root, replace(SPEC, version=2))) == []
    assert values(KeyedTable.get_or_create(spark, root, SPEC)) == [1, 2, 3]
    with pytest.raises(ValueError, match="new version"):
        KeyedTable.get_or_create(spark, root, replace(SPEC, key=("timestamp",)))


@pytest.mark.parametrize("after_effect", [False, True], ids=["before", "after"])
@pytest.mark.parametrize("step", ["_append", "_retire"])
def test_next_writer_completes_interrupted_upsert_exactly_once(
    table, monkeypatch, step, after_effect
):
    inject_failures(monkeypatch, step, [RuntimeError("stopped")], after_effect)
    with pytest.raises(RuntimeError):
        upsert(table, {1: 20, 25: 50})
    with pytest.raises(IncompleteUpsertError):
        table.read()
    upsert(table, {0: 10})
    upsert(table, {1: 21})
    table.recover()
    assert values(table) == [10, 21, 3, 50]
    assert not table.folder.holds("pending") and not (table.folder / "drafts").names()


def test_upsert_interrupted_during_write_leaves_table_unchanged(
    table, monkeypatch, tmp_path
):
    mtimes_before = get_file_mtimes(tmp_path)
    inject_failures(monkeypatch, "_stamps", [RuntimeError("stopped")])
    with pytest.raises(RuntimeError):
        upsert(table, {1: 20, 25: 50})
    assert values(table) == [1, 2, 3] and get_file_mtimes(tmp_path) == mtimes_before


def test_recover_restores_partition_lost_during_rewrite(table, monkeypatch, tmp_path):
    inject_failures(monkeypatch, "_retire", [RuntimeError("stopped")])
    with pytest.raises(RuntimeError):
        upsert(table, {1: 20})
    Path(tmp_path, "values/v1/data/event_date=2024-04-20").rename(tmp_path / "lost")
    table.recover()
    assert values(table) == [1, 20, 3]


def test_orphan_files_from_aborted_write_are_never_committed(table, tmp_path):
    data_dir = tmp_path / "values/v1/data"
    shutil.copytree(
        data_dir / "event_date=2024-04-20",
        data_dir / "_temporary/0/task_0_0_m_0/event_date=2024-04-20",
    )
    for orphan_file in (data_dir / "_temporary").rglob("part-*"):
        orphan_file.rename(orphan_file.with_name("part-left.parquet"))
    upsert(table, {2: 4})
    upsert(table, {24: 5})
    assert values(table) == [1, 2, 4, 5]


def test_transient_failures_are_retried(table, monkeypatch):
    inject_failures(
        monkeypatch,
        "_append",
        [RuntimeError("java.net.SocketException: Connection reset")] * 4,
    )
    upsert(table, {2: 4})
    assert values(table) == [1, 2, 4, 3]


@pytest.mark.parametrize(
    ("error", "pauses"),
    [(TimeoutError(), [10, 20, 30, 40]), (PermissionError("denied"), [])],
)
def test_retries_stop_after_five_attempts_or_non_retryable_error(
    monkeypatch, error, pauses
):
    sleep_calls, attempts = [], []
    monkeypatch.setattr("hazecast.sources.retries.time.sleep", sleep_calls.append)

    def write():
        attempts.append(1)
        raise error

    with pytest.raises(type(error)):
        RetryPolicy().run(write)
    assert (sleep_calls, len(attempts)) == (pauses, len(pauses) + 1)


def test_unchanged_rows_in_large_files_are_not_shuffled(table, monkeypatch):
    def make_readings(step: int, value_expr: str):
        ids_df = table.spark.range(0, 9000, step)
        return ids_df.selectExpr(
            "'b' AS location_id",
            "timestamp_seconds(id) AS timestamp",
            f"{value_expr} AS value",
        )

    table.upsert(make_readings(1, "id"))
    shuffled_counts = []
    original_by_date = keyed_table._by_date
    monkeypatch.setattr(keyed_table, "MERGED_BYTES", 0)
    monkeypatch.setattr(
        keyed_table,
        "_by_date",
        lambda df: shuffled_counts.append(df.count()) or original_by_date(df),
    )
    table.upsert(make_readings(9, "NULL"))
    assert shuffled_counts == [1000]
    assert values(table) == [*(i if i % 9 else None for i in range(9000)), 1, 2, 3]


def test_read_labelled_joins_labels_without_shuffling_by_key(table):
    upsert(table, {2: 4})
    labels_df = (
        table.read()
        .where("value < 4")
        .selectExpr("location_id", "timestamp", "IF(value = 2, 'x', 'y') AS label")
    )
    labelled_df = table.read_labelled(labels_df, "label")
    assert [row["label"] for row in records(labelled_df, "timestamp")] == [
        "y",
        "x",
        None,
        "y",
    ]
    assert (
        "hashpartitioning(location_id"
        not in labelled_df._jdf.queryExecution().executedPlan().toString()
    )


def test_large_batch_of_new_keys_is_deduplicated_without_shuffling_values_by_key(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable.get_or_create(
        spark, str(tmp_path), replace(SPEC, sequence="value")
    )
    monkeypatch.setattr(keyed_table, "SHUFFLED_BYTES", 0)
    monkeypatch.setattr(
        keyed_table,
        "keep_last",
        lambda *_: pytest.fail("whole rows were shuffled by key"),
    )
    upsert(
        table, [(0, 1), (0, 5), (0, 5), (0, None), (1, 3), (1, 2), (24, 4), (25, None)]
    )
    assert values(table) == [5, 3, 4, None]
