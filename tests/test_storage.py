"""Tests for exports and scratch storage."""

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import DoubleType, IntegerType, StringType, TimestampType

from hazecast.frames import create_local_df
from hazecast.schema import build_schema
from hazecast.sources.exports import ExportStore
from hazecast.storage import materialize, scratch_scope, get_shared_folder
from tests.building import records

SCHEMA = build_schema(
    location_id=StringType(),
    place=IntegerType(),
    timestamp=TimestampType(),
    value=DoubleType(),
)

# Synthetic IDs that text formats tend to corrupt.
IDS = [
    "007",
    " a ",
    "a,b",
    '"a" b"',
    "a\\",
    '\\"',
    "#a",
    "霧é",
    "a\nb",
    "a\r\nb",
    "a\r",
]
IDS += ["", " ", '""', "null", "\ufeffa"]


@pytest.mark.parametrize("layout", ["csv", "json", "parquet"])
def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path, layout):
    timestamp = datetime(2024, 11, 3, 4, 0, 0, 1, tzinfo=UTC)
    rows = [
        {
            "location_id": location,
            "place": index,
            "timestamp": timestamp,
            "value": [None, 0.1 + 0.2, 1e-300][index % 3],
        }
        for index, location in enumerate(IDS)
    ]
    exports = ExportStore(spark, str(tmp_path))
    write = getattr(exports, f"write_{layout}")
    read = getattr(exports, f"read_{layout}")
    assert (
        records(read("rows", SCHEMA))
        == records(write("rows", create_local_df(spark, [], SCHEMA)))
        == []
    )
    write("rows", create_local_df(spark, rows[:2], SCHEMA))
    assert records(write("rows", create_local_df(spark, rows, SCHEMA)), "place") == rows


def test_scratch_files_remain_in_shared_folder_until_scope_exits(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch_scope(spark):
        assert materialize(spark.range(3), "brief").count() == 3 and list(
            checkpoint_dir.glob("*/brief-*")
        )
    assert not list(checkpoint_dir.glob("*/brief-*"))
    assert materialize(spark.range(3), "lasting").count() == 3 and list(
        checkpoint_dir.glob("hazecast-lasting-*")
    )


def test_scratch_scope_cleans_up_on_exception(spark):
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        materialize(spark.range(3), "doomed")
        raise ZeroDivisionError
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/doomed-*"))


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
