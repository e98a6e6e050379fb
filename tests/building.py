"""Builders for small test tables. All locations, readings and responses are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hazecast.frames import create_local_df
from hazecast.schema import POLLUTANTS
from hazecast.sources.inputs import SCHEMAS

START = datetime(2024, 4, 20, tzinfo=UTC)


def hour(offset: float) -> datetime:
    return START + timedelta(hours=offset)


def make_reading(
    ingest_seq: int,
    at: float,
    aqi: int | None = 3,
    location_id: str = "a",
    **pollutants,
) -> dict:
    key = {"ingest_seq": ingest_seq, "location_id": location_id, "timestamp": hour(at)}
    return key | dict.fromkeys(POLLUTANTS, 1.0) | pollutants | {"aqi": aqi}


def item(at: float, aqi=3, **pollutants) -> dict:
    components = dict.fromkeys(POLLUTANTS, 1.0) | pollutants
    return {
        "main": {"aqi": aqi},
        "components": components,
        "dt": int(hour(at).timestamp()),
    }


def response(
    payload_id: int, body, location_id: str = "a", http_status: int | None = 200
) -> dict:
    """Build a response record. `body` is either the raw text or a list of items to wrap in a JSON body."""
    return {
        "payload_id": payload_id,
        "location_id": location_id,
        "fetched_at": START,
        "start_ts": 0,
        "end_ts": 0,
        "http_status": http_status,
        "body": (
            json.dumps({"coord": {"lon": 0, "lat": 0}, "list": body})
            if isinstance(body, list)
            else body
        ),
    }


def make_leaf(value: float) -> dict:
    return {"leaf_value": value}


def split(feature: str, threshold: float, left: int, right: int) -> dict:
    return {
        "feature": feature,
        "threshold": threshold,
        "left_node": left,
        "right_node": right,
    }


def make_registry_entry(
    name: str,
    version: int,
    inputs,
    intercept: float = 0.0,
    weights=None,
    trees=(),
    **overrides,
) -> dict:
    terms = [
        {"feature": feature, "mean": 0.0, "scale": 1.0, "weight": w}
        for feature, w in (weights or {}).items()
    ]
    entry = {
        "model_id": version * 100 + len(name),
        "name": name,
        "version": version,
        "model_key": "gbr" if trees else "ridge",
        "horizon_hours": 24,
        "feature_cols": list(inputs),
        "intercept": intercept,
        "terms": terms,
        "trees": list(trees),
    }
    return entry | overrides


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    return create_local_df(spark, rows, SCHEMAS[name])


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Tables not provided are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def records(df: DataFrame, *order_cols: str) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return (df.orderBy(*order_cols) if order_cols else df).toArrow().to_pylist()


def column(df: DataFrame, name: str, *order_cols: str) -> list:
    return [row[name] for row in records(df, *(order_cols or [name]))]


def get_file_mtimes(folder) -> dict[Path, int]:
    """Return the modification time of every file under `folder`, recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
