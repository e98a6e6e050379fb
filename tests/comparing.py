"""Helpers for comparing Spark, DuckDB and pandas results regardless of row order."""

from collections.abc import Callable
from configparser import ConfigParser
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from hazecast.sources.inputs import SCHEMAS

_EXPECTED_SCHEMAS = ConfigParser()
_EXPECTED_SCHEMAS.read(Path(__file__).with_name("result_columns.ini"))


def run_query(query: Callable[..., DataFrame], *args, **kwargs) -> DataFrame:
    """Run a named query, assert that its columns and types match the expected schema, and return the result."""
    result_df = query(*args, **kwargs)
    assert result_df.dtypes == [
        tuple(column.split())
        for column in _EXPECTED_SCHEMAS["columns"][query.__name__].split(",")
    ]
    return result_df


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return to_pandas(pa.table(connection.sql(sql)))


def to_pandas(data: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Convert to pandas, with timestamps in UTC and arrays as tuples so that rows can be sorted and compared."""
    if isinstance(data, pd.DataFrame):
        return data
    table = data.toArrow() if isinstance(data, DataFrame) else data
    pdf = table.to_pandas()
    for field in table.schema:
        if pa.types.is_timestamp(field.type):
            pdf[field.name] = pdf[field.name].dt.tz_convert("UTC")
        elif pa.types.is_list(field.type):
            pdf[field.name] = [
                None if items is None else tuple(items)
                for items in table[field.name].to_pylist()
            ]
    return pdf


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    float_cols = [
        name
        for name in actual.columns
        if "f" in (actual[name].dtype.kind, expected[name].dtype.kind)
    ]
    order_cols = [
        name for name in actual.columns if name not in float_cols
    ] + float_cols
    actual, expected = (
        pdf.sort_values(order_cols, ignore_index=True) for pdf in (actual, expected)
    )
    for name in order_cols:
        if name in float_cols:
            actual_values = actual[name].astype(float)
            expected_values = expected[name].astype(float)
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            pd.testing.assert_series_equal(
                actual[name], expected[name], check_dtype=False, check_exact=True
            )
