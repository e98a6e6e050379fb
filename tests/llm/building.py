"""Helpers for building small test corpora. All generated words and texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.frames import create_local_df
from hazecast.llm.tables import TABLE_SCHEMAS
from tests.comparing import to_pandas

SYLLABLES = "ba co di fu ga he ji ko lu ma né ob pi ru sa tö vu wa xi zo".split()
COMMON_WORDS = "the of and is in".split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(count)
    ]


def prose(seed: int, word_count: int = 60) -> str:
    return " ".join(words(seed, word_count))


def make_dataframe(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return create_local_df(
        spark, (dict(zip(schema.names, row, strict=True)) for row in rows), schema
    )


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) tuples, or from plain texts with IDs assigned from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_dataframe(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns to `df` whose names collide with an operator's intermediate or output columns."""
    return df.selectExpr("*", *(f"'theirs' AS `{name}`" for name in column_names))


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def stored(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_corpus(folder: Path, **tables) -> str:
    """Write all corpus tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for table_name, schema_ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(table_name, []), schema),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        return to_pandas(pa.table(connection.sql(sql)))
