"""Pass text to NumPy code in size-bounded Arrow batches, and sum the vectors that tasks produce."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 << 20
VECTOR_BLOCK_SIZE = 1 << 14
VECTOR_BLOCK_SCHEMA = "start long, numbers array<long>"
PACKED_BLOCK_SCHEMA = "start long, length int, weight long, planes binary"
# Vectors are pre-aggregated in groups of this many partitions, so that no single task reads them all.
FAN_IN = 64


class _PickleByValue:
    """Wrapper that unpickles to the wrapped value, without requiring its class to be installed on the executors."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model together with its code. The caller must ensure that its size is bounded."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def pieces(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `size` bytes or list elements in `column`. Rows are never split."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        chunk_ids = (
            np.cumsum(length_fn(batch[column]).fill_null(0).to_numpy(), dtype=np.int64)
            // size
        )
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def with_computed_columns(
    df: DataFrame,
    column: str,
    added_schema: pa.Schema,
    compute: Callable[[pa.Array], Sequence],
    size: int = CHUNK_BYTES,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the `added_schema` columns that `compute` derives from `column`, replacing any with the same name."""
    passthrough_schema = df.drop(*added_schema.names, *drop).schema
    # Alias columns by position, since `mapInArrow` does not support names that contain a dot.
    aliases = [f"column{position}" for position in range(len(df.columns))]
    passthrough_aliases = [
        alias
        for alias, name in zip(aliases, df.columns)
        if name in passthrough_schema.names
    ]
    input_alias = aliases[df.columns.index(column)]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches, input_alias, size):
            computed = pa.record_batch(
                list(compute(chunk[input_alias])), schema=added_schema
            )
            yield pa.record_batch(
                chunk.select(passthrough_aliases).columns + computed.columns,
                names=passthrough_schema.names + added_schema.names,
            )

    return df.toDF(*aliases).mapInArrow(
        append_columns,
        StructType(passthrough_schema.fields + from_arrow_schema(added_schema).fields),
    )


def to_vector_blocks(vector: np.ndarray) -> pa.RecordBatch:
    """Split an integer vector into `VECTOR_BLOCK_SCHEMA` rows."""
    starts = np.arange(0, len(vector), VECTOR_BLOCK_SIZE)
    numbers = pa.ListArray.from_arrays(
        np.append(starts, len(vector)), vector.astype(np.int64, copy=False)
    )
    return pa.record_batch({"start": starts, "numbers": numbers})


def to_packed_blocks(vector: np.ndarray, weight: int) -> pa.Table:
    """Losslessly encode `weight` times a vector of mostly small integers as `PACKED_BLOCK_SCHEMA` rows.

    Values are zigzag-encoded and byte-shuffled into planes, so the mostly zero high-order bytes compress well.
    """
    rows = []
    for start in range(0, len(vector), VECTOR_BLOCK_SIZE):
        block = vector[start : start + VECTOR_BLOCK_SIZE]
        zigzag = (block << 1 ^ block >> 63).astype("<i8", copy=False)
        planes = pa.compress(
            zigzag.view(np.uint8).reshape(-1, 8).T.ravel(), "zstd", asbytes=True
        )
        rows.append(
            {
                "start": start,
                "length": np.int32(len(zigzag)),
                "weight": weight,
                "planes": planes,
            }
        )
    return pa.Table.from_pylist(rows)


def _sum_blocks(blocks: pa.RecordBatch) -> np.ndarray:
    if "numbers" in blocks.schema.names:
        return (
            blocks["numbers"].flatten().to_numpy().reshape(len(blocks), -1).sum(axis=0)
        )
    total = 0
    for block in blocks.to_pylist():
        planes = np.frombuffer(
            pa.decompress(block["planes"], 8 * block["length"], "zstd"), np.uint8
        )
        zigzag = planes.reshape(8, -1).T.ravel().view("<u8")
        total = total + block["weight"] * (zigzag >> 1 ^ -(zigzag & 1)).view(np.int64)
    return total


def sum_vectors(blocks: DataFrame, length: int) -> np.ndarray:
    """Sum vectors stored as plain or packed blocks. Aggregation runs on the executors; only the sum is collected."""

    def sum_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + _sum_blocks(batch)
        yield pa.record_batch({"start": batch["start"][:1], "numbers": [total]})

    vector = np.zeros(length, np.int64)
    grouped = blocks.withColumn(
        "group", F.floor(F.spark_partition_id() / FAN_IN)
    ).groupBy("start", "group")
    sums = (
        grouped.applyInArrow(sum_group, VECTOR_BLOCK_SCHEMA)
        .groupBy("start")
        .applyInArrow(sum_group, VECTOR_BLOCK_SCHEMA)
        .toArrow()
    )
    for start, numbers in zip(sums["start"].to_pylist(), sums["numbers"]):
        vector[start : start + len(numbers)] = numbers.values.to_numpy()
    return vector
