"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.storage import materialize

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A key is hot if it has at least HOT_ROWS rows and is among the top HOT_KEYS keys by row count.
HOT_ROWS = 2_000
HOT_KEYS = 500


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete a query's shuffle files when it finishes. The query must be both built and run in this context."""
    return setting(spark, _FREE_SHUFFLES, "true")


def settle(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` to shared storage so they survive executor loss, and delete the upstream shuffle files."""
    with shuffle_cleanup(rows.sparkSession):
        return materialize(rows, purpose)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it doesn't collide with any column of `rows` (case-insensitive)."""
    while name.lower() in map(str.lower, rows.columns):
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def get_hot_key_counts(counts: DataFrame, key: str, rows: str) -> dict:
    """Return the row count of each hot key, given a DataFrame of row counts per key."""
    hot_keys_df = (
        counts.where(F.col(rows) >= HOT_ROWS)
        .orderBy(F.desc(rows))
        .select(key, rows)
        .limit(HOT_KEYS)
    )
    return dict(hot_keys_df.collect())


def get_hot_key_salts(counts: DataFrame, key: str, rows: str) -> dict:
    """Return the number of salts for each hot key, given a DataFrame of row counts per key."""
    max_salts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return {
        value: min(max_salts, 10 * count // HOT_ROWS)
        for value, count in get_hot_key_counts(counts, key, rows).items()
    }


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: list[str],
    salts: dict,
    spread: Column,
    how: str = "inner",
) -> DataFrame:
    """Perform a many-to-one join, salting hot keys to reduce skew.

    `salts` maps hot values of the first join key to their number of salts. Left rows are salted by a hash of `spread`,
    and right rows are replicated for each salt.
    """
    if not salts:
        return left_df.join(right_df, join_keys, how)
    salt_map = F.create_map(*(F.lit(part) for entry in salts.items() for part in entry))
    num_salts = F.when(
        F.col(join_keys[0]).isin(list(salts)), salt_map[F.col(join_keys[0])]
    ).otherwise(1)
    salted_df = left_df.withColumn("_salt", F.pmod(F.hash(spread), num_salts))
    replicated_df = right_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
