"""Skew-aware window operations that stay parallel when a group is very large.

A standard window processes each group in a single task. This is the cheapest plan for moderately sized groups, so
they always use it. Groups larger than `spark.hazecast.window.blockRows` are instead range-partitioned into blocks on
the order column. Each block runs in its own task, and only boundary rows or block aggregates are combined afterwards.
Both plans return the same rows. Values of the order column must be unique within a group.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazecast.frames import estimate_input_bytes
from hazecast.storage import materialize

BLOCK_ROWS_SETTING = "spark.hazecast.window.blockRows"
DEFAULT_BLOCK_ROWS = 500_000
STORED_BYTES_PER_ROW = 32
SAMPLES_PER_BLOCK = 100
MAX_BLOCKS = 20_000
# Maximum number of skewed groups listed in a query plan, largest first. The rest use a standard window.
MAX_SKEWED_GROUPS = 1_000

WindowColumnsBuilder = Callable[[WindowSpec], dict[str, Column]]


@dataclass(frozen=True)
class Layout:
    """Block boundaries and a row predicate for skewed groups. If `is_long` is None, all rows use the same plan."""

    cuts: tuple[float, ...] = ()
    is_long: Column | None = None

    def apply(
        self, df: DataFrame, transform: Callable[[DataFrame, "Layout"], DataFrame]
    ) -> DataFrame:
        """Transform regular and skewed groups separately. All window steps on regular groups share one shuffle."""
        if self.is_long is None:
            return transform(df, self)
        regular_df = df.where(~self.is_long)
        skewed_df = df.where(self.is_long)
        return transform(regular_df, Layout()).unionByName(
            transform(skewed_df, Layout(self.cuts))
        )

    def with_block(self, df: DataFrame, order_col: str) -> DataFrame:
        """Add a `_block` index that increases with `order_col`."""
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf], inputCol="_at", outputCol="_block"
        )
        return bucketizer.transform(
            df.withColumn("_at", F.col(order_col).cast("double"))
        ).drop("_at")


def estimate_layout(df: DataFrame, group_cols: Sequence[str], order_col: str) -> Layout:
    """Estimate group sizes and block boundaries from a hash-based sample of the key columns.

    The estimate only affects load balancing, never results, so it can be reused for DataFrames derived from `df`.
    """
    block_rows = int(
        df.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))
    )
    if estimate_input_bytes(df) <= block_rows * STORED_BYTES_PER_ROW:
        return Layout()

    rows_per_sample = max(1, block_rows // SAMPLES_PER_BLOCK)
    # Use a single key column directly to allow predicate pushdown.
    group_key = (
        F.col(group_cols[0])
        if len(group_cols) == 1
        else F.xxhash64(*group_cols, F.lit(0))
    )
    sample_df = df.where(
        group_key.isNotNull()
        & (F.xxhash64(*group_cols, order_col) <= 2**64 // rows_per_sample - 2**63 - 1)
    )
    sample_keys_df = sample_df.select(
        group_key.alias("group"), F.col(order_col).cast("double").alias("at")
    )
    sizes_df = (
        sample_keys_df.groupBy("group")
        .agg((F.count("*") * rows_per_sample).alias("n"))
        .where(F.col("n") > block_rows)
    )
    skewed_groups = dict(
        sizes_df.orderBy(F.desc("n")).limit(MAX_SKEWED_GROUPS).collect()
    )
    if not skewed_groups:
        return Layout()

    n_blocks = min(MAX_BLOCKS, math.ceil(2 * sum(skewed_groups.values()) / block_rows))
    probabilities = [i / n_blocks for i in range(1, n_blocks)]
    boundaries = sample_keys_df.where(
        F.col("group").isin(list(skewed_groups))
    ).approxQuantile("at", probabilities, 0.1 / n_blocks)
    return Layout(
        tuple(sorted(set(boundaries))),
        group_key.isNotNull() & group_key.isin(list(skewed_groups)),
    )


def apply_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    transform: Callable[[DataFrame, Layout | None], DataFrame],
) -> DataFrame:
    """Apply `transform` to rows that may have duplicate keys, shuffling regular groups once for all its steps.

    Skewed groups are passed to `transform` separately, unshuffled and without a layout, so their duplicates can be
    reduced map-side.
    """

    def partition_and_transform(subset_df: DataFrame, layout: Layout) -> DataFrame:
        return (
            transform(subset_df, None)
            if layout.cuts
            else transform(subset_df.repartition(*group_cols), layout)
        )

    return estimate_layout(
        df.withColumn("_row", F.monotonically_increasing_id()), group_cols, "_row"
    ).apply(df, partition_and_transform)


def with_window_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    build_columns: WindowColumnsBuilder,
    *,
    back: int = 0,
    ahead: int = 0,
    layout: Layout | None = None,
) -> DataFrame:
    """Add the new columns from `build_columns`, which may read at most `back` preceding and `ahead` following rows."""
    group_window = Window.partitionBy(*group_cols).orderBy(order_col)
    block_window = Window.partitionBy(*group_cols, "_block")

    def add_columns(subset_df: DataFrame, layout: Layout) -> DataFrame:
        if not layout.cuts:
            return subset_df.withColumns(build_columns(group_window))
        row_number = F.row_number().over(block_window.orderBy(order_col))
        offset_columns = {
            "_before": row_number - 1,
            "_after": F.count("*").over(block_window) - row_number,
        }
        indexed_df = layout.with_block(subset_df, order_col).withColumns(offset_columns)
        crosses_boundary = (F.col("_before") < back) | (F.col("_after") < ahead)
        interior_df = indexed_df.withColumns(
            build_columns(block_window.orderBy(order_col))
        ).where(~crosses_boundary)
        # A window frame that spans blocks only includes rows within `back + ahead` rows of a block boundary.
        boundary_context_df = indexed_df.where(
            F.least("_before", "_after") < back + ahead
        )
        boundary_df = boundary_context_df.withColumns(
            build_columns(group_window)
        ).where(crosses_boundary)
        # Materialize so the next window step does not recompute both branches for each of its own branches.
        return materialize(
            interior_df.unionByName(boundary_df).drop("_block", *offset_columns),
            "neighbours",
        )

    return (layout or estimate_layout(df, group_cols, order_col)).apply(df, add_columns)


def with_preceding_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    output_col: str,
    weight: Column,
) -> DataFrame:
    """Add the sum of `weight` over the group's preceding rows as `output_col` (0 for the first row)."""
    zero = F.lit(0)
    totals_df = _with_preceding_aggregate(
        df,
        group_cols,
        order_col,
        output_col,
        weight,
        F.sum,
        lambda a, b: F.coalesce(a, zero) + F.coalesce(b, zero),
    )
    return totals_df.withColumn(output_col, F.coalesce(output_col, zero))


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    output_col: str = "position",
) -> DataFrame:
    """Add each row's zero-based position within its group as `output_col`."""
    return with_preceding_sum(df, group_cols, order_col, output_col, F.lit(1))


def with_preceding_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    output_col: str,
    value: Column,
    layout: Layout | None = None,
) -> DataFrame:
    """Add the maximum `value` over the group's preceding rows as `output_col` (null for the first row)."""
    return _with_preceding_aggregate(
        df, group_cols, order_col, output_col, value, F.max, F.greatest, layout
    )


def has_skewed_groups(df: DataFrame, group_cols: Sequence[str], order_col: str) -> bool:
    """Return whether any group is estimated to be too large for a single task."""
    return bool(estimate_layout(df, group_cols, order_col).cuts)


def _with_preceding_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    output_col: str,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    layout: Layout | None = None,
) -> DataFrame:
    def build_preceding_window(
        partition_cols: Sequence[str], sort_col: str
    ) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def add_aggregate(subset_df: DataFrame, layout: Layout) -> DataFrame:
        if not layout.cuts:
            return subset_df.withColumn(
                output_col,
                aggregate(value).over(build_preceding_window(group_cols, order_col)),
            )
        blocks_df = layout.with_block(subset_df, order_col)
        block_key = [*group_cols, "_block"]
        totals_df = blocks_df.groupBy(*block_key).agg(aggregate(value).alias("_total"))
        preceding_totals_df = totals_df.select(
            *block_key,
            aggregate(F.col("_total"))
            .over(build_preceding_window(group_cols, "_block"))
            .alias("_carried"),
        )
        within_block = aggregate(value).over(
            build_preceding_window(block_key, order_col)
        )
        return blocks_df.join(preceding_totals_df, block_key).select(
            *subset_df.columns,
            combine(F.col("_carried"), within_block).alias(output_col),
        )

    return (layout or estimate_layout(df, group_cols, order_col)).apply(
        df, add_aggregate
    )
