"""Select Parquet rows by file position, so that only keys are shuffled rather than full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Positions are encoded as bitmaps, in chunks of 64 words. This many full chunks take about 80 MB.
MAX_BROADCAST_CHUNKS = 100_000


def position() -> Column:
    """Return a scanned row's position: a hash of its file path and its row index in that file."""
    return F.struct(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def with_position_flag(
    df: DataFrame, flag_col: str, positions_df: DataFrame
) -> DataFrame:
    """Add `flag_col`, true if the row's `_position` is in `positions_df`, a materialized single-column DataFrame."""
    pos = F.col("_position")
    chunk_cols = {"_file": pos.file, "_chunk": F.shiftright(pos.row, 12)}
    word_index = F.shiftright(pos.row, 6).bitwiseAND(63).cast("int")
    bit_index = pos.row.bitwiseAND(63).cast("int")
    chunked_df = (
        positions_df.toDF("_position").where(pos.isNotNull()).withColumns(chunk_cols)
    )
    bitmaps_df = (
        chunked_df.groupBy(*chunk_cols, word_index.alias("word"))
        .agg(
            F.bit_or(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
            ).alias("bits")
        )
        .groupBy(*chunk_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("_words")
        )
    )
    if chunked_df.select(*chunk_cols).distinct().count() <= MAX_BROADCAST_CHUNKS:
        bitmaps_df = F.broadcast(bitmaps_df)
    is_set = F.bit_get(F.try_element_at("_words", word_index), bit_index).eqNullSafe(1)
    return (
        df.withColumns(chunk_cols)
        .join(bitmaps_df, list(chunk_cols), "left")
        .withColumn(flag_col, is_set)
        .drop(*chunk_cols, "_words")
    )
