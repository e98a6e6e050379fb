"""Quarantine storage for rejected input, so that it can be inspected and refetched."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazecast.storage import Folder


def quarantine(rejected_df: DataFrame, key_cols: Sequence[str], folder: str) -> None:
    """Append rejected rows to a Parquet folder, skipping existing keys so that reruns are idempotent."""
    spark = rejected_df.sparkSession
    quarantine_dir = Folder(spark, folder)
    if quarantine_dir.exists():
        rejected_df = rejected_df.join(
            spark.read.schema(rejected_df.schema).parquet(folder),
            list(key_cols),
            "left_anti",
        )
        if rejected_df.isEmpty():
            return
    quarantine_dir.append_parquet(rejected_df.dropDuplicates(list(key_cols)).write)
