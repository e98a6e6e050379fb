"""Schemas and readers for the corpus tables, each stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.frames import repartition_if_small

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning so that even one small file uses all cores."""
    return repartition_if_small(read_table(spark, data_dir, name))
