"""Corpus pipeline: toxicity filtering, line deduplication, near-duplicate removal, decontamination and tokenization.

Every stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the
last preserve their input columns. See each operator's docstring for how it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.decontamination import drop_contaminated, find_overlaps
from hazecast.llm.jaccard_join import drop_near_duplicates
from hazecast.llm.line_dedup import drop_repeated_lines
from hazecast.llm.queries import (
    TOXICITY_THRESHOLD,
    load_piece_model,
    tokenize_documents,
    build_toxicity_model,
)
from hazecast.llm.relational import settle
from hazecast.llm.tables import read_table
from hazecast.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents below the toxicity threshold, using a classifier trained on the labelled documents in `sf_dir`."""
    return drop_toxic(
        docs,
        build_toxicity_model(read_table(spark, sf_dir, "documents"), sf_dir),
        TOXICITY_THRESHOLD,
    )


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines and recompute `n_chars`. Documents with no remaining lines are dropped."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap at least half of any benchmark item."""
    return drop_contaminated(
        docs, find_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def as_piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and whether the ids decode to the original text."""
    return tokenize_documents(docs, load_piece_model())


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("jaccard_join", without_near_copies),
    ("decontamination", without_benchmark_leaks),
    ("sentencepiece", as_piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
