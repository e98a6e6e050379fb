"""Corpus operators with their production settings. Each query takes a Spark session and the input data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm import warc
from hazecast.llm.credentials import STRONG_RULES, scan_secrets
from hazecast.llm.decontamination import find_overlaps, flag_contaminated
from hazecast.llm.html_templates import extract_main_text
from hazecast.llm.jaccard_join import find_near_duplicate_groups
from hazecast.llm.line_dedup import dedupe_lines
from hazecast.llm.piece_model import PieceModel, read_piece_model
from hazecast.llm.pseudo_likelihood import score_corpus
from hazecast.llm.tables import read_table, read_texts
from hazecast.llm.tokenizing import encode_and_verify
from hazecast.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from hazecast.storage import create_scratch_dir

TOXICITY_THRESHOLD = 0.3
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, make the archives seekable, and read each page's record back by index."""
    scratch_dir = create_scratch_dir(spark, "archives")
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), f"{scratch_dir}/whole"
    )
    normalised = warc.normalise_archives(archives, f"{scratch_dir}/seekable")
    return warc.resolve_revisits(
        warc.read_archives(warc.read_index(normalised, f"{scratch_dir}/seekable"))
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and whether the ids decode back to its text."""
    return tokenize_documents(read_texts(spark, data_dir), load_piece_model())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, prediction, and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    scored_df = score_toxicity(docs, build_toxicity_model(docs, data_dir))
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and the smallest id in its connected component (Jaccard >= 0.8)."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def deduped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within 5% edit distance (2 to 14 edits) of an earlier line, and count the removals per document."""
    return dedupe_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-log-likelihood and perplexity under a masked model trained on all documents."""
    return score_corpus(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets.

    Returns counts by kind and a SHA-256 digest of the strong findings, plus the spans of all findings and their values.
    """

    def format_spans(findings: Column, start_field: str = "start") -> Column:
        return F.array_join(
            F.transform(
                findings, lambda x: F.concat_ws(":", x.kind, x[start_field], x.end)
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("findings", lambda x: x.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_texts(spark, data_dir)).select(
        "doc_id",
        *(count_findings(rule.kind) for rule in STRONG_RULES),
        F.sha2(format_spans(F.filter("findings", lambda x: x.strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        format_spans(F.col("findings"), "value_start").alias("value_spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents whose matching spans cover at least half of a benchmark item, and list those items."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(
        docs, find_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's text from the main content slot of its host's template, and the text's length."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def load_piece_model(folder: str | None = None) -> PieceModel:
    """Load the production tokenizer from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return read_piece_model(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def tokenize_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return `doc_id`, `ids`, `n_tokens` and `round_trip` (whether the ids decode back to the text) for each row."""
    n_tokens = F.zeroifnull(F.array_size("ids")).cast("long").alias("n_tokens")
    return encode_and_verify(docs.select("doc_id", "text"), model).select(
        "doc_id", "ids", n_tokens, "round_trip"
    )


def build_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels of `docs`, excluding the holdout set."""
    return train_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~_is_held_out())
    )


def _is_held_out() -> Column:
    """Return a predicate that selects a deterministic 25% holdout by hash of `doc_id`."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
