"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), using only Spark SQL functions.

Stopwords are common in prose and rare in navigation or ads. A spot signature combines a stopword anchor with the chain
of content words that follows it, so a text's signature set captures its prose and ignores boilerplate.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.relational import get_hot_key_salts, let, salted_join, settle

# Articles, conjunctions, prepositions and forms of "to be" in English, German, French and Spanish.
ANCHORS = (
    *"a an and are as at be by for from in is it of on that the this to was with".split(),
    *"als auf das dem den der des die ein eine für im ist mit nicht sich und von zu".split(),
    *"au avec dans de du en est et la le les par pas pour que qui sur un une".split(),
    *"al con del el es las lo los no para por se una y".split(),
)

# The self-join of each index bucket is split into square tiles of about this many sets per side.
TILE_SETS = 500

# Floating-point tolerance, so that a product such as 0.7 * 10 isn't rounded up to the next integer.
_SLACK = 1e-9


class FingerprintMatches(NamedTuple):
    """`members` (doc_id, class_id) groups equal fingerprints; `links` (class_id, other_id, likeness) pairs classes."""

    members: DataFrame
    links: DataFrame


def spot_signatures(
    text: Column, anchors: Sequence[str] = ANCHORS, chain: int = 2, distance: int = 1
) -> Column:
    """Return the sorted, distinct 64-bit signatures of the full text. The result is never empty.

    Words are lowercased runs of letters, marks and digits. Each anchor is followed by a chain of `chain` content words,
    `distance` apart, which may be truncated at the end of the text. If no anchor precedes a content word, every word
    starts a chain. A text without words is hashed into a single signature. Null is treated as an empty string.
    """
    if chain < 1 or distance < 1:
        raise ValueError("chain and distance must be positive")
    text = F.coalesce(text, F.lit(""))
    offsets = range(0, chain * distance, distance)

    def hash_anchored_chains(words: Column, content_positions: Column) -> Column:
        def hash_chains_at(position: Column, rank: Column) -> Column:
            run_start = F.coalesce(F.get(content_positions, rank - 1) + 1, F.lit(0))
            chain_words = [
                F.get(words, F.get(content_positions, rank + offset))
                for offset in offsets
            ]
            anchor_run = F.slice(words, run_start + 1, position - run_start)
            return F.when(
                position > run_start,
                F.transform(
                    anchor_run, lambda anchor: F.xxhash64(anchor, *chain_words)
                ),
            )

        return F.flatten(
            F.array_compact(F.transform(content_positions, hash_chains_at))
        )

    def build_signatures(words: Column) -> Column:
        content_positions = F.array_compact(
            F.transform(words, lambda word, idx: F.when(~word.isin(list(anchors)), idx))
        )
        unanchored = F.transform(
            words,
            lambda _, idx: F.xxhash64(
                *(F.get(words, idx + offset) for offset in offsets)
            ),
        )
        return let(
            let(
                content_positions,
                lambda positions: hash_anchored_chains(words, positions),
            ),
            lambda signatures: F.when(F.size(signatures) > 0, signatures)
            .when(F.size(words) > 0, unanchored)
            .otherwise(F.array(F.xxhash64(text))),
        )

    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.sort_array(F.array_distinct(let(words, build_signatures)))


def signatures_to_hex(signatures: Column) -> Column:
    """Format a signature set as a comma-separated string of hexadecimal values."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), ","
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Map a set size to a length partition. Sets meeting the similarity `threshold` are at most one partition apart."""
    return F.floor(F.log(size) / math.log(1.01 / threshold)) if threshold else F.lit(0)


def pruned_jaccard(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or null if it is below `threshold`.

    The intersection is skipped if the length partitions, or else the size ratio, rule out meeting the threshold.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    is_adjacent = (
        length_partition(max_size, threshold) - length_partition(min_size, threshold)
        <= 1
    )

    def compute_similarity(overlap: Column) -> Column:
        similarity = overlap / (min_size + max_size - overlap)
        return F.when(similarity >= threshold, similarity)

    return F.when(
        is_adjacent & (min_size / max_size >= threshold),
        let(F.size(F.array_intersect(left, right)), compute_similarity),
    )


def match_fingerprints(docs: DataFrame, threshold: float = 0.8) -> FingerprintMatches:
    """Find all documents whose fingerprints have a Jaccard similarity of at least `threshold`.

    Identical fingerprints form one class, keyed by its smallest `doc_id`, so exact duplicates are never paired. Classes
    are compared only within the same or adjacent length partitions, and only if they share one of their rarest
    signatures, as similar sets must (prefix filtering).

    Rows with a null id are dropped, duplicate rows count once, and an id with several texts gets the union of their
    signatures. Null and empty texts form one class. Other columns are ignored, and empty input gives empty results.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    fingerprints = settle(
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", spot_signatures(F.col("text")).alias("spots"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("spots")))).alias(
                "spots"
            )
        )
        .withColumn("digest", F.md5(signatures_to_hex(F.col("spots")))),
        "fingerprints",
    )
    classes = fingerprints.groupBy("digest").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("n")
    )
    classes = settle(classes, "classes")
    members = salted_join(
        fingerprints,
        classes,
        ["digest"],
        get_hot_key_salts(classes, "digest", "n"),
        F.col("doc_id"),
    )
    signature_sets = fingerprints.select(
        F.col("doc_id").alias("class_id"), "spots"
    ).join(classes, "class_id", "left_semi")

    links = (
        _find_candidate_pairs(signature_sets, threshold)
        .join(signature_sets, "class_id")
        .join(signature_sets.toDF("other_id", "other_spots"), "other_id")
        .withColumn(
            "likeness", pruned_jaccard(F.col("spots"), F.col("other_spots"), threshold)
        )
        .select("class_id", "other_id", "likeness")
    )
    return FingerprintMatches(members.select("doc_id", "class_id"), links.dropna())


def _find_candidate_pairs(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs from an inverted index of each set's rarest signatures, per length partition."""
    postings = signature_sets.select(
        "class_id", F.size("spots").alias("size"), F.explode("spots").alias("spot")
    )
    counts = settle(postings.groupBy("spot").count().where("count > 1"), "spot-counts")
    frequency_window = Window.partitionBy("class_id").orderBy(F.desc("count"), "spot")
    index = settle(
        salted_join(
            postings,
            counts,
            ["spot"],
            get_hot_key_salts(counts, "spot", "count"),
            F.col("class_id"),
        )
        .withColumn("rest", F.row_number().over(frequency_window))
        .where(F.col("rest") >= F.col("size") * threshold - _SLACK)
        .select(
            "class_id",
            "size",
            "spot",
            "rest",
            length_partition(F.col("size"), threshold).alias("part"),
        ),
        "spot-index",
    )
    # Positional filter: `rest` at the rarest shared signature is an upper bound on the overlap of two sets.
    overlap_ratio = threshold / (1 + threshold)
    tiled = _tiled(index)
    small = tiled.where(
        F.col("at_home") & (F.col("rest") >= 2 * overlap_ratio * F.col("size") - _SLACK)
    ).alias("small")
    large = tiled.alias("large")
    join_condition = (
        F.expr(
            """small.spot = large.spot AND small.part = large.part AND small.own = large.other AND small.other = large.own
        AND (small.size, small.class_id) < (large.size, large.class_id)"""
        )
        & (
            F.least("small.rest", "large.rest")
            >= overlap_ratio * (F.col("small.size") + F.col("large.size")) - _SLACK
        )
    )
    id_cols = ("small.class_id", "large.class_id")
    pairs = small.join(large, join_condition).select(
        F.least(*id_cols).alias("class_id"), F.greatest(*id_cols).alias("other_id")
    )
    return pairs.distinct()


def _tiled(index: DataFrame) -> DataFrame:
    """Replicate postings for a tiled self-join.

    Each posting goes to its length partition and the one below. Within a bucket, it is hashed to one shard (`own`) and
    replicated once per shard (`other`).
    """
    postings = (
        index.withColumn("at_home", F.explode(F.array(F.lit(True), F.lit(False))))
        .withColumn(
            "part", F.when(F.col("at_home"), F.col("part")).otherwise(F.col("part") - 1)
        )
        .withColumn("bucket", F.xxhash64("spot", "part"))
    )
    large_buckets = settle(
        postings.groupBy("bucket").count().where(F.col("count") > TILE_SETS),
        "spot-buckets",
    )
    num_shards = F.coalesce(F.ceil(F.col("count") / TILE_SETS), F.lit(1))
    return (
        salted_join(
            postings,
            large_buckets,
            ["bucket"],
            get_hot_key_salts(large_buckets, "bucket", "count"),
            F.col("class_id"),
            "left",
        )
        .withColumn("own", F.pmod(F.xxhash64("class_id"), num_shards))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_shards - 1)))
    )
