"""Exact Jaccard self-join on word shingles, returning connected components rather than pairs.

Sets are compared in tiles of bounded size, each within one size band. In a tile, hashed bitmap signatures give an upper
bound on the overlap, and only pairs that can still meet the threshold are intersected as sorted arrays.

Tiling whole bands would be quadratic, so prefix filtering first splits them into cells without losing any matches:
under any global shingle ordering, two similar sets share several prefix shingles. A count sketch of the corpus orders
frequent shingles last. Sets with too few shared prefix shingles cannot match and are pruned. The rest are assigned to
cells keyed by the smallest document id that has each shared shingle in its prefix.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.frames import estimate_input_bytes
from hazecast.llm.batches import (
    VECTOR_BLOCK_SCHEMA,
    pieces,
    sum_vectors,
    to_vector_blocks,
)
from hazecast.llm.components import connected_components
from hazecast.llm.relational import HOT_ROWS, get_hot_key_salts, salted_join, settle
from hazecast.llm.shingles import ShingleSets, build_shingle_sets, find_spanning_edges
from hazecast.llm.words import lengths_to_segment_ids

# Approximate shingles per tile side. Each set adds an overhead of 1/1000 of this, which caps the sets per tile.
TILE_SHINGLES = 1_500_000
# The sketch has one counter per roughly 256 input bytes, clamped to between 2^16 and 2^24 counters.
SKETCH_BITS = (16, 24)
# Extra prefix length as a percentage of set size, so the prefixes of similar sets overlap by more than that amount.
PREFIX_SURPLUS = 5
# Caps the Bloom filter of candidate ids at 64 MB. A saturated filter only produces more false positives.
MAX_FILTER_WORDS = 1 << 23

_MEASURED = pa.schema(
    {"doc_id": pa.int64(), "size": pa.int64(), "digest": pa.string()}
    | {"start": pa.int64(), "numbers": pa.list_(pa.int64())}
)


def find_near_duplicate_groups(
    docs: DataFrame,
    percent: int = 80,
    width: int = 5,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in the component) for each row of `docs`.

    Each text becomes a set of distinct `width`-word shingles, compared by 64-bit hash. Two documents match if
    100 * intersection >= `percent` * union, so the threshold is inclusive. `tile_shingles` does not affect the result.

    Null or blank texts have empty sets and never match. Texts are not truncated. Rows with a null id never match and
    get a null component. Rows with duplicate ids each produce an output row with the same component.
    Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must be from 1 to 100, and width positive")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    counters = 1 << int(
        np.clip((estimate_input_bytes(docs) >> 8).bit_length(), *SKETCH_BITS)
    )
    summarise = partial(_summarise_shingle_sets, width=width, counters=counters)
    summaries = settle(
        docs.mapInArrow(
            summarise, f"doc_id long, size long, digest string, {VECTOR_BLOCK_SCHEMA}"
        ),
        "set-sizes",
    )
    profiles = summaries.where(F.col("size").isNotNull()).select(
        "doc_id", "size", "digest"
    )
    sketch = sum_vectors(
        summaries.where(F.col("start").isNotNull()).select("start", "numbers"), counters
    )

    valid_profiles = profiles.where("size > 0 AND doc_id IS NOT NULL")
    digest_groups = valid_profiles.groupBy("digest", "size").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    digest_groups = settle(digest_groups, "equal-sets")
    exact_duplicates = salted_join(
        valid_profiles,
        digest_groups.where("n > 1"),
        ["digest"],
        get_hot_key_salts(digest_groups, "digest", "n"),
        F.col("doc_id"),
    )

    distinct_sets = digest_groups.select(F.col("first").alias("doc_id"), "size")
    cells = _assign_cells(docs, distinct_sets, sketch, percent, width)
    similarity_edges = _Tiling(percent, tile_shingles).links(cells, docs, width)
    edges = settle(
        exact_duplicates.select(
            F.col("first").alias("a"), F.col("doc_id").alias("b")
        ).union(similarity_edges),
        "links",
    )
    return profiles.join(
        connected_components(edges).toDF("doc_id", "component"), "doc_id", "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Deduplicate `docs`, keeping all rows with the smallest id in each group and all rows with a null id."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, percent, width)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    duplicate_ids = settle(duplicate_ids, "near-duplicates")
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _summarise_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int, counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield the size and digest of each shingle set, followed by the partition's count sketch."""

    def pad_to_schema(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = dict(zip(batch.schema.names, batch.columns))
        return pa.record_batch(
            [columns.get(f.name, pa.nulls(len(batch), f.type)) for f in _MEASURED],
            schema=_MEASURED,
        )

    sketch = np.zeros(counters, np.int64)
    for chunk in pieces(batches, "text"):
        sets = build_shingle_sets(chunk["text"], width)
        np.add.at(sketch, sets.hashes.view(np.int64) & (counters - 1), 1)
        digests = [xxhash.xxh3_128_hexdigest(shingles) for shingles in sets.each()]
        yield pad_to_schema(
            pa.record_batch(
                {"doc_id": chunk["doc_id"], "size": sets.sizes, "digest": digests}
            )
        )
    if sketch.any():
        yield pad_to_schema(to_vector_blocks(sketch))


def _prefix_surplus(percent: int) -> int:
    return min(PREFIX_SURPLUS, percent - 1)


def _extract_prefixes(
    batches: Iterator[pa.RecordBatch],
    sketch: Broadcast,
    common: int,
    percent: int,
    width: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each set's prefix: enough of its rarest shingles to guarantee overlap with any similar set.

    Shingles with an estimated count above `common` get a nonzero `salt`.
    """
    for chunk in pieces(batches, "text"):
        sets = build_shingle_sets(chunk["text"], width)
        keys = sets.hashes.view(np.int64)
        counts = sketch.value[keys & (len(sketch.value) - 1)]
        sort_keys = ShingleSets(
            counts.astype(np.uint64) << np.uint64(32) | sets.hashes >> np.uint64(32),
            sets.offsets,
        )
        cutoff_indices = (
            sets.sizes * (100 - percent + _prefix_surplus(percent)) // 100
        ).tolist()
        cutoffs = [
            np.partition(ranks, k)[k] if len(ranks) else 0
            for ranks, k in zip(sort_keys.each(), cutoff_indices)
        ]
        prefix_indices = np.flatnonzero(
            sort_keys.hashes <= np.repeat(np.array(cutoffs, np.uint64), sets.sizes)
        )
        doc_indices = lengths_to_segment_ids(sets.sizes)[prefix_indices]
        doc_ids = chunk["doc_id"].to_numpy()[doc_indices]
        salts = np.where(counts[prefix_indices] > common, doc_ids | 1, 0)
        yield pa.record_batch(
            {
                "key": keys[prefix_indices],
                "salt": salts,
                "doc_id": doc_ids,
                "size": sets.sizes[doc_indices],
            }
        )


def _assign_cells(
    docs: DataFrame,
    distinct_sets: DataFrame,
    sketch: np.ndarray,
    percent: int,
    width: int,
) -> DataFrame:
    """Assign `distinct_sets` to candidate cells, returning `cell`, `doc_id`, `size` and `home`.

    Any two similar sets share a cell in the larger set's own size band, flagged by `home`.
    """
    noise_floor = np.median(sketch)
    broadcast_sketch = docs.sparkSession.sparkContext.broadcast(
        np.minimum(sketch, 2**32 - 1).astype(np.uint32)
    )
    hot_key_threshold = int(noise_floor + 10 * np.sqrt(noise_floor)) + HOT_ROWS // 2
    extract_prefixes = partial(
        _extract_prefixes,
        sketch=broadcast_sketch,
        common=hot_key_threshold,
        percent=percent,
        width=width,
    )
    shared_prefixes = settle(
        docs.where(F.col("doc_id").isNotNull())
        .mapInArrow(extract_prefixes, "key long, salt long, doc_id long, size long")
        .withColumn("holders", F.count("*").over(Window.partitionBy("key", "salt")))
        .where("holders > 1 OR salt != 0")
        .select("key", "doc_id", "size")
        .join(distinct_sets, ["doc_id", "size"], "left_semi"),
        "shared-prefixes",
    )
    centres = (
        shared_prefixes.groupBy("key")
        .agg(F.min("doc_id").alias("centre"), F.count("*").alias("n"))
        .where("n > 1")
    )
    centres = settle(centres, "centres")
    # Similar sets share more than `min_overlap` prefix shingles, so each set can safely prune its lowest-count centres
    # as long as their counts total at most half of that.
    min_overlap = F.col("size") * _prefix_surplus(percent) / 100
    doc_window = Window.partitionBy("doc_id", "size")
    cumulative_window = doc_window.orderBy("count", "centre").rowsBetween(
        Window.unboundedPreceding, 0
    )
    is_candidate = (F.sum("count").over(doc_window) > min_overlap) & (
        2 * F.sum("count").over(cumulative_window) > min_overlap
    )
    # Bands group sizes by bit length. Each set is replicated to every band up to that of its largest possible match.
    own_band, max_band = (
        F.length(F.bin(size))
        for size in ("size", F.expr(f"size * 100 DIV {percent:d}"))
    )
    return settle(
        salted_join(
            shared_prefixes,
            centres,
            ["key"],
            get_hot_key_salts(centres, "key", "n"),
            F.col("doc_id"),
        )
        .groupBy("doc_id", "size", "centre")
        .count()
        .withColumn("stays", is_candidate)
        .where("stays")
        .withColumn("band", F.explode(F.sequence(own_band, max_band)))
        .select(
            F.xxhash64("centre", "band").alias("cell"),
            "doc_id",
            "size",
            (F.col("band") == own_band).alias("home"),
        ),
        "cells",
    )


def _build_member_sets(docs: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """Build `shingles` for `members`. A Bloom filter on ids avoids shuffling texts but allows a few false positives."""
    n_words = min(members.count() // 2 + 1, MAX_FILTER_WORDS)
    bit = F.pmod(F.xxhash64("doc_id"), 64 * n_words).alias("bit")
    nonzero_words = (
        members.select(bit)
        .groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
    )
    word_indices, values = nonzero_words.toArrow().columns
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[word_indices.to_numpy()] = values.to_numpy()
    pack = partial(
        _pack_shingle_sets,
        wanted=docs.sparkSession.sparkContext.broadcast(bloom_filter),
        width=width,
    )
    return settle(
        docs.select("*", bit).mapInArrow(pack, "doc_id long, shingles binary"), "sets"
    )


class _Tiling:
    """Splits cells into tiles, each comparing a block of probe sets against a block of the cell's sets."""

    def __init__(self, percent: int, tile_shingles: int):
        self.percent = percent
        self.weight = F.col("size") + tile_shingles // 1000
        self.tile_shingles = tile_shingles

    def links(self, cells: DataFrame, docs: DataFrame, width: int) -> DataFrame:
        """Return edges (`a`, `b`) that give the same connected components as all similar pairs within the cells.

        A cell that fits in one tile takes a single pass. A larger cell is first compared against one pivot set, which
        finds a group of near duplicates in linear time. Only sets outside the cell's largest component are then
        compared against all the others.
        """
        plans = cells.groupBy("cell").agg(
            F.count("*").alias("n"),
            F.bool_or("home").alias("inhabited"),
            F.min("doc_id").alias("pivot"),
            self._blocks(F.sum(self.weight)).alias("columns"),
        )
        plans = settle(
            plans.where("n > 1 AND inhabited").withColumn("rows", F.lit(1)),
            "tile-plans",
        )
        hot_key_salts = get_hot_key_salts(plans, "cell", "n")
        members = settle(
            salted_join(cells, plans, ["cell"], hot_key_salts, F.col("doc_id")),
            "cell-members",
        )
        sets = _build_member_sets(docs, members, width).repartition("doc_id").distinct()
        first_pass_columns = {
            "label": F.col("doc_id"),
            "probes": F.expr("columns = 1 OR doc_id = pivot"),
        }
        first_pass_edges = self._compare(members.withColumns(first_pass_columns), sets)
        if plans.where("columns > 1").isEmpty():
            return first_pass_edges

        labelled = settle(
            members.where("columns > 1")
            .join(
                connected_components(first_pass_edges).toDF("doc_id", "label"),
                "doc_id",
                "left",
            )
            .select(
                "cell",
                "columns",
                "doc_id",
                "size",
                F.coalesce("label", "doc_id").alias("label"),
            ),
            "labelled-members",
        )
        unresolved_cells = (
            labelled.groupBy("cell", "label")
            .agg(F.sum(self.weight).alias("weight"))
            .groupBy("cell")
            .agg(
                F.max_by("label", F.struct("weight", "label")).alias("main"),
                self._blocks(F.sum("weight") - F.max("weight")).alias("rows"),
            )
            .where("rows > 0")
        )
        second_pass_members = salted_join(
            labelled, unresolved_cells, ["cell"], hot_key_salts, F.col("doc_id")
        )
        return first_pass_edges.union(
            self._compare(
                second_pass_members.withColumn("probes", F.expr("label != main")), sets
            )
        )

    def _blocks(self, weight: Column) -> Column:
        return F.ceil(weight / self.tile_shingles).cast("int")

    def _compare(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Find edges per tile, replicating each set across its tile column and, if `probes` is true, its tile row."""
        row, column = (
            F.pmod(F.hash("doc_id"), F.col(count_col))
            for count_col in ("rows", "columns")
        )

        def enumerate_tiles(count_col: str, make_tile) -> Column:
            return F.transform(F.sequence(F.lit(0), F.col(count_col) - 1), make_tile)

        column_tiles = enumerate_tiles("rows", lambda r: F.array(r, column))
        row_tiles = enumerate_tiles("columns", lambda c: F.array(row, c))
        tiles = (
            members.join(sets, "doc_id")
            .withColumn(
                "tile",
                F.explode(
                    F.when(
                        F.col("probes"), F.array_union(column_tiles, row_tiles)
                    ).otherwise(column_tiles)
                ),
            )
            .select(
                "cell",
                "tile",
                "doc_id",
                "label",
                "shingles",
                (F.col("probes") & (F.col("tile")[0] == row)).alias("probe"),
                (F.col("tile")[1] == column).alias("target"),
            )
        )
        percent = self.percent
        edges = tiles.groupBy("cell", "tile").applyInArrow(
            lambda tile: _find_tile_edges(tile, percent), "a long, b long"
        )
        return settle(edges, "tile-links")


def _pack_shingle_sets(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast, width: int
) -> Iterator[pa.RecordBatch]:
    def apply_bloom_filter(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = batch["bit"].to_numpy()
        return batch.filter(wanted.value[bits >> 6] >> (bits & 63) & 1 == 1)

    for chunk in pieces(map(apply_bloom_filter, batches), "text"):
        sets = build_shingle_sets(chunk["text"], width)
        packed = pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "shingles": [shingles.tobytes() for shingles in sets.each()],
            }
        )
        yield packed.filter(sets.sizes > 0)


def _find_tile_edges(tile: pa.Table, percent: int) -> pa.Table:
    sets = [np.frombuffer(packed, np.uint64) for packed in tile["shingles"].to_pylist()]
    labels, probes, targets, doc_ids = (
        tile[name].to_numpy() for name in ("label", "probe", "target", "doc_id")
    )
    pairs = np.array(
        list(find_spanning_edges(sets, labels, probes, targets, percent)), np.int64
    ).reshape(-1, 2)
    return pa.table({"a": doc_ids[pairs[:, 0]], "b": doc_ids[pairs[:, 1]]})
