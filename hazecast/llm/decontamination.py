"""Benchmark contamination detection using greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Token n-grams shared by a document and a benchmark item act as seeds. If they could cover enough of the item, the
longest common token sequences are greedily marked as non-overlapping tiles. Tiles may appear in any order, so an item
whose sentences were reordered or scattered is still detected.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hazecast.frames import union_all
from hazecast.llm.batches import pieces, share
from hazecast.llm.relational import settle
from hazecast.llm.words import (
    HASH_MULTIPLIER,
    ngram_hashes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    extract_lowercase_words,
    concat_ranges,
)

# The benchmark is broadcast in blocks of at most twice this size. Each block requires one scan of the corpus.
BLOCK_BYTES = 8 << 20

_TILE_TYPE = pa.struct(
    {"item_start": pa.int32(), "doc_start": pa.int32(), "length": pa.int32()}
)
_OVERLAP_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(_TILE_TYPE),
    }
)
_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_tile: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the document-item pairs where tiles of at least `min_tile` tokens cover `min_coverage` of the item.

    Tokens are lowercased runs of letters and digits. The output columns are `doc_id`, `text_hash`, `item_id`,
    `coverage` and `tiles`, whose positions are token offsets. The coverage threshold is inclusive.

    Null and empty texts, and items with fewer than `min_tile` tokens, never match. Texts are never truncated. Null ids
    are preserved, benchmark items are deduplicated, and each duplicate document gets its own rows. Other columns are
    ignored. If either input is empty, the result is empty.
    """
    if not 0 < min_coverage <= 1 or min_tile < 1:
        raise ValueError(
            "min_coverage must be above 0 and at most 1, and min_tile positive"
        )
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    benchmark = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    block_overlaps = []
    for items in _blocks(benchmark, block_bytes):
        seeds = share(docs.sparkSession, _SeedIndex(items, min_tile))
        search = partial(_search_overlaps, seeds=seeds, min_coverage=min_coverage)
        block_overlaps.append(
            settle(
                texts.mapInArrow(search, from_arrow_schema(_OVERLAP_SCHEMA)), "overlaps"
            )
        )
        seeds.destroy()
    return union_all(block_overlaps)


def flag_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, the max `coverage` (0 if none) and `item_ids` for each row of `docs`."""
    doc_keys = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    summary = overlaps.groupBy("doc_id", "text_hash").agg(
        F.max("coverage").alias("coverage"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    join_condition = doc_keys["doc_id"].eqNullSafe(summary["doc_id"]) & (
        doc_keys["text_hash"] == summary["text_hash"]
    )
    return doc_keys.join(summary, join_condition, "left").select(
        doc_keys["doc_id"],
        F.col("coverage").isNotNull().alias("contaminated"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return the rows of `docs` that have no benchmark overlap, keeping all columns."""
    join_condition = docs["doc_id"].eqNullSafe(overlaps["doc_id"]) & (
        F.xxhash64(docs["text"]) == overlaps["text_hash"]
    )
    return docs.join(overlaps, join_condition, "left_anti")


def greedy_string_tiling(
    item: np.ndarray, doc: np.ndarray, min_tile: int
) -> list[Tile]:
    """Tile two token sequences, longest match first. Break ties by earliest position in `item`, then in `doc`."""
    item_hasher = _RollingHashes(item)
    doc_hasher = _RollingHashes(doc)
    tiles, max_length = [], min(len(item), len(doc))

    def has_match(length: int) -> bool:
        return np.isin(
            item_hasher.unmarked(length)[1], doc_hasher.unmarked(length)[1]
        ).any()

    while max_length >= min_tile and has_match(min_tile):
        length = max_length if has_match(max_length) else min_tile
        while length < max_length:
            mid = (length + max_length + 1) // 2
            length, max_length = (
                (mid, max_length) if has_match(mid) else (length, mid - 1)
            )
        (item_starts, item_hashes), (doc_starts, doc_hashes) = item_hasher.unmarked(
            length
        ), doc_hasher.unmarked(length)
        match_mask = np.isin(item_hashes, doc_hashes)
        for item_start, window_hash in zip(
            item_starts[match_mask].tolist(), item_hashes[match_mask]
        ):
            for doc_start in doc_starts[doc_hashes == window_hash].tolist():
                item_span = slice(item_start, item_start + length)
                doc_span = slice(doc_start, doc_start + length)
                if item_hasher.marked[item_span].any():
                    break
                if not doc_hasher.marked[doc_span].any() and np.array_equal(
                    item[item_span], doc[doc_span]
                ):
                    item_hasher.marked[item_span] = doc_hasher.marked[doc_span] = True
                    tiles.append(Tile(item_start, doc_start, length))
        max_length = min(length - 1, np.count_nonzero(~item_hasher.marked))
    return tiles


class _RollingHashes:
    """Karp-Rabin hashes of a token sequence, computed from prefix sums in one pass for any window length."""

    def __init__(self, tokens: np.ndarray):
        self.marked = np.zeros(len(tokens), bool)
        self._sums = np.cumulative_sum(
            tokens * np.cumprod(np.full(len(tokens), HASH_MULTIPLIER)),
            include_initial=True,
        )
        self._scales = np.cumprod(np.full(len(tokens), _MULTIPLIER_INVERSE))

    def unmarked(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of the windows that contain no marked token."""
        marked_counts = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._scales[starts],
        )


class _SeedIndex:
    """A block of tokenized items, with an inverted index from n-grams of `size` tokens to the items containing them."""

    def __init__(self, items: pa.Table, size: int):
        words = extract_lowercase_words(items["text"].combine_chunks())
        self.size = size
        self.item_ids = items["item_id"].to_pylist()
        self.tokens = words.hashes()
        self.offsets = words.offsets
        self.lengths = words.lengths
        ngram_counts = np.maximum(words.lengths - size + 1, 0)
        codes, ngrams = pd.factorize(
            ngram_hashes(self.tokens, size)[
                concat_ranges(words.offsets[:-1], ngram_counts)
            ]
        )
        self.grams = pd.Index(ngrams)
        self.holders = lengths_to_segment_ids(ngram_counts)[
            np.argsort(codes, kind="stable")
        ]
        self.holder_offsets = lengths_to_offsets(
            np.bincount(codes, minlength=len(ngrams))
        )

    def in_reach(self, seeds: np.ndarray, min_coverage: float) -> np.ndarray:
        """Return items that could meet `min_coverage` given distinct `seeds`. Each hit covers at most `size` tokens."""
        starts = self.holder_offsets[seeds]
        postings = self.holders[
            concat_ranges(starts, self.holder_offsets[seeds + 1] - starts)
        ]
        items, hit_counts = np.unique(postings, return_counts=True)
        return items[hit_counts * self.size / self.lengths[items] >= min_coverage]


def _search_overlaps(
    batches: Iterator[pa.RecordBatch], seeds: Broadcast, min_coverage: float
) -> Iterator[pa.RecordBatch]:
    index: _SeedIndex = seeds.value
    for batch in pieces(batches, "text"):
        words = extract_lowercase_words(batch["text"])
        tokens = words.hashes()
        seed_ids = index.grams.get_indexer(ngram_hashes(tokens, index.size))
        hits = np.flatnonzero(seed_ids >= 0)
        hit_starts = np.searchsorted(hits, words.offsets[:-1])
        hit_ends = np.searchsorted(hits, words.offsets[1:] - index.size + 1)
        rows = []
        for doc_idx in np.flatnonzero(hit_ends > hit_starts):
            doc_hits = hits[hit_starts[doc_idx] : hit_ends[doc_idx]]
            for item_idx in index.in_reach(np.unique(seed_ids[doc_hits]), min_coverage):
                item_tokens = index.tokens[
                    index.offsets[item_idx] : index.offsets[item_idx + 1]
                ]
                tiles = greedy_string_tiling(
                    item_tokens,
                    tokens[doc_hits[0] : doc_hits[-1] + index.size],
                    index.size,
                )
                coverage = sum(tile.length for tile in tiles) / len(item_tokens)
                if coverage >= min_coverage:
                    doc_offset = doc_hits[0] - words.offsets[doc_idx]
                    doc_tiles = [
                        (tile.item_start, tile.doc_start + doc_offset, tile.length)
                        for tile in sorted(tiles)
                    ]
                    key = (
                        batch[name][doc_idx].as_py() for name in ("doc_id", "text_hash")
                    )
                    rows.append(
                        dict(
                            zip(
                                _OVERLAP_SCHEMA.names,
                                (*key, index.item_ids[item_idx], coverage, doc_tiles),
                            )
                        )
                    )
        yield pa.RecordBatch.from_pylist(rows, _OVERLAP_SCHEMA)


def _blocks(items: DataFrame, block_bytes: int, depth: int = 0) -> Iterator[pa.Table]:
    """Yield items in blocks, checking each block's size before collecting it. Only a single item can exceed the cap."""
    total_bytes, num_items = items.agg(
        F.sum(F.octet_length("text") + 8), F.count("*")
    ).first()
    if num_items <= 1 or total_bytes <= 2 * block_bytes:
        yield items.toArrow()
        return
    num_buckets = min(math.ceil(total_bytes / block_bytes), num_items)
    item_bucket = F.pmod(
        F.xxhash64(F.lit(depth), "item_id", "text"), F.lit(num_buckets)
    )
    for bucket in range(num_buckets):
        yield from filter(
            len, _blocks(items.where(item_bucket == bucket), block_bytes, depth + 1)
        )
