"""Tests for benchmark decontamination against a brute-force tiling reference. Benchmark items are synthetic."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm import queries
from hazecast.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
    greedy_string_tiling,
)
from tests.llm.building import (
    documents,
    make_dataframe,
    prose,
    stored,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
)

ITEM_SCHEMA = "item_id long, text string"
ITEM_TEXT = words(500, 24)


def find_tiles_brute_force(item: list, doc: list, min_tile: int) -> list[tuple]:
    item, doc, tiles = list(item), list(doc), []

    def get_match_length(item_start: int, doc_start: int) -> int:
        pairs = zip([*item[item_start:], "end"], [*doc[doc_start:], "other end"])
        return next(
            length
            for length, (item_token, doc_token) in enumerate(pairs)
            if item_token != doc_token
        )

    while True:
        matches = [
            (i, j, get_match_length(i, j))
            for i in range(len(item))
            for j in range(len(doc))
        ]
        i, j, length = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if length < min_tile:
            return tiles
        tiles.append((i, j, length))
        item[i : i + length], doc[j : j + length] = ["marked"] * length, [
            "marked too"
        ] * length


def part(start: int, end: int) -> str:
    return " ".join(ITEM_TEXT[start:end])


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=25),
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 4),
)
def test_greedy_string_tiling_matches_brute_force(item, doc, min_tile):
    actual = greedy_string_tiling(
        np.array(item, np.uint64), np.array(doc, np.uint64), min_tile
    )
    assert actual == find_tiles_brute_force(item, doc, min_tile)


def test_detects_reordered_passages_regardless_of_block_size(spark):
    texts = [
        f"x {part(16, 24)}. x, x {part(0, 8).upper()}\nx {part(8, 16)}",
        f"x {part(0, 12)}",
        f"x {part(0, 11)}",
        f"{part(11, 13)} " + f"x {part(0, 6)} " * 5,
        " x ".join(part(start, start + 3) for start in range(0, 24, 3)),
        prose(3, 30) + " x " + prose(4, 30),
    ]
    benchmark_df = make_dataframe(
        spark,
        ITEM_SCHEMA,
        [(9, part(0, 24)), *((seed, prose(seed, 30)) for seed in range(5))],
    )
    for block_bytes in (400, 10**6):
        overlaps_df = find_overlaps(
            documents(spark, texts).coalesce(1), benchmark_df, block_bytes=block_bytes
        )
        assert collect_sorted_tuples(overlaps_df.drop("text_hash")) == [
            (0, 9, 1.0, [(0, 11, 8), (8, 20, 8), (16, 1, 8)]),
            (1, 9, 0.5, [(0, 1, 12)]),
            (5, 3, 1.0, [(0, 0, 30)]),
            (5, 4, 1.0, [(0, 31, 30)]),
        ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    leaked_text = part(0, 24)
    rows = [
        (None, leaked_text),
        (1, None),
        (2, ""),
        (3, leaked_text),
        (3, leaked_text),
        (3, "too short"),
    ]
    rows += [(4, f"{prose(1, 300_000)} {leaked_text}")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "text_hash", "item_id", "coverage"
    )
    benchmark_df = make_dataframe(
        spark,
        ITEM_SCHEMA,
        [
            (1, leaked_text),
            (1, leaked_text),
            (2, leaked_text),
            (None, leaked_text),
            (3, None),
            (4, ""),
            (5, "too short"),
        ],
    )
    overlaps_df = find_overlaps(
        docs_df, with_conflicting_columns(benchmark_df, "doc_id")
    )
    clean = (False, 0.0, [])
    flagged = (True, 1.0, [1, 2])
    expected = [
        (None, flagged),
        (1, clean),
        (2, clean),
        (3, clean),
        (3, flagged),
        (3, flagged),
        (4, flagged),
    ]
    assert collect_sorted_tuples(flag_contaminated(docs_df, overlaps_df)) == [
        (doc_id, *status) for doc_id, status in expected
    ]
    assert collect_sorted_tuples(drop_contaminated(docs_df, overlaps_df)) == [
        (*rows[i], *["theirs"] * 3) for i in (1, 2, 5)
    ]
    assert (
        find_overlaps(docs_df, benchmark_df.limit(0)).isEmpty()
        and find_overlaps(docs_df.limit(0), benchmark_df).isEmpty()
    )


def test_benchmark_leaks_query_matches_substring_search(spark, medium_data):
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = {
        row["item_id"]: normalize_text(row) for row in stored(medium_data, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize_text(row) for row in stored(medium_data, "documents")
    }
    expected = [
        (doc_id, [item_id for item_id in items if items[item_id] in text])
        for doc_id, text in texts.items()
    ]
    assert any(item_ids for _, item_ids in expected)
    assert (
        collect_sorted_tuples(
            queries.benchmark_leaks(spark, medium_data).select("doc_id", "item_ids")
        )
        == expected
    )
