"""Tests for the Jaccard similarity join against a brute-force pairwise reference."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm import jaccard_join, queries, queries_sql
from hazecast.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from hazecast.llm.shingles import build_bitmap_signatures, overlap, build_shingle_sets
from tests.comparing import assert_same_rows
from tests.llm.building import (
    documents,
    prose,
    run_sql,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
)


def shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def cluster_brute_force(texts: list, percent: int) -> list[tuple]:
    sets = list(map(shingles, texts))
    labels = np.arange(len(texts))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            labels[np.isin(labels, labels[[a, b]])] = labels[[a, b]].min()
    return [(doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in range(len(texts))]


def generate_near_duplicates() -> list[str]:
    """Repeatedly edit a few base texts so that many pairs fall near the threshold. All share a boilerplate header."""
    rng, texts = random.Random(3), []
    for seed, length in enumerate([9, 30, 57, 63, 120, 250]):
        variants = [words(seed, length)]
        for _ in range(45):
            edited = list(rng.choice(variants))
            for _ in range(rng.randrange(2 + length // 30)):
                pos = rng.randrange(len(edited))
                edited[pos : pos + rng.randrange(3)] = words(
                    rng.randrange(10**6), rng.randrange(1, 4)
                )
            variants.append(edited)
        texts += [f"{prose(99, 8)}\n{' '.join(variant)}" for variant in variants]
    rng.shuffle(texts)
    return texts


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAéÉ  \n\xa0", max_size=40), min_size=2, max_size=2)
)
def test_shingle_overlap_matches_reference_and_bitmap_bound_holds(texts):
    left, right = build_shingle_sets(pa.array(texts, pa.string()), 5).each()
    expected_left, expected_right = map(shingles, texts)
    assert (len(left), len(right)) == (len(expected_left), len(expected_right))
    if expected_left and expected_right:
        assert overlap(left, right) == len(expected_left & expected_right)
        assert np.bitwise_count(
            np.bitwise_xor(*build_bitmap_signatures([left, right]))
        ).sum() <= len(expected_left ^ expected_right)


@pytest.mark.parametrize(
    ("percent", "tile_shingles"), [(80, 500), (45, jaccard_join.TILE_SHINGLES)]
)
def test_near_duplicate_groups_match_brute_force(
    spark, everything_hot, monkeypatch, percent, tile_shingles
):
    monkeypatch.setattr(jaccard_join, "HOT_ROWS", 20)
    texts = generate_near_duplicates()
    expected = cluster_brute_force(texts, percent)
    assert 5 < len({component for *_, component in expected}) < 200
    assert (
        collect_sorted_tuples(
            find_near_duplicate_groups(
                documents(spark, texts), percent, 5, tile_shingles
            )
        )
        == expected
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    nine_words = "a b c d e f g h i"
    long_text = prose(1, 200_000)
    cases = [
        ((None, nine_words), 5, None),
        ((1, None), 0, 1),
        ((2, " \n"), 0, 2),
        ((3, ""), 0, 3),
        ((4, "Two  words"), 1, 4),
        ((5, "two\tWORDS "), 1, 4),
        ((6, nine_words[:-2]), 4, 6),
        ((7, nine_words), 5, 6),
        ((7, nine_words), 5, 6),
        ((8, "É"), 1, 8),
        ((9, "é"), 1, 9),
        ((10, "é"), 1, 9),
        ((10, long_text), len(shingles(long_text)), 9),
        ((11, long_text + " more"), len(shingles(long_text)) + 1, 9),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [row for row, *_ in cases]),
        "size",
        "digest",
        "key",
        "component_id",
    )
    assert collect_sorted_tuples(find_near_duplicate_groups(docs_df)) == [
        (row[0], size, component) for row, size, component in cases
    ]


def test_keeps_smallest_id_per_group_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [prose(1), prose(2), prose(1) + " more", None, None]),
        "component_id",
    )
    assert collect_sorted_tuples(
        drop_near_duplicates(docs_df)
    ) == collect_sorted_tuples(docs_df.where("doc_id != 2"))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_jaccard_groups_query_matches_sql_reference(spark, medium_data):
    assert_same_rows(
        queries.jaccard_groups(spark, medium_data),
        run_sql(medium_data, queries_sql.JACCARD_GROUPS),
    )
