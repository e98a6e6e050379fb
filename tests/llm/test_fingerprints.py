"""Tests for spot signatures and fingerprint matching against a pure Python reference."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from hazecast.llm import fingerprints
from hazecast.llm.fingerprints import (
    ANCHORS,
    match_fingerprints,
    pruned_jaccard,
    spot_signatures,
)
from tests.llm.building import (
    documents,
    make_dataframe,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
)


def spots(text: str | None, chain: int = 2, distance: int = 1) -> frozenset:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    anchored_chains = {
        (token, *content_tokens[: chain * distance : distance])
        for i, token in enumerate(tokens)
        if token in ANCHORS
        and (content_tokens := [word for word in tokens[i:] if word not in ANCHORS])
    }
    fallback_chains = {
        tuple(tokens[i : i + chain * distance : distance]) for i in range(len(tokens))
    }
    return frozenset(anchored_chains or fallback_chains or {text or ""})


def likeness(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right)


def generate_text_variants() -> list[str]:
    rng, texts = random.Random(0), []
    for seed, length in enumerate([3, 12, 40, 90, 200]):
        for _ in range(20):
            tokens = words(seed, length)
            pos = rng.randrange(length)
            tokens[pos : pos + rng.randrange(length // 2 + 1)] = words(
                rng.randrange(5), rng.randrange(length // 3 + 1)
            )
            texts.append(" ".join(tokens))
    return texts


@pytest.mark.parametrize(("chain", "distance", "threshold"), [(2, 1, 0), (3, 2, 0.5)])
def test_signature_jaccard_similarity_matches_reference(
    spark, chain, distance, threshold
):
    texts = [
        *generate_text_variants(),
        None,
        "",
        "?",
        "the of",
        "no anchors",
        "Cats, in THE hat!",
        "dogs in the hat",
        "梦 x y",
        "x y",
    ]
    pairs_df = make_dataframe(
        spark,
        "n long, a string, b string",
        [(n, *pair) for n, pair in enumerate(itertools.pairwise(texts))],
    )
    left, right = (
        spot_signatures(F.col(name), chain=chain, distance=distance) for name in "ab"
    )
    signature_sets = [spots(text, chain, distance) for text in texts]
    assert collect_sorted_tuples(
        pairs_df.select("n", F.size(left), pruned_jaccard(left, right, threshold))
    ) == [
        (n, len(a), likeness(a, b) if likeness(a, b) >= threshold else None)
        for n, (a, b) in enumerate(itertools.pairwise(signature_sets))
    ]


@pytest.mark.parametrize("threshold", [0.7, 0.4])
def test_pruning_preserves_all_matches(spark, everything_hot, assert_native, threshold):
    signature_sets = list(map(spots, generate_text_variants()))
    class_ids = [signature_sets.index(signatures) for signatures in signature_sets]
    pairs = [
        (a, b, likeness(signature_sets[a], signature_sets[b]))
        for a, b in itertools.combinations(sorted(set(class_ids)), 2)
    ]
    matches = match_fingerprints(documents(spark, generate_text_variants()), threshold)
    assert_native(matches.links)
    assert collect_sorted_tuples(matches.members) == list(enumerate(class_ids))
    assert (
        collect_sorted_tuples(matches.links)
        == [pair for pair in pairs if pair[2] >= threshold]
        != []
    )


def test_near_duplicate_group_is_paired_in_bounded_tiles(spark, monkeypatch):
    tiled_dfs = []
    original_tiled = fingerprints._tiled
    monkeypatch.setattr(fingerprints, "TILE_SETS", 10)
    monkeypatch.setattr(
        fingerprints,
        "_tiled",
        lambda df: tiled_dfs.append(original_tiled(df)) or tiled_dfs[0],
    )
    links_df = match_fingerprints(
        documents(spark, [f"{prose(1, 100)} of copy{i}" for i in range(100)])
    ).links
    assert collect_sorted_tuples(links_df.select("class_id", "other_id")) == list(
        itertools.combinations(range(100), 2)
    )
    assert (
        tiled_dfs[0]
        .groupBy("spot", "part", "own", "other")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 20
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = prose(1, 100_000)
    text_with_boilerplate = f"Home | News | Contact\n{prose(2)} end end\nShare Print"
    rows = [
        (None, long_text),
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, f"{long_text} of more"),
        (5, text_with_boilerplate),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (6, f"{prose(2)} end end")]),
        "spots",
        "digest",
        "class_id",
    )
    matches = match_fingerprints(docs_df)
    assert collect_sorted_tuples(matches.members) == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 5),
    ]
    assert collect_sorted_tuples(matches.links) == [
        (3, 4, pytest.approx(0.9999, abs=0.0001))
    ]
    assert all(df.isEmpty() for df in match_fingerprints(docs_df.limit(0)))
