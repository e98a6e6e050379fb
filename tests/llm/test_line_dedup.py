"""Tests for line deduplication against a brute-force pairwise reference. The lines and typos are synthetic."""

import itertools
import random

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazecast.llm import edit_distance, line_dedup, queries
from hazecast.llm.edit_distance import banded_distance, measure_without_common_affixes
from hazecast.llm.line_dedup import dedupe_lines, drop_repeated_lines
from hazecast.storage import Folder
from tests.llm.building import (
    documents,
    make_dataframe,
    prose,
    stored,
    collect_sorted_tuples,
    with_conflicting_columns,
)

LETTERS = "abc é梦😀"


def add_typos(rng: random.Random, line: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.choice([0, len(line), *[rng.randrange(len(line) + 1)] * 4])
        line = line[:pos] + rng.choice(["", *LETTERS]) + line[pos + rng.randrange(2) :]
    return line


def deduplicate_brute_force(
    texts: list[str], max_edits: int | None, min_chars: int
) -> list[tuple]:
    """Deduplicate lines by comparing all pairs. Characters are mapped to ASCII because DuckDB counts edits in bytes."""
    distinct_lines = list(
        dict.fromkeys(line for text in texts for line in text.split("\n"))
    )
    ascii_map = {
        ord(char): 1 + i for i, char in enumerate(set("".join(distinct_lines)))
    }
    assert len(ascii_map) < 128
    lines = pd.DataFrame(
        {"line": [line.translate(ascii_map) for line in distinct_lines]}
    ).reset_index(names="place")
    limit = (
        "least(greatest(least(len(a.line), len(b.line)) // 20, 2), 14)"
        if max_edits is None
        else max_edits
    )
    sql = f"""SELECT DISTINCT b.place FROM lines a JOIN lines b
        ON a.place < b.place AND least(len(a.line), len(b.line)) >= {min_chars}
        WHERE if(abs(len(a.line) - len(b.line)) <= {limit}, levenshtein(a.line, b.line) <= {limit}, false)"""
    near_duplicates = {
        distinct_lines[i] for (i,) in duckdb.query_df(lines, "lines", sql).fetchall()
    }

    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        statuses = []
        for line in text.split("\n"):
            status = (
                "exact"
                if line in seen
                else "near" if line in near_duplicates else "kept"
            )
            statuses.append(status if line.strip() else "kept")
            seen.add(line)
        retained_lines = [
            line
            for line, status in zip(text.split("\n"), statuses, strict=True)
            if status == "kept"
        ]
        rows.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(statuses),
                statuses.count("exact"),
                statuses.count("near"),
            )
        )
    return rows


@pytest.mark.parametrize("limit", [0, 1, 2, 5, 14])
def test_banded_distance_matches_levenshtein_up_to_limit(spark, limit):
    rng = random.Random(limit)
    lines = [
        "".join(rng.choices(LETTERS[: rng.randint(1, 7)], k=rng.randrange(90)))
        for _ in range(2000)
    ]
    rows = [
        (line, add_typos(rng, line, rng.randrange(2 * limit + 3))) for line in lines
    ]
    pairs_df = make_dataframe(
        spark, "a string, b string", [*rows, (None, ""), ("", "")]
    )
    expected = F.least(F.levenshtein("a", "b"), F.lit(limit + 1))
    assert (
        pairs_df.where(
            ~banded_distance(F.col("a"), F.col("b"), limit).eqNullSafe(expected)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("max_edits", "min_chars", "crowded_lines"), [(2, 20, 4), (3, 16, 32), (1, 8, 2)]
)
def test_dedupe_lines_matches_brute_force(
    spark, everything_hot, monkeypatch, max_edits, min_chars, crowded_lines
):
    monkeypatch.setattr(line_dedup, "CROWDED_LINES", crowded_lines)
    rng = random.Random(max_edits)
    originals = [
        "".join(rng.choices(LETTERS, k=length))
        for length in [*range(5, 70), 127, 128, 160, 256]
    ]
    originals += [f"{'stock phrase ' * 3}{line}" for line in originals[:30]]
    lines = [
        add_typos(rng, line, rng.randrange(max_edits + 2))
        for line in originals
        for _ in range(6)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    expected = deduplicate_brute_force(texts, max_edits, min_chars)
    assert sum(row[-1] for row in expected) > 100
    assert (
        collect_sorted_tuples(
            dedupe_lines(documents(spark, texts), max_edits, min_chars)
        )
        == expected
    )


@pytest.mark.parametrize("crowded_lines", [3, 32])
def test_edit_threshold_scales_with_line_length(spark, monkeypatch, crowded_lines):
    monkeypatch.setattr(line_dedup, "CROWDED_LINES", crowded_lines)
    monkeypatch.setattr(line_dedup, "TILE_LINES", 4)
    rng, lines = random.Random(crowded_lines), []
    for length in [
        20,
        40,
        *range(56, 66),
        79,
        80,
        96,
        127,
        128,
        160,
        200,
        223,
        255,
        256,
        280,
        319,
        384,
        511,
        640,
    ]:
        max_edits = min(max(length // 20, 2), 14)
        for prefix in ["", "a stock phrase of many lines "]:
            line = (prefix + "".join(rng.choices(LETTERS, k=length)))[:length]
            lines += [
                line,
                *(add_typos(rng, line, rng.randrange(max_edits + 4)) for _ in range(3)),
            ]
        # Worst case: evenly spaced edits of each type invalidate the most segments and shift the others furthest.
        for num_edits, (inserted, num_deleted) in itertools.product(
            [max_edits, max_edits + 1], [("x", 0), ("", 1), ("x", 1)]
        ):
            edited = line = "".join(rng.choices(LETTERS, k=length))
            for pos in reversed(
                range(2, length, length // (num_edits + 1))[:num_edits]
            ):
                edited = edited[:pos] + inserted + edited[pos + num_deleted :]
            lines += [line, edited]
    rng.shuffle(lines)
    expected = deduplicate_brute_force(lines, None, 20)
    assert sum(row[-1] for row in expected) > 150
    assert collect_sorted_tuples(dedupe_lines(documents(spark, lines))) == expected


def test_drops_near_duplicate_with_one_word_changed_per_line(spark):
    lines = [prose(seed) for seed in range(3)]
    original, edited = (
        "\n".join(f"{line[:99]} {word} {line[99:]}" for line in lines)
        for word in ("north", "west")
    )
    assert collect_sorted_tuples(
        drop_repeated_lines(documents(spark, [original, edited]))
    ) == [(0, original)]


def test_handles_edge_case_rows_and_conflicting_columns(spark, assert_native):
    line, long_line = prose(1, 10), prose(2, 30_000)
    rows = [
        (None, line),
        (1, None),
        (2, ""),
        *[(3, f"{line}\n\n \n{line}\n")] * 2,
        (4, "yes\nyet\nyes"),
    ]
    rows += [
        (5, line + "!"),
        (6, long_line),
        (7, f"x{long_line}x\nend"),
        (8, f"{long_line}xxx"),
        (9, "again\n" * 50_000),
    ]
    rows += [(10, long_line + "y" * 15)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "line", "version", "line_nos", "n_near", "a.b"
    )
    result_df = dedupe_lines(docs_df)
    assert_native(result_df)
    assert result_df.columns == [*docs_df.columns, "n_lines", "n_exact"]
    assert collect_sorted_tuples(
        result_df.select("doc_id", "text", "n_lines", "n_exact", "n_near")
    ) == [
        (None, line, 1, 0, 0),
        (1, None, 0, 0, 0),
        (2, "", 1, 0, 0),
        *[(3, f"{line}\n\n \n", 5, 1, 0)] * 2,
        (4, "yes\nyet", 3, 1, 0),
        (5, "", 1, 0, 1),
        (6, long_line, 1, 0, 0),
        (7, "end", 2, 0, 1),
        (8, "", 1, 0, 1),
        (9, "again\n", 50_001, 49_999, 0),
        (10, long_line + "y" * 15, 1, 0, 0),
    ]


def test_drops_document_only_when_all_lines_are_duplicates(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["a\nb", "b\n\na", None, " ", "a\nc"]), "untouched"
    )
    expected = [(0, "a\nb"), (2, None), (3, " "), (4, "c")]
    assert collect_sorted_tuples(drop_repeated_lines(docs_df)) == [
        (*row, "theirs") for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedupe_lines(documents(spark, [])).isEmpty()


def test_deduped_lines_query_matches_brute_force(spark, small_data):
    texts = [row["text"] for row in stored(small_data, "documents")]
    assert collect_sorted_tuples(
        queries.deduped_lines(spark, small_data)
    ) == deduplicate_brute_force(texts, None, 20)


def test_skips_edit_distance_when_prefixes_before_shared_segment_are_dissimilar(
    spark, monkeypatch
):
    def fail_if_evaluated(*_):
        return F.raise_error("an edit distance was computed").cast("int")

    monkeypatch.setattr(line_dedup, "CROWDED_LINES", 1)
    monkeypatch.setattr(line_dedup, "banded_distance", fail_if_evaluated)
    lines = [
        f"{prefix * 8}one stock phrase of many{suffix * 8}"
        for prefix, suffix in itertools.permutations("bdgj", 2)
    ]
    assert collect_sorted_tuples(drop_repeated_lines(documents(spark, lines))) == list(
        enumerate(lines)
    )


def test_skewed_near_duplicate_groups_match_brute_force(
    spark, everything_hot, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_LINES_PER_PROBE", 2)
    monkeypatch.setattr(line_dedup, "TILE_LINES", 30)
    rng = random.Random(5)
    lines = [
        add_typos(rng, line, rng.randrange(22))
        for line in (prose(5)[:300], "ab " * 70)
        for _ in range(80)
    ]
    expected = deduplicate_brute_force(lines, None, 20)
    assert 40 < sum(row[-1] for row in expected) < 150
    assert collect_sorted_tuples(dedupe_lines(documents(spark, lines))) == expected


def test_distinct_lines_table_is_deleted_before_next_corpus_shuffle(spark, monkeypatch):
    files = {}
    existing_tables_by_stage = {}
    original_settle = line_dedup.settle

    def settle_spy(df, stage):
        existing_tables_by_stage[stage] = {
            name for name, file in files.items() if Folder(spark, file).exists()
        }
        files[stage] = (df := original_settle(df, stage)).inputFiles()[0]
        return df

    monkeypatch.setattr(line_dedup, "settle", settle_spy)
    assert collect_sorted_tuples(
        drop_repeated_lines(documents(spark, [prose(1), prose(1) + "!", prose(1)]))
    ) == [(0, prose(1))]
    assert "distinct-lines" in files.keys() - existing_tables_by_stage["suspect-lines"]


def test_affix_stripping_does_not_split_multibyte_characters(spark):
    infix_pairs = [
        ("é", "è"),
        ("é", "ũ"),
        ("😀", "😁"),
        ("😀", "\U0005f600"),
        ("", "梦"),
        ("", ""),
    ]
    pairs_df = make_dataframe(
        spark,
        "a string, b string",
        [tuple(f"añ{infix}😀b" for infix in pair) for pair in infix_pairs],
    )
    assert [
        tuple(row[0])
        for row in pairs_df.select(
            measure_without_common_affixes(pairs_df.a, pairs_df.b, lambda pair: pair)
        ).collect()
    ] == infix_pairs


def test_lines_sharing_first_segment_are_compared_only_in_that_bucket(
    spark, monkeypatch
):
    original_sides_match = line_dedup._sides_match
    first_segment_check = F.assert_true(F.expr("later.part = 0")).isNull()
    monkeypatch.setattr(line_dedup, "CROWDED_LINES", 1)
    monkeypatch.setattr(
        line_dedup,
        "_sides_match",
        lambda edits: first_segment_check & original_sides_match(edits),
    )
    lines = [
        prose(1)[:310] + suffix
        for suffix in ("x" * 10 + "y" * 10, "y" * 10 + "x" * 10, "y" * 10 + "x" * 9)
    ]
    assert collect_sorted_tuples(drop_repeated_lines(documents(spark, lines))) == list(
        enumerate(lines[:2])
    )


def test_shifted_segments_probe_index_without_aggregation(spark, monkeypatch):
    plans, original_settle = {}, line_dedup.settle

    def settle_spy(df, stage):
        plans[stage] = df._jdf.queryExecution().optimizedPlan()
        return original_settle(df, stage)

    monkeypatch.setattr(line_dedup, "settle", settle_spy)
    assert collect_sorted_tuples(
        drop_repeated_lines(documents(spark, [prose(1), f"!{prose(1)}!"]))
    ) == [(0, prose(1))]
    node = plans["shared-entries"]
    while node.nodeName() != "Join":
        node = node.child()
    assert "explode(sequence(" in node.left().toString()
    assert "explode(sequence(" not in node.right().toString()


def test_line_probes_only_shorter_length_classes_and_towards_nearer_end(spark):
    line = "".join(random.Random(0).choices("abcdefgh", k=220))
    lines_df = make_dataframe(spark, "hash long, line binary", [(1, line.encode())])
    probes_df = line_dedup._build_bucket_entries(
        lines_df, line_dedup._EditBudget(2, 14), 20, range(15), indexed=False
    )
    assert probes_df.count() == sum(
        min(segment_index, 11 - segment_index) for segment_index in range(12)
    )


def test_length_filter_prunes_lines_sharing_a_segment_before_reread(spark, monkeypatch):
    tables, original_settle = {}, line_dedup.settle

    def settle_spy(df, stage):
        tables[stage] = original_settle(df, stage)
        return tables[stage]

    monkeypatch.setattr(line_dedup, "settle", settle_spy)
    lines = [prose(1)[:260], prose(1)[:310]]
    assert collect_sorted_tuples(drop_repeated_lines(documents(spark, lines))) == list(
        enumerate(lines)
    )
    assert tables["suspect-lines"].isEmpty()


@pytest.mark.parametrize("crowded_lines", [1, 32])
def test_detects_near_duplicates_regardless_of_line_order_or_edit_position(
    spark, monkeypatch, crowded_lines
):
    monkeypatch.setattr(line_dedup, "CROWDED_LINES", crowded_lines)
    monkeypatch.setattr(line_dedup, "TILE_LINES", 1)
    rng, pairs = random.Random(crowded_lines), []
    for length in [*range(24, 420)] * 5:
        edited = line = "".join(rng.choices("abcdefghijklmnopé梦   ", k=length))
        num_edits = min(max(length // 20, 2), 14) + (rng.random() < 0.1)
        gap = rng.choice(
            [1, rng.randint(1, length // num_edits), *[length // (num_edits + 1)] * 4]
        )
        edit_ops = rng.sample([("x", 0), ("", 1), ("x", 1)], rng.randint(1, 2))
        start = rng.randrange(length - gap * (num_edits - 1))
        for i in reversed(range(num_edits)):
            pos, (inserted, num_deleted) = (
                start + i * gap,
                edit_ops[i * len(edit_ops) // num_edits],
            )
            edited = edited[:pos] + inserted + edited[pos + num_deleted :]
        pairs.append(tuple(rng.sample([line, edited], 2)))
    is_near_duplicate = F.expr(
        "int(levenshtein(a, b) BETWEEN 1 AND least(greatest(least(len(a), len(b)) DIV 20, 2), 14))"
    )
    pairs_df = make_dataframe(
        spark,
        "id long, a string, b string",
        [(i, *pair) for i, pair in enumerate(pairs)],
    )
    expected = collect_sorted_tuples(pairs_df.select("id", is_near_duplicate))
    assert 1_400 < sum(row[1] for row in expected) < 1_900
    result_df = dedupe_lines(documents(spark, ["\n".join(pair) for pair in pairs]))
    assert collect_sorted_tuples(result_df.select("doc_id", "n_near")) == expected


def test_diagonal_distance_matches_levenshtein_up_to_limit(spark):
    rng = random.Random(3)
    lines = [
        "".join(rng.choices(LETTERS[: rng.randint(1, 7)], k=rng.randrange(max_len)))
        for max_len in [9, 600] * 2000
    ]
    rows = [
        (line, add_typos(rng, line, rng.randrange(20)), rng.randrange(15))
        for line in lines
    ]
    pairs_df = make_dataframe(
        spark,
        "a string, b string, most int",
        [*rows, (None, "", 2), ("", "", 0), ("\ufeffa", "a", 1)],
    )
    expected = F.when(
        F.levenshtein("a", "b") <= pairs_df.most, F.levenshtein("a", "b")
    ).otherwise(-1)
    actual = edit_distance.diagonal_distance(pairs_df.a, pairs_df.b, pairs_df.most)
    assert pairs_df.where(~actual.eqNullSafe(expected)).collect() == []
