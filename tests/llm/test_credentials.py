"""Tests for secret scanning. All keys, passwords, usernames and addresses are fake."""

import hashlib
import random
import re

from hazecast.llm import queries
from hazecast.llm.credentials import scan_secrets
from tests.llm.building import (
    documents,
    prose,
    stored,
    collect_sorted_tuples,
    with_conflicting_columns,
    write_corpus,
)

ACCESS_ID = "AKIA" + "MADEUP00" * 2
RANDOM_KEY = "MadeUp0Key/" * 4
HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "ſecret",
    "secret",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "😀",
]
FRAGMENTS += ["AKIA", "A1B2C3", "0a1b2c3d" * 2]


def find_high_confidence_spans(text: str) -> list[str]:
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            HIGH_CONFIDENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_secret_spans_query_matches_regex_reference(spark, tmp_path, small_data):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(150))) for _ in range(1000)]
    texts += [row["text"] for row in stored(small_data, "documents")] + [None]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    result_df = queries.secret_spans(spark, write_corpus(tmp_path, documents=rows))
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 4 + ["string"] * 3
    actual = collect_sorted_tuples(result_df)
    for (_, *counts, digest, spans, _), text in zip(actual, texts, strict=True):
        expected = find_high_confidence_spans(text or "")
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in HIGH_CONFIDENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span
            for span in spans.split(",")
            if span.split(":")[0] in HIGH_CONFIDENCE_PATTERNS
        ] == expected
    assert all(sum(row[column] for row in actual) > 20 for column in (1, 2, 3))


def test_low_confidence_matches_require_nearby_complementary_match(
    spark, assert_native
):
    cases = {
        RANDOM_KEY: [],
        "user=kim at https://db.example.org/a.": [],
        f"{RANDOM_KEY} pwd=abc": [],
        f"{ACCESS_ID} 😀 {RANDOM_KEY}": [
            ("access", ACCESS_ID, True),
            ("random_key", RANDOM_KEY, True),
        ],
        f"{ACCESS_ID}{' ' * 200}{RANDOM_KEY}": [
            ("access", ACCESS_ID, True),
            ("random_key", RANDOM_KEY, True),
        ],
        f"{ACCESS_ID}{' ' * 201}{RANDOM_KEY}": [("access", ACCESS_ID, False)],
        f"{ACCESS_ID}\n \n{RANDOM_KEY}": [("access", ACCESS_ID, False)],
        f"https://example.org/{RANDOM_KEY}": [],
        "Host=db.example.org;\nUID=kim;Password=abc12": [
            ("endpoint", "Host=db.example.org", True),
            ("identifier", "UID=kim", True),
            ("short_secret", "Password=abc12", True),
        ],
        "token: abcdefgh for https://example.org.": [
            ("assign", "token: abcdefgh", True),
            ("endpoint", "https://example.org", True),
        ],
    }
    result_df = scan_secrets(documents(spark, cases))
    assert_native(result_df)
    for (_, findings), (text, expected) in zip(
        collect_sorted_tuples(result_df), cases.items(), strict=True
    ):
        assert [
            (finding.kind, text[finding.start : finding.end], finding.linked)
            for finding in findings
        ] == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = f"{prose(1, 100_000)} " + "user=kim pwd=abc " * 20_000
    rows = [
        (None, ACCESS_ID),
        (1, None),
        (2, ""),
        (3, ACCESS_ID),
        (3, ACCESS_ID),
        (3, RANDOM_KEY),
        (4, long_text),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "row", "matches", "findings"
    )
    result_df = scan_secrets(docs_df).selectExpr(
        "doc_id", "size(findings)", "array_max(findings.end)"
    )
    expected = [
        (None, 1, 20),
        (1, 0, None),
        (2, 0, None),
        (3, 0, None),
        (3, 1, 20),
        (3, 1, 20),
    ]
    assert collect_sorted_tuples(result_df) == [
        *expected,
        (4, 40_000, len(long_text) - 1),
    ]
    assert scan_secrets(docs_df.limit(0)).isEmpty()
