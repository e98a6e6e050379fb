"""Tests for reading and writing WARC files. All pages and corrupt files are synthetic."""

import gzip
import hashlib
import io
import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from hazecast.llm import queries, queries_sql, warc
from hazecast.llm.warc_format import Record, read_records
from tests.comparing import assert_same_rows
from tests.llm.building import (
    make_dataframe,
    prose,
    run_sql,
    collect_sorted_tuples,
    with_conflicting_columns,
    write_corpus,
)

PAGE_SCHEMA = "page_id long, url string, html string"
EMBEDDED_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def make_third_party_records(count: int) -> list[bytes]:
    """Build records as a third-party writer might: WARC 1.0, different header casing and a folded header."""
    blocks = [(prose(i, 300) + EMBEDDED_WARC_RECORD).encode() for i in range(count)]
    header = "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:{}>\r\ncontent-length: {}\r\n\r\n"
    return [
        header.format(i, len(block)).encode() + block + b"\r\n\r\n"
        for i, block in enumerate(blocks)
    ]


def test_archived_pages_matches_reference_sql(spark, tmp_path, everything_hot):
    bodies = (
        ["é" * 500] * 4
        + ["x" * 999] * 2
        + [
            None,
            "",
            None,
            EMBEDDED_WARC_RECORD * 40,
            EMBEDDED_WARC_RECORD * 40,
            prose(1, 400_000),
        ]
    )
    pages = [
        {"page_id": 7 * i % 13, "url": None, "html": html}
        for i, html in enumerate(bodies)
    ]
    data_dir = write_corpus(tmp_path, pages=pages)
    result_df = queries.archived_pages(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "string",
        "bigint",
    ]
    assert_same_rows(result_df, run_sql(data_dir, queries_sql.ARCHIVED_PAGES))


def test_empty_corpus_returns_no_records(spark, tmp_path):
    assert queries.archived_pages(spark, write_corpus(tmp_path)).isEmpty()


def test_edge_case_rows_round_trip(spark, tmp_path):
    body = prose(2, 300)
    rows = [
        (1, "http://a/ä b\r\nX: y", body),
        (2, None, body),
        (2, None, body),
        (None, "http://b/", body),
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, PAGE_SCHEMA, rows), "digest", "payload", "key", "original"
    ).coalesce(1)
    archives_df = warc.write_archives(
        pages_df,
        f"file://{tmp_path}/whole",
        datetime(2024, 5, 1, tzinfo=UTC),
        file_bytes=1,
    )
    normalised_df = warc.normalise_archives(archives_df, f"{tmp_path}/seekable")
    records_df = warc.read_archives(
        warc.read_index(normalised_df, f"{tmp_path}/seekable")
    )

    assert archives_df.count() == 4
    assert collect_sorted_tuples(records_df.select("page_id", "url", "payload")) == [
        (None, "http://b/", body.encode()),
        (1, "http://a/%C3%A4%20b%0D%0AX:%20y", b""),
        *[(2, "about:blank", body.encode())] * 2,
    ]
    size_and_digest = (len(body.encode()), hashlib.sha1(body.encode()).hexdigest())
    assert collect_sorted_tuples(warc.resolve_revisits(records_df)) == [
        (None, *size_and_digest, "response", None),
        (1, *size_and_digest, "revisit", 2),
        *[(2, *size_and_digest, "response", None)] * 2,
    ]


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    records = make_third_party_records(50)
    source_dir = tmp_path / "in put"
    uncompressed = b"".join(records)
    source_dir.mkdir()
    files = {
        "one-stream": gzip.compress(uncompressed),
        "odd-members": gzip.compress(uncompressed[:1234])
        + gzip.compress(uncompressed[1234:]),
        "cut-off": gzip.compress(uncompressed)[:-3000],
        "not-gzip": uncompressed,
        "no-records": gzip.compress(b""),
    }
    for name, content in files.items():
        (source_dir / f"{name}.warc.gz").write_bytes(content)

    archives_df = warc.list_archives(spark, str(source_dir))
    with pytest.raises(PythonException, match="cut-off.warc.gz is damaged"):
        warc.normalise_archives(
            archives_df.where("path LIKE '%cut-off%'"), str(tmp_path / "strict")
        )
    normalised_df = warc.normalise_archives(
        archives_df.union(archives_df), str(tmp_path / "out"), salvage=True
    )
    results = {
        Path(row.source).name.removesuffix(".warc.gz"): row
        for row in normalised_df.collect()
    }
    assert {name for name, row in results.items() if row.error} == {
        "cut-off",
        "not-gzip",
    }
    assert [
        results[name].n_records for name in ("one-stream", "odd-members", "no-records")
    ] == [50, 50, 0]
    assert 30 < results["cut-off"].n_records < 50
    for row in results.values():
        data = Path(row.path).read_bytes()
        index = [
            json.loads(line)
            for line in Path(f"{row.path}.index.jsonl").read_text().splitlines()
        ]
        members = [data[entry["offset"] :][: entry["length"]] for entry in index]
        assert (
            list(map(gzip.decompress, members)) == records[: row.n_records]
            and b"".join(members) == data
        )

    filtered_index_df = warc.read_index(
        normalised_df.where("error IS NULL"), str(tmp_path / "out")
    ).where("record_id = '<urn:7>'")
    assert (
        collect_sorted_tuples(warc.read_archives(filtered_index_df).select("payload"))
        == [((prose(7, 300) + EMBEDDED_WARC_RECORD).encode(),)] * 2
    )


@pytest.mark.parametrize(
    "data",
    [
        b"junk\r\n",
        b"WARC/1.1\r\nA: b\r\n",
        b"WARC/1.1\r\n\r\n",
        bytes(Record.of({}, b"abcdefgh"))[:-6],
    ],
)
def test_rejects_malformed_records(data):
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(data)))
