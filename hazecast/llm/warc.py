"""Write WARC archives, make them seekable, and read them in parallel.

An archive compressed as a single gzip stream is not splittable. `normalise_archives` decompresses it once, rewrites
each record as a separate gzip member, and writes a sidecar index of the member offsets. Spark reads that index like
any table, so `read_archives` can split a file across tasks or fetch individual records.

Each step returns a manifest of the files that its successful task attempts wrote, and the next step reads only those.
"""

import gzip
import io
import itertools
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hazecast.llm.batches import CHUNK_BYTES, pieces
from hazecast.llm.relational import get_hot_key_salts, salted_join, settle
from hazecast.llm.warc_format import (
    Record,
    escape_uri,
    open_file,
    publishing,
    read_records,
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
_WRITE_RESULT_SCHEMA = pa.schema({"path": pa.string(), "n_records": pa.int64()})
_NORMALISE_RESULT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "n_records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "page_id": pa.string(),
        "head": pa.binary(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row of `pages` to single-stream gzip archives of about `file_bytes` before compression.

    Returns each archive's `path` and `n_records`. The payload is the full `html` in UTF-8, or empty if null. Payloads
    of at least `min_revisit_bytes` are deduplicated: the largest `page_id` is written as a response and the others as
    revisits. Rows that tie with that id or have a null id are also responses. A null `url` becomes "about:blank".
    Other columns are ignored, and empty input writes no files.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    large_pages = pages.where(F.octet_length("payload") >= min_revisit_bytes)
    originals = (
        large_pages.groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
    )
    originals = settle(originals, "repeated-payloads")
    # Small payloads never match, so spread their join keys to avoid skew on the digest of the empty page.
    join_key = F.when(
        F.octet_length("payload") >= min_revisit_bytes, F.col("digest")
    ).otherwise(F.hex(F.hash("page_id", "url")))
    hot_key_salts = get_hot_key_salts(originals, "digest", "n")
    keyed_originals = originals.withColumnRenamed("digest", "key")
    records = salted_join(
        pages.withColumn("key", join_key),
        keyed_originals,
        ["key"],
        hot_key_salts,
        F.col("page_id"),
        "left",
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write, folder=folder, date=date, file_bytes=file_bytes)
    refers_to = F.when(
        F.col("page_id") < F.col("original"), _record_id(F.col("original"))
    ).alias("refers_to")
    records = records.select(
        "page_id",
        "url",
        "payload",
        "digest",
        _record_id(F.col("page_id")).alias("id"),
        refers_to,
    )
    return settle(
        records.mapInArrow(write_partition, from_arrow_schema(_WRITE_RESULT_SCHEMA)),
        "written-archives",
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every ".warc.gz" file under `folder`."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def normalise_archives(
    archives: DataFrame, folder: str, level: int = 4, salvage: bool = False
) -> DataFrame:
    """Rewrite each gzip file in column `path` into `folder` with a member per record, beside its ".index.jsonl".

    Returns each `source`, its new `path`, `n_records` and any `error`. Records are copied byte for byte, one at a
    time, however the source was split into members. A damaged or cut-off file fails the job; with `salvage`, it keeps
    the records before the damage and states the error. Null paths are skipped and repeated ones count once. A rerun
    writes the same files again.
    """
    paths = archives.select("path").dropna().distinct()
    partitioned_paths = paths.repartition(max(paths.count(), 1))
    normalise_partition = partial(
        _normalise, folder=folder, level=level, salvage=salvage
    )
    return settle(
        partitioned_paths.mapInArrow(
            normalise_partition, from_arrow_schema(_NORMALISE_RESULT_SCHEMA)
        ),
        "normalised-archives",
    )


def read_index(manifest: DataFrame, folder: str) -> DataFrame:
    """Read each record's `archive`, `offset`, `length`, type, id and URL for the normalised archives in `manifest`."""
    spark = manifest.sparkSession
    if manifest.isEmpty():
        return spark.createDataFrame([], _INDEX_SCHEMA)
    entries = spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter="*.index.jsonl", mode="FAILFAST"
    )
    entries = entries.withColumn("archive", F.concat(F.lit(f"{folder}/"), "archive"))
    return entries.join(
        manifest.select(F.col("path").alias("archive")), "archive", "left_semi"
    )


def read_archives(index: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """Read the records listed in `index`, with their main fields, raw `head` and `payload`."""
    splits = index.select(
        "archive",
        "offset",
        "length",
        F.floor(F.col("offset") / split_bytes).alias("split"),
    )
    num_partitions = (index.agg(F.sum("length")).first()[0] or 0) // split_bytes + 1
    sorted_splits = splits.repartition(
        num_partitions, "archive", "split"
    ).sortWithinPartitions("archive", "offset")
    records = sorted_splits.mapInArrow(_read, from_arrow_schema(_RECORD_SCHEMA))
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each record's `page_id`, full payload size and SHA-1, `record_type`, and the page that it `refers_to`.

    A revisit takes its size and digest from the referenced response, or gets nulls if that is missing from `records`.
    """
    payload_exprs = [
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    ]
    records = settle(
        records.selectExpr(
            "page_id", *payload_exprs, "record_type", "refers_to", "record_id"
        ),
        "read-records",
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    full_records = records.where(~is_revisit)
    revisits = records.where(is_revisit).select("page_id", "record_type", "refers_to")
    targets = full_records.select(
        F.col("record_id").alias("refers_to"),
        F.col("page_id").alias("original"),
        "payload_bytes",
        "payload_digest",
    ).distinct()
    hot_key_salts = get_hot_key_salts(
        revisits.dropna(subset="refers_to").groupBy("refers_to").count(),
        "refers_to",
        "count",
    )
    resolved = salted_join(
        revisits, targets, ["refers_to"], hot_key_salts, F.col("page_id"), "left"
    )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original").alias("refers_to"),
    ]
    return (
        full_records.withColumn("original", F.lit(None).cast("long"))
        .select(columns)
        .union(resolved.select(columns))
    )


def _record_id(page_id: Column) -> Column:
    """Build a deterministic, name-based UUID, so that a revisit can reference its response without a lookup."""
    md5_hex = F.md5(
        F.concat_ws(" ", F.coalesce(page_id.cast("string"), "url"), "digest")
    )
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_page_record(page: dict, date: str) -> Record:
    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["id"],
        "WARC-Date": date,
        "WARC-Target-URI": escape_uri(page["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Refers-To": page["refers_to"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEAD.format(len(page["payload"]))
    return Record.of(
        fields, http_header.encode() + (b"" if is_revisit else page["payload"])
    )


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = (page for chunk in pieces(batches, "payload") for page in chunk.to_pylist())
    for first_page in pages:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        count = 0
        with publishing(path) as file, gzip.GzipFile(
            "", "wb", 1, file, mtime=0
        ) as stream:
            for count, page in enumerate(itertools.chain([first_page], pages), 1):
                stream.write(bytes(_build_page_record(page, date)))
                if stream.tell() >= file_bytes:
                    break
        yield pa.record_batch([[path], [count]], schema=_WRITE_RESULT_SCHEMA)


def _normalise(
    batches: Iterator[pa.RecordBatch], folder: str, level: int, salvage: bool
) -> Iterator[pa.RecordBatch]:
    for source in (path for batch in batches for path in batch["path"].to_pylist()):
        name = (
            f"{xxhash.xxh3_64_hexdigest(source.encode())}-{source.rpartition('/')[2]}"
        )
        count, offset, error = 0, 0, None
        # Commit the index last, so that it never references a missing archive.
        with publishing(f"{folder}/{name}.index.jsonl") as index, publishing(
            f"{folder}/{name}"
        ) as archive:
            with open_file(source) as file, gzip.GzipFile(
                mode="rb", fileobj=file
            ) as stream:
                try:
                    for record in read_records(stream):
                        member, fields = (
                            zlib.compress(bytes(record), level, wbits=31),
                            record.fields(),
                        )
                        archive.write(member)
                        entry = {
                            "archive": name,
                            "offset": offset,
                            "length": len(member),
                            **_extract_main_fields(fields),
                        }
                        index.write(f"{json.dumps(entry)}\n".encode())
                        count, offset = count + 1, offset + len(member)
                except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as exc:
                    if not salvage:
                        raise ValueError(
                            f"{source} is damaged after {count} records"
                        ) from exc
                    error = str(exc)
        yield pa.record_batch(
            [[source], [f"{folder}/{name}"], [count], [error]],
            schema=_NORMALISE_RESULT_SCHEMA,
        )


def _extract_main_fields(fields: dict[str, str]) -> dict[str, str | None]:
    column_to_field = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    return {column: fields.get(name) for column, name in column_to_field.items()}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    rows, buffered_bytes = [], 0
    for archive, archive_entries in itertools.groupby(
        entries, lambda entry: entry["archive"]
    ):
        with open_file(archive) as file:
            for entry in archive_entries:
                member = zlib.decompress(
                    file.read_at(entry["length"], entry["offset"]), wbits=31
                )
                (record,) = read_records(io.BytesIO(member))
                fields = record.fields()
                references = {
                    "refers_to": fields.get("warc-refers-to"),
                    "page_id": fields.get("page-id"),
                }
                content = {"head": record.head, "payload": record.payload(fields)}
                rows.append(entry | _extract_main_fields(fields) | references | content)
                if (buffered_bytes := buffered_bytes + len(member)) >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
