"""Parsing and serialisation of WARC 1.1 records (ISO 28500), and atomic file writes."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

_MAX_HEADER_BYTES = 16 << 20
_BUFFER_BYTES = 1 << 20


class Record(NamedTuple):
    """A WARC record. `head` holds the raw version line and header fields, including the terminating blank line."""

    head: bytes
    block: bytes

    @classmethod
    def of(cls, fields: dict[str, object], block: bytes) -> "Record":
        """Build a record from header fields and a content block, omitting fields that are None."""
        lines = [
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        ]
        return cls(
            f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
        )

    def fields(self) -> dict[str, str]:
        """Parse the header fields into a dict keyed by lowercase name."""
        unfolded = (
            self.head.decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
        )
        parts = (line.partition(":") for line in unfolded.split("\n")[1:])
        return {
            name.lower(): value.strip(" \t\r") for name, colon, value in parts if colon
        }

    def payload(self, fields: dict[str, str]) -> bytes:
        """Return the body of an HTTP record, or the whole block otherwise. Transfer encodings are not decoded."""
        if not fields.get("content-type", "").startswith("application/http"):
            return self.block
        blank_line = re.search(rb"\r?\n\r?\n", self.block)
        return self.block[blank_line.end() :] if blank_line else b""

    def __bytes__(self) -> bytes:
        return b"".join((self.head, self.block, b"\r\n\r\n"))


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raises ValueError on malformed or truncated input."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A record should begin at {line[:40]!r}")
        header, length = bytearray(line), None
        while line not in (b"\r\n", b"\n"):
            header += (line := stream.readline(_MAX_HEADER_BYTES))
            if not line or len(header) > _MAX_HEADER_BYTES:
                raise ValueError("A record's header doesn't end")
            if line[:15].lower() == b"content-length:":
                length = int(line[15:])
        if length is None or length < 0 or len(block := stream.read(length)) < length:
            raise ValueError("A record is cut off or states no length")
        yield Record(bytes(header), block)


def escape_uri(url: str) -> str:
    """Percent-encode any characters in a URL that could break a header line."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=~")


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path or URI to a filesystem and the path within it."""
    if path.startswith(("/", "file:")):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def open_file(path: str) -> pa.NativeFile:
    fs, fs_path = resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def publishing(path: str) -> Iterator[pa.NativeFile]:
    """Write to a unique hidden temp file and rename it on success, so a failed task leaves no partial output."""
    fs, fs_path = resolve_filesystem(path)
    folder = fs_path.rpartition("/")[0]
    fs.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)
