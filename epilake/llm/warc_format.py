"""Encode and parse WARC files (ISO 28500), uncompressed or with one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import BinaryIO
from urllib.parse import quote

# Field names are case-insensitive, so they are stored in lower case.
Headers = dict[str, str]

_MAX_LINE_BYTES = 1 << 24


class CorruptArchiveError(ValueError):
    """Raised when the input is not a valid WARC record."""


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Encode a record, percent-encoding control characters in fields to prevent header injection."""
    fields = [*headers.items(), ("Content-Length", str(len(block)))]
    lines = [
        re.sub(r"[\x00-\x1f]", lambda m: quote(m[0]), f"{k}: {v}") for k, v in fields
    ]
    record = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"
    return gzip.compress(record, compresslevel=3, mtime=0) if compress else record


def read_records(
    stream: BinaryIO, compressed: bool, offsets: Sequence[int] | None = None
) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    """Yield each record's headers and a lazy block reader that is valid until the next record.

    With ``offsets``, only the records starting at those offsets are read, and a block is
    decompressed only when requested. Otherwise, the whole stream is read sequentially.
    """
    for offset in [0] if offsets is None else offsets:
        stream.seek(offset)
        reader = gzip.GzipFile(fileobj=stream, mode="rb") if compressed else stream
        while (headers := _read_headers(reader)) is not None:
            size = int(headers["content-length"])
            block_end = reader.tell() + size
            yield headers, lambda reader=reader, size=size: _read_exactly(reader, size)
            if offsets is not None:
                break
            reader.seek(block_end)
            if _read_exactly(reader, 2) != b"\r\n":
                raise CorruptArchiveError("a record does not end where its length says")


def split_http(headers: Headers, block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP head and payload. Return ``(None, block)`` if it is not HTTP."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return None, block
    head, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return head.decode("latin-1"), b"".join(body)


def _read_headers(stream: io.BufferedIOBase) -> Headers | None:
    while (line := stream.readline(_MAX_LINE_BYTES)) in (b"\r\n", b"\n"):
        continue
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record begins with {line[:20]!r}")
    headers: Headers = {}
    name = ""
    while (
        text := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if text[0] in " \t" and name:
            headers[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name, value = name.lower(), value.strip()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no length")
    return headers


def _read_exactly(stream: io.BufferedIOBase, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise CorruptArchiveError("the file ends within a record")
    return data
