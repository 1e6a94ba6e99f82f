"""Serialize and parse WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a stream contains a malformed or truncated WARC record."""


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def payload_digest(payload: bytes) -> str:
    return encode_base32(hashlib.sha1(payload).digest())


def encode_target_uri(url: str | None) -> str:
    """Make a URL header-safe by percent-encoding whitespace, control and non-ASCII characters."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else "about:blank"


def build_http_record(
    fields: Mapping[str, object], payload: bytes, omit_payload: bool
) -> bytes:
    """Build an HTTP response record with the given WARC fields, skipping any that are None."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b"
        % (len(payload), b"" if omit_payload else payload)
    )
    header_lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return b"".join(
        ("\r\n".join(header_lines).encode(), _BLANK_LINE, block, _BLANK_LINE)
    )


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and fields keyed by lowercase name, or None at EOF."""
    while (line := stream.readline(_CHUNK_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record starts with {line[:20]!r}")
    header_lines, fields, name = [line], {}, ""
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise CorruptArchiveError("the archive ends inside a header")
        header_lines.append(line)
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no valid Content-Length")
    return b"".join([*header_lines, line]), fields


def iter_block_chunks(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the content block after a header in bounded chunks, then the record terminator."""
    remaining_bytes = int(fields["content-length"])
    while remaining_bytes:
        chunk = stream.read(min(remaining_bytes, _CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("the archive ends inside a record")
        remaining_bytes -= len(chunk)
        yield chunk
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptArchiveError("a record doesn't end where its Content-Length says")
    yield _BLANK_LINE


def read_payload(stream: BinaryIO, fields: Mapping[str, str]) -> bytes:
    """Read the content block after a WARC header, stripping the HTTP header if present."""
    *chunks, _ = iter_block_chunks(stream, fields)
    block = b"".join(chunks)
    is_http = fields.get("content-type", "").startswith("application/http")
    return block.partition(_BLANK_LINE)[2] if is_http else block
