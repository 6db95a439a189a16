"""Serialize and parse WARC records (ISO 28500), uncompressed or one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
MAX_HEADER_BYTES = 1 << 20

# Positional read: takes (length, offset) and returns up to `length` bytes of a file.
ReadAt = Callable[[int, int], bytes | memoryview]

_BLANK_LINE = b"\r\n\r\n"
_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n((?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n)++)\r\n"
)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_GZIP_WINDOW, _GZIP_LEVEL = 31, 3
_INFLATE_BYTES = 8192


def payload_digest(payload: bytes) -> str:
    """Return the payload's Base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(
    record_id: str,
    url: str,
    date: str,
    payload: bytes,
    refers_to: str | None,
    compress: bool,
) -> bytes:
    """Build an HTML response record, or a revisit record with no payload if `refers_to` is set."""
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode() + (b"" if refers_to else payload)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to:
        fields |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": f"<{refers_to}>"}
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = _BLANK_LINE.join([header.encode(), block, b""])
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WINDOW) if compress else record


def find_next_record_offset(read_at: ReadAt, offset: int) -> int | None:
    """Return the next record's offset, or None if no well-formed record starts at `offset`."""
    if read_at(len(GZIP_MAGIC), offset) == GZIP_MAGIC:
        prefix = b""
        try:
            for content, end in _inflate(read_at, offset):
                prefix = (prefix + content)[: len(PLAIN_MAGIC)]
                if not PLAIN_MAGIC.startswith(prefix):
                    return None
        except zlib.error:
            return None
        return end if prefix == PLAIN_MAGIC else None

    header = _HEADER_PATTERN.match(read_at(MAX_HEADER_BYTES, offset))
    if (
        header is None
        or (length := _parse_content_length(_parse_fields(header[1]))) is None
    ):
        return None
    block_end = offset + header.end() + length
    is_terminated = read_at(len(_BLANK_LINE), block_end) == _BLANK_LINE
    return block_end + len(_BLANK_LINE) if is_terminated else None


def read_record(read_at: ReadAt, offset: int) -> tuple[dict, int]:
    """Return the parsed record and its end offset. `offset` must be a known record boundary."""
    if read_at(len(GZIP_MAGIC), offset) == GZIP_MAGIC:
        chunks, end_offsets = zip(*_inflate(read_at, offset))
        return _parse_record(b"".join(chunks)), end_offsets[-1]
    end = find_next_record_offset(read_at, offset)
    return _parse_record(bytes(read_at(end - offset, offset))), end


def _inflate(read_at: ReadAt, offset: int) -> Iterator[tuple[bytes, int]]:
    """Decompress one gzip member, yielding each chunk with the file offset reached so far."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    while not decompressor.eof:
        if not (chunk := read_at(_INFLATE_BYTES, offset)):
            raise zlib.error("the file ends inside a gzip member")
        content = decompressor.decompress(chunk)
        offset += len(chunk) - len(decompressor.unused_data)
        yield content, offset


def _parse_fields(header: bytes) -> dict[str, str]:
    text = _LINE_FOLD_PATTERN.sub(" ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in text.split("\r\n"))
    return {name.lower(): value.strip() for name, _, value in pairs}


def _parse_content_length(fields: dict[str, str]) -> int | None:
    digits = fields.get("content-length", "")
    return (
        int(digits)
        if digits.isascii() and digits.isdigit() and len(digits) < 18
        else None
    )


def _parse_record(record: bytes) -> dict:
    header = _HEADER_PATTERN.match(record)
    fields = _parse_fields(header[1]) if header else {}
    if not header or _parse_content_length(fields) != len(record) - header.end() - len(
        _BLANK_LINE
    ):
        raise ValueError("a gzip member of an archive must hold exactly one record")
    payload = record[header.end() : -len(_BLANK_LINE)]
    http_headers = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(_BLANK_LINE)

    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    declared_digest = declared_digest.upper() if algorithm.lower() == "sha1" else None
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_content_length(_parse_fields(http_headers))
        digest = declared_digest
    else:
        size = len(payload)
        digest = payload_digest(payload)
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "url": fields.get("warc-target-uri", "").strip("<>") or None,
        "date": fields.get("warc-date"),
        "payload_bytes": size,
        "payload_digest": digest,
        "is_intact": declared_digest in (None, digest),
        "payload": payload,
    }
