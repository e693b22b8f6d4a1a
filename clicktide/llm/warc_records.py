"""Encode and parse WARC 1.1 records, with one gzip member per record."""

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

CHUNK_BYTES = 64 << 10
MAX_HEADER_BYTES = 16 << 20

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(ValueError):
    """Raised when a gzip member cannot be decompressed or does not contain exactly one record."""


@dataclass(frozen=True)
class Record:
    """A WARC record and its byte range in the file. Header names are lowercase."""

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def base32(digest: bytes) -> str:
    return b32encode(digest).decode()


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding the block digest and length to the headers."""
    digest = base32(hashlib.sha1(block).digest())
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        head.encode() + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def read_records(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Record]:
    """Read a file sequentially, keeping one record in memory at a time.

    A corrupt byte range yields a record with ``error`` set, and reading resumes at the next member.
    """
    reader = _GzipMemberReader(stream, chunk_bytes)
    while reader.has_more():
        offset = reader.position
        try:
            headers, block = _parse_member(reader.inflate())
        except (zlib.error, CorruptRecordError) as exc:
            reader.skip_to_member_after(offset)
            yield Record(offset, reader.position - offset, error=str(exc))
            continue
        http_headers, payload = _split_http_block(headers, block)
        error = _digest_error(headers, block, payload)
        yield Record(
            offset, reader.position - offset, headers, http_headers, payload, error
        )


def content_length(headers: Mapping[str, str]) -> int | None:
    length = headers.get("content-length", "")
    return int(length) if re.fullmatch("[0-9]{1,18}", length) else None


class _GzipMemberReader:
    """A cursor over the gzip members of a file."""

    def __init__(self, stream: BinaryIO, chunk_bytes: int):
        self._stream = stream
        self._chunk_bytes = chunk_bytes
        self._unread = b""

    @property
    def position(self) -> int:
        return self._stream.tell() - len(self._unread)

    def has_more(self) -> bool:
        self._unread = self._unread or self._stream.read(self._chunk_bytes)
        return bool(self._unread)

    def inflate(self) -> Iterator[bytes]:
        """Decompress the next member in chunks. zlib verifies its CRC at the end."""
        inflater = zlib.decompressobj(_GZIP_WBITS)
        while not inflater.eof:
            if not self.has_more():
                raise CorruptRecordError("the file ends inside a record")
            chunk = inflater.decompress(self._unread, self._chunk_bytes)
            self._unread = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            yield chunk

    def skip_to_member_after(self, offset: int) -> None:
        self._stream.seek(offset + 1)
        self._unread = buffer = b""
        while chunk := self._stream.read(self._chunk_bytes):
            buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
            if (magic_index := buffer.find(_GZIP_MAGIC)) >= 0:
                self._unread = buffer[magic_index:]
                return


def _parse_member(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Split a member into headers and block, stopping early if it exceeds its declared length."""
    content = bytearray()
    for chunk in chunks:
        content += chunk
        if _BLANK_LINE in content or len(content) > MAX_HEADER_BYTES:
            break
    head, blank_line, content = content.partition(_BLANK_LINE)
    if not (blank_line and head.startswith(b"WARC/")):
        raise CorruptRecordError("the member has no WARC header")
    headers = _fields(head)
    if (length := content_length(headers)) is None:
        raise CorruptRecordError("the record has no valid Content-Length")
    for chunk in chunks:
        content += chunk
        if len(content) > length + len(_BLANK_LINE):
            break
    if content[length:] != _BLANK_LINE:
        raise CorruptRecordError(
            "the record does not end where its Content-Length says"
        )
    return headers, bytes(memoryview(content)[:length])


def _fields(head: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding lines and merging repeated fields."""
    fields: dict[str, str] = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace")).split("\n")[
        1:
    ]:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            value = value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _split_http_block(
    headers: Mapping[str, str], block: bytes
) -> tuple[dict[str, str], bytes]:
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return {}, block
    head, *payload = _END_OF_HTTP_HEAD.split(block, maxsplit=1)
    return _fields(head), b"".join(payload)


def _digest_error(
    headers: Mapping[str, str], block: bytes, payload: bytes
) -> str | None:
    parts_to_verify = {"block": block}
    # Revisit, truncated and segmented records lack the full payload needed to verify its digest.
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if headers.get("warc-type") != "revisit" and not is_partial:
        parts_to_verify["payload"] = payload
    for part, content in parts_to_verify.items():
        if (declared_digest := headers.get(f"warc-{part}-digest")) is None:
            continue
        label, _, value = declared_digest.partition(":")
        if (algorithm := label.lower().replace("-", "")) not in _DIGEST_ALGORITHMS:
            return f"the {part} digest uses the unknown algorithm {label}"
        digest = hashlib.new(algorithm, content).digest()
        if value.upper().rstrip("=") not in (
            base32(digest).rstrip("="),
            digest.hex().upper(),
        ):
            return f"the {part} digest does not match"
    return None
