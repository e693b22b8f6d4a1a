"""Streaming byte decoders that work in chunks, so the decoded output need not fit in memory."""

import binascii
import bz2
import lzma
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import suppress

import zstandard

ByteChunks = Iterable[bytes]

PERCENT_ESCAPE = re.compile(rb"(%[0-9A-Fa-f]{2})")
FORM_ESCAPE = re.compile(rb"(%[0-9A-Fa-f]{2}|\+)")
BACKSLASH_ESCAPE = re.compile(rb"""(\\x[0-9A-Fa-f]{2}|\\[nrt\\'"])""")

_SHORT_ESCAPES = {b"+": b" ", rb"\n": b"\n", rb"\r": b"\r", rb"\t": b"\t"}
_TO_STANDARD_BASE64 = bytes.maketrans(b"-_", b"+/")

_ZLIB_HEADERS = [n.to_bytes(2) for n in range(0, 1 << 15, 31) if n & 0x0F20 == 0x0800]
# Matches the magic bytes of a compressed stream member. The group name identifies the codec.
_COMPRESSION_HEADER = re.compile(
    rb"(?P<gzip>\x1f\x8b)|(?P<bzip2>BZh)|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
    rb"|(?P<zlib>%b)" % b"|".join(map(re.escape, _ZLIB_HEADERS))
)
_MAX_HEADER_BYTES = 6
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(16 + zlib.MAX_WBITS),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lzma.LZMADecompressor,
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}
# Zstandard accepts no output limit, but an input of this size expands to at most about 8 MiB.
_INPUT_CHUNK_BYTES = 256
_OUTPUT_CHUNK_BYTES = 1 << 20
# A false-positive header fails within a few bytes, so retain the latest chunks to rescan them.
_MAX_RETAINED_CHUNKS = 16


def from_base64(pieces: ByteChunks, skipped: int) -> Iterator[bytes]:
    """Decode standard or URL-safe Base64, ignoring the first ``skipped`` Base64 digits."""
    buffer = b""
    for chunk in pieces:
        buffer += chunk.translate(_TO_STANDARD_BASE64, b"\r\n=")
        buffer, skipped = buffer[skipped:], max(0, skipped - len(buffer))
        aligned_length = len(buffer) - len(buffer) % 4
        yield binascii.a2b_base64(buffer[:aligned_length])
        buffer = buffer[aligned_length:]
    if len(buffer) > 1:
        yield binascii.a2b_base64(buffer + b"==")


def unescaped(pieces: ByteChunks, escape: re.Pattern) -> Iterator[bytes]:
    """Decode every escape sequence that matches ``escape``."""
    buffer = b""
    for chunk in pieces:
        *parts, remainder = escape.split(buffer + chunk)
        parts[1::2] = map(_decode_escape, parts[1::2])
        yield b"".join(parts) + remainder[:-3]
        buffer = remainder[-3:]
    yield buffer


def inflated(pieces: ByteChunks) -> Iterator[tuple[str, bytes]]:
    """Decompress each member into ``(codec, chunk)`` pairs, skipping any bytes outside a member."""
    reader, tail = _PushbackReader(pieces), b""
    while chunk := reader.read():
        if not (header_match := _COMPRESSION_HEADER.search(tail + chunk)):
            tail = (tail + chunk)[1 - _MAX_HEADER_BYTES :]
            continue
        codec, tail, recent_chunks = (
            header_match.lastgroup,
            b"",
            deque(maxlen=_MAX_RETAINED_CHUNKS),
        )
        decompressor = _DECOMPRESSORS[codec]()
        reader.unread(header_match.string[header_match.start() :])
        with suppress(OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
            while not decompressor.eof and (chunk := reader.read()):
                recent_chunks.append(chunk)
                yield from (
                    (codec, output)
                    for output in _decompress_chunk(decompressor, chunk)
                    if output
                )
        reader.unread(
            decompressor.unused_data
            if decompressor.eof
            else b"".join(recent_chunks)[1:]
        )


def windows(pieces: ByteChunks, size: int, overlap: int) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, window)`` pairs for overlapping windows that cover the stream."""
    buffer, offset = bytearray(), 0
    for chunk in pieces:
        buffer += chunk
        while len(buffer) > size:
            yield offset, bytes(buffer[:size])
            del buffer[: size - overlap]
            offset += size - overlap
    yield offset, bytes(buffer)


def read_until(
    pieces: ByteChunks, offset: int, terminator: re.Pattern
) -> Iterator[bytes]:
    """Yield the bytes from ``offset`` up to the first byte matching ``terminator``, exclusive."""
    for chunk in pieces:
        chunk, offset = chunk[offset:], max(0, offset - len(chunk))
        if match := terminator.search(chunk):
            yield chunk[: match.start()]
            return
        yield chunk


class _PushbackReader:
    """Reads a byte stream in small chunks and supports pushing bytes back."""

    def __init__(self, pieces: ByteChunks):
        self._unread: list[bytes] = []
        self._feeds = (chunk for piece in pieces for chunk in self._portions(piece))

    def read(self) -> bytes:
        return self._unread.pop() if self._unread else next(self._feeds, b"")

    def unread(self, data: bytes) -> None:
        self._unread += reversed(list(self._portions(data)))

    @staticmethod
    def _portions(data: bytes) -> Iterator[bytes]:
        return (
            data[i : i + _INPUT_CHUNK_BYTES]
            for i in range(0, len(data), _INPUT_CHUNK_BYTES)
        )


def _decompress_chunk(decompressor, chunk: bytes) -> Iterator[bytes]:
    if not isinstance(decompressor, bz2.BZ2Decompressor | lzma.LZMADecompressor):
        yield decompressor.decompress(chunk)
        return
    yield decompressor.decompress(chunk, _OUTPUT_CHUNK_BYTES)
    while not (decompressor.needs_input or decompressor.eof):
        yield decompressor.decompress(b"", _OUTPUT_CHUNK_BYTES)


def _decode_escape(escape: bytes) -> bytes:
    if len(escape) > 2:
        return binascii.a2b_hex(escape[-2:])
    return _SHORT_ESCAPES.get(escape, escape[1:])
