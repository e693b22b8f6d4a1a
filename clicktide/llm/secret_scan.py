"""Detect credentials in text, including those hidden by arbitrarily nested encodings."""

import html
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import inf
from typing import NamedTuple
from urllib.parse import unquote, unquote_plus

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from clicktide.llm.byte_streams import (
    BACKSLASH_ESCAPE,
    FORM_ESCAPE,
    PERCENT_ESCAPE,
    ByteChunks,
    from_base64,
    inflated,
    read_until,
    unescaped,
    windows,
)
from clicktide.llm.texts import TextFunction, map_texts

# Decoded bytes are scanned in chunks. The overlap exceeds the context any rule needs to match.
CHUNK_BYTES, OVERLAP_BYTES = 2 << 20, 128 << 10
# Kind reported for a span that exceeds the decompression limit and was only partially scanned.
OVERSIZED = "oversized"


@dataclass(frozen=True)
class Rule:
    """A match of ``pattern`` is a secret if its ``group`` has at least ``min_length`` characters.

    Matches are leftmost and non-overlapping. Patterns must be valid in both Python and RE2;
    character classes and case folding use ASCII semantics.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

_HEX = "[0-9A-Fa-f]"
_UTF8_CONTINUATION = f"(?:%[89ABab]{_HEX})"
# One percent-encoded UTF-8 character, or a percent sign that was encoded any number of times.
_URL_ESCAPE = re.compile(
    f"%(?:(?:25)+|[0-7]{_HEX}|[CDcd]{_HEX}{_UTF8_CONTINUATION}|[Ee]{_HEX}{_UTF8_CONTINUATION}{{2}}|[Ff][0-4]{_UTF8_CONTINUATION}{{3}})"
)
# A backslash escape, an HTML reference, a full-width form or an invisible character.
_UNICODE_ESCAPE = re.compile(
    rf"\\(?:x{_HEX}{{2}}|u{_HEX}{{4}}|U{_HEX}{{8}}|u\{{{_HEX}{{1,6}}\}}|[\"'/])"
    rf"|&(?:#[0-9]{{1,7}}|#[xX]{_HEX}{{1,6}}|quot|apos|(?:amp;)*amp|equals|colon);"
    "|[\uff01-\uff5e\u00ad\u200b-\u200d\u2060\ufeff]"
)
_FORM_ESCAPE = re.compile(rf"\+|{_URL_ESCAPE.pattern}")
_ANY_ESCAPE = re.compile(f"{_URL_ESCAPE.pattern}|{_UNICODE_ESCAPE.pattern}")
# From this depth on, only one decoding order is tried per line to avoid a combinatorial explosion.
_BRANCHING_DEPTH = 6
# Only repeated encoding produces longer escapes, and each repetition also ends a valid escape.
_MAX_ESCAPE_LENGTH = 12
_MOST_SPELT_OUT = 3
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
# A run of standard or URL-safe base64. A run that fills a line may wrap onto the next.
_BASE64 = re.compile(
    rf"{_BASE64_CHAR}{{16,}}(?:(?<={_BASE64_CHAR}{{60}})\r?\n{_BASE64_CHAR}+)*={{0,2}}"
)
_PLAIN_WORD = re.compile(f"[A-Za-z][a-z]*(?!{_BASE64_CHAR})")
# Prefilter pattern that matches part of every base64 run that is not a plain word.
_BASE64_HINT = f"{_BASE64_CHAR}{{8}}[A-Z0-9+/_-]|(?:{_BASE64_CHAR}[A-Z]|[0-9+/_-]){_BASE64_CHAR}{{8}}"
_PRINTABLE_RUN = re.compile(rb"[\t\n\r -~]{12}")

_SECRETS_SQL_TYPE = (
    "array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
)
_SECRET_ARROW_TYPE = pa.struct(
    {
        "kind": pa.utf8(),
        "start": pa.int64(),
        "end": pa.int64(),
        "encodings": pa.list_(pa.utf8()),
    }
)


def scan_secrets(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[Rule] = RULES,
    max_inflated_bytes: int | None = None,
) -> DataFrame:
    """Add a ``secrets`` column with each secret's ``kind``, ``start``, ``end`` and ``encodings``.

    Offsets are in code points of the original text, and the end is exclusive. A base64-encoded or
    compressed secret spans the whole encoded run. An encoded secret nested in another span of the
    same kind is omitted, and many repetitions of one encoding are abbreviated, as in ``url*20``.
    Cascading escapes, where each only completes the next, may count as one layer. Secrets are
    ordered by start, then by rule.

    Texts of any length and compressed runs are scanned in full, in bounded memory. To also bound
    the time spent on a decompression bomb, pass ``max_inflated_bytes``: a larger run is scanned up
    to the limit and reported as ``OVERSIZED``. Null or empty text has no secrets. Returns one row
    per input row, including duplicates, so empty input gives empty output. Does not shuffle.
    """

    def make_scanner() -> TextFunction:
        hints = [f"%{_HEX}{{2}}", _UNICODE_ESCAPE.pattern, _BASE64_HINT]
        prefilter = "|".join(
            f"(?:{part})" for part in [*(rule.pattern for rule in rules), *hints]
        )

        def scan(texts: pa.Array) -> pa.Array:
            # Prefilter with a single RE2 pass to skip texts with nothing to match or decode.
            candidate_mask = pc.match_substring_regex(texts, prefilter).to_pylist()
            secrets = [
                (
                    find_secrets(texts[row].as_py(), rules, max_inflated_bytes)
                    if is_candidate
                    else []
                )
                for row, is_candidate in enumerate(candidate_mask)
            ]
            return pa.array(secrets, pa.list_(_SECRET_ARROW_TYPE))

        return scan

    return docs.withColumn("secrets", map_texts(text, make_scanner, _SECRETS_SQL_TYPE))


@dataclass(frozen=True)
class _Chain:
    """The encodings wrapping a layer, outermost first, run-length encoded as (name, count)."""

    runs: tuple[tuple[str, int], ...] = ()
    depth: int = 0

    def under(self, encoding: str) -> "_Chain":
        if self.runs and self.runs[-1][0] == encoding:
            return _Chain(
                (*self.runs[:-1], (encoding, self.runs[-1][1] + 1)), self.depth + 1
            )
        return _Chain((*self.runs, (encoding, 1)), self.depth + 1)

    def names(self) -> Iterator[str]:
        for name, count in self.runs:
            yield from (
                [name] * count if count <= _MOST_SPELT_OUT else [f"{name}*{count}"]
            )


@dataclass(frozen=True)
class _TextLayer:
    """Decoded text, with the original span of each character."""

    content: str
    starts: np.ndarray
    ends: np.ndarray
    chain: _Chain

    def origin(self, start: int = 0, end: int = 0) -> tuple[int, int]:
        """Map a range of the content (all of it by default) to its span in the original text."""
        return int(self.starts[start]), int(self.ends[end - 1])

    def identity(self) -> tuple:
        return xxhash.xxh3_128_digest(self.content), self.content and self.origin()


class _Escape(NamedTuple):
    """The span of an escape sequence and its decoded character, which may be empty."""

    start: int
    end: int
    character: str


@dataclass(frozen=True)
class _ByteLayer:
    """Bytes decoded from ``span``. Large payloads are decoded again on every read."""

    read: Callable[[], ByteChunks]
    span: tuple[int, int]
    chain: _Chain
    may_be_text: bool = True

    def identity(self) -> tuple:
        hasher = xxhash.xxh3_128()
        for chunk in self.read():
            hasher.update(chunk)
        return hasher.digest(), self.span, self.may_be_text


@dataclass(frozen=True)
class _ByteEncoding:
    """A binary-to-text encoding whose ``run`` contains the marker ``sign`` and stops at ``end``.

    Escapes are also decoded in place as text, so their byte layers only matter for compressed data.
    """

    name: str
    sign: str
    run: re.Pattern
    end: re.Pattern
    decoders: Sequence[Callable[[ByteChunks], ByteChunks]]

    def layers(
        self, read: Callable[[], ByteChunks], span: tuple, chain: _Chain
    ) -> Iterator[_ByteLayer]:
        for decoder in self.decoders:
            read_decoded = partial(lambda decode: decode(read()), decoder)
            yield _ByteLayer(
                read_decoded, span, chain.under(self.name), may_be_text=not self.sign
            )


_BYTE_ENCODINGS = (
    # Try all four alignments: a prefix such as "data/" matches as base64 and shifts the payload.
    _ByteEncoding(
        "base64",
        "",
        _BASE64,
        re.compile(rb"[^A-Za-z0-9+/_\r\n-]"),
        [partial(from_base64, skipped=skipped) for skipped in range(4)],
    ),
    _ByteEncoding(
        "url",
        "%",
        re.compile(f"(?<![!-~])(?=[!-~]*?%{_HEX}{{2}})[!-~]+"),
        re.compile(rb"[^!-~]"),
        [partial(unescaped, escape=escape) for escape in (PERCENT_ESCAPE, FORM_ESCAPE)],
    ),
    _ByteEncoding(
        "unicode",
        "\\x",
        re.compile(rf"(?<![!-~])(?=[!-~]*?\\x{_HEX}{{2}})[ -~]*\\x{_HEX}{{2}}[!-~]*"),
        re.compile(rb"[^ -~]"),
        [partial(unescaped, escape=BACKSLASH_ESCAPE)],
    ),
)


def find_secrets(
    text: str, rules: Sequence[Rule] = RULES, max_inflated_bytes: int | None = None
) -> list[tuple[str, int, int, tuple[str, ...]]]:
    """Scan a text and its decoded layers for secrets until no new layers are found."""
    findings: dict[tuple[str, int, int], _Chain] = {}
    # All layers decoded from a run inherit its span, so they share one decompression limit.
    inflated_bytes: Counter[tuple[int, int]] = Counter()

    def record_finding(kind: str, span: tuple[int, int], chain: _Chain) -> None:
        if chain.depth < findings.setdefault((kind, *span), chain).depth:
            findings[kind, *span] = chain

    def decompress_layer(layer: _ByteLayer) -> Iterator[_ByteLayer]:
        limit = (
            inf
            if max_inflated_bytes is None
            else max_inflated_bytes - inflated_bytes[layer.span]
        )
        sizes, cache = Counter(), defaultdict(list)
        for codec, data in _decompress_up_to(layer, limit + 1):
            sizes[codec] += len(data)
            cache[codec] += [data] if sizes[codec] <= CHUNK_BYTES else []
        inflated_bytes[layer.span] += min(sizes.total(), limit)
        for codec in sizes:
            if sizes.total() > limit:
                record_finding(OVERSIZED, layer.span, layer.chain.under(codec))
            is_cached = sizes[codec] <= CHUNK_BYTES
            read = (
                partial(iter, cache[codec])
                if is_cached
                else partial(_read_codec_members, layer, codec, limit)
            )
            yield _ByteLayer(read, layer.span, layer.chain.under(codec))

    offsets = np.arange(len(text) + 1, dtype=np.int32)
    seen = set()
    worklist: list = [_TextLayer(text, offsets[:-1], offsets[1:], _Chain())]
    while worklist:
        layer = worklist.pop()
        if isinstance(layer, Iterator):
            # Process each chunk completely before decoding the next.
            worklist += [layer, chunk] if (chunk := next(layer, None)) else []
        # Deduplicate by content and span: a repeat is a cycle or another path to the same layer.
        elif (identity := layer.identity()) not in seen:
            seen.add(identity)
            if isinstance(layer, _ByteLayer):
                worklist += [*decompress_layer(layer), _iter_chunk_layers(layer)]
                continue
            for kind, span in _matches(layer.content, rules):
                record_finding(kind, layer.origin(*span), layer.chain)
            worklist += [*reversed(list(_unescape_lines(layer))), *_decode_runs(layer)]
    kinds = [*(rule.kind for rule in rules), OVERSIZED]
    sorted_spans = sorted(
        _drop_nested_spans(findings),
        key=lambda span: (span[1], kinds.index(span[0]), span[2]),
    )
    return [(*span, tuple(findings[span].names())) for span in sorted_spans]


def _drop_nested_spans(
    findings: dict[tuple[str, int, int], _Chain],
) -> Iterator[tuple[str, int, int]]:
    """Yield all plaintext spans, plus encoded spans not nested in another of the same kind."""
    max_end_by_kind: dict[str, int] = {}
    for kind, start, end in sorted(findings, key=lambda span: (span[1], -span[2])):
        if end > max_end_by_kind.get(kind, 0) or not findings[kind, start, end].depth:
            max_end_by_kind[kind] = max(end, max_end_by_kind.get(kind, 0))
            yield kind, start, end


def _matches(text: str, rules: Sequence[Rule]) -> Iterator[tuple[str, tuple[int, int]]]:
    for rule in rules:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            if match[0] and len(match[rule.group] or "") >= rule.min_length:
                yield rule.kind, match.span()


def _unescape_lines(layer: _TextLayer) -> Iterator[_TextLayer]:
    """For each line containing escapes, yield one decoded layer per applicable decoder."""
    text, end, is_shallow = layer.content, 0, layer.chain.depth < _BRANCHING_DEPTH
    while first_match := _ANY_ESCAPE.search(text, end):
        start = text.rfind("\n", 0, first_match.start()) + 1
        end = text.find("\n", first_match.end()) + 1 or len(text)
        decoders = [
            ("url", _URL_ESCAPE, unquote),
            ("unicode", _UNICODE_ESCAPE, _decode_character),
        ]
        if _URL_ESCAPE.search(text, start, end):
            decoders.append(("form", _FORM_ESCAPE, unquote_plus))
        decoders = [
            decoder for decoder in decoders if decoder[1].search(text, start, end)
        ]
        find, decoders = (
            (_escapes, decoders) if is_shallow else (_cascades, decoders[:1])
        )
        for name, escape, decode in decoders:
            yield _unescape_line(
                layer, start, end, name, find(text, start, end, escape, decode)
            )


def _escapes(
    text: str, start: int, end: int, escape: re.Pattern, decode: Callable
) -> Iterator[_Escape]:
    for match in escape.finditer(text, start, end):
        yield _Escape(*match.span(), decode(match[0])[:1])


def _cascades(
    text: str, start: int, end: int, escape: re.Pattern, decode: Callable
) -> Iterator[_Escape]:
    """Like ``_escapes``, but keep decoding while the result completes another escape.

    Creating a layer per step would take time quadratic in the line length. The last step is
    deferred to the next layer, where it may be part of a run of escaped bytes.
    """
    while current := next(_escapes(text, start, end, escape, decode), None):
        previous = current
        while enclosing := _find_enclosing_escape(current, text, start, end):
            previous, current = current, enclosing
        yield previous
        start = current.end


def _find_enclosing_escape(
    inner: _Escape, text: str, start: int, end: int
) -> _Escape | None:
    """Return the escape a decoded character forms with its context in ``text[start:end]``, if any."""
    left = text[max(start, inner.start - _MAX_ESCAPE_LENGTH) : inner.start]
    prefix = left + inner.character
    right = text[inner.end : min(end, inner.end + _MAX_ESCAPE_LENGTH)]
    for match in _ANY_ESCAPE.finditer(prefix + right):
        if match.start() < len(prefix) and match.end() > len(left):
            decode = unquote if match[0].startswith("%") else _decode_character
            span = (
                inner.start - len(left) + match.start(),
                inner.end - len(prefix) + match.end(),
            )
            return _Escape(*span, decode(match[0])[:1])
    return None


def _unescape_line(
    layer: _TextLayer, start: int, end: int, encoding: str, escapes: Iterable[_Escape]
) -> _TextLayer:
    """Decode a line's escapes into a new layer, preserving offsets into the original text."""
    text, parts, cursor = layer.content, [], start
    keep_mask = np.ones(end - start, bool)
    ends = layer.ends[start:end].copy()
    for escape in escapes:
        parts += [text[cursor : escape.start], escape.character]
        cursor = escape.end
        keep_mask[escape.start - start + len(escape.character) : cursor - start] = False
        ends[escape.start - start] = ends[cursor - start - 1]
    line = "".join(parts) + text[cursor:end]
    return _TextLayer(
        line,
        layer.starts[start:end][keep_mask],
        ends[keep_mask],
        layer.chain.under(encoding),
    )


def _decode_character(escape: str) -> str:
    if escape[0] == "&":
        return html.unescape(escape)
    if escape[0] != "\\":
        return (
            ""
            if unicodedata.category(escape) == "Cf"
            else unicodedata.normalize("NFKC", escape)
        )
    if len(escape) == 2:
        return escape[1]
    code_point = int(escape[2:].strip("{}"), 16)
    return (
        "\ufffd"
        if code_point > 0x10FFFF or 0xD800 <= code_point <= 0xDFFF
        else chr(code_point)
    )


def _decode_runs(layer: _TextLayer) -> Iterator[_ByteLayer]:
    for encoding in _BYTE_ENCODINGS:
        for run in (
            encoding.run.finditer(layer.content)
            if encoding.sign in layer.content
            else ()
        ):
            if encoding.sign or not _PLAIN_WORD.match(run[0]):
                read = partial(iter, [run[0].encode()])
                yield from encoding.layers(read, layer.origin(*run.span()), layer.chain)


def _iter_chunk_layers(layer: _ByteLayer) -> Iterator[_TextLayer | _ByteLayer]:
    """Yield text layers for readable chunks and byte layers for encoded runs that span chunks."""
    if not layer.may_be_text:
        return
    last_run_end: Counter[str] = Counter()
    for offset, chunk in windows(layer.read(), CHUNK_BYTES, OVERLAP_BYTES):
        text = chunk.decode(errors="replace")
        if "\ufffd" not in text or _PRINTABLE_RUN.search(chunk):
            starts, ends = (np.broadcast_to(bound, len(text)) for bound in layer.span)
            yield _TextLayer(text, starts, ends, layer.chain)
        for encoding in _BYTE_ENCODINGS if len(chunk) == CHUNK_BYTES else ():
            for run in encoding.run.finditer(chunk.decode("latin-1")):
                may_continue = run.end() > CHUNK_BYTES - OVERLAP_BYTES // 2
                if may_continue and run.start() < CHUNK_BYTES - OVERLAP_BYTES:
                    if offset + run.start() >= last_run_end[encoding.name]:
                        read = partial(
                            _read_run, layer, offset + run.start(), encoding.end
                        )
                        yield from encoding.layers(read, layer.span, layer.chain)
                    last_run_end[encoding.name] = offset + run.end()


def _read_run(layer: _ByteLayer, offset: int, end: re.Pattern) -> ByteChunks:
    return read_until(layer.read(), offset, end)


def _read_codec_members(layer: _ByteLayer, codec: str, limit: float) -> ByteChunks:
    """Concatenate a codec's decompressed members, since a secret may cross a member boundary."""
    return (
        chunk
        for chunk_codec, chunk in _decompress_up_to(layer, limit)
        if chunk_codec == codec
    )


def _decompress_up_to(layer: _ByteLayer, limit: float) -> Iterator[tuple[str, bytes]]:
    for codec, chunk in inflated(layer.read()):
        yield codec, chunk[: min(limit, len(chunk))]
        if (limit := limit - len(chunk)) <= 0:
            return
