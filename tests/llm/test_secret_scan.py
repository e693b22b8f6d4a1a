"""Tests for secret scanning. All credentials in this module are fake."""

import bz2
import gzip
import lzma
import random
import tracemalloc
import zlib
from base64 import b64encode, encodebytes, urlsafe_b64encode
from itertools import product
from urllib.parse import quote, quote_plus

import pytest
import zstandard

from clicktide.llm import secret_scan
from clicktide.llm.secret_scan import OVERSIZED, Rule, find_secrets, scan_secrets
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
)

PASSWORD_ASSIGNMENT = "password=madeUp4Test"
AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
HEX_SECRET = "0123456789abcdef" * 2

ENCODERS = {
    ("url",): lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    ("unicode",): lambda text: "".join(
        f"\\u{ord(character):04x}" for character in text
    ),
    ("base64",): lambda text: urlsafe_b64encode(text.encode()).decode().rstrip("="),
    ("base64", "gzip"): lambda text: b64encode(gzip.compress(text.encode())).decode(),
}


def found_texts(text, **options):
    return [
        (kind, text[start:end]) for kind, start, end, _ in find_secrets(text, **options)
    ]


def test_finds_plaintext_secrets_in_order_with_code_point_offsets():
    text = f'😀é API_Key\' : "{HEX_SECRET}" and {AWS_ACCESS_KEY}.'
    assert found_texts(text) == [
        ("assign", f"API_Key' : \"{HEX_SECRET}"),
        ("hex", HEX_SECRET),
        ("access", AWS_ACCESS_KEY),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "token=1234567",
        "token=secret: 123456789",
        "ſecret=123456789",
        AWS_ACCESS_KEY[:15],
        HEX_SECRET[:31],
    ],
)
def test_drops_matches_that_fail_rule_validation(text):
    assert find_secrets(text) == []


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_decodes_all_nested_encoding_combinations(depth):
    for layers in product(ENCODERS, repeat=depth):
        encoded = PASSWORD_ASSIGNMENT
        for layer in reversed(layers):
            encoded = ENCODERS[layer](encoded)
        encodings = tuple(name for layer in layers for name in layer)
        assert find_secrets(f"é {encoded} more") == [
            ("assign", 2, 2 + len(encoded), encodings)
        ]


@pytest.mark.parametrize(
    "codec", [zlib, bz2, lzma, zstandard], ids=lambda codec: codec.__name__
)
def test_finds_secret_in_nested_compression(codec):
    encoded = b64encode(
        codec.compress(gzip.compress(AWS_ACCESS_KEY.encode() * 9))
    ).decode()
    assert found_texts(encoded) == [("access", encoded)]


def test_escaped_secret_maps_to_exact_source_span():
    encoded = "pass\\u0077o\u200brd&#61;made%55p４Test"
    assert found_texts(f"first\n%C3%A9%20a {encoded}%20b {AWS_ACCESS_KEY}") == [
        ("assign", encoded),
        ("access", AWS_ACCESS_KEY),
    ]


def test_finds_path_prefixed_and_line_wrapped_base64():
    line_wrapped = (
        encodebytes(f"{'x ' * 24}{PASSWORD_ASSIGNMENT}".encode()).decode().strip()
    )
    path_prefixed = "files/" + b64encode(AWS_ACCESS_KEY.encode()).decode()
    assert found_texts(f"{line_wrapped} {path_prefixed}") == [
        ("assign", line_wrapped),
        ("access", path_prefixed),
    ]


def test_decoding_depth_is_unlimited():
    assert found_texts("password%" + "25" * 300 + "3DmadeUp4Test")[0][0] == "assign"


def test_scan_terminates_when_layer_decodes_to_itself(monkeypatch):
    monkeypatch.setattr(
        secret_scan, "inflated", lambda chunks: (("quine", chunk) for chunk in chunks)
    )
    encoded = b64encode(PASSWORD_ASSIGNMENT.encode()).decode()
    assert found_texts(encoded) == [("assign", encoded)]


@pytest.mark.parametrize(
    "text", ["%" + "25" * 2000 + "41", "\\" + "x5c" * 300 + f"x30{HEX_SECRET}"]
)
def test_repeatedly_escaped_text_yields_bounded_findings(text):
    findings = find_secrets(text)
    assert 1 <= len(findings) <= 2 and all(
        len(encodings) <= 1 for *_, encodings in findings
    )


# Each entry escapes an equals sign, with the nesting depth set by its argument.
NESTED_ESCAPES = {
    "backslashes": lambda depth: "\\" + "x5c" * depth + "x3d",
    "references": lambda depth: "&" + "#38;" * depth + "#61;",
    "alternating": lambda depth: "%" + "5cx26#37;" * depth + "3D",
    "leftwards": lambda depth: "%3" + "%4" + "%3" * depth + "4",
    "outwards": lambda depth: "&#6" + "&#x3" * depth + "1" + ";" * depth + ";",
    "invisible": lambda depth: "\\x3" + "\\u{20" * depth + "0b}" * depth + "d",
}


@pytest.mark.parametrize("name", NESTED_ESCAPES)
def test_scanned_layer_count_does_not_grow_with_escape_depth(name, monkeypatch):
    calls = []
    original_matches = secret_scan._matches
    layer_counts = []
    monkeypatch.setattr(
        secret_scan,
        "_matches",
        lambda *args: calls.append(1) or original_matches(*args),
    )
    for depth in (40, 4000):
        encoded = PASSWORD_ASSIGNMENT.replace("=", NESTED_ESCAPES[name](depth))
        assert found_texts(f"é {encoded} more") == [("assign", encoded)]
        layer_counts.append(len(calls) - sum(layer_counts))
    assert layer_counts[1] <= layer_counts[0]


def test_nested_escape_decoding_matches_layer_by_layer_decoding(monkeypatch):
    rng, texts = random.Random(5), []
    escape_formats = ("%{:02X}", "\\x{:02x}", "\\u{:04x}", "&#{};", "&#x{:x};")
    for secret in [PASSWORD_ASSIGNMENT, AWS_ACCESS_KEY] * 30:
        pos = rng.randrange(4)
        for _ in range(25):
            escape = rng.choice(escape_formats).format(ord(secret[pos]))
            secret = secret[:pos] + escape + secret[pos + 1 :]
            pos += rng.randrange(len(escape))
        texts.append(f"see {secret} here")
    findings = list(map(found_texts, texts))
    monkeypatch.setattr(secret_scan, "_cascades", secret_scan._escapes)
    assert all(findings) and findings == list(map(found_texts, texts))


def test_finds_compressed_secret_in_nested_escapes():
    compressed = gzip.compress(
        f"{random_text(random.Random(6), 30)} {PASSWORD_ASSIGNMENT}".encode()
    )
    encoded = "".join(f"\\{'x5c' * 20}x{byte:02x}" for byte in compressed)
    assert found_texts(encoded) == [("assign", encoded)]


@pytest.mark.parametrize(
    "codec", [gzip, zlib, bz2, lzma, zstandard], ids=lambda c: c.__name__
)
def test_finds_compressed_secret_when_path_prefixed_or_escaped(codec):
    compressed = codec.compress(
        f"{random_text(random.Random(3), 200)} {PASSWORD_ASSIGNMENT}".encode()
    )
    paths = (
        prefix + b64encode(compressed).decode()
        for prefix in ("data/", "org/api/v1/blobs/")
    )
    escaped = (
        "".join(f"\\x{byte:02x}" for byte in compressed),
        quote(compressed),
        quote_plus(compressed),
    )
    for encoded in (*paths, *escaped):
        assert found_texts(f"see {encoded} here") == [("assign", encoded)]
    assert [kind for kind, _ in found_texts(f"blob = {compressed + bytes(1)!r}")] == [
        "assign"
    ]


def test_decodes_form_encoded_plus_as_space():
    assert found_texts("a=1&password+%3D+madeUp4Test") == [
        ("assign", "password+%3D+madeUp4Test")
    ]


def test_fully_decompresses_large_payload_in_bounded_memory():
    encoded = b64encode(
        gzip.compress(bytes([255]) * (40 << 20) + f" {PASSWORD_ASSIGNMENT}".encode())
    ).decode()
    tracemalloc.start()
    try:
        findings = found_texts(encoded)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert findings == [("assign", encoded)] and peak_bytes < 30 << 20


def test_finds_secrets_and_encoded_payloads_across_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(secret_scan, "CHUNK_BYTES", 400)
    monkeypatch.setattr(secret_scan, "OVERLAP_BYTES", 100)
    encode = ENCODERS["base64", "gzip"]
    long_text = f"{random_text(random.Random(4), 2000)} {PASSWORD_ASSIGNMENT}"
    payloads = [
        PASSWORD_ASSIGNMENT,
        encode(long_text),
        quote(gzip.compress(long_text.encode())),
    ]
    for prefix_length, payload in product(range(250, 420, 17), payloads):
        encoded = encode(f"{'.' * prefix_length} {payload} {'.' * 500}")
        assert found_texts(encoded) == [("assign", encoded)]


def test_decompression_bomb_is_reported_and_scanned_up_to_limit():
    bomb = b64encode(gzip.compress(AWS_ACCESS_KEY.encode() + b" " * 100_000)).decode()
    assert found_texts(bomb, max_inflated_bytes=1000) == [
        ("access", bomb),
        (OVERSIZED, bomb),
    ]


@pytest.mark.parametrize(
    "codec", [gzip, zlib, bz2, lzma, zstandard], ids=lambda c: c.__name__
)
@pytest.mark.parametrize("padding", [b"", b"\0" * 4], ids=["adjacent", "padded"])
def test_finds_secret_split_across_later_compressed_members(codec, padding):
    parts = [
        f"{random_text(random.Random(2), 300)} ",
        PASSWORD_ASSIGNMENT[:10],
        "",
        PASSWORD_ASSIGNMENT[10:],
    ]
    encoded = b64encode(
        padding.join(codec.compress(part.encode()) for part in parts)
    ).decode()
    assert found_texts(encoded) == [("assign", encoded)]


def test_scans_members_before_and_after_corrupt_member():
    # Simulate corruption with a gzip header that has no valid block.
    corrupt_member = gzip.compress(b"", mtime=0)[:10] + b"\xff" * 9
    members = (
        gzip.compress(PASSWORD_ASSIGNMENT.encode())
        + corrupt_member
        + bz2.compress(AWS_ACCESS_KEY.encode())
    )
    encoded = b64encode(members).decode()
    assert found_texts(encoded) == [("assign", encoded), ("access", encoded)]


def test_decompression_limit_is_per_payload_and_shared_by_members():
    bomb = b64encode(gzip.compress(b" " * 600) * 2).decode()
    small_payload = ENCODERS["base64", "gzip"](PASSWORD_ASSIGNMENT)
    findings = found_texts(f"{bomb} {small_payload}", max_inflated_bytes=1000)
    assert findings == [(OVERSIZED, bomb), ("assign", small_payload)]


def test_scans_many_decompression_bombs_in_bounded_memory():
    bomb = b64encode(gzip.compress(AWS_ACCESS_KEY.encode() + b" " * 200_000)).decode()
    tracemalloc.start()
    try:
        findings = found_texts(" ".join([bomb] * 40), max_inflated_bytes=100_000)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        findings == [("access", bomb), (OVERSIZED, bomb)] * 40
        and peak_bytes < 2_000_000
    )


def test_supports_custom_rules():
    assert found_texts("pin%3A1234", rules=[Rule("pin", r"pin:\d+")]) == [
        ("pin", "pin%3A1234")
    ]


def test_scan_secrets_matches_find_secrets_for_each_row(spark):
    rng = random.Random(1)
    encoded = [
        encode(secret)
        for encode in ENCODERS.values()
        for secret in (PASSWORD_ASSIGNMENT, AWS_ACCESS_KEY, HEX_SECRET)
    ]
    texts = [
        None,
        "",
        "ｔｏｋｅｎ＝12345678",
        *encoded,
        f"{random_text(rng, 100_000)} {encoded[-1]}",
    ]
    rows = [
        *enumerate(texts),
        (None, HEX_SECRET),
        (None, HEX_SECRET),
        (99, random_text(rng, 50)),
    ]
    scanned = scan_secrets(documents(spark, rows)).collect()
    assert len(scanned) == len(rows) and sum(not row.secrets for row in scanned) == 3
    for row in scanned:
        spans = [(*secret[:3], tuple(secret.encodings)) for secret in row.secrets]
        assert spans == find_secrets(row.text or "")
    assert_conflicting_columns_preserved(scanned)
    assert scan_secrets(documents(spark, [])).count() == 0
