"""Test secret spans: plaintext against regex matches, encoded against known offsets."""

import base64
import bz2
import gzip
import lzma
import random
import re
import zlib
from hashlib import sha256
from itertools import product

import pytest
import zstandard

from outlay.llm import queries, secrets, unwrapping
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, add_conflicting_columns

# All credentials in this file are fake test values.
ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef" * 2

ENCODERS = {
    "url": lambda data: "".join(f"%{byte:02X}" for byte in data).encode(),
    "unicode": lambda data: "".join(f"\\u{byte:04x}" for byte in data).encode(),
    "references": lambda data: "".join(f"&#{byte};" for byte in data).encode(),
    "base64": base64.b64encode,
    "mime": lambda data: base64.encodebytes(b"." * 50 + data).strip(),
    "utf-16": lambda data: base64.b64encode(data.decode().encode("utf-16")),
    "gzip": lambda data: base64.urlsafe_b64encode(gzip.compress(data, mtime=0)),
    "zlib": lambda data: base64.b64encode(zlib.compress(data)),
    "bzip2": lambda data: base64.b64encode(bz2.compress(data)),
    "xz": lambda data: base64.b64encode(lzma.compress(data, preset=0)),
    "zstd": lambda data: base64.b64encode(zstandard.compress(data)),
}


def collect_secret_spans(spark, texts: list, **options) -> list[list[tuple]]:
    docs_df = add_conflicting_columns(documents(spark, texts), "secrets")
    rows = collect_sorted_tuples(
        secrets.find_secrets(docs_df, **options), "doc_id", "secrets"
    )
    return [[tuple(span[:3]) for span in spans] for _, spans in rows]


def plain_spans(text: str, group: int = 1) -> list[tuple]:
    """Return the spans of plaintext secret values, or of the full matches if `group` is 0."""
    key_pattern = "(?ai:password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", key_pattern + """["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_finds_plaintext_secrets_without_false_positives(spark, corpus):
    expected = []
    for doc in read_table_rows(corpus, "documents"):
        spans = plain_spans(doc["text"] or "", group=0)
        serialized = ",".join("%s:%d:%d" % span for span in spans)
        counts = {
            f"n_{kind}": [span[0] for span in spans].count(kind)
            for kind in secrets.KINDS
        }
        digest = sha256(serialized.encode()).hexdigest()
        expected.append(
            {"doc_id": doc["doc_id"], "base_sha256": digest, "spans": serialized}
            | counts
        )
    assert_same_rows(collect_dicts(queries.secret_spans(spark, corpus)), expected)


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [
        f"\U0001f600 Token = '{HEX}'",
        f"{ACCESS}SECRET={ACCESS}",
        "x passwd%3Dabcdef",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = [
        "assign:2:43,hex:11:43",
        "access:0:26,assign:20:47,access:27:47",
        "assign:2:17",
    ]
    digests = [
        sha256(spans.encode()).hexdigest() for spans in (*expected_spans[:2], "")
    ]
    actual = collect_sorted_tuples(
        queries.secret_spans(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    )
    assert actual == list(zip(range(3), expected_spans, digests))


def test_plaintext_match_boundary_cases(spark):
    texts = [
        f'\U0001f600 API_KEY\' : "{HEX}" passwd={ACCESS}',
        f"{ACCESS[:-1]} {HEX[:23]} secret=abcde secret=abcdef {HEX[:24]}",
        "token=token = abcdefgh \u017fecret=abcdefgh toKen=abcdefgh",
    ]
    assert collect_secret_spans(spark, texts) == list(map(plain_spans, texts))


def test_nested_encodings_map_to_source_offsets(spark):
    texts = []
    for encodings in [
        *product(ENCODERS),
        *product(ENCODERS, repeat=2),
        ["base64", "url"] * 4,
    ]:
        data = ACCESS.encode()
        for name in encodings:
            data = ENCODERS[name](data)
        texts.append(f"\xe9\U0001f600 {data.decode()} end")
    for text, spans in zip(texts, collect_secret_spans(spark, texts), strict=True):
        assert spans == [("access", 3, len(text) - 4)], text


def test_spans_inside_escapes_are_exact(spark):
    obfuscated = ACCESS[:6] + "\N{ZERO WIDTH SPACE}" + ACCESS[6:]
    texts = [
        "x\n?password%253Dabc%2541def&y=1",
        f"see {obfuscated}.",
        "token\N{FULLWIDTH COLON}abcdef",
    ]
    spans_per_text = collect_secret_spans(spark, texts)
    matches = [
        [text[start:end] for _, start, end in spans]
        for text, spans in zip(texts, spans_per_text)
    ]
    assert matches == [["abc%2541def"], [obfuscated], ["abcdef"]]


def test_reports_decompression_bomb_and_continues_scanning(spark):
    bomb = base64.b64encode(gzip.compress(gzip.compress(b" " * 20_000_000))).decode()
    text = f"{bomb} {base64.b64encode(HEX.encode()).decode()}"
    expected = [("opaque", 0, len(bomb)), ("hex", len(bomb) + 1, len(text))]
    assert collect_secret_spans(spark, [text], allowance=100_000) == [expected]


@pytest.mark.parametrize(
    "compress", [gzip.compress, zlib.compress, bz2.compress, lzma.compress]
)
def test_long_stream_is_fully_decompressed_without_trailing_text(compress):
    content = random.Random(0).randbytes(20_000) + f" {ACCESS}".encode()
    stream = compress(content).decode("latin-1")
    layers = unwrapping.layers(f"a {stream}" + " and more" * 2000, 10**6)
    matching_layers = [
        layer for layer in layers if layer.text == content.decode("latin-1")
    ]
    assert matching_layers[0].locate(0, len(content)) == (2, 2 + len(stream))


@pytest.mark.parametrize("compress", [bz2.compress, lzma.compress, zstandard.compress])
def test_decompression_bombs_share_one_size_budget(monkeypatch, compress):
    inflated_sizes = []
    original_inflate = unwrapping._inflate

    def inflate_spy(*args):
        inflated_sizes.append(len((result := original_inflate(*args))[0]))
        return result

    monkeypatch.setattr(unwrapping, "_inflate", inflate_spy)
    bomb = base64.b64encode(compress(b" " * 900_000)).decode()
    layers = list(unwrapping.layers(" ".join([bomb] * 1000), 1_000_000))
    opaque_spans = {layer.locate(0, 1) for layer in layers if layer.text is None}
    step = len(bomb) + 1
    assert opaque_spans == {
        (start, start + len(bomb)) for start in range(step, 1000 * step, step)
    }
    assert sum(len(layer.text or "") for layer in layers) < 1_000_000 + 10 * 1000 * step
    assert sum(inflated_sizes) < 0.6 * 1000 * 900_000


@pytest.mark.parametrize(
    "compress, checksum_at",
    [
        (gzip.compress, -6),
        (zlib.compress, -1),
        (bz2.compress, -3),
        (bz2.compress, 11),
        (lzma.compress, -24),
        (zstandard.ZstdCompressor(write_checksum=True).compress, -1),
    ],
)
def test_decompresses_stream_with_invalid_checksum(compress, checksum_at):
    # The stream is corrupted on purpose.
    stream = bytearray(compress(f"id {ACCESS}\n".encode()))
    stream[checksum_at] ^= 0x10
    layers = unwrapping.layers(base64.b64encode(stream).decode(), 10**6)
    assert any(ACCESS in layer.text for layer in layers)


def test_line_wrapped_base64_maps_to_lines_containing_secret(spark):
    texts, expected = [], []
    for width, line_end in product([32, 57, 60, 72, 120], ["\n", "\r\n    "]):
        payload = b"." * (2 * width * 3 // 4 - 10) + ACCESS.encode() + b"." * 2 * width
        lines = re.findall(f".{{1,{width}}}", base64.b64encode(payload).decode())
        texts.append("key: " + line_end.join([*lines, "Regards"]))
        expected.append([line_end.join(lines[1:3])])
    results = zip(texts, collect_secret_spans(spark, texts))
    assert [
        [text[start:end] for _, start, end in spans] for text, spans in results
    ] == expected


def test_false_positive_magic_bytes_have_linear_cost(monkeypatch):
    input_byte_counts = []

    class FailingDecompressor:
        eof = False

        def decompress(self, data, _):
            input_byte_counts[-1] += len(data)
            raise zlib.error

    monkeypatch.setattr(zlib, "decompressobj", lambda _: FailingDecompressor())
    for repetitions in (2000, 8000):
        input_byte_counts.append(0)
        list(unwrapping.layers("so x^2 + y = z holds. " * repetitions, 10**6))
    assert input_byte_counts[1] < 5 * input_byte_counts[0]


def test_layer_that_decodes_to_itself_is_expanded_once(monkeypatch):
    def identity_decoder(layer, _):
        yield layer.inner(layer.text, "compressed", 0, len(layer.text))

    monkeypatch.setattr(unwrapping, "_inflated", identity_decoder)
    assert [layer.text for layer in unwrapping.layers("loop", 10**9)] == [
        "loop",
        "loop",
    ]


def test_redaction_only_modifies_secrets(spark):
    # The last of the clean texts is deliberately malformed in several encodings.
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "100% x^2 \\u{ffffff} \\ud800 &#0; %zz BZh91AY H4sIAAAAAAAAAAAA1",
    ]
    text_with_secrets = (
        f"a token = '{HEX}' b {ENCODERS['gzip'](ACCESS.encode()).decode()} c"
    )
    docs_df = add_conflicting_columns(
        documents(spark, [*clean_texts, text_with_secrets])
    )
    redacted_df = secrets.redact_secrets(docs_df.union(docs_df), "?")
    assert redacted_df.columns == docs_df.columns
    expected = list(enumerate([*clean_texts, "a token = '?' b ? c"]))
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == [
        row for row in expected for _ in range(2)
    ]
