"""Detect and redact credentials, including those nested in multiple layers of encoding."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from outlay.llm.batches import limit_batch_bytes
from outlay.llm.columns import text_or_empty, with_fields
from outlay.llm.unwrapping import Layer, layers

# Secret kind -> (pattern whose last group captures the secret, minimum secret length).
_RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
KINDS = tuple(_RULES)
OPAQUE = "opaque"

_DECODE_BUDGET = 16 << 20
_DECODE_BUDGET_PER_CHAR = 32
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "encodings": pa.list_(pa.string()),
            "match_start": pa.int32(),
        }
    )
)


def find_secrets(docs: DataFrame, allowance: int = _DECODE_BUDGET) -> DataFrame:
    """Scan each `text` in full and add a `secrets` column with the spans of detected secrets.

    A secret is a value assigned to a name such as `password`, an access key ID, or a long
    hexadecimal number. Each span is (kind, start, end, encodings, match_start), with zero-based
    code point offsets and an exclusive end. Spans are sorted by start, then kind. `encodings` is
    ordered outermost first and is empty for plain text. `match_start` is the offset of the full
    match: the variable name for an assignment, otherwise the same as `start`.

    Total decoded output per text is limited to `allowance` characters plus about 32 per input
    character, so the cost is linear in the text length. An encoded segment that exceeds the
    remaining budget is reported in full as kind `opaque` rather than skipped. A corrupt stream is
    scanned up to the point of corruption.

    Null or empty text has no spans. Rows are scanned independently without a shuffle, so duplicates
    are preserved and empty input returns no rows. An existing `secrets` column is overwritten.
    """

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_find_spans(text.as_py(), allowance) for text in texts], _SPANS_TYPE
        )

    limit_batch_bytes(docs.sparkSession)
    return with_fields(docs, F.struct(scan(text_or_empty()).alias("secrets")))


def redact_secrets(
    docs: DataFrame, replacement: str = "[REDACTED]", allowance: int = _DECODE_BUDGET
) -> DataFrame:
    """Replace each span that `find_secrets` detects in `text` with `replacement`.

    Overlapping spans are merged and replaced once. All rows, other columns and null texts are
    preserved.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact_text(text.as_py(), replacement, allowance) for text in texts],
            pa.string(),
        )

    limit_batch_bytes(docs.sparkSession)
    redacted_text = F.when(F.col("text").isNotNull(), redact(text_or_empty()))
    return with_fields(docs, F.struct(redacted_text.alias("text")))


def _find_spans(
    text: str, allowance: int
) -> list[tuple[str, int, int, tuple[str, ...], int]]:
    origin_by_span = {}
    for layer in layers(text, allowance + _DECODE_BUDGET_PER_CHAR * len(text)):
        for kind, match_start, start, end in _find_matches(layer):
            origin = layer.encodings, layer.locate(match_start, end)[0]
            origin_by_span.setdefault((kind, *layer.locate(start, end)), origin)
    kind_order = (*KINDS, OPAQUE)
    spans = [(*span, *origin) for span, origin in origin_by_span.items()]
    return sorted(spans, key=lambda span: (span[1], kind_order.index(span[0]), span[2]))


def _find_matches(layer: Layer) -> Iterator[tuple[str, int, int, int]]:
    """Yield (kind, match start, secret start, secret end) for each match in the layer."""
    if layer.text is None:
        yield OPAQUE, 0, 0, 1
        return
    for kind, (pattern, min_length) in _RULES.items():
        for match in pattern.finditer(layer.text):
            start, end = match.span(pattern.groups)
            if end - start >= min_length:
                yield kind, match.start(), start, end


def _redact_text(text: str, replacement: str, allowance: int) -> str:
    parts, cursor = [], 0
    for _, start, end, *_ in _find_spans(text, allowance):
        if start >= cursor:
            parts += text[cursor:start], replacement
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
