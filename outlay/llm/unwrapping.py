"""Decode arbitrarily nested layers of escape sequences, base64 and compression in a text."""

import binascii
import bz2
import html
import lzma
import re
import sys
import unicodedata
import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import groupby
from typing import NamedTuple

import numpy as np
import zstandard

from outlay.llm.batches import offsets

# URL escapes, string-literal escapes, HTML character references, full-width ASCII, and zero-width
# characters. The last group includes NUL, and stripping it also turns UTF-16 into plain text.
_ESCAPE = re.compile(
    r"%[0-9A-Fa-f]{2}|%u[0-9A-Fa-f]{4}"
    r"|\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|u\{[0-9A-Fa-f]{1,6}\}|[\\/\"'nrt])"
    r"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|amp|quot|apos|equals|colon);"
    r"|[\uff01-\uff5e\x00\u200b-\u200d\u2060\ufeff]"
)
_ESCAPE_START = re.compile(r"[%\\&\uff01-\uff5e\x00\u200b-\u200d\u2060\ufeff]")
_CONTROLS = {"n": "\n", "r": "\r", "t": "\t"}
_LINE = re.compile(r"[^\n]+")

# Standard or URL-safe base64. After a line of 16 or more base64 characters, a match continues onto
# the next line, which may be indented.
_BASE64_CHAR = r"[A-Za-z0-9+/_-]"
_BASE64 = re.compile(
    rf"{_BASE64_CHAR}{{16,}}(?:(?<={_BASE64_CHAR}{{16}})\r?\n[ \t]*{_BASE64_CHAR}+)*={{0,2}}"
)
_BASE64_LINE = re.compile(rf"({_BASE64_CHAR}+)=*")
_URLSAFE_TO_STANDARD = str.maketrans("-_", "+/")

# Signatures (magic bytes) of the supported compression formats.
_COMPRESSED = re.compile(
    r"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]|BZh[1-9]1AY|\xfd7zXZ|\(\xb5/\xfd"
)
_ZLIB_OR_GZIP = zlib.MAX_WBITS | 32
# Decompressors copy unconsumed input, and `x^` is a valid zlib signature. Passing all remaining
# input instead of fixed-size chunks would take quadratic time on text with many formulas.
_FEED_BYTES = 4096
# Zstandard has no output limit option, but a chunk this small expands to at most half a megabyte.
_ZSTD_FEED_BYTES = 16
_DECOMPRESSION_ERRORS = (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError)
# Each segment adds this multiple of its length to the decode budget, so that content after a
# decompression bomb is still decoded.
_PART_BUDGET = 8
_INFLATED = "compressed"


class Layer(NamedTuple):
    """Decoded text (one character per byte for binary data) with its source offset mapping.

    `origins` holds each segment's start and end offsets in the original text, and is None for the
    original itself. `firsts` holds the segments' start offsets in this layer; if None, each
    character starts a segment. The last segment extends to the end of the text. `text` is None if
    the layer was too expensive to decode.
    """

    text: str | None
    origins: np.ndarray | None = None
    encodings: tuple[str, ...] = ()
    firsts: np.ndarray | None = None

    def locate(self, start: int, end: int) -> tuple[int, int]:
        """Map a span in this layer to its source span in the original text."""
        start, end = self._traced(start, end)
        return int(start), int(end)

    def inner(
        self, text: str | None, encoding: str, starts, ends, segment_offsets=None
    ) -> "Layer":
        """Create a child layer whose segments were decoded from the given spans of this layer."""
        origins = np.column_stack(self._traced(*np.atleast_1d(starts, ends)))
        return Layer(text, origins, (*self.encodings, encoding), segment_offsets)

    def _traced(self, starts, ends) -> tuple:
        if self.origins is None:
            return starts, ends
        segment_indices = [starts, ends - 1]
        if self.firsts is not None:
            segment_indices = (
                np.searchsorted(self.firsts, segment_indices, side="right") - 1
            )
        first, last = self.origins.take(segment_indices, axis=0, mode="clip")
        return first[..., 0], last[..., 1]


@dataclass
class _DecodeBudget:
    """A text's remaining budget of decoded characters, and whether any segment has exceeded it."""

    left: int
    was_exceeded: bool = False


def layers(text: str, allowance: int) -> Iterator[Layer]:
    """Yield the original text and every layer that can be recursively decoded from it.

    Layers are deduplicated by content and source span to prevent cycles. Total decoded output is
    limited to `allowance` characters plus a small multiple of the encoded segments' length. A
    segment that exceeds the remaining budget, such as a decompression bomb, yields a layer whose
    `text` is None.
    """
    original = Layer(text)
    budget = _DecodeBudget(allowance)
    yield original
    for child in _decode_layer(original, budget):
        if child.encodings != (_INFLATED,):
            budget.left += _PART_BUDGET * len(child.text)
        yield from _decode_nested_layers(child, budget)


def _decode_nested_layers(root: Layer, budget: _DecodeBudget) -> Iterator[Layer]:
    pending, seen = deque([iter([root])]), set()
    while pending:
        for layer in pending.popleft():
            if layer.text is None or len(layer.text) > budget.left:
                budget.left, budget.was_exceeded = 0, True
                span = root.origins[0, 0], root.origins[-1, 1]
                yield Layer(None, np.array([span]), root.encodings)
                return
            budget.left -= len(layer.text)
            digest = blake2b(layer.text.encode(errors="surrogatepass")).digest()
            dedup_key = digest, layer.locate(0, len(layer.text))
            if dedup_key not in seen:
                seen.add(dedup_key)
                pending.append(_decode_layer(layer, budget))
                yield layer


def _decode_layer(layer: Layer, budget: _DecodeBudget) -> Iterator[Layer]:
    for children in (
        _decode_escapes(layer),
        _decode_base64(layer),
        _inflated(layer, budget),
    ):
        yield from (child for child in children if child.text != "")


def _decode_escapes(layer: Layer) -> Iterator[Layer]:
    """Decode one level of escaping in each block of consecutive lines that contain escapes."""
    if not _ESCAPE_START.search(layer.text):
        return
    line_groups = groupby(
        _LINE.finditer(layer.text), lambda line: bool(_ESCAPE.search(line[0]))
    )
    for lines in (list(lines) for has_escapes, lines in line_groups if has_escapes):
        block = layer.text[lines[0].start() : lines[-1].end()]
        starts = lines[0].start() + np.arange(len(block))
        ends = starts + 1
        keep_mask = np.ones(len(starts), bool)
        for escape in _ESCAPE.finditer(block):
            start, end = escape.span()
            ends[start] = ends[end - 1]
            keep_mask[start + len(_escape_to_char(escape)) : end] = False
        yield layer.inner(
            _ESCAPE.sub(_escape_to_char, block),
            "escapes",
            starts[keep_mask],
            ends[keep_mask],
        )


def _escape_to_char(escape: re.Match) -> str:
    """Decode an escape sequence to a single character or an empty string."""
    sequence = escape[0]
    if len(sequence) == 1:
        return unicodedata.normalize("NFKC", sequence) if sequence.isprintable() else ""
    if len(sequence) == 2:
        return _CONTROLS.get(sequence[1], sequence[1])
    if sequence[0] == "&":
        return html.unescape(sequence)
    return chr(min(int(sequence.strip("%\\xuU{}"), 16), sys.maxunicode))


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 match at all four alignments, in case it includes a prefix.

    Matches that are only long words are skipped. Decoded content is mapped to its source lines.
    """
    for match in _BASE64.finditer(layer.text):
        lines = list(_BASE64_LINE.finditer(layer.text, *match.span()))
        if all(
            line[0].isalpha() and line[0][1:] == line[0][1:].lower() for line in lines
        ):
            continue
        encoded = "".join(line[1] for line in lines).translate(_URLSAFE_TO_STANDARD)
        starts, ends = np.transpose([line.span() for line in lines])
        for shift in range(4):
            aligned = (
                encoded[shift:-1]
                if (len(encoded) - shift) % 4 == 1
                else encoded[shift:]
            )
            content = binascii.a2b_base64(aligned + "=" * (-len(aligned) % 4))
            segment_offsets = (
                (offsets(ends - starts)[:-1] - shift) * 3 // 4
                if len(lines) > 1
                else None
            )
            yield layer.inner(
                content.decode("latin-1"), "base64", starts, ends, segment_offsets
            )


def _inflated(layer: Layer, budget: _DecodeBudget) -> Iterator[Layer]:
    """Decompress each gzip, zlib, bzip2, xz or Zstandard stream, up to any point of corruption."""
    data = None
    for signature in _COMPRESSED.finditer(layer.text):
        data = data or memoryview(layer.text.encode("latin-1", "replace"))
        start = signature.start()
        if budget.was_exceeded and signature[0].startswith("BZ"):
            # Reading even one byte of a bzip2 stream can require decompressing nearly a megabyte.
            yield layer.inner(None, _INFLATED, start, len(data))
            continue
        content, length, is_valid = _inflate(data[start:], budget.left + 1, _FEED_BYTES)
        # Two-byte zlib signatures are usually false positives unless they start a decoded layer.
        is_likely_stream = len(signature[0]) > 2 or (layer.encodings and start == 0)
        if is_likely_stream and not is_valid:
            content, length, _ = _inflate(data[start:], budget.left + 1, 1)
        if is_likely_stream or is_valid or len(content) > _FEED_BYTES:
            yield layer.inner(
                content.decode("latin-1"), _INFLATED, start, start + length
            )


def _inflate(
    data: memoryview, most_bytes: int, feed: int
) -> tuple[bytearray, int, bool]:
    """Decompress the stream at the start of `data`. Return (content, compressed length, is_valid).

    A decompress call that hits corrupt data loses its output, so a chunk size (`feed`) of one byte
    recovers the most. For a corrupt stream, `is_valid` is False and the length extends to the point
    of corruption. Otherwise, the length covers all of `data` if the stream's end was not reached.
    """
    decompressor = _decompressor(data[0])
    content = bytearray()
    output_chunk = b""
    bytes_read = 0
    is_zstd = data[:1] == b"("
    is_bzip2_recovery = data[:1] == b"B" and feed == 1
    feed = min(feed, _ZSTD_FEED_BYTES) if is_zstd else feed
    while (
        not decompressor.eof
        and len(content) < most_bytes
        and (output_chunk or bytes_read < len(data))
    ):
        input_chunk = b"" if output_chunk else data[bytes_read : bytes_read + feed]
        bytes_read += len(input_chunk)
        # bzip2 emits a whole block on its last input byte and validates it in the same call.
        max_length = (
            1 + len(content) // _FEED_BYTES
            if is_bzip2_recovery
            else most_bytes - len(content)
        )
        try:
            output_chunk = (
                decompressor.decompress(input_chunk)
                if is_zstd
                else decompressor.decompress(input_chunk, max_length)
            )
        except _DECOMPRESSION_ERRORS:
            return content, bytes_read, False
        content += output_chunk
    return (
        content,
        bytes_read - len(decompressor.unused_data) if decompressor.eof else len(data),
        True,
    )


def _decompressor(first_byte: int):
    if first_byte == ord("("):
        return zstandard.ZstdDecompressor().decompressobj()
    if first_byte == ord("B"):
        return bz2.BZ2Decompressor()
    if first_byte == 0xFD:
        return lzma.LZMADecompressor()
    return zlib.decompressobj(_ZLIB_OR_GZIP)
