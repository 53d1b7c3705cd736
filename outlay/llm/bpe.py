"""BPE encoding and decoding, with long texts encoded in segments and combined by a tree merge.

A long text is halved into short leaves without regard to token boundaries, and the leaves are
encoded in parallel. Adjacent segments are then merged level by level. Each merge re-encodes a
window around the split point, widening it until both ends match the segments' existing tokens.

A match shows that the split has no effect outside the window in any of the three tokenizer stages.
Normalization never crosses the start of a combining sequence, and windows end only at such points.
Pre-tokenization looks no further than the longest fixed token, and the number of matching tokens
must exceed that length. BPE merges that produce the same token at the same position also produce
the same tokens beyond it (Berglund and van der Merwe, 2023).
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.columns import prevent_pushdown
from outlay.llm.batches import limit_batch_bytes, release_unused_memory
from outlay.llm.codec import IDS, Codec
from outlay.llm.columns import text_or_empty, with_fields

_FIRST_WINDOW_CHARS = 256
# Hangul vowels and final consonants are letters, but combine with the preceding character.
_TRAILING_JAMO = range(0x1160, 0x1200)


def encode(
    docs: DataFrame,
    tokenizer_path: Path | str,
    keep_cols: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
    leaf_chars: int = 32_768,
) -> DataFrame:
    """Tokenize each row's `text`, returning `keep_cols` and the token `ids`.

    The ids match a single tokenizer call on the full text, with no special tokens added and no
    truncation or padding. `tokenizer_path` points to a `tokenizers` library file. With
    `round_trip`, `decoded` holds the result of applying `decode` to the ids. The new columns
    replace any `keep_cols` of the same name.

    Null or empty text produces no ids, duplicate rows are preserved, and empty input returns no
    rows. Only texts longer than `leaf_chars` characters are shuffled.
    """
    limit_batch_bytes(docs.sparkSession)
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer_path)
    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"

    def make_encode_udf(encode_fn: Callable[[Codec, pa.Array], pa.Array]):
        def encode_batch(codec: Codec, values: pa.Array) -> pa.Array:
            ids = encode_fn(codec, values)
            columns = (
                {"ids": ids, "decoded": codec.decode(ids)}
                if round_trip
                else {"ids": ids}
            )
            return pa.record_batch(columns).to_struct_array()

        return _codec_udf(tokenizer_bc, encode_batch, schema)

    df = docs.select(F.struct(*keep_cols).alias("kept"), text_or_empty().alias("text"))
    is_long = F.length("text") > leaf_chars
    short_df = df.filter(~is_long).select(
        "kept", make_encode_udf(Codec.encode)("text").alias("result")
    )
    trees_df = _encoded_leaves(df.filter(is_long), tokenizer_bc, leaf_chars)
    long_df = trees_df.select(
        "kept", "copies", make_encode_udf(_join_trees)("leaves").alias("result")
    )
    long_df = long_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    encoded_df = short_df.union(long_df.select(*short_df.columns))
    result_fields = encoded_df.schema["result"].dataType.names
    passthrough_cols = [
        F.col("kept")[name].alias(name)
        for name in keep_cols
        if name not in result_fields
    ]
    return encoded_df.select(*passthrough_cols, "result.*")


def decode(df: DataFrame, tokenizer_path: Path | str) -> DataFrame:
    """Decode each row's `ids`, including special tokens, and add or replace the `decoded` column.

    Null and unknown ids are skipped. A null or empty list decodes to an empty string.
    """
    limit_batch_bytes(df.sparkSession)
    decode_udf = _codec_udf(
        _broadcast_tokenizer(df, tokenizer_path), Codec.decode, "string"
    )
    ids = F.coalesce(F.filter("ids", lambda token: token >= 0), F.array()).cast(
        "array<int>"
    )
    return with_fields(df, F.struct(decode_udf(ids).alias("decoded")))


class EncodedSegment(NamedTuple):
    """A text segment and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def join_segments(codec: Codec, segments: Sequence[EncodedSegment]) -> EncodedSegment:
    """Recursively merge consecutive segments into the encoding of their concatenated text."""
    if len(segments) == 1:
        return segments[0]
    middle = len(segments) // 2
    left = join_segments(codec, segments[:middle])
    right = join_segments(codec, segments[middle:])
    width = _FIRST_WINDOW_CHARS
    while (ids := _splice(codec, left, right, width)) is None:
        width *= 2
    return EncodedSegment(left.text + right.text, ids)


def _splice(
    codec: Codec, left: EncodedSegment, right: EncodedSegment, width: int
) -> np.ndarray | None:
    """Return the merged ids, or None if the split may affect tokens beyond `width` characters.

    Encoding the window both whole and as two halves reveals which tokens the split changed. On
    each side, the tokens just beyond those must match across the window, its half and the segment.
    """
    tail_start = (
        _find_safe_boundary(left.text, range(len(left.text) - width, 0, -1)) or 0
    )
    head_end = _find_safe_boundary(right.text, range(width, len(right.text)))
    tail = left.text[tail_start:]
    head = right.text[:head_end]
    encoded = codec.encode_each([tail, head, tail + head])
    tail_ids, head_ids, window_ids = (np.array(ids, np.int32) for ids in encoded)
    start = 0
    end = len(window_ids)
    prefix_ids = left.ids[:0]
    suffix_ids = right.ids[:0]
    if len(tail) < len(left.text):
        start = _count_stable_tokens(codec, left.ids, tail_ids, window_ids)
        if start is None:
            return None
        prefix_ids = left.ids[: len(left.ids) - len(tail_ids) + start]
    if len(head) < len(right.text):
        n_stable = _count_stable_tokens(
            codec, right.ids[::-1], head_ids[::-1], window_ids[start:][::-1]
        )
        if n_stable is None:
            return None
        end = end - n_stable
        suffix_ids = right.ids[len(head_ids) - n_stable :]
    return np.concatenate([prefix_ids, window_ids[start:end], suffix_ids])


def _find_safe_boundary(text: str, positions: range) -> int | None:
    """Return the first of `positions` whose character never combines with the preceding text."""
    for pos in positions:
        base = unicodedata.normalize("NFKD", text[pos])[0]
        # An unassigned code point may be a combining mark in a tokenizer's newer Unicode version.
        is_mark = unicodedata.category(base).startswith(("M", "Cn"))
        if not is_mark and ord(base) not in _TRAILING_JAMO:
            return pos
    return None


def _count_stable_tokens(
    codec: Codec, segment_ids: np.ndarray, half_ids: np.ndarray, window_ids: np.ndarray
) -> int | None:
    """Count the leading window tokens that can be replaced by the segment's own tokens.

    All arrays must be ordered toward the split point. Return None if too few tokens match.
    """
    prefix_len = _common_prefix_length(half_ids, window_ids)
    suffix_len = _common_prefix_length(half_ids[::-1], segment_ids[::-1])
    return (
        prefix_len
        if prefix_len + suffix_len - len(half_ids) > codec.longest_fixed_token
        else None
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.append(first[:length] != second[:length], True).argmax())


def _join_trees(codec: Codec, trees: pa.Array) -> pa.Array:
    def to_segments(leaves: pa.ListScalar) -> list[EncodedSegment]:
        return [
            EncodedSegment(leaf["text"].as_py(), leaf["ids"].values.to_numpy())
            for leaf in leaves
        ]

    return pa.array(
        [join_segments(codec, to_segments(leaves)).ids for leaves in trees], IDS
    )


def _encoded_leaves(
    df: DataFrame, tokenizer_bc: Broadcast, leaf_chars: int
) -> DataFrame:
    """Return each distinct row with its count in `copies` and its `leaves` encoded in parallel."""
    length = F.length("text")
    width = F.ceil(length / F.pow(F.lit(2), F.ceil(F.log2(length / leaf_chars))))
    chunks = F.regexp_extract_all("text", F.format_string("(?s).{1,%d}+", width), 0)
    leaves_df = (
        df.withColumn("digest", prevent_pushdown(F.sha2("text", 256)))
        .select("kept", "digest", F.posexplode(chunks).alias("position", "text"))
        .groupBy("kept", "digest", "position", "text")
        .agg(F.count("*").alias("copies"))
        .withColumn("ids", _codec_udf(tokenizer_bc, Codec.encode, "array<int>")("text"))
    )
    sorted_leaves = F.sort_array(F.collect_list(F.struct("position", "text", "ids")))
    return leaves_df.groupBy("kept", "digest", "copies").agg(
        sorted_leaves.alias("leaves")
    )


def _broadcast_tokenizer(df: DataFrame, tokenizer_path: Path | str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )


def _codec_udf(
    tokenizer_bc: Broadcast,
    batch_fn: Callable[[Codec, pa.Array], pa.Array],
    result_type: str,
) -> Callable[[Column | str], Column]:
    @F.arrow_udf(result_type)
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = None
        for values in batches:
            release_unused_memory()
            codec = codec or Codec(tokenizer_bc.value)
            yield batch_fn(codec, values)

    return tokenize
