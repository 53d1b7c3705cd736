"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within a given Hamming distance if and only if some bit-flipped variant is
within half that distance of both. Each distinct fingerprint is therefore exploded into its
variants, and shuffling by variant co-locates similar fingerprints. Regardless of data skew, the
number of fingerprints per variant is bounded by the size of the Hamming ball.
"""

import math
import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.llm.batches import limit_batch_bytes
from outlay.llm.columns import array_constant, document_key, text_or_empty, unused_name
from outlay.llm.inputs import repartition_if_small
from outlay.operators.graph import connected_components
from outlay.operators.joins import Lookup, join_lookup
from outlay.session import get_shuffle_partitions
from outlay.sources.scratch import materialize_as_table, materialize_with_metric

_BITS = 64
_SEED = 42
_SPACE = re.compile(rb"\s")
# Process text in chunks of this size, as words and their hash bits take about 30x the input bytes.
_RUN_BYTES = 64 << 10
# Target row count of each task's hash table in the variant join.
_ANCHORS_PER_TASK = 500_000


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text column as a signed long.

    Shingles are `shingle_words` consecutive words, ASCII-lowercased, with duplicates included. A
    shorter text forms a single shingle. A bit is set if it is set in the XXH64 hash of more than
    half of the shingles. Returns 0 for text that is null or has no words.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return simhash(text_or_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and the group's `component_id` for each row of `docs`.

    Groups are the connected components formed by linking fingerprints that differ in at most
    `max_distance` bits. A group's ID is its smallest `doc_id`, and is null only if all are null.
    Texts without words share a fingerprint and therefore a group. Texts are never truncated before
    hashing. Duplicate rows are preserved, empty input returns no rows, and other columns are
    ignored.
    """
    groups_df = _assign_groups(docs, shingle_words, max_distance)
    component_id = F.col("first.doc_id").alias("component_id")
    return groups_df.select("key.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `near_duplicate_groups`.

    The row with the smallest `doc_id` is kept, with nulls last and ties broken by content.
    """
    key_col = unused_name(docs, "key")
    keep_col = unused_name(docs, "stays")
    key_counts_df = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("key", "first")
        .count()
    )
    is_canonical = F.col("key") == F.col("first")
    duplicate_keys_df = key_counts_df.filter(~is_canonical | (F.col("count") > 1))
    keep_lookup = Lookup(
        duplicate_keys_df.select(
            F.col("key").alias(key_col), is_canonical.alias(keep_col)
        )
    )
    flagged_df = keep_lookup.join(docs.withColumn(key_col, document_key()), [key_col])
    unique_df = flagged_df.filter(F.col(keep_col).isNull()).drop(key_col, keep_col)
    if keep_lookup.table.filter(F.col(keep_col)).isEmpty():
        return unique_df
    tied_df = flagged_df.filter(F.col(keep_col)).select(
        key_col, F.struct("*").alias("row")
    )
    deduplicated_df = tied_df.groupBy(key_col).agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_df.union(deduplicated_df.select("row.*").drop(key_col, keep_col))


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (a, b) between `fingerprint` values that differ in at most `max_distance` bits.

    The edges are a subset of all such pairs, but produce the same connected components. A variant's
    anchor is the smallest fingerprint whose Hamming ball contains it. Other fingerprints that emit
    the variant are close to the anchor, so they are linked only to it rather than pairwise.
    """
    distinct_df, distinct_count = materialize_with_metric(
        fingerprints.select("fingerprint").distinct(), F.count("*")
    )
    ball_masks, shell_masks = _bit_flip_masks(max_distance)
    num_partitions = math.ceil(distinct_count * len(ball_masks) / _ANCHORS_PER_TASK)
    num_partitions = max(
        num_partitions, get_shuffle_partitions(distinct_df.sparkSession)
    )
    distinct_df = distinct_df.repartition(num_partitions, "fingerprint")
    masks = array_constant(ball_masks + shell_masks, "bigint")

    def explode_variants(df: DataFrame, mask_offset: int, num_masks: int) -> DataFrame:
        """Return each variant with its mask index, which is enough to recover the fingerprint."""
        exploded_df = df.select(
            "fingerprint", F.posexplode(F.slice(masks, mask_offset + 1, num_masks))
        )
        variant = F.col("fingerprint").bitwiseXOR(F.col("col")).alias("variant")
        variants_df = exploded_df.select(
            variant, (F.col("pos") + mask_offset).alias("flip")
        )
        return variants_df.repartition(num_partitions, "variant")

    ball_df = explode_variants(distinct_df, 0, len(ball_masks))
    shell_df = explode_variants(
        distinct_df.filter(F.bit_count("fingerprint") % 2 == 0),
        len(ball_masks),
        len(shell_masks),
    )
    source_fingerprint = F.col("variant").bitwiseXOR(masks[F.col("flip")])
    anchors_df = (
        ball_df.groupBy("variant")
        .agg(F.min(source_fingerprint).alias("anchor"))
        .hint("shuffle_hash")
    )
    joined_df = ball_df.join(anchors_df, "variant").union(
        shell_df.join(anchors_df, "variant")
    )
    pairs_df = joined_df.select(
        F.least(source_fingerprint, "anchor"), F.greatest(source_fingerprint, "anchor")
    ).toDF("a", "b")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return pairs_df.distinct().filter(distance.between(1, max_distance))


def _bit_flip_masks(radius: int) -> tuple[list[int], list[int]]:
    """Return XOR masks for the Hamming ball of `radius // 2` and, if odd, the next shell out.

    At an odd distance, one fingerprint of a pair needs an extra bit flip. Exactly one of the two
    has even parity, and the majority of the differing bits fall in one 32-bit half. Shell masks
    therefore only need to be applied to even-parity fingerprints, with all flips in the same half.
    """

    def build_masks(bits: range, num_flips: int) -> list[int]:
        return [
            _to_signed(sum(1 << bit for bit in positions))
            for positions in combinations(bits, num_flips)
        ]

    half_radius, is_odd = divmod(radius, 2)
    halves = (range(_BITS // 2), range(_BITS // 2, _BITS)) if is_odd else ()
    ball_masks = [
        mask
        for num_flips in range(half_radius + 1)
        for mask in build_masks(range(_BITS), num_flips)
    ]
    return ball_masks, [
        mask for bits in halves for mask in build_masks(bits, half_radius + 1)
    ]


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's `key`, `fingerprint` and its group's canonical document key as `first`."""

    def min_key(key_col: str) -> Column:
        return F.min(F.struct(F.col(key_col)["doc_id"].isNull(), key_col))[
            key_col
        ].alias("first")

    limit_batch_bytes(docs.sparkSession)
    fingerprints_df = materialize_as_table(
        repartition_if_small(docs.select("doc_id", "text")).select(
            document_key().alias("key"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    components_df = connected_components(
        find_near_duplicate_edges(fingerprints_df, max_distance)
    ).toDF("fingerprint", "component")
    duplicates_df = materialize_as_table(
        fingerprints_df.groupBy("fingerprint")
        .agg(min_key("key"), F.count("*").alias("rows"))
        .join(components_df, "fingerprint", "left")
        .filter((F.col("rows") > 1) | F.col("component").isNotNull())
        .select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    canonical_keys_df = duplicates_df.groupBy("component").agg(min_key("first"))
    labels_df = join_lookup(
        duplicates_df.drop("first"), canonical_keys_df, ["component"]
    ).drop("component")
    labelled_df = join_lookup(fingerprints_df, labels_df, ["fingerprint"])
    return labelled_df.withColumn("first", F.coalesce("first", "key"))


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    for words in _iter_word_chunks(text, shingle_words):
        shifted = (words[start:] for start in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        num_shingles += len(hashes)
    return int(np.packbits(bit_counts > num_shingles // 2).view(np.int64)[0])


def _iter_word_chunks(text: bytes, shingle_words: int) -> Iterator[list[bytes]]:
    """Yield overlapping chunks of lowercased words that cover each shingle exactly once."""
    words, start, is_short = [], 0, True
    while start < len(text):
        separator = _SPACE.search(text, start + _RUN_BYTES)
        end = separator.end() if separator else len(text)
        words = words + text[start:end].lower().split()
        start = end
        if len(words) >= shingle_words:
            yield words
            words = words[len(words) - shingle_words + 1 :]
            is_short = False
    if is_short:
        yield words


def _to_signed(bits: int) -> int:
    return bits - (1 << _BITS) if bits >> (_BITS - 1) else bits
