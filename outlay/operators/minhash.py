"""MinHash LSH candidate generation for a Jaccard similarity join.

Each set is hashed once into a fixed-length signature. Each band samples a few positions from that
signature (Andoni and Indyk, 2006), so extra bands need no extra pass over the items. Band width
grows with the number of sets to reduce the random collision rate. Colliding pairs are filtered
using a sketch of four bits per hash (b-bit MinHash; Li and König, 2010).

A low threshold needs thousands of bands, each shuffling one row per set. When that costs more than
an all-pairs comparison, sets are partitioned into blocks instead, and each pair of blocks is
compared within one task. This loses no recall compared with banding.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate, product
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.operators.joins import pair_join
from outlay.session import get_shuffle_partitions, task_count

_BITS_PER_HASH = 4
_HASHES_PER_WORD = 64 // _BITS_PER_HASH
_NUM_WORDS = 32
_NUM_HASHES = _NUM_WORDS * _HASHES_PER_WORD
_LOW_BIT_MASK = int("1" * _HASHES_PER_WORD, 16)
_ITEMS_PER_SLICE = 10_000
# Target collisions per set in each band, assuming all pairs have half the threshold similarity.
_RANDOM_COLLISIONS_PER_SET = 1 / 3
# Fraction of the false negative budget allocated to the sketch filter.
_SCREEN_SHARE = 0.1
_MAX_BANDS = 2**31 - 1
# Counting, shuffling and sorting one band row costs about as much as this many sketch comparisons.
_PAIRS_PER_BAND_ROW = 100
_BLOCK_BYTES = 32 << 20
_BLOCK_PAIRS_PER_CORE = 4


class Banding(NamedTuple):
    """LSH parameters: the number of `bands` and their `width` in hashes.

    `least_agreeing` is the minimum number of matching hashes needed to pass the sketch filter.
    """

    width: int
    bands: int
    least_agreeing: int

    @classmethod
    def choose(cls, sets: int, threshold: float, miss_rate: float) -> "Banding":
        """Choose LSH parameters for the given number of `sets`.

        The false negative rate for pairs at the similarity `threshold` is at most `miss_rate`.
        """
        width = math.ceil(
            math.log(_RANDOM_COLLISIONS_PER_SET / max(sets, 1), threshold / 2)
        )
        match_probs = _agreement_probabilities(threshold)

        def meets_recall_target(bands: int) -> bool:
            miss_probs = (
                p * (1 - (n / _NUM_HASHES) ** width) ** bands
                for n, p in enumerate(match_probs)
            )
            return sum(miss_probs) <= (1 - _SCREEN_SHARE) * miss_rate

        sketch_probs = _agreement_probabilities(
            threshold + (1 - threshold) / 2**_BITS_PER_HASH
        )
        min_matches = bisect_right(
            list(accumulate(sketch_probs)), _SCREEN_SHARE * miss_rate
        )
        return cls(
            width,
            bisect_left(range(_MAX_BANDS), True, 1, key=meets_recall_target),
            min_matches,
        )

    def pays(self, sets: int) -> bool:
        """Check whether banding is cheaper than an all-pairs comparison for this many `sets`."""
        return sets * self.bands * _PAIRS_PER_BAND_ROW < math.comb(sets, 2)


def compute_signatures(members: DataFrame, threshold: float) -> DataFrame:
    """Compute each set's MinHash `signature`, `sketch` and `id` from (owner, item, size) rows.

    Identical sets share an `id`. `items` holds all item hashes if the set fits in one slice, and is
    null otherwise. Two sets meet the threshold if their intersection size is at least the sum of
    their `quota` values.
    """
    num_slices = F.ceil(F.col("size") / _ITEMS_PER_SLICE)
    min_hashes = (
        F.min(F.xxhash64("salted", F.lit(i))) for i in range(_HASHES_PER_WORD)
    )
    low_bits = (
        F.shiftleft(
            F.col("hashes")[i].bitwiseAND(2**_BITS_PER_HASH - 1), i * _BITS_PER_HASH
        )
        for i in range(_HASHES_PER_WORD)
    )
    word = F.struct("word", "hashes", _bitwise_or(low_bits).alias("bits"))
    hashed = members.select(
        "owner", "size", F.xxhash64("item").alias("hash")
    ).repartition(
        get_shuffle_partitions(members.sparkSession),
        "owner",
        F.pmod("hash", num_slices),
    )
    items = F.sort_array(F.collect_list("hash")).alias("items")
    item_lists = hashed.filter(num_slices == 1).groupBy("owner").agg(items)
    return (
        hashed.withColumn("word", F.explode(F.sequence(F.lit(1), F.lit(_NUM_WORDS))))
        .withColumn("salted", F.xxhash64("hash", "word"))
        .groupBy("owner", "size", "word")
        .agg(F.array(*min_hashes).alias("hashes"))
        .groupBy("owner", "size")
        .agg(F.sort_array(F.collect_list(word)).alias("words"))
        .selectExpr(
            "owner",
            "size",
            "flatten(words.hashes) AS signature",
            "words.bits AS sketch",
        )
        .join(item_lists.hint("merge"), "owner", "left")
        .withColumn("id", F.xxhash64("signature", "size", "items"))
        .withColumn("quota", F.col("size") * (threshold / (1 + threshold)))
    )


def meeting_signatures(signed: DataFrame, sets: int, banding: Banding) -> DataFrame:
    """Return distinct candidate signature pairs (`a_id`, `b_id`), including self-pairs.

    Uses LSH banding or a blocked all-pairs comparison, whichever is cheaper. Identical sets are
    deduplicated first.
    """
    num_partitions = task_count(signed.sparkSession, sets * banding.bands)
    deduplicated = signed.repartition(num_partitions, "id").dropDuplicates(["id"])
    if banding.pays(sets):
        candidates = _candidate_pairs_by_band(deduplicated, banding)
    else:
        candidates = _candidate_pairs_by_block(
            deduplicated, _block_count(signed), banding
        )
    return candidates.select("a_id", "b_id").union(signed.select("id", "id")).distinct()


def sketches_agree(first: str, second: str, banding: Banding) -> Column:
    """Check whether two sketches have enough matching hashes to justify comparing their sets."""

    def count_mismatches(left: Column, right: Column) -> Column:
        bits = left.bitwiseXOR(right)
        pairs = bits.bitwiseOR(F.shiftright(bits, 1))
        return F.bit_count(
            pairs.bitwiseOR(F.shiftright(pairs, 2)).bitwiseAND(_LOW_BIT_MASK)
        )

    distance = F.aggregate(
        F.zip_with(first, second, count_mismatches), F.lit(0), lambda acc, n: acc + n
    )
    return _NUM_HASHES - distance >= banding.least_agreeing


def _candidate_pairs_by_band(signed: DataFrame, banding: Banding) -> DataFrame:
    positions = (
        F.pmod(F.hash("band", F.lit(i)), F.lit(_NUM_HASHES))
        for i in range(banding.width)
    )
    bucket = F.xxhash64(
        "band", *(F.col("signature")[position] for position in positions)
    )
    banded = signed.withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(banding.bands)))
    )
    left, right = (
        banded.select("id", bucket).toDF(f"{side}_id", "bucket") for side in "ab"
    )
    return pair_join(left, right, ["bucket"]).filter("a_id < b_id")


def _candidate_pairs_by_block(
    signed: DataFrame, num_blocks: int, banding: Banding
) -> DataFrame:
    """Return pairs that pass the sketch filter and share at least their combined `quota` of items.

    Both predicates run inside the join, so each set is shuffled once per block and rejected pairs
    are never materialized. Sets with null `items` are checked by sketch only.
    """
    planes = {
        f"plane_{i}": plane for i, plane in enumerate(_bit_planes(F.col("sketch")))
    }
    blocked = signed.withColumns(
        planes | {"block": F.pmod("id", F.lit(num_blocks)).cast("int")}
    )
    block = F.col("block")
    other_block = F.col("other")
    tile = (
        F.least(block, other_block) * num_blocks + F.greatest(block, other_block)
    ).alias("tile")

    def prepare_join_side(prefix: str, other_blocks: Column) -> DataFrame:
        columns = "id", "block", "quota", "items", *planes
        replicated = blocked.withColumn("other", F.explode(other_blocks))
        prefixed = replicated.select(
            tile, *(F.col(name).alias(f"{prefix}_{name}") for name in columns)
        )
        return prefixed.repartition(math.comb(num_blocks + 1, 2), "tile")

    plane_diffs = [
        F.col(f"a_{plane}").bitwiseXOR(F.col(f"b_{plane}")) for plane in planes
    ]
    mismatch_counts = (
        F.bit_count(_bitwise_or(plane_diffs[start : start + _BITS_PER_HASH]))
        for start in range(0, _NUM_WORDS, _BITS_PER_HASH)
    )
    sketches_match = (
        reduce(add, mismatch_counts) <= _NUM_HASHES - banding.least_agreeing
    )
    is_ordered = (F.col("a_block") < F.col("b_block")) | (F.col("a_id") < F.col("b_id"))
    overlap = F.array_size(F.array_intersect("a_items", "b_items"))
    meets_quota = F.coalesce(
        overlap >= F.floor(F.col("a_quota") + F.col("b_quota")), F.lit(True)
    )
    left = prepare_join_side("a", F.sequence(block, F.lit(num_blocks - 1)))
    right = prepare_join_side("b", F.sequence(F.lit(0), block))
    return left.join(right.hint("merge"), "tile").filter(
        F.when(is_ordered & sketches_match, meets_quota)
    )


def _block_count(signed: DataFrame) -> int:
    """Choose enough blocks for block pairs to use all cores and each block to fit in task memory."""
    words_per_set = _NUM_WORDS + F.coalesce(F.array_size("items"), F.lit(0))
    total_bytes = signed.agg(F.sum(8 * words_per_set)).first()[0] or 0
    cores = signed.sparkSession.sparkContext.defaultParallelism
    return math.ceil(
        max(math.sqrt(2 * _BLOCK_PAIRS_PER_CORE * cores), total_bytes / _BLOCK_BYTES)
    )


def _bit_planes(sketch: Column) -> Iterator[Column]:
    """Transpose a sketch into bit planes: four words per 64 hashes, one for each retained bit."""
    for start, bit in product(
        range(0, _NUM_WORDS, _BITS_PER_HASH), range(_BITS_PER_HASH)
    ):
        words = (F.shiftright(sketch[start + i], bit) for i in range(_BITS_PER_HASH))
        parts = (
            F.shiftleft(word.bitwiseAND(_LOW_BIT_MASK), i)
            for i, word in enumerate(words)
        )
        yield F.coalesce(_bitwise_or(parts), F.lit(0))


def _bitwise_or(words: Iterable[Column]) -> Column:
    return reduce(lambda acc, word: acc.bitwiseOR(word), words)


def _agreement_probabilities(p: float) -> list[float]:
    """Return the binomial PMF of the number of matching hashes, given match probability `p`."""
    counts = range(_NUM_HASHES + 1)
    return [
        math.comb(_NUM_HASHES, n) * p**n * (1 - p) ** (_NUM_HASHES - n) for n in counts
    ]
