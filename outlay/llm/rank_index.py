"""Rank rows by id within each group, using bitmaps to avoid sorting the rows.

Each group's ids form a sparse bitmap that stores only its non-empty 64-bit words. Tasks set the
bits for their own rows, and Spark merges the words. A paged, multi-level directory holds the prefix
count for each word. A row's rank is that count plus the set bits below its own in the word.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.operators.joins import Lookup
from outlay.operators.ordering import with_range_partitioned_sums
from outlay.sources.scratch import materialize

_WORD_BITS = 6
# Each directory page has at most 2^10 entries.
_PAGE_BITS = 10


class RankIndex:
    """Bitmap rank index over a materialized table with columns `group` (non-null) and `id`."""

    def __init__(self, rows: DataFrame):
        self._rows = rows
        min_word, max_word = (
            (bound or 0) >> _WORD_BITS
            for bound in rows.agg(F.min("id"), F.max("id")).first()
        )
        # Words are numbered from 1; word 0 is reserved for rows with a null id.
        self._word = F.coalesce(F.shiftright("id", _WORD_BITS) - min_word + 1, F.lit(0))
        bitmap_words = rows.groupBy("group", self._word.alias("entry")).agg(
            F.coalesce(F.bit_or(_id_bit_mask()), F.lit(0)).alias("bits"),
            F.count("*").alias("size"),
        )
        directory = _with_prefix_sums(
            materialize(bitmap_words), (max_word - min_word + 1).bit_length()
        )
        # A word has more rows than set bits only if an id is duplicated or null.
        has_ties = (F.col("size") > F.bit_count("bits")).alias("has_ties")
        self._words = Lookup(directory.select("*", has_ties).drop("page", "size"))
        max_group_size, self._has_ties = self._words.table.agg(
            F.max("total"), F.max("has_ties")
        ).first()
        self.largest_group = max_group_size or 0

    def ranked(self, *tie_breakers: Column | str) -> DataFrame:
        """Return the rows with a 0-based `rank` (null ids first) and their group size as `total`."""
        rows = self._words.join(
            self._rows.withColumn("entry", self._word), ["group", "entry"]
        )
        lower_bits_mask = F.bitwise_not(_shift_to_id_bit(-1))
        rank_in_word = F.bit_count(F.col("bits").bitwiseAND(lower_bits_mask))
        ranked_df = rows.filter("NOT has_ties").withColumn("in_word", rank_in_word)
        if self._has_ties:
            order = ["id", *tie_breakers]
            tied_df = with_range_partitioned_sums(
                rows.filter("has_ties"), ["group", "entry"], order, in_word=F.lit(1)
            )
            ranked_df = ranked_df.unionByName(
                tied_df.withColumn("in_word", F.col("in_word") - 1)
            )
        rank = (F.col("before") + F.col("in_word")).alias("rank")
        return ranked_df.select(*self._rows.columns, rank, "total")


def _id_bit_mask() -> Column:
    return _shift_to_id_bit(1)


def _shift_to_id_bit(bits: int) -> Column:
    bit_offset = F.col("id").bitwiseAND(2**_WORD_BITS - 1).cast("int")
    return F.call_function("shiftleft", F.lit(bits).cast("long"), bit_offset)


def _with_prefix_sums(entries: DataFrame, entry_bits: int) -> DataFrame:
    """Add the exclusive prefix sum (`before`) and the `total` of `size` within each group."""
    entries = entries.withColumn("page", F.shiftright("entry", _PAGE_BITS))
    page_window = Window.partitionBy("group", "page")
    offset_in_page = F.sum("size").over(page_window.orderBy("entry")) - F.col("size")
    if entry_bits <= _PAGE_BITS:
        return entries.withColumns(
            {"before": offset_in_page, "total": F.sum("size").over(page_window)}
        )
    page_sizes = entries.groupBy("group", F.col("page").alias("entry")).agg(
        F.sum("size").alias("size")
    )
    page_offsets = _with_prefix_sums(materialize(page_sizes), entry_bits - _PAGE_BITS)
    page_offsets = page_offsets.select(
        "group", F.col("entry").alias("page"), "before", "total"
    )
    return entries.join(page_offsets, ["group", "page"]).withColumn(
        "before", F.col("before") + offset_in_page
    )
