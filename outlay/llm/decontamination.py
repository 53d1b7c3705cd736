"""Benchmark decontamination: detect benchmark passages in a corpus to prevent test set leakage.

The benchmark's word n-grams are compiled into Wu-Manber tables and sent to the executors, so no
document text is shuffled. The benchmark's size is measured first, and it is sharded if it is too
large to send at once. The corpus is then scanned once per shard, and only the matches are shuffled
and merged.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.llm.batches import limit_batch_bytes, slices
from outlay.llm.benchmark_windows import SPAN_FIELDS, WindowIndex
from outlay.llm.columns import document_key, text_or_empty, with_fields
from outlay.operators.joins import Lookup
from outlay.operators.ordering import with_range_partitioned_sums
from outlay.sources.scratch import (
    materialize,
    materialize_with_metric,
    create_scratch_folder,
)

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WINDOWS_PER_CHUNK = 1024
_SPAN_SCHEMA = ", ".join(f"{name} int" for name in SPAN_FIELDS)
_OVERLAPS_SCHEMA = (
    f"n_words bigint, spans array<struct<{_SPAN_SCHEMA}>>, items array<string>"
)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    keep: Sequence[str] = ("doc_id",),
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the `keep` columns of each document and the overlap of its `text` with a benchmark.

    A window is `window_words` consecutive words of an item in `benchmark` (item_id, text), or the
    whole item if it is shorter. Matching ignores ASCII case and word separators. The following
    columns are added, replacing any `keep` columns of the same name:

    - `n_words`: the number of words in the document.
    - `n_hit`: the number of words covered by at least one matching window.
    - `spans`: the contiguous matched ranges, as word offsets (first_word, end_word) and code point
      offsets (start, end). Both are zero-based and end-exclusive.
    - `items`: the sorted ids of the matching items, as strings.

    Null or empty text has no words, and such an item matches nothing. Texts are never truncated.
    Rows that share an `item_id` form one item, and a null id is treated as ''. Duplicate documents
    are preserved. An empty corpus returns no rows, and an empty benchmark produces no matches. Each
    task holds the tables for about `shard_bytes` of the benchmark, which need roughly ten times
    that much memory.
    """
    spark = docs.sparkSession
    limit_batch_bytes(spark)
    *other_shards, last_shard = _split_into_shards(
        _pieces(benchmark, window_words), shard_bytes
    )
    keyed_df = docs.select(
        F.struct(*keep).alias("kept"), document_key().alias("key"), "text"
    )

    def search_shard(shard: DataFrame) -> DataFrame:
        return with_fields(
            keyed_df, _searcher(shard, window_words)(text_or_empty())
        ).drop("text")

    matches = search_shard(last_shard)
    if other_shards:
        path = create_scratch_folder(spark, "overlaps")
        for shard in other_shards:
            hits = (
                search_shard(shard)
                .filter(F.size("items") > 0)
                .select("key", "spans", "items")
            )
            hits.write.parquet(path, mode="append")
        matches = _merge_shard_matches(
            matches, spark.read.schema(hits.schema).parquet(path), keyed_df
        )

    n_hit = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span.end_word - span.first_word
    )
    matches = matches.withColumns(
        {"n_hit": n_hit.cast("long"), "items": F.sort_array("items")}
    )
    added_cols = "n_words", "n_hit", "spans", "items"
    passthrough_cols = (
        F.col("kept")[name].alias(name) for name in keep if name not in added_cols
    )
    return matches.select(*passthrough_cols, *added_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows for which `find_overlaps` finds no match, preserving all columns."""
    packed_df = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    overlaps_df = find_overlaps(packed_df, benchmark, window_words, keep=["row"])
    return overlaps_df.filter("n_hit = 0").select("row.*")


def _pieces(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Split each item's words into chunks that overlap so that no window is lost at a boundary."""
    item = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item")
    words = F.regexp_extract_all(text_or_empty(), F.lit(_WORD), 0).alias("words")
    n_windows = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    chunk = F.array_join(
        F.slice("words", "first", _WINDOWS_PER_CHUNK + window_words - 1), " "
    )
    return (
        benchmark.select(item, words)
        .filter(F.size("words") > 0)
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(1), n_windows, F.lit(_WINDOWS_PER_CHUNK))),
        )
        .select("item", chunk.alias("text"))
        .distinct()
    )


def _split_into_shards(chunks: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Group chunks into one or more shards, each exceeding `shard_bytes` by at most one chunk."""
    size = F.octet_length("item") + F.octet_length("text")
    chunks, total_bytes = materialize_with_metric(chunks, F.sum(size))
    if total_bytes <= shard_bytes:
        return [chunks]
    indexed = materialize(
        with_range_partitioned_sums(chunks, [], ["item", "text"], end=size)
    )
    starts = range(1, total_bytes + 1, shard_bytes)
    return [
        indexed.filter(F.col("end").between(start, start + shard_bytes - 1))
        for start in starts
    ]


def _searcher(shard: DataFrame, window_words: int):
    chunks = shard.select("item", "text").toArrow()
    index = WindowIndex(
        *(column.combine_chunks() for column in chunks.columns), window_words
    )

    @F.arrow_udf(_OVERLAPS_SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([index.find(texts[part]) for part in slices(texts)])

    return search


def _merge_shard_matches(
    matches: DataFrame, hits: DataFrame, keys_from: DataFrame
) -> DataFrame:
    """Merge each row's matches with `hits` from the other shards (at most one set per shard)."""
    aggs = (
        F.flatten(F.collect_set(name)).alias(f"more_{name}")
        for name in ("spans", "items")
    )
    joined = Lookup(hits.groupBy("key").agg(*aggs)).join(
        matches, ["key"], keys_from=keys_from
    )
    spans, items = (
        F.nvl(F.array_union(c, f"more_{c}"), F.col(c)) for c in ("spans", "items")
    )

    def sort_endpoints(*fields: str) -> Column:
        return F.sort_array(F.arrays_zip(*(spans[name].alias(name) for name in fields)))

    # With starts and ends sorted separately, a gap occurs wherever an end precedes the next start.
    def has_gap_before(i: Column) -> Column:
        is_gap = F.get("ends", i - 1)["end_word"] < F.get("starts", i)["first_word"]
        return F.nvl(is_gap, F.lit(True))

    def build_span(start: Column, end: Column) -> Column:
        endpoints = zip(SPAN_FIELDS, (start, end, start, end))
        return F.struct(*(endpoint[name].alias(name) for name, endpoint in endpoints))

    merged_spans = F.zip_with(
        F.filter("starts", lambda _, i: has_gap_before(i)),
        F.filter("ends", lambda _, i: has_gap_before(i + 1)),
        build_span,
    )
    bounds = {
        "starts": sort_endpoints("first_word", "start"),
        "ends": sort_endpoints("end_word", "end"),
    }
    return joined.withColumns(bounds).withColumns(
        {"spans": merged_spans, "items": items}
    )
