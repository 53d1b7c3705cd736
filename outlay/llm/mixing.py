"""Mix sources to target weights using hash thresholds, computed from histograms to avoid a sort.

Each document has a deterministic `draw`, a hash of its content. A source is repeated in full as
many times as its target allows, and documents whose hash is below a threshold get one extra copy.
Mixes are therefore nested: raising a source's target only adds documents to its sample.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.llm.columns import text_or_empty, unused_name, words
from outlay.operators.joins import Lookup, join_lookup
from outlay.operators.ordering import with_running_sums, with_range_partitioned_sums
from outlay.sources.scratch import materialize, materialize_as_table

Weights = Mapping[str | None, float] | Sequence[float]

_DRAW_BITS = 60
_BUCKET_BITS = 12


def measure(docs: DataFrame) -> DataFrame:
    """Add or replace `size` (word count, 0 for null text) and `draw` (sampling hash)."""
    sample_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _DRAW_BITS)
    return docs.withColumns(
        {"size": F.size(words(text_or_empty())).cast("long"), "draw": sample_hash}
    )


def mix(
    measured_df: DataFrame, weights: Weights, budget: float = 1.0, max_copies: int = 1
) -> DataFrame:
    """Add `source_size`, the source's `target` size and `copies` to the output of `measure`.

    A total of `budget` times the corpus size is allocated to sources in proportion to `weights`:
    either a mapping from source name to weight (0 if missing), or a list assigned round-robin to
    the sources in name order, nulls last. Each target is capped at `max_copies` times the source
    size, and the excess is redistributed to the other sources by weight.

    Documents are never split, so a source misses its target by at most half a document. Rows with
    the same id and text share a hash; if it equals the threshold, only as many as needed are
    sampled. Null is treated as its own source, a source with no words gets no copies, and empty
    input returns no rows. Existing columns with the three output names are overwritten.
    """
    rows = materialize_as_table(
        measured_df.select(_source_key().alias("key"), "size", "draw")
    )
    sources = rows.groupBy("key").agg(F.sum("size").alias("source_size"))
    targets = _compute_targets(
        materialize(_with_weights(sources, weights)), budget, max_copies
    )
    full_passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = (F.col("target") - full_passes * F.col("source_size")).alias("wanted")
    thresholds = _compute_thresholds(
        rows, targets.select("key", remainder).filter("wanted > 0")
    )

    key_col = unused_name(measured_df, "key")
    plan_col = unused_name(measured_df, "plan")
    plan_struct = F.struct(
        "source_size", "target", full_passes.alias("passes"), "threshold", "from_ties"
    )
    plans = targets.join(thresholds, "key", "left").fillna(0, ["threshold"])
    plans = plans.select(F.col("key").alias(key_col), plan_struct.alias(plan_col))
    joined_df = join_lookup(
        measured_df.withColumn(key_col, _source_key()), plans, [key_col]
    )
    if not thresholds.filter("from_ties IS NOT NULL").isEmpty():
        joined_df = _break_threshold_ties(joined_df, key_col, plan_col)
    has_extra_copy = F.col("draw") < F.col(plan_col)["threshold"]
    source_columns = {name: F.col(plan_col)[name] for name in ("source_size", "target")}
    copies = (F.col(plan_col)["passes"] + has_extra_copy.cast("int")).cast("int")
    return joined_df.withColumns(source_columns | {"copies": copies}).drop(
        key_col, plan_col
    )


def resample(
    docs: DataFrame, weights: Weights, budget: float = 1.0, max_copies: int = 1
) -> DataFrame:
    """Return the mixed corpus, repeating each row of `docs` by its `copies` from `mix`."""
    packed_df = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source")
    mixed_df = mix(measure(packed_df).drop("text"), weights, budget, max_copies)
    return mixed_df.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _break_threshold_ties(df: DataFrame, key_col: str, plan_col: str) -> DataFrame:
    """Raise the threshold for just enough of the rows tied at it to get closest to the target."""
    is_tied = (F.col("draw") == F.col(plan_col)["threshold"]) & F.col(plan_col)[
        "from_ties"
    ].isNotNull()
    tied_df = df.filter(is_tied).select(
        F.col(key_col).alias("key"), F.struct("*").alias("row")
    )
    tied_df = tied_df.withColumn("content", F.xxhash64(F.to_json("row")))
    row = F.col("row")
    reduces_error = F.col("so_far") - row["size"] / 2 < row[plan_col]["from_ties"]
    updated_row = row.withField(
        f"{plan_col}.threshold", row["draw"] + reduces_error.cast("long")
    )
    resolved_df = with_range_partitioned_sums(
        tied_df, ["key"], ["content"], so_far=row["size"]
    ).withColumn("row", updated_row)
    return df.filter(~is_tied).union(resolved_df.select("row.*"))


def _source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct("source")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source_name = F.col("key.source")
    if isinstance(weights, Mapping):
        cases = [
            F.when(source_name.eqNullSafe(key), float(weight))
            for key, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    order = source_name.asc_nulls_last()
    partitioned_df = sources.repartitionByRange(order).withColumn(
        "range", F.spark_partition_id()
    )
    numbered_df = with_running_sums(
        materialize(partitioned_df), [], F.col("range"), [order], position=F.lit(1)
    )
    weight_idx = ((F.col("position") - 1) % len(weights)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in weights]), weight_idx)
    return numbered_df.select(*sources.columns, weight.alias("weight"))


def _compute_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Compute targets by raising the words per unit weight until no new source hits its cap."""
    cap = F.col("source_size") * float(max_copies)
    words_per_weight = 0.0
    prev_num_capped = None
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        num_capped, remaining_words, remaining_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * budget - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not remaining_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, cap)
            )
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)
        prev_num_capped = num_capped


def _compute_thresholds(rows: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find the hash `threshold` per source that gives the sample size closest to `wanted`.

    A histogram over the leading hash bits locates the bucket containing the threshold. Only that
    bucket's rows are kept and re-bucketed by the next bits, until a single hash value remains. If
    several rows share it, `from_ties` is the size to sample from them.
    """
    rows = join_lookup(rows, remainders, ["key"], "inner")
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        rows = rows.withColumn("bucket", F.shiftright("draw", shift))
        boundary = Lookup(_boundary_buckets(rows))
        if boundary.table.filter("lowest < highest").isEmpty():
            break
        boundary_rows = boundary.join(rows.drop("wanted"), ["key", "bucket"], "inner")
        rows = materialize_as_table(
            boundary_rows.select("key", "size", "draw", "wanted")
        )
    is_tie = F.col("documents") > 1
    reduces_error = (~is_tie & (F.col("wanted") * 2 > F.col("held"))).cast("long")
    return boundary.table.select(
        "key",
        (F.col("lowest") + reduces_error).alias("threshold"),
        F.when(is_tie, F.col("wanted")).alias("from_ties"),
    )


def _boundary_buckets(rows: DataFrame) -> DataFrame:
    """Return each source's first bucket whose cumulative size exceeds `wanted`.

    In the result, `wanted` is the remaining size to sample from that bucket.
    """
    histogram = rows.groupBy("key", "wanted", "bucket").agg(
        F.count("*").alias("documents"),
        F.sum("size").alias("held"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    preceding_size = F.sum("held").over(
        Window.partitionBy("key").orderBy("bucket")
    ) - F.col("held")
    remaining_df = histogram.withColumn("wanted", F.col("wanted") - preceding_size)
    return remaining_df.filter(
        (F.col("wanted") >= 0) & (F.col("wanted") < F.col("held"))
    )
