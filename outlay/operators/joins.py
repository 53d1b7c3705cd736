"""Join strategies for skewed keys."""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from outlay.session import (
    BROADCAST_BYTES,
    SLICE_ROWS,
    get_setting,
    get_shuffle_partitions,
)
from outlay.sources.scratch import materialize_as_table, materialize_with_metric

# Hot key tables up to this size are broadcast regardless of the session's broadcast threshold.
_SMALL_LIST_BYTES = 1 << 20
_SLICE_COARSENING_FACTOR = 16
_PAIR_JOIN_SLICE_ROWS = 256
_SLICES_PER_BLOCK = 4
_FIELD_OVERHEAD_BYTES = 12
# Fraction of the broadcast threshold available to a large table's most frequently used entries.
# Their key hashes are also broadcast.
_COMMON_SHARE = 0.5


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of `df` in bytes."""
    row_bytes = F.lit(_FIELD_OVERHEAD_BYTES * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return F.sum(row_bytes)


class Lookup:
    """A materialized lookup table with few rows per key. Its size determines the join strategy."""

    def __init__(self, table: DataFrame):
        self.table, self.size = materialize_with_metric(
            table, estimate_size_bytes(table)
        )
        self.is_small = self.size <= get_setting(table.sparkSession, BROADCAST_BYTES)

    def renamed(self, **renames: str) -> "Lookup":
        """Return a copy with renamed columns, e.g. `node="source"`."""
        lookup = copy(self)
        lookup.table = self.table.withColumnsRenamed(renames)
        return lookup

    def join(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join the table to `rows`, using a broadcast if it is small or `salted_join` otherwise."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), list(keys), how)
        return salted_join(rows, self.table, keys, how, keys_from)

    def attach(
        self, rows: DataFrame, keys: Sequence[str], keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Left join the table to `rows` that are cheaper to scan twice than to shuffle.

        For a large table, broadcast as many of the most frequently used entries as fit, and shuffle
        only the rows with other keys. Keys are counted by hash, so the join columns must have the
        same types on both sides.
        """
        spark, keys = rows.sparkSession, list(keys)
        budget_bytes = _COMMON_SHARE * get_setting(spark, BROADCAST_BYTES)
        if self.is_small or budget_bytes <= 0:
            return self.join(rows, keys, keys_from=keys_from)
        key_hash = F.xxhash64(*keys).alias("_hash")
        key_counts = (
            (keys_from or rows).groupBy(key_hash).agg(F.count("*").alias("_uses"))
        )
        key_counts = materialize_as_table(key_counts.filter("_uses > 1"))
        is_common = _is_top_key(
            key_counts, self.table.count() * budget_bytes / self.size
        )
        common_hashes = F.broadcast(key_counts.filter(is_common).select("_hash"))

        def filter_by_hash(df: DataFrame, how: str) -> DataFrame:
            return df.select("*", key_hash).join(common_hashes, "_hash", how)

        # Re-estimate the size, since the most frequently used entries may be wider than average.
        common_lookup = Lookup(filter_by_hash(self.table, "semi").drop("_hash"))
        common_joined = common_lookup.join(
            filter_by_hash(rows, "semi").drop("_hash"), keys
        )

        num_slices = (
            F.ceil(F.col("_uses") / get_setting(spark, SLICE_ROWS))
            .cast("int")
            .alias("_slices")
        )
        hot_keys = _HotKeys(key_counts.filter(~is_common).select("_hash", num_slices))
        rare_entries = (
            hot_keys.repeat(filter_by_hash(self.table, "anti"))
            .drop("_hash")
            .hint("merge")
        )
        rare_rows = hot_keys.deal(filter_by_hash(rows, "anti")).drop("_hash")
        rare_joined = rare_rows.join(rare_entries, [*keys, "_slice"], "left").drop(
            "_slice"
        )
        return common_joined.unionByName(rare_joined)


def _is_top_key(key_counts: DataFrame, max_keys: float) -> Column:
    """Return a predicate on `_uses` that selects at most `max_keys` of the most frequent keys.

    Counts are bucketed on a log scale, so the collected histogram is small for any table.
    """
    log_bucket = F.floor(4 * F.log2("_uses"))
    for bucket, count in sorted(
        key_counts.groupBy(log_bucket).count().collect(), reverse=True
    ):
        max_keys -= count
        if max_keys < 0:
            return log_bucket > bucket
    return F.lit(True)


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `table` to `rows` through a single-use `Lookup`."""
    return Lookup(table).join(rows, keys, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of `rows` to reduce skew.

    Rows with a hot key are split into slices by content hash, and the matching rows of `table` are
    replicated to each slice. The salt is deterministic, so task retries are safe. Hot keys are
    detected by counting `rows`, or `keys_from` if given as a cheaper source of the same keys.
    """
    hot_keys = _HotKeys.count(
        keys_from or rows, keys, get_setting(rows.sparkSession, SLICE_ROWS)
    )
    return (
        hot_keys.deal(rows)
        .join(hot_keys.repeat(table), [*keys, "_slice"], how)
        .drop("_slice")
    )


def pair_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a salted many-to-many inner join.

    The cost per key grows with the product of its row counts on each side, so slices are small and
    the partition count is fixed rather than derived from the input size.
    """
    spark = left.sparkSession
    hot_keys = _HotKeys.count(
        left, keys, min(_PAIR_JOIN_SLICE_ROWS, get_setting(spark, SLICE_ROWS))
    )
    join_keys = [*keys, "_slice"]
    num_partitions = get_shuffle_partitions(spark)
    left = hot_keys.deal(left).repartition(num_partitions, *join_keys)
    right = hot_keys.repeat(right).repartition(num_partitions, *join_keys)
    return left.join(right.hint("merge"), join_keys).drop("_slice")


class BlockedRows:
    """Rows assigned to a `_block`, for joins with tables too wide to broadcast or shuffle per row.

    The rows are shuffled once, and each block receives the entries it references. Each block holds
    about `block_rows` rows regardless of the total. Rows with the same value in the
    highest-cardinality column of `keys` share a block unless that value is a hot key. `rows` must
    be deterministic across reads.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], block_rows: int):
        row_count, *cardinalities = rows.agg(
            F.count("*"), *map(F.approx_count_distinct, keys)
        ).first()
        _, key = max(zip(cardinalities, keys))
        self._count = max(
            rows.sparkSession.sparkContext.defaultParallelism, row_count // block_rows
        )
        hot_keys = _HotKeys.count(rows, [key], max(block_rows // _SLICES_PER_BLOCK, 1))
        block = F.pmod(F.xxhash64(key, "_slice"), F.lit(self._count)).cast("int")
        self.rows = hot_keys.deal(rows).withColumn("_block", block).drop("_slice")

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition `df` into one partition per `_block`.

        Later joins and aggregations whose keys include `_block` need no further shuffle.
        """
        return df.repartitionById(self._count, F.col("_block"))


class _HotKeys:
    """The skewed keys that need multiple `_slices` (salt values), with no limit on their number.

    A hot key table that is too large to broadcast is itself salted, recursively. Each level uses
    coarser slices, so it has fewer hot keys.
    """

    def __init__(self, slice_counts: DataFrame):
        self._keys = slice_counts.drop("_slices").columns
        self._table, self._size = materialize_with_metric(
            slice_counts.filter("_slices > 1"), estimate_size_bytes(slice_counts)
        )
        self._hotter = None
        if self._size > max(
            get_setting(slice_counts.sparkSession, BROADCAST_BYTES), _SMALL_LIST_BYTES
        ):
            coarse_slices = F.ceil(F.col("_slices") / _SLICE_COARSENING_FACTOR).cast(
                "int"
            )
            self._hotter = _HotKeys(self._table.withColumn("_slices", coarse_slices))

    @classmethod
    def count(cls, rows: DataFrame, keys: Sequence[str], slice_rows: int) -> "_HotKeys":
        num_slices = F.ceil(F.count("*") / slice_rows).cast("int").alias("_slices")
        return cls(rows.groupBy(*keys).agg(num_slices))

    def deal(self, rows: DataFrame) -> DataFrame:
        """Salt each row by assigning it to one `_slice` of its key."""
        hashable_cols = (
            f"`{name}`" for name, dtype in rows.dtypes if "map<" not in dtype
        )
        salt = F.pmod(F.xxhash64(*hashable_cols), F.col("_slices")).cast("int")
        return self._with_slice(rows, F.when(F.col("_slices") > 1, salt).otherwise(0))

    def repeat(self, table: DataFrame) -> DataFrame:
        """Replicate each row to every `_slice` of its key."""
        return self._with_slice(
            table, F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
        )

    def _with_slice(self, rows: DataFrame, salt: Column) -> DataFrame:
        if not self._size:
            return rows.withColumn("_slice", F.lit(0))
        hot_df, keys = self._table.withColumnRenamed("_slices", "_count"), self._keys
        if self._hotter:
            rows, hot_df, keys = (
                self._hotter.deal(rows),
                self._hotter.repeat(hot_df),
                [*keys, "_slice"],
            )
        hot_df = hot_df.toDF(
            *(f"_hot_{name}" if name in keys else "_slices" for name in hot_df.columns)
        )
        # Null keys never match, but an outer join still shuffles them, so null can be a hot key.
        condition = [F.col(name).eqNullSafe(F.col(f"_hot_{name}")) for name in keys]
        joined = rows.join(
            hot_df if self._hotter else F.broadcast(hot_df), condition, "left"
        )
        return (
            joined.fillna(1, ["_slices"])
            .withColumn("_slice", salt)
            .drop(*hot_df.columns)
        )
