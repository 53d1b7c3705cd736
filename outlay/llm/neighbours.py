"""Approximate nearest neighbour search by inner product, with one pruned graph per shard.

Rows are hash-partitioned into bounded shards, so clusters of similar vectors do not cause skew.
Each shard is written once and searched in place. Queries are broadcast in blocks of bounded size,
and only each shard's top results are shuffled for the merge.
"""

import io
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.llm.batches import as_matrix, limit_batch_bytes, offsets, places
from outlay.llm.proximity_graph import Searcher, build_graph, order_by_norm_desc
from outlay.sources.scratch import materialize_as_table, create_scratch_folder

_INDEX_SCHEMA = "dimensions int, vec_ids array<bigint>, ids_per_point binary, points binary, edges binary"
_RESULTS_SCHEMA = "query_id bigint, query_hash bigint, vec_id bigint, score double"
_VALUES_PER_SHARD = 1 << 22
_BLOCK_NUMBERS = 1 << 21
# Small tables are still spread across all cores, down to this many rows per shard.
_MIN_SHARD_ROWS = 8192
_TRIAL_QUERIES = 128
_FINDS_PER_STEP = 1 << 18


def build_index(
    vectors: DataFrame,
    shard_rows: int = 64_000,
    degree: int = 64,
    beam_width: int = 48,
    alpha: float = 1.2,
) -> DataFrame:
    """Build an index over `vectors` (vec_id, embedding) as a table that can be stored and reused.

    Each index row is a shard of at most about `shard_rows` vectors or 32 MiB, holding its distinct
    points, the ids for each point, and the graph edges. Rows with a null id are dropped, as are
    vectors that are null, empty, all zero, or contain a null or non-finite value. Duplicate rows
    are indexed once, empty input produces no shards, and other columns are ignored.
    """
    spark = vectors.sparkSession
    limit_batch_bytes(spark)
    num_rows, num_values = _count_rows_and_values(vectors)
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows // _MIN_SHARD_ROWS
    )
    num_shards = math.ceil(
        max(num_rows / shard_rows, num_values / _VALUES_PER_SHARD, parallelism, 1)
    )

    def index_shard(shard: pa.Table) -> pa.Table:
        points, point_idx = np.unique(
            as_matrix(shard["vector"]), axis=0, return_inverse=True
        )
        order = order_by_norm_desc(points)
        ids = shard["vec_id"].to_numpy()
        points = points[order]
        point_idx = np.argsort(order)[point_idx]
        edges = build_graph(points, degree, beam_width, alpha)
        row = {
            "dimensions": pa.scalar(points.shape[1], pa.int32()),
            "vec_ids": ids[np.lexsort((ids, point_idx))],
            "ids_per_point": _serialize_array(np.bincount(point_idx), np.uint8),
            "points": _serialize_array(points, np.float32),
            "edges": _serialize_array(edges, np.uint16),
        }
        return pa.Table.from_pylist([row])

    sharded_df = (
        _select_valid_vectors(vectors)
        .withColumn("shard", _hash_bucket(num_shards))
        .repartitionById(num_shards, "shard")
    )
    grouped = sharded_df.groupBy("shard", "dimensions")
    return materialize_as_table(grouped.applyInArrow(index_shard, _INDEX_SCHEMA))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = 64,
    recall: float = 0.95,
) -> DataFrame:
    """Return the top `k` neighbours per query: `query_id`, 1-based `rank`, `vec_id`, `score`.

    The score is the inner product of the original vectors in double precision; ties go to the
    smaller id. A query never matches its own id or a vector of a different dimension. Queries are
    validated and deduplicated as in `build_index`, and an id with several vectors gets a ranking
    for each. The result is empty if there are no queries or no shards.

    The required beam width depends on the data, so each shard first runs an exact search on a
    sample of the queries, then increases `beam_width` until it reaches `recall` on its expected
    share of the results.
    """
    spark = index.sparkSession
    limit_batch_bytes(spark)
    num_blocks = max(math.ceil(_count_rows_and_values(queries)[1] / _BLOCK_NUMBERS), 1)
    valid_queries = _select_valid_vectors(queries).withColumn(
        "block", _hash_bucket(num_blocks)
    )
    valid_queries = materialize_as_table(
        valid_queries.repartition("block").sortWithinPartitions("block")
    )
    # Rows are hash-partitioned, so each shard is likely to hold only its share of the top k.
    min_shards = index.groupBy("dimensions").count().agg(F.min("count")).first()[0] or 1
    expected_hits = min(math.ceil(2 * k / min_shards), k) + 1

    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    rank = F.row_number().over(rank_window)
    results_path = create_scratch_folder(spark, "neighbours")
    for block_id in range(num_blocks):
        block = valid_queries.filter(F.col("block") == block_id).withColumn(
            "query_hash", _row_hash()
        )
        broadcast_queries = spark.sparkContext.broadcast(
            block.toArrow().sort_by("query_hash")
        )

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                same_dim_queries = broadcast_queries.value.filter(
                    pc.field("dimensions") == row["dimensions"]
                )
                if len(same_dim_queries):
                    yield from _Shard(row).finds(
                        same_dim_queries,
                        k,
                        expected_hits,
                        recall,
                        max(beam_width, 2 * k),
                    )

        candidates = index.mapInArrow(search_shards, _RESULTS_SCHEMA).withColumn(
            "rank", rank
        )
        top_k = candidates.filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )
        top_k.write.parquet(results_path, mode="append")
        broadcast_queries.destroy()
    return spark.read.schema(top_k.schema).parquet(results_path)


class _Shard:
    """A single index row, deserialized within a task."""

    def __init__(self, row: pa.StructScalar):
        self._ids = row["vec_ids"].values.to_numpy()
        self._counts = _deserialize_array(row["ids_per_point"])
        self._firsts = offsets(self._counts)
        self._searcher = Searcher(
            _deserialize_array(row["points"]), _deserialize_array(row["edges"])
        )

    def finds(
        self,
        queries: pa.Table,
        k: int,
        expected_hits: int,
        recall: float,
        beam_width: int,
    ) -> Iterator[pa.RecordBatch]:
        sample_queries = as_matrix(queries["vector"][:_TRIAL_QUERIES])
        beam_width = self._searcher.beam_for(
            sample_queries, expected_hits, recall, beam_width
        )
        for batch in queries.combine_chunks().to_batches(
            1 + _FINDS_PER_STEP // beam_width
        ):
            candidates, scores = self._searcher.search(
                as_matrix(batch["vector"]), beam_width
            )
            query_idx, ids, scores = self._best_ids(
                batch["vec_id"].to_numpy(), candidates, scores, k
            )
            columns = [
                batch["vec_id"].take(query_idx),
                batch["query_hash"].take(query_idx),
                ids,
                scores,
            ]
            yield pa.record_batch(
                columns, ["query_id", "query_hash", "vec_id", "score"]
            )

    def _best_ids(self, query_ids, candidates, scores, k: int) -> list[np.ndarray]:
        """Return query indices, ids and scores of the top `k` per query, excluding self-matches."""
        is_self_only = (self._counts[candidates] == 1) & (
            self._ids[self._firsts[candidates]] == query_ids[:, None]
        )
        kth_score = np.sort(np.where(is_self_only, -np.inf, scores), axis=1)[:, -k:][
            :, :1
        ]
        query_idx, candidate_idx = np.nonzero(scores >= kth_score)
        # When several ids share a point, only the first k + 1 can make the top k.
        id_counts = np.minimum(
            self._counts[candidates[query_idx, candidate_idx]].astype(int), k + 1
        )
        query_idx = np.repeat(query_idx, id_counts)
        candidate_idx = np.repeat(candidate_idx, id_counts)
        points = candidates[query_idx, candidate_idx]
        scores = scores[query_idx, candidate_idx]
        ids = self._ids[self._firsts[points] + places(id_counts)]
        order = np.lexsort((ids, -scores, query_idx))
        order = order[ids[order] != query_ids[query_idx[order]]]
        order = order[places(np.bincount(query_idx[order])) < k]
        return [query_idx[order], ids[order], scores[order]]


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    valid_df = vectors.filter(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )
    return valid_df.distinct().withColumn("dimensions", F.size("vector"))


def _count_rows_and_values(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the total number of vector elements."""
    num_rows, num_values = vectors.agg(F.count("*"), F.sum(F.size("embedding"))).first()
    return num_rows, num_values or 0


def _row_hash() -> Column:
    return F.xxhash64("vec_id", "vector")


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(_row_hash(), F.lit(num_buckets)).cast("int")


def _serialize_array(array: np.ndarray, compact_dtype: type) -> bytes:
    """Serialize an array in .npy format, downcasting to `compact_dtype` if that is lossless."""
    with np.errstate(over="ignore"):
        downcast = array.astype(compact_dtype)
        buffer = io.BytesIO()
    np.save(buffer, downcast if np.array_equal(downcast, array) else array)
    return buffer.getvalue()


def _deserialize_array(value: pa.BinaryScalar) -> np.ndarray:
    return np.load(io.BytesIO(value.as_py()))
