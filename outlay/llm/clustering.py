"""K-means over embeddings, using integer arithmetic for identical results on any Spark cluster.

Vectors are never shuffled. Each iteration sends the centroids to the tasks, which return partial
sums per centroid, so skewed cluster sizes add no cost.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.columns import prevent_pushdown
from outlay.llm.batches import as_matrix, limit_batch_bytes
from outlay.llm.centroid_search import nearest_centroids, to_exact_integers
from outlay.llm.columns import with_fields

_LARGEST_LONG = 2**63 - 1
# Every double of at least this magnitude is already an integer.
_FLOAT_INTEGER_THRESHOLD = 2.0**53
# Partial sums are split into digits of this bit width so Spark can aggregate them without overflow.
_DIGIT_BITS = 32


def quantize(embeddings: DataFrame, dimensions: int, scale: int = 256) -> DataFrame:
    """Quantize each `embedding` component x to floor(scale * x), returning `vec_id` and `vector`.

    Vectors are dropped if they are null, do not have `dimensions` components, or contain a null or
    non-finite value. Duplicate rows and null ids are preserved, and other columns are ignored.
    """

    def safe_floor(value: Column) -> Column:
        return F.when(
            F.abs(value) < _FLOAT_INTEGER_THRESHOLD, F.floor(value).cast("double")
        ).otherwise(value)

    vector = F.transform(
        F.col("embedding").cast("array<double>"), lambda x: safe_floor(x * scale)
    )
    df = embeddings.filter(F.size("embedding") == dimensions)
    df = df.select("vec_id", prevent_pushdown(vector).alias("vector"))
    return df.filter(F.forall("vector", lambda x: F.abs(x) < math.inf))


def fit_centroids(
    vectors: DataFrame, clusters: int, passes: int, seed: int = 0
) -> list[list[int]]:
    """Fit centroids to the output of `quantize` with up to `passes` k-means iterations.

    The initial centroids are the vectors with the smallest SHA-256 of `<seed>:<vec_id>`, null ids
    last, or all vectors if there are fewer than `clusters`. Empty input returns no centroids.

    Each iteration updates a centroid to the element-wise floor(sum / count) of its assigned
    vectors. Empty clusters keep their centroid, and arithmetic is exact at any magnitude.
    `vectors` is scanned once per iteration, so it should be materialized first.
    """
    limit_batch_bytes(vectors.sparkSession)
    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    ).alias("lot")
    initial_rows = (
        vectors.select(sample_key, "vector")
        .orderBy(F.asc_nulls_last("lot"), "vector")
        .take(clusters)
    )
    centroids = [list(map(int, row.vector)) for row in initial_rows]
    for _ in range(passes if centroids else 0):
        centroids, prev_centroids = _update_centroids(vectors, centroids), centroids
        if centroids == prev_centroids:
            break
    return centroids


def assign_clusters(vectors: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Add or replace each `vector`'s nearest `cluster` index and its squared `distance`.

    Ties go to the lowest index. Distances that overflow int64 are null.
    """
    limit_batch_bytes(vectors.sparkSession)

    @F.arrow_udf("cluster int, distance bigint")
    def assign(batch: pa.Array) -> pa.Array:
        nearest, distances = nearest_centroids(
            to_exact_integers(as_matrix(batch)), _centroid_matrix(centroids)
        )
        overflows = distances > _LARGEST_LONG
        distances = pa.array(
            np.where(overflows, 0, distances).astype(np.int64), mask=overflows
        )
        columns = {"cluster": nearest.astype(np.int32), "distance": distances}
        return pa.record_batch(columns).to_struct_array()

    return with_fields(vectors, assign("vector"))


def _update_centroids(
    vectors: DataFrame, centroids: list[list[int]]
) -> list[list[int]]:
    current_centroids = _centroid_matrix(centroids)
    shape = len(current_centroids), current_centroids.shape[1] + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, object)
        for batch in batches:
            rows = to_exact_integers(as_matrix(batch["vector"]))
            sums = np.zeros(shape, rows.dtype)
            np.add.at(
                sums,
                nearest_centroids(rows, current_centroids)[0],
                np.insert(rows, 0, 1, axis=1),
            )
            totals += sums.astype(object)
        yield from _split_into_digits(totals.ravel())

    digits_df = vectors.select("vector").mapInArrow(
        sum_partition, "cell bigint, shift bigint, digit bigint"
    )
    totals = np.zeros(shape, object)
    for cell, shift, value in digits_df.groupBy("cell", "shift").sum("digit").collect():
        totals.flat[cell] += value << shift
    return [
        [total // count for total in sums] if count else centroid
        for centroid, (count, *sums) in zip(centroids, totals.tolist())
    ]


def _split_into_digits(values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split each integer into signed digits such that sum(digit << shift) reconstructs it."""
    cells, shift = np.flatnonzero(values), 0
    while len(cells):
        digits = np.sign(values[cells]) * (
            np.abs(values[cells]) >> shift & 2**_DIGIT_BITS - 1
        )
        shifts = np.full(len(cells), shift)
        yield pa.record_batch(
            {"cell": cells, "shift": shifts, "digit": digits.astype(np.int64)}
        )
        shift += _DIGIT_BITS
        cells = cells[np.abs(values[cells]) >> shift > 0]


def _centroid_matrix(centroids: list[list[int]]) -> np.ndarray:
    return to_exact_integers(np.array(centroids, object))
