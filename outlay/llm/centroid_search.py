"""Equal-average equal-variance nearest-centroid search (Lee and Chen, 1994) in integer arithmetic.

For a k-dimensional vector, define the sum S and the deviation D = sqrt(k * sum of squares - S^2),
which equal k times its mean and standard deviation. Then (S - S')^2 + (D - D')^2 is a lower bound
on k times the squared distance between two vectors. Centroids are sorted by S and scanned outward
from the vector's own S. The scan stops once the first term alone rules out a better match, and
prunes any centroid that the full bound rules out.
"""

import math

import numpy as np

# Square roots are rounded down, so the difference of two may be overestimated by up to this much.
_ROOT_ERROR = 2
# All terms fit in int64 as long as k times each component's magnitude is below this limit.
_SAFE_PRODUCT = 1 << 30


def to_exact_integers(values: np.ndarray) -> np.ndarray:
    """Cast an integer-valued matrix to int64, or to Python ints if distances could overflow."""
    if np.abs(values).max(initial=0) < _SAFE_PRODUCT // values.shape[1]:
        return values.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(values)


def nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centroid and the squared distance to it.

    Ties go to the lowest index. Both arguments must come from `to_exact_integers`. The scan is
    vectorized over all vectors and alternates between the two directions.
    """
    dtype = np.result_type(vectors, centroids)
    k = vectors.shape[1]
    order = np.argsort(centroids.sum(axis=1), kind="stable")
    vectors = vectors.astype(dtype, copy=False)
    centroids = centroids[order].astype(dtype)
    (sums, deviations), (centroid_sums, centroid_deviations) = _moments(
        vectors
    ), _moments(centroids)

    start = np.minimum(np.searchsorted(centroid_sums, sums), len(order) - 1)
    nearest = order[start]
    min_dist = _distances(vectors, centroids[start])
    active_rows = dict.fromkeys((-1, 1), np.arange(len(vectors)))
    for step in range(1, len(order)):
        for direction, rows in active_rows.items():
            rows = rows[
                np.isin(start[rows] + direction * step, (-1, len(order)), invert=True)
            ]
            candidates = start[rows] + direction * step
            slack = k * min_dist[rows] - (sums[rows] - centroid_sums[candidates]) ** 2
            active_rows[direction] = rows[slack >= 0]

            deviation_diff = np.maximum(
                np.abs(deviations[rows] - centroid_deviations[candidates])
                - _ROOT_ERROR,
                0,
            )
            rows = rows[deviation_diff**2 <= slack]
            candidates = candidates[deviation_diff**2 <= slack]
            dist = _distances(vectors[rows], centroids[candidates])
            is_better = (dist < min_dist[rows]) | (dist == min_dist[rows]) & (
                order[candidates] < nearest[rows]
            )
            nearest[rows[is_better]], min_dist[rows[is_better]] = (
                order[candidates[is_better]],
                dist[is_better],
            )
        if not any(map(len, active_rows.values())):
            break
    return nearest, min_dist


def _moments(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sums = rows.sum(axis=1)
    squared_deviations = rows.shape[1] * (rows * rows).sum(axis=1) - sums * sums
    sqrt_fn = np.frompyfunc(math.isqrt, 1, 1) if rows.dtype == object else np.sqrt
    return sums, sqrt_fn(squared_deviations).astype(rows.dtype)


def _distances(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    diffs = some - others
    return np.einsum("nk,nk->n", diffs, diffs)
