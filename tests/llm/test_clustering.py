"""Test clustering against a brute-force k-means reference using arbitrary-precision integers."""

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from outlay.llm import centroid_search, clustering, queries
from outlay.llm.centroid_search import nearest_centroids, to_exact_integers
from outlay.llm.inputs import SCHEMAS
from tests.helpers import make_df, read_table_rows, collect_sorted_tuples
from tests.llm.support import add_conflicting_columns


def find_nearest_centroid(
    vector: list[int], centroids: list[list[int]]
) -> tuple[int, int]:
    distances = [
        sum((a - b) ** 2 for a, b in zip(vector, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def run_reference_k_means(
    rows: list[tuple], dimensions: int, n_clusters: int
) -> tuple[list[tuple], list]:
    """Run five k-means iterations with seed 2.

    Return (id, cluster, squared distance) for each valid row, along with the final centroids.
    """
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or []) == dimensions
        if all(x is not None and math.isfinite(x) for x in vector)
    ]
    hashed_rows = (
        ("z" if vec_id is None else sha256(b"2:%d" % vec_id).hexdigest(), v)
        for vec_id, v in quantized_rows
    )
    centroids = [vector for _, vector in sorted(hashed_rows)[:n_clusters]]
    for _ in range(5):
        members = [[] for _ in centroids]
        for _, vector in quantized_rows:
            members[find_nearest_centroid(vector, centroids)[0]].append(vector)
        means = (
            [sum(column) // len(vectors) for column in zip(*vectors)]
            for vectors in members
        )
        centroids = [mean or centroid for mean, centroid in zip(means, centroids)]
    return [
        (vec_id, *find_nearest_centroid(vector, centroids))
        for vec_id, vector in quantized_rows
    ], centroids


def test_corpus_clusters_match_reference(spark, corpus):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(corpus, "embeddings")
    ]
    assignments, centroids = run_reference_k_means(rows, 64, 40)
    inertia = Counter()
    for _, cluster, distance in assignments:
        inertia[cluster] += distance
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, inertia[row[1]], inertia.total(), digests[row[1]]) for row in assignments
    ]
    assert Counter(
        collect_sorted_tuples(queries.embedding_clusters(spark, corpus))
    ) == Counter(expected)


@pytest.mark.parametrize("clusters", [3, 40])
def test_handles_extreme_values_duplicates_and_fewer_rows_than_clusters(
    spark, clusters
):
    vectors = [
        [3e38, -1e30],
        [3e38, 1e30],
        [-4e6, 1],
        [-1e-30, 0],
        [0, 0],
        [1],
        None,
        [1, None],
    ]
    rows = [*enumerate(vectors + [[0.5, -0.5]] * 9), (None, [2, 2]), (4, [0, 0])]
    embeddings_df = add_conflicting_columns(
        make_df(spark, rows, SCHEMAS["embeddings"]), "vector", "lot"
    ).repartition(3)
    quantized_df = add_conflicting_columns(
        clustering.quantize(embeddings_df, 2), "cluster"
    )
    centroids = clustering.fit_centroids(quantized_df, clusters, passes=5, seed=2)
    actual_df = clustering.assign_clusters(quantized_df, centroids)
    assignments, expected_centroids = run_reference_k_means(rows, 2, clusters)
    assert centroids == expected_centroids
    assert Counter(
        collect_sorted_tuples(actual_df, "vec_id", "cluster", "distance")
    ) == Counter(
        (vec_id, cluster, distance if distance < 2**63 else None)
        for vec_id, cluster, distance in assignments
    )


@pytest.mark.parametrize("dimensions", [1, 3, 16])
@pytest.mark.parametrize("spread, unit", [(2, 1), (300, 1), (3, 2**24), (3, 10**20)])
def test_search_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    dimensions, spread, unit
):
    samples = np.random.default_rng(0).integers(-spread, spread + 1, (330, dimensions))
    vectors, centroids = np.split(
        to_exact_integers(samples.astype(object) * unit), [300]
    )
    expected = [
        find_nearest_centroid(vector, centroids.tolist()) for vector in vectors.tolist()
    ]
    assert list(zip(*nearest_centroids(vectors, centroids))) == expected


@pytest.mark.parametrize("pattern", [[1, 1], [1, -1]], ids=["by mean", "by deviation"])
def test_pruning_skips_most_distance_computations(monkeypatch, pattern):
    evaluated = []
    original_distances = centroid_search._distances
    monkeypatch.setattr(
        centroid_search,
        "_distances",
        lambda *args: evaluated.extend(args[0]) or original_distances(*args),
    )
    rng = np.random.default_rng(0)
    centroids = rng.permutation(100)[:, None] * 50 * np.tile(pattern, 8)
    vectors = centroids + rng.integers(-5, 6, centroids.shape)
    assert nearest_centroids(vectors, centroids)[0].tolist() == list(range(100))
    assert len(evaluated) < 0.1 * len(vectors) * len(centroids)
