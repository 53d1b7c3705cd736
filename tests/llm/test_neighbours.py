"""Test graph-based nearest neighbour search against brute-force inner product search."""

import math

import numpy as np
import pytest

from outlay.llm import neighbours, queries
from outlay.llm.proximity_graph import Searcher, build_graph, order_by_norm_desc
from tests.helpers import make_df, read_table_rows, collect_sorted_tuples
from tests.llm.support import add_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def find_exact_neighbours(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        candidates = {
            vec_id
            for vec_id in vectors
            if len(vectors[vec_id]) == len(vectors[query_id])
        } - {query_id}
        top_k = sorted(
            (-float(np.dot(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in candidates
        )[:k]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def assert_recall(actual: list[tuple], vectors: dict[int, list]) -> None:
    exact = find_exact_neighbours(
        vectors, [vec_id for vec_id in sorted(vectors) if vec_id % 20 == 0], 20
    )
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    inner_products = [
        np.dot(vectors[query_id], vectors[vec_id]) for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(inner_products, rel=1e-12)
    assert len({row[::2] for row in actual} & {row[::2] for row in exact}) >= 0.9 * len(
        exact
    )


def test_recall_on_corpus(spark, corpus):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(corpus, "embeddings")
        if row["vec_id"] is not None and any(row["embedding"] or [])
        if all(x is not None and math.isfinite(x) for x in row["embedding"])
    }
    assert_recall(
        collect_sorted_tuples(queries.nearest_neighbours(spark, corpus)), vectors
    )


@pytest.mark.parametrize("factor", [5, 100, 10**6])
def test_high_norm_outlier_does_not_degrade_recall(large_tables, factor):
    points = np.array(
        [row["embedding"] for row in read_table_rows(large_tables, "embeddings")]
    )
    points[7] *= factor
    query_vectors = points[::20]
    points = points[order_by_norm_desc(points)]
    candidates, _ = Searcher(points, build_graph(points, 64, 48, 1.2)).search(
        query_vectors, 64
    )
    exact_top_k = np.argsort(query_vectors @ points.T)[:, -20:]
    assert np.mean([np.isin(*pair) for pair in zip(exact_top_k, candidates)]) > 0.98


def test_beam_widens_to_reach_target_recall_on_sparse_graph():
    points, query_vectors = np.split(
        np.random.default_rng(0).normal(size=(1700, 48)), [1500]
    )
    searcher = Searcher(points, build_graph(points, 4, 4, 1.2))
    beam_width = searcher.beam_for(query_vectors[:100], 10, 0.95, 10)
    candidates, _ = searcher.search(query_vectors[100:], beam_width)
    exact_top_k = np.argsort(query_vectors[100:] @ points.T)[:, -10:]
    assert (
        beam_width > 100
        and np.mean([np.isin(*pair) for pair in zip(exact_top_k, candidates)]) > 0.92
    )


@pytest.mark.parametrize(
    "kind", ["uneven lengths", "near copies", "copies", "multiples"]
)
def test_recall_across_shards_and_query_blocks(spark, monkeypatch, kind):
    monkeypatch.setattr(neighbours, "_BLOCK_NUMBERS", 100 * 48)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 48))
    if kind == "uneven lengths":
        points *= rng.lognormal(0, 0.5, (3000, 1))
        points[7] *= 10**6
    elif kind == "multiples":
        points[::3] = points[0] * rng.uniform(0.1, 3, (1000, 1))
    else:
        points[::3] = points[0] + (kind != "copies") * 0.05 * points[::3]
    vectors = dict(enumerate(points))
    embeddings_df = make_df(spark, list(vectors.items()), SCHEMA)
    index_df = neighbours.build_index(embeddings_df, shard_rows=1500)
    assert sorted(
        vec_id
        for (vec_ids,) in collect_sorted_tuples(index_df, "vec_ids")
        for vec_id in vec_ids
    ) == list(vectors)
    assert_recall(
        collect_sorted_tuples(
            neighbours.search(index_df, embeddings_df.filter("vec_id % 20 = 0"), 20)
        ),
        vectors,
    )


def test_multi_pass_search_returns_one_result_set_per_query(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_BLOCK_NUMBERS", 50 * 3)
    monkeypatch.setattr(neighbours, "_FINDS_PER_STEP", 500)
    points = np.random.default_rng(0).integers(1, 4, (60, 3)).astype(float)
    vectors = dict(enumerate(points))
    embeddings_df = make_df(spark, list(vectors.items()), SCHEMA)
    actual_df = neighbours.search(
        neighbours.build_index(embeddings_df, shard_rows=30),
        embeddings_df.union(embeddings_df),
        5,
    )
    assert collect_sorted_tuples(actual_df) == find_exact_neighbours(
        vectors, list(vectors), 5
    )


def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_vectors = {
        -20: [1, 0],
        0: [1, 0],
        1: [1, 5],
        2: [-3e38, 1],
        3: [1e-40, 0],
        4: [1, 2, 3],
    }
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [1, 1]),
        (1, [1, 5]),
    ]
    embeddings_df = add_conflicting_columns(
        make_df(spark, rows, SCHEMA), "vector", "shard", "score"
    )
    actual_df = neighbours.search(
        neighbours.build_index(embeddings_df), embeddings_df, 20
    )
    assert collect_sorted_tuples(actual_df) == find_exact_neighbours(
        valid_vectors, list(valid_vectors), 20
    )
