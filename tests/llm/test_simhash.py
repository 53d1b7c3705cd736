"""Test SimHash groups against reference fingerprints and a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from outlay.llm import queries, simhash
from outlay.llm.columns import WORD
from tests.helpers import (
    assert_same_rows,
    make_df,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(
        WORD, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(fingerprints, radius: int) -> set[tuple[int, int]]:
    pairs = combinations(sorted(set(fingerprints)), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius}


@pytest.mark.parametrize("run_bytes", [1, 7, 500])
def test_fingerprint_is_independent_of_chunk_size(monkeypatch, run_bytes):
    monkeypatch.setattr(simhash, "_RUN_BYTES", run_bytes)
    for text in [
        *EDGE_CASE_TEXTS[1:-1],
        *(generate_text(n_words, n_words) for n_words in (2, 3, 4, 5, 400)),
    ]:
        assert simhash._simhash(
            text.encode(), 3
        ) % 2**64 == compute_reference_simhash(text)


def test_groups_match_brute_force_reference(spark, corpus):
    rows = read_table_rows(corpus, "documents")
    docs = [(row["doc_id"], compute_reference_simhash(row["text"])) for row in rows]
    fingerprints = [fp for _, fp in docs]
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 3)
    )

    def get_min_doc_id(component: frozenset) -> int | None:
        return min(
            (doc_id for doc_id, fp in docs if fp in component and doc_id is not None),
            default=None,
        )

    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fp:016x}",
            "component_id": get_min_doc_id(components[fp]),
        }
        for doc_id, fp in docs
    ]
    assert_same_rows(collect_dicts(queries.simhash_groups(spark, corpus)), expected)


@pytest.mark.parametrize("radius", range(5))
def test_edges_match_pairs_within_hamming_radius(spark, radius):
    rng, fingerprints = random.Random(radius), []
    for distance in list(range(6)) * 40:
        fp = rng.getrandbits(64)
        fingerprints += fp, fp ^ sum(
            1 << bit for bit in rng.sample(range(64), distance)
        )
    fingerprints = [fp - 2**63 for fp in fingerprints]
    df = make_df(spark, [(fp,) for fp in fingerprints], "fingerprint bigint")
    assert set(
        collect_sorted_tuples(simhash.find_near_duplicate_edges(df, radius))
    ) == find_pairs_within_radius(fingerprints, radius)


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    fingerprints = random.Random(0).sample(range(1 << 11), 700)
    df = make_df(spark, [(fp,) for fp in fingerprints], "fingerprint bigint")
    edges = set(collect_sorted_tuples(simhash.find_near_duplicate_edges(df, 3)))
    pairs_within_radius = find_pairs_within_radius(fingerprints, 3)
    assert edges <= pairs_within_radius and len(edges) < len(pairs_within_radius)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs_within_radius
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark, as_if_large):
    long_text = generate_text(1, 4000)
    duplicate_text = generate_text(2, 50)
    unique_text = generate_text(3, 50)
    texts = [
        long_text + " more",
        long_text.upper(),
        long_text,
        duplicate_text,
        duplicate_text,
        unique_text,
        None,
        "",
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts, [5, 9, None, 7, 7, 7, 3, 2]), "stays", "first"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (2, ""),
        (5, long_text + " more"),
        (7, duplicate_text),
        (7, unique_text),
    ]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "key") == sorted(
        (*row, "clutter") for row in expected
    )
