"""Test manifests against in-memory Merkle trees, and ranks against a sort-based reference."""

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from outlay.llm import merkle, queries
from outlay.llm.inputs import SCHEMAS
from outlay.llm.rank_index import RankIndex
from tests.helpers import (
    assert_same_rows,
    make_df,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)
from tests.llm.support import EDGE_CASE_TEXTS, add_conflicting_columns


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc: dict) -> str:
    values = (doc[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def nulls_first(value) -> tuple:
    return value is not None, value


def build_merkle_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple]]]:
    """Return the root hash and each leaf's inclusion proof (left and right siblings per level)."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for leaf_idx, proof in enumerate(proofs):
            group_idx, offset = divmod(leaf_idx // span, fanout)
            proof.append(
                (
                    "".join(groups[group_idx][:offset]),
                    "".join(groups[group_idx][offset + 1 :]),
                )
            )
        nodes, span = [digest(*group) for group in groups], span * fanout
    return nodes[0], proofs


def expected_manifest(docs: list[dict], fanout: int = 8) -> list[dict]:
    groups, rows = defaultdict(list), []
    for doc in sorted(docs, key=lambda doc: (nulls_first(doc["doc_id"]), leaf_of(doc))):
        groups[nulls_first(doc["lang"] and doc["lang"].encode().hex())].append(doc)
    trees = {
        key: build_merkle_tree(list(map(leaf_of, groups[key])), fanout)
        for key in sorted(groups)
    }
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in trees.values()] or [""], fanout
    )
    for (key, (subroot, proofs)), subroot_proof in zip(trees.items(), subroot_proofs):
        for position, (doc, proof) in enumerate(zip(groups[key], proofs)):
            tree_fields = {"position": position, "subroot": subroot, "root": root}
            rows.append(
                doc
                | tree_fields
                | {"leaf": leaf_of(doc), "proof": proof + subroot_proof}
            )
    return rows


def expected_digests(row: dict) -> dict:
    proof_digest = digest(*(left + right for left, right in row["proof"]))
    fields = {name: row[name] for name in ("doc_id", "leaf", "subroot", "root")}
    return fields | {"proof_sha256": proof_digest}


def expected_receipts(docs: list[dict]) -> list[dict]:
    rows = []
    for row in expected_manifest(docs):
        node = leaf_of(row | {"text": row["received"]})
        for left, right in row["proof"]:
            node = digest(left, node, right)
        rows.append(
            expected_digests(row)
            | {"folded_root": node, "verified": node == row["root"]}
        )
    return rows


def test_corpus_manifest_matches_reference(spark, corpus):
    expected = map(
        expected_digests, expected_manifest(read_table_rows(corpus, "documents"))
    )
    assert_same_rows(
        collect_dicts(queries.dataset_manifest(spark, corpus)), list(expected)
    )


def test_varied_tree_shapes_match_reference_without_broadcasts(spark, as_if_large):
    languages = [None, "", "B", "a", "\xe9", "\uffff", "\U0001f600", "c", "d", "e"]
    rows = [
        (-7 * i, EDGE_CASE_TEXTS[i], lang, None, size)
        for size, lang in enumerate(languages, 1)
        for i in range(size)
    ]
    docs_df = make_df(spark, rows, SCHEMAS["documents"])
    conflicting_df = add_conflicting_columns(
        docs_df, "group", "id", "digest", "rank", "root"
    )
    manifest_df = merkle.build_manifest(conflicting_df, fanout=3, keep=["rank", "root"])
    assert manifest_df.columns == [
        "rank",
        "leaf",
        "position",
        "subroot",
        "root",
        "proof",
    ]
    expected = (
        row | {"rank": "clutter"}
        for row in expected_manifest(collect_dicts(docs_df), 3)
    )
    assert collect_sorted_tuples(manifest_df) == sorted(
        tuple(map(row.get, manifest_df.columns)) for row in expected
    )


def test_single_leaf_is_root_and_null_differs_from_empty_string(spark):
    docs_df = make_df(spark, [(1, None, "aa", None, None)], SCHEMAS["documents"])
    docs_df = add_conflicting_columns(docs_df, "claim").withColumn(
        "received", F.lit("")
    )
    (receipt,) = collect_dicts(queries.receipt_digests(docs_df))
    assert [receipt] == expected_receipts(collect_dicts(docs_df))
    assert receipt["leaf"] == receipt["root"] and not receipt["verified"]


def test_ranks_sparse_extreme_null_and_heavily_duplicated_ids(spark):
    rng = random.Random(0)
    ids = [rng.randrange(-(2**bits), 2**bits) for bits in range(64) for _ in range(30)]
    ids += [-(2**63), 2**63 - 1, *range(-70, 70), *[None] * 500, *[4096] * 1000]
    groups = {0: ids[::3], 1: ids}
    ids_df = make_df(
        spark,
        [(key, id_) for key in groups for id_ in groups[key]],
        "group int, id long",
    )
    assert collect_sorted_tuples(RankIndex(ids_df).ranked()) == [
        (key, id_, rank, len(groups[key]))
        for key in groups
        for rank, id_ in enumerate(sorted(groups[key], key=nulls_first))
    ]
