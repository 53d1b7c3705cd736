"""Merkle manifests: a root digest for a dataset and an inclusion proof for each row.

Each group of rows has its own tree, and the roots of those trees are the leaves of a top-level
tree. Leaf positions come from a `RankIndex`, and each level is reduced by assigning nodes to their
parent's child slots. Texts are read once, and only digests are shuffled. No Python runs on the
executors.

Every digest is a SHA-256 in lowercase hex, and digests are concatenated as hex strings.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.columns import as_column
from outlay.llm.columns import unused_name
from outlay.llm.rank_index import RankIndex
from outlay.operators.ordering import with_range_partitioned_sums
from outlay.sources.scratch import (
    materialize,
    materialize_as_table,
    materialize_with_metric,
)

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_SCHEMA = "array<struct<before string, after string>>"


def leaf_digest(*fields: Column | str) -> Column:
    """Hash the fields, encoding each as `<byte length>:<value>`, or as `-` if it is null."""
    values = (as_column(field).cast("string") for field in fields)
    framed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return _digest(F.concat(*(F.coalesce(field, F.lit("-")) for field in framed)))


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group_col: str = "lang",
    fanout: int = 8,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns plus its `leaf`, `position`, `subroot`, `root` and `proof`.

    Leaves are grouped by `group_col` and sorted by `doc_id`. Every `fanout` consecutive nodes (or
    fewer, at the end of a level) are hashed into a parent until only the `subroot` remains.
    Subroots are combined into the `root` the same way, ordered by group with nulls first. The proof
    has one step per level from leaf to root, with the sibling digests `before` and `after` the node
    on the row's path.

    Null ids sort first, and ties are broken by leaf digest. Duplicate rows produce duplicate leaves.
    Texts are hashed in full, and null hashes differently from an empty string. An empty table has
    no root and returns no rows. The added columns replace any `keep` columns of the same name.
    """
    if fanout < 2:
        raise ValueError("A run must hold at least two nodes.")
    leaves = docs.select(
        F.struct(F.col(group_col).alias("name")).alias("group"),
        F.col("doc_id").cast("long").alias("id"),
        leaf_digest(*fields).alias("digest"),
        F.struct(*keep).alias("cargo"),
    )
    index = RankIndex(materialize_as_table(leaves))
    group_trees = _MerkleForest(index.ranked("digest"), index.largest_group, fanout)

    subroots, n_groups = materialize_with_metric(group_trees.roots, F.count("*"))
    ranked_subroots = with_range_partitioned_sums(
        subroots, [], ["group"], number=F.lit(1)
    ).select(
        F.lit(0).alias("group"),
        (F.col("number") - 1).alias("rank"),
        F.lit(n_groups).alias("total"),
        "digest",
        F.col("group").alias("cargo"),
    )
    top_tree = _MerkleForest(ranked_subroots, n_groups, fanout)
    root = top_tree.roots.withColumns(
        {"root": F.col("digest"), "proof": F.array().cast(_PROOF_SCHEMA)}
    )
    group_proofs = top_tree.descend(root.drop("digest"))
    group_proofs = group_proofs.selectExpr(
        "cargo AS group", "digest AS subroot", "root", "proof"
    )

    manifest = group_trees.descend(materialize(group_proofs))
    manifest = manifest.withColumnsRenamed({"digest": "leaf", "rank": "position"})
    added_cols = "leaf", "position", "subroot", "root", "proof"
    passthrough_cols = (
        F.col("cargo")[name].alias(name) for name in keep if name not in added_cols
    )
    return manifest.select(*passthrough_cols, *added_cols)


def fold_proof(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """Recompute the root digest from a leaf and its inclusion proof."""
    return F.aggregate(
        proof, leaf, lambda acc, x: _digest(F.concat(x.before, acc, x.after))
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Hash all sibling digests in a proof, ordered from leaf to root and from left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step.before, step.after))
    return _digest(F.array_join(siblings, ""))


def verify_received(
    docs: DataFrame,
    received: Mapping[str, str],
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group_col: str = "lang",
    fanout: int = 8,
) -> DataFrame:
    """Build the manifest and verify the received version of each row against it.

    `received` maps each field that may have changed to the column holding its received value. A row
    is `verified` if the `folded_root` computed from its received leaf and its proof equals the root.
    Edge cases are handled as in `build_manifest`.
    """
    leaf_col = unused_name(docs, "claim")
    hashed = docs.withColumn(
        leaf_col, leaf_digest(*(received.get(name, name) for name in fields))
    )
    manifest = build_manifest(
        hashed, fields, group_col, fanout, keep=("doc_id", leaf_col)
    )
    recomputed = manifest.withColumn("folded_root", fold_proof(leaf_col)).drop(leaf_col)
    return recomputed.withColumn("verified", F.col("folded_root") == F.col("root"))


class _MerkleForest:
    """One Merkle tree per `group` of leaves.

    Leaves have a `rank`, their group's `total` leaf count, a `digest` and an optional `cargo`
    payload. Each level is stored as one row per parent, with its children in `slots`. All trees
    have as many levels as the largest needs; a smaller tree's root is promoted unchanged.
    """

    def __init__(self, leaves: DataFrame, max_leaves: int, fanout: int):
        self._fanout = fanout
        self._levels = []
        nodes = leaves
        while not self._levels or fanout ** len(self._levels) < max_leaves:
            self._levels.append(materialize_as_table(self._runs(nodes)))
            digests = F.array_join("slots.digest", "")
            nodes = self._levels[-1].select(
                "group",
                "rank",
                F.expr(f"(total + {fanout - 1}) div {fanout}").alias("total"),
                F.when(F.col("total") > 1, _digest(digests))
                .otherwise(digests)
                .alias("digest"),
            )
        self.roots = nodes.select("group", "digest")

    def descend(self, group_proofs: DataFrame) -> DataFrame:
        """Propagate the columns of `group_proofs` to each group's leaves, extending `proof`."""
        inherited_cols = group_proofs.drop("group").columns
        siblings = F.when(F.col("total") > 1, F.col("slots.digest")).alias("siblings")
        nodes = self._levels[-1].join(group_proofs, "group")
        for level in reversed(self._levels[:-1]):
            parents = nodes.select(
                "group", F.col("rank").alias("run"), siblings, *inherited_cols
            )
            joined = level.withColumn("run", self._run()).join(
                parents, ["group", "run"]
            )
            nodes = self._with_step(joined)
        exploded = nodes.select(
            "group", "rank", siblings, *inherited_cols, F.posexplode("slots")
        )
        leaves = exploded.withColumn(
            "rank", F.col("rank") * self._fanout + F.col("pos")
        )
        return self._with_step(leaves).select("rank", "col.*", *inherited_cols)

    def _runs(self, nodes: DataFrame) -> DataFrame:
        """Return each parent's `rank` and its children as `slots`, ordered by map key lookup."""
        node = F.struct(
            *(name for name in ("digest", "cargo") if name in nodes.columns)
        )
        slot_map = F.map_from_entries(
            F.collect_list(F.struct(self._slot(), node))
        ).alias("keyed")
        keys = F.sequence(F.lit(0), F.size("keyed") - 1)
        parents = nodes.groupBy("group", "total", self._run().alias("run")).agg(
            slot_map
        )
        slots = F.transform(keys, lambda slot: F.col("keyed")[slot]).alias("slots")
        return parents.select("group", "total", F.col("run").alias("rank"), slots)

    def _with_step(self, nodes: DataFrame) -> DataFrame:
        """Prepend a step with the other `siblings` to the `proof` of each non-root node."""
        before = F.array_join(F.slice("siblings", 1, self._slot()), "").alias("before")
        after = F.array_join(
            F.slice("siblings", self._slot() + 2, self._fanout), ""
        ).alias("after")
        extended_proof = F.array_prepend("proof", F.struct(before, after))
        proof = F.when(F.col("siblings").isNull(), F.col("proof")).otherwise(
            extended_proof
        )
        return nodes.withColumn("proof", proof)

    def _run(self) -> Column:
        return F.expr(f"rank div {self._fanout}")

    def _slot(self) -> Column:
        return (F.col("rank") % self._fanout).cast("int")


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)
