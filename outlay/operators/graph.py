"""Iterative graph algorithms using joins and aggregations.

Intermediate results are materialized to shared storage to truncate lineage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.operators.joins import Lookup, join_lookup
from outlay.session import SLICE_ROWS, cached, get_setting, task_count
from outlay.sources.scratch import materialize, materialize_as_table

_STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to each `node` linked to another by the undirected edges (a, b).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node
    with the lowest hash among itself and its neighbours. Each iteration removes a constant fraction
    of the nodes, so even a long chain converges in a logarithmic number of progressively cheaper
    iterations. The label is an arbitrary node in the component.
    """
    edges = _materialize_edges(edges)
    mappings = []
    while not edges.isEmpty():
        mapping = Lookup(_find_min_neighbours(edges, step=len(mappings)))
        mappings.append(mapping)
        remapped = mapping.renamed(node="a", target="new_a").join(edges, ["a"])
        remapped = mapping.renamed(node="b", target="new_b").join(
            remapped, ["b"], keys_from=edges
        )
        edges = _materialize_edges(remapped.selectExpr("new_a AS a", "new_b AS b"))

    if not mappings:
        return edges.toDF("node", "component")
    labels = mappings[0].table.withColumnRenamed("target", "component")
    for mapping in mappings[1:]:
        labels = mapping.renamed(node="component").join(labels, ["component"])
        labels = labels.select(
            "node", F.coalesce("target", "component").alias("component")
        )
        if not mapping.is_small:
            labels = materialize(labels)
    return labels


def components_by_shared_values(rows: DataFrame, node: str, shared: str) -> DataFrame:
    """Assign a `component` to each `node` value connected to another through `shared` values.

    Nodes that share a value are linked to the minimum node in the group rather than pairwise.
    """
    node_values = rows.select(shared, F.col(node).alias("a"))
    hubs = (
        node_values.groupBy(shared)
        .agg(F.min("a").alias("b"), (F.min("a") != F.max("a")).alias("is_shared"))
        .filter("is_shared")
    )
    edges = join_lookup(node_values, hubs, [shared], "inner").select("a", "b")
    return connected_components(edges).withColumnRenamed("node", node)


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the undirected edges and materialize them as a table.

    A checkpoint would retain Spark's size estimate. The two joins in each iteration cube that
    estimate, until the number becomes so large that computing it stalls query planning.
    """
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return materialize_as_table(
        edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _find_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(step), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )

    min_endpoint = F.least(build_sort_key("a"), build_sort_key("b")).alias("first")
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), min_endpoint)
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("target"))


def page_rank(edges: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute the `degree` and PageRank `score` of each `node`.

    Expects distinct undirected edges (a, b, weight). Edges are partitioned once and cached, so each
    iteration shuffles only partial sums. To handle skew, the edges of high-degree nodes are salted
    into slices and their scores are replicated to each slice.
    """
    spark = edges.sparkSession
    edges = materialize(edges.withColumn("weight", F.col("weight").cast("double")))
    nodes = Lookup(_nodes(edges, get_setting(spark, SLICE_ROWS)))
    agg_exprs = F.count("*"), F.sum("facts.degree"), F.max("facts.slices")
    node_count, transition_count, max_slices = nodes.table.agg(*agg_exprs).first()
    if not node_count:
        return nodes.table.select("node", "facts.degree", F.lit(0.0).alias("score"))

    join_keys = ["id", "slice"] if max_slices > 1 else ["id"]
    slice_ids = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    score = (1 - damping) / node_count + damping * F.sum(
        F.col("score") * F.col("share")
    )
    update_exprs = score.alias("score"), F.max("to_slices").alias("slices")
    scores = nodes.table.select(
        "facts.id", "facts.slices", F.lit(1 / node_count).alias("score")
    )
    with cached(
        _build_transition_edges(edges, nodes).repartition(
            task_count(spark, transition_count), *join_keys
        )
    ) as transitions:
        for step in range(1, steps + 1):
            source_scores = (
                scores.withColumn("slice", slice_ids) if max_slices > 1 else scores
            )
            contributions = transitions.join(
                source_scores.hint("shuffle_hash"), join_keys
            )
            scores = contributions.groupBy(F.col("to_id").alias("id")).agg(
                *update_exprs
            )
            if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
                scores = materialize(scores)
    node_attrs = nodes.table.select("node", "facts.id", "facts.degree")
    return node_attrs.join(scores, "id").select("node", "degree", "score")


def _nodes(edges: DataFrame, rows_per_slice: int) -> DataFrame:
    """Return each node with its attributes in `facts`. Ids are only stable once materialized."""
    return (
        edges.select(F.explode(F.array("a", "b")).alias("node"), "weight")
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.sum("weight").alias("strength"))
        .withColumn("slices", F.ceil(F.col("degree") / rows_per_slice))
        .withColumn("id", F.monotonically_increasing_id())
        .select("node", F.struct("id", "slices", "degree", "strength").alias("facts"))
    )


def _build_transition_edges(edges: DataFrame, nodes: Lookup) -> DataFrame:
    """Expand each edge into two directed edges, each with its transition probability (`share`)."""

    def build_edge(source: str, target: str) -> Column:
        source, target = F.col(source), F.col(target)
        return F.struct(
            source["id"].alias("id"),
            F.pmod(F.xxhash64(target["id"]), source["slices"]).alias("slice"),
            target["id"].alias("to_id"),
            target["slices"].alias("to_slices"),
            (F.col("weight") / source["strength"]).alias("share"),
        )

    joined = nodes.renamed(node="a", facts="a_facts").join(edges, ["a"])
    joined = nodes.renamed(node="b", facts="b_facts").join(
        joined, ["b"], keys_from=edges
    )
    return joined.select(
        F.inline(
            F.array(build_edge("a_facts", "b_facts"), build_edge("b_facts", "a_facts"))
        )
    )
