"""Clustering of member offices into peer groups by their share of spending per category."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outlay.functions.names import category_key
from outlay.operators.joins import join_lookup
from outlay.operators.ordering import ranked
from outlay.operators.spending import rollup_aggregates, totals_by
from outlay.operators.views import member_payments, non_empty
from outlay.session import run_concurrently
from outlay.sources.scratch import materialize, materialize_with_metric


def cluster_offices(
    ledger: DataFrame, num_clusters: int = 5, min_payments: int = 20, num_runs: int = 4
) -> DataFrame:
    """Return each office's `cluster` and its category shares' squared `distance` to the centroid.

    Run k-means with `num_runs` different seeds and keep the model with the lowest training cost.
    """
    shares = materialize(_compute_category_shares(ledger, min_payments))
    assignments = materialize(_assign_clusters(shares, num_clusters, num_runs))
    clustered_df = join_lookup(shares, assignments, ["office"])

    # |p - m|^2 is |m|^2 plus the sum of p(p - 2m) over the office's nonzero categories.
    # Sizes and norms have one row per cluster, so they are safe to broadcast.
    cluster_sizes = assignments.groupBy("cluster").count()
    centroids = materialize(
        clustered_df.join(F.broadcast(cluster_sizes), "cluster")
        .groupBy("cluster", "category")
        .agg(F.sum(F.col("share") / F.col("count")).alias("mean"))
    )
    norms = centroids.groupBy("cluster").agg(F.sum(F.pow("mean", 2)).alias("norm"))
    office_term = F.sum(F.col("share") * (F.col("share") - 2 * F.col("mean")))
    return (
        join_lookup(
            clustered_df,
            centroids.join(F.broadcast(norms), "cluster"),
            ["cluster", "category"],
        )
        .groupBy("office", "transactions", "total", "cluster")
        .agg(F.greatest(office_term + F.max("norm"), F.lit(0.0)).alias("distance"))
    )


def _compute_category_shares(ledger: DataFrame, min_payments: int) -> DataFrame:
    charges = member_payments(ledger.filter(F.col("amount") > 0))
    category_totals = materialize(
        totals_by(charges, "office", "category")
        .groupBy("office", category_key("category").alias("category"))
        .agg(*rollup_aggregates())
    ).filter(non_empty("category"))
    office_totals = category_totals.groupBy("office").agg(*rollup_aggregates())
    spending = category_totals.select(
        "office", "category", F.col("total").cast("double").alias("spent")
    )
    active_offices = office_totals.filter(F.col("transactions") >= min_payments)
    joined_df = join_lookup(spending, active_offices, ["office"], "inner")
    return joined_df.withColumn("share", F.col("spent") / F.col("total")).drop("spent")


def _assign_clusters(shares: DataFrame, num_clusters: int, num_runs: int) -> DataFrame:
    weights = shares.groupBy("category").agg(F.sum("share").alias("weight"))
    weights, num_features = materialize_with_metric(weights, F.count("*"))
    if not num_features:
        return shares.select("office", F.lit(0).alias("cluster"))
    category_indices = ranked(weights, "weight", "category").selectExpr(
        "category", "position - 1 AS axis"
    )
    entries = F.sort_array(F.collect_list(F.struct("axis", "share")))
    vector = _sparse_vector(num_features, entries["axis"], entries["share"]).alias(
        "features"
    )
    features_df = (
        join_lookup(shares, category_indices, ["category"])
        .groupBy("office")
        .agg(vector)
    )
    features_df = materialize(features_df.sortWithinPartitions("office"))
    estimators = (
        KMeans(k=num_clusters, seed=seed, maxIter=50) for seed in range(num_runs)
    )
    models = run_concurrently(
        shares.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(
        "office", F.col("prediction").alias("cluster")
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse MLlib vector via JSON, since Spark has no built-in function to create one."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.struct(vector)), schema)["vector"]
