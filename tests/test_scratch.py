"""Tests that intermediate results are written to shared storage and survive executor cache loss."""

import pytest
from pyspark.sql import functions as F

from outlay.operators import graph
from outlay.sources.scratch import (
    materialize,
    materialize_subset,
    create_scratch_folder,
    get_shared_scratch_root,
)
from tests.helpers import assert_same_rows, collect_dicts


def patch_checkpoint_dir(spark, monkeypatch, checkpoint_dir: str | None) -> None:
    """Make the session report this `spark.checkpoint.dir`, which cannot be set while it runs."""
    original_get = spark.conf.get

    def patched_get(key, *default):
        return (
            checkpoint_dir
            if key == "spark.checkpoint.dir"
            else original_get(key, *default)
        )

    monkeypatch.setattr(spark.conf, "get", patched_get)


def test_intermediate_results_are_written_to_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    patch_checkpoint_dir(spark, monkeypatch, f"file://{tmp_path}/")
    assert materialize(spark.range(10)).count() == 10
    assert create_scratch_folder(spark, "site").startswith(f"file:{tmp_path}/")
    (app_dir,) = tmp_path.iterdir()
    assert sorted(entry.name.split("-")[0] for entry in app_dir.iterdir()) == [
        "rdd",
        "site",
    ]


def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch):
    patch_checkpoint_dir(spark, monkeypatch, None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_scratch_root(spark)


def test_iterative_job_survives_loss_of_all_cached_blocks(spark, monkeypatch):
    def unpersist_all_then_materialize(df):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return materialize(df)

    endpoints = (F.col("id") % 7).alias("a"), (F.col("id") % 31 + 7).alias("b")
    edges = spark.range(1, 100).select(*endpoints, F.col("id").alias("weight"))
    expected = collect_dicts(graph.page_rank(edges, steps=12))
    monkeypatch.setattr(graph, "materialize", unpersist_all_then_materialize)
    assert_same_rows(collect_dicts(graph.page_rank(edges, steps=12)), expected)


@pytest.mark.parametrize(
    "size, kept, figures", [(10, [0, 4, 8], [10, 9]), (0, [], [0, 0])]
)
def test_materialize_subset_computes_metrics_over_all_rows(spark, size, kept, figures):
    subset_df, metrics = materialize_subset(
        spark.range(size), lambda df: df.filter("id % 4 = 0"), F.count("*"), F.max("id")
    )
    assert sorted(row.id for row in subset_df.collect()) == kept and metrics == figures
