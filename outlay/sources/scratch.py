"""Materialize intermediate results on shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from outlay.sources.files import Files


def get_shared_scratch_root(spark: SparkSession) -> str:
    """This application's part of the folder named by `spark.checkpoint.dir`.

    Only a local session may go without the setting: on a cluster, a temporary folder of one
    machine would be out of the executors' reach.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(Files(spark).qualified(configured_dir)):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="outlay-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that lasts for the lifetime of the application."""
    return Files(spark).make_temporary_folder(get_shared_scratch_root(spark), purpose)


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, truncating its lineage so it can be reused without recomputation."""
    get_shared_scratch_root(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_table(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, enabling data skipping and accurate size statistics."""
    spark = frame.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_with_metric(frame: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and compute a count or sum over its rows in the same pass."""
    materialized_df, (metric_value,) = materialize_subset(frame, lambda df: df, metric)
    return materialized_df, metric_value


def materialize_subset(
    frame: DataFrame, select_subset: Callable[[DataFrame], DataFrame], *metrics: Column
) -> tuple[DataFrame, list[int]]:
    """Materialize the result of `select_subset` and compute metrics on all input rows in one pass.

    Null metrics are returned as 0. Values are read from the executed plan because an `Observation`
    waits for a listener event, and would block forever if a busy application dropped that event.
    """
    observation_name = uuid4().hex
    subset_df = select_subset(frame.observe(observation_name, *metrics))
    materialized_df = materialize(subset_df)
    metric_values = (
        subset_df._jdf.queryExecution().observedMetrics().apply(observation_name)
    )
    return materialized_df, [metric_values.get(i) or 0 for i in range(len(metrics))]
