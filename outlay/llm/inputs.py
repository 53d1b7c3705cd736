"""Access to the corpus tables (`<folder>/<name>.parquet`) and public tokenizer vocabularies."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table, loading only the columns declared in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive work if `df` is too small for Spark to split."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(parallelism)
        if size_bytes < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to `TOKENIZER_DIR`.

    Only the driver opens the file; it sends executors the data they need.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(folder) / name
