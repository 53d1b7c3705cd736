"""Ingest landing files into the `filings` and `filing_records` archive tables, and audit them.

Files are staged and recorded in a journal before being moved into the tables, headers before
records. This ensures that a stream never sees a record without its header. If the journal shows
pending moves, a run completes them before checking for new files.
"""

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.layouts import Filings
from outlay.operators.filings import compare_filings
from outlay.session import run_concurrently
from outlay.sources.files import Files
from outlay.sources.landing import UnreadableFiling, list_landing, read_in_batches
from outlay.sources.scratch import materialize
from outlay.sources.tables import read_archive

ADDED = "added"
SKIPPED = "skipped"
FAILED = "failed"
INTACT = "intact"
CHANGED = "changed"
WAITING = "waiting"
GONE = "gone"
UNREADABLE = "unreadable"

_TABLES = ("filings", "filing_records")


@dataclass(frozen=True)
class FileReport:
    """Per-file results. `files` has one row per `file_name`, with its `status` and any `error`."""

    files: DataFrame
    statuses: tuple[str, ...]

    def counts(self) -> dict[str, int]:
        """Return the file count for each status in `statuses`."""
        status_counts = self.files.groupBy("status").count().collect()
        return dict.fromkeys(self.statuses, 0) | dict(status_counts)


def archive_landing(spark: SparkSession, landing: str, tables: str) -> FileReport:
    """Archive each landing file whose name is not yet in the archive, preserving its raw bytes.

    Every file is reported as `added`, `skipped` or `failed`, regardless of its name. Files are
    never decompressed. An unreadable file does not block the others and is retried on the next run.
    """
    archive = _Archive(spark, tables)
    listing = list_landing(spark, landing, "*")
    failures = []
    new_files = materialize(
        listing.join(read_archive(spark, tables).files, "file_name", "anti")
    )
    for result in read_in_batches(new_files):
        if isinstance(result, UnreadableFiling):
            failures.append(result)
        else:
            archive.append(result)

    status = F.when(F.col("error").isNotNull(), FAILED).when(F.col("is_new"), ADDED)
    files = _merge_by_file(
        listing.select("file_name"),
        new_files.select("file_name", F.lit(True).alias("is_new")),
        _build_errors_df(spark, failures),
    )
    files = files.select(
        "file_name", status.otherwise(SKIPPED).alias("status"), "error"
    )
    return FileReport(files, (ADDED, SKIPPED, FAILED))


def audit_archive(spark: SparkSession, landing: str, tables: str) -> FileReport:
    """Compare the files in a landing folder with the archive, without modifying either.

    Archiving matches on file name, so it cannot detect a replaced filing. This audit reports a file
    as `intact` if both sides have the same records in the same order. Otherwise it is `changed`,
    and `first_difference` is the position of the first mismatch (the header is at 0). A file is
    `waiting` if it is only in the landing folder, `gone` if it is only in the archive, and
    `unreadable` if the landing file cannot be read. `size_bytes` is the size of the landing file.
    `landed_records` and `archived_records` include the header.
    """
    listing = list_landing(spark, landing, "*")
    archived = read_archive(spark, tables)
    landed = archived.named(F.lit(False))
    failures = []
    for result in read_in_batches(listing):
        if isinstance(result, UnreadableFiling):
            failures.append(result)
        else:
            landed = landed.union(result)

    sizes = listing.groupBy("file_name").agg(F.sum("size").alias("size_bytes"))
    status = (
        F.when(F.col("error").isNotNull(), UNREADABLE)
        .when(F.col("archived_records").isNull(), WAITING)
        .when(F.col("landed_records").isNull(), GONE)
        .when(F.col("first_difference").isNull(), INTACT)
        .otherwise(CHANGED)
    )
    comparison = compare_filings(landed=landed, archived=archived)
    files = _merge_by_file(sizes, comparison, _build_errors_df(spark, failures))
    files = files.select("file_name", status.alias("status"), *files.columns[1:])
    return FileReport(materialize(files), (INTACT, CHANGED, WAITING, GONE, UNREADABLE))


def _build_errors_df(
    spark: SparkSession, failures: list[UnreadableFiling]
) -> DataFrame:
    schema = pa.schema(dict.fromkeys(UnreadableFiling._fields, pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([f._asdict() for f in failures], schema)
    )


def _merge_by_file(*dfs: DataFrame) -> DataFrame:
    """Merge the DataFrames into one row per `file_name`, with the columns of all inputs."""
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    return unioned.groupBy("file_name").agg(
        *(F.max(c).alias(c) for c in unioned.columns[1:])
    )


class _Archive:
    """Append-only writer for the two archive tables. Only one job may write at a time."""

    def __init__(self, spark: SparkSession, tables: str):
        self._spark = spark
        self._tables = tables
        self._files = Files(spark)
        self._aside = f"{tables}/archiving"
        self._journal = f"{self._aside}/journal.json"
        for name in _TABLES:
            self._files.make_folder(f"{tables}/{name}.parquet")
        self._move_staged()

    def append(self, filings: Filings) -> None:
        """Append filings. Record ids must be positive and are offset by the maximum stored id."""
        stored = read_archive(self._spark, self._tables)
        offset = self._files.read_state(self._journal, {}).get(
            "highest_id"
        ) or _max_record_id(stored)
        records = filings.records.withColumn("record_id", F.col("record_id") + offset)
        max_id, *_ = run_concurrently(
            self._spark,
            lambda: offset + _max_record_id(filings),
            lambda: filings.files.write.parquet(f"{self._aside}/filings", "overwrite"),
            lambda: records.write.parquet(f"{self._aside}/filing_records", "overwrite"),
        )
        self._files.write_state(self._journal, {"staged": True, "highest_id": max_id})
        self._move_staged()

    def _move_staged(self) -> None:
        journal = self._files.read_state(self._journal, {})
        if journal.get("staged"):
            for name in _TABLES:
                for file in self._files.entries(f"{self._aside}/{name}"):
                    self._files.move(
                        file.path, f"{self._tables}/{name}.parquet/{file.name}"
                    )
            self._files.write_state(self._journal, journal | {"staged": False})


def _max_record_id(filings: Filings) -> int:
    return filings.records.agg(F.max("record_id")).first()[0] or 0
