"""Read CSV filings from a landing folder as raw bytes.

The file listing is a DataFrame, so jobs select files with filters and joins. Only the selected
files' entries are collected to the driver, because Spark's reader needs explicit paths.
"""

import logging
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.functions.cells import split_records
from outlay.layouts import Filings
from outlay.session import WHOLE_FILE_BYTES, get_setting
from outlay.sources.files import Files, is_hidden
from outlay.sources.large_csv import read_large_files
from outlay.sources.raw_text import FilingPart, RawTextSource
from outlay.sources.scratch import materialize, materialize_as_table

log = logging.getLogger(__name__)

_LISTING_COLUMNS = ("file_name", "path", "uri", "size", "modified_ms")
_FILINGS_PER_BATCH = 5_000


class UnreadableFiling(NamedTuple):
    """A filing that could not be read, with the error message."""

    file_name: str
    error: str


def list_landing(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """List the files of filings matching `pattern`: file_name, path, uri, size, modified_ms.

    `pattern` is case-sensitive and supports the `*` wildcard. A filing is either a single file with
    any name or a folder of part files that share the same header. Hidden names such as `_SUCCESS`
    are excluded only inside those folders.
    """
    file_name = F.substring_index("name", "/", 1)
    matches_pattern = file_name.rlike(
        rf"(?s)\A{'.*'.join(map(re.escape, pattern.split('*')))}\z"
    )
    subpath = F.substr("name", F.length(file_name) + 1)
    listing = Files(spark).listing(folder).filter(matches_pattern & ~is_hidden(subpath))
    return listing.withColumn("file_name", file_name).select(*_LISTING_COLUMNS)


def read_landing(spark: SparkSession, folder: str, pattern: str = "*.csv") -> Filings:
    """Read the filings that `list_landing` finds."""
    return read_listed(list_landing(spark, folder, pattern))


def read_listed(listing: DataFrame) -> Filings:
    """Split the listed files into headers and records, materialized once on shared storage.

    Each small file is parsed by one task without a shuffle. Large files are parsed in parallel.
    """
    parts = map(_row_to_part, listing.select(*_LISTING_COLUMNS).collect())
    return _read_parts(listing.sparkSession, parts)


def read_in_batches(listing: DataFrame) -> Iterator[Filings | UnreadableFiling]:
    """Read filings like `read_listed`, but in batches, continuing after read failures.

    A failed batch is recursively bisected and retried to isolate the unreadable filings.
    """

    def read_batch(
        batch: list[list[FilingPart]],
    ) -> Iterator[Filings | UnreadableFiling]:
        try:
            result = _read_parts(listing.sparkSession, chain.from_iterable(batch))
        except (Py4JJavaError, PySparkException) as error:
            reason = (
                str(getattr(error, "java_exception", error)).strip().splitlines()[0]
            )
            result = UnreadableFiling(batch[0][0].file_name, reason)
        if isinstance(result, Filings):
            yield result
        elif len(batch) == 1:
            log.error("Could not read %s: %s", *result)
            yield result
        else:
            yield from read_batch(batch[: len(batch) // 2])
            yield from read_batch(batch[len(batch) // 2 :])

    parts = map(
        _row_to_part,
        listing.select(*_LISTING_COLUMNS).orderBy("file_name").toLocalIterator(),
    )
    filings = (
        list(filing_parts)
        for _, filing_parts in groupby(parts, attrgetter("file_name"))
    )
    while batch := list(islice(filings, _FILINGS_PER_BATCH)):
        yield from read_batch(batch)


def _row_to_part(row: tuple) -> FilingPart:
    return FilingPart(*row)


def _read_parts(spark: SparkSession, parts: Iterable[FilingPart]) -> Filings:
    parts, size_threshold = sorted(parts), get_setting(spark, WHOLE_FILE_BYTES)
    # A file has no more lines than bytes, so byte offsets give each file a disjoint ID range.
    offsets = accumulate((part.size for part in parts), initial=0)
    parts = [part._replace(id_offset=offset) for part, offset in zip(parts, offsets)]
    small_parts = [part for part in parts if part.size <= size_threshold]
    large_parts = [part for part in parts if part.size > size_threshold]

    records = _strip_line_endings(_read_small_files(RawTextSource(spark, small_parts)))
    records = materialize_as_table(records) if small_parts else records.limit(0)
    if large_parts:
        records = records.unionByName(
            _strip_line_endings(read_large_files(RawTextSource(spark, large_parts)))
        )
    file_metadata = (
        _build_arrival_times(spark, parts)
        .unionByName(records.filter("is_header"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.max("fetched_at").alias("fetched_at"),
            F.min_by("record_bytes", "record_id").alias("header_bytes"),
        )
    )
    return Filings(
        materialize(file_metadata),
        records.filter(~F.col("is_header")).drop("is_header"),
    )


def _build_arrival_times(spark: SparkSession, parts: list[FilingPart]) -> DataFrame:
    columns = {
        "file_name": pa.array([part.file_name for part in parts], pa.string()),
        "fetched_at": pa.array(
            [part.modified_ms for part in parts], pa.timestamp("ms")
        ),
    }
    return spark.createDataFrame(
        pa.table(columns), "file_name string, fetched_at timestamp_ntz"
    )


def _read_small_files(files: RawTextSource) -> DataFrame:
    return (
        files.scan(wholetext=True)
        .join(files.sources(), "uri", "left")
        .select("file_name", "id_offset", F.posexplode(split_records(F.col("value"))))
        .select(
            (F.col("id_offset") + F.col("pos") + 1).alias("record_id"),
            "file_name",
            F.encode("col", "ISO-8859-1").alias("value"),
            (F.col("pos") == 0).alias("is_header"),
        )
    )


def _strip_line_endings(records: DataFrame) -> DataFrame:
    value = F.col("value")
    trailing_cr_length = (F.substring(value, -1, 1) == F.lit(b"\r")).cast("int")
    path_error = F.raise_error(
        "Spark read a file under another path than it was listed with."
    )
    return records.select(
        "record_id",
        F.coalesce("file_name", path_error).alias("file_name"),
        F.substring(value, 1, F.octet_length(value) - trailing_cr_length).alias(
            "record_bytes"
        ),
        "is_header",
    )
