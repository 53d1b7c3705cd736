"""Read listed files as raw bytes, regardless of their file names.

Spark's readers skip names that start with `.` or `_`, and decompress files based on their
extension. To bypass both, such files are linked under numeric names in a per-scan Hadoop ViewFs
mount table. Nothing is copied or renamed, and large files remain splittable across tasks.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PLAIN_NAME = re.compile(r"/[^_./:][^/:]*\.(?:csv|txt)\Z")
_GLOB_METACHAR = re.compile(r"[{}\[\]*?\\]")
# Hadoop cannot build the checksum path for a local file whose name contains a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class FilingPart(NamedTuple):
    """A CSV file with a header row and some or all of the records of the filing `file_name`.

    Record ids start at `id_offset + 1`. `uri` is `path` as reported by `_metadata.file_path`.
    """

    file_name: str
    path: str
    uri: str
    size: int
    modified_ms: int
    id_offset: int = 0


class RawTextSource:
    """A set of filing parts that can be scanned as raw bytes."""

    def __init__(self, spark: SparkSession, parts: Sequence[FilingPart]):
        self.spark, self.parts = spark, parts
        self._mounts = {}
        self._patterns = []
        self._uris = []
        mount_table = f"t{uuid4().hex}"
        for index, part in enumerate(parts):
            pattern = _GLOB_METACHAR.sub(r"\\\g<0>", part.path)
            uri = part.uri
            if not _PLAIN_NAME.search(part.path):
                self._mounts[f"fs.viewfs.mounttable.{mount_table}.link./{index}"] = (
                    part.uri
                )
                pattern = uri = f"viewfs://{mount_table}/{index}"
            if ":" in part.path.rpartition("/")[2]:
                self._mounts |= _NO_CHECKSUM_OPTIONS
            self._patterns.append(pattern)
            self._uris.append(uri)

    def scan(self, **options) -> DataFrame:
        """Read the files as text, returning each binary `value` with its `uri` and `split`."""
        text_df = self.spark.read.options(**self._mounts).text(
            self._patterns, **options
        )
        return text_df.select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("value").cast("binary"),
        )

    def sources(self, **extra_columns: list) -> DataFrame:
        """Return the `file_name`, `id_offset` and any extra columns for each scanned `uri`."""
        columns = {
            "uri": pa.array(self._uris, pa.string()),
            "file_name": pa.array([part.file_name for part in self.parts], pa.string()),
            "id_offset": pa.array([part.id_offset for part in self.parts], pa.int64()),
        }
        return self.spark.createDataFrame(pa.table(columns | extra_columns))
