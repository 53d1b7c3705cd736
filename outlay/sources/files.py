"""File listing and small-file I/O through the Hadoop FileSystem API."""

import json
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_WRITE_BUFFER_BYTES = 1 << 20
_FILES_PER_PAGE = 10_000
# Maps each listing column to its data type and the getter chain that reads it from a FileStatus.
_LISTING_FIELDS = {
    "path": ("string", "FileStatus.getPath", "Path.toString"),
    "uri": ("string", "FileStatus.getPath", "Path.toUri", "URI.toString"),
    "is_folder": ("boolean", "FileStatus.isDirectory"),
    "size": ("bigint", "FileStatus.getLen"),
    "modified_ms": ("bigint", "FileStatus.getModificationTime"),
}


class FileEntry(NamedTuple):
    """A file or folder."""

    name: str
    path: str
    is_folder: bool


def is_hidden(relative_path: Column | str) -> Column:
    """Check if any path segment starts with `_` or `.`, like Spark's marker and temporary files."""
    return F.rlike(relative_path, F.lit("(?:^|/)[_.]"))


def partition_value(folder_name: Column | str) -> Column:
    """Extract the value from a partition folder name like `quarter=2020Q1`, or '' if missing."""
    encoded_value = F.regexp_replace(
        folder_name, "^[^=]*=(?:__HIVE_DEFAULT_PARTITION__$)?", ""
    )
    return F.url_decode(F.replace(encoded_value, F.lit("+"), F.lit("%2B")))


def listing_fingerprint(*columns: str) -> Column:
    """Aggregate the given listing columns into an order-independent hash for change detection."""
    hash_sum = F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))
    return F.sha2(F.concat_ws(":", F.count("*"), hash_sum), 256)


class Files:
    """Wrapper for the session's Hadoop file systems: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._gateway = spark.sparkContext._gateway
        self._path_class = self._hadoop_class("Path")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder under `parent` that is deleted on application exit."""
        path = f"{parent}/{prefix}-{uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    def move(self, source: str, destination: str) -> None:
        """Move a file or folder. The destination must not already exist."""
        fs, destination_path = self._locate(destination)
        fs.mkdirs(destination_path.getParent())
        if fs.exists(destination_path) or not fs.rename(
            self._path_class(source), destination_path
        ):
            raise OSError(f"Could not move {source} to {destination}")

    def listing(self, folder: str) -> DataFrame:
        """Recursively list all files under a folder, including hidden and empty files.

        Returns name, path, uri, size and modified_ms. `name` is relative to the folder, and `uri`
        matches the format of `_metadata.file_path`. The DataFrame is built inside the JVM, with a
        few Py4J calls per folder and none per file.
        """
        jvm = self._gateway.jvm
        statuses = self._statuses_below(folder)
        pages = jvm.java.util.ArrayList()
        count = statuses.size()
        for start in range(0, count, _FILES_PER_PAGE):
            page = statuses.subList(start, min(start + _FILES_PER_PAGE, count))
            columns = self._gateway.new_array(jvm.Object, len(_LISTING_FIELDS))
            for i, (_, *getters) in enumerate(_LISTING_FIELDS.values()):
                columns[i] = self._each(page, *getters)
            pages.add(getattr(jvm, "org.apache.spark.sql.RowFactory").create(columns))
        schema = ", ".join(
            f"{name} array<{dtype}>" for name, (dtype, *_) in _LISTING_FIELDS.items()
        )
        schema = getattr(jvm, "org.apache.spark.sql.types.StructType").fromDDL(schema)
        pages_df = DataFrame(
            self._spark._jsparkSession.createDataFrame(pages, schema), self._spark
        )
        files_df = pages_df.select(F.inline(F.arrays_zip(*_LISTING_FIELDS))).filter(
            "NOT is_folder"
        )
        return files_df.select(
            F.substr("path", F.lit(len(self.qualified(folder).rstrip("/")) + 2)).alias(
                "name"
            ),
            "path",
            F.regexp_replace("uri", "^([^/]+:)///", "$1/").alias("uri"),
            "size",
            "modified_ms",
        )

    def entries(self, folder: str) -> list[FileEntry]:
        """List a small folder's entries sorted by name, excluding those Spark treats as hidden."""
        fs, hadoop_path = self._existing(folder)
        children = []
        for status in fs.listStatus(hadoop_path):
            path = status.getPath().toString()
            children.append(
                FileEntry(path.rpartition("/")[2], path, status.isDirectory())
            )
        return sorted(
            entry for entry in children if not entry.name.startswith(("_", "."))
        )

    def walk(self, folder: str) -> Iterator[FileEntry]:
        """Recursively yield the non-hidden files under a folder, in name order."""
        for entry in self.entries(folder):
            if entry.is_folder:
                yield from self.walk(entry.path)
            else:
                yield entry

    def head(self, path: str, num_bytes: int) -> bytes:
        """Read the first `num_bytes` of a file, even a hidden one, bypassing checksum files."""
        fs, hadoop_path = self._locate(path)
        if is_instance_of(self._gateway, fs, self._hadoop_class("ChecksumFileSystem")):
            fs = fs.getRawFileSystem()
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def write_text(self, path: str, chunks: Iterable[str]) -> None:
        """Stream text to a temporary file, then rename it so readers never see a partial write."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path_class(hadoop_path.getParent(), f".{uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            buffer = bytearray()
            for chunk in chunks:
                buffer += chunk.encode()
                if len(buffer) >= _WRITE_BUFFER_BYTES:
                    stream.write(buffer)
                    buffer.clear()
            stream.write(buffer)
        finally:
            stream.close()
        rename_enum = self._hadoop_class("Options").Rename
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop_class("FileContext").getFileContext(
            fs.getUri(), self._conf
        )
        context.rename(temp_path, hadoop_path, options)

    def write_state(self, path: str, state: object) -> None:
        """Write a small job state object as JSON."""
        self.write_text(path, [json.dumps(state, indent=2)])

    def read_state(self, path: str, default: object = None):
        """Return the state saved by `write_state`, or `default` if the file does not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return default
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _statuses_below(self, folder: str):
        """Return a Java list of the FileStatus of every entry under a folder, recursively."""
        fs, hadoop_path = self._existing(folder)
        jvm = self._gateway.jvm
        is_folder = self._getter("FileStatus.isDirectory")
        to_list = getattr(
            jvm, "org.apache.hadoop.util.functional.RemoteIterators"
        ).toList
        by_is_folder = getattr(jvm, "java.util.stream.Collectors").groupingBy(is_folder)
        statuses = jvm.java.util.ArrayList()
        folders = [hadoop_path]
        while folders:
            level = jvm.java.util.ArrayList()
            for path in folders:
                level.addAll(to_list(fs.listStatusIterator(path)))
            statuses.addAll(level)
            folders = [
                status.getPath()
                for status in level.stream().collect(by_is_folder)[True] or ()
            ]
        return statuses

    def _each(self, values, *getters: str):
        """Apply a chain of getters to each value and return the results as a Java list."""
        stream = values.stream()
        for name in getters:
            stream = stream.map(self._getter(name))
        return stream.toList()

    def _getter(self, name: str):
        """Wrap a no-argument method, such as `Path.toUri`, as a Java function."""
        jvm, (class_name, method_name) = self._gateway.jvm, name.split(".")
        package = "java.net" if class_name == "URI" else "org.apache.hadoop.fs"
        method = jvm.Class.forName(f"{package}.{class_name}").getMethod(
            method_name, None
        )
        invokers = getattr(jvm, "org.apache.commons.lang3.function.MethodInvokers")
        return invokers.asFunction(method)

    def _existing(self, folder: str):
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(folder)
        return fs, hadoop_path

    def _hadoop_class(self, name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{name}")

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path
