"""Ledger storage: plain Parquet under `<folder>/rows`, partitioned by feed and quarter."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.functions.dates import iso_date
from outlay.layouts import LEGACY, OFFICIAL
from outlay.operators.views import filled, is_detail
from outlay.schema import DATE_FIELDS, FIELDS, LEGACY_SOURCE, MONEY
from outlay.sources.files import Files, is_hidden, partition_value, listing_fingerprint

PARTITION_COLUMNS = ("feed", "quarter")

_NUM_SLICES = 8
_TYPES = {"id": "bigint", "year": "int", "amount": MONEY} | dict.fromkeys(
    DATE_FIELDS, "date"
)
_RAW_DATE_COLUMNS = {f"{name}_text": name for name in DATE_FIELDS}
_COLUMNS = ("id", "source_file", "year", *FIELDS, *_RAW_DATE_COLUMNS, "feed")
_SCHEMA = ", ".join(f"{name} {_TYPES.get(name, 'string')}" for name in _COLUMNS)


@dataclass(frozen=True)
class Partition:
    """Metadata for one (feed, quarter) partition. `version` changes on every write."""

    feed: str
    quarter: str
    version: str
    records: int = 0
    low_id: int | None = None
    high_id: int | None = None
    years: list[int] = field(default_factory=list)


def digest(value: object) -> str:
    """Return the SHA-256 hex digest of `repr(value)`, for change detection."""
    return sha256(repr(value).encode()).hexdigest()


def year_versions(partitions: Iterable[Partition]) -> dict[int, str]:
    """Map each fiscal year with payments to a hash of its partitions' versions."""
    versions = defaultdict(list)
    for partition in partitions:
        for year in partition.years:
            versions[year].append(partition.version)
    return {year: digest(versions[year]) for year in versions}


def quarter_versions(partitions: Iterable[Partition]) -> dict[str, str]:
    """Map each filing quarter to a hash of its partitions' versions across both feeds."""
    versions = defaultdict(list)
    for partition in partitions:
        versions[partition.quarter].append(partition.version)
    return {quarter: digest(versions[quarter]) for quarter in versions}


def to_storage_schema(ledger: DataFrame) -> DataFrame:
    """Convert ledger rows to the storage schema: parsed and raw dates, plus `year` and `feed`."""
    feed = F.when(F.col("data_source") == LEGACY_SOURCE, LEGACY.name).otherwise(
        OFFICIAL.name
    )
    defaults = {"feed": feed, "source_file": F.lit("")}
    return (
        filled(ledger)
        .withColumns(
            {name: defaults[name] for name in defaults.keys() - set(ledger.columns)}
        )
        .withColumns(
            {raw_name: F.col(name) for raw_name, name in _RAW_DATE_COLUMNS.items()}
        )
        .withColumns({name: iso_date(name) for name in DATE_FIELDS})
        .select(*_COLUMNS)
    )


class LedgerStore:
    """Reads and writes a ledger folder. Only one job may write to it at a time.

    Overwriting Parquet folders is not atomic: readers may see a feed or quarter missing during a
    write, and an interrupted job must be rerun before any other job.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.rows_path = f"{folder}/rows"
        self.files = Files(spark)

    def exists(self) -> bool:
        """Return whether the ledger's data folder exists."""
        return self.files.exists(self.rows_path)

    def read_typed(self) -> DataFrame:
        """Read the ledger in its storage schema, or an empty DataFrame if it does not exist yet."""
        if not self.exists():
            return self.spark.createDataFrame([], _SCHEMA).limit(0)
        df = self.spark.read.schema(_SCHEMA).parquet(self.rows_path)
        # Partition paths do not distinguish '' from null.
        return df.fillna("", ["quarter"]).select(*_COLUMNS)

    def read(self) -> DataFrame:
        """Read the ledger with dates as strings, as expected by reports and exports."""
        return (
            self.read_typed().drop(*DATE_FIELDS).withColumnsRenamed(_RAW_DATE_COLUMNS)
        )

    def partitions(self) -> list[Partition]:
        """Return the non-empty partitions.

        Metadata comes from the manifest to avoid scanning data files. The manifest is checked
        against the file names, so the result is correct even if a job failed before updating it.
        """
        return [partition for partition in self._update_manifest() if partition.records]

    def replace_all(self, ledger: DataFrame) -> None:
        """Overwrite the entire table with `ledger`.

        Input rows may be in any order. They are rebalanced into a few slices per quarter to avoid
        small files, and Spark splits any slice that is too large for one task.
        """
        sliced_df = to_storage_schema(ledger).withColumn(
            "slice", F.pmod(F.shiftright("id", 15), F.lit(_NUM_SLICES))
        )
        rebalanced_df = sliced_df.hint("rebalance", *PARTITION_COLUMNS, "slice").drop(
            "slice"
        )
        self._overwrite(rebalanced_df, self.rows_path, "static", *PARTITION_COLUMNS)
        self._update_manifest()

    def replace_feed(self, ledger: DataFrame, feed: str) -> None:
        """Overwrite all partitions of one feed with `ledger`."""
        path = f"{self.rows_path}/feed={feed}"
        self._overwrite(
            to_storage_schema(ledger).drop("feed"), path, "static", "quarter"
        )
        self._update_manifest()

    def replace_partitions(
        self, ledger: DataFrame, partitions_to_truncate: Iterable[tuple[str, str]] = ()
    ) -> None:
        """Overwrite the partitions present in `ledger`, then empty `partitions_to_truncate`."""
        df = to_storage_schema(ledger)
        self._overwrite(df, self.rows_path, "dynamic", *PARTITION_COLUMNS)
        for feed, quarter in partitions_to_truncate:
            path = f"{self.rows_path}/feed={feed}/quarter={quarter}"
            self._overwrite(df.drop(*PARTITION_COLUMNS).limit(0), path, "static")
        self._update_manifest()

    def stage(self, ledger: DataFrame) -> None:
        """Write rows to the staging folder. Readers do not see them until `append_staged`."""
        self._overwrite(
            to_storage_schema(ledger),
            f"{self.folder}/staged",
            "static",
            *PARTITION_COLUMNS,
        )

    def append_staged(self) -> None:
        """Move staged files into their partitions. A retry moves only the remaining files."""
        for file in self.files.walk(f"{self.folder}/staged"):
            _, *segments = file.path.rsplit("/", len(PARTITION_COLUMNS) + 1)
            self.files.move(file.path, "/".join([self.rows_path, *segments]))
        self._update_manifest()

    def _update_manifest(self) -> list[Partition]:
        """Refresh `manifest.json`, computing statistics only for new or changed partitions."""
        path = f"{self.folder}/manifest.json"
        versions = self._versions()
        previous = [Partition(**entry) for entry in self.files.read_state(path, [])]
        by_version = {partition.version: partition for partition in previous}
        stats = self._measure(
            [key for key in versions if versions[key] not in by_version]
        )
        current = [
            by_version.get(version) or Partition(*key, version, *stats.get(key, ()))
            for key, version in sorted(versions.items())
        ]
        if current != previous:
            self.files.write_state(path, [asdict(partition) for partition in current])
        return current

    def _versions(self) -> dict[tuple[str, str], str]:
        """Map each (feed, quarter) to a hash of its file names, which Spark never reuses."""
        if not self.exists():
            return {}
        segments = F.split("name", "/")
        key_columns = [
            partition_value(F.get(segments, i)) for i in range(len(PARTITION_COLUMNS))
        ]
        data_files = self.files.listing(self.rows_path).filter(~is_hidden("name"))
        partitions = (
            data_files.filter(F.size(segments) > len(key_columns))
            .groupBy(*key_columns)
            .agg(listing_fingerprint("name"))
        )
        return {
            (feed, quarter): version for feed, quarter, version in partitions.collect()
        }

    def _measure(
        self, partition_keys: list[tuple[str, str]]
    ) -> dict[tuple[str, str], tuple]:
        if not partition_keys:
            return {}
        partition_filter = F.concat_ws("/", *PARTITION_COLUMNS).isin(
            ["/".join(key) for key in partition_keys]
        )
        years = F.sort_array(F.collect_set(F.when(is_detail(), F.col("year"))))
        groups = self.read_typed().filter(partition_filter).groupBy(*PARTITION_COLUMNS)
        stats_rows = groups.agg(F.count("*"), F.min("id"), F.max("id"), years).collect()
        return {(feed, quarter): stats for feed, quarter, *stats in stats_rows}

    def _overwrite(
        self, df: DataFrame, path: str, mode: str, *partition_by: str
    ) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.partitionBy(*partition_by).parquet(path)
