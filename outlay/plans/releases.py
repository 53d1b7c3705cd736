"""Publish the ledger for researchers as linked tables with keys that are stable across releases.

Each release is immutable and has its own folder under `<dataset>/releases`. It is committed by
adding it to `<dataset>/releases.json`, which happens only after its tables have been read back and
validated. An interrupted or failed run therefore leaves the latest release unchanged.
"""

from dataclasses import asdict, dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from outlay.functions.money import total
from outlay.operators.linking import find_key_violations, link_tables
from outlay.operators.views import payments
from outlay.session import run_concurrently
from outlay.sources.files import Files
from outlay.sources.tables import write_table

_MAX_VIOLATIONS_SHOWN = 5


class InvalidRelease(RuntimeError):
    """The written tables violate key constraints or do not reconcile with the ledger."""


@dataclass(frozen=True)
class Release:
    """Release metadata: its `folder` in the dataset, row counts per table, and the `total` paid."""

    number: int
    folder: str
    rows: dict[str, int]
    total: str


def publish_release(ledger: DataFrame, dataset: str) -> Release:
    """Publish a release of `ledger` to a dataset folder, reusing the previous release's keys."""
    spark = ledger.sparkSession
    releases = list_releases(ledger.sparkSession, dataset)
    registry = read_release(spark, dataset)["aliases"] if releases else None
    number = len(releases) + 1
    folder = f"releases/{number:04d}-{uuid4().hex[:8]}"

    tables = link_tables(ledger, registry, number)
    writes = (
        partial(write_table, tables[name], f"{dataset}/{folder}", name)
        for name in tables
    )
    written = dict(zip(tables, run_concurrently(spark, *writes)))
    count_tasks = (df.count for df in written.values())
    totals, *row_counts = run_concurrently(
        spark, partial(validate, written, ledger), *count_tasks
    )

    release = Release(number, folder, dict(zip(written, row_counts)), str(totals.total))
    Files(spark).write_state(
        _index_path(dataset), [asdict(r) for r in (*releases, release)]
    )
    return release


def validate(tables: dict[str, DataFrame], ledger: DataFrame) -> Row:
    """Check that every key resolves to exactly one row and that payments reconcile with the ledger.

    Returns the number of `payments` and their `total`, or raises `InvalidRelease`.
    """
    measures = F.count("*").alias("payments"), total().alias("total")
    violations, actual, expected = run_concurrently(
        ledger.sparkSession,
        partial(find_key_violations(tables).take, _MAX_VIOLATIONS_SHOWN),
        tables["payments"].agg(*measures).first,
        payments(ledger).agg(*measures).first,
    )
    if violations:
        raise InvalidRelease(f"Keys do not resolve exactly once, such as {violations}")
    if actual != expected:
        raise InvalidRelease(f"The release has {actual}, but the ledger has {expected}")
    return actual


def list_releases(spark: SparkSession, dataset: str) -> list[Release]:
    """List the committed releases of a dataset, oldest first."""
    return [
        Release(**entry) for entry in Files(spark).read_state(_index_path(dataset), [])
    ]


def read_release(
    spark: SparkSession, dataset: str, number: int | None = None
) -> dict[str, DataFrame]:
    """Read a release's tables, keyed by name. Defaults to the latest release."""
    releases = {release.number: release for release in list_releases(spark, dataset)}
    release = releases.get(len(releases) if number is None else number)
    if release is None:
        raise FileNotFoundError(f"{dataset} has no such release.")
    folder = f"{dataset}/{release.folder}"
    return {
        name: spark.read.parquet(f"{folder}/{name}.parquet") for name in release.rows
    }


def _index_path(dataset: str) -> str:
    return f"{dataset}/releases.json"
