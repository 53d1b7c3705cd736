"""Incrementally sync a stored ledger with its filings by reloading only the changed quarters.

For each quarter, `<ledger>/sources.json` records a fingerprint of its files, the versions of its
stored partitions, and the aliases applied to its unknown headers. A quarter is reloaded when any of
these changes. Late-arriving files, corrected uploads, new or withdrawn revisions, new aliases and
writes by other jobs are all detected from listings, without opening files of unchanged quarters.

The state file is written last, so a rerun completes an interrupted run.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.functions.periods import is_quarter
from outlay.layouts import FEEDS, Filings
from outlay.operators.column_matching import find_unknown_headers, with_aliases
from outlay.operators.lineage import (
    CURRENT,
    SUPERSEDED,
    belongs_to_feed,
    with_feed_and_quarter,
    with_file_status,
)
from outlay.plans.loads import LoadReport, replace_places
from outlay.sources.files import listing_fingerprint
from outlay.sources.landing import list_landing, read_listed
from outlay.sources.ledger_store import LedgerStore
from outlay.sources.scratch import materialize

Aliases = Mapping[str, str]


@dataclass(frozen=True)
class SyncReport:
    """Sync results for the changed quarters, with a report for each feed that was loaded.

    An `unloadable` quarter has only rejected files and keeps its existing rows.
    """

    reloaded: list[str]
    unloadable: list[str]
    loads: list[LoadReport]


def sync_landing(
    spark: SparkSession,
    landing: str,
    ledger_folder: str,
    aliases: Aliases | None = None,
) -> SyncReport:
    """Sync each quarter with current filings in a landing folder to match exactly those filings.

    Other quarters keep their rows, so whole quarters can be removed from the folder. File changes
    are detected by size and modification time. See `with_aliases` for the `aliases` mapping.
    """
    listing = list_landing(spark, landing)
    versions = _file_versions(listing, "size", "modified_ms")
    store = LedgerStore(spark, ledger_folder)
    return _sync(
        store, versions, lambda cond: read_listed(listing.filter(cond)), aliases or {}
    )


def sync_archive(
    archive: Filings, store: LedgerStore, aliases: Aliases | None = None
) -> SyncReport:
    """Sync the ledger like `sync_landing`, but from archived filings, which are immutable."""
    return _sync(
        store, _file_versions(archive.files, "fetched_at"), archive.named, aliases or {}
    )


def _sync(
    store: LedgerStore,
    file_versions: dict[str, str],
    read_filings: Callable[[Column], Filings],
    aliases: Aliases,
) -> SyncReport:
    state_path = f"{store.folder}/sources.json"
    state = store.files.read_state(state_path, {"runs": 0, "quarters": {}})
    saved_metadata = state["quarters"]
    run_id = state["runs"] + 1
    unknown_headers = {
        quarter: list(entry["aliases"]) for quarter, entry in saved_metadata.items()
    }
    metadata = _build_source_metadata(store, file_versions, unknown_headers, aliases)
    stale_quarters = sorted(
        q for q, entry in metadata.items() if entry != saved_metadata.get(q)
    )
    if not stale_quarters:
        return SyncReport([], [], [])

    # File names in both feeds, including revisions, are prefixed with their quarter.
    filings = read_filings(
        F.substring("file_name", 1, len(stale_quarters[0])).isin(stale_quarters)
    )
    reloaded, loads = _reload_quarters(
        with_aliases(filings, aliases), store, f"sync-{run_id:06}"
    )
    headers_df = (
        find_unknown_headers(filings.files)
        .groupBy("quarter")
        .agg(F.collect_set("header"))
    )
    unknown_headers |= dict.fromkeys(stale_quarters, ()) | dict(headers_df.collect())
    metadata = saved_metadata | _build_source_metadata(
        store, file_versions, unknown_headers, aliases
    )
    store.files.write_state(state_path, {"runs": run_id, "quarters": metadata})
    return SyncReport(reloaded, sorted(set(stale_quarters) - set(reloaded)), loads)


def _reload_quarters(
    filings: Filings, store: LedgerStore, job: str
) -> tuple[list[str], list[LoadReport]]:
    """Overwrite the quarters that have a current filing, and quarantine rejected files."""
    files = materialize(
        with_file_status(filings.files).filter(F.col("standing") != SUPERSEDED)
    )
    incoming = files.select("feed", "quarter", "standing").distinct().collect()
    quarters = sorted(
        {partition.quarter for partition in incoming if partition.standing == CURRENT}
    )
    stored = [
        partition for partition in store.partitions() if partition.quarter in quarters
    ]
    candidates = Filings(files.select(*filings.files.columns), filings.records)
    loads = []
    for feed in FEEDS:
        if any(partition.feed == feed.name for partition in (*incoming, *stored)):
            feed_filings = candidates.named(belongs_to_feed(feed))
            partitions = {(feed.name, q) for q in quarters}
            loads.append(
                replace_places(
                    f"{job}-{feed.name}", feed_filings, feed, store, partitions
                )
            )
    return quarters, loads


def _file_versions(files: DataFrame, *facts: str) -> dict[str, str]:
    """Return a fingerprint of the file names and `facts` columns for each calendar quarter."""
    by_quarter = with_feed_and_quarter(files).filter(is_quarter()).groupBy("quarter")
    return dict(by_quarter.agg(listing_fingerprint("file_name", *facts)).collect())


def _build_source_metadata(
    store: LedgerStore,
    file_versions: dict[str, str],
    unknown_headers: dict[str, list],
    aliases: Aliases,
) -> dict[str, dict]:
    """Build the `sources.json` entry that each quarter would have if it had just been loaded."""
    partition_versions = {(p.feed, p.quarter): p.version for p in store.partitions()}
    return {
        quarter: {
            "files": version,
            "rows": {
                feed.name: partition_versions.get((feed.name, quarter))
                for feed in FEEDS
            },
            "aliases": {
                name: aliases.get(name)
                for name in sorted(unknown_headers.get(quarter, ()))
            },
        }
        for quarter, version in sorted(file_versions.items())
    }
