"""Tests for incremental sync by quarter and ledger-to-source reconciliation."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from outlay.cli import main
from outlay.layouts import FEEDS
from outlay.operators.lineage import reconcile
from outlay.plans import sync
from outlay.queries import get_query_sql
from outlay.sources.landing import read_landing
from outlay.sources.ledger_store import LedgerStore
from outlay.sources.tables import read_archive
from tests import row_by_row as rules
from tests.helpers import get_file_mtimes, run_sql, collect_sorted_tuples
from tests.test_loads import assert_store_rows


class SyncHarness:
    """A landing directory of synthetic filings and the ledger store synced from it."""

    def __init__(self, spark, path: Path):
        self.spark = spark
        self.path = path / "landing"
        self._clock = 1_700_000_000
        self.store = LedgerStore(spark, str(path / "ledger"))
        self.path.mkdir()

    def land(self, file_name: str, *amounts: int, header: str = "AMOUNT") -> None:
        office_header = (
            "OFFICE" if file_name.endswith("-detail.csv") else "ORGANIZATION"
        )
        lines = [
            f"{office_header},SORT SEQUENCE,{header}",
            *(f"HON. A,DETAIL,{amount}" for amount in amounts),
        ]
        (self.path / file_name).write_text("\n".join(lines))
        self._clock += 60
        os.utime(self.path / file_name, (self._clock, self._clock))

    def sync(self, **aliases: str) -> sync.SyncReport:
        return sync.sync_landing(self.spark, str(self.path), self.store.folder, aliases)

    def amounts(self) -> list[int]:
        rows = collect_sorted_tuples(self.store.read(), "amount", "id")
        assert len({row_id for _, row_id in rows}) == len(rows)
        return [amount for amount, _ in rows]


@pytest.fixture
def folder(spark, tmp_path) -> SyncHarness:
    return SyncHarness(spark, tmp_path)


def test_sync_loads_rows_from_current_filings(spark, tables, tmp_path):
    filings = run_sql(tables, get_query_sql("filing_standings")).to_pylist()
    current_file_feeds = {
        filing["file_name"]: filing["feed"]
        for filing in filings
        if filing["standing"] == "current"
    }
    expected = [
        row
        for feed in FEEDS
        for row in rules.expected_loaded_rows(
            tables,
            feed,
            {
                name
                for name in current_file_feeds
                if current_file_feeds[name] == feed.name
            },
        )
    ]
    archive = read_archive(spark, tables)
    store = LedgerStore(spark, str(tmp_path))
    report = sync.sync_archive(archive, store)
    assert_store_rows(store, expected)
    assert sum(load.inserted for load in report.loads) == len(expected)
    assert collect_sorted_tuples(reconcile(archive, store.read())) == [
        (name[:6], name, row_count, row_count, total_amount, total_amount, 0, 0)
        for name, (row_count, total_amount) in sorted(
            rules.compute_control_totals(expected, "source_file").items()
        )
    ]
    assert sync.sync_archive(archive, store) == sync.SyncReport([], [], [])


def test_only_changed_quarters_are_read_and_written(folder, monkeypatch):
    folder.land("2015Q4-parsed-detail.csv", 1)
    for quarter in (1, 2, 3, 4):
        folder.land(f"2016Q{quarter}_detail.csv", 10 * quarter)
    folder.land("2017Q1_detail.csv", 50)
    folder.land("2017Q2_detail.csv", 60)
    folder.land("undated_detail.csv", 999)
    assert len(folder.sync().reloaded) == 7
    assert folder.amounts() == [1, 10, 20, 30, 40, 50, 60]

    folder.land("2015Q4_revised_2.csv", 2)
    folder.land("2015Q4_revised_1.csv", 3)
    folder.land("2016Q1_detail.csv", 11)
    folder.land("2016Q2_late_detail.csv", 21, 21)
    folder.land("2016Q3_detail.csv", 31, header="AMT")
    folder.land("2016Q4_detail.csv")
    (folder.path / "2017Q1_detail.csv").unlink()
    unchanged_partition = Path(folder.store.rows_path) / "feed=official/quarter=2017Q2"
    mtimes_before = get_file_mtimes(unchanged_partition)
    original_read_listed = sync.read_listed
    read_calls = []
    monkeypatch.setattr(
        sync,
        "read_listed",
        lambda files_df: read_calls.append(files_df) or original_read_listed(files_df),
    )
    report = folder.sync()
    assert report.reloaded == ["2015Q4", "2016Q1", "2016Q2", "2016Q4"]
    assert report.unloadable == ["2016Q3"]
    assert report.loads[0].refused_files == ["2016Q3_detail.csv"]
    assert folder.amounts() == [3, 11, 20, 21, 21, 30, 50, 60]
    assert ("2017Q2_detail.csv",) not in collect_sorted_tuples(
        read_calls[0], "file_name"
    )
    assert get_file_mtimes(unchanged_partition) == mtimes_before

    for revision in folder.path.glob("*_revised_*"):
        revision.unlink()
    assert folder.sync(AMT="AMOUNT", FIRM="VENDOR NAME").reloaded == [
        "2015Q4",
        "2016Q3",
    ]
    assert folder.amounts() == [1, 11, 20, 21, 21, 31, 50, 60]
    assert folder.sync(AMT="AMOUNT").reloaded == [] and len(read_calls) == 2


def test_reconcile_detects_missing_duplicate_and_modified_rows(spark, folder, capsys):
    folder.land("2016Q1_detail.csv", 1, 2, 2, 3, 4, header="AMT")
    cli_args = [str(folder.path), folder.store.folder, "--aliases", "AMT=AMOUNT"]
    main(["sync", *cli_args])
    main(["reconcile", *cli_args])
    assert "Files: 1 agree, 0 differ" in capsys.readouterr().out

    folder.land("2016Q1_detail.csv", 1, 2, 2, 3, 4)
    ledger_df = folder.store.read()
    # Corrupt the data without changing the row count.
    corrupted_df = ledger_df.filter("amount <> 1").union(ledger_df.filter("amount = 3"))
    corrupted_df = corrupted_df.withColumn(
        "document", F.expr("if(amount = 4, 'altered', document)")
    )
    actual = collect_sorted_tuples(
        reconcile(read_landing(spark, str(folder.path)), corrupted_df)
    )
    assert actual == [("2016Q1", "2016Q1_detail.csv", 5, 5, 12, 14, 2, 2)]

    folder.land("2016Q1_revised_1.csv", 7)
    with pytest.raises(SystemExit, match="differs"):
        main(["reconcile", *cli_args])
    assert "Files: 0 agree, 2 differ" in capsys.readouterr().out
