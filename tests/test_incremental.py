"""Tests for streams and the stored cube: multiple batches, restarts, replays and partial failures."""

from collections import defaultdict
from functools import partial

import pytest

from outlay.layouts import OFFICIAL
from outlay.queries import get_query_sql, streams
from outlay.schema import FIELDS
from outlay.sources.files import Files
from outlay.sources.ledger_store import LedgerStore
from outlay.sources.tables import read_ledger, read_table, stream_table
from outlay.streaming import duplicates, totals
from outlay.streaming.filings import ingest_filings
from tests import row_by_row as rules
from tests.helpers import (
    assert_same_rows,
    make_ledger_rows,
    collect_dicts,
    run_sql,
    fail_after,
    read_table_rows,
    collect_sorted_tuples,
    write_rows,
)


def stream_in_two_stages(spark, tables: str, table_name: str, source_dir):
    """Yield a table's stream twice: after writing a third of its rows, then after writing the rest."""
    rows = read_table_rows(tables, table_name)
    for parts in ([0], [1, 2]):
        for part in parts:
            write_rows(
                source_dir / f"{table_name}.parquet/part-{part}.parquet",
                table_name,
                rows[part::3],
            )
        yield stream_table(spark, str(source_dir), table_name, files_per_batch=1)


def expected_new_vendors(tables: str) -> list[dict]:
    ledger = read_table_rows(tables, "spending_ledger")
    known_names, known_ids = (
        {row[column] for row in ledger} - {""}
        for column in ("vendor_name", "vendor_id")
    )
    rows_by_vendor = defaultdict(list)
    for row in read_table_rows(tables, "official18_rows"):
        name = rules.trim(row["vendor_name"])
        if (
            rules.trim(row["sort_sequence"]) == "DETAIL"
            and name
            and name not in known_names
        ):
            rows_by_vendor[name].append(row)
    return [
        {
            "name": name,
            "transactions": len(rows),
            "first_file": min(row["source_file"] for row in rows),
            "known_id": any(rules.trim(row["vendor_id"]) in known_ids for row in rows),
        }
        for name, rows in rows_by_vendor.items()
    ]


@pytest.mark.parametrize(
    "start, table, twin",
    [
        (
            totals.maintain_category_report,
            totals.CATEGORY_REPORT,
            "stream_category_spending",
        ),
        (totals.maintain_vendors, totals.VENDORS, "stream_vendor_upserts"),
    ],
    ids=["categories", "vendors"],
)
def test_running_totals_survive_restarts_and_replays(
    spark, awkward_tables, tmp_path, monkeypatch, start, table, twin
):
    output_dir = str(tmp_path / "table")
    for stream_df in stream_in_two_stages(
        spark, awkward_tables, "spending_ledger", tmp_path
    ):
        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
            patch.setattr(
                totals.RunningAggregate, "add", fail_after(totals.RunningAggregate.add)
            )
            start(stream_df, output_dir).awaitTermination()
        start(stream_df, output_dir).awaitTermination()
    expected = run_sql(awkward_tables, get_query_sql(twin)).to_pylist()
    assert_same_rows(collect_dicts(table.read(spark, output_dir)), expected)


def test_alerts_are_numbered_without_reading_previous_alerts(spark, tmp_path):
    for batch in range(2):
        duplicate_rows = make_ledger_rows({}, {})
        write_rows(
            tmp_path / f"spending_ledger.parquet/{batch}",
            "spending_ledger",
            duplicate_rows,
        )
        for file in tmp_path.glob("alerts/*/*.parquet"):
            file.write_bytes(b"Made unreadable for the test.")
        stream_df = stream_table(spark, str(tmp_path), "spending_ledger")
        duplicates.alert_on_duplicates(stream_df, str(tmp_path)).awaitTermination()
    latest_alerts_df = duplicates.read_alerts(spark, str(tmp_path)).filter("batch = 1")
    assert collect_sorted_tuples(latest_alerts_df, "copy_no") == [(3,), (4,)]


def test_alerts_survive_restarts_and_replays(
    spark, awkward_tables, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "alerts")
    for stream_df in stream_in_two_stages(
        spark, awkward_tables, "spending_ledger", tmp_path
    ):
        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
            patch.setattr(
                duplicates, "raise_alerts", fail_after(duplicates.raise_alerts)
            )
            duplicates.alert_on_duplicates(stream_df, output_dir).awaitTermination()
        duplicates.alert_on_duplicates(stream_df, output_dir).awaitTermination()
    alerts = collect_dicts(duplicates.read_alerts(spark, output_dir))
    assert {alert.pop("batch") for alert in alerts} == {0, 1, 2}
    expected = run_sql(
        awkward_tables, get_query_sql("stream_duplicate_alerts")
    ).to_pylist()
    assert_same_rows(alerts, expected)


def test_new_vendors_query(spark, tables):
    assert_same_rows(
        collect_dicts(streams.stream_new_vendors(spark, tables)),
        expected_new_vendors(tables),
    )


def test_new_vendors_across_restarts(spark, awkward_tables, as_if_large, tmp_path):
    ledger_df = read_ledger(spark, awkward_tables)
    output_dir = str(tmp_path / "payees")
    for stream_df in stream_in_two_stages(
        spark, awkward_tables, "official18_rows", tmp_path
    ):
        totals.watch_new_vendors(stream_df, ledger_df, output_dir).awaitTermination()
    assert_same_rows(
        collect_dicts(totals.NEW_VENDORS.read(spark, output_dir)),
        expected_new_vendors(awkward_tables),
    )


def test_streamed_filings_query(spark, tables):
    totals_by_file = rules.compute_control_totals(
        rules.expected_loaded_rows(tables, OFFICIAL), "source_file"
    )
    expected = sorted(
        (name, *file_totals) for name, file_totals in totals_by_file.items()
    )
    assert (
        collect_sorted_tuples(streams.stream_ingest_filings(spark, tables)) == expected
    )


def test_streamed_records_are_appended_to_ledger_exactly_once(
    spark, awkward_tables, tmp_path, monkeypatch
):
    store = LedgerStore(spark, str(tmp_path / "ledger"))
    store.replace_all(read_ledger(spark, awkward_tables))
    list_files = partial(read_table, spark, awkward_tables, "filings")
    # The first run fails before the batch is journaled; the second fails after moving its first file.
    failpoints = [(LedgerStore, "stage"), (Files, "move")]
    for stream_df, failpoint in zip(
        stream_in_two_stages(spark, awkward_tables, "filing_records", tmp_path),
        failpoints,
    ):
        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
            patch.setattr(*failpoint, fail_after(getattr(*failpoint)))
            ingest_filings(stream_df, list_files, store).awaitTermination()
        ingest_filings(stream_df, list_files, store).awaitTermination()

    stored_rows = collect_dicts(store.read().select("id", "source_file", *FIELDS))
    assert len({row.pop("id") for row in stored_rows}) == len(stored_rows)
    loaded_rows = rules.expected_loaded_rows(awkward_tables, OFFICIAL)
    assert_same_rows(
        stored_rows, rules.expected_imported_rows(awkward_tables) + loaded_rows
    )
    reasons = [
        record["reason"] for record in rules.validate_records(awkward_tables, OFFICIAL)
    ]
    quarantine_reasons = collect_sorted_tuples(
        spark.read.parquet(f"{store.folder}/quarantine/stream"), "reason"
    )
    assert quarantine_reasons == sorted(
        (reason,) for reason in [*reasons, "unlisted_file"] if reason
    )


def test_running_stream_picks_up_headers_of_new_files(spark, tmp_path):
    def write_filing(quarter: int) -> None:
        file = {"file_name": f"2020Q{quarter}_detail.csv", "header_bytes": b"AMOUNT"}
        write_rows(tmp_path / f"filings.parquet/{quarter}.parquet", "filings", [file])
        record = file | {"record_id": quarter, "record_bytes": b"5"}
        staging_path = tmp_path / "filing_records.parquet/.draft"
        write_rows(staging_path, "filing_records", [record])
        staging_path.rename(staging_path.with_name(f"{quarter}.parquet"))

    write_filing(1)
    store = LedgerStore(spark, str(tmp_path / "ledger"))
    stream_df = stream_table(spark, str(tmp_path), "filing_records")
    list_files = partial(read_table, spark, str(tmp_path), "filings")
    query = ingest_filings(stream_df, list_files, store, every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_filing(2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(store.read(), "quarter", "amount") == [
        ("2020Q1", 5),
        ("2020Q2", 5),
    ]
