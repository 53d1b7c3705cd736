"""Tests for loading filings into a ledger store: contents, IDs, reruns and crash recovery."""

import re

import pytest
from pyspark.sql import functions as F

from outlay.layouts import LEGACY, OFFICIAL
from outlay.queries import filings
from outlay.schema import FIELDS
from outlay.sources.ledger_store import LedgerStore
from tests import row_by_row as rules
from tests.helpers import (
    assert_same_rows,
    make_ledger_df,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def stop(*_):
    raise SimulatedCrash


@pytest.fixture
def store(spark, tmp_path) -> LedgerStore:
    return LedgerStore(spark, str(tmp_path / "ledger"))


def assert_store_rows(store: LedgerStore, expected: list[dict]) -> None:
    actual = collect_dicts(store.read().select("id", "source_file", *FIELDS))
    assert len({row.pop("id") for row in actual} - {None}) == len(actual)
    assert_same_rows(actual, expected)


def expected_rows_after_append(tables: str) -> list[dict]:
    stored_rows = rules.expected_imported_rows(tables)
    skipped_quarters = {row["quarter"] for row in stored_rows} | {""}
    incoming_rows = rules.expected_loaded_rows(tables, OFFICIAL)
    return stored_rows + [
        row for row in incoming_rows if row["quarter"] not in skipped_quarters
    ]


def get_latest_revisions(tables: str) -> dict[str, str]:
    headers = rules.headers(tables)
    files = read_table_rows(tables, "filings")
    sorted_files = sorted((file["fetched_at"], file["file_name"]) for file in files)
    return {
        name[:6]: name
        for _, name in sorted_files
        if re.fullmatch(r"\d{4}Q\d_revised_\d+\.csv", name)
        and "AMOUNT" in headers[name]
    }


def expected_rows_after_revisions(tables: str) -> list[dict]:
    latest_revisions = get_latest_revisions(tables)
    unchanged_rows = [
        row
        for row in rules.expected_imported_rows(tables)
        if row["quarter"] not in latest_revisions
    ]
    return unchanged_rows + rules.expected_loaded_rows(
        tables, OFFICIAL, set(latest_revisions.values())
    )


def test_new_quarters_query(spark, tables):
    existing_quarters = {row["quarter"] for row in rules.expected_imported_rows(tables)}
    totals = rules.compute_control_totals(expected_rows_after_append(tables), "quarter")
    expected = sorted(
        (quarter, quarter not in existing_quarters, *totals[quarter])
        for quarter in totals
    )
    assert collect_sorted_tuples(filings.ingest_new_quarters(spark, tables)) == expected


def test_revisions_query(spark, tables):
    latest_revisions = get_latest_revisions(tables)
    totals = rules.compute_control_totals(
        expected_rows_after_revisions(tables), "quarter"
    )
    expected = sorted(
        (quarter, latest_revisions.get(quarter), *totals[quarter]) for quarter in totals
    )
    assert (
        collect_sorted_tuples(filings.apply_revised_filings(spark, tables)) == expected
    )


def test_replace_all_drops_only_stale_partitions(spark, store, tmp_path):
    store.replace_all(
        make_ledger_df(spark, {"quarter": "2019Q1", "data_source": "LEGACY"})
    )
    (tmp_path / "ledger/notes.txt").write_text("kept")
    store.replace_all(make_ledger_df(spark, {"quarter": ""}))
    assert collect_sorted_tuples(store.read(), "feed", "quarter") == [("official", "")]
    assert store.read().filter(F.col("quarter") == "").count() == 1
    assert (tmp_path / "ledger/notes.txt").exists()
