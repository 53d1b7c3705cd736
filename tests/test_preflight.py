"""Tests for preflight checks, using row-by-row reference counts and files with injected faults."""

import re
from collections import Counter, defaultdict

import pytest

from outlay import cli
from outlay.layouts import FEEDS, LEGACY, WIDE_LAYOUT_HEADERS
from outlay.operators.preflight import column_drift
from outlay.queries import filings
from tests import row_by_row as rules
from tests.helpers import make_df, collect_dicts, collect_sorted_tuples
from tests.test_archive import land

HEADER = "ORGANIZATION,DOCUMENT,VENDOR NAME,TRANSACTION DATE,AMOUNT"


def make_filing(
    seed: int, header: str = HEADER, date: str = "5-Jan-20", cents: str = ".50"
) -> bytes:
    """Build a synthetic CSV filing of 60 payments with document numbers unique to the seed."""
    records = (f'2020 HON. A,{seed}{i:03},ACME,{date},"{i}{cents}"' for i in range(60))
    return "\n".join([header, *records, ",,,,"]).encode()


def compute_cell_counts(record: dict, column_name: str, feed) -> dict[str, bool]:
    cell = record["cells"][column_name]
    text = rules.trim(rules.unquote(cell) if feed is LEGACY else cell)
    is_usable = bool(text)
    if column_name == "amount":
        is_usable = rules.money(cell, feed) is not None
    elif feed is LEGACY and "date" in column_name:
        is_usable = (
            rules.normalize_legacy_date(cell, record["row"]["fiscal_year"]) != text
        )
    elif column_name.endswith(("_date", "_dt")):
        is_usable = rules.parse_official_date(cell) is not None
    has_letters = bool(re.search("[A-Za-z]", text))
    return {
        "records": 1,
        "filled": bool(text),
        "usable": is_usable,
        "lettered": has_letters,
    }


def test_column_profiles_count_cells_in_valid_records(spark, tables):
    headers = rules.headers(tables)
    counts = defaultdict(Counter)
    for feed in FEEDS:
        for record in (
            r for r in rules.validate_records(tables, feed) if not r["reason"]
        ):
            is_wide = set(WIDE_LAYOUT_HEADERS) & set(headers[record["file_name"]])
            file_key = (
                record["file_name"],
                feed.name,
                14 if feed is LEGACY else 18 if is_wide else 12,
            )
            for column_name in feed.headers:
                counts[(*file_key, column_name)].update(
                    compute_cell_counts(record, column_name, feed)
                )
    expected = sorted(
        (*key, *cell_counts.values()) for key, cell_counts in counts.items()
    )
    assert (
        collect_sorted_tuples(filings.profile_filing_columns(spark, tables)) == expected
    )


def test_preflight_reports_on_every_detail_filing(spark, sample_tables):
    verdicts = filings.preflight_filings(spark, sample_tables)
    headers = rules.headers(sample_tables)
    rows = (
        row for feed in FEEDS for row in rules.expected_loaded_rows(sample_tables, feed)
    )
    loaded_counts = Counter(row["source_file"] for row in rows)
    file_names = sorted(
        name for name in headers if re.search(r"[_-]detail\.csv\Z", name)
    )
    assert collect_sorted_tuples(verdicts, "file_name", "loadable") == [
        (name, loaded_counts[name]) for name in file_names
    ]
    for row in collect_dicts(verdicts):
        assert ("no_amount_header" in row["problems"]) != (
            "AMOUNT" in headers[row["file_name"]]
        )


def test_drift_baseline_is_not_skewed_by_large_file_and_small_file_is_not_flagged(
    spark,
):
    counts_by_file = {
        "a": (100, 90),
        "b": (100, 100),
        "c": (100, 80),
        "huge": (10**12, 0),
        "tiny": (3, 0),
    }
    rows = [
        (name, "official", 12, "amount", *counts, 0)
        for name, counts in counts_by_file.items()
    ]
    schema = "file_name string, feed string, layout int, column_name string, "
    profile = make_df(spark, rows, schema + "records long, usable long, lettered long")
    drifted = column_drift(profile).filter("drifted")
    assert collect_sorted_tuples(drifted, "file_name", "measure", "usual") == [
        ("huge", "usable", 0.8)
    ]


def test_preflight_command_detects_injected_faults_without_false_positives(
    spark, tmp_path, capsys
):
    valid_files = {
        f"{year}Q1_detail.csv": make_filing(year) for year in range(2016, 2020)
    }
    valid_files["2019Q2_detail.csv"] = make_filing(9, date="1/5/2020")
    swapped_header = HEADER.replace("DOCUMENT,VENDOR NAME", "VENDOR NAME,DOCUMENT")
    drift = ["column_drift"]
    mostly_rejected = ["mostly_left_out"]
    faults = {
        "2020Q1": (
            make_filing(1, swapped_header),
            drift,
            ["document", "vendor_name"],
            None,
        ),
        "2020Q2": (
            make_filing(2, date="05.01.2020"),
            drift,
            ["transaction_date"],
            None,
        ),
        "2020Q3": (make_filing(3, cents=".50-"), drift, ["amount"], None),
        "2020Q4": (make_filing(2016), ["sent_before"], [], "2016Q1_detail.csv"),
        "2021Q1": (make_filing(4), ["shared_quarter"], [], None),
        "2021Q1_b": (make_filing(5), ["shared_quarter"], [], None),
        "2021Q2": (make_filing(6, HEADER + ",PROGRAM"), mostly_rejected, [], None),
        "2021Q3": (
            make_filing(7, HEADER.lower()),
            ["no_amount_header", *mostly_rejected],
            [],
            None,
        ),
        "2021Q4": (b"", ["no_amount_header", *mostly_rejected], [], None),
        "extra": (make_filing(8), ["no_quarter"], [], None),
    }
    faults = {f"{name}_detail.csv": fault for name, fault in faults.items()}
    contents = valid_files | {name: fault[0] for name, fault in faults.items()}
    with pytest.raises(SystemExit, match="unfit"):
        cli.main(["preflight", land(tmp_path / "landing", contents), str(tmp_path)])
    assert "5 sound, 10 suspect" in capsys.readouterr().out
    verdicts = spark.read.parquet(f"{tmp_path}/filing_verdicts.parquet")
    expected = [(name, [], [], None) for name in valid_files]
    expected += [(name, *fault[1:]) for name, fault in faults.items()]
    assert collect_sorted_tuples(
        verdicts, "file_name", "problems", "drifted_columns", "copy_of"
    ) == sorted(expected)
