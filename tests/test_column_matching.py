"""Tests for matching renamed columns by their values and aliasing them to known names."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import groupby

import pytest

from outlay.layouts import LEGACY, OFFICIAL, Filings
from outlay.operators.column_matching import match_unknown_columns, with_aliases
from outlay.operators.filings import with_headers
from outlay.sources.tables import SCHEMAS, read_table
from tests import row_by_row as rules
from tests.helpers import (
    make_arrow_table,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)


def listing(spark, headers: dict[str, str | None]):
    fetched_at = datetime(2024, 1, 1)
    files = [
        {
            "file_name": name,
            "fetched_at": fetched_at,
            "header_bytes": header and header.encode(),
        }
        for name, header in headers.items()
    ]
    return spark.createDataFrame(make_arrow_table(files, SCHEMAS["filings"]))


def shape(cell: str) -> str:
    runs = groupby(cell, str.isalpha)
    masked = "".join("A" if is_alpha else "".join(run) for is_alpha, run in runs)
    return masked.translate(str.maketrans("012345678", "9" * 9))


def expected_vote_shares(
    headers: dict[str, list[str]], records: list[dict]
) -> dict[tuple, Counter]:
    """Return the candidate vote shares for each unknown column, keyed by file name and position."""
    known_counts = defaultdict(Counter)
    unknown_features = defaultdict(list)
    for record in records:
        name = record["file_name"]
        columns = headers.get(name, [])
        feed = LEGACY if name.endswith(LEGACY.suffix) else OFFICIAL
        layout = (
            feed.name,
            "ORGANIZATION CODE" in columns or OFFICIAL.headers["year_label"] in columns,
        )
        cells = map(rules.trim, rules.parse_csv_cells(record["record_bytes"]))
        for position, (header, cell) in enumerate(zip(columns, cells), 1):
            features = (layout, "text", cell), (layout, "shape", shape(cell))
            if cell and header in feed.headers.values():
                for feature in features:
                    known_counts[feature][header] += 1
            elif cell and header:
                unknown_features[name, position].append(features)
    shares = defaultdict(Counter)
    for column, cells in unknown_features.items():
        for votes in (
            known_counts[text_key] or known_counts[shape_key]
            for text_key, shape_key in cells
        ):
            shares[column].update(
                {name: n / votes.total() / len(cells) for name, n in votes.items()}
            )
    return shares


def test_recovers_masked_headers(spark, sample_tables):
    records = read_table_rows(sample_tables, "filing_records")
    record_counts = Counter(record["file_name"] for record in records)
    headers = {
        name: columns
        for name, columns in sorted(rules.headers(sample_tables).items())
        if name.endswith((OFFICIAL.suffix, LEGACY.suffix))
    }
    masked = {name: "AMOUNT" for name in headers if "AMT" in headers[name]}
    for i, (name, columns) in enumerate(headers.items()):
        if (
            record_counts[name] >= 20
            and name not in masked
            and columns
            and columns[index := i % len(columns)]
        ):
            masked[name], columns[index] = columns[index], "HIDDEN"
    files_df = listing(
        spark, {name: ",".join(columns) for name, columns in headers.items()}
    )
    filings = Filings(files_df, read_table(spark, sample_tables, "filing_records"))
    actual = collect_dicts(match_unknown_columns(filings))
    expected = expected_vote_shares(headers, records)

    assert (
        sorted(row["file_name"] for row in actual) == sorted(masked)
        and len(masked) > 40
    )
    for row in actual:
        shares = expected[row["file_name"], row["position"]]
        candidate_shares = [
            shares[name] for name in shares if name not in headers[row["file_name"]]
        ]
        assert (row["share"] or 0) == pytest.approx(
            max(candidate_shares, default=0), abs=1e-6
        )
        assert (row["share"] or 0) == pytest.approx(shares[row["candidate"]], abs=1e-6)
    matched = {
        row["file_name"]: row["candidate"]
        for row in actual
        if row["verdict"] == "matched"
    }
    assert matched.items() <= masked.items() and len(matched) >= 0.8 * len(masked)


def test_similar_columns_are_ambiguous_and_new_columns_are_unmatched(
    spark, as_if_large
):
    # Synthetic filings, each with a header and a single record.
    standard_header = "VENDOR NAME,PERFORM START DT,PERFORM END DT,AMOUNT"
    files = {
        "2020Q1_detail.csv": (standard_header, "ACME AIR,1/5/20,2/5/20,10.50"),
        "2020Q2_detail.csv": ("FIRM,FROM,TO,AMT", '" BEST CABS ",4/5/20,5/5/20,12.25'),
        "2020Q3_detail.csv": (
            f"{standard_header},NOTE,UNUSED,",
            "ACME AIR,,,1,PAID LATE,,stray,beyond",
        ),
        "2020Q4_revised_1.csv": ("NET,GROSS", "10.00,11.00"),
        "2021Q1_detail.csv": (None, "headless"),
        "2021Q1_summary.csv": ("TOTAL", "10.50"),
    }
    records = [
        {"record_id": record_id, "file_name": name, "record_bytes": record.encode()}
        for record_id, (name, (_, record)) in enumerate(files.items())
    ]
    filings = Filings(
        listing(spark, {name: header for name, (header, _) in files.items()}),
        spark.createDataFrame(make_arrow_table(records, SCHEMAS["filing_records"])),
    )
    assert collect_sorted_tuples(
        match_unknown_columns(filings).drop("file_name", "position")
    ) == [
        ("AMT", 1, "AMOUNT", 1.0, "matched"),
        ("FIRM", 1, "VENDOR NAME", 1.0, "matched"),
        ("FROM", 1, "PERFORM END DT", 0.5, "ambiguous"),
        ("GROSS", 1, "AMOUNT", 1.0, "ambiguous"),
        ("NET", 1, "AMOUNT", 1.0, "ambiguous"),
        ("NOTE", 1, None, None, "unmatched"),
        ("TO", 1, "PERFORM END DT", 0.5, "ambiguous"),
        ("UNUSED", 0, None, None, "unmatched"),
    ]


def test_alias_does_not_shadow_known_column(spark):
    headers = {"a": '\N{BYTE ORDER MARK} AMT ,"X,""Y""",', "b": "AMOUNT,AMT", "c": None}
    filings = Filings(listing(spark, headers), None)
    renamed_df = with_headers(with_aliases(filings, {"AMT": "AMOUNT"}).files)
    expected = [("a", ["AMOUNT", 'X,"Y"', ""]), ("b", ["AMOUNT", "AMT"]), ("c", [])]
    assert collect_sorted_tuples(renamed_df, "file_name", "names") == expected
    for invalid_aliases in ({"AMT": "AMONT"}, {"DOCUMENT": "AMOUNT"}, {"": "AMOUNT"}):
        with pytest.raises(ValueError, match="unknown header"):
            with_aliases(filings, invalid_aliases)
