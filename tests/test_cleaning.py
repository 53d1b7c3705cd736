"""Test the cleaning of raw cells into ledger values against the row-by-row reference."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from outlay.functions.dates import iso_date, legacy_date, official_date
from outlay.functions.money import parse_amount, rounded_ratio
from outlay.functions.periods import label_year, quarter_name, quarter_number
from outlay.functions.text import WHITE_SPACE, ascii_upper, contains_any, strip
from outlay.layouts import LEGACY, OFFICIAL
from outlay.queries import cleaning
from tests import row_by_row as rules
from tests.helpers import assert_same_rows, make_df, collect_dicts, read_table_rows


def evaluate(spark, column_fn, cases: dict) -> dict:
    df = make_df(spark, [(value,) for value in cases], "value string")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def test_parses_amounts(spark):
    valid_amounts = {
        "$1,234.56": "1234.56",
        "($5.00)": "-5",
        "1e3": "1000",
        "1.005": "1.01",
        "0e50": "0",
    }
    cases = {text: Decimal(value) for text, value in valid_amounts.items()}
    cases |= dict.fromkeys(
        [None, "", "N/A", "5-", "(-5)", "nan", "1e30", "1e999999999999"]
    )
    assert evaluate(spark, parse_amount, cases) == cases


def test_parses_official_dates(spark):
    date_strings = ["5-Jan-16", "05-JAN-2016", "1/5/2016", "1/5/16", "2016-1-5"]
    cases = dict.fromkeys(date_strings, date(2016, 1, 5)) | dict.fromkeys(
        ["2/30/2016", "01-15", ""]
    )
    cases |= {"5-Jan-68": date(2068, 1, 5), "5-Jan-69": date(1969, 1, 5)}
    assert evaluate(spark, official_date, cases) == cases


def test_partial_legacy_date_requires_year_only_label(spark):
    cases = {
        "2012": date(2012, 2, 29),
        "2013": None,
        "FISCAL YEAR 2012": None,
        "": None,
    }
    assert (
        evaluate(spark, lambda label: legacy_date(F.lit("02-29"), label), cases)
        == cases
    )


def test_iso_date_parsing_is_strict(spark):
    cases = dict.fromkeys(
        ["2016-1-5", "2016-01-05T", "2016-01-05\n", "0000-01-01", "2016"]
    )
    cases["0001-01-01"] = date(1, 1, 1)
    assert evaluate(spark, iso_date, cases) == cases


def test_extracts_year_from_label(spark):
    cases = {
        "FY2023": 2023,
        "2015-2016": 2015,
        "123456": 1234,
        "FY23": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, label_year, cases) == cases


def test_quarter_arithmetic_crosses_year_boundary(spark):
    cases = {"2019Q4": "2020Q1", "0000Q1": "0000Q2"}
    assert (
        evaluate(spark, lambda name: quarter_name(quarter_number(name) + 1), cases)
        == cases
    )


def test_trimming_and_case_folding(spark):
    cases = {f"{WHITE_SPACE}a b{WHITE_SPACE}": "A B", None: ""}
    cases["\u200b\xe9\xdfz"] = "\u200b\xe9\xdfZ"
    assert evaluate(spark, lambda text: ascii_upper(strip(text)), cases) == cases


def test_search_ignores_ascii_case_only_and_has_no_wildcards(spark):
    cases = {"xK.%_\\E \xe9y": True, "ka%_\\e \xe9": False, "k.%_\\e \xc9": False}
    cases["\N{KELVIN SIGN}.%_\\e \xe9"] = False
    assert (
        evaluate(spark, lambda text: contains_any(text, "k.%_\\e \xe9"), cases) == cases
    )


@pytest.mark.parametrize("places", [1, 2])
def test_ratios_round_half_away_from_zero(spark, places):
    rng = random.Random(places)
    divisors = [-5, 0, 4, 8, 200, 333]
    pairs = [(rng.randint(-2000, 2000), rng.choice(divisors)) for _ in range(300)]
    pairs += [(5 * 10**24 - 1, 10**26), (-(10**24) - 1, 700)]
    amounts = [tuple(Decimal(cents).scaleb(-2) for cents in pair) for pair in pairs]
    amounts_df = make_df(spark, amounts, "top decimal(28,2), bottom decimal(28,2)")
    ratios_df = amounts_df.select(
        "*", rounded_ratio(F.col("top"), F.col("bottom"), places)
    )
    for numerator, denominator, ratio in ratios_df.collect():
        if denominator <= 0:
            assert ratio is None
        else:
            scaled_ratio = int(
                abs(Fraction(numerator)) / Fraction(denominator) * 10**places
                + Fraction(1, 2)
            )
            assert Fraction(ratio) * 10**places == (
                scaled_ratio if numerator > 0 else -scaled_ratio
            )


def expected_conformed_rows(tables_dir: str, layout: str) -> list[tuple[str, dict]]:
    def conform_row(cells: dict) -> dict | None:
        if layout == "legacy":
            return rules.conform_legacy_row(cells, cells["source_file"])
        return rules.conform_official_row(
            cells, cells["source_file"], has_year=layout == "official18"
        )

    rows = read_table_rows(tables_dir, f"{layout}_rows")
    return [
        (cells["source_file"], row) for cells in rows if (row := conform_row(cells))
    ]


@pytest.mark.parametrize(
    "layout, query",
    [
        ("official12", cleaning.conform_official_12),
        ("official18", cleaning.conform_official_18),
        ("legacy", cleaning.conform_legacy),
    ],
)
def test_conformed_rows_match_reference(spark, tables, layout, query):
    assert_same_rows(
        collect_dicts(query(spark, tables)),
        [row for _, row in expected_conformed_rows(tables, layout)],
    )


def test_unified_ledger_preserves_all_rows_with_unique_ids(spark, tables):
    expected = [
        row | {"source_file": file, "feed": layout.rstrip("128"), "year": year}
        for layout in ("official12", "official18", "legacy")
        for file, row in expected_conformed_rows(tables, layout)
        for year in [rules.extract_year(row["fiscal_year"])]
    ]
    actual = collect_dicts(cleaning.unify_feeds(spark, tables))
    assert len({row.pop("id") for row in actual} - {None}) == len(expected)
    assert_same_rows(actual, expected)


def test_normalized_amounts_match_reference(spark, tables):
    expected = []
    for layout, feed in {
        "official12": OFFICIAL,
        "official18": OFFICIAL,
        "legacy": LEGACY,
    }.items():
        for cells in read_table_rows(tables, f"{layout}_rows"):
            raw = cells["amount"]
            amount = rules.money(cells["amount"], feed)
            status = (
                "parsed"
                if amount is not None
                else "unparsed" if rules.trim(raw) else "blank"
            )
            source_fields = {
                "layout": layout,
                "source_file": cells["source_file"],
                "raw_amount": raw,
            }
            expected.append(source_fields | {"status": status, "amount": amount or 0})
    assert_same_rows(collect_dicts(cleaning.normalize_amounts(spark, tables)), expected)


def test_normalized_official_dates_match_reference(spark, tables):
    expected = [
        {
            "source_file": cells["source_file"],
            "field": field,
            "raw_date": cells[field],
            "date_text": rules.normalize_official_date(cells[field]),
            "date_value": rules.parse_official_date(cells[field]),
        }
        for cells in read_table_rows(tables, "official12_rows")
        + read_table_rows(tables, "official18_rows")
        for field in ("transaction_date", "perform_start_dt", "perform_end_dt")
    ]
    assert_same_rows(collect_dicts(cleaning.normalize_dates(spark, tables)), expected)


def test_completed_legacy_dates_match_reference(spark, tables):
    def build_expected_row(cells: dict, field: str) -> dict:
        raw, label = cells[field], cells["year_label"]
        completed = rules.normalize_legacy_date(raw, rules.unquote(label))
        recovered = rules.normalize_legacy_date(
            raw, f"{rules.extract_year(label) or 0:04}"
        )
        return {
            "source_file": cells["source_file"],
            "field": field,
            "raw_date": raw,
            "raw_label": label,
            "completed": completed,
            "date_value": rules.parse_iso_date(completed),
            "recovered_date": rules.parse_iso_date(recovered),
        }

    fields = ("date_text", "start_date", "end_date")
    expected = [
        build_expected_row(row, name)
        for row in read_table_rows(tables, "legacy_rows")
        for name in fields
    ]
    assert_same_rows(
        collect_dicts(cleaning.complete_legacy_dates(spark, tables)), expected
    )
