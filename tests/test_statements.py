"""Tests for converting printed statements into legacy filings."""

import re
from collections import defaultdict
from decimal import Decimal
from operator import itemgetter

from pyspark.sql import functions as F
from outlay.operators.statements import (
    HEADINGS,
    PAYMENT_CELLS,
    classify_lines,
    reconcile_totals,
)
from outlay.plans import statements
from outlay.queries.filings import parse_statement_text, reconcile_statement_totals
from outlay.sources.scratch import materialize
from outlay.sources.tables import SCHEMAS
from tests.helpers import (
    assert_same_rows,
    make_df,
    read_json,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)

# A synthetic statement page.
SAMPLE_PAGE_LINES = [
    "SPENDING RETURN        1",
    "2013 HON. A B",
    "    TRAVEL:",
    "07-18   AP    0042  CAR HIRE ......    07/10/13  07/11/13  HIRED CAR .....    1,373.81",
    "",
    "                    TRAVEL TOTALS:     1,373.81",
]


def pages(spark, lines_by_quarter: dict[str, list[str]]):
    file_lines = [
        (f"{quarter}-statement.txt", text)
        for quarter in lines_by_quarter
        for text in lines_by_quarter[quarter]
    ]
    return make_df(
        spark,
        [(line_id, *line) for line_id, line in enumerate(file_lines)],
        SCHEMAS["statement_lines"],
    )


def parse_payments_sequentially(lines: list[dict]) -> list[dict]:
    payments, headings_by_file = [], {}
    for line in sorted(lines, key=itemgetter("line_id")):
        headings = headings_by_file.setdefault(
            line["file_name"], dict.fromkeys(HEADINGS, "")
        )
        cells = re.split(
            " {2,}", re.sub(r"\.{3,}", "", line["line_text"] or "").strip()
        )
        if len(cells) == 1 and (
            office_match := re.fullmatch(r"((?:FISCAL YEAR )?\d{4}) (.+)", cells[0])
        ):
            headings.update(
                year_label=office_match[1], office=office_match[2], category=""
            )
        elif len(cells) == 1 and cells[0].endswith(":"):
            headings.update(category=cells[0][:-1])
        elif len(cells) in (5, 8) and re.fullmatch(r"-?[\d,]+\.\d\d", cells[-1]):
            metadata = {"line_id": line["line_id"], "quarter": line["file_name"][:6]}
            payments.append(
                metadata
                | headings
                | dict(zip(PAYMENT_CELLS, (["", "", ""] + cells)[-8:]))
            )
    return payments


def test_forward_filled_headings_match_sequential_parser(spark, tables):
    expected = parse_payments_sequentially(read_table_rows(tables, "statement_lines"))
    assert_same_rows(collect_dicts(parse_statement_text(spark, tables)), expected)


def test_reconciliation_covers_every_payment(spark, tables):
    expected = defaultdict(list)
    for row in parse_payments_sequentially(read_table_rows(tables, "statement_lines")):
        amount = Decimal(row["amount"].replace(",", ""))
        expected[itemgetter("quarter", *HEADINGS)(row)].append(amount)
    result = reconcile_statement_totals(spark, tables).filter("payment_lines > 0")
    actual = collect_sorted_tuples(
        result, "quarter", *HEADINGS, "parsed", "payment_lines"
    )
    assert actual == sorted(
        (*key, sum(amounts), len(amounts)) for key, amounts in expected.items()
    )


def test_reconciliation_reports_difference_from_malformed_lines(spark):
    malformed_section = [
        "07-19   AP    0043  INN    07/10/13  07/11/13  ROOM    26.I9",
        "X TOTALS:   26.19",
    ]
    result = reconcile_totals(
        classify_lines(pages(spark, {"2013Q3": SAMPLE_PAGE_LINES + malformed_section}))
    )
    assert collect_sorted_tuples(result, "printed", "damaged_lines", "difference") == [
        (1400, 1, Decimal("26.19"))
    ]


def test_failures_are_isolated_and_only_failed_quarters_are_retried(spark, tmp_path):
    def make_failing_lines(quarter: str):
        lines_by_quarter = {
            "2013Q1": SAMPLE_PAGE_LINES,
            "2013Q2": SAMPLE_PAGE_LINES,
            "2013Q3": SAMPLE_PAGE_LINES,
            "2013Q4": SAMPLE_PAGE_LINES[:1],
        }
        lines = materialize(pages(spark, lines_by_quarter))
        error_expr = F.when(
            F.col("file_name").startswith(quarter), F.raise_error("damaged")
        )
        return lines.withColumn("line_text", error_expr.otherwise(F.col("line_text")))

    status = statements.convert_statements(make_failing_lines("2013Q2"), str(tmp_path))
    assert [status[quarter][:6] for quarter in sorted(status)] == [
        "OK",
        "FAILED",
        "OK",
        "FAILED",
    ]

    status = statements.convert_statements(make_failing_lines("2013Q1"), str(tmp_path))
    assert [status[quarter] for quarter in sorted(status)] == ["OK"] * 3 + [
        "FAILED: no payments"
    ]
    assert read_json(tmp_path / "status.json") == status
    assert statements.read_detail(spark, str(tmp_path)).count() == 3
