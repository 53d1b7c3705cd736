"""Tests for operators called with arguments that the built-in queries do not use."""

import pytest

from outlay.operators import explorer, spending
from outlay.operators.ordering import ranked
from outlay.sources.tables import read_ledger
from tests.helpers import make_df, make_ledger_df, collect_sorted_tuples


@pytest.mark.parametrize(
    "filters, ids",
    [
        ({}, [1, 2, 3, 4]),
        ({"category": ""}, [2, 3]),
        ({"office": "100%"}, [4]),
        ({"office": "doe", "year": 2021}, [3]),
    ],
)
def test_each_drill_down_filter_is_optional(spark, filters, ids):
    ledger = make_ledger_df(
        spark,
        {},
        {"category": None},
        {"category": "", "fiscal_year": "LY2021"},
        {"organization": "100% BUREAU"},
        {"record_type": "SUBTOTAL"},
    )
    assert [
        key
        for (key,) in collect_sorted_tuples(
            explorer.drill_down(ledger, **filters), "id"
        )
    ] == ids


def test_ranks_are_consecutive_across_buckets_signs_and_ties(spark):
    totals = [
        (10**9, "a"),
        (1001, "b"),
        (1000, "c"),
        (1000, "d"),
        (0, "e"),
        (-1, "f"),
        (-500, "g"),
    ]
    ranked_df = ranked(
        make_df(spark, totals[::-1], "total long, name string"), "total", "name"
    )
    assert collect_sorted_tuples(ranked_df) == [
        (position, *row) for position, row in enumerate(totals, 1)
    ]


@pytest.mark.parametrize(
    "report",
    [spending.annual_spending, spending.quarterly_spending, spending.category_totals],
)
def test_pre_aggregated_ledger_produces_same_report(spark, awkward_tables, report):
    ledger = read_ledger(spark, awkward_tables)
    pre_aggregated, _ = spending.pre_aggregate(
        ledger, ["quarter", "fiscal_year", "category"], ["quarter"]
    )
    assert collect_sorted_tuples(report(pre_aggregated)) == collect_sorted_tuples(
        report(ledger)
    )
