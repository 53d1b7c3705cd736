"""Queries for the explorer's search box and drill-down views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.functions.money import total
from outlay.functions.text import contains_any
from outlay.operators.spending import totals_by_label
from outlay.operators.views import member_payments, payments


def search_offices(ledger: DataFrame, query: str) -> DataFrame:
    """Return total spending and year range for member offices whose name contains `query`."""
    return (
        totals_by_label(
            member_payments(ledger.filter(contains_any("organization", query))),
            "office",
        )
        .filter(F.col("year").isNotNull())
        .groupBy("office")
        .agg(
            total("total").alias("total_spending"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def drill_down(
    ledger: DataFrame,
    office: str | None = None,
    year: int | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return payment rows, optionally filtered by office substring, fiscal year and category."""
    # A non-empty category filter is pushed down to the scan. The empty category can only be
    # matched after nulls have been replaced with ''.
    if category:
        ledger = ledger.filter(F.col("category") == category)
    df = payments(ledger)
    if category == "":
        df = df.filter(F.col("category") == "")
    if office is not None:
        df = df.filter(contains_any("organization", office))
    if year is not None:
        df = df.filter(F.col("year") == year)
    return df.select(
        "id",
        "quarter",
        "organization",
        "fiscal_year",
        "program",
        "transaction_date",
        "vendor_name",
        "description",
        "amount",
    )
