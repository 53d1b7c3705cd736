"""Spending by period, category and program."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.columns import prevent_pushdown
from outlay.functions.money import total, sum_if
from outlay.functions.periods import is_quarter, label_year, quarter_year
from outlay.functions.text import blank_to_null, contains_any
from outlay.operators.views import filled, in_years, is_detail, payments
from outlay.schema import (
    ALLOWANCE_KEYWORD,
    DETAIL,
    FRANKED_KEYWORD,
    PERSONNEL,
    REPORT_YEARS,
    TOTAL,
    TRAVEL,
)
from outlay.sources.scratch import materialize

# Two-year legislative terms are numbered so that term 1 begins in 1789.
_TERM_ZERO_YEAR = 1787


def pre_aggregate(ledger: DataFrame, *grouping_sets: Sequence[str]) -> list[DataFrame]:
    """Return one pre-aggregated ledger per grouping set, so that many reports can share one scan.

    Each group of payments becomes one row, with its payment count in `stands_for`. A result can
    replace the ledger in reports that read no other columns and count with `totals_by`.
    """
    columns = sorted({key for keys in grouping_sets for key in keys})
    grouped = payments(ledger).groupingSets(grouping_sets, *columns)
    totals = grouped.agg(total().alias("amount"), F.count("*").alias("stands_for"))
    materialized = materialize(totals).withColumn("record_type", F.lit(DETAIL))
    # Payments have no null strings, so a row's non-null keys identify its grouping set.
    key_mask = F.array(*(F.col(name).isNotNull() for name in columns))
    return [
        materialized.filter(key_mask == F.lit([c in keys for c in columns]))
        for keys in grouping_sets
    ]


def totals_by(df: DataFrame, *keys: str) -> DataFrame:
    """Return the `total` amount and the number of `transactions` per group."""
    count = F.sum("stands_for") if "stands_for" in df.columns else F.count("*")
    return df.groupBy(*keys).agg(total().alias("total"), count.alias("transactions"))


def rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up `totals_by` output to a coarser grain."""
    return [total("total").alias("total"), F.sum("transactions").alias("transactions")]


def totals_by_label(df: DataFrame, *keys: str) -> DataFrame:
    """Return totals by fiscal label and `keys`, deriving `year` per group rather than per row."""
    year = prevent_pushdown(label_year("fiscal_year"))
    return totals_by(df, "fiscal_year", *keys).withColumn("year", year)


def totals_by_year(df: DataFrame, years: Iterable[int] | None, *keys: str) -> DataFrame:
    """Return totals by fiscal year and `keys` for `years`, or for all non-null years if None."""
    year_filter = F.col("year").isNotNull() if years is None else in_years(years)
    return totals_by(df.filter(year_filter), "year", *keys)


def summary(ledger: DataFrame) -> DataFrame:
    """Return one row of summary metrics. An empty office is counted; an empty vendor is not."""
    dimensions = ["quarter", "organization", "vendor_name"]
    # One scan yields the distinct values of all three dimensions; only one is non-null per row.
    breakdowns = (
        payments(ledger)
        .groupingSets([[dimension] for dimension in dimensions], *dimensions)
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("stands_for"))
    )
    return summarize_breakdowns(breakdowns)


def summarize_breakdowns(breakdowns: DataFrame) -> DataFrame:
    """Compute the `summary` metrics from rows each grouped by just one of its three dimensions."""
    is_quarter_row = F.col("quarter").isNotNull()
    return breakdowns.agg(
        F.coalesce(F.sum(F.when(is_quarter_row, F.col("stands_for"))), F.lit(0)).alias(
            "total_records"
        ),
        sum_if(is_quarter_row).alias("total_spending"),
        F.count("organization").alias("total_organizations"),
        F.count(blank_to_null("vendor_name")).alias("total_vendors"),
        F.min(blank_to_null("quarter")).alias("first_quarter"),
        F.max(blank_to_null("quarter")).alias("last_quarter"),
    )


def annual_spending(
    ledger: DataFrame, years: Iterable[int] = REPORT_YEARS
) -> DataFrame:
    """Return the total and payment count per fiscal year, combining all labels for a year."""
    return totals_by_year(payments(ledger), years)


def year_labels(ledger: DataFrame, years: Iterable[int] = REPORT_YEARS) -> DataFrame:
    """Return each raw fiscal label with its parsed year, whether it is in `years`, and totals."""
    in_range = F.coalesce(in_years(years), F.lit(False)).alias("in_range")
    label_totals = totals_by_label(payments(ledger))
    return label_totals.select("fiscal_year", "year", in_range, "total", "transactions")


def category_spending(
    ledger: DataFrame, years: Iterable[int] = REPORT_YEARS
) -> DataFrame:
    """Return the total per fiscal year and category. Category spellings are not normalized."""
    return totals_by_year(payments(ledger, "category"), years, "category").drop(
        "transactions"
    )


def category_totals(ledger: DataFrame) -> DataFrame:
    """Return the total and payment count per category across all years."""
    return totals_by(payments(ledger, "category"), "category")


def program_totals(ledger: DataFrame) -> DataFrame:
    """Return the total and payment count per program across all years."""
    return totals_by(payments(ledger, "program"), "program")


def organization_totals(ledger: DataFrame) -> DataFrame:
    """Return the total and payment count per organization across all years and programs."""
    return totals_by(payments(ledger, "organization"), "organization")


def allowance_totals(ledger: DataFrame) -> DataFrame:
    """Return spending from the members' allowance per organization and raw fiscal label."""
    allowance_payments = payments(
        ledger.filter(contains_any("program", ALLOWANCE_KEYWORD))
    )
    return totals_by(allowance_payments, "organization", "fiscal_year")


def quarterly_spending(ledger: DataFrame) -> DataFrame:
    """Return the total per filing quarter, with salary, travel and franked mail subtotals."""
    category = F.col("category")
    return (
        totals_by(payments(ledger), "quarter", "category")
        .groupBy("quarter")
        .agg(
            *rollup_aggregates(),
            sum_if(category == PERSONNEL, "total").alias("personnel"),
            sum_if(category == TRAVEL, "total").alias("travel"),
            sum_if(contains_any(category, FRANKED_KEYWORD), "total").alias(
                "franked_mail"
            ),
        )
    )


def control_totals(ledger: DataFrame, *keys: str) -> DataFrame:
    """Return the row count (all record types), payment count and payment total per group."""
    return (
        filled(ledger)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_detail()).alias("detail_records"),
            sum_if(is_detail()).alias("total_spending"),
        )
    )


def personnel_split(ledger: DataFrame) -> DataFrame:
    """Split each filing quarter's spending into salary and non-salary, which includes benefits."""
    personnel = F.col("personnel")
    total_spending = F.col("total")
    return quarterly_spending(ledger).select(
        "quarter",
        "personnel",
        (total_spending - personnel).cast(TOTAL).alias("non_personnel"),
        F.try_divide(personnel.cast("double"), total_spending.cast("double")).alias(
            "personnel_share"
        ),
    )


def category_trend(
    ledger: DataFrame,
    keyword: str = FRANKED_KEYWORD,
    years: Iterable[int] = REPORT_YEARS,
) -> DataFrame:
    """Return yearly spending and distinct office counts for categories containing `keyword`."""
    matched = payments(ledger.filter(contains_any("category", keyword))).filter(
        in_years(years)
    )
    by_office = totals_by(matched, "year", "organization")
    office_count = F.count(blank_to_null("organization")).alias("offices")
    return by_office.groupBy("year").agg(*rollup_aggregates(), office_count)


def rollup(ledger: DataFrame, years: Iterable[int] = REPORT_YEARS) -> DataFrame:
    """Roll up totals and distinct vendors overall (level 0) and by year, program, category (1-3)."""
    keys = ["year", "program", "category"]
    # Pre-aggregate per vendor at the finest grain before the rollup expands rows to four levels.
    by_vendor = totals_by(
        payments(ledger).filter(in_years(years)), *keys, "vendor_name"
    )
    rolled_up = by_vendor.rollup(*keys).agg(
        (len(keys) - F.bit_count(F.grouping_id())).alias("level"),
        *rollup_aggregates(),
        F.count_distinct(blank_to_null("vendor_name")).alias("vendors"),
    )
    return rolled_up.select("level", *keys, "total", "transactions", "vendors")


def year_restatements(
    ledger: DataFrame, years: Iterable[int] = REPORT_YEARS
) -> DataFrame:
    """Return the amount posted per fiscal year and filing quarter, with the year's running total."""
    posted = totals_by_year(payments(ledger).filter(is_quarter()), years, "quarter")
    running_window = Window.partitionBy("year").orderBy("quarter")
    return posted.select(
        "year",
        "quarter",
        F.col("total").alias("posted"),
        "transactions",
        F.sum("total").over(running_window).cast(TOTAL).alias("total_to_date"),
        (quarter_year() - F.col("year")).alias("years_late"),
    )


def session_spending(ledger: DataFrame) -> DataFrame:
    """Return spending per organization, two-year term and session, based on the filing quarter."""
    org_payments = payments(ledger, "organization").filter(is_quarter())
    year_offset = quarter_year() - _TERM_ZERO_YEAR
    term = F.floor(year_offset / 2).cast("int")
    session = F.pmod(year_offset, F.lit(2)) + 1
    sessions = (
        totals_by(org_payments, "organization", "quarter")
        .withColumns({"term": term, "session": session})
        # Each key has at most eight rows here; the aggregation and window share this shuffle.
        .repartition("organization", "term")
        .groupBy("organization", "term", "session")
        .agg(*rollup_aggregates(), F.count("*").alias("quarters"))
    )
    term_total = F.sum("total").over(Window.partitionBy("organization", "term"))
    return sessions.withColumn("term_total", term_total.cast(TOTAL))
