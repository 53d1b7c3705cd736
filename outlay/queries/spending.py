"""Spending queries by period, category and program."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import explorer, restating, sketches, spending
from outlay.operators.ordering import ranked, rank_top_n
from outlay.plans.publish import publish_category_spending
from outlay.sources.scratch import materialize, create_scratch_folder
from outlay.sources.tables import read_ledger, read_table


def spending_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return summary metrics for payments, spending, offices, vendors and quarters covered."""
    return spending.summary(read_ledger(spark, tables))


def annual_spending(spark: SparkSession, tables: str) -> DataFrame:
    """Return total spending and payment count per fiscal year."""
    return spending.annual_spending(read_ledger(spark, tables))


def normalize_year_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return each raw fiscal year label with its normalized year and total amount."""
    return spending.year_labels(read_ledger(spark, tables))


def category_spending(spark: SparkSession, tables: str) -> DataFrame:
    """Return spending per fiscal year and category, and publish it as a JSON document."""
    totals = materialize(spending.category_spending(read_ledger(spark, tables)))
    publish_category_spending(totals, create_scratch_folder(spark, "site"))
    return totals


def quarterly_spending(spark: SparkSession, tables: str) -> DataFrame:
    """Return spending per filing quarter, with salary, travel and franked mail subtotals."""
    return spending.quarterly_spending(read_ledger(spark, tables))


def category_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all categories by total spending."""
    totals = materialize(spending.category_totals(read_ledger(spark, tables)))
    return ranked(totals, "total", "category")


def program_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return total spending and payment count per budget program."""
    return spending.program_totals(read_ledger(spark, tables))


def top_organizations(spark: SparkSession, tables: str, limit: int = 50) -> DataFrame:
    """Return the top organizations by spending, including those that are not member offices."""
    totals = spending.organization_totals(read_ledger(spark, tables))
    return rank_top_n(totals, limit, "total", "organization")


def top_allowance_years(
    spark: SparkSession, tables: str, limit: int = 100
) -> DataFrame:
    """Return the top (office, fiscal year label) pairs by members' allowance spending."""
    totals = spending.allowance_totals(read_ledger(spark, tables))
    return rank_top_n(totals, limit, "total", "organization", "fiscal_year")


def personnel_split(spark: SparkSession, tables: str) -> DataFrame:
    """Return salary and non-salary spending per filing quarter."""
    return spending.personnel_split(read_ledger(spark, tables))


def franked_mail_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Return franked mail spending per fiscal year, across all offices."""
    return spending.category_trend(read_ledger(spark, tables))


def spending_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up spending by year, program and category, including the grand total."""
    return spending.rollup(read_ledger(spark, tables))


def year_restatements(spark: SparkSession, tables: str) -> DataFrame:
    """Return the change in each fiscal year's total between filings due to late postings."""
    return spending.year_restatements(read_ledger(spark, tables))


def session_spending(spark: SparkSession, tables: str) -> DataFrame:
    """Return spending per office, legislative term and session."""
    return spending.session_spending(read_ledger(spark, tables))


def inflation_adjusted_spending(spark: SparkSession, tables: str) -> DataFrame:
    """Return quarterly spending per category, adjusted to the latest available price index."""
    price_index = read_table(spark, tables, "price_index")
    return restating.adjust_for_inflation(read_ledger(spark, tables), price_index)


def accrue_service_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Return monthly cost per category, prorating each payment over its service period."""
    return restating.accrue_service_periods(read_ledger(spark, tables))


def approx_amount_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return approximate payment amount quantiles per fiscal year and category."""
    return sketches.estimate_amount_quantiles(read_ledger(spark, tables))


def drill_down_transactions(
    spark: SparkSession,
    tables: str,
    office: str | None = "ar",
    year: int | None = 2023,
    category: str | None = "TRAVEL",
) -> DataFrame:
    """Return the individual payments matching the filters. Filters set to None are ignored."""
    return explorer.drill_down(read_ledger(spark, tables), office, year, category)
