"""Inflation adjustment and monthly accruals for comparing spending over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.dates import iso_date
from outlay.functions.money import cents, cents_to_dollars
from outlay.functions.periods import CALENDAR_QUARTERS, is_quarter, quarter_number
from outlay.operators.spending import totals_by
from outlay.operators.views import payments


def adjust_for_inflation(ledger: DataFrame, price_index: DataFrame) -> DataFrame:
    """Return quarterly category totals in constant prices, based on the index's latest quarter.

    Quarters without an index value are forward-filled from the most recent earlier one.
    """
    window = Window.orderBy("quarter")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    index = price_index.filter(is_quarter() & (F.col("index_value") > 0)).select(
        F.col("quarter").alias("index_quarter"),
        F.col("index_value").cast("double").alias("level"),
        F.last("index_value").over(full_window).cast("double").alias("base"),
        F.lead(quarter_number(), default=CALENDAR_QUARTERS)
        .over(window)
        .alias("superseded"),
    )
    # One row per quarter in which a value is effective, so the calendar bounds the broadcast size.
    effective_quarters = F.sequence(
        quarter_number("index_quarter"), F.col("superseded") - 1
    )
    index_by_quarter = index.withColumn("number", F.explode(effective_quarters))
    totals = totals_by(
        payments(ledger, "category").filter(is_quarter()), "quarter", "category"
    )
    real_total = F.col("total") * F.col("base") / F.col("level")
    return (
        totals.withColumn("number", quarter_number())
        .join(F.broadcast(index_by_quarter), "number", "left")
        .select(
            "quarter",
            "category",
            "total",
            "index_quarter",
            real_total.alias("real_total"),
        )
    )


def accrue_service_periods(ledger: DataFrame) -> DataFrame:
    """Return monthly cost per category, prorating each payment by day over its service period.

    Each month accrues the increase in the payment's rounded cumulative cost, so no cents are lost.
    Months are exploded and aggregated map-side; only the monthly sums are shuffled.
    """
    start = F.col("start")
    end = F.col("end")
    month = F.col("month")
    periods = payments(ledger).select(
        "category",
        cents("amount").alias("cents"),
        iso_date("start_date").alias("start"),
        iso_date("end_date").alias("end"),
    )
    months_spanned = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    month_offsets = F.when(start <= end, F.sequence(F.lit(0), months_spanned))
    months = periods.withColumn("step", F.explode(month_offsets)).withColumns(
        {
            "month": F.add_months(F.trunc(start, "month"), "step"),
            "days": F.datediff(end, start) + 1,
        }
    )
    days_before = F.datediff(F.greatest(month, start), start)
    days_through = F.datediff(F.least(F.last_day(month), end), start) + 1
    accrual = _prorate_cents(days_through) - _prorate_cents(days_before)
    return months.groupBy("month", "category").agg(
        cents_to_dollars(F.sum(accrual.cast("decimal(18,0)"))).alias("accrued"),
        F.count("*").alias("payments"),
    )


def _prorate_cents(elapsed_days: Column) -> Column:
    """Compute `cents * elapsed_days / days`, rounded half away from zero, without long overflow."""
    abs_cents = F.abs("cents")
    days = F.col("days").cast("long")
    quotient_part = F.call_function("div", abs_cents, days) * elapsed_days
    remainder_part = F.call_function(
        "div", abs_cents % days * elapsed_days * 2 + days, days * 2
    )
    return (quotient_part + remainder_part) * F.signum("cents").cast("long")
