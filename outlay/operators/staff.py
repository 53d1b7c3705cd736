"""Workforce metrics derived from salary payments.

Window partitions and broadcasts have one row per quarter or year, which bounds their size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.money import total
from outlay.functions.names import name_key
from outlay.functions.periods import is_quarter, quarter_number, quarter_year
from outlay.operators.joins import pair_join
from outlay.operators.ordering import largest
from outlay.operators.views import non_empty, payments
from outlay.schema import PERSONNEL
from outlay.sources.scratch import materialize


def is_salary() -> Column:
    """Return whether a payment is a salary with a named payee, an office and a valid quarter."""
    has_name = F.col("vendor_name").rlike("[^ ,.]")
    return (
        (F.col("category") == PERSONNEL)
        & is_quarter()
        & has_name
        & non_empty("organization")
    )


def get_salary_payments(ledger: DataFrame) -> DataFrame:
    """Return salary payments with `person`, `office` and the filing quarter's calendar `year`."""
    return (
        payments(ledger.filter(is_salary()))
        .withColumnRenamed("organization", "office")
        .withColumns({"person": name_key("vendor_name"), "year": quarter_year()})
    )


def annual_pay(ledger: DataFrame) -> DataFrame:
    """Return each person's annual pay across offices, with their highest-paid office and title."""
    quarter_bit = F.call_function("shiftleft", F.lit(1), quarter_number() % 4)
    pay_by_role = (
        get_salary_payments(ledger)
        .groupBy("person", "year", "office", "description")
        .agg(total().alias("pay"), F.bit_or(quarter_bit).alias("quarter_bits"))
    )
    main_role = largest("pay", "office", "description")
    pay_by_year = pay_by_role.groupBy("person", "year").agg(
        total("pay").alias("pay"),
        F.count_distinct("office").alias("offices"),
        F.bit_count(F.bit_or("quarter_bits")).cast("long").alias("quarters"),
        main_role["office"].alias("main_office"),
        main_role["description"].alias("main_title"),
    )
    prior_year_window = (
        Window.partitionBy("person").orderBy("year").rangeBetween(-1, -1)
    )
    return pay_by_year.withColumn("previous_pay", F.max("pay").over(prior_year_window))


def turnover(ledger: DataFrame) -> DataFrame:
    """Return headcount, joiners and leavers per office and year.

    Joiners and leavers are null when the office has no payroll in the comparison year.
    """
    roster = get_salary_payments(ledger).select("person", "office", "year").distinct()
    office_counts = (
        _with_adjacent_period_flags(roster, ["person", "office"], "year")
        .groupBy("office", "year")
        .agg(
            F.count("*").alias("headcount"),
            F.count_if(~F.col("has_before")).alias("joiners"),
            F.count_if(~F.col("has_after")).alias("leavers"),
        )
    )
    leavers = F.when(F.col("has_after"), F.col("leavers"))
    return _with_adjacent_period_flags(office_counts, ["office"], "year").select(
        "office",
        "year",
        "headcount",
        F.when(F.col("has_before"), F.col("joiners")).alias("joiners"),
        leavers.alias("leavers"),
        (leavers / F.col("headcount")).alias("turnover"),
    )


def find_employment_spells(ledger: DataFrame) -> DataFrame:
    """Find runs of consecutive quarters in which an office pays a person (gaps and islands).

    Quarters with no payroll data at all are skipped, so a missing filing does not end a spell.
    """
    pay = materialize(_quarterly_pay(ledger))
    payroll_quarters = (
        pay.select("quarter")
        .distinct()
        .withColumn("age", F.row_number().over(Window.orderBy(F.desc("quarter"))))
    )
    quarters_served = F.row_number().over(
        Window.partitionBy("person", "office").orderBy("quarter")
    )
    return (
        pay.join(F.broadcast(payroll_quarters), "quarter")
        .withColumn("spell", F.col("age") + quarters_served)
        .groupBy("person", "office", "spell")
        .agg(
            F.min("quarter").alias("first_quarter"),
            F.max("quarter").alias("last_quarter"),
            F.count("*").alias("quarters"),
            total("pay").alias("pay"),
            (F.min("age") == 1).alias("ongoing"),
        )
        .drop("spell")
    )


def find_office_moves(ledger: DataFrame) -> DataFrame:
    """Find people who leave one office and join another in the next calendar quarter.

    Inputs are filtered to departures and arrivals before the join, so no joined rows are discarded.
    """
    pay = _quarterly_pay(ledger).withColumn("number", quarter_number())
    is_departure = ~F.col("has_after")
    is_arrival = ~F.col("has_before")
    flagged = _with_adjacent_period_flags(pay, ["person", "office"], "number")
    transitions = materialize(flagged.filter(is_departure | is_arrival))
    departures = transitions.filter(is_departure).select(
        "person",
        (F.col("number") + 1).alias("number"),
        F.col("office").alias("from_office"),
        F.col("pay").alias("pay_before"),
    )
    arrivals = transitions.filter(is_arrival).select(
        "person",
        "number",
        "quarter",
        F.col("office").alias("to_office"),
        F.col("pay").alias("pay_after"),
    )
    return pair_join(departures, arrivals, ["person", "number"]).select(
        "person", "quarter", "from_office", "to_office", "pay_before", "pay_after"
    )


def _quarterly_pay(ledger: DataFrame) -> DataFrame:
    return (
        get_salary_payments(ledger)
        .groupBy("person", "office", "quarter")
        .agg(total().alias("pay"))
    )


def _with_adjacent_period_flags(
    df: DataFrame, keys: list[str], period_col: str
) -> DataFrame:
    """Flag whether each row's group also has a row in the previous period and in the next."""
    window = Window.partitionBy(*keys).orderBy(period_col)
    current_period = F.col(period_col)
    return df.withColumns(
        {
            "has_before": F.lag(period_col).over(window).eqNullSafe(current_period - 1),
            "has_after": F.lead(period_col).over(window).eqNullSafe(current_period + 1),
        }
    )
