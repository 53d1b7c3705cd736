"""Base views of the ledger used by reports.

Every report takes a ledger with string dates and nullable columns, and reads it through one of
these views. They filter before filling nulls, so predicates are pushed down to the Parquet scan.
"""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.periods import label_year
from outlay.functions.text import contains_any
from outlay.schema import DETAIL, MEMBER_KEYWORDS, PERSONNEL


def is_detail() -> Column:
    """Return whether a row is a payment rather than a printed total."""
    return F.col("record_type") == DETAIL


def non_empty(*columns: str) -> Column:
    """Return whether all of the given string columns are non-empty."""
    return reduce(and_, (F.col(name) != "" for name in columns), F.lit(True))


def in_years(years: Iterable[int]) -> Column:
    """Return whether `year` is in `years`. `isin` evaluates the year once, a range check twice."""
    return F.col("year").isin(list(years))


def filled(ledger: DataFrame) -> DataFrame:
    """Fill null strings with '' and amounts with 0; add `year` from the fiscal label if absent."""
    ledger = ledger.fillna("").fillna(0, ["amount"])
    if "year" in ledger.columns:
        return ledger
    return ledger.withColumn("year", label_year("fiscal_year"))


def payments(ledger: DataFrame, *required_cols: str) -> DataFrame:
    """Return payments whose `required_cols` are all non-empty, with nulls replaced by `filled`."""
    return filled(ledger.filter(is_detail() & non_empty(*required_cols)))


def member_payments(ledger: DataFrame, *required_cols: str) -> DataFrame:
    """Return member office payments, with `organization` renamed to `office`."""
    members = ledger.filter(contains_any("program", *MEMBER_KEYWORDS))
    return payments(members, "organization", *required_cols).withColumnRenamed(
        "organization", "office"
    )


def filter_purchases(ledger: DataFrame, *required_cols: str) -> DataFrame:
    """Return non-salary payments to named vendors."""
    return payments(ledger, "vendor_name", *required_cols).filter(
        F.col("category") != PERSONNEL
    )
