"""Parsing and exact decimal arithmetic for monetary amounts."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from outlay.functions.columns import as_column
from outlay.functions.text import strip
from outlay.schema import MONEY, TOTAL

_NUMBER = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_PLAIN_NUMBER = r"^-?\d++\.?\d*+\z"
# Matches zero with any exponent, and numbers like 1e-999999999, whose rounding would stall a task.
_ZERO_OR_UNDERFLOW = r"^(?:[+-]?[0.]++[eE].*|[^eE]++[eE]-0*+\d{6,})\z"
_INTEGER_DECIMAL_TYPE = "decimal(37,0)"


def parse_amount(cell: Column | str, decoration: str = ",$") -> Column:
    """Parse an amount to two decimal places, returning null for blank or non-numeric cells.

    Characters in `decoration` are ignored, and accounting notation `(x)` is parsed as `-x`.
    """
    cell = as_column(cell)
    cleaned = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), decoration, strip(cell)
    )
    signed = strip(F.regexp_replace(cleaned, r"(?s)^\((.*)\)\z", "-$1"))
    number = F.regexp_replace(
        F.regexp_extract(signed, _NUMBER, 0), _ZERO_OR_UNDERFLOW, "0"
    )
    return F.when(cell.rlike(_PLAIN_NUMBER), cell).otherwise(number).try_cast(MONEY)


def or_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str = "amount") -> Column:
    """Return the exact sum of an amount column, or 0 if there are no rows."""
    return or_zero(F.sum(amount)).cast(TOTAL)


def sum_if(condition: Column, amount: str = "amount") -> Column:
    """Return the exact sum over the rows matching `condition`, or 0 if none match."""
    return total(F.when(condition, F.col(amount)))


def cents(amount: str) -> Column:
    """Convert a single amount to integer cents."""
    return (F.col(amount) * 100).cast("long")


def cents_to_dollars(amount_cents: Column) -> Column:
    """Convert integer cents to a decimal dollar amount."""
    return (
        amount_cents.cast("decimal(30,0)") * F.lit("0.01").cast("decimal(2,2)")
    ).cast(TOTAL)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide and round half away from zero, returning null unless the denominator is positive.

    Both operands may have up to two decimal places. Integer division avoids double rounding:
    Spark's decimal division already rounds, and rounding again can be off in the last digit.
    """
    dividend = (F.abs(numerator) * F.lit(10 ** (scale + 2))).cast(_INTEGER_DECIMAL_TYPE)
    divisor = F.when(denominator > 0, denominator * 100).cast(_INTEGER_DECIMAL_TYPE)
    remainder = dividend % divisor
    quotient = ((dividend - remainder) / divisor).cast("decimal(30,0)")
    quotient = F.when(remainder + remainder >= divisor, quotient + 1).otherwise(
        quotient
    )
    unit = F.lit(f"1e-{scale}").cast(f"decimal({scale + 1},{scale})")
    return (quotient * F.signum(numerator).cast("decimal(1,0)") * unit).cast(
        f"decimal(28,{scale})"
    )
