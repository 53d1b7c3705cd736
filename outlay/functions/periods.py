"""Fiscal-year labels and filing quarters, which are independent as rows can be filed years late."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of quarters with a four-digit year; bounds the size of any table keyed by a valid quarter.
CALENDAR_QUARTERS = 40_000

_YEAR_PREFIX = r"^(\d{4})\p{IsWhite_Space}+"


def extract_label_year(label: Column | str) -> Column:
    """Extract the first four consecutive digits of a label as a string, or null if absent."""
    return F.get(F.regexp_extract_all(label, F.lit(r"\d{4}"), 0), 0)


def label_year(label: Column | str) -> Column:
    """Parse a label's year as an integer: 2023 for `FY2023` and `LY2023`, null for `FY23`."""
    return extract_label_year(label).cast("int")


def year_prefix(office: Column | str) -> Column:
    """Extract the year prefix of an office name such as `2016 HON. A B`, or '' if absent."""
    return F.regexp_extract(office, _YEAR_PREFIX, 1)


def without_year_prefix(office: Column | str) -> Column:
    """Strip the year prefix from an office name to get a key that is stable across years."""
    return F.regexp_replace(office, _YEAR_PREFIX, "")


def official_quarter(file_name: Column | str) -> Column:
    """Extract the quarter prefix of an official file name, or '' if absent."""
    return F.regexp_extract(file_name, r"^\d{4}Q\d", 0)


def legacy_quarter(file_name: Column | str) -> Column:
    """Extract the quarter (the first six characters) from a legacy file name."""
    return F.substring(file_name, 1, 6)


def is_quarter(quarter: Column | str = "quarter") -> Column:
    """Check whether the value is a valid calendar quarter, YYYYQ1 to YYYYQ4."""
    return F.rlike(quarter, F.lit(r"^\d{4}Q[1-4]\z"))


def quarter_year(quarter: Column | str = "quarter") -> Column:
    """Return the calendar year of a valid quarter."""
    return F.substring(quarter, 1, 4).try_cast("int")


def quarter_number(quarter: Column | str = "quarter") -> Column:
    """Convert a valid quarter to a sequential index, so consecutive quarters differ by one."""
    return quarter_year(quarter) * 4 + F.substring(quarter, 6, 1).try_cast("int") - 1


def quarter_name(index: Column) -> Column:
    """Format a quarter index as YYYYQn. This is the inverse of `quarter_number`."""
    return F.format_string("%04dQ%d", F.floor(index / 4), index % 4 + 1)
