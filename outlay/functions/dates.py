"""Parsers for the date formats used in filings.

Each format is matched by regex and rearranged to year-month-day before the cast, so results do
not depend on the session's locale, parser policy or ANSI mode. Arguments must already be trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from outlay.functions.columns import as_column

_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
# Two-digit years at or above the pivot map to the 1900s.
_TWO_DIGIT_YEAR_PIVOT = "69"


def iso_date(text: Column | str) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null for other formats and invalid dates."""
    text = as_column(text)
    return F.when(text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), text).try_cast("date")


def official_date(text: Column) -> Column:
    """Parse a date formatted as `5-Jan-16`, `05-JAN-2016`, `1/5/2016`, `1/5/16` or `2016-1-5`."""
    dash_parts = _split_date_parts(text, "-")
    slash_parts = _split_date_parts(text, "/")
    month_number = F.find_in_set(F.upper(dash_parts[1]), F.lit(_MONTHS)).cast("string")
    year_pattern = r"(?:\d\d|(?!0000)\d{4})\z"
    return (
        F.when(
            text.rlike(r"^\d\d?-[A-Za-z]{3}-" + year_pattern),
            _join_date_parts(dash_parts[2], month_number, dash_parts[0]),
        )
        .when(
            text.rlike(r"^\d\d?/\d\d?/" + year_pattern),
            _join_date_parts(slash_parts[2], slash_parts[0], slash_parts[1]),
        )
        .when(text.rlike(r"^(?!0000)\d{4}-\d\d?-\d\d?\z"), text)
        .try_cast("date")
    )


def legacy_date(text: Column, label: Column) -> Column:
    """Parse a date formatted as `10/01/13`, or as `10-15` when `label` is a four-digit year."""
    slash_parts = _split_date_parts(text, "/")
    use_label_year = text.rlike(r"^\d\d?-\d\d?\z") & label.rlike(r"^(?!0000)\d{4}\z")
    return (
        F.when(
            text.rlike(r"^\d\d?/\d\d?/\d\d\z"),
            _join_date_parts(slash_parts[2], slash_parts[0], slash_parts[1]),
        )
        .when(use_label_year, F.concat_ws("-", label, text))
        .try_cast("date")
    )


def date_or_text(parsed_date: Column, text: Column) -> Column:
    """Format the date as YYYY-MM-DD, falling back to the original text if parsing failed."""
    return F.coalesce(parsed_date.cast("string"), text)


def _split_date_parts(text: Column, separator: str) -> list[Column]:
    first, first_two, last = (
        F.substring_index(text, separator, count) for count in (1, 2, -1)
    )
    return [first, F.substring_index(first_two, separator, -1), last]


def _join_date_parts(year: Column, month: Column, day: Column) -> Column:
    century = (
        F.when(F.length(year) == 4, "")
        .when(year >= _TWO_DIGIT_YEAR_PIVOT, "19")
        .otherwise("20")
    )
    return F.concat_ws("-", F.concat(century, year), month, day)
