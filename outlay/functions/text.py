"""Trimming, case folding and searching of text cells."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _SPACE_CODES))


def strip(cell: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Null becomes ''."""
    return F.btrim(F.coalesce(cell, F.lit("")), F.lit(WHITE_SPACE))


def strip_quotes(cell: Column | str) -> Column:
    """Apply `strip`, then remove outer quotes. Whitespace inside the quotes is preserved."""
    return F.btrim(strip(cell), F.lit('"'))


def blank_to_null(text: Column | str) -> Column:
    """Replace '' with null so that aggregates such as count, min and max ignore it."""
    return F.nullif(text, F.lit(""))


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
    return F.when(is_ascii, F.upper(text)).otherwise(translated)


def collapse_separators(text: Column | str, separators: str) -> Column:
    """Replace each run of `separators` with a single space and trim the result."""
    return F.trim(F.regexp_replace(text, f"[{re.escape(separators)}]+", " "))


def contains_any(text: Column | str, *keywords: str) -> Column:
    """Check whether the text contains any keyword as a literal substring, ignoring ASCII case."""
    return F.rlike(
        text, F.lit("(?i)" + "|".join(re.escape(keyword) for keyword in keywords))
    )
