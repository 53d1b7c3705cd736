"""Column expressions that parse CSV records into cells.

Spark's CSV reader binds columns by position, assumes one header for all files and reads both empty
and missing cells as null. Filings need binding by name, per-file headers and a distinction between
empty and missing cells, so their records are parsed here.

A quoted cell may contain line breaks, but only if it is closed right before a comma or a line end.
Otherwise the record is malformed and ends on the line where the cell opens, so that a truncated
record cannot consume the records after it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from outlay.functions.columns import as_column

# The quantifiers are possessive, so long cells are matched without backtracking or recursion.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT})?+[^,]*+'
_CELL_IN_FILE = rf'(?>"{_QUOTED_TEXT}"(?:(?=,)|\r?(?=\n|\z))|"[^\n]*+|[^,\n]*+)'
_WELL_FORMED_CELL = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,]*+)'
_UNCLOSED_QUOTE_AT_END = rf'(?:{_WELL_FORMED_CELL},)*+"{_QUOTED_TEXT}\z'


def split_records(content: Column) -> Column:
    """Split a file's content into records, decoded as Latin-1 to preserve every byte."""
    record_pattern = (
        rf"(?!\z)((?:\A\xEF\xBB\xBF)?{_CELL_IN_FILE}(?:,{_CELL_IN_FILE})*+)\n?"
    )
    return F.regexp_extract_all(
        F.decode(content, "ISO-8859-1"), F.lit(record_pattern), 1
    )


def decode_utf8(raw: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(as_column(raw).cast("string"))


def split_cells(record: Column) -> Column:
    """Split a record into unquoted cell values. A quote is special only at the start of a cell."""
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1
    )
    unquoted = F.transform(raw_cells, _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def _unquote(cell: Column) -> Column:
    inner = F.regexp_replace(cell, f'^"({_QUOTED_TEXT})"?', "$1")
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def is_malformed(raw: Column | str) -> Column:
    """Check for a quoted cell that is not closed right before a comma or the end of the record."""
    record = decode_utf8(raw)
    valid_pattern = rf"^\x{{FEFF}}?+(?:{_WELL_FORMED_CELL},)*+{_WELL_FORMED_CELL}\z"
    return record.contains('"') & ~record.rlike(valid_pattern)


def quote_state_flags(line: Column) -> dict[str, Column]:
    """Return flags that describe how a physical line changes the CSV quote state.

    `opens`: parsed as the start of a record, the line ends inside a quoted cell. The other flags
    assume a cell is already open. `decides`: the line has an unescaped quote, which ends the cell
    or makes it malformed. `closes`: that quote ends it validly. `reopens`: another is left open.
    """
    patterns = {
        "decides": f'^{_QUOTED_TEXT}"',
        "opens": f"^{_UNCLOSED_QUOTE_AT_END}",
        "closes": rf'^{_QUOTED_TEXT}"(?:,|\r?\z)',
        "reopens": f'^{_QUOTED_TEXT}",{_UNCLOSED_QUOTE_AT_END}',
    }
    return {
        name: line.contains('"') & line.rlike(pattern)
        for name, pattern in patterns.items()
    }
