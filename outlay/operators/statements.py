"""Parse payments from the page text of printed statements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.columns import prevent_pushdown
from outlay.functions.money import parse_amount, sum_if
from outlay.functions.periods import legacy_quarter
from outlay.functions.text import strip
from outlay.operators.ordering import forward_fill
from outlay.schema import TOTAL

HEADINGS = ("office", "year_label", "category")
# The cells of a payment line from left to right. Salary lines have only the last five.
PAYMENT_CELLS = (
    "date_text",
    "transcode",
    "recordid",
    "payee",
    "start_date",
    "end_date",
    "purpose",
    "amount",
)
_SALARY_CELLS = 5
_OFFICE_HEADING = r"(?s)^((?:FISCAL YEAR )?\d{4}) (.+)\z"
_PRINTED_AMOUNT = r"^-?[\d,]+\.\d\d\z"
_TOTALS_MARKER = "TOTALS:"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return each non-blank line with its `cells`, its `kind` and the headings it falls under.

    `kind` is heading, payment, total or unparsed. Headings are forward-filled across pages but not
    across files, and a new office heading resets the category.
    """
    filled_lines = forward_fill(
        _with_headings(lines), ["file_name"], "line_id", HEADINGS
    )
    first_cell = F.col("cells")[0]
    cell_count = F.size("cells")
    is_payment = cell_count.isin(
        _SALARY_CELLS, len(PAYMENT_CELLS)
    ) & _cell_from_end().rlike(_PRINTED_AMOUNT)
    kind = (
        F.when(F.col("is_heading"), "heading")
        .when(is_payment, "payment")
        .when((cell_count == 2) & first_cell.endswith(_TOTALS_MARKER), "total")
        .otherwise("unparsed")
    )
    return (
        filled_lines.fillna("", HEADINGS)
        .withColumn("cells", prevent_pushdown(_split_cells()))
        .filter(first_cell != "")
        .withColumns({"kind": kind, "quarter": legacy_quarter("file_name")})
    )


def payment_lines(classified_lines: DataFrame) -> DataFrame:
    """Return one row per payment line, with its cells as string columns."""
    cells = [
        F.coalesce(_cell_from_end(len(PAYMENT_CELLS) - index), F.lit("")).alias(name)
        for index, name in enumerate(PAYMENT_CELLS)
    ]
    payments = classified_lines.filter(F.col("kind") == "payment")
    return payments.select("line_id", "quarter", *HEADINGS, *cells)


def extract_total_lines(classified_lines: DataFrame) -> DataFrame:
    """Return the printed category totals, parsing the category from the total line itself."""
    category = F.regexp_replace(F.col("cells")[0], rf" ?{_TOTALS_MARKER}\z", "")
    return classified_lines.filter(F.col("kind") == "total").select(
        "line_id",
        "quarter",
        "office",
        "year_label",
        category.alias("category"),
        _cell_from_end().alias("amount"),
    )


def reconcile_totals(classified_lines: DataFrame) -> DataFrame:
    """Reconcile parsed payments with the printed total, if any, per quarter and set of headings.

    A difference indicates a misprinted total, or amounts missed when the statement is loaded.
    `damaged_lines` counts unparsed lines ending in an amount-like value; check those first.
    """
    kind, last_cell = F.col("kind"), _cell_from_end()
    is_malformed = (kind == "unparsed") & last_cell.rlike(r"\d\.\w\w\z")
    return (
        classified_lines.filter(kind.isin("payment", "total") | is_malformed)
        .withColumn("amount", parse_amount(last_cell))
        .groupBy("quarter", *HEADINGS)
        .agg(
            F.sum(F.when(kind == "total", F.col("amount"))).alias("printed"),
            sum_if(kind == "payment").alias("parsed"),
            F.count_if(kind == "payment").alias("payment_lines"),
            F.count_if(kind == "unparsed").alias("damaged_lines"),
        )
        .withColumn("difference", (F.col("printed") - F.col("parsed")).cast(TOTAL))
    )


def extract_unparsed_lines(classified_lines: DataFrame) -> DataFrame:
    """Return the lines that could not be parsed, with their raw text."""
    unparsed = classified_lines.filter(F.col("kind") == "unparsed")
    return unparsed.select("line_id", "quarter", "file_name", "line_text")


def _with_headings(lines: DataFrame) -> DataFrame:
    """Add heading columns, populated on the lines that set them and null elsewhere."""
    # Most lines clearly have multiple cells, so skip splitting them before the shuffle.
    cells = F.when(~F.col("line_text").rlike(r"(?U)[^\s.]  +[^\s.]"), _split_cells())
    text = F.when(F.size("cells") == 1, F.col("cells")[0])
    is_office = text.rlike(_OFFICE_HEADING)
    is_category = text.endswith(":")
    headings = {
        "office": F.when(is_office, F.regexp_extract(text, _OFFICE_HEADING, 2)),
        "year_label": F.when(is_office, F.regexp_extract(text, _OFFICE_HEADING, 1)),
        "category": F.when(is_office, "").when(
            is_category, F.left(text, F.length(text) - 1)
        ),
        "is_heading": is_office | is_category,
    }
    return lines.withColumn("cells", cells).withColumns(headings).drop("cells")


def _split_cells() -> Column:
    return F.split(strip(F.regexp_replace("line_text", r"\.{3,}", "")), " {2,}")


def _cell_from_end(offset: int = 1) -> Column:
    return F.try_element_at("cells", F.lit(-offset))
