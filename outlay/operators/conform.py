"""Conform raw filing cells to the ledger schema. None of these transformations shuffle."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.dates import date_or_text, iso_date, legacy_date, official_date
from outlay.functions.money import or_zero, parse_amount
from outlay.functions.periods import (
    extract_label_year,
    label_year,
    legacy_quarter,
    official_quarter,
    without_year_prefix,
    year_prefix,
)
from outlay.functions.text import strip, strip_quotes
from outlay.layouts import LEGACY, OFFICIAL, Feed
from outlay.schema import (
    CODE_FIELDS,
    DATE_FIELDS,
    DETAIL,
    FIELDS,
    LEGACY_PROGRAM,
    LEGACY_SOURCE,
)

# Source-to-ledger mappings for the columns whose names differ.
_OFFICIAL_FIELDS = {
    "sort_subtotal_description": "category",
    "sort_sequence": "record_type",
    "perform_start_dt": "start_date",
    "perform_end_dt": "end_date",
}
_LEGACY_FIELDS = {
    "office": "organization",
    "year_label": "fiscal_year",
    "date_text": "transaction_date",
    "recordid": "document",
    "payee": "vendor_name",
    "purpose": "description",
}


def conform_official(cells: DataFrame) -> DataFrame:
    """Drop blank official rows and conform the rest to the ledger; see `map_official_fields`."""
    return map_official_fields(cells.filter(~is_blank_official()))


def map_official_fields(cells: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Map each official row, in either layout, to one ledger row.

    The fiscal label comes from `year_label`, even when blank. It falls back to the organization's
    year prefix only if `year_label` is null or absent, meaning that the file has no such column.
    Columns named in `passthrough_cols` are included in the output.
    """
    missing_cols = sorted(OFFICIAL.headers.keys() - set(cells.columns))
    cells = cells.withColumns(dict.fromkeys(missing_cols, F.lit(None).cast("string")))
    label = F.when(F.col("year_label").isNotNull(), strip("year_label"))
    trim_exprs = {name: strip(name) for name in OFFICIAL.headers} | {
        "year_label": label
    }
    trimmed = cells.withColumns(trim_exprs).withColumnsRenamed(_OFFICIAL_FIELDS)
    fields = {
        "quarter": official_quarter("source_file"),
        "organization": without_year_prefix("organization"),
        "fiscal_year": F.coalesce("year_label", year_prefix("organization")),
        "amount": or_zero(parse_amount("amount", OFFICIAL.amount_decoration)),
    }
    return _to_ledger_rows(
        trimmed.withColumns(fields), official_date, OFFICIAL, passthrough_cols
    )


def conform_official_18(cells: DataFrame) -> DataFrame:
    """Apply `conform_official` to rows known to have a year column, treating a null year as blank."""
    return conform_official(cells.fillna("", ["year_label"]))


def is_blank_official() -> Column:
    """Return whether an official row has no organization, no vendor and no non-zero amount."""
    is_zero_amount = or_zero(parse_amount("amount", OFFICIAL.amount_decoration)) == 0
    has_blank_names = (strip("organization") == "") & (strip("vendor_name") == "")
    return F.when(has_blank_names, is_zero_amount).otherwise(False)


def conform_legacy(
    cells: DataFrame, *passthrough_cols: str, program: str = LEGACY_PROGRAM
) -> DataFrame:
    """Map each legacy row to one ledger row, preserving any year prefix in the office name."""
    trimmed = (
        cells.withColumns(
            {name: strip_quotes(name) for name in LEGACY.headers if name != "amount"}
        )
        .withColumnsRenamed(_LEGACY_FIELDS)
        .withColumns({name: strip(name) for name in DATE_FIELDS})
    )
    fields = {
        "quarter": legacy_quarter("source_file"),
        "program": F.lit(program),
        "record_type": F.lit(DETAIL),
        "data_source": F.lit(LEGACY_SOURCE),
        "amount": or_zero(parse_amount("amount", LEGACY.amount_decoration)),
        **{name: F.lit("") for name in CODE_FIELDS},
    }
    parse_date = partial(legacy_date, label=F.col("fiscal_year"))
    return _to_ledger_rows(
        trimmed.withColumns(fields), parse_date, LEGACY, passthrough_cols
    )


def union_conformed(*conformed: DataFrame) -> DataFrame:
    """Union conformed rows without deduplicating, adding a unique `id` and the label's `year`.

    Ids depend on each row's position in its input file. Pass DataFrames that have not been
    shuffled, so that ids are stable across task retries.
    """
    return reduce(DataFrame.unionByName, conformed).select(
        F.monotonically_increasing_id().alias("id"),
        "feed",
        "source_file",
        label_year("fiscal_year").alias("year"),
        *FIELDS,
    )


def amount_outcomes(cells: DataFrame, feed: Feed) -> DataFrame:
    """Classify each amount as `parsed`, `blank` or `unparsed`. The last two silently default to 0."""
    parsed = cells.select(
        "source_file",
        F.col("amount").alias("raw_amount"),
        parse_amount("amount", feed.amount_decoration).alias("parsed"),
    )
    status = (
        F.when(F.col("parsed").isNotNull(), "parsed")
        .when(strip("raw_amount") == "", "blank")
        .otherwise("unparsed")
    )
    return parsed.withColumns({"status": status, "amount": or_zero("parsed")}).drop(
        "parsed"
    )


def official_date_outcomes(cells: DataFrame) -> DataFrame:
    """Return the parse result for each of the three date fields in official rows."""
    dates = _unpivot_dates(
        cells, "transaction_date", "perform_start_dt", "perform_end_dt"
    )
    dates = dates.withColumn("text", strip("raw_date"))
    dates = dates.withColumn("date_value", official_date(F.col("text")))
    date_text = date_or_text(F.col("date_value"), F.col("text")).alias("date_text")
    return dates.select("source_file", "field", "raw_date", date_text, "date_value")


def legacy_date_outcomes(cells: DataFrame) -> DataFrame:
    """Return the parse result for each legacy date field.

    If parsing fails, `recovered_date` retries with the year extracted from a free-text year label.
    """
    text = F.col("text")
    completed = F.col("completed")
    recovered = F.coalesce(
        "date_value", legacy_date(completed, extract_label_year("raw_label"))
    )
    return (
        _unpivot_dates(cells, "date_text", "start_date", "end_date")
        .withColumns(
            {"text": strip(strip_quotes("raw_date")), "raw_label": F.col("year_label")}
        )
        .withColumn(
            "completed",
            date_or_text(legacy_date(text, strip_quotes("raw_label")), text),
        )
        .select("source_file", "field", "raw_date", "raw_label", "completed")
        .withColumn("date_value", iso_date(completed))
        .withColumn("recovered_date", recovered)
    )


def _unpivot_dates(cells: DataFrame, *date_cols: str) -> DataFrame:
    id_cols = [name for name in cells.columns if name not in date_cols]
    return cells.unpivot(id_cols, list(date_cols), "field", "raw_date")


def _to_ledger_rows(
    df: DataFrame,
    parse_date: Callable[[Column], Column],
    feed: Feed,
    passthrough_cols: tuple[str, ...],
) -> DataFrame:
    # Parse all three dates with one shared expression. Repeating it per column would make the
    # generated method too large for the JVM to JIT-compile.
    dates = F.transform(
        F.array(*DATE_FIELDS), lambda text: date_or_text(parse_date(text), text)
    )
    return (
        df.withColumn("dates", dates)
        .withColumns(
            {name: F.col("dates")[index] for index, name in enumerate(DATE_FIELDS)}
        )
        .select(
            *passthrough_cols, F.lit(feed.name).alias("feed"), "source_file", *FIELDS
        )
    )
