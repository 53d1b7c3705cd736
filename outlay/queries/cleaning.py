"""Conform raw filing rows to the ledger schema, and report how amounts and dates are parsed."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.layouts import LEGACY, OFFICIAL
from outlay.operators import conform
from outlay.schema import FIELDS
from outlay.session import spread
from outlay.sources.ledger_store import LedgerStore
from outlay.sources.scratch import create_scratch_folder
from outlay.sources.tables import read_table


def conform_official_12(spark: SparkSession, tables: str) -> DataFrame:
    """Conform 12-column filings, where the fiscal year prefixes the office name."""
    return conform.conform_official(
        _read_repartitioned_rows(spark, tables, "official12")
    ).select(*FIELDS)


def conform_official_18(spark: SparkSession, tables: str) -> DataFrame:
    """Conform 18-column filings, which include year labels and codes."""
    return conform.conform_official_18(
        _read_repartitioned_rows(spark, tables, "official18")
    ).select(*FIELDS)


def conform_legacy(spark: SparkSession, tables: str) -> DataFrame:
    """Conform legacy filings, adding the year to month-day dates."""
    return conform.conform_legacy(
        _read_repartitioned_rows(spark, tables, "legacy")
    ).select(*FIELDS)


def unify_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """Union all three layouts into one stored ledger with unique ids."""
    unified = conform.union_conformed(
        conform.conform_official(read_table(spark, tables, "official12_rows")),
        conform.conform_official_18(read_table(spark, tables, "official18_rows")),
        conform.conform_legacy(read_table(spark, tables, "legacy_rows")),
    )
    store = LedgerStore(spark, create_scratch_folder(spark, "ledger"))
    store.replace_all(unified)
    return store.read().select(*unified.columns)


def normalize_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each raw amount with its parsed value, showing which are silently coerced to zero."""
    feeds = {"official12": OFFICIAL, "official18": OFFICIAL, "legacy": LEGACY}

    def parse_amounts(layout: str) -> DataFrame:
        parsed = conform.amount_outcomes(
            read_table(spark, tables, f"{layout}_rows"), feeds[layout]
        )
        return parsed.select(F.lit(layout).alias("layout"), "*")

    return reduce(DataFrame.unionByName, map(parse_amounts, feeds))


def normalize_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each raw date in the official filings with its parsed value, if any."""
    official12_dates, official18_dates = (
        conform.official_date_outcomes(read_table(spark, tables, name))
        for name in ("official12_rows", "official18_rows")
    )
    return official12_dates.unionByName(official18_dates)


def complete_legacy_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each legacy date as loaded, with the date recovered from a free-text year label."""
    return conform.legacy_date_outcomes(read_table(spark, tables, "legacy_rows"))


def _read_repartitioned_rows(
    spark: SparkSession, tables: str, layout: str
) -> DataFrame:
    return spread(read_table(spark, tables, f"{layout}_rows"))
