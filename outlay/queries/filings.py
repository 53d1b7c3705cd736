"""Queries that inspect archived filings and load them into the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.operators import column_matching, filings, lineage, preflight
from outlay.operators.spending import control_totals
from outlay.operators.statements import classify_lines, reconcile_totals
from outlay.plans import loads, statements, sync
from outlay.plans.screening import check_filings, screen_official_records
from outlay.sources.ledger_store import LedgerStore
from outlay.sources.scratch import create_scratch_folder
from outlay.sources.tables import read_archive, read_ledger, read_table


def list_filings(spark: SparkSession, tables: str) -> DataFrame:
    """List the detail filings with their feed, quarter and size."""
    return filings.list_filings(read_archive(spark, tables))


def detect_layouts(spark: SparkSession, tables: str) -> DataFrame:
    """Detect the layout of each official filing to catch schema drift before a load."""
    return filings.detect_layouts(read_table(spark, tables, "filings"))


def filing_standings(spark: SparkSession, tables: str) -> DataFrame:
    """Report which detail filings and revisions are current per quarter, and why others are not."""
    return lineage.filing_standings(read_archive(spark, tables))


def match_unknown_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Match each unmapped column to the known column with the most similar values."""
    return column_matching.match_unknown_columns(read_archive(spark, tables))


def profile_filing_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Count the populated and valid values in loadable records, per detail filing and column."""
    return preflight.profile_columns(read_archive(spark, tables))


def repeated_filing_records(spark: SparkSession, tables: str) -> DataFrame:
    """Report duplicate records per detail filing, within the file or from an earlier file."""
    return preflight.repeated_records(read_archive(spark, tables))


def preflight_filings(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each detail filing before loading, and report issues such as column drift."""
    return check_filings(
        read_archive(spark, tables), create_scratch_folder(spark, "preflight")
    )


def quarantine_bad_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return every official record that a load rejects, with the reason."""
    folder = create_scratch_folder(spark, "screening")
    return screen_official_records(read_archive(spark, tables), folder).drop(
        "record_bytes"
    )


def diff_revised_filings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the records each revision adds to or removes from its quarter's original filing."""
    return filings.diff_revisions(read_archive(spark, tables))


def parse_statement_text(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the text of printed statements to legacy filings and return the parsed payments."""
    folder = create_scratch_folder(spark, "statements")
    status = statements.convert_statements(
        read_table(spark, tables, "statement_lines"), folder
    )
    if errors := set(status.values()) - {statements.OK, statements.NO_PAYMENTS}:
        raise RuntimeError(
            f"The result would lack the quarters that failed: {sorted(errors)}"
        )
    return statements.read_detail(spark, folder)


def reconcile_statement_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the totals printed in the statements with the payments parsed from them."""
    return reconcile_totals(
        classify_lines(read_table(spark, tables, "statement_lines"))
    )


def ingest_new_quarters(spark: SparkSession, tables: str) -> DataFrame:
    """Load missing quarters into a stored copy of the ledger and return totals per quarter."""
    store = copy_ledger_to_store(spark, tables)
    loads.ingest_new_quarters(read_archive(spark, tables), store)
    ledger = store.read().withColumn("added", F.col("source_file") != "")
    return control_totals(ledger, "quarter", "added").drop("detail_records")


def apply_revised_filings(spark: SparkSession, tables: str) -> DataFrame:
    """Overwrite revised quarters in a stored copy of the ledger and return totals per quarter."""
    store = copy_ledger_to_store(spark, tables)
    loads.apply_revisions(read_archive(spark, tables), store)
    totals = control_totals(store.read(), "quarter", "source_file")
    revision = F.nullif("source_file", F.lit("")).alias("revision")
    return totals.select("quarter", revision, "records", "total_spending")


def sync_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Sync a new ledger from the current filings and reconcile it against them."""
    archive = read_archive(spark, tables)
    store = LedgerStore(spark, create_scratch_folder(spark, "ledger"))
    sync.sync_archive(archive, store)
    return lineage.reconcile(archive, store.read())


def write_typed_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Write the ledger partitioned by feed and quarter, and return it with typed and raw dates."""
    date_cols = ["transaction_date", "start_date", "end_date"]
    label_cols = [
        "id",
        "feed",
        "quarter",
        "organization",
        "fiscal_year",
        "year",
        "record_type",
    ]
    stored = copy_ledger_to_store(spark, tables).read_typed()
    return stored.select(
        *label_cols, *date_cols, *(f"{c}_text" for c in date_cols), "amount"
    )


def copy_ledger_to_store(spark: SparkSession, tables: str) -> LedgerStore:
    """Copy the ledger table into a new store. Copied rows have no `source_file`."""
    store = LedgerStore(spark, create_scratch_folder(spark, "ledger"))
    store.replace_all(read_ledger(spark, tables))
    return store
