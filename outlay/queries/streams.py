"""Streaming jobs that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators.spending import control_totals
from outlay.sources.ledger_store import LedgerStore
from outlay.sources.scratch import create_scratch_folder
from outlay.sources.tables import read_ledger, read_table, stream_table
from outlay.streaming import duplicates, totals
from outlay.streaming.filings import ingest_filings


def stream_ingest_filings(spark: SparkSession, tables: str) -> DataFrame:
    """Stream official filing records into a ledger and return control totals per filing."""
    records_stream = stream_table(spark, tables, "filing_records")
    store = LedgerStore(spark, create_scratch_folder(spark, "ledger"))
    ingest_filings(
        records_stream, lambda: read_table(spark, tables, "filings"), store
    ).awaitTermination()
    ledger = store.read().withColumnRenamed("source_file", "file_name")
    return control_totals(ledger, "file_name").drop("detail_records")


def stream_category_spending(spark: SparkSession, tables: str) -> DataFrame:
    """Update the yearly category report on each micro-batch and return the result."""
    ledger_stream = stream_table(spark, tables, "spending_ledger")
    output_folder = create_scratch_folder(spark, "report")
    totals.maintain_category_report(ledger_stream, output_folder).awaitTermination()
    return totals.CATEGORY_REPORT.read(spark, output_folder)


def stream_vendor_upserts(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert each micro-batch into the vendor table and return the result."""
    ledger_stream = stream_table(spark, tables, "spending_ledger")
    output_folder = create_scratch_folder(spark, "payees")
    totals.maintain_vendors(ledger_stream, output_folder).awaitTermination()
    return totals.VENDORS.read(spark, output_folder)


def stream_duplicate_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return one alert for each incoming payment that duplicates an earlier one."""
    ledger_stream = stream_table(spark, tables, "spending_ledger")
    output_folder = create_scratch_folder(spark, "alerts")
    duplicates.alert_on_duplicates(ledger_stream, output_folder).awaitTermination()
    return duplicates.read_alerts(spark, output_folder).drop("batch")


def stream_new_vendors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the vendors in incoming filing rows that are not already in the ledger."""
    filing_stream = stream_table(spark, tables, "official18_rows")
    output_folder = create_scratch_folder(spark, "payees")
    totals.watch_new_vendors(
        filing_stream, read_ledger(spark, tables), output_folder
    ).awaitTermination()
    return totals.NEW_VENDORS.read(spark, output_folder)
