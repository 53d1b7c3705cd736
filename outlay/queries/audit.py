"""Data quality checks and missing-value imputation for the ledger."""

from pyspark.sql import DataFrame, SparkSession

from outlay.models import anomalies, classifiers
from outlay.operators import audit, codes
from outlay.sources.scratch import create_scratch_folder
from outlay.sources.tables import read_ledger, read_table, write_table


def load_coverage(
    spark: SparkSession, tables: str, first: str = "2009Q3", last: str = "2025Q4"
) -> DataFrame:
    """Report whether each expected quarter is loaded, has a pending file, or is missing."""
    files = read_table(spark, tables, "filings")
    return audit.check_load_coverage(read_ledger(spark, tables), files, first, last)


def ledger_quality_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile missing fields, zero amounts and invalid dates per quarter."""
    return audit.profile_quality(read_ledger(spark, tables))


def reconcile_subtotals(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the totals reported in the filings with their underlying payments."""
    return audit.reconcile_subtotals(read_ledger(spark, tables))


def reconcile_annual_to_total(spark: SparkSession, tables: str) -> DataFrame:
    """Break down the shortfall between the annual reports and the grand total, per quarter."""
    return audit.reconcile_annual_to_total(read_ledger(spark, tables))


def duplicate_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate payments and the amounts involved."""
    return audit.find_duplicate_payments(read_ledger(spark, tables))


def match_refunds(spark: SparkSession, tables: str) -> DataFrame:
    """Match each refund to the charge that it most likely reverses."""
    return audit.match_refunds(read_ledger(spark, tables))


def score_unusual_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Compute an anomaly score for each payment, relative to its office, vendor and purpose."""
    return anomalies.score_payments(read_ledger(spark, tables))


def unusual_payment_queue(
    spark: SparkSession, tables: str, limit: int = 1000
) -> DataFrame:
    """Return the most anomalous payments, ranked by audit priority."""
    return anomalies.build_audit_queue(score_unusual_payments(spark, tables), limit)


def backfill_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Write a backfilled ledger and return each row's office code and vendor id."""
    backfilled = codes.backfill_codes(read_ledger(spark, tables))
    output_df = write_table(
        backfilled, create_scratch_folder(spark, "backfill"), "spending_ledger"
    )
    columns = [
        "id",
        "organization_code",
        "organization_status",
        "vendor_id",
        "vendor_status",
    ]
    return output_df.select(*columns)


def predict_category(spark: SparkSession, tables: str) -> DataFrame:
    """Return each payment's predicted category alongside its existing category, if any."""
    ledger = read_ledger(spark, tables)
    folder = create_scratch_folder(spark, "categories")
    return classifiers.train_and_predict(ledger, classifiers.CATEGORY, folder).drop(
        "confidence"
    )


def predict_object_code(spark: SparkSession, tables: str) -> DataFrame:
    """Return each payment's predicted budget object code with a confidence score."""
    ledger = read_ledger(spark, tables)
    folder = create_scratch_folder(spark, "object-codes")
    return classifiers.train_and_predict(ledger, classifiers.OBJECT_CODE_TASK, folder)
