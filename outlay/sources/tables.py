"""Read and write the Parquet input tables, each stored as `<folder>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from outlay.layouts import LEGACY, OFFICIAL, OFFICIAL_12_CELLS, Filings
from outlay.schema import LEDGER_SCHEMA
from outlay.sources.ledger_store import LedgerStore


def _build_raw_schema(columns) -> str:
    return ", ".join(f"{name} string" for name in ("source_file", *columns))


SCHEMAS = {
    "spending_ledger": LEDGER_SCHEMA,
    "filings": "file_name string, fetched_at timestamp_ntz, header_bytes binary",
    "filing_records": "record_id bigint, file_name string, record_bytes binary",
    "official12_rows": _build_raw_schema(OFFICIAL_12_CELLS),
    "official18_rows": _build_raw_schema(OFFICIAL.headers),
    "legacy_rows": _build_raw_schema(LEGACY.headers),
    "statement_lines": "line_id bigint, file_name string, line_text string",
    "vendor_pairs": "pair_id bigint, name_a string, name_b string, same_vendor boolean",
    "price_index": "quarter string, index_value decimal(9,3)",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema, so no file is opened until an action runs."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ledger store at `folder`, falling back to the folder's `spending_ledger` table."""
    store = LedgerStore(spark, folder)
    if store.exists():
        return store.read()
    return read_table(spark, folder, "spending_ledger")


def read_archive(spark: SparkSession, folder: str) -> Filings:
    """Read archived raw filings from the `filings` and `filing_records` tables."""
    return Filings(
        *(read_table(spark, folder, name) for name in ("filings", "filing_records"))
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A streaming source path must be a folder or a glob; the braces also allow single-file tables.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a new table and read it back. Raise an error if the table already exists."""
    path = f"{folder}/{name}.parquet"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
