"""Dry runs of a load: file-level validation and record-level reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.layouts import OFFICIAL, Filings
from outlay.operators import preflight
from outlay.operators.filings import QUARANTINE_COLUMNS, screen
from outlay.session import run_concurrently
from outlay.sources.tables import write_table


def check_filings(filings: Filings, folder: str) -> DataFrame:
    """Validate every detail filing before it is loaded, and return the results.

    The results are written to `folder` as the `filing_verdicts` table, with the supporting tables
    `column_profile`, `column_drift` and `repeated_records`. Each run needs its own folder.
    """
    profile, duplicates = run_concurrently(
        filings.files.sparkSession,
        lambda: write_table(
            preflight.profile_columns(filings), folder, "column_profile"
        ),
        lambda: write_table(
            preflight.repeated_records(filings), folder, "repeated_records"
        ),
    )
    drift = write_table(preflight.column_drift(profile), folder, "column_drift")
    return write_table(
        preflight.validate_filings(filings, drift, duplicates),
        folder,
        "filing_verdicts",
    )


def screen_official_records(filings: Filings, folder: str) -> DataFrame:
    """Write accepted and rejected records separately, reconcile counts, and return the rejects.

    Records are written to `<folder>/records/outcome={accepted,left_out}` in one pass, with their
    original bytes. `<folder>/balance` holds the input and output record counts per file.
    Each run needs its own folder.
    """
    spark = filings.files.sparkSession
    official = filings.named(OFFICIAL.owns_file())
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("left_out")
    records = screen(official, OFFICIAL).select(
        *QUARANTINE_COLUMNS, outcome.alias("outcome")
    )
    records.write.partitionBy("outcome").parquet(f"{folder}/records")
    output_df = spark.read.schema(records.schema).parquet(f"{folder}/records")

    input_df = official.records.select("file_name", F.lit("read").alias("outcome"))
    outcomes = ("read", "accepted", "left_out")
    counts_match = F.col("read") == F.col("accepted") + F.col("left_out")
    counts = (
        input_df.unionByName(output_df.select("file_name", "outcome"))
        .groupBy("file_name")
        .agg(*(F.count_if(F.col("outcome") == name).alias(name) for name in outcomes))
        .join(official.files.select("file_name"), "file_name", "right")
        .fillna(0)
    )
    counts.write.parquet(f"{folder}/balance")
    mismatch = (
        spark.read.schema(counts.schema)
        .parquet(f"{folder}/balance")
        .filter(~counts_match)
        .first()
    )
    if mismatch:
        raise RuntimeError(f"Records went astray: {mismatch.asDict()}")
    return output_df.filter(F.col("outcome") == "left_out").drop("outcome")
