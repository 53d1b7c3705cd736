"""Determine which filings are current and reconcile a ledger against them.

A quarter can have several detail files, in either feed, and any number of revisions. The latest
loadable revision is current if one exists; otherwise, all loadable detail files are current.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.money import total, sum_if
from outlay.functions.periods import is_quarter, legacy_quarter, official_quarter
from outlay.layouts import FEEDS, LEGACY, OFFICIAL, Feed, Filings
from outlay.operators import filings as raw
from outlay.operators.views import filled, is_detail
from outlay.schema import FIELDS, MONEY
from outlay.sources.scratch import materialize

CURRENT = "current"
SUPERSEDED = "superseded"
REFUSED = "refused"
NO_QUARTER = "no_quarter"


def belongs_to_feed(feed: Feed) -> Column:
    """Check whether `file_name` is a filing in `feed`. Revisions belong to the official feed."""
    return (
        feed.owns_file() | raw.is_revision() if feed is OFFICIAL else feed.owns_file()
    )


def with_feed_and_quarter(files: DataFrame) -> DataFrame:
    """Filter to detail filings and revisions, and parse `feed` and `quarter` from the file name."""
    is_official = belongs_to_feed(OFFICIAL)
    file_name = F.col("file_name")
    parsed_cols = {
        "feed": F.when(is_official, OFFICIAL.name).otherwise(LEGACY.name),
        "quarter": F.when(is_official, official_quarter(file_name)).otherwise(
            legacy_quarter(file_name)
        ),
    }
    return files.filter(is_official | belongs_to_feed(LEGACY)).withColumns(parsed_cols)


def with_file_status(files: DataFrame) -> DataFrame:
    """Apply `with_feed_and_quarter` and add each file's status (`standing`) and `superseded_by`.

    In order of precedence, the status is `no_quarter` if the file name has no calendar quarter,
    `refused` if the file has no amount column, and otherwise `superseded` or `current`.
    `superseded_by` names the revision that replaces the file, if any.
    """
    parsed_files = raw.with_headers(with_feed_and_quarter(files))
    status = (
        F.when(~is_quarter(), NO_QUARTER)
        .when(~F.col("has_amount"), REFUSED)
        .when(F.col("revision") != F.col("file_name"), SUPERSEDED)
        .otherwise(CURRENT)
    )
    return parsed_files.join(raw.get_latest_revisions(files), "quarter", "left").select(
        *files.columns,
        "feed",
        "quarter",
        status.alias("standing"),
        F.when(status == SUPERSEDED, F.col("revision")).alias("superseded_by"),
    )


def filing_standings(filings: Filings) -> DataFrame:
    """Return the feed, quarter, status and record count of each detail filing or revision."""
    record_counts = filings.records.groupBy("file_name").agg(
        F.count("*").alias("records")
    )
    files = (
        with_file_status(filings.files)
        .join(record_counts, "file_name", "left")
        .fillna(0, ["records"])
    )
    return files.select(
        "file_name", "feed", "quarter", "standing", "superseded_by", "records"
    )


def reconcile(filings: Filings, ledger: DataFrame) -> DataFrame:
    """Compare the rows of the current filings with a stored ledger, field by field.

    Only quarters with a current filing are checked. For each `quarter` and `source_file` on either
    side, return row counts (`filed_rows`, `stored_rows`), payment totals (`filed_total`,
    `stored_total`), and the ledger's `missing_rows` and `extra_rows`. Rows are compared as
    multisets: a modified row is both missing and extra, and a row stored twice is one extra row.

    Rows are shuffled only as 64-bit hashes, and duplicates are pre-aggregated before the shuffle.
    """
    current_files = materialize(
        with_file_status(filings.files).filter(F.col("standing") == CURRENT)
    )
    current_filings = Filings(
        current_files.select(*filings.files.columns), filings.records
    )
    hashed_dfs = [
        _hash_rows(
            raw.to_ledger_rows(
                raw.screen(current_filings.named(belongs_to_feed(feed)), feed), feed
            ),
            True,
        )
        for feed in FEEDS
    ]
    # Safe to broadcast: current filings have valid calendar quarters, so there are few values.
    quarters = F.broadcast(current_files.select("quarter").distinct())
    hashed_dfs.append(_hash_rows(ledger.join(quarters, "quarter", "semi"), False))

    is_filed = F.col("is_filed")
    count_diff = F.col("stored") - F.col("filed")
    return (
        reduce(DataFrame.unionByName, hashed_dfs)
        .groupBy("quarter", "source_file", "digest")
        .agg(
            F.count_if(is_filed).alias("filed"),
            F.count_if(~is_filed).alias("stored"),
            sum_if(is_filed, "paid").alias("filed_total"),
            sum_if(~is_filed, "paid").alias("stored_total"),
        )
        .groupBy("quarter", "source_file")
        .agg(
            F.sum("filed").alias("filed_rows"),
            F.sum("stored").alias("stored_rows"),
            total("filed_total").alias("filed_total"),
            total("stored_total").alias("stored_total"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("extra_rows"),
        )
    )


def _hash_rows(df: DataFrame, is_filed: bool) -> DataFrame:
    df = filled(df).withColumn("amount", F.col("amount").cast(MONEY))
    return df.select(
        "quarter",
        "source_file",
        F.xxhash64("feed", *FIELDS).alias("digest"),
        F.when(is_detail(), F.col("amount")).alias("paid"),
        F.lit(is_filed).alias("is_filed"),
    )
