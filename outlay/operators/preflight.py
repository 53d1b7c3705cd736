"""Data quality checks on raw filings for problems that would load silently.

A file with shifted columns loads its amounts as zero, and a file resubmitted under another name
is double-counted. Neither is detectable from a single record, so files are compared to each other.
Cell counts are aggregated map-side, and only record hashes are shuffled, not the records.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.cells import decode_utf8
from outlay.functions.dates import legacy_date, official_date
from outlay.functions.money import parse_amount
from outlay.functions.periods import is_quarter
from outlay.functions.text import strip, strip_quotes
from outlay.layouts import FEEDS, LEGACY, OFFICIAL, Feed, Filings
from outlay.operators.filings import list_filings, screen, with_headers
from outlay.operators.joins import join_lookup
from outlay.sources.scratch import materialize

_OFFICIAL_DATES = ("transaction_date", "perform_start_dt", "perform_end_dt")
_LEGACY_DATES = ("date_text", "start_date", "end_date")
_PEER_GROUP_KEY = ["feed", "layout", "column_name", "measure"]
# Probability that sampling noise alone pushes a share outside its margin of error.
_FALSE_POSITIVE_RATE = 0.001


def profile_columns(filings: Filings) -> DataFrame:
    """Profile the loadable `records` of each detail filing, per known column of its feed.

    `filled` counts non-blank values, `usable` counts non-blank values that also parse (for amount
    and date columns), and `lettered` counts values containing an ASCII letter. All three are zero
    for a column missing from the header. Files with no loadable records are omitted. `layout` is
    the column count of the file's format: 12 or 18 for official files, 14 for legacy ones.
    """
    official, legacy = (
        _profile_feed(filings.named(feed.owns_file()), feed) for feed in FEEDS
    )
    return official.unionByName(legacy)


def column_drift(profile: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """Compare each `usable` and `lettered` share in a materialized profile with its baseline.

    The baseline, `usual`, is the median across files with the same feed and layout, so it is robust
    to a few bad files of any size. A `share` has `drifted` if it deviates by more than `tolerance`
    plus the Hoeffding bound for the file's record count, which avoids false positives on small
    files. Shares are truncated to three decimals, which also bounds the median's aggregation state.
    Amounts and dates are checked only on `usable`, since `1/5/16` and `5-Jan-16` are equally valid.
    """
    is_parsed = F.col("column_name").isin("amount", *_OFFICIAL_DATES, *_LEGACY_DATES)
    id_columns = ["file_name", "feed", "layout", "column_name", "records"]
    shares = (
        profile.unpivot(id_columns, ["usable", "lettered"], "measure", "cells")
        .filter((F.col("measure") == "usable") | ~is_parsed)
        .withColumn("share", F.expr("1000 * cells div records") / 1000)
    )
    # Safe to broadcast: one row per layout, known column and measure, so at most 100 rows.
    baselines = shares.groupBy(*_PEER_GROUP_KEY).agg(F.median("share").alias("usual"))
    has_drifted = F.abs(F.col("share") - F.col("usual")) > tolerance + _margin_of_error(
        "records"
    )
    return shares.join(F.broadcast(baselines), _PEER_GROUP_KEY).select(
        "file_name",
        *_PEER_GROUP_KEY,
        "records",
        "share",
        "usual",
        has_drifted.alias("drifted"),
    )


def repeated_records(filings: Filings) -> DataFrame:
    """Count each detail filing's `records` and its exact duplicates, within and across files.

    `seen_earlier` counts records found byte for byte in an earlier file, by fetch time then name.
    Each record is attributed to the first file containing it, which avoids pairwise comparisons.
    `mostly_from` is the earlier file with the most attributions (ties broken by name), or null.
    `repeated_within` counts occurrences of a record after its first in the same file.
    Records of only commas, quotes, spaces and tabs are ignored, as are files with nothing else.
    """
    detail = filings.named(OFFICIAL.owns_file() | LEGACY.owns_file())
    digests = materialize(
        detail.records.filter(decode_utf8("record_bytes").rlike(r'[^," \t]'))
        .groupBy("file_name", F.unhex(F.sha2("record_bytes", 256)).alias("digest"))
        .agg(F.count("*").alias("copies"))
    )
    digests = join_lookup(
        digests, detail.files.select("file_name", "fetched_at"), ["file_name"], "inner"
    )
    first_file = F.min(F.struct("fetched_at", "file_name"))["file_name"].alias(
        "first_file"
    )
    duplicates = (
        digests.groupBy("digest")
        .agg(first_file, F.count("*").alias("files"))
        .filter("files > 1")
    )
    origin = F.nullif("first_file", "file_name").alias("origin")
    by_origin = (
        join_lookup(digests, duplicates.drop("files"), ["digest"])
        .groupBy("file_name", origin)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("different"))
    )
    seen_earlier = F.col("origin").isNotNull()
    sort_key = F.struct(-F.col("copies"), "origin")
    return by_origin.groupBy("file_name").agg(
        F.sum("copies").alias("records"),
        F.sum(F.col("copies") - F.col("different")).alias("repeated_within"),
        F.sum(F.when(seen_earlier, F.col("copies")).otherwise(0)).alias("seen_earlier"),
        F.min(F.when(seen_earlier, sort_key))["origin"].alias("mostly_from"),
    )


def validate_filings(
    filings: Filings, drift: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return each detail filing in `list_filings` with its `loadable` record count and `problems`.

    `drift` and `duplicates` come from `column_drift` and `repeated_records`. The problems are:

    - `no_amount_header`: the header has no amount column, so the loader rejects the file.
    - `no_quarter`: the file name does not start with a calendar quarter.
    - `shared_quarter`: this file and another, from either feed, would load into the same quarter.
    - `mostly_left_out`: at most half of its records are loadable, or it has none.
    - `sent_before`: over half of its records appear in earlier files, mainly in `copy_of`.
    - `column_drift`: its `drifted_columns` deviate from those of the other files.
    """
    drifted_columns = F.sort_array(
        F.collect_set(F.when(F.col("drifted"), F.col("column_name")))
    )
    drift_by_file = drift.groupBy("file_name").agg(
        F.max("records").alias("loadable"), drifted_columns.alias("drifted_columns")
    )
    resubmitted = duplicates.filter(2 * F.col("seen_earlier") > F.col("records"))
    resubmitted = resubmitted.select("file_name", F.col("mostly_from").alias("copy_of"))
    files = (
        list_filings(filings)
        .join(
            with_headers(filings.files).select("file_name", "has_amount"), "file_name"
        )
        .join(drift_by_file, "file_name", "left")
        .join(resubmitted, "file_name", "left")
        .fillna(0, ["loadable"])
        .withColumn("drifted_columns", F.coalesce("drifted_columns", F.array()))
    )
    is_loadable = (F.col("loadable") > 0) & is_quarter()
    checks = {
        "no_amount_header": ~F.col("has_amount"),
        "no_quarter": ~is_quarter(),
        "shared_quarter": is_loadable
        & (F.count_if(is_loadable).over(Window.partitionBy("quarter")) > 1),
        "mostly_left_out": 2 * F.col("loadable") <= F.col("records"),
        "sent_before": F.col("copy_of").isNotNull(),
        "column_drift": F.size("drifted_columns") > 0,
    }
    problems = F.array(*(F.when(condition, name) for name, condition in checks.items()))
    return files.withColumn("problems", F.array_compact(problems)).drop("has_amount")


def _profile_feed(filings: Filings, feed: Feed) -> DataFrame:
    layout = F.lit(len(LEGACY.headers)) if feed is LEGACY else F.col("layout")
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("records"),
            *(
                F.count_if(check).alias(metric)
                for metric, check in _cell_checks(name, feed).items()
            ),
        )
        for name in feed.headers
    ]
    return (
        screen(filings, feed)
        .filter(F.col("reason").isNull())
        .groupBy("file_name", layout.alias("layout"))
        .agg(F.array(*column_stats).alias("columns"))
        .select(
            "file_name", F.lit(feed.name).alias("feed"), "layout", F.inline("columns")
        )
    )


def _cell_checks(name: str, feed: Feed) -> dict[str, Column]:
    """Return a column's profiling predicates, trimming and parsing as the feed's loader does."""
    text = strip(strip_quotes(name)) if feed is LEGACY else strip(name)
    is_usable = is_filled = text != ""
    if name == "amount":
        is_usable = parse_amount(name, feed.amount_decoration).isNotNull()
    elif name in _OFFICIAL_DATES:
        is_usable = official_date(text).isNotNull()
    elif name in _LEGACY_DATES:
        year_label = strip_quotes(
            F.coalesce("year_label", F.substring("file_name", 1, 4))
        )
        is_usable = legacy_date(text, year_label).isNotNull()
    return {
        "filled": is_filled,
        "usable": is_usable,
        "lettered": F.col(name).rlike("[A-Za-z]"),
    }


def _margin_of_error(count_col: str) -> Column:
    return F.sqrt(math.log(2 / _FALSE_POSITIVE_RATE) / (2 * F.col(count_col)))
