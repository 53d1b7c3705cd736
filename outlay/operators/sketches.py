"""Approximate aggregates from fixed-size sketches, which are built per task and merged."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.money import cents, cents_to_dollars
from outlay.functions.periods import is_quarter
from outlay.operators.views import in_years, payments
from outlay.schema import MONEY, REPORT_YEARS

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# A KLL sketch of this size has a normalized rank error below 0.02% at 99% confidence.
_KLL_SIZE = 16_384
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_quarter_sketches(ledger: DataFrame) -> DataFrame:
    """Return the payment count and mergeable vendor and office sketches per filing quarter."""

    def build_hll_sketch(hashed: Column) -> Column:
        return F.hll_sketch_agg(hashed, _HLL_PRECISION)

    # Hash names first because the sketch would skip '', which counts as an office.
    vendor_hash = F.when(F.col("vendor_name") != "", F.xxhash64("vendor_name"))
    return (
        payments(ledger.filter(is_quarter()))
        .groupBy("quarter")
        .agg(
            F.count("*").alias("transactions"),
            build_hll_sketch(vendor_hash).alias("vendors"),
            build_hll_sketch(F.xxhash64("organization")).alias("organizations"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vendors and offices per quarter, per year and overall.

    `sketches` is the output of `build_quarter_sketches`.
    """
    periods = F.array("quarter", F.substring("quarter", 1, 4), F.lit("all"))
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("vendors", "organizations")
    ]
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(F.sum("transactions").alias("transactions"), *estimates)
    )


def estimate_amount_quantiles(
    ledger: DataFrame, years: Iterable[int] = REPORT_YEARS
) -> DataFrame:
    """Return the exact min and max and approximate quantiles of amounts per year and category.

    The sketch stores integer cents, so each estimate is an actual payment amount.
    """
    aggregated = (
        payments(ledger, "category")
        .filter(in_years(years))
        .groupBy("year", "category")
        .agg(
            F.count("*").alias("transactions"),
            F.min("amount").alias("smallest"),
            F.kll_sketch_agg_bigint(cents("amount"), _KLL_SIZE).alias("sketch"),
            F.max("amount").alias("largest"),
        )
    )
    estimates = [
        cents_to_dollars(F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)))
        .cast(MONEY)
        .alias(name)
        for name, rank in _QUANTILES.items()
    ]
    return aggregated.select(
        "year", "category", "transactions", "smallest", *estimates, "largest"
    )
