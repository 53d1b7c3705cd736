"""Anomaly scores for payments relative to their office, vendor and purpose.

Amounts are compared on a log scale against leave-one-out group statistics, so an outlier cannot
skew its own baseline. Small groups are shrunk toward their category's baseline, which keeps the
first payment to a new vendor from scoring as either perfectly normal or an extreme outlier.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.names import category_key
from outlay.operators.joins import Lookup
from outlay.operators.ordering import rank_top_n
from outlay.operators.views import payments
from outlay.schema import TOTAL
from outlay.session import run_concurrently
from outlay.sources.scratch import materialize

# Each of these columns defines a comparison group within a payment's category.
_COMPARISON_COLUMNS = {
    "office": "organization",
    "vendor": "vendor_name",
    "purpose": "description",
}
_GROUPS = ("category", *_COMPARISON_COLUMNS)
_OUTPUT_COLUMNS = (
    "id",
    "quarter",
    "organization",
    "vendor_name",
    "category",
    "description",
    "amount",
)
# Weight of the category prior in each group, as a pseudo-count of payments.
_PRIOR_PAYMENTS = 5
# Standard deviation floor (about 20%), so a small increase in a fixed fee is not flagged.
_MIN_STDDEV = 0.2
# Underpayments carry less financial risk than overpayments.
_NEGATIVE_DEVIATION_WEIGHT = 0.5


def score_payments(ledger: DataFrame) -> DataFrame:
    """Return each payment with an anomaly `score` for audit ranking and columns that explain it.

    `office_z`, `vendor_z` and `purpose_z` are z-scores of the log amount within each group. `score`
    is their root mean square, with negative values down-weighted. `reason` names the largest
    contributor, and `typical_amount` is the amount implied by the three group means. Refunds are
    scored by absolute value. Zero amounts move no money, so they score 0 and are excluded from all
    baselines.
    """
    df = _with_group_sums(_with_size_and_group_keys(ledger))
    df = df.withColumn(
        "category_norm", _smoothed_group_stats("category", F.col("size"), F.lit(1.0), 1)
    )
    prior = (
        F.col("category_norm.mean"),
        F.col("category_norm.variance"),
        _PRIOR_PAYMENTS,
    )
    df = df.withColumns(
        {kind: _smoothed_group_stats(kind, *prior) for kind in _COMPARISON_COLUMNS}
    )

    typical_amount = F.expm1(
        sum(F.col(kind)["mean"] for kind in _COMPARISON_COLUMNS)
        / len(_COMPARISON_COLUMNS)
    )
    z_scores = (
        _z_score(F.col(kind)).alias(f"{kind}_z") for kind in _COMPARISON_COLUMNS
    )
    df = df.select(
        *_OUTPUT_COLUMNS, typical_amount.cast(TOTAL).alias("typical_amount"), *z_scores
    )

    weighted_z = {
        kind: F.greatest(
            F.col(f"{kind}_z"), -_NEGATIVE_DEVIATION_WEIGHT * F.col(f"{kind}_z")
        )
        for kind in _COMPARISON_COLUMNS
    }
    score = F.sqrt(sum(z * z for z in weighted_z.values()) / len(weighted_z))
    labeled_z = (
        F.struct(z, F.lit(kind).alias("kind")) for kind, z in weighted_z.items()
    )
    reason = F.when(score > 0, F.greatest(*labeled_z)["kind"]).otherwise("none")
    return df.withColumns({"score": F.round(score, 3), "reason": reason})


def build_audit_queue(scored_df: DataFrame, limit: int = 1000) -> DataFrame:
    """Return the top `limit` payments, ranked by anomaly score."""
    return rank_top_n(scored_df, limit, "score", "id")


def _with_size_and_group_keys(ledger: DataFrame) -> DataFrame:
    """Return payments with `size` (log absolute amount) and a hashed key for each group."""
    df = payments(ledger).select(
        *_OUTPUT_COLUMNS,
        F.when(F.col("amount") != 0, F.log1p(F.abs("amount"))).alias("size"),
        F.xxhash64(category_key("category")).alias("category_group"),
    )
    return df.withColumns(
        {
            f"{kind}_group": F.xxhash64("category_group", column)
            for kind, column in _COMPARISON_COLUMNS.items()
        }
    )


def _with_group_sums(df: DataFrame) -> DataFrame:
    """Add each group's count, sum and sum of squares, or null for single-payment groups."""
    size = F.col("size")
    sums = F.struct(
        F.count(size).alias("n"), F.sum(size).alias("x"), F.sum(size**2).alias("xx")
    )
    group_sums = materialize(
        df.unpivot("size", [f"{kind}_group" for kind in _GROUPS], "kind", "group")
        .groupBy("kind", "group")
        .agg(sums.alias("sums"))
        .filter(F.col("sums.n") > 1)
    )
    tables = (
        group_sums.filter(F.col("kind") == f"{kind}_group").drop("kind")
        for kind in _GROUPS
    )
    lookups = run_concurrently(
        df.sparkSession, *(partial(Lookup, table) for table in tables)
    )
    joined_df = df
    for kind, lookup in zip(_GROUPS, lookups):
        lookup = lookup.renamed(group=f"{kind}_group", sums=f"{kind}_sums")
        joined_df = lookup.join(joined_df, [f"{kind}_group"], keys_from=df)
    return joined_df


def _smoothed_group_stats(
    kind: str, prior_mean: Column, prior_variance: Column, prior_weight: int
) -> Column:
    """Compute the group's leave-one-out `mean` and `variance`, shrunk toward the prior."""
    size, sums = F.col("size"), F.col(f"{kind}_sums")
    n, sum_x, sum_squares = (
        F.coalesce(sums[name] - row_contribution, F.lit(0.0))
        for name, row_contribution in (("n", 1), ("x", size), ("xx", size**2))
    )
    total_weight = n + prior_weight
    mean = (sum_x + prior_weight * prior_mean) / total_weight
    mean_square = (
        sum_squares + prior_weight * (prior_variance + prior_mean**2)
    ) / total_weight
    variance = F.greatest(mean_square - mean**2, F.lit(_MIN_STDDEV**2))
    return F.struct(mean.alias("mean"), variance.alias("variance"))


def _z_score(stats: Column) -> Column:
    z = (F.col("size") - stats["mean"]) / F.sqrt(stats["variance"])
    return F.coalesce(F.round(z, 3), F.lit(0.0))
