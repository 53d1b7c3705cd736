"""Ledger audits: load coverage, data quality, reconciliation, duplicates and refunds."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.dates import iso_date
from outlay.functions.money import total, sum_if
from outlay.functions.periods import legacy_quarter, quarter_name, quarter_number
from outlay.layouts import LEGACY, OFFICIAL
from outlay.operators.joins import join_lookup
from outlay.operators.spending import control_totals, totals_by, totals_by_label
from outlay.operators.views import filled, in_years, is_detail, payments
from outlay.schema import DETAIL, GRAND_TOTAL, REPORT_YEARS, SUBTOTAL, TOTAL
from outlay.sources.scratch import materialize

# Natural key of a payment. Rows with the same key are duplicates, even across quarters.
PAYMENT_KEY = ("organization", "vendor_name", "document", "transaction_date", "amount")
_STATEMENT_KEY = ("quarter", "organization", "fiscal_year", "program")


def check_load_coverage(
    ledger: DataFrame, files: DataFrame, start: str, end: str
) -> DataFrame:
    """Return the load status of each quarter from `start` to `end`, inclusive.

    The status is `loaded`, `waiting` (a file has landed but is not loaded) or `missing`. Ledger
    quarters outside the range are reported as `unexpected`.
    """
    quarter_numbers = F.sequence(
        quarter_number(F.lit(start)), quarter_number(F.lit(end)), F.lit(1)
    )
    expected_quarters = ledger.sparkSession.tvf.explode(quarter_numbers).select(
        quarter_name(F.col("col")).alias("quarter"), F.lit(1).alias("expected")
    )
    landed_files = files.filter(OFFICIAL.owns_file() | LEGACY.owns_file()).select(
        legacy_quarter("file_name").alias("quarter"), F.lit(1).alias("files")
    )
    count_cols = ["records", "detail_records", "files"]
    quarters = (
        control_totals(ledger, "quarter")
        .unionByName(expected_quarters, allowMissingColumns=True)
        .unionByName(landed_files, allowMissingColumns=True)
        .fillna(0)
        .groupBy("quarter")
        .agg(*(F.sum(name).alias(name) for name in (*count_cols, "expected")))
    )
    status = (
        F.when(F.col("expected") == 0, "unexpected")
        .when(F.col("records") > 0, "loaded")
        .when(F.col("files") > 0, "waiting")
        .otherwise("missing")
    )
    reported_quarters = quarters.filter(
        (F.col("expected") > 0) | (F.col("records") > 0)
    )
    return reported_quarters.select("quarter", *count_cols, status.alias("status"))


def profile_quality(ledger: DataFrame) -> DataFrame:
    """Count the rows that fail each data quality check, per quarter."""
    date_text = F.col("transaction_date")
    checks = {
        "empty_organization": F.col("organization") == "",
        "empty_vendor": F.col("vendor_name") == "",
        "empty_category": F.col("category") == "",
        "no_year": F.col("year").isNull(),
        "zero_amount": F.col("amount") == 0,
        "blank_date": date_text == "",
        "unparsed_date": (date_text != "") & iso_date(date_text).isNull(),
        "reversed_period": iso_date("start_date") > iso_date("end_date"),
    }
    is_known_type = F.col("record_type").isin(DETAIL, SUBTOTAL, GRAND_TOTAL)
    return (
        filled(ledger)
        .groupBy("quarter")
        .agg(
            F.count("*").alias("records"),
            F.count_if(~is_known_type).alias("unknown_type"),
            *(
                F.count_if(is_detail() & failed).alias(name)
                for name, failed in checks.items()
            ),
        )
    )


def reconcile_subtotals(ledger: DataFrame) -> DataFrame:
    """Reconcile each printed subtotal and grand total against the sum of its detail rows."""
    record_type = F.col("record_type")
    totals = totals_by(
        filled(ledger.filter(record_type.isin(DETAIL, SUBTOTAL, GRAND_TOTAL))),
        "record_type",
        *_STATEMENT_KEY,
        "category",
    )
    # Explode payments to both rollup levels to avoid a join with the printed totals.
    levels = F.when(is_detail(), F.lit([SUBTOTAL, GRAND_TOTAL])).otherwise(
        F.array(record_type)
    )
    is_payment = F.col("paid")
    aggregated = (
        totals.withColumn("paid", is_detail())
        .withColumn("record_type", F.explode(levels))
        .withColumn(
            "category", F.when(record_type == SUBTOTAL, F.col("category")).otherwise("")
        )
        .groupBy("record_type", *_STATEMENT_KEY, "category")
        .agg(
            sum_if(~is_payment, "total").alias("printed"),
            sum_if(is_payment, "total").alias("computed"),
            F.sum(F.when(is_payment, F.col("transactions")).otherwise(0)).alias(
                "detail_rows"
            ),
            F.bool_or(~is_payment).alias("is_printed"),
        )
    )
    difference = (F.col("printed") - F.col("computed")).cast(TOTAL)
    status = (
        F.when(F.col("detail_rows") == 0, "no_detail")
        .when(difference == 0, "ok")
        .otherwise("mismatch")
    )
    printed_totals = aggregated.filter("is_printed").drop("is_printed")
    return printed_totals.withColumns({"difference": difference, "status": status})


def reconcile_annual_to_total(
    ledger: DataFrame, years: Iterable[int] = REPORT_YEARS
) -> DataFrame:
    """Break down quarterly spending by inclusion in the annual reports or reason for exclusion."""
    bucket = (
        F.when(F.col("fiscal_year") == "", "no_label")
        .when(F.col("year").isNull(), "no_year")
        .when(in_years(years), "reported")
        .otherwise("out_of_range")
    )
    return (
        totals_by_label(payments(ledger), "quarter")
        .groupBy("quarter", bucket.alias("bucket"))
        .agg(F.sum("transactions").alias("transactions"), total("total").alias("total"))
    )


def filter_vouchered_charges(ledger: DataFrame) -> DataFrame:
    """Return positive payments with a payee and a voucher, for which duplicates are suspicious."""
    return payments(ledger.filter(F.col("amount") > 0), "vendor_name", "document")


def find_duplicate_payments(ledger: DataFrame) -> DataFrame:
    """Return payments recorded more than once, with the excess amount due to the duplicates."""
    payment_counts = (
        filter_vouchered_charges(ledger)
        .groupBy(*PAYMENT_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("quarter").alias("quarters"),
            F.min("id").alias("first_id"),
            (F.sum("amount") - F.col("amount")).cast(TOTAL).alias("excess"),
        )
    )
    return payment_counts.filter(F.col("copies") > 1)


def match_refunds(ledger: DataFrame) -> DataFrame:
    """Match each refund to the latest charge on or before its date.

    The join key is office, vendor and absolute amount. A semi join first drops charges that cannot
    match any refund. The as-of join then runs on one row per key and day, so even a heavily skewed
    key has no more rows than there are dates.
    """
    join_keys = ["organization", "vendor_name", "size"]
    amount = F.col("amount")

    def prepare_payments(df: DataFrame) -> DataFrame:
        columns = {"day": iso_date("transaction_date"), "size": F.abs(amount)}
        df = payments(df, "organization", "vendor_name").withColumns(columns)
        key_hash = F.xxhash64(*join_keys).alias("account_hash")
        return df.filter(F.col("day").isNotNull()).select(
            *join_keys, key_hash, "day", "id", "amount"
        )

    refunds = materialize(prepare_payments(ledger.filter(amount < 0)))
    refund_keys = refunds.select("account_hash").distinct()
    daily_activity = (
        join_lookup(
            prepare_payments(ledger.filter(amount != 0)),
            refund_keys,
            ["account_hash"],
            "semi",
        )
        .groupBy(*join_keys, "day")
        .agg(
            F.max(F.when(amount > 0, F.col("id"))).alias("charge_id"),
            F.bool_or(amount < 0).alias("has_refund"),
        )
    )
    window = (
        Window.partitionBy(*join_keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    charge_day = F.max(F.when(F.col("charge_id").isNotNull(), F.col("day"))).over(
        window
    )
    latest_charge_cols = {
        "charge_id": F.last("charge_id", ignorenulls=True).over(window),
        "days_between": F.datediff("day", charge_day),
    }
    matches = (
        daily_activity.withColumns(latest_charge_cols)
        .filter("has_refund")
        .drop("has_refund")
    )
    return join_lookup(refunds, matches, [*join_keys, "day"]).select(
        F.col("id").alias("refund_id"),
        "organization",
        "vendor_name",
        "amount",
        F.col("day").alias("refund_date"),
        "charge_id",
        "days_between",
    )
