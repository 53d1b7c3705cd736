"""Operations on office codes and vendor ids, which are only present in the newest layout."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.periods import is_quarter
from outlay.operators.joins import Lookup
from outlay.operators.ordering import largest
from outlay.operators.views import non_empty
from outlay.session import run_concurrently


def backfill_codes(ledger: DataFrame) -> DataFrame:
    """Backfill missing codes where the name maps to exactly one code elsewhere in the ledger.

    Adds `organization_status` and `vendor_status`: given, filled, ambiguous or unknown. All other
    columns pass through unchanged.
    """
    office_lookup, vendor_lookup = run_concurrently(
        ledger.sparkSession,
        lambda: _build_code_lookup(ledger, "organization", "organization_code"),
        lambda: _build_code_lookup(ledger, "vendor_name", "vendor_id"),
    )
    df = _fill_missing_codes(
        office_lookup.join(ledger, ["organization"]),
        "organization_code",
        "organization_status",
    )
    df = vendor_lookup.join(df, ["vendor_name"], keys_from=ledger)
    df = _fill_missing_codes(df, "vendor_id", "vendor_status")
    return df.select(
        *dict.fromkeys([*ledger.columns, "organization_status", "vendor_status"])
    )


def office_name_history(ledger: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history for each office code, with validity ranges in quarters."""
    quarterly_names = (
        ledger.filter(non_empty("organization_code", "organization") & is_quarter())
        .groupBy("organization_code", "quarter", "organization")
        .count()
        .groupBy("organization_code", "quarter")
        .agg(largest("count", "organization")["organization"].alias("organization"))
    )
    window = Window.partitionBy("organization_code").orderBy("quarter")
    name_changed = ~F.col("organization").eqNullSafe(F.lag("organization").over(window))
    return (
        quarterly_names.withColumn("renamed", name_changed)
        .filter("renamed")
        .select(
            "organization_code",
            F.row_number().over(window).alias("version"),
            "organization",
            F.col("quarter").alias("valid_from"),
            F.lead("quarter").over(window).alias("valid_to"),
        )
    )


def _build_code_lookup(ledger: DataFrame, name_col: str, code_col: str) -> Lookup:
    pairs = (
        ledger.filter(non_empty(name_col, code_col))
        .select(name_col, code_col)
        .distinct()
    )
    return Lookup(
        pairs.groupBy(name_col).agg(
            F.count("*").alias("_codes"), F.min(code_col).alias("_code")
        )
    )


def _fill_missing_codes(joined: DataFrame, code_col: str, status_col: str) -> DataFrame:
    has_code = F.col(code_col) != ""
    is_unambiguous = F.col("_codes") == 1
    status = (
        F.when(has_code, "given")
        .when(is_unambiguous, "filled")
        .when(F.col("_codes") > 1, "ambiguous")
        .otherwise("unknown")
    )
    code = (
        F.when(has_code, F.col(code_col))
        .when(is_unambiguous, F.col("_code"))
        .otherwise("")
    )
    return joined.withColumns({status_col: status, code_col: code}).drop(
        "_codes", "_code"
    )
