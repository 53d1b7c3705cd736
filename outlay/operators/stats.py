"""Build the entries of the ledger's statistics document as one flat table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.money import total, sum_if
from outlay.functions.text import blank_to_null, contains_any
from outlay.operators.views import filled, is_detail
from outlay.schema import ALLOWANCE_KEYWORD

# Maximum number of entries in each ranked section.
RANKING_LENGTHS = {"category": 20, "organization": 50, "vendor": 50, "member": 100}


def build_stats_entries(
    ledger: DataFrame, limits: Mapping[str, int] = RANKING_LENGTHS
) -> DataFrame:
    """Return one row per entry: section, name, label, records, detail_records, total.

    The `overall` and `quarter` sections count all record types. `label`, `program` and the
    ranked sections cover payments only.
    """
    counts_all_rows = F.col("section").isin("overall", "quarter")
    # Ensure that an empty ledger still produces an overall entry.
    default_entry = ledger.sparkSession.sql(
        "SELECT 'overall' AS section, '' AS name, '' AS label"
    )
    entries = (
        _aggregate_breakdowns(ledger)
        .select(F.inline(_section_entries()), "records", "detail_records", "total")
        .filter(
            F.col("name").isNotNull()
            & (counts_all_rows | (F.col("detail_records") > 0))
        )
        .unionByName(default_entry, allowMissingColumns=True)
        .fillna(0, ["records", "detail_records"])
        .groupBy("section", "name", "label")
        .agg(
            F.when(counts_all_rows, F.sum("records")).alias("records"),
            F.sum("detail_records").alias("detail_records"),
            total("total").alias("total"),
        )
    )
    return _truncate_rankings(entries, limits)


def _aggregate_breakdowns(ledger: DataFrame) -> DataFrame:
    """Aggregate the three grouping sets that all sections derive from in a single scan."""
    grouping_sets = [
        ["quarter", "category"],
        ["organization", "fiscal_year", "program"],
        ["vendor_name"],
    ]
    return (
        filled(ledger)
        .groupingSets(grouping_sets, *(key for keys in grouping_sets for key in keys))
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_detail()).alias("detail_records"),
            sum_if(is_detail()).alias("total"),
        )
    )


def _section_entries() -> Column:
    """Return an array with one entry per section, with a null name if the group is not in it."""
    name_exprs = {
        "overall": F.when(F.col("quarter").isNotNull(), ""),
        "quarter": F.col("quarter"),
        "label": blank_to_null("fiscal_year"),
        "program": blank_to_null("program"),
        "category": blank_to_null("category"),
        "organization": blank_to_null("organization"),
        "vendor": blank_to_null("vendor_name"),
        "member": F.when(
            contains_any("program", ALLOWANCE_KEYWORD), F.col("organization")
        ),
    }

    def build_entry(section: str) -> Column:
        label = F.col("fiscal_year") if section == "member" else F.lit("")
        fields = {
            "section": F.lit(section),
            "name": name_exprs[section],
            "label": label,
        }
        return F.struct(*(value.alias(field) for field, value in fields.items()))

    return F.array(*map(build_entry, name_exprs))


def _truncate_rankings(entries: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Keep the top N entries of each ranked section and all entries of the other sections.

    Each unranked entry gets its own window partition, so it always ranks first. The constant
    bound lets Spark apply a window group limit both before and after the shuffle.
    """
    limit_by_section = F.map_from_arrays(
        F.lit(list(limits)), F.lit(list(limits.values()))
    )
    limit = F.try_element_at(limit_by_section, "section")
    window = Window.partitionBy("section", F.when(limit.isNull(), F.col("name")))
    rank = F.row_number().over(window.orderBy(F.desc("total"), "name", "label"))
    return (
        entries.withColumn("place", rank)
        .filter(F.col("place") <= max(limits.values()))
        .filter(limit.isNull() | (F.col("place") <= limit))
        .drop("place")
    )
