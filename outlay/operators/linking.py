"""Model the ledger as a star schema: payments with office, payee and category dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.names import category_key, firm_key, office_name
from outlay.functions.text import blank_to_null
from outlay.operators.entities import resolve_offices, resolve_vendors
from outlay.operators.identities import staff_by_post
from outlay.operators.joins import Lookup
from outlay.operators.keys import hash_key, assign_stable_keys
from outlay.operators.staff import is_salary
from outlay.operators.views import payments
from outlay.schema import FIELDS, PERSONNEL
from outlay.session import run_concurrently
from outlay.sources.scratch import materialize

STAFF = "staff"
VENDOR = "vendor"
UNRESOLVED = "unresolved"
# Dimension tables referenced by payments, mapped to their key columns.
DIMENSIONS = {
    "offices": "office_key",
    "payees": "payee_key",
    "categories": "category_key",
}

_OFFICE = "office"


def link_tables(
    ledger: DataFrame, registry: DataFrame | None = None, release: int = 1
) -> dict[str, DataFrame]:
    """Build the `payments` fact table, the `DIMENSIONS`, `aliases` and `key_changes`.

    Offices are deduplicated by `resolve_offices`. A payee is a person (see `resolve_staff`), a firm
    (see `resolve_vendors`) or an unresolved name. Pass the previous `aliases` table as `registry`
    to preserve its keys (see `keys.assign_stable_keys`). Entity resolution runs on aggregates;
    individual payments only need key lookups.
    """
    facts = payments(ledger).select("id", *FIELDS)
    offices, vendors, posts = run_concurrently(
        ledger.sparkSession,
        lambda: _resolve_mentions(resolve_offices(facts), _OFFICE, "name"),
        lambda: _resolve_mentions(resolve_vendors(facts), VENDOR, "name"),
        lambda: materialize(staff_by_post(facts)),
    )
    unresolved = facts.filter(_payee_kind() == UNRESOLVED).selectExpr(
        "vendor_name AS display_name"
    )
    unresolved = _resolve_mentions(
        unresolved.distinct(), UNRESOLVED, "display_name", "display_name"
    )
    mentions = Lookup(offices.union(vendors).union(unresolved))
    staff = _resolve_mentions(posts, STAFF, _post_key("name", "office"), "staff_id")

    keys = assign_stable_keys(
        _build_aliases(facts, mentions).union(_build_staff_aliases(posts)),
        registry,
        release,
    )
    keyed_mentions = keys.by_entity.join(mentions.table.union(staff), ["entity"])
    is_office = F.col("kind") == _OFFICE
    linked = facts
    for key, mention, kind_filter in (
        ("payee_key", _payee_mention(), ~is_office),
        ("office_key", _office_mention(), is_office),
    ):
        lookup = Lookup(
            keyed_mentions.filter(kind_filter).select(
                "mention", F.col("key").alias(key)
            )
        )
        fact_mentions = facts.select(mention.alias("mention"))
        linked = lookup.attach(
            linked.withColumn("mention", mention), ["mention"], keys_from=fact_mentions
        )
    category = category_key("category")
    category_hash = hash_key(F.lit("category"), category).alias("category_key")

    entities = keyed_mentions.select("key", "kind", "display_name").distinct()
    raw_categories = facts.select("category").distinct()
    return {
        "payments": linked.select(
            *facts.columns, "office_key", "payee_key", category_hash
        ),
        "offices": entities.filter(is_office).drop("kind").toDF("office_key", "office"),
        "payees": entities.filter(~is_office).toDF("payee_key", "payee_kind", "payee"),
        "categories": raw_categories.select(
            category_hash, category.alias("category")
        ).distinct(),
        "aliases": keys.registry,
        "key_changes": keys.changes,
    }


def find_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the dimension keys that are null, missing, duplicated or unreferenced."""
    foreign_keys = (
        F.struct(F.lit(table).alias("table"), F.col(key).alias("key"))
        for table, key in DIMENSIONS.items()
    )
    keys = tables["payments"].select(
        F.inline(F.array(*foreign_keys)), F.lit(True).alias("is_use")
    )
    for table, key in DIMENSIONS.items():
        keys = keys.union(tables[table].select(F.lit(table), key, F.lit(False)))
    key_counts = keys.groupBy("table", "key").agg(
        F.count_if(~F.col("is_use")).alias("rows"), F.count_if("is_use").alias("uses")
    )
    return key_counts.filter("key IS NULL OR rows != 1 OR uses = 0")


def named_payments(tables: dict[str, DataFrame]) -> DataFrame:
    """Denormalize payments by joining in `office`, `payee_kind`, `payee` and `category`."""
    facts = tables["payments"].drop("category")
    lookups = {key: Lookup(tables[table]) for table, key in DIMENSIONS.items()}
    dimension_cols = (
        name for lookup in lookups.values() for name in lookup.table.columns
    )
    output_cols = dict.fromkeys([*reversed(lookups), *facts.columns, *dimension_cols])
    # Run shuffle joins first to avoid shuffling the columns added by broadcast joins.
    for key in sorted(lookups, key=lambda key: lookups[key].is_small):
        facts = lookups[key].attach(facts, [key], keys_from=tables["payments"])
    return facts.select(*output_cols)


def _resolve_mentions(
    df: DataFrame, kind: str, name_col: Column | str, entity_col: str = "entity"
) -> DataFrame:
    """Map each `mention` (a name as it appears in payments) to its resolved entity."""
    return df.select(
        _add_prefix(kind, name_col).alias("mention"),
        _add_prefix(kind, entity_col).alias("entity"),
        F.lit(kind).alias("kind"),
        "display_name",
    )


def _build_aliases(facts: DataFrame, mentions: Lookup) -> DataFrame:
    """Build non-staff aliases from mentions and the codes and name keys that link them."""
    is_vendor = _payee_kind() == VENDOR
    has_office = office_name("organization") != ""
    office_code = F.when(
        has_office, _add_prefix("office code", blank_to_null("organization_code"))
    )
    vendor_id = F.when(is_vendor, _add_prefix("vendor id", blank_to_null("vendor_id")))
    mention_structs = (
        F.struct(mention.alias("mention"), code.alias("code"), firm.alias("firm"))
        for mention, code, firm in (
            (_office_mention(), office_code, F.lit("")),
            (_payee_mention(), vendor_id, F.when(is_vendor, F.col("vendor_name"))),
        )
    )
    mention_counts = (
        facts.select("quarter", F.inline(F.array(*mention_structs)))
        .filter(~F.col("mention").startswith(f"{STAFF}:"))
        .groupBy("mention", "code", "firm")
        .agg(F.count("*").alias("weight"), F.min("quarter").alias("since"))
    )
    aliases = F.array(
        "mention", "code", _add_prefix("vendor key", blank_to_null(firm_key("firm")))
    )
    # A mention can only be a hot key if it has many codes, so detect skew on those rows alone.
    with_codes = mention_counts.filter(F.col("code").isNotNull())
    return (
        mentions.join(mention_counts, ["mention"], keys_from=with_codes)
        .withColumn("alias", F.explode(F.array_compact(aliases)))
        .groupBy("entity", "alias")
        .agg(F.sum("weight").alias("weight"), F.min("since").alias("since"))
    )


def _build_staff_aliases(posts: DataFrame) -> DataFrame:
    """Build one alias per staff post, weighted by its precomputed payment count."""
    return posts.select(
        _add_prefix(STAFF, "staff_id").alias("entity"),
        _add_prefix(STAFF, _post_key("name", "office")).alias("alias"),
        F.col("payments").alias("weight"),
        F.col("quarter").alias("since"),
    )


def _payee_kind() -> Column:
    is_purchase = (F.col("vendor_name") != "") & (F.col("category") != PERSONNEL)
    return F.when(is_salary(), STAFF).when(is_purchase, VENDOR).otherwise(UNRESOLVED)


def _office_mention() -> Column:
    return _add_prefix(_OFFICE, office_name("organization"))


def _payee_mention() -> Column:
    staff_key = F.when(is_salary(), _post_key("vendor_name", "organization"))
    return F.concat_ws(":", _payee_kind(), staff_key.otherwise(F.col("vendor_name")))


def _post_key(name_col: str, office_col: str) -> Column:
    """Build a composite key that distinguishes staff with the same name by office and quarter.

    The length prefix makes the boundary between the office and staff names unambiguous.
    """
    return F.concat_ws(":", "quarter", F.length(office_col), office_col, name_col)


def _add_prefix(prefix: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{prefix}:"), value)
