"""Assign stable IDs to staff, who appear in payroll data by name only.

Name matching ignores case, punctuation and accents. A *tenure* is one name at one office,
including returns after a gap, and a *stint* is a run of consecutive quarters within a tenure. Two
tenures are linked as a transfer if one starts as a stint of the other ends, and no other stint with
that name makes the match ambiguous. People with the same name who are employed concurrently, or
many years apart, get separate IDs.

Matching uses only earlier quarters, plus a one-quarter lookahead to check if a stint continues.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from outlay.functions.money import total
from outlay.functions.names import name_key, office_key, without_accents
from outlay.functions.periods import quarter_name, quarter_number
from outlay.functions.text import blank_to_null
from outlay.operators.graph import connected_components
from outlay.operators.joins import join_lookup
from outlay.operators.ordering import largest
from outlay.operators.staff import get_salary_payments
from outlay.sources.scratch import materialize

_NAME_AND_INITIAL = r"(?s)^(.+ .+) ([A-Z])\z"
# Event order within a quarter: earlier stints end, new stints start, single-quarter stints end.
_ENDS, _BEGINS, _ENDS_AT_ONCE = range(3)
_ANY_INITIAL = "any"


def resolve_staff(
    ledger: DataFrame, previous_ids: DataFrame | None = None, max_gap: int = 20
) -> DataFrame:
    """Return one row per person, name variant and office, with the person's `staff_id`.

    A person may be off the payroll for up to `max_gap` quarters. New IDs are a hash of the person's
    first appearance. Pass the previous result as `previous_ids` to preserve all of its IDs, even if
    earlier quarters were backfilled or a transfer in its last quarter proved to be a false match.
    """
    variants = materialize(
        _aggregate_name_variants(_assign_staff_ids(ledger, previous_ids, max_gap))
    )
    with_names = join_lookup(variants, _select_display_names(variants), ["staff_id"])
    return with_names.select("staff_id", "display_name", *variants.columns[1:])


def staff_by_post(ledger: DataFrame, max_gap: int = 20) -> DataFrame:
    """Return `staff_id`, `display_name` and `payments` per payroll name, office and quarter."""
    posts = materialize(_assign_staff_ids(ledger, None, max_gap))
    with_names = join_lookup(
        posts, _select_display_names(_aggregate_name_variants(posts)), ["staff_id"]
    )
    quarter = quarter_name(F.col("quarter")).alias("quarter")
    return with_names.select(
        "name", "office", quarter, "staff_id", "display_name", "payments"
    )


def _assign_staff_ids(
    ledger: DataFrame, previous_ids: DataFrame | None, max_gap: int
) -> DataFrame:
    posts = materialize(_with_tenures(_aggregate_posts(ledger), max_gap))
    careers = connected_components(_build_transfer_edges(posts, max_gap)).toDF(
        "tenure", "career"
    )
    posts = join_lookup(posts, careers, ["tenure"])
    posts = _with_issued_ids(
        posts.withColumn("career", F.coalesce("career", "tenure")), previous_ids
    )

    latest_id = F.max(
        F.when(F.col("issued").isNotNull(), F.struct("quarter", "issued"))
    )["issued"]
    new_id = F.substring(F.sha2(F.min("tenure"), 256), 1, 24)
    career_ids = posts.groupBy("career").agg(
        F.coalesce(latest_id, new_id).alias("career_id")
    )
    staff_id = F.coalesce("issued", "career_id").alias("staff_id")
    with_ids = join_lookup(posts, career_ids, ["career"])
    return with_ids.select(staff_id, "name", "office", "quarter", "payments", "pay")


def _aggregate_name_variants(posts: DataFrame) -> DataFrame:
    return posts.groupBy("staff_id", "name", "office").agg(
        quarter_name(F.min("quarter")).alias("first_quarter"),
        quarter_name(F.max("quarter")).alias("last_quarter"),
        F.sum("payments").alias("payments"),
        total("pay").alias("pay"),
    )


def _select_display_names(variants: DataFrame) -> DataFrame:
    most_frequent_name = largest("payments", "name")["name"]
    return variants.groupBy("staff_id").agg(most_frequent_name.alias("display_name"))


def _aggregate_posts(ledger: DataFrame) -> DataFrame:
    """Aggregate pay by name, office and quarter, and add the `base` name and middle `initial`."""
    normalized_name = name_key(F.replace(without_accents("name"), F.lit("'")))
    return (
        get_salary_payments(ledger)
        .groupBy(
            F.col("vendor_name").alias("name"),
            "office",
            quarter_number().alias("quarter"),
        )
        .agg(F.count("*").alias("payments"), total().alias("pay"))
        .withColumns(
            {
                "base": F.regexp_replace(normalized_name, _NAME_AND_INITIAL, "$1"),
                "initial": blank_to_null(
                    F.regexp_extract(normalized_name, _NAME_AND_INITIAL, 2)
                ),
                "office_key": office_key("office"),
            }
        )
    )


def _with_tenures(posts: DataFrame, max_gap: int) -> DataFrame:
    """Add `tenure`, an ID based on the tenure's first post, and `stint`, the stint's first quarter.

    A missing initial is forward-filled within the name and office, or else back-filled from the
    first known value. Each window partition holds one name at one office, with one row per quarter
    and name variant.
    """

    def ordered_window(*keys: str) -> WindowSpec:
        sort_cols = "quarter", F.asc_nulls_last("initial"), "name", "office"
        return Window.partitionBy("base", "office_key", *keys).orderBy(*sort_cols)

    def follows_gap(window: WindowSpec, max_quarters: int) -> Column:
        gap = F.col("quarter") - F.lag("quarter").over(window) - 1
        return F.coalesce(gap > max_quarters, F.lit(True))

    def forward_fill(value: Column | str, window: WindowSpec) -> Column:
        return F.last(value, ignorenulls=True).over(window)

    era_window = ordered_window("era")
    track_window = ordered_window("era", "track")
    full_era_window = era_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    post_id = F.concat_ws("|", quarter_name(F.col("quarter")), "office_key", "name")
    start_markers = {
        "tenure": F.when(follows_gap(track_window, max_gap), post_id),
        "stint": F.when(follows_gap(track_window, 0), F.col("quarter")),
    }
    return (
        posts.withColumn("is_new", follows_gap(ordered_window(), max_gap))
        .withColumn("era", F.count_if("is_new").over(ordered_window()))
        .withColumn("known", forward_fill("initial", era_window))
        .withColumn(
            "track", F.coalesce("known", F.first("initial", True).over(full_era_window))
        )
        .withColumns(start_markers)
        .withColumns({name: forward_fill(name, track_window) for name in start_markers})
    )


def _build_transfer_edges(posts: DataFrame, max_gap: int) -> DataFrame:
    """Link each tenure to the one whose stint ended just before it, if the match is unambiguous.

    Stints with the same initial take priority. A stint without an initial can then match any other,
    in either direction, but only if the name has had no conflicting initials within `max_gap`.
    """
    event_window = Window.partitionBy("base", "initial").orderBy("quarter", "phase")
    lookback = Window.partitionBy("base", "initial").orderBy("quarter")
    lookback = lookback.rangeBetween(-max_gap - 1, 0)
    lag_1, lag_2 = (
        F.lag(F.struct("quarter", "phase", "tenure"), offset).over(event_window)
        for offset in (1, 2)
    )
    # A stint that ended in the previous quarter is a more likely origin than an overlapping one.
    just_ended = (lag_2["phase"] != _BEGINS) & (
        lag_2["quarter"] == F.col("quarter") - 1
    )
    origin = F.when(
        just_ended & (lag_1["quarter"] == F.col("quarter")), lag_2
    ).otherwise(lag_1)
    has_one_initial = (
        F.min("lowest").over(lookback).eqNullSafe(F.max("highest").over(lookback))
    )
    return (
        _moments(posts)
        .withColumns({"origin": origin, "one_initial": has_one_initial})
        .filter(
            (F.col("phase") == _BEGINS) & F.col("opens_tenure") & F.col("one_initial")
        )
        .filter((F.col("origin.phase") != _BEGINS) & F.col("origin.tenure").isNotNull())
        .filter(F.col("quarter") - F.col("origin.quarter") - 1 <= max_gap)
        .dropna(subset=["tenure"])
        .groupBy(F.col("tenure").alias("a"))
        .agg(F.min_by("origin.tenure", F.col("initial") == _ANY_INITIAL).alias("b"))
    )


def _moments(posts: DataFrame) -> DataFrame:
    """Return stint start and end events for each name, both per initial and across all initials.

    `tenure` is null when multiple stints share an event.
    """

    def make_event(quarter_col: str, phase: Column, initial_col: str) -> Column:
        fields = {
            "quarter": F.col(quarter_col),
            "phase": phase,
            "known": F.col(initial_col),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    stints = posts.groupBy("base", "tenure", "stint").agg(
        F.max("quarter").alias("last"),
        F.max(F.when(F.col("quarter") == F.col("stint"), F.col("known"))).alias(
            "known_first"
        ),
        F.max("known").alias("known_last"),
    )
    end_phase = F.when(F.col("stint") < F.col("last"), _ENDS).otherwise(_ENDS_AT_ONCE)
    events = make_event("stint", F.lit(_BEGINS), "known_first"), make_event(
        "last", end_phase, "known_last"
    )
    return (
        stints.select("base", "tenure", "stint", F.inline(F.array(*events)))
        .withColumn(
            "initial",
            F.explode(F.array(F.nvl("known", F.lit("")), F.lit(_ANY_INITIAL))),
        )
        .groupBy("base", "initial", "quarter", "phase")
        .agg(
            F.when(F.count("*") == 1, F.min("tenure")).alias("tenure"),
            F.bool_and(F.startswith("tenure", quarter_name(F.col("stint")))).alias(
                "opens_tenure"
            ),
            F.min("known").alias("lowest"),
            F.max("known").alias("highest"),
        )
    )


def _with_issued_ids(posts: DataFrame, previous_ids: DataFrame | None) -> DataFrame:
    """Add each post's previously assigned staff ID as `issued`, or null if it had none."""
    if previous_ids is None:
        return posts.withColumn("issued", F.lit(None).cast("string"))
    quarters = F.sequence(
        *(quarter_number(F.col(f"{bound}_quarter")) for bound in ("first", "last"))
    )
    ids_by_post = (
        previous_ids.withColumn("quarter", F.explode(quarters))
        .groupBy("name", "office", "quarter")
        .agg(F.max_by("staff_id", "first_quarter").alias("issued"))
    )
    return posts.join(ids_by_post, ["name", "office", "quarter"], "left")
