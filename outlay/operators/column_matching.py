"""Schema drift handling: identify renamed columns by their values and map them to known headers.

Cells are mapped to columns by header name, so a file with a renamed amount column is rejected and
any other renamed column is silently dropped. Files with known headers provide the reference values
for each column.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.cells import decode_utf8, split_cells
from outlay.functions.columns import prevent_pushdown
from outlay.functions.text import strip
from outlay.layouts import FEEDS, Filings
from outlay.operators.filings import with_headers
from outlay.operators.joins import Lookup, join_lookup
from outlay.operators.lineage import with_feed_and_quarter
from outlay.session import id_range_bucket, spread
from outlay.sources.scratch import materialize

MATCHED = "matched"
AMBIGUOUS = "ambiguous"
UNMATCHED = "unmatched"
KNOWN_HEADERS = frozenset(header for feed in FEEDS for header in feed.headers.values())

_COLUMN_KEY = ["file_name", "position"]
# Minimum fraction of a higher-ranked candidate's votes needed to count as a competing match.
_RUNNER_UP_RATIO = 0.5


def with_aliases(filings: Filings, aliases: Mapping[str, str]) -> Filings:
    """The filings with unknown header names replaced by the known ones that `aliases` gives.

    A name stays as it is in a header that has the known one too.
    """
    for name, known in aliases.items():
        if not name or name in KNOWN_HEADERS or known not in KNOWN_HEADERS:
            raise ValueError(
                f"{name}={known} does not lead from an unknown header to a known one."
            )
    if not aliases:
        return filings
    alias_map = F.map_from_arrays(F.lit(list(aliases)), F.lit(list(aliases.values())))

    def resolve_and_quote(name: Column) -> Column:
        known = F.try_element_at(alias_map, name)
        resolved = F.when(~F.array_contains("names", known), known).otherwise(name)
        return F.format_string('"%s"', F.replace(resolved, F.lit('"'), F.lit('""')))

    header = F.array_join(F.transform("names", resolve_and_quote), ",").cast("binary")
    renamed = F.when(F.arrays_overlap("names", F.map_keys(alias_map)), header)
    files = with_headers(filings.files).withColumn(
        "header_bytes", F.nvl(renamed, "header_bytes")
    )
    return Filings(files.select(*filings.files.columns), filings.records)


def find_unknown_headers(files: DataFrame) -> DataFrame:
    """Return `file_name`, `quarter`, 1-based `position` and `header` for unmapped named columns."""
    headers = with_headers(with_feed_and_quarter(files))
    exploded = headers.select("*", F.posexplode("names").alias("at", "header"))
    position = (F.col("at") + 1).alias("position")
    return exploded.filter(_is_unknown_header()).select(
        "file_name", "quarter", position, "header"
    )


def match_unknown_columns(filings: Filings, min_share: float = 0.2) -> DataFrame:
    """Find the most likely known column for each row of `find_unknown_headers`.

    Each non-empty cell (counted in `filled`) has one vote. The vote is split among the known
    columns of the same feed and layout, weighted by how often they contain the same value or, if
    none does, the same character pattern. The `candidate` is the column with the highest vote
    `share` among those missing from the file, with ties broken by name ascending. The `verdict` is:

    - `unmatched` if there is no candidate, or its share is below `min_share` or less than half that
      of a column already in the file;
    - `ambiguous` if another missing column has at least half its share (e.g. when two date columns
      are renamed), or if two columns in the file match the same candidate;
    - `matched` otherwise.
    """
    headers = materialize(
        with_headers(with_feed_and_quarter(filings.files)).drop("header_bytes")
    )
    unknown_columns = find_unknown_headers(filings.files)
    features = _extract_cell_features(
        filings.records, headers.join(unknown_columns, "file_name", "semi")
    )
    unknown_features = materialize(
        features.filter(_is_unknown_header())
        .groupBy(*_COLUMN_KEY, "text", "shape")
        .count()
    )
    weights = _compute_vote_weights(
        _extract_cell_features(filings.records, headers).filter(_is_known_header()),
        unknown_features,
    )

    by_text = unknown_features.withColumnRenamed("text", "trait")
    unmatched_text = by_text.join(weights, "trait", "anti").withColumn(
        "trait", F.col("shape")
    )
    by_shape = unmatched_text.groupBy(*_COLUMN_KEY, "trait").agg(
        F.sum("count").alias("count")
    )
    votes = (
        by_shape.unionByName(by_text.drop("shape"))
        .join(weights, "trait")
        .groupBy(*_COLUMN_KEY, "candidate")
        .agg(F.sum(F.col("count") * F.col("part")).alias("votes"))
    )
    cell_counts = unknown_features.groupBy(*_COLUMN_KEY).agg(
        F.sum("count").alias("filled")
    )
    shares = votes.join(cell_counts, _COLUMN_KEY).withColumn(
        "share", F.expr("round(votes / filled, 6)")
    )
    candidates = _aggregate_votes(
        shares.join(headers.select("file_name", "names"), "file_name")
    )
    return _classify_matches(
        unknown_columns.join(cell_counts, _COLUMN_KEY, "left").join(
            candidates, _COLUMN_KEY, "left"
        ),
        min_share,
    )


def _extract_cell_features(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with `text` and `shape` hashes scoped to its layout."""
    file_headers = headers.select("file_name", "feed", "layout", "names")
    records = spread(records, "file_name", id_range_bucket("record_id"))
    joined = join_lookup(records, file_headers, ["file_name"], "inner")
    cells = F.posexplode(split_cells(decode_utf8("record_bytes"))).alias(
        "at", "written"
    )
    # The shape masks each word as A and each digit as 9: `5-Jan-16` becomes `9-A-99`.
    shape = F.translate(F.regexp_replace("cell", r"\p{L}+", "A"), "012345678", "9" * 9)
    return (
        joined.select(*file_headers.columns, cells)
        .withColumn("cell", prevent_pushdown(strip("written")))
        .filter(F.col("cell") != "")
        .select(
            "file_name",
            "feed",
            (F.col("at") + 1).alias("position"),
            F.get("names", "at").alias("header"),
            F.xxhash64("feed", "layout", F.lit("text"), "cell").alias("text"),
            F.xxhash64("feed", "layout", F.lit("shape"), shape).alias("shape"),
        )
    )


def _compute_vote_weights(
    known_features: DataFrame, unknown_features: DataFrame
) -> DataFrame:
    """Compute each `candidate`'s fraction (`part`) of the known cells per text or shape `trait`."""
    feature = F.explode(F.array("text", "shape")).alias("trait")
    occurrences = known_features.select(F.col("header").alias("candidate"), feature)
    feature_lookup = Lookup(unknown_features.select(feature).distinct())
    if feature_lookup.is_small:
        # Unknown columns are rare, so this filters out most cells before the aggregation.
        occurrences = feature_lookup.join(occurrences, ["trait"], "semi")
    weight = F.col("count") / F.sum("count").over(Window.partitionBy("trait"))
    counts = occurrences.groupBy("trait", "candidate").count()
    return materialize(counts.select("trait", "candidate", weight.alias("part")))


def _aggregate_votes(shares: DataFrame) -> DataFrame:
    """Select each column's best `candidate`, with its `share` and the runner-up's `next_share`.

    `top_share` is the highest share overall, including columns already in the file.
    """
    sort_key = F.struct((-F.col("share")).alias("negated"), "candidate")
    missing_cols = F.collect_list(
        F.when(~F.array_contains("names", F.col("candidate")), sort_key)
    )
    ranked = shares.groupBy(*_COLUMN_KEY).agg(
        F.sort_array(missing_cols).alias("lacking"), F.max("share").alias("top_share")
    )
    best = F.get("lacking", 0)
    runner_up = F.get("lacking", 1)
    share_cols = {"share": -best["negated"], "next_share": -runner_up["negated"]}
    return ranked.withColumn("candidate", best["candidate"]).withColumns(share_cols)


def _classify_matches(candidates: DataFrame, min_share: float) -> DataFrame:
    share = F.col("share")
    is_likely = (
        share.isNotNull()
        & (share >= min_share)
        & (share >= _RUNNER_UP_RATIO * F.col("top_share"))
    )
    match_count = F.count_if(is_likely).over(
        Window.partitionBy("file_name", "candidate")
    )
    is_ambiguous = (F.col("next_share") >= _RUNNER_UP_RATIO * share) | (match_count > 1)
    status = (
        F.when(~is_likely, UNMATCHED).when(is_ambiguous, AMBIGUOUS).otherwise(MATCHED)
    )
    classified = candidates.fillna(0, ["filled"]).withColumn("verdict", status)
    return classified.select(
        *_COLUMN_KEY, "header", "filled", "candidate", "share", "verdict"
    )


def _is_known_header() -> Column:
    feed_name, header = F.col("feed"), F.col("header")
    return reduce(
        or_,
        (
            (feed_name == feed.name) & header.isin(*feed.headers.values())
            for feed in FEEDS
        ),
    )


def _is_unknown_header() -> Column:
    return (F.col("header") != "") & ~_is_known_header()
