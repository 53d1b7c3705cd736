"""Test source mixing against a reference budget allocation and sort-based selection."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle, groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from outlay.llm import mixing, queries
from tests.helpers import make_df, collect_dicts, read_table_rows, collect_sorted_tuples
from tests.llm.support import add_conflicting_columns


def allocate_budget(
    sizes: dict, weights: dict, budget: Fraction, max_copies: int
) -> dict:
    targets = {}
    remaining = budget * sum(sizes.values())
    while uncapped_sources := sizes.keys() - targets.keys():
        scale = remaining / sum(weights[source] for source in uncapped_sources)
        capped = {
            s: max_copies * sizes[s]
            for s in uncapped_sources
            if scale * weights[s] > max_copies * sizes[s]
        }
        targets |= capped or {
            source: scale * weights[source] for source in uncapped_sources
        }
        remaining -= sum(capped.values())
    return targets


def test_sampled_size_per_source_is_close_to_target(spark, corpus):
    sizes = Counter()
    for doc in read_table_rows(corpus, "documents"):
        sizes[doc["source"]] += len((doc["text"] or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = allocate_budget(
        sizes, dict(zip(sorted_sources, cycle([3, 1, 2]))), Fraction(3, 2), 2
    )

    by_source = defaultdict(list)
    for row in collect_dicts(queries.source_mix(spark, corpus)):
        by_source[row["source"]].append(row)
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(float(targets[row["source"]]))
    assert {
        source: sum(row["size"] for row in by_source[source]) for source in by_source
    } == sizes
    for source, rows in by_source.items():
        abs_error = abs(sum(row["taken"] for row in rows) - targets[source])
        assert abs_error <= max(row["size"] for row in rows) / 2


def test_threshold_samples_match_sort_based_selection_and_are_nested(spark):
    # Draws that differ only in their low-order bits force full refinement of the boundary bucket.
    sized_df = spark.range(6000).selectExpr(
        "id",
        "if(id % 3 = 0, 'crowded', 'spread') AS source",
        "id % 7 + 1 AS size",
        "if(id % 3 = 0, id, shiftrightunsigned(xxhash64(id), 4)) AS draw",
    )
    sampled_ids = []
    for budget in (0.31, 0.53):
        mixed_rows = collect_dicts(
            mixing.mix(sized_df, {"crowded": 1, "spread": 2}, budget)
        )
        mixed_rows.sort(key=itemgetter("source", "draw"))
        for _, rows in groupby(mixed_rows, itemgetter("source")):
            cumulative_size = 0
            for row in rows:
                assert row["copies"] == (
                    cumulative_size + row["size"] / 2 < row["target"]
                )
                cumulative_size += row["size"]
        sampled_ids.append({row["id"] for row in mixed_rows if row["copies"]})
    assert sampled_ids[0] < sampled_ids[1]


def test_resampling_duplicates_meets_budget_regardless_of_partitioning(spark):
    docs_df = spark.range(1000).selectExpr(
        "7 AS doc_id", "'a b c d e' AS text", "'s' AS source"
    )
    docs_df = add_conflicting_columns(docs_df, "so_far").withColumn(
        "note", F.monotonically_increasing_id() % 3
    )
    first, second = (
        collect_sorted_tuples(
            mixing.resample(
                docs_df.repartition(n_partitions), [1], budget=1.5, max_copies=2
            )
        )
        for n_partitions in (2, 7)
    )
    assert len(first) == 1500 and first == second


def test_resampling_repeats_and_drops_whole_rows(spark, as_if_large):
    rows = [
        (1, "a b", "small"),
        (2, None, "wordless"),
        (3, "c d e", "unwanted"),
        (None, "f", None),
    ]
    docs_df = make_df(spark, rows, "doc_id bigint, text string, source string")
    docs_df = add_conflicting_columns(docs_df, "size", "draw", "copies", "plan")
    resampled_df = mixing.resample(
        docs_df, {"small": 1, "wordless": 1, None: 1}, budget=5, max_copies=3
    )
    assert resampled_df.columns == docs_df.columns
    assert (
        collect_sorted_tuples(resampled_df, "text", "size")
        == [("a b", "clutter")] * 3 + [("f", "clutter")] * 3
    )
