"""Tests for joining lookup tables that are too large to broadcast in full."""

import pytest

from outlay.operators.joins import BlockedRows, Lookup
from outlay.session import BROADCAST_BYTES, SLICE_ROWS, session_settings
from tests.helpers import make_df, count_shuffled_rows, collect_sorted_tuples


@pytest.mark.parametrize("limit", [-1, 10, 400])
def test_attach_matches_left_join_at_any_broadcast_threshold(spark, limit):
    keys = [
        *(key for key in range(40) for _ in range(40 // (key + 1))),
        *[None, 99] * 20,
    ]
    df = make_df(spark, list(enumerate(keys)) * 2, "id int, key int")
    lookup_rows = [(key, f"name {key}") for key in (*range(35), 0, 30, None)]
    lookup_df = make_df(spark, lookup_rows, "key int, name string")
    with session_settings(spark, {BROADCAST_BYTES: limit, SLICE_ROWS: 5}):
        actual = collect_sorted_tuples(Lookup(lookup_df).attach(df, ["key"]))
    assert actual == collect_sorted_tuples(df.join(lookup_df, "key", "left"))


def test_blocks_split_only_hot_keys_and_join_with_single_shuffle(spark):
    df = spark.range(4000).selectExpr(
        "id", "id % 3 AS kind", "if(id < 2000, id DIV 2, NULL) key"
    )
    blocks = BlockedRows(df, ["kind", "key"], 200)
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(blocks.rows.groupBy("_block").count())
        )
        < 600
    )
    assert blocks.rows.dropna().select("_block", "key").distinct().count() == 1000

    joined_df = blocks.gather(blocks.rows)
    lookup_row_count = 0
    for key in ("kind", "key"):
        lookup_rows = collect_sorted_tuples(
            blocks.rows.selectExpr("_block", key, f"-{key}").distinct()
        )
        lookup_df = blocks.gather(
            make_df(spark, lookup_rows, f"_block int, {key} long, minus_{key} long")
        )
        joined_df = joined_df.join(
            lookup_df.hint("shuffle_hash"), ["_block", key], "left"
        )
        lookup_row_count += len(lookup_rows)
    assert count_shuffled_rows(joined_df) <= 4000 + lookup_row_count
    expected_df = df.selectExpr("id", "-kind", "-key")
    assert collect_sorted_tuples(
        joined_df, "id", "minus_kind", "minus_key"
    ) == collect_sorted_tuples(expected_df)
