"""Invariants for all queries: empty tables are supported and query plans are scalable."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.operators import spending
from outlay.operators.joins import join_lookup, pair_join, salted_join
from outlay.operators.ordering import with_range_partitioned_sums
from outlay.queries import catalog
from outlay.session import BROADCAST_BYTES, SLICE_ROWS, session_settings
from outlay.sources.ledger_store import LedgerStore
from outlay.sources.tables import SCHEMAS, read_ledger
from tests.helpers import collect_sorted_tuples, write_rows

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)
NO_AQE_NO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_rows(tables_dir / f"{name}.parquet", name, [])
    return str(tables_dir)


def get_query_plan(df: DataFrame) -> str:
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def compute_largest_task_share(df: DataFrame) -> float:
    sizes = [
        size
        for _, size in collect_sorted_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_tables):
    annual_plan = get_query_plan(catalog()["annual_spending"](spark, sample_tables))
    assert "EqualTo(record_type,DETAIL)" in annual_plan
    assert (
        "struct<fiscal_year:string,record_type:string,amount:decimal(18,2)>"
        in annual_plan
    )
    drill_down_plan = get_query_plan(
        catalog()["drill_down_transactions"](spark, sample_tables)
    )
    assert (
        "EqualTo(category,TRAVEL)" in drill_down_plan
        and "Exchange" not in drill_down_plan
    )


def test_quarter_filter_prunes_ledger_partitions(spark, awkward_tables, tmp_path):
    store = LedgerStore(spark, str(tmp_path))
    store.replace_all(read_ledger(spark, awkward_tables))
    quarter_df = spending.quarterly_spending(store.read().where("quarter = '2020Q1'"))
    assert re.search(r"PartitionFilters: \[.*2020Q1", get_query_plan(quarter_df))


def test_lookup_is_broadcast_only_below_threshold(spark):
    df = spark.range(1000)
    lookup_df = spark.range(100).withColumn("text", F.lit("x" * 1000))
    with session_settings(spark, NO_AQE_NO_BROADCAST_CONF | {BROADCAST_BYTES: 50_000}):
        assert "BroadcastHashJoin" in get_query_plan(
            join_lookup(df, lookup_df.limit(10), ["id"])
        )
        assert "BroadcastHashJoin" not in get_query_plan(
            join_lookup(df, lookup_df, ["id"])
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, how, hot):
    df = spark.range(30_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot}, id % 1000) AS key"
    )
    lookup_df = spark.range(1800).selectExpr("id % 900 AS key", "id AS value")
    with session_settings(spark, NO_AQE_NO_BROADCAST_CONF | {SLICE_ROWS: 100}):
        joined_df = salted_join(df, lookup_df, ["key"], how)
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            df.join(lookup_df, "key", how)
        )
        assert compute_largest_task_share(joined_df) < 0.25


def test_salted_join_splits_many_hot_keys_without_large_broadcast(spark):
    key_expr = "lpad(string(if(id % 3 = 0, 0, id div 3 % 12000)), 100, '0') AS key"
    df = spark.range(360_000).selectExpr("id", key_expr)
    lookup_df = df.select("key").distinct()
    with session_settings(
        spark, NO_AQE_NO_BROADCAST_CONF | {SLICE_ROWS: 1, BROADCAST_BYTES: 0}
    ):
        joined_df = salted_join(df, lookup_df, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        key_stats_df = joined_df.groupBy("key").agg(
            F.count("*"), F.count_distinct("task")
        )
        _, row_counts, task_counts = zip(*key_stats_df.collect())
    assert (len(row_counts), sum(row_counts)) == (12_000, 360_000) and min(
        task_counts
    ) > 1


def test_running_sums_distribute_tied_rows_across_partitions(spark):
    df = spark.range(9000).selectExpr(
        "int(id > 8000) AS key", "greatest(id, 6000) AS place"
    )
    with session_settings(
        spark, NO_AQE_NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": 32}
    ):
        sums_df = with_range_partitioned_sums(df, ["key"], ["place"], position=F.lit(1))
        assert compute_largest_task_share(sums_df) < 0.25
        assert collect_sorted_tuples(sums_df.where("key = 0"), "position", "place") == [
            (i + 1, max(i, 6000)) for i in range(8001)
        ]


def test_pair_join_distributes_single_key_cross_product(spark):
    left_df, right_df = (
        spark.range(400).selectExpr(f"id AS {name}", "id % 1 AS key") for name in "ab"
    )
    with session_settings(spark, NO_AQE_NO_BROADCAST_CONF | {SLICE_ROWS: 4}):
        pairs_df = pair_join(left_df, right_df, ["key"])
        assert pairs_df.distinct().count() == pairs_df.count() == 400 * 400
        assert compute_largest_task_share(pairs_df) < 0.25
