"""Synthetic text and DataFrame helpers for the corpus operator tests."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.llm.inputs import SCHEMAS
from outlay.llm.queries import sql_text
from tests.helpers import assert_same_rows, make_df, collect_dicts

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "th er on an re ing ly st the wh".split(),
    "bb": "eau oi ou é è que ment ier aux le".split(),
    "cc": "sch ung ein ü ß keit ver ge ach pf".split(),
}


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "one TWO",
    "\xc9t\xe9 \xa0 \u0130 \U0001f600 é \x00 \u4e2d\u6587",
    "12 34 $% <>",
    "same line\nsame line\n\n \n \nsame line\r\n",
    "a b c " * 40,
    "x" * 70_000,
    generate_text(1, 12_000),
]


def documents(spark, texts: list, ids: list | None = None) -> DataFrame:
    return make_df(
        spark, list(zip(ids or range(len(texts)), texts)), "doc_id bigint, text string"
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those that operators use internally."""
    names = ("fields", "key", "row", "count", "result", *names)
    return df.withColumns({name: F.lit("clutter") for name in names})


def assert_matches_sql(actual_df: DataFrame, tables_path: str, query_name: str) -> None:
    """Assert that `actual_df` matches the named SQL query on the columns that the query returns."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{tables_path}/{table}.parquet'")
        expected = pa.table(conn.sql(sql_text(query_name)))
    assert_same_rows(
        collect_dicts(actual_df.select(*expected.column_names)), expected.to_pylist()
    )
