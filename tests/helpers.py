"""Helpers for building test inputs and comparing results."""

import json
import math
from decimal import Decimal
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outlay.sources.tables import SCHEMAS

# A typical synthetic payment; tests override individual fields.
DEFAULT_PAYMENT = {
    "quarter": "2020Q1",
    "organization": "HON. ALEX DOE",
    "fiscal_year": "2020",
    "program": "MEMBERS REPRESENTATIONAL ALLOWANCE",
    "category": "TRAVEL",
    "record_type": "DETAIL",
    "transaction_date": "2020-01-15",
    "data_source": "AP",
    "document": "001",
    "vendor_name": "ACME",
    "amount": 1,
}

# A synthetic filing with nine $100 payments. Its second record is truncated inside a quoted field.
TRUNCATED_FILING = (
    "ORGANIZATION,DESCRIPTION,SORT SEQUENCE,AMOUNT\n2021 HON. A,FARE,DETAIL,100\n"
    + '2021 HON. A,"TAXI, CU\n'
    + "2021 HON. A,FARE,DETAIL,100\n" * 7
    + '2021 HON. A,"TWO\nLINES",DETAIL,100\n'
)


def make_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark, rows: list[tuple], schema: str) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    table = make_arrow_table([dict(zip(columns, row)) for row in rows], schema)
    return spark.createDataFrame(table, schema)


def make_ledger_rows(*overrides: dict, first_id: int = 1) -> list[dict]:
    """Build one `DEFAULT_PAYMENT` row per dict of overrides, with sequential ids."""
    rows = [
        {"id": first_id + i} | DEFAULT_PAYMENT | override
        for i, override in enumerate(overrides)
    ]
    for row in rows:
        row["amount"] = None if row["amount"] is None else Decimal(str(row["amount"]))
    return rows


def make_ledger_df(spark, *overrides: dict) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(make_ledger_rows(*overrides), SCHEMAS["spending_ledger"])
    )


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows as one Parquet file with the schema of an input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, SCHEMAS[table_name]), path)


def read_table_rows(tables_path: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{tables_path}/{table_name}.parquet").to_pylist()


def write_landing_files(
    tables_path: str, folder: Path, line_ending: bytes = b"\n"
) -> str:
    """Write the archived filings as CSV files and return the folder's path."""
    filings = read_table_rows(tables_path, "filings")
    lines_by_file = {
        filing["file_name"]: [filing["header_bytes"] or b""] for filing in filings
    }
    for record in sorted(
        read_table_rows(tables_path, "filing_records"), key=itemgetter("record_id")
    ):
        lines_by_file.get(record["file_name"], []).append(record["record_bytes"])
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in lines_by_file.items():
        (folder / name).write_bytes(b"".join(line + line_ending for line in lines))
    return str(folder)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under `folder`."""
    return {
        file: file.stat().st_mtime_ns for file in folder.rglob("*") if file.is_file()
    }


def fail_after(func):
    """Wrap `func` to raise after it runs, simulating a crash before the job records its success."""

    def wrapper(*args):
        func(*args)
        raise InterruptedError("stopped")

    return wrapper


def read_json(path: Path):
    """Read a JSON file, parsing floats as `Decimal` to preserve precision."""
    return json.loads(path.read_text(), parse_float=Decimal)


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def count_shuffle_records(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return count_shuffle_records(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return count_shuffle_records(plan.plan())
        is_shuffle = plan.nodeName() == "Exchange"
        children = plan.children()
        records_written = (
            plan.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return records_written + sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


def run_sql(tables_path: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{tables_path}/{name}.parquet'")
        return pa.table(conn.sql(sql))


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert multiset equality, comparing floats with a tolerance and other values exactly."""

    def sort_rows(rows: list[dict]) -> list[dict]:
        def non_float_key(row: dict) -> tuple:
            return _sort_key(
                row[key] for key in sorted(row) if not isinstance(row[key], float)
            )

        return sorted(rows, key=non_float_key)

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        matching_floats = {
            key: value
            for key, value in expected_row.items()
            if isinstance(value, float)
            and isinstance(actual_row.get(key), float)
            and math.isclose(actual_row[key], value, rel_tol=1e-9, abs_tol=1e-12)
        }
        assert actual_row | matching_floats == expected_row
    assert len(actual) == len(expected)


def _sort_key(values) -> tuple:
    return tuple(
        (value is not None, repr(value) if isinstance(value, (list, dict)) else value)
        for value in values
    )
