"""Incrementally maintained aggregate tables.

Each micro-batch is aggregated to one row per key and written as a separate run; runs are merged on
read. Compaction is tiered: the sixteenth run at a level is merged with the previous fifteen into
one run at the next level. Most batches therefore touch no existing files, and each row is rewritten
O(log n) times. A journal records the latest batch id, so replays are idempotent.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from outlay.functions.money import total
from outlay.functions.text import strip
from outlay.operators.joins import Lookup
from outlay.operators.spending import rollup_aggregates
from outlay.operators.vendors import date_span, vendor_totals
from outlay.operators.views import in_years, non_empty, payments
from outlay.schema import DETAIL, REPORT_YEARS, TOTAL
from outlay.session import run_concurrently
from outlay.sources.files import Files
from outlay.streaming.running import start

_RUNS_PER_LEVEL = 16


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate table with one row per key, and the expressions that merge partial results."""

    keys: tuple[str, ...]
    schema: str
    measures: Callable[[], list[Column]]

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table as of the latest committed batch."""
        run_paths = _runs(folder, _journal(spark, folder)["count"])
        return self._summed(spark.read.schema(self.schema).parquet(*run_paths))

    def add(self, batch_df: DataFrame, batch_id: int, folder: str) -> None:
        """Upsert a batch of partial aggregates. The journal update commits the new run."""
        spark = batch_df.sparkSession
        journal = _journal(spark, folder)
        if journal["batch"] == batch_id:
            return
        batch_count = journal["count"] + 1
        runs_before = _runs(folder, batch_count - 1)
        runs_after = _runs(folder, batch_count)
        to_compact_df = spark.read.schema(self.schema).parquet(
            *runs_before - runs_after
        )
        (run_path,) = runs_after - runs_before
        self._summed(batch_df.unionByName(to_compact_df)).write.mode(
            "overwrite"
        ).parquet(run_path)
        Files(spark).write_state(
            f"{folder}/journal.json", {"batch": batch_id, "count": batch_count}
        )

    def maintain(
        self,
        stream_df: DataFrame,
        aggregate_batch: Callable[[DataFrame], DataFrame],
        folder: str,
        every: str | None,
    ) -> StreamingQuery:
        """Start a query that aggregates each batch and merges it into the table in `folder`."""
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.add(
                aggregate_batch(batch_df), batch_id, folder
            )
        )
        return start(writer, f"{folder}/checkpoint", every)

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(*self.measures())


def _journal(spark: SparkSession, folder: str) -> dict:
    return Files(spark).read_state(
        f"{folder}/journal.json", {"batch": None, "count": 0}
    )


def _runs(folder: str, batch_count: int) -> set[str]:
    """Return the active run paths after `batch_count` batches. Other run paths may be reused."""
    run_paths, level = set(), 0
    while batch_count:
        batch_count, run_count = divmod(batch_count, _RUNS_PER_LEVEL)
        run_paths |= {f"{folder}/rows/run-{level}-{slot}" for slot in range(run_count)}
        level += 1
    return run_paths


CATEGORY_REPORT = RunningAggregate(
    ("year", "category"),
    f"year int, category string, total {TOTAL}, transactions bigint, latest_quarter string",
    lambda: [*rollup_aggregates(), F.max("latest_quarter").alias("latest_quarter")],
)
VENDORS = RunningAggregate(
    ("name",),
    f"name string, total {TOTAL}, transactions bigint, first_date date, last_date date",
    lambda: [*rollup_aggregates(), *date_span("first_date", "last_date")],
)
NEW_VENDORS = RunningAggregate(
    ("name",),
    "name string, transactions bigint, first_file string, known_id boolean",
    lambda: [
        F.sum("transactions").alias("transactions"),
        F.min("first_file").alias("first_file"),
        F.bool_or("known_id").alias("known_id"),
    ],
)


def maintain_category_report(
    ledger: DataFrame,
    folder: str,
    every: str | None = None,
    years: Iterable[int] = REPORT_YEARS,
) -> StreamingQuery:
    """Maintain `CATEGORY_REPORT`: spending per fiscal year and category, including late data."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        by_quarter = batch_df.groupBy(
            "year", "category", F.col("quarter").alias("latest_quarter")
        )
        return by_quarter.agg(
            total().alias("total"), F.count("*").alias("transactions")
        )

    payments_df = payments(ledger, "category").filter(in_years(years))
    projected_df = payments_df.select("year", "category", "quarter", "amount")
    return CATEGORY_REPORT.maintain(projected_df, aggregate_batch, folder, every)


def maintain_vendors(
    ledger: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `VENDORS`: the total amount, payment count and date range for each vendor."""
    projected_df = ledger.select(
        "record_type", "fiscal_year", "vendor_name", "transaction_date", "amount"
    )
    return VENDORS.maintain(projected_df, vendor_totals, folder, every)


def watch_new_vendors(
    raw_df: DataFrame, ledger: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `NEW_VENDORS`: vendor names in incoming official rows that are not in the ledger.

    `known_id` flags a name whose vendor id is already in the ledger, most likely a new spelling.
    The ledger's names and ids are read once, when the query starts.
    """

    def build_lookup(column: str) -> Lookup:
        distinct_df = ledger.filter(non_empty(column)).select(column).distinct()
        return Lookup(distinct_df.withColumn("known", F.lit(True)))

    name_lookup, id_lookup = run_concurrently(
        ledger.sparkSession,
        lambda: build_lookup("vendor_name"),
        lambda: build_lookup("vendor_id"),
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        counts_df = batch_df.groupBy("vendor_name", "vendor_id", "source_file").count()
        return id_lookup.join(
            name_lookup.join(counts_df, ["vendor_name"], "anti"), ["vendor_id"]
        ).select(
            F.col("vendor_name").alias("name"),
            F.col("count").alias("transactions"),
            F.col("source_file").alias("first_file"),
            F.col("known").isNotNull().alias("known_id"),
        )

    vendors_df = raw_df.filter(strip("sort_sequence") == DETAIL).select(
        "source_file",
        *(strip(name).alias(name) for name in ("vendor_name", "vendor_id")),
    )
    return NEW_VENDORS.maintain(
        vendors_df.filter(non_empty("vendor_name")), aggregate_batch, folder, every
    )
