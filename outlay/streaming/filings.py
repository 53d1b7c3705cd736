"""Streaming ingestion of official filing records into a ledger."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from outlay.layouts import OFFICIAL, Filings
from outlay.operators.filings import (
    to_ledger_rows,
    left_out,
    get_record_id_range,
    screen,
    find_orphan_records,
)
from outlay.session import run_concurrently
from outlay.sources.ledger_store import LedgerStore
from outlay.streaming.running import start


def ingest_filings(
    records: DataFrame,
    list_files: Callable[[], DataFrame],
    store: LedgerStore,
    every: str | None = None,
) -> StreamingQuery:
    """Append a stream of raw records to a ledger with exactly-once semantics across restarts.

    `list_files` is called for every micro-batch to pick up the headers of newly landed files.
    Rejected records are written to `<ledger>/quarantine/stream`.
    """
    official_df = records.filter(OFFICIAL.owns_file())
    writer = official_df.writeStream.foreachBatch(
        _IdempotentBatchWriter(list_files, store)
    )
    return start(writer, f"{store.folder}/stream/checkpoint", every)


class _IdempotentBatchWriter:
    """Stages a micro-batch, records it in a journal, then moves its files into the ledger.

    Replaying a journaled batch skips staging and only moves any remaining staged files.
    """

    def __init__(self, list_files: Callable[[], DataFrame], store: LedgerStore):
        self._list_files = list_files
        self._store = store
        self._journal = f"{store.folder}/stream/journal.json"
        self._highest_stored_id = max(
            [0, *(partition.high_id for partition in store.partitions())]
        )

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        journal = self._store.files.read_state(
            self._journal, {"batch": None, "highest_id": 0}
        )
        if journal["batch"] != batch_id:
            next_id = max(journal["highest_id"], self._highest_stored_id) + 1
            highest_id = self._stage(
                Filings(self._list_files(), records), batch_id, next_id
            )
            self._store.files.write_state(
                self._journal, {"batch": batch_id, "highest_id": highest_id}
            )
        self._store.append_staged()

    def _stage(self, filings: Filings, batch_id: int, next_id: int) -> int:
        """Stage valid rows, quarantine rejected records, and return the highest reserved id."""
        spark = filings.records.sparkSession
        validated, (_, min_record_id, max_record_id) = run_concurrently(
            spark,
            lambda: screen(filings, OFFICIAL),
            lambda: get_record_id_range(filings),
        )
        row_id = F.col("record_id") - min_record_id + next_id
        ledger_df = to_ledger_rows(validated, OFFICIAL).withColumn("id", row_id)
        quarantine_writer = (
            left_out(validated)
            .unionByName(find_orphan_records(filings))
            .write.mode("overwrite")
        )
        quarantine_path = f"{self._store.folder}/quarantine/stream/batch={batch_id}"
        run_concurrently(
            spark,
            lambda: self._store.stage(ledger_df),
            lambda: quarantine_writer.parquet(quarantine_path),
        )
        return next_id + max_record_id - min_record_id
