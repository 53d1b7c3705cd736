"""Test incremental landing directory archiving, archive audits and streaming into a ledger."""

import gzip
from functools import partial
from hashlib import sha256
from itertools import zip_longest
from pathlib import Path

import pytest

from outlay import cli
from outlay.operators.filings import build_record_inventory
from outlay.plans.archive import FileReport, archive_landing, audit_archive
from outlay.session import WHOLE_FILE_BYTES, session_settings
from outlay.sources.files import Files
from outlay.sources.ledger_store import LedgerStore
from outlay.sources.tables import read_archive, read_table, stream_table
from outlay.streaming.filings import ingest_filings
from tests import row_by_row as rules
from tests.helpers import (
    TRUNCATED_FILING,
    get_file_mtimes,
    fail_after,
    collect_sorted_tuples,
)

EDGE_CASE_FILE_NAMES = [
    "_b.csv",
    ".c.csv",
    "d.csv.gz",
    "e.BZ2",
    "f.csv._COPYING_",
    "g [1],{a}* %41\xe9",
]


def land(landing_dir: Path, contents: dict[str, bytes]) -> str:
    landing_dir.mkdir(exist_ok=True)
    for name, content in contents.items():
        (landing_dir / name).write_bytes(content)
    return str(landing_dir)


def statuses(report: FileReport) -> dict[str, str]:
    return dict(collect_sorted_tuples(report.files, "file_name", "status"))


def simulate_deletion_after_listing(monkeypatch, file: Path) -> None:
    """Delete `file` right after the directory is listed, so that reading it fails."""
    original_listing = Files.listing

    def list_then_delete(files: Files, folder: str):
        entries = original_listing(files, folder)
        file.unlink(missing_ok=True)
        return entries

    monkeypatch.setattr(Files, "listing", list_then_delete)


def expected_audit(landed: dict[str, bytes], archived: dict[str, bytes]) -> list[tuple]:
    rows = []
    for name in sorted(landed | archived):
        new_records, old_records = (
            name in files and rules.split_csv_records(files[name])
            for files in (landed, archived)
        )
        pairs = (
            enumerate(zip_longest(new_records, old_records))
            if new_records and old_records
            else []
        )
        first_mismatch = next((i for i, (new, old) in pairs if new != old), None)
        diff_status = "intact" if first_mismatch is None else "changed"
        status = (
            "gone" if not new_records else "waiting" if not old_records else diff_status
        )
        counts = (
            len(records) if records else None for records in (new_records, old_records)
        )
        rows.append(
            (
                name,
                status,
                len(landed[name]) if new_records else None,
                *counts,
                first_mismatch,
            )
        )
    return rows


def test_files_are_ingested_exactly_once_after_interruption(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    tables_dir = str(tmp_path / "tables")
    landing_dir.mkdir()
    store = LedgerStore(spark, str(tmp_path / "ledger"))
    run_archive = partial(archive_landing, spark, str(landing_dir), tables_dir)

    def ingest_and_get_totals() -> list[tuple]:
        records_df = stream_table(spark, tables_dir, "filing_records")
        list_files = partial(read_table, spark, tables_dir, "filings")
        ingest_filings(records_df, list_files, store).awaitTermination()
        return collect_sorted_tuples(store.read().groupBy("quarter").sum("amount"))

    (landing_dir / "2020Q1_detail.csv").write_text(TRUNCATED_FILING)
    assert statuses(run_archive()) == {"2020Q1_detail.csv": "added"}
    assert ingest_and_get_totals() == [("2020Q1", 900)]
    initial_records = collect_sorted_tuples(read_archive(spark, tables_dir).records)

    (landing_dir / "2020Q2_detail.csv").write_text(TRUNCATED_FILING)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "move", fail_after(Files.move))
        run_archive()
    run_archive()
    assert ingest_and_get_totals() == [("2020Q1", 900), ("2020Q2", 900)]
    all_records = collect_sorted_tuples(read_archive(spark, tables_dir).records)
    assert (
        all_records[:10] == initial_records
        and len({record_id for record_id, *_ in all_records}) == len(all_records) == 20
    )

    mtimes_before = get_file_mtimes(tmp_path / "tables")
    assert statuses(run_archive()) == {
        "2020Q1_detail.csv": "skipped",
        "2020Q2_detail.csv": "skipped",
    }
    assert get_file_mtimes(tmp_path / "tables") == mtimes_before


@pytest.mark.parametrize("whole_file_bytes", [0, 1000])
def test_files_with_special_names_are_archived_byte_for_byte(
    spark, tmp_path, whole_file_bytes
):
    contents = {
        name: b'\xef\xbb\xbfA\n"%d\n\xff"\n' % i
        for i, name in enumerate(EDGE_CASE_FILE_NAMES)
    }
    contents |= {"packed.csv.gz": gzip.compress(b"A\n1\n", mtime=0), "_empty": b""}
    contents |= dict.fromkeys(["sent 12:30.csv", "h:[1].csv", "i:j"], b"A\n1\n")
    landing_dir = land(tmp_path / "in [box]", contents)
    tables_dir = str(tmp_path / "tables")
    with session_settings(spark, {WHOLE_FILE_BYTES: whole_file_bytes}):
        assert statuses(
            archive_landing(spark, landing_dir, tables_dir)
        ) == dict.fromkeys(contents, "added")
    inventory_df = build_record_inventory(read_archive(spark, tables_dir))
    assert collect_sorted_tuples(
        inventory_df, "file_name", "position", "sha256"
    ) == sorted(
        (name, position, sha256(record).hexdigest())
        for name, content in contents.items()
        for position, (record, _) in enumerate(rules.split_csv_records(content))
    )


def test_unreadable_file_does_not_block_other_files(spark, tmp_path, monkeypatch):
    contents = dict.fromkeys(["a.csv", "b.csv", "c.txt"], b"A\n1\n")
    landing_dir = land(tmp_path / "landing", contents)
    tables_dir = str(tmp_path / "tables")
    with monkeypatch.context() as patch:
        patch.setattr("outlay.sources.landing._FILINGS_PER_BATCH", 2)
        simulate_deletion_after_listing(patch, tmp_path / "landing" / "b.csv")
        report = archive_landing(spark, landing_dir, tables_dir)
    assert statuses(report) == {"a.csv": "added", "b.csv": "failed", "c.txt": "added"}
    assert collect_sorted_tuples(
        read_archive(spark, tables_dir).files, "file_name"
    ) == [("a.csv",), ("c.txt",)]

    retry_report = archive_landing(
        spark, land(tmp_path / "landing", contents), tables_dir
    )
    assert retry_report.counts() == {"added": 1, "skipped": 2, "failed": 0}
    assert (
        len(
            set(
                collect_sorted_tuples(
                    read_archive(spark, tables_dir).records, "record_id"
                )
            )
        )
        == 3
    )


def test_audit_detects_all_change_types_and_is_read_only(spark, tmp_path, monkeypatch):
    original = b"A\n1\n2\n2\n"
    landed = {
        "_same": original,
        "other line ends.csv": b"A\r\n1\r\n2\r\n2",
        "header.csv": b"B\n1\n2\n2\n",
        "swapped.csv.gz": b"A\n2\n1\n2\n",
        "one repeat less.csv": b"A\n1\n2\n",
        "longer.csv": original + b"\n",
        "emptied.csv": b"",
    }
    archived = dict.fromkeys([*landed, "GONE.csv", "withdrawn.csv"], original)
    tables_dir = str(tmp_path / "tables")
    archive_landing(spark, land(tmp_path / "first", archived), tables_dir)
    landed |= {"gone.csv": original, ".waiting": b""}
    landing_dir = land(tmp_path / "second", landed)
    mtimes_before = get_file_mtimes(tmp_path)

    land(tmp_path / "second", {"withdrawn.csv": original})
    simulate_deletion_after_listing(monkeypatch, tmp_path / "second" / "withdrawn.csv")
    report = audit_archive(spark, landing_dir, tables_dir)
    *readable_rows, unreadable_row = collect_sorted_tuples(report.files)
    assert [row[:-1] for row in readable_rows] == expected_audit(landed, archived)[:-1]
    assert unreadable_row[:-1] == ("withdrawn.csv", "unreadable", 8, None, 4, None)
    assert "withdrawn.csv" in unreadable_row[-1]
    assert report.counts() == {
        "intact": 2,
        "changed": 5,
        "waiting": 2,
        "gone": 1,
        "unreadable": 1,
    }
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_audit_command_writes_report_and_fails_on_change(spark, tmp_path, capsys):
    landing_dir = land(tmp_path / "landing", {"a.csv": b"A\n1\n"})
    tables_dir = str(tmp_path / "tables")
    cli.main(["archive", landing_dir, tables_dir])
    land(tmp_path / "landing", {"a.csv": b"A\n2\n"})
    with pytest.raises(SystemExit, match="changed"):
        cli.main(["audit-archive", landing_dir, tables_dir, "--output", str(tmp_path)])
    assert "0 intact, 1 changed" in capsys.readouterr().out
    audit_df = spark.read.parquet(f"{tmp_path}/archive_audit.parquet")
    assert collect_sorted_tuples(audit_df) == [("a.csv", "changed", 4, 2, 2, 1, None)]
