"""Tests for reading raw filings from the archive tables and from a landing directory."""

import random
from collections import Counter

import pytest

from outlay.layouts import LEGACY, OFFICIAL
from outlay.operators.filings import build_record_inventory, read_cells
from outlay.plans.screening import screen_official_records
from outlay.queries import filings
from outlay.session import WHOLE_FILE_BYTES, session_settings
from outlay.sources import large_csv
from outlay.sources.landing import list_landing, read_landing
from outlay.sources.scratch import materialize_as_table
from outlay.sources.tables import read_archive
from tests import row_by_row as rules
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
    write_landing_files,
)

TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 97,
    "spark.sql.files.openCostInBytes": 0,
}


def expected_cells(tables: str, feed) -> list[dict]:
    records = (
        record
        for record in rules.validate_records(tables, feed)
        if record["record_bytes"]
    )
    return [{"file_name": record["file_name"]} | record["cells"] for record in records]


def collect_ordered_records(raw_filings) -> list[bytes]:
    return [
        record
        for _, record in collect_sorted_tuples(
            raw_filings.records, "record_id", "record_bytes"
        )
    ]


@pytest.mark.parametrize("feed", [OFFICIAL, LEGACY], ids=lambda feed: feed.name)
def test_landing_cells_are_mapped_by_header_name(spark, tables, feed, tmp_path):
    raw_filings = read_landing(spark, write_landing_files(tables, tmp_path))
    assert_same_rows(
        collect_dicts(read_cells(raw_filings, feed)), expected_cells(tables, feed)
    )


def test_cells_are_the_same_without_broadcasts(
    spark, awkward_tables, as_if_large, tmp_path
):
    raw_filings = read_landing(
        spark, write_landing_files(awkward_tables, tmp_path, b"\r\n")
    )
    cells = collect_dicts(read_cells(raw_filings, OFFICIAL))
    assert_same_rows(cells, expected_cells(awkward_tables, OFFICIAL))


@pytest.mark.parametrize("seed", range(3))
def test_record_splitting_matches_sequential_reader_on_random_text(
    spark, tmp_path, seed
):
    # Random input with stray and unclosed quotes, where records span lines and input splits.
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "a", "b c", ',"' + "long\n" * 50]
    text = (
        "HEADER\n"
        + "".join(random.Random(seed).choices(tokens, [20] * 9 + [1], k=1200))
        + "z"
    )
    (tmp_path / "noise.csv").write_bytes(text.encode())
    whole_file = read_landing(spark, str(tmp_path))
    with session_settings(spark, {WHOLE_FILE_BYTES: 0}):
        single_split = read_landing(spark, str(tmp_path))
        with session_settings(spark, TINY_SPLITS_CONF):
            multi_split = read_landing(spark, str(tmp_path))
    malformed = [
        flag
        for _, flag in collect_sorted_tuples(
            build_record_inventory(whole_file), "position", "broken"
        )
    ]
    actual = list(zip([b"HEADER", *collect_ordered_records(multi_split)], malformed))
    assert actual == rules.split_csv_records(text.encode())
    assert collect_ordered_records(multi_split) == collect_ordered_records(whole_file)
    assert collect_sorted_tuples(multi_split.records) == collect_sorted_tuples(
        single_split.records
    )


def test_large_file_read_tolerates_cluster_resize(spark, tmp_path, monkeypatch):
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"

    def scale_down_and_materialize(lines_df):
        spark.conf.set(parallelism_key, 3)
        return materialize_as_table(lines_df)

    monkeypatch.setattr(large_csv, "materialize_as_table", scale_down_and_materialize)
    records = [b'%d,"a\nb"' % i for i in range(200)]
    (tmp_path / "large.csv").write_bytes(b"\n".join([b"A,B", *records]))
    settings = {
        WHOLE_FILE_BYTES: 0,
        "spark.sql.files.openCostInBytes": 0,
        parallelism_key: 7,
    }
    with session_settings(spark, settings):
        assert collect_ordered_records(read_landing(spark, str(tmp_path))) == records


@pytest.mark.parametrize("limit", [0, 7, 1000])
def test_read_landing_handles_empty_multipart_and_unrelated_files(
    spark, tmp_path, limit
):
    (tmp_path / "big.csv").mkdir()
    contents = {
        "big.csv/part-0": b"A,B\n1,2\n",
        "big.csv/part-1": b"A,B\n3,4",
        "big.csv/_SUCCESS": b"",
        "empty.csv": b"",
        "wrapped.csv": b'\xef\xbb\xbf"A\r\nB",C\r\n\r\n"x\r\n\xff",y\r\n',
        "stray.CSV": b"A\n1\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    with session_settings(spark, {WHOLE_FILE_BYTES: limit}):
        raw_filings = read_landing(spark, str(tmp_path))
    assert collect_sorted_tuples(raw_filings.files, "file_name", "header_bytes") == [
        ("big.csv", b"A,B"),
        ("empty.csv", None),
        ("wrapped.csv", b'\xef\xbb\xbf"A\r\nB",C'),
    ]
    assert collect_ordered_records(raw_filings) == [
        b"1,2",
        b"3,4",
        b"",
        b'"x\r\n\xff",y',
    ]


def test_lines_without_unclosed_quotes_are_read_directly_as_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(large_csv, "_deciding_lines")
    records = [b'%d,"a, ""b""",c"d' % i for i in range(50)]
    (tmp_path / "large.csv").write_bytes(b"\r\n".join([b"A,B,C", *records]))
    with session_settings(spark, {WHOLE_FILE_BYTES: 0} | TINY_SPLITS_CONF):
        assert collect_ordered_records(read_landing(spark, str(tmp_path))) == records


def test_list_landing_avoids_per_file_py4j_calls(spark, tmp_path, monkeypatch):
    for i in range(2500):
        (tmp_path / f"{i}.csv").write_bytes(b"x" * (i % 3))
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    send = client.send_command
    with monkeypatch.context() as patch:
        patch.setattr("outlay.sources.files._FILES_PER_PAGE", 1000)
        patch.setattr(
            client,
            "send_command",
            lambda *args, **kwargs: calls.append(args[0]) or send(*args, **kwargs),
        )
        files_df = list_landing(spark, str(tmp_path))
    assert sum(call.startswith("c") for call in calls) < 500
    assert collect_sorted_tuples(files_df, "file_name", "size") == sorted(
        (f"{n}.csv", n % 3) for n in range(2500)
    )


def test_read_landing_accepts_empty_directory_and_raises_if_missing(spark, tmp_path):
    assert read_cells(read_landing(spark, str(tmp_path)), OFFICIAL).count() == 0
    with pytest.raises(FileNotFoundError):
        read_landing(spark, str(tmp_path / "misspelt"))


def test_detects_layouts(spark, tables):
    columns_by_file = {
        name: [cell for cell in header if cell]
        for name, header in rules.headers(tables).items()
        if name.endswith("_detail.csv")
    }
    year_header = "FISCAL YEAR OR LEGISLATIVE YEAR"
    expected = [
        {
            "file_name": name,
            "column_names": columns,
            "layout": 18 if {year_header, "ORGANIZATION CODE"} & set(columns) else 12,
            "has_year_column": year_header in columns,
            "has_amount": "AMOUNT" in columns,
            "files_alike": list(columns_by_file.values()).count(columns),
        }
        for name, columns in columns_by_file.items()
    ]
    assert_same_rows(collect_dicts(filings.detect_layouts(spark, tables)), expected)


def test_quarantine_query(spark, awkward_tables):
    rejected_df = filings.quarantine_bad_records(spark, awkward_tables)
    records = (
        record
        for record in rules.validate_records(awkward_tables, OFFICIAL)
        if record["reason"]
    )
    expected = [{key: record[key] for key in rejected_df.columns} for record in records]
    assert_same_rows(collect_dicts(rejected_df), expected)


def test_every_record_is_accepted_or_rejected_with_raw_bytes(spark, tables, tmp_path):
    records = rules.validate_records(tables, OFFICIAL)
    rejected_df = screen_official_records(read_archive(spark, tables), str(tmp_path))
    expected = [
        {key: record[key] for key in rejected_df.columns}
        for record in records
        if record["reason"]
    ]
    assert_same_rows(collect_dicts(rejected_df), expected)
    assert {row["reason"] for row in expected} == {
        "no_amount_header",
        "empty",
        "short",
        "blank",
    }

    accepted_df = spark.read.parquet(f"{tmp_path}/records/outcome=accepted")
    assert accepted_df.count() == len(records) - len(expected)
    reconciliation_df = spark.read.parquet(f"{tmp_path}/balance")
    read_counts = Counter(
        dict(collect_sorted_tuples(reconciliation_df, "file_name", "read"))
    )
    assert read_counts == Counter(record["file_name"] for record in records)
