"""Test the CLI end to end, from ingesting a landing directory to querying the stored ledger."""

import pytest

from outlay.cli import main
from outlay.plans.statements import read_detail
from tests.helpers import make_ledger_rows, read_json, write_rows

# Synthetic filing data.
HEADER = "ORGANIZATION,PROGRAM,SORT SUBTOTAL DESCRIPTION,SORT SEQUENCE,VENDOR NAME,AMOUNT  ,\n"
PAYMENT_CSV_TEMPLATE = (
    '2016 HON. ALEX DOE,MEMBER FUND,TRAVEL,DETAIL,"ACME AIR, INC",{},\n'
)


def test_archived_filings_can_be_streamed(spark, tmp_path, capsys):
    landing_dir = tmp_path / "in"
    tables_dir = str(tmp_path / "tables")
    ledger_dir = str(tmp_path / "ledger")
    landing_dir.mkdir()
    (landing_dir / "2016Q1_detail.csv").write_text(
        HEADER + PAYMENT_CSV_TEMPLATE.format("12.5")
    )
    main(["archive", str(landing_dir), tables_dir])
    main(["stream-filings", tables_dir, ledger_dir])
    main(["query", "quarterly_spending", ledger_dir])
    assert "12.50" in capsys.readouterr().out

    (landing_dir / "2016Q2_detail.csv").write_text(
        HEADER + PAYMENT_CSV_TEMPLATE.format("7")
    )
    main(["archive", str(landing_dir), tables_dir, "--output", str(tmp_path)])
    assert capsys.readouterr().out == "Files: 1 added, 1 skipped, 0 failed\n"
    report_rows = (
        spark.read.parquet(f"{tmp_path}/archived_files.parquet").drop("error").collect()
    )
    assert dict(report_rows) == {
        "2016Q1_detail.csv": "skipped",
        "2016Q2_detail.csv": "added",
    }
    main(["stream-filings", tables_dir, ledger_dir])
    main(["query", "annual_spending", ledger_dir])
    assert "19.50" in capsys.readouterr().out


def test_rebuild_accepts_year_options_and_reflects_revisions(spark, tmp_path):
    landing_dir, ledger_dir, site_dir = (
        tmp_path / name for name in ("in", "ledger", "site")
    )
    landing_dir.mkdir()
    payment_template = PAYMENT_CSV_TEMPLATE.replace("2016", "2031")
    year_args = ["--years", "2030-2031", "--comparison-years", "2031"]
    (landing_dir / "2031Q1_detail.csv").write_text(
        HEADER + payment_template.format("100")
    )
    main(["rebuild", str(landing_dir), str(ledger_dir), str(site_dir), *year_args])
    (landing_dir / "2031Q1_revised_1.csv").write_text(
        HEADER + payment_template.format("250")
    )
    main(["load-revisions", str(landing_dir), str(ledger_dir)])
    main(["rebuild", str(landing_dir), str(ledger_dir), str(site_dir), *year_args])
    assert read_json(site_dir / "data/annual_spending.json")[0]["total"] == 250
    assert read_json(site_dir / "data/member_details.json")[0]["yearly_totals"] == {
        "2031": 250
    }


@pytest.mark.parametrize(
    "arguments, shown",
    [
        ("search_offices --text roe", ["SAM ROE"]),
        ("drill_down_transactions --office doe", ["ALEX DOE"]),
        ("drill_down_transactions --year 2021 --category RENT", ["SAM ROE"]),
        ("drill_down_transactions", ["ALEX DOE", "SAM ROE"]),
    ],
)
def test_queries_apply_filter_arguments(spark, tmp_path, capsys, arguments, shown):
    overrides = {
        "organization": "HON. SAM ROE",
        "fiscal_year": "2021",
        "category": "RENT",
    }
    write_rows(
        tmp_path / "spending_ledger.parquet",
        "spending_ledger",
        make_ledger_rows({}, overrides),
    )
    main(["query", *arguments.split(), str(tmp_path)])
    stdout = capsys.readouterr().out
    assert [name for name in ("ALEX DOE", "SAM ROE") if name in stdout] == shown


def test_republish_rejects_nonexistent_ledger_path(spark, tmp_path):
    with pytest.raises(SystemExit, match="not a stored ledger"):
        main(["republish", str(tmp_path / "misspelt"), str(tmp_path / "site")])


@pytest.mark.parametrize(
    "job, written",
    [
        ("import-ledger", "rows/feed=legacy/*/*.parquet"),
        ("export-quarters", "exports/quarterly/json/*/*.gz"),
        ("stream-categories", "rows/*/*.parquet"),
        ("stream-vendors", "rows/*/*.parquet"),
        ("stream-duplicates", "alerts/batch=0/*.parquet"),
        ("stream-new-vendors", "rows/*/*.parquet"),
    ],
)
def test_jobs_write_expected_output_files(
    spark, awkward_tables, tmp_path, job, written
):
    main([job, awkward_tables, str(tmp_path)])
    assert any(tmp_path.glob(written))


def test_statements_are_converted_and_loaded(spark, awkward_tables, tmp_path, capsys):
    converted_dir = str(tmp_path / "converted")
    ledger_dir = str(tmp_path / "ledger")
    main(["convert-statements", awkward_tables, converted_dir, "--ledger", ledger_dir])
    stdout = capsys.readouterr().out
    assert "2013Q4 OK" in stdout
    assert f"inserted={read_detail(spark, converted_dir).count()}" in stdout


def test_screen_and_load_legacy_commands(spark, tmp_path, capsys):
    (tmp_path / "2016Q1_detail.csv").write_text(HEADER + "cut,short\n")
    (tmp_path / "2013Q4-parsed-detail.csv").write_text(
        "OFFICE,AMOUNT\nHON. SAM ROE,5\n"
    )
    main(["screen", str(tmp_path), str(tmp_path / "dry-run")])
    main(["load-legacy", str(tmp_path), str(tmp_path / "ledger")])
    stdout = capsys.readouterr().out
    assert "short" in stdout and "inserted=1" in stdout


def test_unknown_query_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_report", "tables"])
    assert "annual_spending" in capsys.readouterr().err
