"""Command-line interface: `python -m outlay <job> ...`. Paths may be on any Hadoop file system."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import get_args

from pyspark.sql import SparkSession

from outlay import queries
from outlay.layouts import LEGACY, OFFICIAL
from outlay.operators import column_matching, lineage
from outlay.operators.identities import resolve_staff
from outlay.plans import archive as archiving
from outlay.plans import loads, publish, releases, statements
from outlay.plans import rebuild as stages
from outlay.plans.cube import StoredCube
from outlay.plans.screening import check_filings, screen_official_records
from outlay.plans.stats import publish_stats
from outlay.plans.sync import sync_landing
from outlay.schema import COMPARISON_YEARS, REPORT_YEARS
from outlay.session import get_session
from outlay.sources import downloads
from outlay.sources.landing import read_landing
from outlay.sources.ledger_store import LedgerStore
from outlay.sources.scratch import materialize
from outlay.sources.tables import read_ledger, read_table, stream_table, write_table
from outlay.streaming import duplicates, totals
from outlay.streaming.filings import ingest_filings

_ARGUMENTS = {
    "landing": "folder of CSV filings",
    "ledger": "folder of the stored ledger",
    "site": "folder for reports and downloads",
    "tables": "folder of the Parquet input tables",
    "output": "folder to write to",
    "dataset": "folder of the releases for researchers",
    "aliases": "unknown headers to read as known ones, such as 'AMT=AMOUNT,FIRM=VENDOR NAME'",
    "cube": "folder of a stored office cube",
    "previous": "output folder of the last run, whose ids are kept",
    "years": "fiscal years of the yearly reports and downloads, such as 2005-2026",
    "comparison_years": "fiscal years of the office comparisons, such as 2016-2025",
    "text": "piece of an office name",
    "office": "piece of an office name",
    "year": "fiscal year",
    "category": "category, exactly as written",
    "first": "first quarter, such as 2009Q3",
    "last": "last quarter",
    "limit": "number of rows",
    "every": "keep running with a batch at this interval, such as '5 minutes'",
}


def rebuild(
    spark: SparkSession,
    landing: str,
    ledger: str,
    site: str,
    years: range = REPORT_YEARS,
    comparison_years: range = COMPARISON_YEARS,
) -> None:
    """Load both feeds and publish everything, skipping stages that are up to date."""
    _print_list(
        "Stages run",
        stages.rebuild_all(spark, landing, ledger, site, years, comparison_years),
    )


def republish(
    spark: SparkSession,
    ledger: str,
    site: str,
    cube: str | None = None,
    years: range = REPORT_YEARS,
    comparison_years: range = COMPARISON_YEARS,
) -> None:
    """Refresh the reports, downloads and cube cells that are stale after ledger changes."""
    store = _open_existing_store(spark, ledger)
    _print_list(
        "Stages run", stages.republish(store, site, cube, years, comparison_years)
    )


def load_official(spark: SparkSession, landing: str, ledger: str) -> None:
    """Rebuild the official feed and write the ledger's statistics."""
    print(loads.build_official_ledger(spark, landing, ledger))


def load_legacy(spark: SparkSession, landing: str, ledger: str) -> None:
    """Replace the legacy feed."""
    print(loads.reload_legacy_feed(spark, landing, ledger))


def load_new(spark: SparkSession, landing: str, ledger: str) -> None:
    """Incrementally load the official quarters that are not yet in the ledger."""
    print(loads.ingest_new_files(spark, landing, ledger))


def load_revisions(spark: SparkSession, landing: str, ledger: str) -> None:
    """Replace restated quarters with their latest revision."""
    revisions = read_landing(spark, landing, "*_revised_*.csv")
    print(loads.apply_revisions(revisions, LedgerStore(spark, ledger)))


def sync(
    spark: SparkSession, landing: str, ledger: str, aliases: dict | None = None
) -> None:
    """Reload only the quarters whose files have changed, across both feeds and revisions."""
    report = sync_landing(spark, landing, ledger, aliases)
    _print_list("Quarters loaded", report.reloaded)
    if report.unloadable:
        _print_list("Quarters with only refused files", report.unloadable)
    for load in report.loads:
        print(load)


def reconcile(
    spark: SparkSession,
    landing: str,
    ledger: str,
    aliases: dict | None = None,
    output: str | None = None,
) -> None:
    """Compare the ledger row by row with the current filings, and fail if they differ."""
    ledger_df = _open_existing_store(spark, ledger).read()
    filings = column_matching.with_aliases(read_landing(spark, landing), aliases or {})
    files = materialize(lineage.reconcile(filings, ledger_df))
    if output:
        write_table(files, output, "reconciled_files")
    mismatched_files = files.filter("missing_rows + extra_rows > 0")
    mismatch_count = mismatched_files.count()
    print(f"Files: {files.count() - mismatch_count} agree, {mismatch_count} differ")
    if mismatch_count:
        mismatched_files.orderBy("quarter", "source_file").show(50, truncate=100)
        raise SystemExit("The ledger differs from its filings.")


def match_columns(spark: SparkSession, landing: str) -> None:
    """Show unmapped columns and suggest matching known columns based on their values."""
    matches = column_matching.match_unknown_columns(read_landing(spark, landing))
    summary = matches.groupBy("header", "candidate", "verdict").count()
    summary.withColumnRenamed("count", "files").orderBy("header", "verdict").show(
        200, truncate=60
    )


def screen(spark: SparkSession, landing: str, output: str) -> None:
    """Report the records that an official load would reject, without loading."""
    filings = read_landing(spark, landing, f"*{OFFICIAL.suffix}")
    screen_official_records(filings, output).groupBy("reason").count().show()


def preflight(spark: SparkSession, landing: str, output: str) -> None:
    """Check each detail filing for anomalies relative to the others, and fail if any is flagged."""
    check_results = check_filings(read_landing(spark, landing, "*detail.csv"), output)
    suspect_files = check_results.filter("size(problems) > 0")
    suspect_count = suspect_files.count()
    print(
        f"Files: {check_results.count() - suspect_count} sound, {suspect_count} suspect"
    )
    if suspect_count:
        details = suspect_files.select(
            "file_name", "problems", "drifted_columns", "copy_of"
        )
        details.orderBy("file_name").show(50, truncate=100)
        raise SystemExit("Some filings look unfit to load.")


def convert_statements(
    spark: SparkSession, tables: str, output: str, ledger: str | None = None
) -> None:
    """Convert printed statements to legacy filings, and load them if a ledger is given."""
    status_by_quarter = statements.convert_statements(
        read_table(spark, tables, "statement_lines"), output
    )
    for quarter, status in sorted(status_by_quarter.items()):
        print(quarter, status)
    if any(status != statements.OK for status in status_by_quarter.values()):
        raise SystemExit("Some quarters failed.")
    if ledger:
        filings = statements.read_converted_filings(spark, output)
        print(loads.replace_feed(filings, LedgerStore(spark, ledger), LEGACY))


def archive(
    spark: SparkSession, landing: str, tables: str, output: str | None = None
) -> None:
    """Append new landing files, byte for byte, to `filings` and `filing_records`."""
    report = archiving.archive_landing(spark, landing, tables)
    _report_file_statuses(report, output, "archived_files", archiving.FAILED)


def audit_archive(
    spark: SparkSession, landing: str, tables: str, output: str | None = None
) -> None:
    """Compare a landing folder with the archive to detect filings modified in place."""
    report = archiving.audit_archive(spark, landing, tables)
    _report_file_statuses(
        report, output, "archive_audit", archiving.CHANGED, archiving.UNREADABLE
    )


def import_ledger(spark: SparkSession, tables: str, ledger: str) -> None:
    """Overwrite a stored ledger with the `spending_ledger` table."""
    LedgerStore(spark, ledger).replace_all(read_table(spark, tables, "spending_ledger"))


def publish_all(
    spark: SparkSession,
    ledger: str,
    site: str,
    years: range = REPORT_YEARS,
    comparison_years: range = COMPARISON_YEARS,
) -> None:
    """Write the statistics, all reports, and the yearly and complete downloads."""
    ledger_df = read_ledger(spark, ledger)
    stages.forget_site(spark, site)
    publish_stats(ledger_df, f"{site}/data")
    publish.publish_site_data(ledger_df, site, years)
    publish.publish_office_details(ledger_df, site, comparison_years)
    publish.site_control_totals(spark, site).show(truncate=False)


def export_quarters(spark: SparkSession, ledger: str, site: str) -> None:
    """Write compressed CSV and JSON downloads per filing quarter."""
    downloads.write_quarterly(read_ledger(spark, ledger), publish.exports_folder(site))


def refresh_cube(
    spark: SparkSession,
    ledger: str,
    output: str,
    comparison_years: range = COMPARISON_YEARS,
) -> None:
    """Refresh a stored office cube with the ledger's new and restated quarters."""
    result = StoredCube(spark, output, comparison_years).refresh(
        _open_existing_store(spark, ledger)
    )
    _print_list("Quarters added", result.added_quarters)
    if result.rebuilt_years:
        _print_list("Years computed again", result.rebuilt_years)


def staff_ids(
    spark: SparkSession, ledger: str, output: str, previous: str | None = None
) -> None:
    """Write the `staff_ids` table, which assigns a stable id to each person on the payroll."""
    previous_ids = (
        spark.read.parquet(f"{previous}/staff_ids.parquet") if previous else None
    )
    write_table(
        resolve_staff(read_ledger(spark, ledger), previous_ids), output, "staff_ids"
    )


def release(spark: SparkSession, ledger: str, dataset: str) -> None:
    """Publish a validated release of linked tables, preserving the previous release's keys."""
    print(releases.publish_release(read_ledger(spark, ledger), dataset))


def query(
    spark: SparkSession, name: str, tables: str, output: str | None, **options
) -> None:
    """Run a predefined query on input tables or a stored ledger, and show or write the result."""
    result = queries.catalog()[name](spark, tables, **options)
    if output:
        write_table(result, output, name)
    else:
        result.show(50, truncate=60)


def stream_filings(
    spark: SparkSession, tables: str, ledger: str, every: str | None = None
) -> None:
    """Load archived official records into a ledger as they arrive."""
    records = stream_table(spark, tables, "filing_records")
    list_files = partial(read_table, spark, tables, "filings")
    ingest_filings(
        records, list_files, LedgerStore(spark, ledger), every
    ).awaitTermination()


def stream_categories(
    spark: SparkSession, tables: str, output: str, every: str | None = None
) -> None:
    """Incrementally update the yearly category report from the ledger stream."""
    ledger_stream = stream_table(spark, tables, "spending_ledger")
    totals.maintain_category_report(ledger_stream, output, every).awaitTermination()


def stream_vendors(
    spark: SparkSession, tables: str, output: str, every: str | None = None
) -> None:
    """Incrementally update the vendor table from the ledger stream."""
    ledger_stream = stream_table(spark, tables, "spending_ledger")
    totals.maintain_vendors(ledger_stream, output, every).awaitTermination()


def stream_duplicates(
    spark: SparkSession, tables: str, output: str, every: str | None = None
) -> None:
    """Emit an alert whenever an incoming payment duplicates an earlier one."""
    ledger_stream = stream_table(spark, tables, "spending_ledger")
    duplicates.alert_on_duplicates(ledger_stream, output, every).awaitTermination()


def stream_new_vendors(
    spark: SparkSession, tables: str, output: str, every: str | None = None
) -> None:
    """List the payees in incoming filing rows that are not in the ledger."""
    filing_stream = stream_table(spark, tables, "official18_rows")
    totals.watch_new_vendors(
        filing_stream, read_ledger(spark, tables), output, every
    ).awaitTermination()


_COMMANDS = (
    *(
        rebuild,
        load_official,
        load_legacy,
        load_new,
        load_revisions,
        screen,
        convert_statements,
    ),
    *(sync, reconcile, match_columns, preflight, archive, audit_archive, import_ledger),
    *(publish_all, republish, export_quarters, refresh_cube, staff_ids, release),
    *(
        stream_filings,
        stream_categories,
        stream_vendors,
        stream_duplicates,
        stream_new_vendors,
    ),
)


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job. Parameters with defaults are options, the rest positional."""
    parser = argparse.ArgumentParser(prog="outlay", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _COMMANDS:
        name = job.__name__.replace("_", "-")
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        _add_parameters(command, job)

    command = subparsers.add_parser(
        "query", help=query.__doc__, description=query.__doc__
    )
    command.set_defaults(job=query)
    query_subparsers = command.add_subparsers(
        required=True, dest="name", metavar="name"
    )
    for name, function in sorted(queries.catalog().items()):
        command = query_subparsers.add_parser(
            name, help=function.__doc__.replace("%", "%%")
        )
        _add_parameters(command, function)
        command.add_argument("--output", help=_ARGUMENTS["output"])
    return parser


def year_range(text: str) -> range:
    """Parse an inclusive year range such as `2016-2025`, or a single year."""
    first, _, last = text.partition("-")
    years = range(int(first), int(last or first) + 1)
    if not years:
        raise ValueError(text)
    return years


def name_pairs(text: str) -> dict[str, str]:
    """Parse `A=B,C=D` into a dict."""
    return dict(map(str.strip, pair.split("=")) for pair in text.split(","))


def _add_parameters(command: argparse.ArgumentParser, function: Callable) -> None:
    """Add a CLI argument per parameter except the session. Nullable options default to None."""
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        param_type, *nullable = get_args(parameter.annotation) or [parameter.annotation]
        converter = {range: year_range, dict: name_pairs}.get(param_type, param_type)
        kwargs = {"help": _ARGUMENTS[parameter.name], "type": converter}
        if parameter.default is parameter.empty:
            command.add_argument(parameter.name, **kwargs)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            command.add_argument(
                flag, default=None if nullable else parameter.default, **kwargs
            )


def _open_existing_store(spark: SparkSession, ledger: str) -> LedgerStore:
    store = LedgerStore(spark, ledger)
    if not store.exists():
        raise SystemExit(f"{ledger} is not a stored ledger.")
    return store


def _report_file_statuses(
    report: archiving.FileReport, output: str | None, name: str, *error_statuses: str
) -> None:
    """Print status counts, optionally write the report, and fail on any of `error_statuses`."""
    counts = report.counts()
    _print_list("Files", [f"{count} {status}" for status, count in counts.items()])
    if output:
        write_table(report.files, output, name)
    if any(counts[status] for status in error_statuses):
        report.files.filter(report.files.status.isin(*error_statuses)).show(
            50, truncate=100
        )
        raise SystemExit(f"Some files are {' or '.join(error_statuses)}.")


def _print_list(label: str, items: Sequence) -> None:
    print(f"{label}:", ", ".join(map(str, items)) or "none")


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("outlay").setLevel(logging.INFO)
    job = arguments.pop("job")
    job(get_session(f"outlay {job.__name__}"), **arguments)
