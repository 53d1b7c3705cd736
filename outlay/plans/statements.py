"""Convert the text of printed statements into legacy filings, partitioned by quarter."""

import logging
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.functions.periods import legacy_quarter
from outlay.layouts import LEGACY, Filings
from outlay.operators import statements
from outlay.session import cached, run_concurrently
from outlay.sources.downloads import csv_writer, read_csv
from outlay.sources.files import Files, partition_value
from outlay.sources.landing import list_landing, read_listed

log = logging.getLogger(__name__)

OK = "OK"
NO_PAYMENTS = "FAILED: no payments"
# The legacy layout, plus a trailing column that identifies the source line. Loads ignore it.
_DETAIL_HEADERS = LEGACY.headers | {"line_id": "LINE ID"}
_SUMMARY_HEADERS = {
    column: _DETAIL_HEADERS[column]
    for column in ("office", "year_label", "category", "amount", "line_id")
}


def convert_statements(lines: DataFrame, folder: str) -> dict[str, str]:
    """Write CSVs to `<folder>/{detail,summary,trash}/filed=<quarter>`, with a status per quarter.

    The status, `OK` or `FAILED: <reason>`, is saved to `<folder>/status.json`, and a rerun skips
    quarters that are OK. The remaining quarters are converted in one batch. A failed batch is
    bisected and retried until the failing quarters are isolated.
    """
    files = Files(lines.sparkSession)
    status_path = f"{folder}/status.json"
    status = files.read_state(status_path, {})
    quarter = legacy_quarter("file_name")
    quarters = sorted(row[0] for row in lines.select(quarter).distinct().collect())
    files.make_folder(f"{folder}/detail")

    def convert_batch(batch: list[str]) -> None:
        try:
            payment_quarters = _write_outputs(lines.filter(quarter.isin(batch)), folder)
        except (PySparkException, Py4JJavaError) as error:
            if len(batch) > 1:
                convert_batch(batch[: len(batch) // 2])
                convert_batch(batch[len(batch) // 2 :])
                return
            log.exception("Statement %s could not be converted", batch[0])
            status[batch[0]] = f"FAILED: {str(error).strip().splitlines()[0]}"
        else:
            status.update(
                {q: OK if q in payment_quarters else NO_PAYMENTS for q in batch}
            )
        files.write_state(status_path, dict(sorted(status.items())))

    if pending := [q for q in quarters if status.get(q) != OK]:
        convert_batch(pending)
    return status


def read_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Read the converted payments, with the same columns as `payment_lines`."""
    schema = (
        ", ".join(f"{column} string" for column in LEGACY.headers) + ", line_id bigint"
    )
    detail = read_csv(spark, f"{folder}/detail", schema)
    quarter = F.col("quarter_label").alias("quarter")
    return detail.select(
        "line_id", quarter, *statements.HEADINGS, *statements.PAYMENT_CELLS
    )


def read_converted_filings(spark: SparkSession, folder: str) -> Filings:
    """Read the converted payments as legacy filings, ready for `loads.replace_feed`."""
    listing = list_landing(spark, f"{folder}/detail", "filed=*")
    file_name = F.concat(partition_value("file_name"), F.lit(LEGACY.suffix))
    return read_listed(listing.withColumn("file_name", file_name))


def _write_outputs(lines: DataFrame, folder: str) -> set[str]:
    """Write the detail, summary and trash outputs, and return the quarters that have payments."""

    def write_csv(name: str, df: DataFrame, headers: dict[str, str]) -> None:
        sorted_df = df.withColumn("filed", F.col("quarter")).sortWithinPartitions(
            "filed", "line_id"
        )
        renamed_df = sorted_df.select(
            "filed", *(F.col(c).alias(headers[c]) for c in headers)
        )
        csv_writer(renamed_df, replace="dynamic").partitionBy("filed").save(
            f"{folder}/{name}"
        )

    with cached(statements.classify_lines(lines)) as classified:
        payments = statements.payment_lines(classified)
        derived_columns = {
            "quarter_label": F.col("quarter"),
            "transcodelong": F.lit(""),
            "recip_orig": F.col("payee"),
        }
        trash_headers = {"file_name": "FILE", "line_id": "LINE ID", "line_text": "TEXT"}
        quarter_rows, *_ = run_concurrently(
            lines.sparkSession,
            payments.select("quarter").distinct().collect,
            partial(
                write_csv,
                "detail",
                payments.withColumns(derived_columns),
                _DETAIL_HEADERS,
            ),
            partial(
                write_csv,
                "summary",
                statements.extract_total_lines(classified),
                _SUMMARY_HEADERS,
            ),
            partial(
                write_csv,
                "trash",
                statements.extract_unparsed_lines(classified),
                trash_headers,
            ),
        )
    return {row.quarter for row in quarter_rows}
