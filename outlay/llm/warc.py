"""Read and write WARC web archives, and deduplicate their payloads using revisit records.

Archives are written as a folder of `.warc.gz` files plus a `manifest` table that lists them. Spark
commits the manifest, so it never includes files from failed or duplicate task attempts. For a
folder without a manifest, such as crawler output, all `.warc` and `.warc.gz` files below it are
read. Tasks stream files through Arrow file systems. Duplicate detection shuffles only the headers.
"""

import math
import string
from collections.abc import Iterable, Iterator
from datetime import datetime
from hashlib import sha1, sha256
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from outlay.llm.batches import limit_batch_bytes
from outlay.llm.columns import text_or_empty
from outlay.llm.warc_files import (
    PAGE_ID,
    Record,
    new_record_id,
    read_file,
    warc_date,
    write_files,
)
from outlay.operators.joins import join_lookup
from outlay.sources.files import Files, is_hidden
from outlay.sources.scratch import materialize_as_table

RESPONSE, REVISIT = "response", "revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_END_OF_HEAD = b"\r\n\r\n"
_BATCH_BYTES = 8 << 20
_HEADER_BYTES = 512
_MANIFEST_SCHEMA = pa.schema({"file": pa.string()})
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "position": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to_capture": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "other_digests": pa.list_(pa.string()),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    file_bytes: int = 128 << 20,
) -> None:
    """Write a new archive with one `response` per row of `pages` (page_id, url, html).

    The payload is the UTF-8 encoded HTML, or empty if it is null. A null or empty URL is written as
    `about:blank`, and characters that are invalid in a URI are percent-encoded. A null `page_id`
    stays null, duplicate rows produce duplicate records, and other columns are ignored. Pages are
    never split across records, and empty input produces an archive with no WARC files.
    """
    limit_batch_bytes(pages.sparkSession)
    folder, date = _create_archive(pages.sparkSession, folder), warc_date(captured_at)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            [cell.as_py() for cell in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        responses = (_build_response(*row, date) for row in rows)
        yield from _build_manifest(
            write_files(folder, responses, file_bytes)
        ).to_batches()

    payload = text_or_empty("html").cast("binary").alias("payload")
    input_df = pages.select(
        F.col("page_id").cast("long"), text_or_empty("url").alias("url"), payload
    )
    input_df.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(f"{folder}/manifest")


def deduplicate(
    spark: SparkSession, source: str, target: str, min_bytes: int = 100
) -> None:
    """Copy `source` to a new archive at `target`, deduplicating payloads of at least `min_bytes`.

    For each payload, the response with the smallest `page_id` is kept, with nulls last and ties
    broken by date and URL. Its duplicates, and existing revisits of any of these responses, become
    `revisit` records with new IDs and headers that reference it. All other records are copied, with
    references within the same file updated to the new IDs.
    """
    source, target = Files(spark).qualified(source), _create_archive(spark, target)
    records_df = read_records(spark, source, payloads=False)
    is_candidate = (F.col("record_type") == RESPONSE) & (
        F.col("payload_bytes") >= min_bytes
    )
    responses_df, revisits_df = _resolve_revisits(
        records_df.where(is_candidate | (F.col("record_type") == REVISIT))
    )
    headers_df = responses_df.union(revisits_df)
    matched_df = join_lookup(
        headers_df, _find_original_responses(headers_df), ["payload_digest"], "inner"
    )
    duplicates_df = matched_df.where(
        "file != original.file OR position != original.position"
    )
    duplicates_df = duplicates_df.select(
        "file", "position", "record_id", "payload_digest", "original"
    )

    def rewrite_file(file_entry: pa.Table, duplicates: pa.Table) -> pa.Table:
        new_ids = {
            position: new_record_id() for position in duplicates["position"].to_pylist()
        }
        id_mapping = dict(zip(duplicates["record_id"].to_pylist(), new_ids.values()))
        batches = duplicates.sort_by("position").to_batches(
            _BATCH_BYTES // _HEADER_BYTES
        )
        duplicate_rows = (row for batch in batches for row in batch.to_pylist())
        records = (
            _remap_record_references(record, id_mapping)
            for record in read_file(f"{source}/{file_entry['file'][0]}")
        )
        output_records = (
            (
                _build_revisit(record, new_ids[position], next(duplicate_rows))
                if position in new_ids
                else record
            )
            for position, record in enumerate(records)
        )
        return _build_manifest(write_files(target, output_records, math.inf))

    files_df, num_partitions = _files(spark, source)
    grouped_by_file = [
        df.repartition(num_partitions, "file").groupBy("file")
        for df in (files_df, duplicates_df)
    ]
    manifest_df = (
        grouped_by_file[0]
        .cogroup(grouped_by_file[1])
        .applyInArrow(rewrite_file, from_arrow_schema(_MANIFEST_SCHEMA))
    )
    manifest_df.write.parquet(f"{target}/manifest")


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read an archive's records as stored. Revisits have null `payload_bytes` and `payload`.

    `payload_digest` is a hex SHA-256: the declared digest, if any, for a revisit, and otherwise the
    digest of the payload bytes. `other_digests` holds the payload's SHA-1 and any other digest that
    the record declares. If `payloads` is False, the `payload` column is null.
    """
    limit_batch_bytes(spark)
    folder = Files(spark).qualified(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            for position, record in enumerate(read_file(f"{folder}/{name}")):
                rows.append(
                    {"file": name, "position": position}
                    | _record_to_row(record, payloads)
                )
                buffered_bytes += _HEADER_BYTES + len(record.block)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)

    files_df, num_partitions = _files(spark, folder)
    return files_df.repartition(num_partitions, "file").mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def read_pages(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read an archive's captures, joining each revisit to its original response.

    Revisits are matched by referenced record ID, then by payload digest, then by referenced URI and
    date. Returns `page_id`, `url`, `date`, `record_type`, `payload_digest`, `payload_bytes`, the
    full `payload` and, for revisits, the original's page ID (`refers_to`) and URL
    (`refers_to_url`). The last four columns are null for a revisit with no matching response.
    """
    records_df = read_records(spark, folder, payloads)
    responses_df, revisits_df = _resolve_revisits(
        records_df.where(F.col("record_type").isin(RESPONSE, REVISIT))
    )
    if payloads:
        revisit_digests_df = revisits_df.select("payload_digest").distinct()
        payloads_df = join_lookup(
            responses_df, revisit_digests_df, ["payload_digest"], "semi"
        )
        payloads_df = payloads_df.groupBy("payload_digest").agg(
            F.first("payload").alias("payload")
        )
        revisits_df = join_lookup(
            revisits_df.drop("payload"), payloads_df, ["payload_digest"]
        )
    base_columns = (
        "page_id",
        "url",
        "date",
        "record_type",
        "payload_digest",
        "payload_bytes",
        "payload",
    )
    return responses_df.unionByName(revisits_df).select(
        *base_columns, "refers_to", "refers_to_url"
    )


def _resolve_revisits(records_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (responses, revisits), adding the original's digest, size, page and URL to revisits."""
    null_references = {
        "refers_to": F.lit(None).cast("long"),
        "refers_to_url": F.lit(None).cast("string"),
    }
    records_df = materialize_as_table(records_df).withColumns(null_references)
    is_revisit = F.col("record_type") == REVISIT
    responses_df = records_df.where(~is_revisit)
    revisits_df = records_df.where(is_revisit)
    if revisits_df.isEmpty():
        return responses_df, revisits_df.limit(0)

    revisits_df = revisits_df.withColumn(
        "clues", _response_join_keys("refers_to_record", F.col("refers_to_capture"))
    )
    revisit_keys_df = (
        revisits_df.select("clues")
        .distinct()
        .selectExpr("*", "posexplode(clues) AS (at, clue)")
    )
    response_metadata = F.struct(
        F.col("page_id").isNull(), "page_id", "url", "payload_digest", "payload_bytes"
    )
    response_key = F.explode(
        _response_join_keys("record_id", F.concat_ws(" ", "date", "url"))
    ).alias("clue")
    response_keys_df = responses_df.select(
        response_key, response_metadata.alias("stored")
    )
    candidates_df = join_lookup(
        response_keys_df, revisit_keys_df.select("clue").distinct(), ["clue"], "semi"
    )
    candidates_df = candidates_df.groupBy("clue").agg(F.min("stored").alias("stored"))
    best_matches_df = join_lookup(revisit_keys_df, candidates_df, ["clue"], "inner")
    best_matches_df = best_matches_df.groupBy("clues").agg(
        F.min_by("stored", "at").alias("stored")
    )
    resolved_columns = {
        "payload_digest": F.coalesce("stored.payload_digest", "payload_digest"),
        "payload_bytes": F.col("stored.payload_bytes"),
        "refers_to": F.col("stored.page_id"),
        "refers_to_url": F.col("stored.url"),
    }
    joined_df = join_lookup(revisits_df, best_matches_df, ["clues"])
    return responses_df, joined_df.withColumns(resolved_columns).select(
        *responses_df.columns
    )


def _response_join_keys(record_id_col: str, capture_key: Column) -> Column:
    """Build the array of join keys that match revisits to responses, most specific first."""
    exact_keys = F.array(record_id_col, F.concat(F.lit("sha256:"), "payload_digest"))
    return F.array_compact(F.concat(exact_keys, "other_digests", F.array(capture_key)))


def _find_original_responses(headers_df: DataFrame) -> DataFrame:
    """Return the `original` response for each payload digest shared by multiple records."""
    sort_columns = "page_id", "date", "url", "record_id", "file", "position"
    sort_key = F.struct(F.col("page_id").isNull().alias("last"), *sort_columns)
    original = F.min(F.when(F.col("record_type") == RESPONSE, sort_key)).alias(
        "original"
    )
    groups_df = headers_df.groupBy("payload_digest").agg(
        original, F.count("*").alias("records")
    )
    return groups_df.where("records > 1 AND original IS NOT NULL").drop("records")


def _create_archive(spark: SparkSession, folder: str) -> str:
    fs = Files(spark)
    fs.make_folder(folder)
    return fs.qualified(folder)


def _files(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Return an archive's `file` names and a partition count at which files rarely share a task."""
    fs = Files(spark)
    manifest_path = f"{folder}/manifest"
    if fs.exists(manifest_path):
        files_df = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
            manifest_path
        )
    else:
        is_archive = F.col("name").rlike(r"(?i)\.warc(?:\.gz)?\z") & ~is_hidden("name")
        files_df = (
            fs.listing(folder).where(is_archive).select(F.col("name").alias("file"))
        )
    return files_df, 2 * files_df.count() + 1


def _build_manifest(names: Iterable[str]) -> pa.Table:
    return pa.table({"file": list(names)}, _MANIFEST_SCHEMA)


def _build_response(page_id: int | None, url: str, payload: bytes, date: str) -> Record:
    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": new_record_id(),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha256:{sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page_id,
    }
    return Record(fields, _HTTP_HEAD % len(payload) + _END_OF_HEAD + payload)


def _build_revisit(record: Record, record_id: str, duplicate: dict) -> Record:
    """Convert a record to a revisit that keeps the HTTP headers and references the original."""
    fields = record.fields | {
        "WARC-Type": REVISIT,
        "WARC-Record-ID": record_id,
        "WARC-Profile": record.fields.get("WARC-Profile", _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Payload-Digest": f"sha256:{duplicate['payload_digest']}",
        "WARC-Refers-To": duplicate["original"]["record_id"],
        "WARC-Refers-To-Target-URI": duplicate["original"]["url"],
        "WARC-Refers-To-Date": duplicate["original"]["date"],
        "WARC-Truncated": "length",
        "WARC-Block-Digest": None,
    }
    return Record(fields, record.http_head)


def _remap_record_references(record: Record, id_mapping: dict[str, str]) -> Record:
    """Return the record with referenced IDs remapped, such as a request's link to its response."""
    references = {
        name: "\n".join(
            id_mapping.get(old_id, old_id) for old_id in record.fields[name].split("\n")
        )
        for name in record.fields.keys() & {"WARC-Concurrent-To", "WARC-Refers-To"}
    }
    return Record(record.fields | references, record.block)


def _record_to_row(record: Record, with_payload: bool) -> dict:
    fields = record.fields
    declared_digest = record.stated_digest()
    url = record.uri("WARC-Target-URI")
    is_sha256 = (declared_digest or "").startswith("sha256:")
    row = {
        "record_type": fields["WARC-Type"],
        "record_id": fields.get("WARC-Record-ID"),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "page_id": int(fields[PAGE_ID]) if PAGE_ID in fields else None,
        "url": url,
        "date": fields.get("WARC-Date"),
        "other_digests": [declared_digest] if declared_digest and not is_sha256 else [],
    }
    if date := fields.get("WARC-Refers-To-Date"):
        row["refers_to_capture"] = (
            f"{date} {record.uri('WARC-Refers-To-Target-URI') or url}"
        )
    if fields["WARC-Type"] == REVISIT:
        return row | {
            "payload_digest": declared_digest.partition(":")[2] if is_sha256 else None
        }
    payload = record.payload
    return row | {
        "payload_digest": sha256(payload).hexdigest(),
        "other_digests": sorted(
            {*row["other_digests"], f"sha1:{sha1(payload).hexdigest()}"}
        ),
        "payload_bytes": len(payload),
        "payload": payload if with_payload else None,
    }
