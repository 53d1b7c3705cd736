"""Parse the headers and records of raw filings, and identify records to quarantine.

Each header is reduced to the positions of its known columns and joined to the file's records.
This lets one scan parse files of all layouts, and lets a large file be split across many tasks.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from outlay.functions.cells import decode_utf8, is_malformed, split_cells
from outlay.functions.columns import prevent_pushdown
from outlay.functions.periods import legacy_quarter, official_quarter
from outlay.functions.text import strip
from outlay.layouts import (
    AMOUNT_HEADER,
    LEGACY,
    OFFICIAL,
    REVISION_NAME,
    WIDE_LAYOUT_HEADERS,
    YEAR_HEADER,
    Feed,
    Filings,
)
from outlay.operators.conform import (
    conform_legacy,
    is_blank_official,
    map_official_fields,
)
from outlay.operators.joins import join_lookup
from outlay.operators.ordering import with_running_sums
from outlay.schema import CODE_FIELDS
from outlay.session import id_range_bucket, spread

QUARANTINE_COLUMNS = ("record_id", "file_name", "reason", "cell_count", "record_bytes")


def list_filings(filings: Filings) -> DataFrame:
    """List the detail filings of both feeds, with their quarter, record count and size."""
    detail_filings = filings.named(OFFICIAL.owns_file() | LEGACY.owns_file())
    record_stats = detail_filings.records.groupBy("file_name").agg(
        F.count("*").alias("records"),
        F.sum(F.octet_length("record_bytes") + 1).alias("body"),
    )
    header_sizes = detail_filings.files.withColumn(
        "head", F.octet_length("header_bytes") + 1
    )
    is_official = OFFICIAL.owns_file()
    quarter = F.when(is_official, official_quarter("file_name")).otherwise(
        legacy_quarter("file_name")
    )
    return (
        header_sizes.join(record_stats, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            F.when(is_official, OFFICIAL.name).otherwise(LEGACY.name).alias("feed"),
            quarter.alias("quarter"),
            "records",
            (F.col("head") + F.col("body")).alias("size_bytes"),
        )
    )


def build_record_inventory(filings: Filings) -> DataFrame:
    """Return each record's `position` in its file, size, SHA-256 and malformed flag (`broken`).

    The header is at position 0, and is empty for an empty file.
    """

    def build_metadata(content: Column) -> list[Column]:
        size = F.octet_length(content).cast("long").alias("size_bytes")
        return [
            size,
            F.sha2(content, 256).alias("sha256"),
            is_malformed(content).alias("broken"),
        ]

    header = F.coalesce("header_bytes", F.lit(b""))
    headers = filings.files.select(
        "file_name", F.lit(0).alias("position"), *build_metadata(header)
    )
    records = filings.records.select(
        "file_name", "record_id", *build_metadata(F.col("record_bytes"))
    )
    bucket = id_range_bucket("record_id")
    numbered = with_running_sums(
        records, ["file_name"], bucket, ["record_id"], position=F.lit(1)
    )
    return headers.unionByName(numbered.drop("record_id"))


def compare_filings(**sides: Filings) -> DataFrame:
    """Compare sets of filings, returning `<side>_records` and `first_difference` per `file_name`.

    `first_difference` is the lowest `build_record_inventory` position where the sides differ or one
    has no record. It is null if all sides match or if a side is missing the file, in which case
    that side's count is also null. Only digests are shuffled, not record contents.
    """
    records = reduce(
        lambda acc, df: acc.unionByName(df),
        (
            build_record_inventory(filings).withColumn("side", F.lit(side))
            for side, filings in sides.items()
        ),
    )
    count_cols = [f"{side}_records" for side in sides]
    all_match = (F.count("*") == len(sides)) & (F.min("sha256") == F.max("sha256"))
    positions = records.groupBy("file_name", "position").agg(
        all_match.alias("agree"),
        *(
            F.max(F.when(F.col("side") == side, 1)).alias(name)
            for side, name in zip(sides, count_cols)
        ),
    )
    on_all_sides = F.least(F.lit(1), *map(F.count, count_cols)) == 1
    first_mismatch = F.min(F.when(~F.col("agree"), F.col("position")))
    return positions.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        F.when(on_all_sides, first_mismatch).alias("first_difference"),
    )


def get_record_id_range(filings: Filings) -> Row:
    """Return the `records` count and `first` and `last` id of the listed files; all 0 if empty."""
    file_stats = filings.records.groupBy("file_name").agg(
        F.count("*").alias("size"),
        F.min("record_id").alias("low"),
        F.max("record_id").alias("high"),
    )
    listed = file_stats.join(filings.files, "file_name", "semi")
    id_range = listed.selectExpr(
        "sum(size) AS records", "min(low) AS first", "max(high) AS last"
    )
    return id_range.fillna(0).first()


def with_headers(files: DataFrame) -> DataFrame:
    """Parse each file's header and add `names` (trimmed column names), `layout` and `has_amount`."""
    header = F.regexp_replace(decode_utf8("header_bytes"), r"^\x{FEFF}", "")
    names = F.transform(split_cells(header), strip)
    is_wide = F.arrays_overlap("names", F.lit(list(WIDE_LAYOUT_HEADERS)))
    return files.withColumn("names", F.coalesce(names, F.array())).withColumns(
        {
            "layout": F.when(is_wide, 18).otherwise(12),
            "has_amount": F.array_contains("names", AMOUNT_HEADER),
        }
    )


def detect_layouts(files: DataFrame) -> DataFrame:
    """Return each official filing's columns and layout, and how many files share those columns.

    The window runs over the file listing, which has one row per file regardless of file size.
    """
    return (
        with_headers(files.filter(OFFICIAL.owns_file()))
        .withColumn("column_names", F.array_remove("names", ""))
        .select(
            "file_name",
            "column_names",
            "layout",
            F.array_contains("names", YEAR_HEADER).alias("has_year_column"),
            "has_amount",
            F.count("*").over(Window.partitionBy("column_names")).alias("files_alike"),
        )
    )


def refused_files(files: DataFrame) -> DataFrame:
    """Return files rejected for having no amount column, as every amount would load as zero."""
    return with_headers(files).filter(~F.col("has_amount")).select("file_name")


def parse_cells(filings: Filings, feed: Feed) -> DataFrame:
    """Split each record into cells and map them to the feed's columns using its file's header.

    Values remain raw strings. Null means the header lacks the column or the record is too short.
    """
    names = F.col("names")
    known_headers = F.lit(list(feed.headers.values()))

    def last_index_of(array: Column, value: object) -> Column:
        from_end = F.nullif(F.array_position(F.reverse(array), value), F.lit(0))
        return (F.size(names) - from_end).cast("int")

    headers = with_headers(filings.files).select(
        "file_name",
        "layout",
        "has_amount",
        last_index_of(F.transform(names, lambda name: feed.requires(name)), True).alias(
            "reach"
        ),
        F.transform(known_headers, lambda header: last_index_of(names, header)).alias(
            "positions"
        ),
    )
    records = spread(filings.records, "file_name", id_range_bucket("record_id"))
    cell_count = F.when(F.octet_length("record_bytes") > 0, F.size("cells")).otherwise(
        0
    )
    cell_exprs = (
        f"get(cells, positions[{i}]) AS {field}" for i, field in enumerate(feed.headers)
    )
    return (
        join_lookup(records, headers, ["file_name"], "inner")
        .withColumn("cells", split_cells(decode_utf8("record_bytes")))
        .withColumn("cell_count", cell_count)
        .selectExpr("*", *cell_exprs)
        .drop("positions", "cells")
    )


def read_cells(filings: Filings, feed: Feed) -> DataFrame:
    """Read the feed's detail filings into one DataFrame of string columns, skipping empty lines."""
    parsed = parse_cells(filings.named(feed.owns_file()), feed)
    return parsed.filter(F.octet_length("record_bytes") > 0).select(
        "file_name", *feed.headers
    )


def screen(filings: Filings, feed: Feed) -> DataFrame:
    """Validate the output of `parse_cells`, adding a rejection `reason` (null for valid records)."""
    reason = (
        F.when(~F.col("has_amount"), "no_amount_header")
        .when(F.col("cell_count") == 0, "empty")
        .when(F.col("cell_count") <= F.col("reach"), "short")
    )
    if feed is OFFICIAL:
        reason = reason.when(is_blank_official(), "blank")
    return parse_cells(filings, feed).withColumn("reason", prevent_pushdown(reason))


def left_out(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their original bytes."""
    return validated.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def find_orphan_records(filings: Filings) -> DataFrame:
    """Return records with no listed file, and therefore no header, in the `left_out` schema."""
    orphans = join_lookup(
        filings.records, filings.files.select("file_name"), ["file_name"], "anti"
    )
    return left_out(
        orphans.selectExpr("*", "'unlisted_file' AS reason", "int(NULL) AS cell_count")
    )


def to_ledger_rows(validated: DataFrame, feed: Feed) -> DataFrame:
    """Convert the records that passed validation to ledger rows, preserving `record_id`."""
    cells = validated.filter(F.col("reason").isNull()).withColumnRenamed(
        "file_name", "source_file"
    )
    if feed is LEGACY:
        label = F.coalesce("year_label", F.substring("source_file", 1, 4))
        return conform_legacy(cells.withColumn("year_label", label), "record_id")
    code_cols = {
        name: F.when(F.col("layout") == 18, F.col(name)) for name in CODE_FIELDS
    }
    return map_official_fields(cells.withColumns(code_cols), "record_id")


def is_revision() -> Column:
    """Return whether `file_name` identifies a revised filing for a quarter."""
    return F.col("file_name").rlike(REVISION_NAME)


def get_latest_revisions(files: DataFrame) -> DataFrame:
    """Return the most recently fetched loadable `revision` for each restated quarter."""
    return (
        with_headers(files.filter(is_revision()))
        .filter("has_amount")
        .groupBy(official_quarter("file_name").alias("quarter"))
        .agg(F.max(F.struct("fetched_at", "file_name"))["file_name"].alias("revision"))
    )


def diff_revisions(filings: Filings) -> DataFrame:
    """Return records whose counts differ between a revision and its quarter's original filing."""
    file_name = F.col("file_name")
    original_name = F.concat(official_quarter(file_name), F.lit(OFFICIAL.suffix))
    files_to_compare = (
        filings.files.filter(is_revision())
        .select(
            file_name.alias("revision"),
            F.explode(F.array(file_name, original_name)).alias("file_name"),
        )
        .join(filings.files, "file_name", "semi")
    )
    is_revised = file_name == F.col("revision")
    record_id = F.col("record_id")
    counts = (
        join_lookup(filings.records, files_to_compare, ["file_name"], "inner")
        .groupBy("revision", "record_bytes")
        .agg(
            F.coalesce(F.min(F.when(is_revised, record_id)), F.min(record_id)).alias(
                "record_id"
            ),
            F.count_if(~is_revised).alias("original_count"),
            F.count_if(is_revised).alias("revised_count"),
        )
    )
    return counts.filter(F.col("original_count") != F.col("revised_count")).drop(
        "record_bytes"
    )
