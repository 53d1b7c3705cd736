"""Parse CSV files of any size into records, processing input splits in parallel.

Quoted fields can contain line breaks, but Spark's multi-line CSV mode reads each file in a single
task. This module instead reads files as splittable text and materializes the lines once. If no line
has an unclosed quote, each line is a record. Otherwise, the per-line quote state flags are packed
into bitmasks, and only the masks are shuffled to find multi-line records. Each split is evaluated
for both start states (inside and outside a quoted field), so no task has to wait for or scan a
whole file.
"""

from codecs import BOM_UTF8

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from outlay.functions.cells import quote_state_flags
from outlay.operators.joins import Lookup
from outlay.sources.files import Files
from outlay.sources.raw_text import RawTextSource
from outlay.sources.scratch import materialize, materialize_as_table

_LINES_PER_MASK = 64
_SPLIT_KEY = ["uri", "split"]


def read_large_files(files: RawTextSource) -> DataFrame:
    """Read the files into records with columns record_id, file_name, value and is_header.

    A record's ID is its file's offset plus the number of its first line, so it is independent of
    split boundaries.
    """
    quote_flags = quote_state_flags(F.col("value"))
    scan = files.scan(lineSep="\n").withColumn("order", F.monotonically_increasing_id())
    flagged_lines = materialize_as_table(scan.withColumns(quote_flags))
    splits = Lookup(_summarize_splits(flagged_lines, files))
    lines = _with_line_ids(splits.join(flagged_lines, _SPLIT_KEY))
    records = lines.select(
        F.col("line_id").alias("record_id"), "file_name", "value", "is_header"
    )
    if splits.table.filter("any_opens").isEmpty():
        return records
    return _assemble_records(
        records, Lookup(_pieces(_deciding_lines(lines, list(quote_flags))))
    )


def _summarize_splits(lines: DataFrame, files: RawTextSource) -> DataFrame:
    """Return one row per split with its file metadata, `first`, `first_id` and `any_opens`.

    `first` and `first_id` are the scan order and ID of the split's first line. `any_opens` is true
    if any of its lines has an unclosed quote.
    """
    fs = Files(files.spark)
    has_bom = [fs.head(part.path, len(BOM_UTF8)) == BOM_UTF8 for part in files.parts]
    file_window = Window.partitionBy("uri").orderBy("split")
    first_id = (
        F.col("id_offset") + F.sum("lines").over(file_window) - F.col("lines") + 1
    )
    return (
        lines.groupBy(*_SPLIT_KEY)
        .agg(
            F.count("*").alias("lines"),
            F.min("order").alias("first"),
            F.bool_or("opens").alias("any_opens"),
        )
        .join(files.sources(is_marked=has_bom), "uri", "left")
        .withColumn("first_id", first_id)
        .drop("lines", "id_offset")
    )


def _with_line_ids(lines: DataFrame) -> DataFrame:
    """Add `line_id` and `is_header`, and restore the byte order mark that Spark's reader strips."""
    is_header = (F.col("split") == 0) & (F.col("order") == F.col("first"))
    value_with_bom = F.when(
        is_header & F.col("is_marked"), F.concat(F.lit(BOM_UTF8), "value")
    )
    return lines.withColumns(
        {
            "line_id": F.col("first_id") + F.col("order") - F.col("first"),
            "is_header": is_header,
            "value": value_with_bom.otherwise(F.col("value")),
        }
    )


def _deciding_lines(lines: DataFrame, flag_columns: list[str]) -> DataFrame:
    """Return quote state transitions for lines that determine whether an open quoted field closes.

    Most of these lines neither open nor close a field. Consecutive runs of those are collapsed to
    their first line.
    """
    bit_index = (F.col("line_id") % _LINES_PER_MASK).cast("int")
    masks = (
        F.bit_or(
            F.call_function("shiftleft", F.col(name).cast("long"), bit_index)
        ).alias(name)
        for name in flag_columns
    )
    set_bits = F.filter(
        F.lit(list(range(_LINES_PER_MASK))), lambda bit: F.getbit("decides", bit) == 1
    )

    def has_no_quote_boundary(bit: Column) -> Column:
        return F.getbit(F.col("opens").bitwiseOR(F.col("closes")), bit) == 0

    def should_keep(bit: Column, index: Column) -> Column:
        return (
            (index == 0)
            | ~has_no_quote_boundary(bit)
            | ~has_no_quote_boundary(F.get("places", index - 1))
        )

    opens, closes, reopens = (
        F.getbit(name, "at") == 1 for name in ("opens", "closes", "reopens")
    )
    return (
        lines.filter("decides")
        .groupBy(*_SPLIT_KEY, (F.col("line_id") - bit_index).alias("base"))
        .agg(*masks)
        .withColumn("places", set_bits)
        .withColumn("at", F.explode(F.filter("places", should_keep)))
        .select(
            *_SPLIT_KEY,
            (F.col("base") + F.col("at")).alias("line_id"),
            opens.alias("open_from_outside"),
            F.when(closes, reopens).otherwise(opens).alias("open_from_inside"),
            closes.alias("closes"),
        )
    )


def _pieces(transitions: DataFrame) -> DataFrame:
    """Map each line of a multi-line record (`record_id`) to the ID of that record (`whole`)."""
    split_window = Window.partitionBy(*_SPLIT_KEY, "begins_inside").orderBy("line_id")
    with_start_states = transitions.withColumn(
        "begins_inside", F.explode(F.lit([False, True]))
    )
    is_continuation = F.col("starts_open") & F.col("closes")
    line_id = F.col("line_id")
    line_states = materialize(
        _with_quote_state(
            with_start_states, split_window, F.col("begins_inside")
        ).select(
            *_SPLIT_KEY,
            "begins_inside",
            "line_id",
            "ends_open",
            is_continuation.alias("continues"),
            F.lag(line_id).over(split_window).alias("opener"),
            F.max(F.when(~is_continuation, line_id)).over(split_window).alias("whole"),
        )
    )
    multiline_fields = line_states.filter("continues").join(
        _resolve_split_start_states(line_states), [*_SPLIT_KEY, "begins_inside"]
    )
    field_start = F.coalesce("opener", "line_before")
    record_start = F.coalesce("whole", "whole_before")
    # A line that closes one field and opens the next is assigned only to the first field.
    line_ids = F.sequence(
        F.when(field_start == record_start, field_start).otherwise(field_start + 1),
        line_id,
    )
    return multiline_fields.select(
        record_start.alias("whole"), F.explode(line_ids).alias("record_id")
    )


def _resolve_split_start_states(line_states: DataFrame) -> DataFrame:
    """Determine whether each split starts inside a quoted field (`begins_inside`).

    Also returns the IDs of the last transition line before the split and of that line's record.
    """

    def get_end_state(begins_inside: bool) -> Column:
        state = F.struct("line_id", "ends_open", "whole")
        return F.max(F.when(F.col("begins_inside") == begins_inside, state))

    split_end_states = line_states.groupBy(*_SPLIT_KEY).agg(
        get_end_state(False).alias("outside"), get_end_state(True).alias("inside")
    )
    transitions = {
        f"open_from_{side}": F.col(side)["ends_open"] for side in ("outside", "inside")
    }
    file_window = Window.partitionBy("uri").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    end_state = F.when(F.col("starts_open"), F.col("inside")).otherwise(
        F.col("outside")
    )
    return _with_quote_state(
        split_end_states.withColumns(transitions), file_window, F.lit(False)
    ).select(
        *_SPLIT_KEY,
        F.col("starts_open").alias("begins_inside"),
        F.max(end_state["line_id"]).over(preceding_window).alias("line_before"),
        F.max(end_state["whole"]).over(preceding_window).alias("whole_before"),
    )


def _with_quote_state(
    transitions: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add the quote state columns `starts_open` and `ends_open` to consecutive lines or splits.

    Each transition preserves the state, toggles it, or resets it to a fixed value. The current
    state is therefore the value of the latest reset, inverted once for each toggle since then.
    """
    outside = F.col("open_from_outside")
    inside = F.col("open_from_inside")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    toggle_parity = F.col("flipped")
    base_state = F.last(
        F.when(outside == inside, outside != toggle_parity), ignorenulls=True
    ).over(running_window)
    return (
        transitions.withColumn(
            "flipped", F.count_if(outside & ~inside).over(running_window) % 2 == 1
        )
        .withColumn("ends_open", F.coalesce(base_state, initial_state) != toggle_parity)
        .withColumn(
            "starts_open", F.coalesce(F.lag("ends_open").over(window), initial_state)
        )
    )


def _assemble_records(lines: DataFrame, line_to_record: Lookup) -> DataFrame:
    """Assemble lines into records, aggregating only the lines of multi-line records."""
    if not line_to_record.size:
        return lines
    sorted_values = F.sort_array(F.collect_list(F.struct("record_id", "value")))[
        "value"
    ]
    multiline_records = (
        line_to_record.join(lines, ["record_id"], "inner")
        .groupBy("whole", "file_name")
        .agg(
            F.array_join(sorted_values.cast("array<string>"), "\n")
            .cast("binary")
            .alias("value"),
            F.bool_or("is_header").alias("is_header"),
        )
        .withColumnRenamed("whole", "record_id")
    )
    single_line_records = line_to_record.join(lines, ["record_id"], "anti")
    if line_to_record.is_small:
        return single_line_records.unionByName(materialize(multiline_records))
    return materialize_as_table(single_line_records.unionByName(multiline_records))
