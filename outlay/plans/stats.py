"""Publish summary statistics for a loaded ledger as a JSON document."""

import json
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from outlay.operators.stats import build_stats_entries
from outlay.sources.documents import as_json, json_array, json_object
from outlay.sources.files import Files
from outlay.sources.scratch import materialize

# Sections serialized as name -> total objects, mapped to their JSON keys.
_MAP_SECTIONS = {
    "label": "spending_by_year",
    "program": "spending_by_program",
    "category": "spending_by_category",
    "organization": "top_organizations",
}
# Sections serialized as arrays, mapped to (JSON key, {item field: source column}).
_LIST_SECTIONS = {
    "quarter": (
        "by_quarter",
        {"quarter": "name", "records": "records", "total_spending": "total"},
    ),
    "vendor": (
        "top_vendors",
        {"name": "name", "total": "total", "transactions": "detail_records"},
    ),
    "member": (
        "member_spending",
        {"office": "name", "year": "label", "total": "total"},
    ),
}
_PERIOD_SECTIONS = ("quarter", "label")


def publish_stats(ledger: DataFrame, folder: str) -> DataFrame:
    """Write `<folder>/stats.json` (periods ascending, rankings descending); return its entries."""
    entries = materialize(build_stats_entries(ledger))
    section = F.col("section")
    json_value = F.when(section.isin(*_MAP_SECTIONS), as_json(F.col("total")))
    for name, (_, fields) in _LIST_SECTIONS.items():
        item = F.struct(
            *(F.col(column).alias(field) for field, column in fields.items())
        )
        json_value = json_value.when(section == name, as_json(item))
    rank_order = F.when(~section.isin(*_PERIOD_SECTIONS), F.col("total")).desc()
    sorted_df = entries.withColumn("json", json_value).orderBy(
        section, rank_order, "name", "label"
    )
    document = json_object(_iter_json_members(sorted_df.toLocalIterator(True)))
    Files(ledger.sparkSession).write_text(f"{folder}/stats.json", document)
    return entries


def _iter_json_members(
    sorted_entries: Iterable[Row],
) -> Iterator[tuple[str, Iterable[str]]]:
    """Yield the document's top-level key-value pairs. Empty sections are emitted last."""
    remaining_sections = {*_MAP_SECTIONS, *_LIST_SECTIONS}
    for section, entries in groupby(sorted_entries, attrgetter("section")):
        remaining_sections.discard(section)
        yield from _serialize_section(section, entries)
    for section in sorted(remaining_sections):
        yield from _serialize_section(section, [])


def _serialize_section(
    section: str, entries: Iterable[Row]
) -> Iterator[tuple[str, Iterable[str]]]:
    if section == "overall":
        (overall,) = entries
        yield "total_detail_records", str(overall.detail_records)
        yield "total_records", str(overall.records)
        yield "total_spending", str(overall.total)
    if section == "quarter":
        entries = list(entries)
        quarters = [entry.name for entry in entries]
        yield "earliest_quarter", json.dumps(min(filter(None, quarters), default=None))
        yield "latest_quarter", json.dumps(max(filter(None, quarters), default=None))
        yield "quarters", json.dumps(quarters)
    if section in _MAP_SECTIONS:
        yield _MAP_SECTIONS[section], json_object(
            (entry.name, entry.json) for entry in entries
        )
    if section in _LIST_SECTIONS:
        yield _LIST_SECTIONS[section][0], json_array(entry.json for entry in entries)
