"""Pure Python, row-by-row reference implementation of the load rules, to verify the Spark jobs."""

import codecs
import csv
import io
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from outlay.layouts import LEGACY, OFFICIAL, Feed
from outlay.schema import CODE_FIELDS
from tests.helpers import read_table_rows

MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
ZERO = Decimal(0)


def trim(cell: str | None) -> str:
    return (cell or "").strip()


def unquote(cell: str | None) -> str:
    return trim(cell).strip('"')


def extract_year(label: str | None) -> int | None:
    return next(map(int, re.findall("[0-9]{4}", label or "")), None)


def money(cell: str | None, feed: Feed) -> Decimal | None:
    text = re.sub('[,$"]' if feed is LEGACY else "[,$]", "", trim(cell))
    text = trim(re.sub(r"(?s)\A\((.*)\)\Z", r"-\1", text))
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    if Decimal(text).copy_abs() >= Decimal("9999999999999999.995"):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse_date(text: str, *patterns: str) -> date | None:
    """Parse `text` with the first matching regex (groups y, m and d), or return None if invalid."""
    for pattern in patterns:
        if match := re.fullmatch(pattern, text, re.ASCII):
            year, month = int(match["y"]), match["m"].lower()
            if len(match["y"]) == 2:
                year += 1900 if year >= 69 else 2000
            try:
                month = int(month) if month.isdigit() else MONTHS.index(month) + 1
                return date(year, month, int(match["d"]))
            except ValueError:
                return None
    return None


def parse_iso_date(text: str) -> date | None:
    return parse_date(text, r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)")


def parse_official_date(cell: str | None) -> date | None:
    return parse_date(
        trim(cell),
        r"(?P<d>\d\d?)-(?P<m>[a-zA-Z]{3})-(?P<y>\d\d|\d{4})",
        r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d\d|\d{4})",
        r"(?P<y>\d{4})-(?P<m>\d\d?)-(?P<d>\d\d?)",
    )


def normalize_official_date(cell: str | None) -> str:
    return str(parse_official_date(cell) or trim(cell))


def normalize_legacy_date(cell: str | None, label: str) -> str:
    text = trim(unquote(cell))
    parsed_date = parse_date(
        f"{text}|{label}",
        r"(?s)(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d\d)\|.*",
        r"(?P<m>\d\d?)-(?P<d>\d\d?)\|(?P<y>\d{4})",
    )
    return str(parsed_date or text)


def conform_official_row(cells: dict, file_name: str, has_year: bool) -> dict | None:
    """Map official feed cells to a ledger row, or return None if the row is blank."""
    trimmed = {name: trim(cells.get(name)) for name in OFFICIAL.headers}
    year_prefix, office = re.fullmatch(
        r"(?s)(?:([0-9]{4})\s+)?(.*)", trimmed["organization"]
    ).groups("")
    passthrough_fields = [
        "program",
        "data_source",
        "document",
        "vendor_name",
        "description",
        *CODE_FIELDS,
    ]
    row = {name: trimmed[name] for name in passthrough_fields} | {
        "quarter": re.match("([0-9]{4}Q[0-9])?", file_name)[0],
        "organization": office,
        "fiscal_year": trimmed["year_label"] if has_year else year_prefix,
        "category": trimmed["sort_subtotal_description"],
        "record_type": trimmed["sort_sequence"],
        "transaction_date": normalize_official_date(trimmed["transaction_date"]),
        "start_date": normalize_official_date(trimmed["perform_start_dt"]),
        "end_date": normalize_official_date(trimmed["perform_end_dt"]),
        "amount": money(trimmed["amount"], OFFICIAL) or ZERO,
    }
    return row if office or row["vendor_name"] or row["amount"] else None


def conform_legacy_row(cells: dict, file_name: str, has_year: bool = True) -> dict:
    label = unquote(cells["year_label"]) if has_year else file_name[:4]
    text_mapping = {
        "organization": "office",
        "category": "category",
        "document": "recordid",
        "vendor_name": "payee",
        "description": "purpose",
    }
    date_mapping = {
        "transaction_date": "date_text",
        "start_date": "start_date",
        "end_date": "end_date",
    }
    return {
        "quarter": file_name[:6],
        "fiscal_year": label,
        "program": "MEMBERS REPRESENTATIONAL ALLOWANCE",
        "record_type": "DETAIL",
        "data_source": "LEGACY",
        "amount": money(cells["amount"], LEGACY) or ZERO,
        **{target: unquote(cells[source]) for target, source in text_mapping.items()},
        **{
            target: normalize_legacy_date(cells[source], label)
            for target, source in date_mapping.items()
        },
        **dict.fromkeys(CODE_FIELDS, ""),
    }


def split_csv_records(content: bytes) -> list[tuple[bytes, bool]]:
    """Split CSV content into (record, has_malformed_quotes) pairs, stripping line terminators."""
    content = content if content.endswith(b"\n") else content + b"\n"
    records = []
    start = 0
    offset = 3 if content.startswith(codecs.BOM_UTF8) else 0
    while start < len(content):
        has_malformed_quotes = False
        if content[offset : offset + 1] == b'"':
            quote_end = content.find(b'"', offset + 1)
            while quote_end >= 0 and content.startswith(b'""', quote_end):
                quote_end = content.find(b'"', quote_end + 2)
            has_malformed_quotes = quote_end < 0 or not content.startswith(
                (b",", b"\n", b"\r\n"), quote_end + 1
            )
            offset = content.index(b"\n", offset) if has_malformed_quotes else quote_end
        while content[offset] not in b",\n":
            offset += 1
        offset += 1
        if content[offset - 1 : offset] == b"\n":
            records.append(
                (content[start : offset - 1].removesuffix(b"\r"), has_malformed_quotes)
            )
            start = offset
    return records


def parse_csv_cells(raw: bytes | None, encoding: str = "utf-8") -> list[str]:
    return next(
        csv.reader(io.StringIO((raw or b"").decode(encoding, "replace"), newline="")),
        [],
    )


def headers(tables_dir: str) -> dict[str, list[str]]:
    return {
        file["file_name"]: [
            trim(name) for name in parse_csv_cells(file["header_bytes"], "utf-8-sig")
        ]
        for file in read_table_rows(tables_dir, "filings")
    }


def validate_records(
    tables_dir: str, feed: Feed, file_names: set[str] | None = None
) -> list[dict]:
    """Add cells, rejection reason and ledger row to archived records of a feed or `file_names`."""
    headers_by_file = headers(tables_dir)
    file_names = (
        {name for name in headers_by_file if name.endswith(feed.suffix)}
        if file_names is None
        else file_names
    )
    return [
        record | _validate_record(record, headers_by_file[record["file_name"]], feed)
        for record in read_table_rows(tables_dir, "filing_records")
        if record["file_name"] in file_names
    ]


def expected_loaded_rows(
    tables_dir: str, feed: Feed, file_names: set[str] | None = None
) -> list[dict]:
    """Return the ledger rows a load should produce, each with its `source_file`."""
    valid_records = (
        record
        for record in validate_records(tables_dir, feed, file_names)
        if not record["reason"]
    )
    return [
        record["row"] | {"source_file": record["file_name"]} for record in valid_records
    ]


def expected_imported_rows(tables_dir: str) -> list[dict]:
    """Return the rows a store should hold after importing the ledger table, excluding IDs."""
    return [
        {name: value or "" for name, value in row.items() if name != "id"}
        | {"amount": row["amount"] or ZERO, "source_file": ""}
        for row in read_table_rows(tables_dir, "spending_ledger")
    ]


def compute_control_totals(
    rows: list[dict], key: str
) -> dict[str, tuple[int, Decimal]]:
    """Return the row count and the sum of DETAIL amounts, grouped by `key`."""
    totals = {}
    for row in rows:
        count, total_amount = totals.get(row[key], (0, ZERO))
        totals[row[key]] = count + 1, total_amount + row["amount"] * (
            row["record_type"] == "DETAIL"
        )
    return totals


def _validate_record(record: dict, header: list[str], feed: Feed) -> dict:
    values = parse_csv_cells(record["record_bytes"])
    values_by_header = dict(zip(header, values + [None] * len(header)))
    cells = {field: values_by_header.get(name) for field, name in feed.headers.items()}
    missing_columns = set(header[len(values) :]) - {""}
    has_year = feed.headers["year_label"] in header
    if feed is LEGACY:
        missing_required = missing_columns & {
            "OFFICE",
            "CATEGORY",
            "PAYEE",
            "PURPOSE",
            "YEAR",
            "RECORDID",
        }
        row = conform_legacy_row(cells, record["file_name"], has_year)
    else:
        missing_required = missing_columns - {
            "AMOUNT",
            "TRANSACTION DATE",
            "PERFORM START DT",
            "PERFORM END DT",
        }
        code_overrides = (
            {}
            if has_year or "ORGANIZATION CODE" in header
            else dict.fromkeys(CODE_FIELDS)
        )
        row = conform_official_row(
            cells | code_overrides, record["file_name"], has_year
        )
    rejection_checks = {
        "no_amount_header": "AMOUNT" not in header,
        "empty": not values,
        "short": missing_required,
        "blank": not row,
    }
    reason = next((name for name, failed in rejection_checks.items() if failed), None)
    return {"cells": cells, "cell_count": len(values), "reason": reason, "row": row}
