"""Generate small input tables that cover the edge cases of each format.

All data is synthetic, and much of it is deliberately malformed. Values are sampled from short
lists to produce duplicate keys and tied totals.
"""

import csv
import io
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

from outlay.layouts import LEGACY, OFFICIAL, OFFICIAL_12_CELLS
from tests.helpers import write_rows

MISSING_VALUES = ["", None]
TEXT_CELLS = [
    *MISSING_VALUES,
    *(
        "FARE",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        " padded ",
        "\ttab\xa0",
    ),
    *("two\nlines", "cr\r\nlf", "lone\rcr", "#hash", "caf\xe9 \U0001f600", "x" * 5000),
]
AMOUNT_CELLS = [
    *MISSING_VALUES,
    *(
        "1234.5",
        "$1,234.50",
        "(34.50)",
        "($5.00)",
        "-34.50",
        "+7",
        ".5",
        "12.",
        "2e3",
        "1E-2",
    ),
    *(
        "4.005",
        "-4.005",
        "0.004",
        "0",
        " 8\xa0",
        "$ 9",
        "(5 )",
        "( 5)",
        "(-8)",
        "()",
        "(",
        "$",
    ),
    *(
        "N/A",
        "75-",
        "nan",
        "inf",
        "1_0",
        "1e30",
        "0e50",
        "1e-999999999",
        "5d",
        "0x1F",
        "\u0665",
    ),
    *(
        "9999999999999999.99",
        "9999999999999999.995",
        '"1,000.00"',
        '" (5) "',
        "5\n",
        "1 000",
    ),
]
DATE_CELLS = [
    *MISSING_VALUES,
    *(
        "5-Jan-16",
        "05-JAN-2016",
        "5-jan-68",
        "5-Jan-69",
        "5-Foo-16",
        "5-January-16",
        "31-Feb-16",
    ),
    *(
        "1/5/2016",
        "1/5/16",
        "2/29/96",
        "2/29/00",
        "2/30/2018",
        "13/1/16",
        "0/1/16",
        "1/5/016",
    ),
    *(
        "2016-1-5",
        "2016-01-05",
        "2016-01-05 10:00",
        "0000-01-01",
        "1/1/0001",
        "1582-10-10",
        "TBD",
    ),
    *("10-15", "02-29", "2-3", "13-01", '" 10-15 "', ' "10/01/13"\t', "1-2-3"),
    "\N{LINE SEPARATOR}1/5/16\N{IDEOGRAPHIC SPACE}",
]
YEAR_LABELS = [
    *MISSING_VALUES,
    *(
        "2012",
        "2013",
        "2016",
        "2018",
        "2019",
        "2023",
        "LY2023",
        "FY2023",
        "FISCAL YEAR 2016",
    ),
    *(
        "2015-2016",
        "FY23",
        "1999",
        "2026",
        "0000",
        "20234",
        '" 2012"',
        "\u0662\u0660\u0662\u0663",
    ),
]
OFFICE_NAMES = [
    *MISSING_VALUES,
    *(
        "HON. MARY",
        "HON. Carl",
        "HON. \xc1R",
        "2016 HON. MARY",
        "2016\xa0 2017 X",
        "2016",
    ),
    *("\uff21", "\U0001f600"),
]
VENDOR_NAMES = [
    *MISSING_VALUES,
    *(
        "ACME SUPPLY",
        "Acme Supply, Inc.",
        "ACME SUPPLY INC",
        "ACME SUPPLY CO INC",
        "acme supply",
    ),
    *(
        "Doe, Jo",
        "DOE JO",
        "ROE,AL B.",
        "CAF\xc9",
        "caf\xe9",
        "INC",
        ", .",
        "..",
        "AAA",
        "aaaa",
    ),
]
LEDGER_DATES = [
    *MISSING_VALUES,
    *(
        "2020-01-15",
        "2020-01-31",
        "2020-02-29",
        "2020-03-01",
        "2023-12-31",
        "1969-06-09",
    ),
    *("2021-02-29", "2020-1-5", "10-18", "TBD", " 2020-01-15", "2020-01-15\n"),
]
LEDGER_VALUES = {
    "quarter": [
        "",
        "2009Q2",
        "2019Q4",
        "2020Q1",
        "2020Q2",
        "2020Q4",
        "2022Q1",
        "2020Q5",
        "000123",
    ],
    "organization": OFFICE_NAMES,
    "fiscal_year": YEAR_LABELS + ["2023"] * 5,
    "program": [
        *MISSING_VALUES,
        "MEMBERS REPRESENTATIONAL",
        "member fund",
        "Representational",
        "X",
    ],
    "category": [
        *MISSING_VALUES,
        "Travel",
        "Franked Mail",
        *["TRAVEL", "PERSONNEL COMPENSATION"] * 2,
    ],
    "record_type": [
        *MISSING_VALUES,
        "Detail",
        "SUBTOTAL",
        "GRAND TOTAL",
        *["DETAIL"] * 20,
    ],
    "transaction_date": LEDGER_DATES + LEDGER_DATES[2:6] * 3,
    "data_source": [*MISSING_VALUES, "AP", "LEGACY", "legacy"],
    "document": [*MISSING_VALUES, "001", "001", "1"],
    "vendor_name": VENDOR_NAMES,
    "vendor_id": MISSING_VALUES * 500 + ["01", "02", "03", "04"],
    "start_date": LEDGER_DATES,
    "end_date": LEDGER_DATES,
    "description": TEXT_CELLS,
    "amount": [
        None,
        *map(Decimal, "0 .01 -.01 .05 10 10 10 -10 -10 33.33 12345678901.23".split()),
    ],
    "organization_code": MISSING_VALUES * 100 + ["K1", "K2"],
    "program_code": [*MISSING_VALUES, "P1"],
    "budget_object_class": [*MISSING_VALUES, "21"],
    "budget_object_code": [*MISSING_VALUES, "2101", "0042"],
}
CELL_VALUES = {
    "amount": AMOUNT_CELLS,
    "year_label": YEAR_LABELS,
    "sort_sequence": [
        *MISSING_VALUES,
        "DETAIL",
        "DETAIL",
        " DETAIL\t",
        "Detail",
        "SUBTOTAL",
    ],
    "vendor_id": [*MISSING_VALUES, "01", " 02", "77"],
    **dict.fromkeys(["organization", "office"], OFFICE_NAMES),
    **dict.fromkeys(
        ["vendor_name", "payee"],
        [*VENDOR_NAMES, *MISSING_VALUES * 3, " NEW", "NEW", "NEWER"],
    ),
    **dict.fromkeys(
        ["transaction_date", "perform_start_dt", "perform_end_dt"], DATE_CELLS
    ),
    **dict.fromkeys(["date_text", "start_date", "end_date"], DATE_CELLS),
}
STATEMENT_LINES = [
    *MISSING_VALUES,
    *(
        "2013 HON. A B",
        "FISCAL YEAR 2014 BUREAU:",
        "2013  HON. SPLIT",
        "2013",
        "   TRAVEL:",
        ":",
    ),
    *(
        "\x0c   SPENDING RETURN    1",
        "  TRAVEL TOTALS:     653.79",
        "WRAPPED END",
        " ..... ",
    ),
    "07-18   AP    0002049  CAR HIRE ........    07/10/09  07/10/09  HIRED CAR .....    1,373.81",
    '07-18   AP    0002049  "Q", \\ .. CO    07/10/09  07/10/09  \tCAF\xc9    -3.81\xa0',
    "           DOE, JO A. ........    07/01/09  09/30/09  AIDE ......     13,039.87",
    "           DOE, JO A. ........    07/01/09 09/30/09  AIDE ......     13,039.87",
    "           DOE, JO A. ........    07/01/09  09/30/09  AIDE ......     13,039.O7",
]


def _exclude_cells(columns, *excluded: str) -> list[str]:
    return [column for column in columns if column not in excluded]


# (file name, day fetched, header columns); columns of None denote an empty file.
FILING_SPECS = [
    ("2016Q1_detail.csv", 1, OFFICIAL_12_CELLS),
    ("2016Q1_more_detail.csv", 1, [*reversed(OFFICIAL_12_CELLS), ""]),
    ("2017Q1_detail.csv", 1, [*OFFICIAL_12_CELLS, "vendor_id", "program", "NOTE"]),
    ("2018Q1_detail.csv", 1, [*_exclude_cells(OFFICIAL_12_CELLS, "amount"), "AMT"]),
    ("2018Q2_detail.csv", 1, None),
    ("2020Q1_detail.csv", 1, OFFICIAL.headers),
    ("2023Q1_detail.csv", 1, _exclude_cells(OFFICIAL.headers, "year_label")),
    (
        "no quarter 100% [x]_detail.csv",
        1,
        _exclude_cells(OFFICIAL_12_CELLS, "document"),
    ),
    ("2020Q1_revised_1.csv", 3, OFFICIAL.headers),
    ("2020Q1_revised_10.csv", 3, OFFICIAL.headers),
    ("2020Q1_revised_2.csv", 2, OFFICIAL.headers),
    ("2020Q1_revised_3.csv", 4, _exclude_cells(OFFICIAL.headers, "amount")),
    ("2021Q3_revised_1.csv", 1, OFFICIAL_12_CELLS),
    ("2012Q1-parsed-detail.csv", 1, _exclude_cells(LEGACY.headers, "year_label")),
    ("2013Q4-parsed-detail.csv", 1, LEGACY.headers),
    ("2019Q4-parsed-detail.csv", 1, list(reversed(LEGACY.headers))),
    ("2014Q1-parsed-detail.csv", 1, _exclude_cells(LEGACY.headers, "amount")),
    ("2016Q1_summary.csv", 1, ["organization", "amount"]),
    ("2016Q2_DETAIL.CSV", 1, OFFICIAL_12_CELLS),
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write every input table into `folder` and return its path."""
    rng = random.Random(seed)

    def generate_raw_rows(columns, file_names: list[str]) -> list[dict]:
        rows = [
            {"source_file": rng.choice(file_names)}
            | dict(zip(columns, _generate_cells(rng, columns)))
            for _ in range(600)
        ]
        return rows + rows[:20] + [{"source_file": file_names[0]}]

    official_files = ["2016Q1_detail.csv", "2023Q9_x_detail.csv", "extra_detail.csv"]
    price_index = {
        "2019Q3": "99.5",
        "2020Q1": None,
        "2020Q2": "103",
        "2020Q4": "0",
        "2030Q1": "120.125",
    }
    tables = {
        "spending_ledger": _generate_ledger_rows(rng),
        "official12_rows": generate_raw_rows(OFFICIAL_12_CELLS, official_files),
        "official18_rows": generate_raw_rows(OFFICIAL.headers, official_files),
        "legacy_rows": generate_raw_rows(
            LEGACY.headers, ["2013Q4-parsed-detail.csv", "x=1-detail.csv"]
        ),
        "statement_lines": [
            {
                "line_id": line_id,
                "file_name": name,
                "line_text": rng.choice(STATEMENT_LINES),
            }
            for line_id in rng.sample(range(-(10**6), 10**7), 600)
            for name in [
                rng.choice(["2013Q4-a.txt", "2013Q4-b.txt", "2014Q1-a.txt", "a b.txt"])
            ]
        ],
        "vendor_pairs": [
            {
                "pair_id": pair_id,
                "name_a": rng.choice(VENDOR_NAMES),
                "name_b": rng.choice(VENDOR_NAMES),
            }
            | {"same_vendor": rng.choice([True, False, None])}
            for pair_id in range(-20, 80)
        ],
        "price_index": [
            {"quarter": quarter, "index_value": value and Decimal(value)}
            for quarter, value in (price_index | {"9999Q9": "7"}).items()
        ],
        **_generate_archive_tables(rng),
    }
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def _generate_ledger_rows(rng: random.Random) -> list[dict]:
    rows = [
        {column: rng.choice(values) for column, values in LEDGER_VALUES.items()}
        for _ in range(3000)
    ]
    duplicates = [
        row | {"quarter": rng.choice(LEDGER_VALUES["quarter"])}
        for row in rows[:150] * 2
    ]
    total_types = ("SUBTOTAL", "GRAND TOTAL")
    total_rows = [
        row | {"record_type": record_type}
        for row in rows[:50]
        for record_type in total_types
    ]
    rows += duplicates + total_rows
    ids = rng.sample(range(-999, 9999), len(rows))
    return [row | {"id": row_id} for row, row_id in zip(rows, ids)]


def _generate_cells(rng: random.Random, columns) -> list[str | None]:
    return [rng.choice(CELL_VALUES.get(column, TEXT_CELLS)) for column in columns]


def _encode_csv_record(cells: list[str | None]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n").encode()


def _generate_archive_tables(rng: random.Random) -> dict[str, list[dict]]:
    filings, records = [], [("2015Q1_detail.csv", b"not,in,the,listing")]
    for name, day, columns in FILING_SPECS:
        headers = LEGACY.headers if name.endswith(LEGACY.suffix) else OFFICIAL.headers
        padded_headers = [
            headers.get(column, column) + rng.choice(["", " \xa0"])
            for column in columns or []
        ]
        header_bytes = columns and rng.choice(
            [b"", b"\xef\xbb\xbf"]
        ) + _encode_csv_record(padded_headers)
        fetched_at = datetime(2024, 1, day)
        filings.append(
            {"file_name": name, "fetched_at": fetched_at, "header_bytes": header_bytes}
        )
        payloads = [b"", b",,,", b" ", b"," * (len(padded_headers) - 1)] * rng.randint(
            1, 2
        )
        for _ in range(60):
            row = _generate_cells(rng, columns or OFFICIAL_12_CELLS) + ["surplus"]
            record = _encode_csv_record(
                row[: len(row) - rng.choice([0, 1, 1, 1, 1, 2, 3, 5])]
            )
            payloads.append(record.replace(b"FARE", b"F\xc9RE\x92"))
        records += [(name, payload) for payload in payloads + payloads[-2:]]
    return {
        "filings": filings,
        "filing_records": [
            {"record_id": 3 * i - 50, "file_name": name, "record_bytes": payload}
            for i, (name, payload) in enumerate(records)
        ],
    }
