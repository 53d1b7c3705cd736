"""The two feeds of raw filings and the CSV headers that each one uses."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.schema import CODE_FIELDS

AMOUNT_HEADER = "AMOUNT"
YEAR_HEADER = "FISCAL YEAR OR LEGISLATIVE YEAR"
# Either header identifies the 18-column layout, regardless of the actual column count.
WIDE_LAYOUT_HEADERS = (YEAR_HEADER, "ORGANIZATION CODE")
# File name pattern for a restated quarter, such as 2016Q1_revised_2.csv.
REVISION_NAME = r"^\d{4}Q\d_revised_\d+\.csv\z"


@dataclass(frozen=True)
class Feed:
    """A source feed's file naming convention and its mapping of cell names to CSV headers.

    A record is truncated if it ends before a required column. The required columns are those in
    `required` if any are given, and otherwise all named columns except the `optional` ones.
    """

    name: str
    suffix: str
    headers: dict[str, str]
    amount_decoration: str
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    def owns_file(self) -> Column:
        """Check whether `file_name` is a detail filing of this feed."""
        return F.col("file_name").endswith(self.suffix)

    def requires(self, header: Column) -> Column:
        """Check whether the column with this header must be present in a record."""
        return (
            header.isin(*self.required)
            if self.required
            else ~header.isin("", *self.optional)
        )


# Cell names mapped to the headers of the published files, in file order.
OFFICIAL = Feed(
    name="official",
    suffix="_detail.csv",
    headers={
        "organization": "ORGANIZATION",
        "year_label": YEAR_HEADER,
        "organization_code": "ORGANIZATION CODE",
        "program": "PROGRAM",
        "program_code": "PROGRAM CODE",
        "sort_subtotal_description": "SORT SUBTOTAL DESCRIPTION",
        "budget_object_class": "BUDGET OBJECT CLASS",
        "sort_sequence": "SORT SEQUENCE",
        "transaction_date": "TRANSACTION DATE",
        "data_source": "DATA SOURCE",
        "document": "DOCUMENT",
        "vendor_name": "VENDOR NAME",
        "vendor_id": "VENDOR ID",
        "perform_start_dt": "PERFORM START DT",
        "perform_end_dt": "PERFORM END DT",
        "description": "DESCRIPTION",
        "budget_object_code": "BUDGET OBJECT CODE",
        "amount": AMOUNT_HEADER,
    },
    amount_decoration=",$",
    optional=(AMOUNT_HEADER, "TRANSACTION DATE", "PERFORM START DT", "PERFORM END DT"),
)
LEGACY = Feed(
    name="legacy",
    suffix="-detail.csv",
    headers={
        "office": "OFFICE",
        "quarter_label": "QUARTER",
        "category": "CATEGORY",
        "date_text": "DATE",
        "payee": "PAYEE",
        "start_date": "START DATE",
        "end_date": "END DATE",
        "purpose": "PURPOSE",
        "amount": AMOUNT_HEADER,
        "year_label": "YEAR",
        "transcode": "TRANSCODE",
        "transcodelong": "TRANSCODELONG",
        "recordid": "RECORDID",
        "recip_orig": "RECIP (orig.)",
    },
    amount_decoration=',$"',
    required=("OFFICE", "CATEGORY", "PAYEE", "PURPOSE", "YEAR", "RECORDID"),
)
FEEDS = (OFFICIAL, LEGACY)
OFFICIAL_12_CELLS = tuple(
    cell for cell in OFFICIAL.headers if cell not in ("year_label", *CODE_FIELDS)
)


@dataclass(frozen=True)
class Filings:
    """Raw filings, byte for byte, whether they came from a landing folder or from the archive.

    `files` has one row per file: file_name, fetched_at, header_bytes.
    `records` has one row per CSV record: a unique record_id, file_name, record_bytes.
    """

    files: DataFrame
    records: DataFrame

    def named(self, condition: Column) -> "Filings":
        """Filter the filings by a predicate on `file_name`, which is pushed down to both scans."""
        return Filings(self.files.filter(condition), self.records.filter(condition))

    def union(self, other: "Filings") -> "Filings":
        """Union these filings with `other`. Record ids are then only unique within a file."""
        return Filings(
            self.files.unionByName(other.files), self.records.unionByName(other.records)
        )
