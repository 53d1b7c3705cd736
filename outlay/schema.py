"""Ledger schema and domain constants used by the reports."""

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"

# The fields of a ledger row, in their published order.
FIELDS = (
    "quarter",
    "organization",
    "fiscal_year",
    "program",
    "category",
    "record_type",
    "transaction_date",
    "data_source",
    "document",
    "vendor_name",
    "vendor_id",
    "start_date",
    "end_date",
    "description",
    "amount",
    "organization_code",
    "program_code",
    "budget_object_class",
    "budget_object_code",
)
DATE_FIELDS = ("transaction_date", "start_date", "end_date")
CODE_FIELDS = (
    "vendor_id",
    "organization_code",
    "program_code",
    "budget_object_class",
    "budget_object_code",
)
LEDGER_SCHEMA = "id bigint, " + ", ".join(
    f"{name} {MONEY if name == 'amount' else 'string'}" for name in FIELDS
)

# Record types. Subtotal and grand total rows repeat amounts already counted in detail rows.
DETAIL = "DETAIL"
SUBTOTAL = "SUBTOTAL"
GRAND_TOTAL = "GRAND TOTAL"

# Defaults for legacy filings, which have no source system or program.
LEGACY_SOURCE = "LEGACY"
LEGACY_PROGRAM = "MEMBERS REPRESENTATIONAL ALLOWANCE"

# Exact-match category names, and keywords searched for in category and program names.
PERSONNEL = "PERSONNEL COMPENSATION"
TRAVEL = "TRAVEL"
FRANKED_KEYWORD = "FRANKED"
ALLOWANCE_KEYWORD = "REPRESENTATIONAL"
MEMBER_KEYWORDS = (ALLOWANCE_KEYWORD, "MEMBER")

# Fiscal years covered by the yearly reports and the office comparisons, respectively.
REPORT_YEARS = range(2005, 2027)
COMPARISON_YEARS = range(2016, 2026)
