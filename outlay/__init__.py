"""Spark jobs that turn quarterly public spending filings into a ledger, reports and downloads."""

__version__ = "0.1.0"
