"""Queries for staff pay, turnover and employment history."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import identities, staff
from outlay.sources.tables import read_ledger


def staff_annual_pay(spark: SparkSession, tables: str) -> DataFrame:
    """Return each person's pay per calendar year, with their primary office and title."""
    return staff.annual_pay(read_ledger(spark, tables))


def staff_turnover(spark: SparkSession, tables: str) -> DataFrame:
    """Return headcount, joiners, leavers and turnover per office and calendar year."""
    return staff.turnover(read_ledger(spark, tables))


def staff_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Return continuous employment periods per person and office."""
    return staff.find_employment_spells(read_ledger(spark, tables))


def staff_moves(spark: SparkSession, tables: str) -> DataFrame:
    """Return staff moves between offices, with pay before and after each move."""
    return staff.find_office_moves(read_ledger(spark, tables))


def resolve_staff_identities(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each payroll name variant at each office to a stable person ID."""
    return identities.resolve_staff(read_ledger(spark, tables))
