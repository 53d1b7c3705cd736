"""Queries for member office spending and peer comparisons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.models import forecast, peer_groups
from outlay.operators import codes, entities, explorer, offices
from outlay.plans.cube import StoredCube
from outlay.plans.publish import publish_chamber_averages
from outlay.sources.scratch import materialize, create_scratch_folder
from outlay.sources.tables import read_ledger


def member_offices(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 500 member offices by spending, with their yearly totals."""
    return offices.member_offices(read_ledger(spark, tables))


def office_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate member spending by office, year and category, showing merged fiscal labels."""
    return offices.office_cube_with_labels(read_ledger(spark, tables))


def office_top_vendors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 15 vendors by amount paid for each member office."""
    return offices.office_top_vendors(read_ledger(spark, tables))


def chamber_averages(spark: SparkSession, tables: str) -> DataFrame:
    """Return average member office spending per year and category, and publish it as JSON."""
    averages = materialize(offices.chamber_averages(_build_cube(spark, tables)))
    publish_chamber_averages(averages, create_scratch_folder(spark, "site"))
    return averages


def office_year_over_year(spark: SparkSession, tables: str) -> DataFrame:
    """Return each member office's yearly total and the change from its previous active year."""
    return offices.year_over_year(_build_cube(spark, tables))


def franked_mail_offices(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 200 member offices by franked mail spending, broken down by year."""
    return offices.category_leaders(_build_cube(spark, tables))


def compare_to_peers(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each office's spending per year and category with the chamber average."""
    return offices.compare_to_peers(materialize(_build_cube(spark, tables)))


def office_peer_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each office among its peers per year and category, and flag high-spending outliers."""
    return offices.peer_outliers(materialize(_build_cube(spark, tables)))


def search_offices(spark: SparkSession, tables: str, text: str = "ar") -> DataFrame:
    """Return the member offices whose name contains `text`."""
    return explorer.search_offices(read_ledger(spark, tables), text)


def office_name_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return the name history of each office code."""
    return codes.office_name_history(read_ledger(spark, tables))


def refresh_office_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the latest quarter into a stored cube and return the cube with per-cell changes."""
    ledger = read_ledger(spark, tables)
    latest_quarter = ledger.agg(F.coalesce(F.max("quarter"), F.lit(""))).first()[0]
    cube = StoredCube(spark, create_scratch_folder(spark, "cube"))
    cube.build(ledger.filter(F.col("quarter") != latest_quarter))
    cube.merge(ledger, latest_quarter)
    return cube.read(latest_quarter)


def similar_offices(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of offices with similar vendor sets."""
    return entities.similar_offices(read_ledger(spark, tables))


def cluster_offices(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster member offices into five peer groups by spending distribution."""
    return peer_groups.cluster_offices(read_ledger(spark, tables))


def forecast_office_spending(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each office's spending for the next quarter, and backtest on the last four."""
    return forecast.forecast_offices(read_ledger(spark, tables))


def _build_cube(spark: SparkSession, tables: str) -> DataFrame:
    return offices.office_cube(read_ledger(spark, tables))
