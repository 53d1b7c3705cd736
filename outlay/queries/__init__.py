"""Predefined queries. Each takes a session and the folder of input tables, and returns a DataFrame.

Queries that run a job write its output to a scratch folder and read it back. To keep the output,
call the job in `outlay.plans` or `outlay.streaming` with your own output folder.

Queries that can be expressed in SQL have a DuckDB equivalent in `sql/<query>.sql`.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from pkgutil import iter_modules

from pyspark.sql import DataFrame

_SQL_DIR = files(__package__) / "sql"


def get_query_sql(query: str) -> str:
    """Return a query's SQL equivalent as one statement over views named after the input tables."""
    return with_shared_views((_SQL_DIR / f"{query}.sql").read_text())


def with_shared_views(select_sql: str) -> str:
    """Wrap `select_sql` in a statement that defines the views shared by all SQL queries."""
    return (
        f"{(_SQL_DIR / 'shared_views.sql').read_text()}SELECT * FROM (\n{select_sql})"
    )


def list_sql_queries() -> list[str]:
    """List the names of the queries that have a SQL equivalent."""
    names = (entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())
    return sorted(name for name in names if name != "shared_views")


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return every query in this package, keyed by name."""
    modules = (
        import_module(f"{__package__}.{info.name}") for info in iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] is DataFrame
    }
