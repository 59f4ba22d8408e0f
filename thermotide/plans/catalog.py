"""Catalog of the named queries and the reference SQL that defines their results.

The SQL is in DuckDB's dialect and is written for clarity rather than scale. The tests compare
each query's output against it.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from thermotide.plans import (
    audits,
    messages,
    models,
    places,
    reports,
    series,
    store,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (messages, store, reports, audits, series, places, streams, models)

# Views shared by several SQL definitions, in dependency order.
_VIEWS = (
    "parsed_messages",
    "checked_messages",
    "valid_messages",
    "resolved_readings",
    "winning_writes",
    "nominal_readings",
    "located_readings",
    "device_positions",
    "device_distances",
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries by name, grouped by module and in definition order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_sql_definition(query: Query) -> str | None:
    """Return the query's self-contained reference SQL over the input tables, or None if absent."""
    sql_file = files(query.__module__) / f"{query.__name__}.sql"
    return (
        prepend_view_definitions(sql_file.read_text()) if sql_file.is_file() else None
    )


def prepend_view_definitions(statement: str) -> str:
    """Prepend the shared views that a statement depends on as CTEs."""
    ctes = []
    for name in reversed(_VIEWS):
        if re.search(rf"\b{name}\b", " ".join([statement, *ctes])):
            definition = (
                files("thermotide.plans") / "views" / f"{name}.sql"
            ).read_text()
            ctes.insert(0, f"{name} AS (\n{definition})")
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )
