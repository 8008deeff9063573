"""Registry of named queries, for the CLI and for programmatic lookup by name."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillsight.analytics import queries as analytics
from tillsight.audits import queries as audits
from tillsight.incremental import queries as incremental
from tillsight.models import queries as models
from tillsight.plans import queries as plans
from tillsight.quality import queries as quality
from tillsight.sources import queries as sources
from tillsight.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

# String parsers for query parameters, keyed by the type of the default value.
PARSERS = {date: date.fromisoformat, int: int, str: str, type(None): str}


def _discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a ``queries`` module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES_BY_AREA = {
    "The batch job and its results": _discover_queries(plans),
    "Reading CSV deliveries": _discover_queries(sources),
    "Cleaning": _discover_queries(quality),
    "Audits": _discover_queries(audits),
    "Analyses": _discover_queries(analytics),
    "Loads into stored tables": _discover_queries(incremental),
    "Streams": _discover_queries(streaming),
    "Models": _discover_queries(models),
}
QUERIES = {
    name: query for area in QUERIES_BY_AREA.values() for name, query in area.items()
}


def get_query_summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def parameters(query: Query) -> dict[str, Callable[[str], object]]:
    """Map each optional query parameter that can be parsed from a string to its parser."""
    return {
        name: PARSERS[type(parameter.default)]
        for name, parameter in inspect.signature(query).parameters.items()
        if type(parameter.default) in PARSERS
    }


def parse_arguments(query: Query, assignments: Iterable[str]) -> dict[str, object]:
    """Parse strings like ``as_of=2024-07-01`` into keyword arguments for a query."""
    parsers, arguments = parameters(query), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parsers or not raw_value:
            choices = ", ".join(parsers) or "none"
            raise ValueError(
                f"Cannot set {assignment!r}; this query's parameters: {choices}"
            )
        arguments[name] = parsers[name](raw_value)
    return arguments
