"""Formatting helpers for Markdown tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, format_string
from pyspark.sql.types import (
    BooleanType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)


def _format_cell(field: StructField) -> Column:
    quoted_name = f"`{field.name}`"
    if isinstance(field.dataType, FractionalType):
        # Round to four decimals first to absorb floating-point error: 2.674999999 -> 2.675 -> 2.68.
        sql_expr = f"format_number(round(round({quoted_name}, 4), 2), 2)"
    elif isinstance(field.dataType, IntegralType | BooleanType):
        sql_expr = f"format_number(bigint({quoted_name}), 0)"
    else:
        sql_expr = f"string({quoted_name})"
    return expr(f"coalesce({sql_expr}, '')")


def format_row(schema: StructType) -> Column:
    """Format a row as Markdown: ``1,234``, ``1,234.50``, 1 or 0 for booleans, empty for null."""
    return format_string("| %s |", concat_ws(" | ", *map(_format_cell, schema)))


def format_line(cells: Iterable[str]) -> str:
    """Join preformatted cells into a table row of the form ``| a | b |``."""
    return f"| {' | '.join(cells)} |"


def format_header(headers: Sequence[str]) -> list[str]:
    """Return the header and separator rows of a table."""
    return [format_line(headers), format_line(["---"] * len(headers))]
