"""Monetary aggregations that do not depend on row order.

Amounts are doubles, so a plain sum has rounding error that varies with partitioning and can reorder
ties. Decimals avoid that but are several times slower. These helpers split each amount into whole
cents, which sum exactly, and a sub-cent remainder that is normally zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when


def _split_cents(amount: Column) -> tuple[Column, Column]:
    cents = rint(amount * 100)
    return cents, amount - cents / 100


def money_sum(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 if none match."""
    amount = col(amount) if isinstance(amount, str) else amount
    cents, remainder = _split_cents(amount if where is None else when(where, amount))
    return coalesce(F.sum(cents) / 100 + F.sum(remainder), lit(0.0))


def money_mean(total: Column, count: Column) -> Column:
    """Compute ``total / count``, dividing in cents so that equal means yield identical doubles."""
    cents, remainder = _split_cents(total)
    return cents / (count * 100) + remainder / count


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents, rounding half up."""
    return rint(F.round(amount, 2) * 100).cast("long")


def money_desc(total_col: str) -> Column:
    """Return a descending sort expression in which totals that round to the same cent are tied."""
    return F.round(total_col, 2).desc()
