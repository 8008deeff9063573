"""Date and time arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` interpret their input in the session time
zone, which shifts timestamps that fall in a DST gap. These helpers avoid that conversion.
"""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    convert_timezone,
    date_format,
    expr,
    floor,
    format_string,
    hour,
    lit,
    make_dt_interval,
    month,
    trunc,
    unix_micros,
    year,
)

HOUR = timedelta(hours=1)


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def interval(duration: timedelta) -> Column:
    """Convert ``duration`` to an interval literal."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def month_start(time_col: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(col(time_col).cast("date"), "month")


def collect_distinct_months(df: DataFrame, time_col: str) -> list[date]:
    """Return the sorted distinct months in ``time_col``; low cardinality makes collecting safe."""
    return sorted(
        row[0] for row in df.select(month_start(time_col)).dropna().distinct().collect()
    )


def to_local_time(time_col: str, zone: str) -> Column:
    """Convert a timezone-aware ``timestamp`` to local time in ``zone``."""
    elapsed = unix_micros(time_col) * interval(timedelta(microseconds=1))
    return convert_timezone(lit("UTC"), lit(zone), midnight(date(1970, 1, 1)) + elapsed)


def month_index(date_col: str) -> Column:
    """Return an index that increases by one per calendar month."""
    return year(date_col) * 12 + month(date_col)


def month_label(date_col: str) -> Column:
    """Format a date as an English month label, e.g. ``Oct 2022``."""
    return date_format(date_col, "MMM yyyy")


def hour_label(hour_col: str) -> Column:
    """Format an hour of the day as four digits, e.g. ``0800``."""
    return format_string("%02d00", hour_col)


def hour_start(time_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    day_start = col(time_col).cast("date").cast("timestamp_ntz")
    return day_start + make_dt_interval(hours=hour(time_col))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time in seconds, including fractional seconds."""
    return (col(end_col) - col(start_col)).cast("decimal(18,6)").cast("double")


def time_bucket(time_col: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing ``time_col``."""
    if width <= timedelta(0) or width.microseconds:
        raise ValueError(
            f"A cell must last a positive whole number of seconds, not {width}"
        )
    time_col = col(time_col) if isinstance(time_col, str) else time_col
    elapsed = (time_col - midnight(date.min)).cast("long")
    return floor(elapsed / width.total_seconds())


def near_months(
    start_col: str, end_col: str, months: Iterable[date], margin: timedelta
) -> Column:
    """Check whether a time range overlaps any of ``months``, each padded by ``margin``.

    Uses plain range comparisons to allow predicate pushdown.
    """
    ranges: list[list[date]] = []
    for start in sorted(months):
        end = (start + timedelta(days=31)).replace(day=1)
        if ranges and ranges[-1][1] == start:
            ranges[-1][1] = end
        else:
            ranges.append([start, end])
    padding = interval(margin)
    predicates = (
        (col(end_col) >= midnight(start) - padding)
        & (col(start_col) < midnight(end) + padding)
        for start, end in ranges
    )
    return reduce(or_, predicates, lit(False))


def in_months(time_col: str, months: Iterable[date]) -> Column:
    """Check whether ``time_col`` falls in any of ``months``."""
    return near_months(time_col, time_col, months, timedelta(0))
