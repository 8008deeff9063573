"""Column expressions for parsing a CSV line into typed fields.

Spark's CSV reader is lenient with malformed lines: it continues past a stray quote and accepts
``1.5d`` or a padded number as an amount. For payments, a null that gets quarantined is safer than
a guess, so values are accepted only if they match an explicit pattern.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# A field either contains no quotes or is quoted, with inner quotes escaped by doubling. Possessive
# quantifiers keep matching linear in time and avoid stack overflows on long lines.
_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED}"|[^",]*+)'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

# The canonical text format of each type.
PLAIN_TYPE_PATTERNS = {
    "int": r"[+-]?\d++",
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?",
    "boolean": r"(?:true|false)",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}
# Adds the formats used by export tools. Time zone offsets are ignored; the local time is kept.
EXPORT_TYPE_PATTERNS = PLAIN_TYPE_PATTERNS | {
    "double": rf"(?:{PLAIN_TYPE_PATTERNS['double']}|(?i:nan|[+-]?inf(?:inity)?))",
    "boolean": r"(?i:true|false)",
    "timestamp_ntz": (
        r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)?)?)?"
    ),
}


def has_odd_quotes(line: Column) -> Column:
    return line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)


def opens_quoted_field(line: Column) -> Column:
    """Return whether a line could start a record and end inside a quoted field."""
    return line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED}\z')


def closes_quoted_field(line: Column) -> Column:
    """Return whether a line could start inside a quoted field and end its record."""
    return line.rlike(rf'\A{_QUOTED}"(?:,{_FIELD})*+\z')


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        unescaped = replace(inner, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE), transform(raw_fields, unquote)
    )


def parse_field(
    fields: Column,
    index: int,
    dtype: str,
    type_patterns: Mapping[str, str] = PLAIN_TYPE_PATTERNS,
) -> Column:
    """Parse the field at ``index`` as SQL type ``dtype``; null if missing, empty or invalid."""
    raw_value = get(fields, index)
    if dtype == "string":
        return when(raw_value != "", raw_value)
    return when(
        raw_value.rlike(rf"\A{type_patterns[dtype]}\z"), raw_value.try_cast(dtype)
    )
