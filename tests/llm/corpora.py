"""Builders for small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillsight.operators.literals import literal_table

# Names of the operators' intermediate columns, plus two names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "digest",
        "_digest",
        "ORDER",
        "band",
        "offset",
        "position",
        "_position",
        "_route",
        "key",
    ),
    *(
        "count",
        "pool",
        "tile",
        "pivot",
        "sketch",
        "profile",
        "language",
        "limit",
        "label",
    ),
    *(
        "keep_id",
        "kept",
        "component",
        "tokens",
        "topic",
        "value_0",
        "a.b",
        "with space",
    ),
)


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate random pseudo-words. Different seeds produce texts with almost no overlap."""
    rng = Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sé", "ba", "ost", "ing", "ü"]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def create_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a corpus DataFrame from ``(doc_id, text)`` rows, with optional language and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return literal_table(
        spark, padded_rows, "doc_id long, text string, lang string, source string"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_extra_columns_preserved(rows: Iterable) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


# Covers null, empty, very long and duplicate texts, a duplicate row, and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, generate_text(4, 60_000)),
    (5, "x" * 30_000),
    (6, generate_text(6)),
    (7, generate_text(6)),
    (8, generate_text(8)),
    (8, generate_text(8)),
    (None, generate_text(9)),
    (None, None),
    (-(2**63), "ＡÉ 🛒\x00 é İ"),
    (2**63 - 1, "one"),
]
