"""Shared DataFrame helpers for the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
)

from tillsight.session import broadcast_threshold, shuffle_partitions
from tillsight.storage.scratch import ScratchTable

# With a few fixed-width columns, this many rows take tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
# Maximum number of copies of a row that a task generates at a time.
COPIES_PER_CHUNK = 1024


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a table of fixed-width columns before joining it to the texts.

    Rows are counted during the write. The table is broadcast only if it has at most
    ``MAX_BROADCAST_ROWS`` rows, which avoids shuffling the texts. Larger tables use a shuffle join.
    """
    table = ScratchTable(df.hint("rebalance"), size=count("*"))
    can_broadcast = (
        table.metrics["size"] <= MAX_BROADCAST_ROWS
        and broadcast_threshold(df.sparkSession) >= 0
    )
    return broadcast(table.rows) if can_broadcast else table.rows


def replicate_rows(counts_df: DataFrame) -> DataFrame:
    """Replicate each row ``count`` times, adding a zero-based ``copy`` index.

    Large counts are split across tasks. Counting identical rows and indexing them this way lets a
    shuffle distribute them, and unlike a random salt, the index is stable across task retries.
    """
    chunk_start = col("copy")
    last_index = col("count") - 1
    chunks_df = counts_df.withColumn(
        "copy", explode(sequence(lit(0), last_index, lit(COPIES_PER_CHUNK)))
    )
    copy_indices = sequence(
        chunk_start, least(chunk_start + COPIES_PER_CHUNK - 1, last_index)
    )
    repartitioned_df = chunks_df.repartition(
        shuffle_partitions(counts_df.sparkSession), *chunks_df.columns
    )
    return repartitioned_df.withColumn("copy", explode(copy_indices))
