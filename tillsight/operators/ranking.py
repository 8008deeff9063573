"""Per-group ranking: top-N, deduplication and argmax."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    position: str = "position",
) -> DataFrame:
    """Return the top ``count`` rows per group, with a 1-based rank in the ``position`` column.

    Spark optimizes this pattern with a window group limit: each task keeps at most ``count`` rows
    per group before the shuffle, so a large group is never sent in full to one partition.
    ``order_by`` should break all ties between distinct rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(position, row_number).filter(col(position) <= count)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``. Nulls in the key compare equal."""
    return top_per_group(df, key, order_by, 1, position="_position").drop("_position")


def argmax(candidate: str, score: Column) -> Column:
    """Aggregate to the highest-scoring non-null candidate, breaking ties by smallest value."""
    sort_key = struct((-score).alias("deficit"), col(candidate).alias("candidate"))
    return F.min(when(col(candidate).isNotNull(), sort_key))["candidate"]
