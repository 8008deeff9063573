"""Split input data into batches for incremental loading."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def split_into_batches(df: DataFrame, sequence_col: str, count: int) -> list[DataFrame]:
    """Split ``df`` into up to ``count`` evenly spaced ranges of ``sequence_col`` for replay."""
    min_id, max_id = df.agg(F.min(sequence_col), F.max(sequence_col)).first()
    if min_id is None:
        return []
    bounds = [
        min_id + (max_id - min_id + 1) * index // count for index in range(count + 1)
    ]
    ranges = [(start, end - 1) for start, end in pairwise(bounds) if start < end]
    return [
        df.filter(col(sequence_col).between(lower, upper)) for lower, upper in ranges
    ]
