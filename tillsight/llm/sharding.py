"""Size-balanced sharding that keeps identical texts together, using minimax contiguous partitioning.

Documents are grouped by text, and groups are sorted by text digest. A binary search finds the
minimum shard capacity at which greedy packing fits all groups into the available shards. The split
points of that packing become the shard boundaries.

The search avoids collecting every group. It starts from the sizes of 256 digest-prefix blocks and
assumes each can be split anywhere, which gives a lower bound on the capacity. Spark then refines
only the blocks that contain a split point, and the search repeats. Once every split point is on a
block boundary, a valid partition has reached the lower bound and is therefore optimal.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    octet_length,
    sha2,
    shiftright,
    substring,
    when,
    xxhash64,
)

from tillsight.llm.frames import materialize_for_join, unique_column_name, text_or_empty
from tillsight.storage.scratch import ScratchTable

DIGEST_DIGITS = 64
# Blocks with at most this many rows are split into individual groups; larger ones extend their
# prefix by two hex digits. Each search iteration thus collects at most this many sizes per shard.
SMALL_BLOCK_ROWS = 2048
# Each shard is divided into 2**10 bands so that slots can be numbered in parallel.
BAND_BITS = 10


class PrefixBlock(NamedTuple):
    """Totals for groups whose digests start with ``prefix``; ``atomic`` marks a single group."""

    prefix: str
    size: int
    rows: int
    atomic: bool


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot`` (position within the shard).

    Slots are consecutive from 0, in a pseudo-random order that spreads duplicates across their
    shard. Null and empty texts form one group of documents of size 1. A group that exceeds the
    capacity gets its own shard, and trailing shards stay empty if there are few groups. Duplicate
    rows and rows with a null id each get a slot. Empty input returns an empty DataFrame.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    digest_col, order_col, band_col, offset_col = (
        unique_column_name(docs, name) for name in ("digest", "order", "band", "offset")
    )
    hashed_df = docs.withColumns(
        {
            "size": octet_length(text_or_empty()).cast("long") + 1,
            digest_col: sha2(text_or_empty(), 256),
        }
    ).withColumn(order_col, xxhash64("doc_id", digest_col))

    with ScratchTable(hashed_df.select(digest_col, "size", order_col)) as metadata:
        boundaries = _minimax_boundaries(
            metadata.rows.withColumnRenamed(digest_col, "digest"), shards
        )
        partition_exprs = {
            "shard": _shard_for_digest(col(digest_col), boundaries),
            band_col: shiftright(order_col, 64 - BAND_BITS),
        }
        band_counts_df = (
            metadata.rows.withColumns(partition_exprs)
            .groupBy("shard", band_col)
            .count()
        )
        band_offset = F.sum("count").over(
            Window.partitionBy("shard").orderBy(band_col)
        ) - col("count")
        offsets_df = materialize_for_join(
            band_counts_df.select("shard", band_col, band_offset.alias(offset_col))
        )

    row_number = F.row_number().over(
        Window.partitionBy("shard", band_col).orderBy(order_col, "doc_id")
    )
    return (
        hashed_df.withColumns(partition_exprs)
        .join(offsets_df, ["shard", band_col])
        .withColumn("slot", col(offset_col) + row_number - 1)
        .drop(digest_col, order_col, band_col, offset_col)
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_part: int = 100_000
) -> None:
    """Write Parquet to a new directory, partitioned as ``shard=S/part=P`` and sorted by slot.

    Each part is written by one task, so large shards are written in parallel.
    """
    part_col = unique_column_name(sharded_df, "part")
    parts_df = sharded_df.withColumn(part_col, floor(col("slot") / rows_per_part))
    sorted_df = parts_df.repartition("shard", part_col).sortWithinPartitions(
        "shard", part_col, "slot"
    )
    sorted_df.write.parquet(path, partitionBy=["shard", part_col])


def _minimax_boundaries(metadata_df: DataFrame, shards: int) -> list[str]:
    """Return the starting digest prefix of each shard after the first."""
    blocks = _collect_blocks(metadata_df, substring("digest", 1, 2))
    while blocks:
        starts = [0, *accumulate(block.size for block in blocks)]
        cuts = _find_optimal_cuts(blocks, starts, shards)
        block_indices = [bisect_right(starts, cut) - 1 for cut in cuts]
        blocks_to_split = {
            blocks[index]
            for index, cut in zip(block_indices, cuts)
            if starts[index] < cut
        }
        if not blocks_to_split:
            return [blocks[index].prefix for index in block_indices]
        blocks = sorted(
            [
                *set(blocks) - blocks_to_split,
                *_collect_blocks(metadata_df, _extend_prefix(blocks_to_split)),
            ]
        )
    return []


def _find_optimal_cuts(
    blocks: Sequence[PrefixBlock], starts: Sequence[int], shards: int
) -> list[int]:
    """Return the byte offsets where greedy packing splits at the minimum feasible capacity."""
    total = starts[-1]

    def compute_shard_ends(capacity: int) -> list[int]:
        ends = [0]
        while len(ends) <= shards and ends[-1] < total:
            end = min(ends[-1] + capacity, total)
            index = bisect_right(starts, end) - 1
            if end < total and blocks[index].atomic:
                end = starts[index] if starts[index] > ends[-1] else starts[index + 1]
            ends.append(end)
        return ends

    min_capacity = bisect_left(
        range(total + 1), total, lo=1, key=lambda size: compute_shard_ends(size)[-1]
    )
    return compute_shard_ends(min_capacity)[1:-1]


def _collect_blocks(metadata_df: DataFrame, prefix: Column) -> list[PrefixBlock]:
    """Aggregate rows by non-null ``prefix`` and collect the blocks in sorted order."""
    totals_df = (
        metadata_df.filter(prefix.isNotNull())
        .groupBy(prefix.alias("prefix"))
        .agg(F.sum("size"), count("*"), F.min("digest") == F.max("digest"))
    )
    return sorted(PrefixBlock(*row) for row in totals_df.collect())


def _extend_prefix(blocks: set[PrefixBlock]) -> Column:
    """Return a longer prefix for digests in the given blocks, and null for all others."""
    prefixes_by_lengths = defaultdict(list)
    for block in blocks:
        length = len(block.prefix)
        new_length = DIGEST_DIGITS if block.rows <= SMALL_BLOCK_ROWS else length + 2
        prefixes_by_lengths[length, new_length].append(block.prefix)
    return coalesce(
        *(
            when(
                substring("digest", 1, length).isin(prefixes),
                substring("digest", 1, new_length),
            )
            for (length, new_length), prefixes in prefixes_by_lengths.items()
        )
    )


def _shard_for_digest(
    digest: Column, boundaries: Sequence[str], first: int = 0
) -> Column:
    """Build a binary search expression that counts the boundaries at or below ``digest``."""
    if not boundaries:
        return lit(first)
    middle = len(boundaries) // 2
    left = _shard_for_digest(digest, boundaries[:middle], first)
    right = _shard_for_digest(digest, boundaries[middle + 1 :], first + middle + 1)
    return when(digest < boundaries[middle], left).otherwise(right)
