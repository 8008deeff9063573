"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks forms a tile
processed by one task. The task builds an inverted index of its candidates, with one posting list
per term (dimension). For each term, the queries containing it accumulate its weighted postings into
dense score arrays. A partial sort selects each query's top k per tile, and Spark merges those.

Nothing is broadcast, so both inputs can be arbitrarily large. The cost is that of scoring all pairs.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tillsight.llm.tasks import ship_library
from tillsight.operators.ranking import top_per_group

# Number of scores a task accumulates at once; small enough to fit in the CPU cache.
MAX_SCORE_CELLS = 1 << 18
# A posting list covering at least this fraction of a block is added as a dense row for speed.
DENSITY_THRESHOLD = 0.125
INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each element to floor(scale * x), or return null if any is null or non-finite."""
    is_valid = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return when(is_valid, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, count: int, block_rows: int = 8192
) -> DataFrame:
    """Return each query's top ``count`` matches: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer array ``vector``; other columns are ignored. A query
    never matches its own id, and ties go to the smaller id. Rows with a null id, vector or element
    are dropped, and the rest are deduplicated by id. Shorter vectors are zero-padded. Scores are
    exact, but clamped to the range of a long. If either input is empty, the result is empty.
    """
    if count < 1:
        raise ValueError("At least one neighbour must be asked for")
    ship_library(queries.sparkSession)
    query_blocks, candidate_blocks = (
        max(1, ceil(df.count() / block_rows)) for df in (queries, candidates)
    )
    tiled_queries = _assign_tiles(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    )
    tiled_candidates = _assign_tiles(
        candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
    )
    tile_keys = ["query_block", "candidate_block"]
    tiles = tiled_queries.groupBy(*tile_keys).cogroup(
        tiled_candidates.groupBy(*tile_keys)
    )
    local_top_k = tiles.applyInArrow(
        partial(_search_tile, count), "query_id long, vec_id long, score long"
    )
    top_k = top_per_group(
        local_top_k, ["query_id"], [desc("score"), "vec_id"], count, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _assign_tiles(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each valid vector to a block and replicate it for every block of the other input."""
    has_no_nulls = forall("vector", lambda x: x.isNotNull())
    return df.filter(col("vec_id").isNotNull() & has_no_nulls).select(
        col("vec_id").cast("long").alias("vec_id"),
        col("vector").cast("array<long>").alias("vector"),
        xxhash64("vector").alias("version"),
        pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int").alias(block_col),
        explode(sequence(lit(0), lit(num_other_blocks - 1))).alias(other_block_col),
    )


class Postings(NamedTuple):
    """Inverted index mapping each term to the row indices and weights of its nonzero entries."""

    ids: np.ndarray
    lists: dict[int, tuple[np.ndarray, np.ndarray]]
    largest_weight: int

    @classmethod
    def of(cls, rows: pa.Table) -> Self:
        vectors = rows["vector"].combine_chunks()
        weights = vectors.flatten().to_numpy()
        offsets = vectors.offsets.to_numpy() - vectors.offsets[0].as_py()
        nonzero_idx = np.flatnonzero(weights)
        row_idx = np.repeat(np.arange(len(vectors)), np.diff(offsets))[nonzero_idx]
        terms = nonzero_idx - offsets[row_idx]
        order = np.argsort(terms, kind="stable")
        runs = (
            np.split(order, np.flatnonzero(np.diff(terms[order])) + 1)
            if len(order)
            else []
        )
        posting_lists = {
            int(terms[run[0]]): (row_idx[run], weights[nonzero_idx[run]])
            for run in runs
        }
        max_abs_weight = max(int(weights.max(initial=0)), -int(weights.min(initial=0)))
        return cls(rows["vec_id"].to_numpy(), posting_lists, max_abs_weight)


def _search_tile(count: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if queries.num_rows and candidates.num_rows:
        index = Postings.of(_deduplicate_by_id(candidates))
        for batch in _iter_query_batches(
            _deduplicate_by_id(queries), max(1, MAX_SCORE_CELLS // len(index.ids))
        ):
            scores = _compute_scores(batch, index)
            # Select one extra candidate, since the query may match itself.
            rows, columns = _select_top_k(scores, min(count + 1, len(index.ids)))
            hits = np.stack(
                [batch.ids[rows], index.ids[columns], scores[rows, columns]]
            )
            results.append(hits[:, hits[0] != hits[1]])
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _deduplicate_by_id(rows: pa.Table) -> pa.Table:
    """Sort rows by id and keep the one with the lowest ``version`` for each id."""
    sorted_rows = rows.sort_by([("vec_id", "ascending"), ("version", "ascending")])
    id_diffs = pc.pairwise_diff(sorted_rows["vec_id"].combine_chunks())
    return sorted_rows.filter(pc.not_equal(id_diffs, 0).fill_null(True))


def _iter_query_batches(queries: pa.Table, batch_size: int) -> Iterator[Postings]:
    return (
        Postings.of(queries.slice(start, batch_size))
        for start in range(0, queries.num_rows, batch_size)
    )


def _compute_scores(queries: Postings, index: Postings) -> np.ndarray:
    """Score all query-candidate pairs using the narrowest integer dtype that cannot overflow."""
    score_bound = queries.largest_weight * index.largest_weight * len(queries.lists)
    dtype = (
        np.int32 if score_bound < 2**31 else np.int64 if score_bound < 2**63 else object
    )
    scores = np.zeros((len(queries.ids), len(index.ids)), dtype)
    for term in queries.lists.keys() & index.lists.keys():
        (rows, query_weights), (columns, weights) = (
            queries.lists[term],
            index.lists[term],
        )
        if len(columns) >= DENSITY_THRESHOLD * len(index.ids):
            dense_weights = np.zeros(len(index.ids), dtype)
            dense_weights[columns] = weights.astype(dtype)
            scores[rows] += np.outer(query_weights.astype(dtype), dense_weights)
        else:
            scores[np.ix_(rows, columns)] += np.outer(
                query_weights.astype(dtype), weights.astype(dtype)
            )
    return (
        scores.clip(INT64_INFO.min, INT64_INFO.max).astype(np.int64)
        if dtype is object
        else scores
    )


def _select_top_k(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``count`` scores, breaking ties by lowest column."""
    kth_score = np.partition(scores, -count, axis=1)[:, [-count]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    num_remaining = count - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= num_remaining))
    )
