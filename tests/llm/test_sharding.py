"""Tests for sharding against the optimal contiguous partition found by exhaustive search."""

from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal, fetch_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_corpus,
    with_conflicting_columns,
)
from tillsight.llm import queries, sharding
from tillsight.llm.sharding import assign_shards, write_shards


def optimal_shard_capacity(sizes: list[int], n_shards: int) -> int:
    @cache
    def min_capacity(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1 or start == len(sizes):
            return sum(sizes[start:])
        ends = range(start + 1, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), min_capacity(end, remaining_shards - 1))
            for end in ends
        )

    return min_capacity(0, n_shards)


def checked_shard_sizes(rows: list, n_shards: int) -> Counter:
    """Return bytes per shard after validating hash groups, slots and optimal maximum shard size."""
    group_sizes = Counter()
    shard_by_digest = {}
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        content = (row.text or "").encode()
        digest = sha256(content).digest()
        assert (
            row.size == len(content) + 1
            and shard_by_digest.setdefault(digest, row.shard) == row.shard
        )
        group_sizes[digest] += row.size
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    shard_ids = [shard_by_digest[digest] for digest in sorted(shard_by_digest)]
    assert shard_ids == sorted(shard_ids) and set(shard_ids) <= set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(shard_sizes.values()) == optimal_shard_capacity(
        [group_sizes[key] for key in sorted(group_sizes)], n_shards
    )
    return shard_sizes


@pytest.mark.parametrize(("shards", "small_block"), [(1, 2048), (8, 2048), (5, 1)])
def test_shards_form_optimal_contiguous_partition(
    spark, monkeypatch, shards, small_block
):
    monkeypatch.setattr(sharding, "SMALL_BLOCK_ROWS", small_block)
    rng = Random(shards)
    texts = [f"{number}" + "é" * int(rng.expovariate(0.01)) for number in range(500)]
    rows = list(enumerate(texts + rng.choices(texts, k=100)))
    checked_shard_sizes(
        assign_shards(create_corpus(spark, rows), shards).collect(), shards
    )


def test_uses_all_shards_despite_large_duplicate_group(spark):
    rows = [
        (doc_id, "copy" if doc_id % 3 == 0 else f"{doc_id:04d}")
        for doc_id in range(600)
    ]
    shard_sizes = checked_shard_sizes(
        assign_shards(create_corpus(spark, rows), 8).collect(), 8
    )
    assert len(shard_sizes) == 8 and sorted(shard_sizes.values())[-2] <= 2000 / 6 + 5


def test_assigns_slots_to_edge_case_rows_regardless_of_partitioning(spark):
    docs = with_conflicting_columns(create_corpus(spark, EDGE_CASE_ROWS))
    actual = assign_shards(docs, 8).collect()
    assert_rows_equal([(row.doc_id, row.text) for row in actual], EDGE_CASE_ROWS)
    checked_shard_sizes(actual, 8)
    assert_extra_columns_preserved(actual)
    assert_rows_equal(assign_shards(docs.repartition(3), 8), actual)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_corpus(spark, []), 8).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(create_corpus(spark, []), 0)


def test_writes_shard_part_files_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(
        create_corpus(spark, [(n, f"{n:03d}") for n in range(50)]), 2
    )
    write_shards(sharded_df, str(tmp_path / "out"), rows_per_part=10)
    part_files = sorted((tmp_path / "out" / "shard=1").glob("part=*/*.parquet"))
    slots = [pq.ParquetFile(path).read()["slot"].to_pylist() for path in part_files]
    assert slots == [list(range(10)), list(range(10, 20)), list(range(20, 25))]


def test_query_assigns_all_documents_to_balanced_shards(spark, sample_dir):
    actual = queries.document_shards(spark, sample_dir).collect()
    texts = fetch_rows(
        sample_dir, "SELECT doc_id, encode(coalesce(text, '')) FROM documents"
    )
    expected = [(doc_id, len(text) + 1, crc32(text), "bytes") for doc_id, text in texts]
    assert_rows_equal([row[:4] for row in actual], expected)
    shard_sizes = [
        sum(row.size for row in actual if row.shard == shard) for shard in range(8)
    ]
    assert max(shard_sizes) < 1.05 * sum(shard_sizes) / 8
