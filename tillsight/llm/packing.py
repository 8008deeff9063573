"""Pack documents into training sequences of equal length and similar compute cost.

Attention does not cross document boundaries, so a piece of n tokens costs
n + n * n / ``attention_span``: a linear term for the feed-forward layers and a quadratic term for
attention. Pieces are processed longest first, and each is assigned to the lowest-cost sequence with
enough free space. This balances load across accelerators and avoids stragglers.

Documents are hash-partitioned into pools of a few megabytes. Each pool is a random sample of the
corpus, so pools balance similarly. After a single shuffle, one task tokenizes and packs each pool.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillsight.llm.encoding import TOKEN_ID_DTYPE, TextEncoder
from tillsight.llm.frames import replicate_rows, materialize_for_join, text_or_empty
from tillsight.llm.tasks import ship_library
from tillsight.llm.words import lengths_to_offsets
from tillsight.session import shuffle_partitions
from tillsight.storage.scratch import ScratchTable

PIECE_DDL = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long"
)
# A sequence id is the pool id followed by this many bits for the sequence's index in the pool.
SEQUENCE_BITS = 32


@dataclass(frozen=True)
class PackingPlan:
    """Packing settings. ``end_id`` is appended to every document. ``max_padding`` is the fraction
    of a pool's capacity, beyond its last sequence, allowed to go unused before pieces are split.
    """

    capacity: int
    end_id: int
    attention_span: float = 8192.0
    max_padding: float = 0.01
    pool_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if min(self.capacity, self.attention_span, self.pool_bytes) <= 0:
            raise ValueError("Capacity, attention span and pool size must be positive")
        if not 0 <= self.max_padding < 1:
            raise ValueError("The share of padding must be at least 0 and below 1")

    def cost(self, length: int) -> float:
        return length + length * length / self.attention_span


class Placement(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame, tokenizer_file: str, plan: PackingPlan
) -> DataFrame:
    """Tokenize and pack a corpus, returning one row per piece. Each token is in exactly one piece.

    A piece covers ``length`` of a document's ``doc_tokens`` tokens, beginning at ``start``, and is
    placed at ``offset`` in ``sequence_id``. ``ids`` holds its tokens as little-endian uint32, with
    checksum ``ids_crc32``. The result does not depend on row order or partitioning.

    A null or empty text produces only the end token. Duplicate rows and rows with a null id are
    packed like any other. Other columns are ignored, and empty input yields empty output.
    """
    spark = docs.sparkSession
    ship_library(spark)
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_file))
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )

    def pack_group(key: tuple, rows: pa.Table) -> pa.Table:
        return _pack_pool(key[0].as_py(), rows, encoder.value, plan)

    # Assign pools to partitions round-robin; hashing would give some tasks several times the load.
    partitioned = _with_pool(texts, plan.pool_bytes).repartitionById(
        shuffle_partitions(spark), "pool"
    )
    pieces = partitioned.groupBy("pool").applyInArrow(pack_group, PIECE_DDL)
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with padded ``ids`` and its pieces' ``doc_ids`` and ``lengths``.

    A sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(
            token_ids, (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"), padding
        ).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def assign_to_sequences(
    doc_lengths: Sequence[int], plan: PackingPlan
) -> Iterator[Placement]:
    """Greedily assign documents, longest first, to the lowest-cost sequence with enough space.

    Documents are first split at multiples of the capacity, and the minimum number of sequences is
    allocated. If a piece fits in none of them, another is added while the padding budget allows.
    After that, the piece is split to fill the largest gap.
    """
    capacity = plan.capacity
    total_tokens = sum(doc_lengths)
    pieces = [
        (-min(capacity, doc_length - start), doc_idx, start)
        for doc_idx, doc_length in enumerate(doc_lengths)
        for start in range(0, doc_length, capacity)
    ]
    heapify(pieces)
    num_sequences, max_sequences = ceil(total_tokens / capacity), int(
        total_tokens / capacity / (1 - plan.max_padding)
    )
    # Piece lengths never increase, so an eligible sequence stays eligible until it gets a piece.
    eligible = [(0.0, seq_idx, capacity) for seq_idx in range(num_sequences)]
    pending = []
    while pieces:
        neg_length, doc_idx, start = heappop(pieces)
        length = -neg_length
        while pending and -pending[0][0] >= length:
            neg_free_space, cost, seq_idx = heappop(pending)
            heappush(eligible, (cost, seq_idx, -neg_free_space))
        if eligible:
            cost, seq_idx, free_space = heappop(eligible)
        elif num_sequences < max_sequences:
            cost, seq_idx, free_space = 0.0, num_sequences, capacity
            num_sequences += 1
        else:
            neg_free_space, cost, seq_idx = heappop(pending)
            free_space = -neg_free_space
            heappush(pieces, (free_space - length, doc_idx, start + free_space))
            length = free_space
        yield Placement(doc_idx, start, length, seq_idx, capacity - free_space)
        if free_space > length:
            heappush(pending, (length - free_space, cost + plan.cost(length), seq_idx))


def _with_pool(texts: DataFrame, pool_bytes: int) -> DataFrame:
    """Add a hash-based ``pool`` column, salting duplicate rows that would overflow one pool."""
    keyed = texts.withColumn("key", xxhash64("doc_id", "text"))
    # Add a fixed per-row overhead to limit the rows in a pool even when their texts are empty.
    key_sizes = keyed.groupBy("key").agg(
        F.sum(octet_length("text") + 64).alias("bytes"), count("*").alias("rows")
    )
    is_skewed = (col("rows") > 1) & (col("bytes") > pool_bytes)
    skewed = ScratchTable(
        key_sizes, keep=is_skewed, keys=count_if(is_skewed), total=F.sum("bytes")
    )
    if skewed.metrics["keys"]:
        skewed_keys = materialize_for_join(skewed.rows.select("key"))
        duplicates = replicate_rows(
            keyed.join(skewed_keys, "key", "left_semi").groupBy(*keyed.columns).count()
        )
        salted = duplicates.select(
            "doc_id", "text", xxhash64("key", "copy").alias("key")
        )
        keyed = keyed.join(skewed_keys, "key", "left_anti").unionByName(salted)
    num_pools = ceil((skewed.metrics["total"] or 1) / pool_bytes)
    return keyed.select(
        "doc_id", "text", pmod("key", lit(num_pools)).cast("int").alias("pool")
    )


def _pack_pool(
    pool_id: int, rows: pa.Table, encoder: TextEncoder, plan: PackingPlan
) -> pa.Table:
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    token_ids, counts = encoder.encode(rows["text"].combine_chunks())
    token_ids = np.insert(token_ids, np.cumsum(counts), plan.end_id)
    doc_lengths = counts + 1
    placements = sorted(assign_to_sequences(doc_lengths.tolist(), plan))
    doc_idx, start, length, seq_idx, offset = np.array(placements, np.int64).T
    # Sorted by document and start, the pieces are contiguous in ``token_ids``.
    byte_offsets = (lengths_to_offsets(length) * TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.table(
        {
            "doc_id": rows["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
            "ids": pa.Array.from_buffers(pa.binary(), len(placements), buffers),
            "doc_tokens": doc_lengths[doc_idx],
            "sequence_id": (pool_id << SEQUENCE_BITS) + seq_idx,
            "offset": offset,
        }
    )
