"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

1. Sketch each text once. Documents with identical shingle sets are duplicates, and only the one
   with the smallest id is processed further.
2. Documents whose sketches match in a band share an LSH bucket. A bucket's smallest set is its
   pivot, and buckets with the same pivot form a group. Candidate pairs are never materialized.
3. Split each group into blocks of bounded size, each including the pivot. One task compares the
   full sets in a block and returns a spanning forest of the similar pairs. This resolves
   single-block groups, as well as larger groups whose members all end up connected.
4. In the remaining groups, a member can gain an edge only if enough of its shingles occur outside
   its component, which prunes documents that merely share a passage. The rest are compared across
   block pairs, except that the group's largest component is not compared with itself again.

Two similar documents that share a bucket therefore always end up in the same component, regardless
of bucket size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillsight.llm.frames import materialize_for_join, unique_column_name, text_or_empty
from tillsight.llm.shingles import (
    ShingleSets,
    lsh_band_keys,
    compute_similarity_sketches,
    find_spanning_edges,
)
from tillsight.llm.tasks import apply_text_udf
from tillsight.operators.components import connected_components
from tillsight.operators.joins import lookup
from tillsight.operators.ranking import argmax, top_per_group
from tillsight.storage.scratch import ScratchTable, materialize

EDGE_DDL = "left long, right long"
EDGES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle Jaccard similarity is at least ``percent``.

    A pair with similarity s shares no bucket with probability about (1 - s**band_width)**bands:
    five in a million at 75%, and under one in ten million at 80%. A block holds about
    ``block_docs`` documents, or fewer if they would exceed ``block_shingles`` shingles.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 4
    block_docs: int = 512
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.percent > 100 or min(vars(self).values()) < 1:
            raise ValueError(
                "All settings must be positive, and the similarity at most 100%"
            )


STANDARD_SIMILARITY = SimilarityConfig()


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = STANDARD_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Null
    texts and texts without words match nothing. Rows with a null id also match nothing and are kept
    with a null component. Rows that share an id count as one document with the edges of all their
    texts. Other columns are ignored, and empty input yields empty output.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    sketch = apply_text_udf(
        docs.sparkSession,
        partial(_sketch, similarity),
        "struct<size:long,fingerprint:binary,buckets:array<long>>",
    )
    sketches = materialize(
        texts.withColumn("sketch", sketch).select("doc_id", "sketch.*")
    )
    valid_sketches = sketches.filter(col("doc_id").isNotNull() & (col("size") > 0))
    roots = _cluster_documents(
        valid_sketches, _deduplicate_texts(texts, valid_sketches), similarity
    )
    return _with_component(sketches, roots).select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("component").alias("component_id"),
        col("doc_id").eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = STANDARD_SIMILARITY
) -> DataFrame:
    """Keep one document per near-duplicate group, preserving all columns.

    Rows with a null id or no words are all kept. If several rows share a kept id, only the one
    whose text sorts last is kept.
    """
    join_key = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "position")
    decisions = near_duplicate_groups(docs, similarity).filter(
        col("doc_id").isNotNull()
    )
    decisions = decisions.groupBy(col("doc_id").alias(join_key), "kept").count()
    affected_ids = materialize_for_join(
        decisions.filter(~col("kept") | (col("count") > 1))
    )
    join_condition = col("doc_id") == col(join_key)
    unaffected_docs = docs.join(
        affected_ids.select(join_key), join_condition, "left_anti"
    )
    duplicate_ids = affected_ids.filter("kept").select(join_key)
    if duplicate_ids.isEmpty():
        return unaffected_docs
    duplicates = docs.join(duplicate_ids, join_condition, "left_semi")
    deduplicated = top_per_group(duplicates, ["doc_id"], [desc("text")], 1, rank_col)
    return unaffected_docs.union(deduplicated.drop(rank_col))


def _deduplicate_texts(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Deduplicate texts per id to avoid oversized blocks. Only repeated ids are shuffled."""
    duplicate_ids = materialize_for_join(
        sketches.groupBy("doc_id").count().filter(col("count") > 1).drop("count")
    )
    if duplicate_ids.isEmpty():
        return texts
    duplicates = texts.join(duplicate_ids, "doc_id", "left_semi")
    return texts.join(duplicate_ids, "doc_id", "left_anti").union(duplicates.distinct())


def _cluster_documents(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a smaller id."""
    duplicates = materialize_for_join(_find_duplicate_sets(sketches))
    distinct_sketches = sketches.join(
        duplicates, ["doc_id", "fingerprint"], "left_anti"
    )
    num_blocks = _required_block_count(lit(True), similarity).alias("blocks")
    is_multi_block = col("blocks") > 1
    with ScratchTable(_group_members(distinct_sketches)) as scratch:
        groups = ScratchTable(
            scratch.rows.groupBy("pivot").agg(num_blocks), most=F.max("blocks")
        )
        members = lookup(scratch.rows, groups.rows, "pivot")
        edges = _verify(_blocks_with_pivot(members), texts, similarity)
        roots = _find_component_roots(
            edges.union(duplicates.select("doc_id", "original"))
        )
        if (groups.metrics["most"] or 0) <= 1:
            return roots
        multi_block_members = _with_component(members.filter(is_multi_block), roots)
        unresolved = materialize(_filter_cross_component(multi_block_members, "pivot"))
    if unresolved.isEmpty():
        return roots
    tiles = _block_pairs(
        _filter_link_candidates(unresolved, texts, similarity), similarity
    )
    return _find_component_roots(_verify(tiles, texts, similarity).union(roots))


def _sketch(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingle_sets = ShingleSets.of(texts, similarity.shingle_words)
    bands = similarity.bands
    band_keys = lsh_band_keys(
        compute_similarity_sketches(shingle_sets, bands * similarity.band_width), bands
    )
    buckets = pa.FixedSizeListArray.from_arrays(band_keys.ravel(), bands).cast(
        pa.list_(pa.int64())
    )
    fields = [
        shingle_sets.sizes,
        pa.array(shingle_sets.fingerprints(), pa.binary()),
        buckets,
    ]
    return pa.StructArray.from_arrays(fields, ["size", "fingerprint", "buckets"])


def _find_duplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as one with a smaller id, their ``original``."""
    duplicate_groups = (
        sketches.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
        .filter(col("original") < col("last"))
    )
    duplicates = lookup(
        sketches.select("doc_id", "fingerprint"),
        duplicate_groups,
        "fingerprint",
        "inner",
    )
    return duplicates.filter(col("doc_id") > col("original")).drop("last")


def _group_members(sketches: DataFrame) -> DataFrame:
    """Return one row for each document and each ``pivot`` it shares a bucket with.

    Documents are ranked by size and then by a 32-bit hash, and a pivot is identified by its
    ``rank``. A rank collision between two pivots is harmless: it only merges their groups.
    """
    rank = shiftleft("size", 32) + shiftrightunsigned(xxhash64("doc_id"), 32)
    entries = sketches.select(
        "doc_id", rank.alias("rank"), explode("buckets").alias("bucket")
    )
    pivots = (
        entries.groupBy("bucket")
        .agg(F.min("rank").alias("pivot"), count("*").alias("entries"))
        .filter(col("entries") > 1)
    )
    members = lookup(entries, pivots, "bucket", "inner").select(
        "pivot", "doc_id", "rank"
    )
    return members.distinct().withColumn("size", _size_from_rank("rank"))


def _size_from_rank(rank_col: str) -> Column:
    return shiftright(rank_col, 32)


def _required_block_count(condition: Column, similarity: SimilarityConfig) -> Column:
    """Build an aggregate for the number of blocks needed by the members matching ``condition``."""
    by_docs = count_if(condition) / similarity.block_docs
    by_shingles = F.sum(when(condition, col("size"))) / similarity.block_shingles
    return F.ceil(greatest(by_docs, by_shingles))


def _assign_block(num_blocks: Column) -> Column:
    """Hash a member to a block, salted by pivot so that groups connect each other's blocks."""
    return pmod(xxhash64("pivot", "doc_id"), num_blocks)


def _blocks_with_pivot(members: DataFrame) -> DataFrame:
    """Assign each member to one ``tile`` of its group and replicate the pivot to all of them."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    assigned_block = array(_assign_block(col("blocks")))
    blocks = when(col("rank") == col("pivot"), all_blocks).otherwise(assigned_block)
    assignments = members.withColumn("block", explode(blocks))
    return assignments.select("doc_id", xxhash64("pivot", "block").alias("tile"))


def _filter_cross_component(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` value occurs in more than one component."""
    key_flags = rows.groupBy(key).agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    return lookup(rows, key_flags.filter("mixed"), key, "left_semi")


def _filter_link_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingles with other components to gain an edge.

    Only those shingles can contribute to the overlap of a new match. Sets of sizes a and b with
    Jaccard similarity t share at least t * a and at least t / (1 + t) * (a + b) shingles, where b
    is at least the size of the group's pivot.
    """

    def extract_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(batch, similarity.shingle_words)
        return pa.ListArray.from_arrays(
            shingle_sets.offsets, shingle_sets.members.view(np.int64)
        )

    member_texts = texts.join(
        materialize_for_join(members.select("doc_id", "component").distinct()), "doc_id"
    )
    shingle_array = apply_text_udf(
        texts.sparkSession, extract_shingles, "array<long>"
    ).alias("shingles")
    with ScratchTable(
        member_texts.select("doc_id", "component", shingle_array)
    ) as scratch:
        shingles = scratch.rows.select(
            "doc_id", "component", explode("shingles").alias("shingle")
        )
        overlap_counts = (
            _filter_cross_component(shingles, "shingle").groupBy("doc_id").count()
        )
        percent = similarity.percent
        size = col("size")
        overlap = col("count")
        is_candidate = (100 * overlap >= percent * size) & (
            (100 + percent) * overlap >= percent * (size + _size_from_rank("pivot"))
        )
        return materialize(
            lookup(members, overlap_counts, "doc_id", "inner")
            .filter(is_candidate)
            .drop("count")
        )


def _block_pairs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build tiles covering all member pairs in a group, except within its largest component."""
    component_sizes = members.groupBy("pivot", "component").count()
    main_components = component_sizes.groupBy("pivot").agg(
        argmax("component", col("count")).alias("main")
    )
    members = lookup(members, main_components, "pivot")
    is_outside_main = col("component") != col("main")
    block_counts = members.groupBy("pivot").agg(
        _required_block_count(is_outside_main, similarity).alias("outer"),
        _required_block_count(~is_outside_main, similarity).alias("inner"),
    )
    num_outer = col("outer")
    num_inner = col("inner")
    block = when(is_outside_main, _assign_block(num_outer)).otherwise(
        num_outer + _assign_block(num_inner)
    )
    partner_blocks = sequence(
        lit(0), when(is_outside_main, num_outer + num_inner).otherwise(num_outer) - 1
    )
    tile = xxhash64("pivot", least(block, "partner"), greatest(block, "partner"))
    return (
        lookup(members, block_counts.filter(num_outer > 0), "pivot", "inner")
        .withColumn("partner", explode(partner_blocks))
        .select("doc_id", tile.alias("tile"))
    )


def _verify(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges connecting each tile's similar documents, verified on the full shingle sets."""

    def find_edges(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        shingle_sets = ShingleSets.of(
            rows["text"].combine_chunks(), similarity.shingle_words
        )
        pairs = np.array(
            list(find_spanning_edges(shingle_sets, similarity.percent)), np.int64
        ).reshape(-1, 2)
        return pa.table(
            list(rows["doc_id"].to_numpy()[pairs.T]), names=["left", "right"]
        )

    return (
        texts.join(materialize_for_join(tiles), "doc_id")
        .groupBy("tile")
        .applyInArrow(find_edges, EDGE_DDL)
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Compute connected components, contracting edges per partition first to save iterations."""
    with ScratchTable(links, size=count("*")) as scratch:
        num_partitions = max(1, ceil(scratch.metrics["size"] / EDGES_PER_TASK))
        contracted_edges = scratch.rows.coalesce(num_partitions).mapInArrow(
            _contract_edges, EDGE_DDL
        )
        return connected_components(contracted_edges, "left", "right")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point each node at the smallest id it can reach, processing edges in bounded chunks."""
    buffer = []
    for batch in batches:
        buffer.append(np.stack([batch["left"], batch["right"]]))
        if sum(edges.shape[1] for edges in buffer) >= EDGES_PER_TASK:
            yield _union_find(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _union_find(np.hstack(buffer))


def _union_find(links: np.ndarray) -> pa.RecordBatch:
    """Run vectorized union-find: attach each root to a smaller one, then compress paths."""
    ids, endpoints = np.unique(links.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    return pa.record_batch([ids, ids[parent]], names=["left", "right"])


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup(rows, roots.withColumnRenamed("node", "doc_id"), "doc_id")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")
