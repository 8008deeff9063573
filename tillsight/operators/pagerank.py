"""Weighted PageRank by power iteration, run until every score is within tolerance.

Edges are partitioned by source once and cached, so each iteration shuffles only the scores. The
edges of a high-degree node are split into shards, and its score is replicated to each shard.
Scores are checkpointed to shared storage every few iterations to truncate the lineage, so losing
an executor requires recomputing at most those iterations.

The iteration solves ``mass = base + damping * inflow``, whose solution is proportional to the
scores for any ``base``. If an iteration changes no mass by more than ``e * base``, then every mass
is within relative error ``e`` of that solution, because the error propagates like the base term.
"""

import math
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tillsight.operators.joins import lookup
from tillsight.storage.scratch import ScratchTable

EDGES_PER_SHARD = 100_000
# Each task pre-aggregates contributions per target node, so fewer, larger tasks shuffle less data.
EDGES_PER_TASK = 8_000_000
STEPS_PER_CHECK = 4


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute the ``in_weight`` and PageRank ``score`` of each distinct ``node``.

    ``edges`` has ``source``, ``target`` and a positive ``weight``. Scores sum to 1, and each is
    within the relative ``tolerance`` of its exact value. A dangling node distributes its score
    evenly across all nodes. ``edges_per_shard`` affects only performance.
    """
    node_table = _build_node_table(nodes, edges, edges_per_shard)
    seed = _find_collision_free_seed(node_table.rows)
    indexed_nodes = node_table.rows.withColumn("id", _node_id(col("node"), seed))
    # Weighted in-degree is a much better initial estimate than uniform scores.
    relative_in_weight = col("in_weight") / (node_table.metrics["mean_weight"] or 1.0)
    initial_masses = indexed_nodes.withColumn(
        "mass", 1 - damping + damping * relative_in_weight
    )

    num_links = node_table.metrics["links"] or 1
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    # Use at least two partitions; Spark would reshuffle a single partition for every join.
    num_partitions = math.ceil(
        max(
            2, min(num_links / edges_per_shard, parallelism), num_links / EDGES_PER_TASK
        )
    )
    with _PartitionedEdges(indexed_nodes, edges, seed, num_partitions) as links:
        # Normalizing by the total can double the relative error.
        masses = _iterate_until_converged(
            initial_masses, links, damping, accuracy=tolerance / (2 + tolerance)
        )
    score = col("mass") / (masses.metrics["total"] or 1.0)
    return indexed_nodes.join(masses.rows, "id").select(
        "node", "in_weight", score.alias("score")
    )


def _build_node_table(
    nodes: DataFrame, edges: DataFrame, edges_per_shard: int
) -> ScratchTable:
    """Materialize each node's incoming and outgoing weights, out-degree and shard count."""
    endpoints = edges.selectExpr(
        "stack(2, source, weight, NULL, target, NULL, weight) AS (node, leaving, arriving)"
    )
    node_stats = (
        endpoints.unionByName(nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.sum("leaving").alias("out_weight"),
            zeroifnull(F.sum("arriving")).alias("in_weight"),
            F.count("leaving").alias("ways_out"),
        )
        .withColumn("shards", ceil(col("ways_out") / edges_per_shard))
    )
    return ScratchTable(
        node_stats, mean_weight=avg("in_weight"), links=F.sum(col("ways_out") + 1)
    )


def _node_id(node: Column, seed: int) -> Column:
    """Hash a node to a compact id, so edge endpoint ids can be computed without a join."""
    return xxhash64(lit(seed), node)


def _find_collision_free_seed(nodes: DataFrame) -> int:
    """Return the first hash seed that gives every node a unique id."""

    def is_collision_free(seed: int) -> bool:
        return (
            nodes.groupBy(_node_id(col("node"), seed))
            .count()
            .filter("count > 1")
            .isEmpty()
        )

    return next(filter(is_collision_free, count()))


class _PartitionedEdges:
    """Context manager that caches the edges, partitioned by source id and shard.

    Each node also gets a self-loop with a null ``share`` to preserve its state across iterations.
    """

    def __init__(
        self, nodes: DataFrame, edges: DataFrame, seed: int, num_partitions: int
    ):
        node_type = nodes.schema["node"].dataType
        source, target = (
            _node_id(col(endpoint).cast(node_type), seed)
            for endpoint in ("source", "target")
        )
        indexed_edges = edges.select(
            source.alias("id"), target.alias("receiver"), "weight"
        )
        self._hubs = ScratchTable(nodes.filter("shards > 1").select("id", "shards"))
        shard = zeroifnull(pmod("receiver", "shards")).alias("shard")
        indexed_edges = lookup(indexed_edges, self._hubs.rows, "id").select(
            "id", shard, "receiver", "weight"
        )
        self_loops = nodes.selectExpr("id", "0 AS shard", "id AS receiver")
        links = indexed_edges.unionByName(
            self_loops, allowMissingColumns=True
        ).repartition(num_partitions, "id", "shard")
        self._rows = links.sortWithinPartitions("id", "shard").persist()

    def with_source_mass(self, masses: DataFrame) -> DataFrame:
        replicated = masses.selectExpr(
            "*", "explode(sequence(0, greatest(shards - 1, 0))) AS shard"
        )
        joined = self._rows.join(replicated.hint("merge"), ["id", "shard"])
        return joined.withColumn("share", col("weight") / col("out_weight"))

    def __enter__(self) -> Self:
        # Spark uses a cache's partitioning only after the cache is materialized.
        self._rows.count()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._rows.unpersist()
        self._hubs.discard()


def _iterate_until_converged(
    masses: DataFrame, links: _PartitionedEdges, damping: float, accuracy: float
) -> ScratchTable:
    """Iterate until no mass changes by more than ``accuracy`` times the base."""
    mass = col("mass")
    teleport_mass = when(col("shards") == 0, mass).otherwise(mass * (1 - damping))
    checkpoint = None
    base = 1 - damping
    residual = math.inf
    while residual > accuracy:
        for _ in range(STEPS_PER_CHECK):
            masses = _step(masses, links, base, damping)
        previous_checkpoint = checkpoint
        checkpoint = ScratchTable(
            masses,
            total=F.sum(mass),
            base=avg(teleport_mass),
            change=F.max(F.abs(mass - col("previous"))) / base,
        )
        # Use a base that preserves total mass to avoid iterations that would only rescale it.
        masses = checkpoint.rows
        base = checkpoint.metrics["base"]
        residual = checkpoint.metrics["change"] or 0.0
        if previous_checkpoint:
            previous_checkpoint.discard()
    return checkpoint


def _step(
    masses: DataFrame, links: _PartitionedEdges, base: float, damping: float
) -> DataFrame:
    return (
        links.with_source_mass(masses)
        .groupBy(expr("receiver AS id"))
        .agg(
            expr(f"{base!r}D + {damping!r}D * sum(mass * zeroifnull(share)) AS mass"),
            expr("max(if(share IS NULL, mass, NULL)) AS previous"),
            expr("max(if(share IS NULL, out_weight, NULL)) AS out_weight"),
            expr("max(if(share IS NULL, shards, NULL)) AS shards"),
        )
    )
