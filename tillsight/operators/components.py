"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of steps is logarithmic in the longest path, and the edge count never grows. Each step is
an aggregation and a lookup join, so a node's adjacency list is never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from tillsight.operators.joins import lookup
from tillsight.storage.scratch import ScratchTable


def connected_components(input_edges: DataFrame, left: str, right: str) -> DataFrame:
    """Map each connected ``node`` to ``root``, the smallest node in its component.

    Roots and isolated nodes have no row in the result.
    """
    edges = ScratchTable(
        input_edges.filter(col(left) != col(right))
        .select(greatest(left, right).alias("high"), least(left, right).alias("low"))
        .distinct()
    )
    while True:
        nodes = _summarize_neighbourhoods(edges.rows)
        if not nodes.metrics["unfinished"]:
            nodes.discard()
            return edges.rows.toDF("node", "root")
        previous = edges
        edges = ScratchTable(_small_star(_large_star(edges.rows, nodes.rows)))
        previous.discard()
        nodes.discard()


def _summarize_neighbourhoods(edges: DataFrame) -> ScratchTable:
    """Find each node's ``lowest`` smaller neighbour and count the nodes that have not converged.

    At convergence every component is a star: each node has either no smaller neighbour or degree 1.
    """
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, below)")
    nodes = endpoints.groupBy("node").agg(
        F.min("below").alias("lowest"), count("*").alias("degree")
    )
    has_lower = col("lowest").isNotNull()
    return ScratchTable(
        nodes, keep=has_lower, unfinished=count_if(has_lower & (col("degree") > 1))
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    minima = nodes.select(col("node").alias("low"), "lowest")
    return lookup(edges, minima, "low").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    minima = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        lookup(edges, minima, "high")
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )
