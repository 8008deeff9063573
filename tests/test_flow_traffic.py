"""Test the shuffle volume of the operators that rank merchants by customer flow."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit, pmod

from tests.compare import assert_rows_equal
from tests.expectations import solve_pagerank
from tests.plans import NO_BROADCAST, configured, collect_stage_metrics
from tillsight.functions.clock import HOUR
from tillsight.operators import pagerank
from tillsight.operators.literals import literal_table
from tillsight.operators.timeline import consecutive_pairs

EDGE_DDL = "source long, target long, weight long"


def test_pagerank_iteration_shuffle_scales_with_nodes_not_partitions(spark):
    rng, actual = Random(8), []
    weights = Counter((rng.randrange(200), rng.randrange(200)) for _ in range(20_000))
    edges = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()], EDGE_DDL
    )
    nodes = spark.range(200).toDF("node")
    with configured(spark, NO_BROADCAST | {"spark.sql.shuffle.partitions": "32"}):
        stages = collect_stage_metrics(
            spark, lambda: actual.extend(pagerank.pagerank(nodes, edges).collect())
        )
    assert (
        len(weights)
        < sum(stage.shuffleWriteRecords() for stage in stages)
        < 3 * len(weights)
    )
    expected = solve_pagerank(list(range(200)), weights)
    assert {row.node: row.score for row in actual} == pytest.approx(expected, rel=1e-3)


def test_pagerank_handles_node_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        pagerank, "_node_id", lambda node, seed: pmod(node, lit(2 + seed))
    )
    edges = literal_table(spark, [(0, 1, 1), (1, 2, 1)], EDGE_DDL)
    actual = pagerank.pagerank(spark.range(3).toDF("node"), edges).select(
        "node", "score"
    )
    expected = solve_pagerank([0, 1, 2], Counter([(0, 1), (1, 2)]))
    assert dict(actual.collect()) == pytest.approx(expected, rel=1e-3)


def test_only_hot_key_events_are_shuffled_more_than_once(spark):
    base_events = spark.range(40_000).selectExpr(
        "if(id % 5 = 0, -1, nullif(id % 100, 1)) AS key",
        "TIMESTAMP_NTZ '2023-01-01' + (id div 200) * INTERVAL 10 MINUTES AS time",
        "id % 7 AS value",
    )
    events = base_events.union(base_events.filter("value = 0"))
    pair_rows = []
    pairs = consecutive_pairs(events, ["key"], "time", "value")
    stages = collect_stage_metrics(spark, lambda: pair_rows.extend(pairs.collect()))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.5 * events.count()
    assert_rows_equal(
        consecutive_pairs(events, ["key"], "time", "value", HOUR), pair_rows
    )
