"""Test operators against brute-force reference implementations on random data with one hot key."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, desc, hour

from tests.builders import parse_timestamp
from tests.compare import assert_rows_equal
from tests.expectations import solve_pagerank
from tests.plans import NO_BROADCAST, configured
from tillsight.functions.clock import HOUR
from tillsight.operators import overlap, timeline
from tillsight.operators.components import connected_components
from tillsight.operators.cumulative import exact_quantiles, histogram
from tillsight.operators.joins import lookup
from tillsight.operators.literals import literal_table
from tillsight.operators.overlap import top_overlaps
from tillsight.operators.pagerank import pagerank
from tillsight.operators.ranking import argmax, top_per_group

EVENT_DDL = "key string, time timestamp_ntz, value int"

parametrize_cell_width = pytest.mark.parametrize(
    "cell_width", [None, 3 * HOUR, HOUR / 6], ids=str
)


def random_events(count: int, seed: int = 3) -> list[tuple[str, datetime, int]]:
    """Generate random events on a 20-minute grid over the week daylight saving time begins."""
    rng = Random(seed)
    return [
        (
            rng.choice(["hot"] * 4 + list("abcdef")),
            parse_timestamp("2023-03-09")
            + timedelta(
                minutes=20 * rng.randrange(500), microseconds=rng.choice([0, 0, 1])
            ),
            rng.randrange(4),
        )
        for _ in range(count)
    ]


def group_events_by_key(events) -> dict[str, list[tuple[datetime, int]]]:
    by_key = defaultdict(list)
    for key, time, value in sorted(events):
        by_key[key].append((time, value))
    return by_key


def test_top_per_group_and_argmax(spark):
    scores = [
        ("g", "b", 2),
        ("g", "a", 2),
        ("g", None, 9),
        ("g", "c", 1),
        (None, "d", 0),
    ]
    df = literal_table(spark, scores, "team string, name string, score int")
    top_df = top_per_group(df, ["team"], [desc("score"), "name"], 2).drop("score")
    assert_rows_equal(top_df, [("g", None, 1), ("g", "a", 2), (None, "d", 1)])
    assert_rows_equal(
        df.groupBy("team").agg(argmax("name", col("score"))), [("g", "a"), (None, "d")]
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_without_broadcast_matches_plain_join(spark, adaptive, how):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 1, nullif(id % 40, 2)) AS key"
    )
    lookup_df = spark.range(30).selectExpr("nullif(id, 2) AS key", "id * id AS square")
    expected = df.join(lookup_df, "key", how).collect()
    with configured(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": adaptive}):
        assert_rows_equal(lookup(df, lookup_df, "key", how), expected)


def test_exact_quantiles(spark):
    rng = Random(5)
    groups = {
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 9) for _ in range(1001)],
        "narrow": [100 + rng.randrange(9) / 1000 for _ in range(400)],
        "single": [0.0],
    }
    probabilities = {
        "low": Fraction(1, 100),
        "half": Fraction(1, 2),
        "all": Fraction(1),
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    histogram_df = histogram(
        literal_table(spark, rows, "kind string, x double"), ["kind"], "x"
    )
    expected = [
        (
            group,
            *(
                sorted(values)[math.ceil(p * len(values)) - 1]
                for p in probabilities.values()
            ),
        )
        for group, values in groups.items()
    ]
    assert_rows_equal(
        exact_quantiles(histogram_df, ["kind"], "x", probabilities), expected
    )


@parametrize_cell_width
def test_consecutive_pairs(spark, cell_width):
    events = random_events(1500)
    df = literal_table(spark, events + events[:200], EVENT_DDL)
    expected = [
        (key, first, second)
        for key, key_events in group_events_by_key(set(events)).items()
        for (_, first), (_, second) in pairwise(key_events)
    ]
    assert_rows_equal(
        timeline.consecutive_pairs(df, ["key"], "time", "value", cell_width), expected
    )


@parametrize_cell_width
def test_next_neighbour_sorts_null_timestamps_first(spark, cell_width):
    events, expected = set(random_events(1500)), []
    for key, key_events in group_events_by_key(events).items():
        padded = [(None, None), *key_events, (None, None)]
        expected += [(key, *event, value) for event, (_, value) in pairwise(padded)]
    df = literal_table(spark, [row[:3] for row in expected], EVENT_DDL)
    assert_rows_equal(
        timeline.with_neighbour(df, ["key"], "time", "value", True, cell_width),
        expected,
    )


@parametrize_cell_width
def test_next_match(spark, cell_width):
    events = random_events(1500)
    expected = []
    for key, key_events in group_events_by_key(events).items():
        matches = [time for time, value in key_events if value == 0]
        for time, value in (event for event in key_events if event[1] != 0):
            matches_in_window = (
                match for match in matches if time < match <= time + HOUR
            )
            expected.append((key, time, value, min(matches_in_window, default=None)))
    df = literal_table(spark, events, EVENT_DDL)
    actual = timeline.with_next_match(
        df, ["key"], "time", col("value") == 0, HOUR, cell_width
    )
    assert_rows_equal(actual, expected)


def reference_sessions(events, gap: timedelta) -> list[tuple[str, list[datetime]]]:
    sessions = []
    for key, key_events in group_events_by_key(events).items():
        previous_time = datetime.min
        for time, _ in key_events:
            if time - previous_time > gap:
                sessions.append((key, []))
            sessions[-1][1].append(previous_time := time)
    return sessions


@parametrize_cell_width
@pytest.mark.parametrize("gap", [HOUR / 3, HOUR], ids=str)
def test_find_event_runs(spark, gap, cell_width):
    events = random_events(1500)
    sessions = reference_sessions(events, gap)
    expected = [
        (key, times[0], times[-1], len(times))
        for key, times in sessions
        if len(times) > 1
    ]
    df = literal_table(spark, events, EVENT_DDL)
    assert_rows_equal(
        timeline.find_event_runs(df, ["key"], "time", gap, cell_width), expected
    )


@pytest.mark.parametrize("gap", [HOUR / 3, HOUR], ids=str)
def test_sessionization(spark, gap):
    events = random_events(1500)
    sessions = reference_sessions(events, gap)
    expected = [
        (key, time, times[0], times[-1]) for key, times in sessions for time in times
    ]
    df = literal_table(spark, events, EVENT_DDL).drop("value")
    assert_rows_equal(timeline.with_session(df, ["key"], "time", "time", gap), expected)


def test_nested_interval_does_not_close_session_early(spark):
    hours = [(0, 10), (2, 3), (11, 11), (13, 14)]
    intervals = [
        (
            "a",
            parse_timestamp("2023-01-01") + a * HOUR,
            parse_timestamp("2023-01-01") + b * HOUR,
        )
        for a, b in hours
    ]
    df = literal_table(
        spark, intervals, "key string, first timestamp_ntz, last timestamp_ntz"
    )
    actual = timeline.with_session(df, ["key"], "first", "last", HOUR)
    bounds = actual.select(hour("session_start"), hour("session_end"))
    assert_rows_equal(bounds, [(0, 11), (0, 11), (0, 11), (13, 14)])


@parametrize_cell_width
def test_as_of_join(spark, cell_width):
    events = [(key, time) for key, time, _ in random_events(800)] + [
        ("new", parse_timestamp("2023-03-12"))
    ]
    changes = enumerate(random_events(300, seed=4))
    versions = [
        (key, valid_from, sequence, value)
        for sequence, (key, valid_from, value) in changes
    ]
    expected = []
    for key, time in events:
        candidate_versions = (
            row[1:] for row in versions if row[0] == key and row[1] <= time
        )
        expected.append(
            (key, time, *max(candidate_versions, default=(None, None, None)))
        )
    actual = timeline.as_of_join(
        literal_table(spark, events, "key string, time timestamp_ntz"),
        literal_table(
            spark, versions, "key string, since timestamp_ntz, number int, value int"
        ),
        key=["key"],
        time="time",
        valid_from="since",
        sequence="number",
        cell_width=cell_width,
    )
    assert_rows_equal(actual, expected)


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = list(range(300))
    Random(2).shuffle(chain)
    star = [(leaf, 1999) for leaf in range(1000, 1999)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2002, 2000), (3000, 3000)]
    edges = literal_table(spark, [*pairwise(chain), *star, *cycle], "a int, b int")
    non_root_nodes = [*range(1, 300), *range(1001, 2000), 2001, 2002]
    assert_rows_equal(
        connected_components(edges, "a", "b"),
        [(n, n // 1000 * 1000) for n in non_root_nodes],
    )


@pytest.mark.parametrize(
    ("narrow_width", "head_length"), [(1000, 8), (4, 8), (4, 2), (1, 1)]
)
def test_top_overlaps_are_exact_regardless_of_tuning_parameters(
    spark, narrow_width, head_length
):
    rng = Random(narrow_width + head_length)
    sets = {
        set_id: {member for member in range(60) if rng.random() < 0.9 / (1 + member)}
        for set_id in range(80)
    }
    expected = []
    for set_id, members in sets.items():
        ranked_sets = sorted(
            (-len(members & sets[other_id]), other_id)
            for other_id in sets
            if other_id != set_id
        )
        for rank, (_, other_id) in enumerate(ranked_sets[:3], start=1):
            if shared_count := len(members & sets[other_id]):
                expected.append(
                    (
                        set_id,
                        other_id,
                        rank,
                        shared_count,
                        shared_count / len(members | sets[other_id]),
                    )
                )
    memberships = [
        (set_id, member) for set_id, members in sets.items() for member in members
    ]
    df = literal_table(spark, memberships, "id int, member int")
    assert_rows_equal(top_overlaps(df, 3, narrow_width, head_length), expected)


@pytest.mark.parametrize("fleet_cards", [9, 50, 100])
def test_candidate_pairs_scale_linearly_with_set_count_despite_common_members(
    spark, monkeypatch, fleet_cards
):
    pair_counts = Counter()
    score_pairs = overlap._with_wide_members

    def count_and_score_pairs(pairs, *tables):
        pair_counts[num_sets] += pairs.count()
        return score_pairs(pairs, *tables)

    monkeypatch.setattr(overlap, "_with_wide_members", count_and_score_pairs)
    for num_sets in (500, 1000):
        member_expr = (
            f"explode(array_append(sequence(-{fleet_cards}L, -1L), id div 4)) AS member"
        )
        actual = top_overlaps(spark.range(num_sets).selectExpr("id", member_expr), 5)
    expected = [
        (other_id, fleet_cards + (other_id > 1)) for other_id in (996, 997, 998, 0, 1)
    ]
    assert_rows_equal(actual.filter("id = 999").select("other", "shared"), expected)
    assert pair_counts[1000] <= 2 * pair_counts[500] < 2000


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "shards"])
def test_pagerank_with_hub_rank_sink_and_dangling_nodes(spark, settings):
    rng = Random(6)
    weights = Counter((0, target) for target in range(1, 40))
    weights.update((rng.randrange(30), rng.randrange(42)) for _ in range(90))
    weights.update([(1, 40), (40, 41), (41, 40)])
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = literal_table(spark, rows, "source long, target long, weight long")
    with configured(spark, settings):
        actual = pagerank(spark.range(45).toDF("node"), edges, edges_per_shard=8)
    expected = solve_pagerank(list(range(45)), weights)
    assert dict(actual.select("node", "score").collect()) == pytest.approx(
        expected, rel=1e-3
    )
