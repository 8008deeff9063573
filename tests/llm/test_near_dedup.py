"""Tests for near-duplicate detection against an exact all-pairs Jaccard reference in Python."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal, fetch_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.plans import NO_BROADCAST, configured
from tillsight.llm import near_dedup, queries
from tillsight.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tillsight.llm.shingles import EMPTY_BIN, ShingleSets, compute_similarity_sketches


def shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingle_sets[i]), min(group), i == min(group))
        for i, group in groups.items()
    ]


def numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{number}" for number in range(start, start + count))


def generate_near_duplicate_rows(seed: int) -> list[tuple]:
    """Generate near-threshold clusters, a transitive chain and texts dominated by boilerplate."""
    rng, texts = Random(seed), []
    for cluster in range(3):
        for _ in range(40):
            words = generate_text(cluster, 90).split()
            for _ in range(rng.randint(1, 3)):
                words[rng.randrange(90)] = f"typo{rng.randrange(3)}"
            texts.append(" ".join(words))
    texts += [numbered_words(10 * step, 104) for step in range(30)]
    texts += [
        f"{generate_text(7, 64)} {generate_text(100 + n, rng.randint(8, 30))}"
        for n in range(60)
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_query_matches_all_pairs_reference(spark, sample_dir):
    expected = reference_duplicate_groups(
        fetch_rows(sample_dir, "SELECT doc_id, text FROM documents")
    )
    assert_rows_equal(queries.near_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("similarity", "session"),
    [
        (SimilarityConfig(), {}),
        (SimilarityConfig(block_docs=3), {}),
        (SimilarityConfig(block_shingles=200), NO_BROADCAST),
    ],
    ids=["roomy", "few documents", "few shingles"],
)
def test_finds_all_duplicates_regardless_of_block_limits(spark, similarity, session):
    rows = generate_near_duplicate_rows(similarity.block_docs)
    with configured(spark, session):
        assert_rows_equal(
            near_duplicate_groups(create_corpus(spark, rows), similarity),
            reference_duplicate_groups(rows),
        )


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    rows = [
        (1, numbered_words(0, 104)),
        (2, numbered_words(0, 79)),
        (3, numbered_words(500, 104)),
    ]
    rows += [
        (4, numbered_words(500, 78)),
        (5, "Good  DAY\n"),
        (6, "good day"),
        (7, "good day sir"),
    ]
    rows += [
        (8, "É"),
        (9, "é"),
        (10, "a b"),
        (11, "a b"),
        (12, "ha " * 50),
        (13, "ha " * 5),
    ]
    actual = near_duplicate_groups(create_corpus(spark, rows)).collect()
    assert_rows_equal(actual, reference_duplicate_groups(rows))
    assert {row.doc_id: row.component_id for row in actual if not row.kept} == {
        2: 1,
        6: 5,
        13: 12,
    }


def test_comparisons_are_bounded_for_large_cluster_and_shared_boilerplate(
    spark, monkeypatch
):
    rows = [(n, f"{generate_text(1, 150)} signed {n}") for n in range(1500)]
    rows += [
        (n, f"{generate_text(2, 80)} {generate_text(n, 25)}") for n in range(1500, 3000)
    ]
    tile_sizes = []
    original_verify = near_dedup._verify

    def verify_spy(tiles, *args):
        tile_sizes.extend(size for _, size in tiles.groupBy("tile").count().collect())
        return original_verify(tiles, *args)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    actual = near_duplicate_groups(
        create_corpus(spark, rows), SimilarityConfig(block_docs=16)
    ).collect()
    assert all(
        row.component_id == (row.doc_id if row.doc_id >= 1500 else 0) for row in actual
    )
    assert max(tile_sizes) < 50 and sum(tile_sizes) < 6 * len(rows)


def test_heavily_duplicated_row_is_compared_once(spark, monkeypatch):
    rows = [(2, generate_text(1))] * 2000 + [
        (1, f"{generate_text(1)} and more"),
        (3, generate_text(3)),
    ]
    original_verify = near_dedup._verify
    text_counts = []

    def verify_spy(tiles, texts, similarity):
        text_counts.append(texts.count())
        return original_verify(tiles, texts, similarity)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    actual = (
        near_duplicate_groups(create_corpus(spark, rows))
        .groupBy("doc_id", "component_id")
        .count()
    )
    assert_rows_equal(actual, [(1, 1, 1), (2, 1, 2000), (3, 3, 1)])
    assert text_counts == [3]


def test_groups_and_deduplicates_edge_case_rows(spark):
    docs = with_conflicting_columns(create_corpus(spark, EDGE_CASE_ROWS))
    expected = [
        (i, len(shingles(text)), 6 if i == 7 else i, i != 7)
        for i, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(near_duplicate_groups(docs), expected)
    deduplicated_df = drop_near_duplicates(docs)
    actual = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        [row[:2] for row in actual], {row for row in EDGE_CASE_ROWS if row[0] != 7}
    )
    assert_extra_columns_preserved(actual)


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert near_duplicate_groups(create_corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at most 100"):
        SimilarityConfig(percent=101)


@pytest.mark.parametrize("size", [4, 40, 2000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    texts = [
        numbered_words(9000 * n, n_shingles + 4)
        for n in range(200)
        for n_shingles in (size, size * 3 // 4)
    ]
    sketches = compute_similarity_sketches(
        ShingleSets.of(pa.array([*texts, "one"]), 5), 128
    )
    assert (sketches != EMPTY_BIN).all()
    estimates = (sketches[0:-1:2] == sketches[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert estimates.std() < 1.15 * np.sqrt(0.75 * 0.25 / 128)
