"""Tests for exact deduplication, covering both heavy hitters and low-frequency texts."""

from hashlib import sha256

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_corpus,
    with_conflicting_columns,
)
from tillsight.definitions import sql_definition
from tillsight.llm import queries
from tillsight.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    find_heavy_hitters,
)


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.exact_duplicates(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, sql_definition("exact_duplicates"))


def test_broadcasts_only_heavy_hitters_and_counts_all_texts_exactly(spark):
    text = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 100 = 1 THEN 'warm' ELSE string(id div 3) END"
    docs = spark.range(30_000, numPartitions=5).selectExpr(
        "id AS doc_id", f"{text} AS text"
    )
    heavy_hitters = find_heavy_hitters(docs.withColumnRenamed("text", "digest"))
    assert_rows_equal(heavy_hitters, [("hot", 29_997, 10_000), ("warm", 29_801, 200)])

    ids_by_text = {}
    for doc_id, content in docs.collect():
        ids_by_text.setdefault(content, []).append(doc_id)
    expected = [
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            sha256(content.encode()).hexdigest(),
        )
        for content, ids in ids_by_text.items()
        for doc_id in ids
    ]
    assert sorted(exact_duplicate_groups(docs).collect()) == sorted(expected)
    assert_rows_equal(
        drop_exact_duplicates(docs),
        [(ids[-1], text) for text, ids in ids_by_text.items()],
    )


def test_matches_text_exactly_and_treats_null_as_empty(spark):
    rows = [(1, "a"), (2, "A"), (3, "a "), (4, None), (5, ""), (None, "a")]
    rows += [(None, "b"), (None, "b"), (6, "c"), (7, "c"), (7, "c")]
    expected = [(1, 1, 2, True), (None, 1, 2, False), (2, 2, 1, True), (3, 3, 1, True)]
    expected += [
        (4, 5, 2, False),
        (5, 5, 2, True),
        (None, None, 2, True),
        (None, None, 2, False),
    ]
    expected += [(6, 7, 3, False), (7, 7, 3, True), (7, 7, 3, False)]
    result_df = exact_duplicate_groups(
        with_conflicting_columns(create_corpus(spark, rows))
    )
    assert_rows_equal(result_df.drop("text_sha256"), expected)


def test_deduplicates_edge_case_texts_and_preserves_columns(spark):
    docs = with_conflicting_columns(create_corpus(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_exact_duplicates(docs)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        [row[:1] for row in rows], zip([2, 3, 4, 5, 7, 8, None, -(2**63), 2**63 - 1])
    )
    assert_extra_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicate_groups(create_corpus(spark, [])).collect() == []
    assert drop_exact_duplicates(create_corpus(spark, [])).collect() == []
