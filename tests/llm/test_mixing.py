"""Tests for raking to multiple target marginals and sampling with the resulting probabilities."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, isnull, when
from pytest import approx

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.plans import NO_BROADCAST, checking_writes, configured
from tillsight.llm import mixing, queries
from tillsight.llm.mixing import (
    MixingConfig,
    TemperatureWeighting,
    mix_documents,
    mixing_decisions,
    rake,
)
from tillsight.llm.topics import length_and_topic
from tillsight.operators.literals import literal_table


@pytest.fixture(scope="module")
def outline(spark):
    """Document metadata where one source has most of the tokens and a much higher English share."""
    rng, rows = Random(6), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "news", None], [70, 15, 10, 5])[0]
        lang = "en" if rng.random() < (0.8 if source == "web" else 0.4) else "fr"
        rows.append((doc_id, source, lang, rng.choice("xxy"), rng.randint(1, 99)))
    schema = "doc_id long, source string, lang string, topic string, n long"
    return literal_table(spark, rows, schema)


def sum_tokens_by(
    rows: list, column: str, weight_col: str | None = None, tokens: str = "n"
) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[column]] += row[tokens] * (row[weight_col] if weight_col else 1)
    return totals


def normalize_weights(weights: dict) -> dict:
    return {value: weight / sum(weights.values()) for value, weight in weights.items()}


def test_expected_and_sampled_marginals_match_targets(outline):
    targets = {
        "source": {"web": 2, "books": 1, "news": 1, None: 0},
        "lang": {"en": 1, "fr": 1},
        "topic": {"x": 3, "y": 2},
    }
    rows = mixing_decisions(
        outline, MixingConfig(targets, keep_share=0.25), "n"
    ).collect()
    for column, weights in targets.items():
        expected_tokens = sum_tokens_by(rows, column, "probability")
        assert normalize_weights(expected_tokens) == approx(
            normalize_weights(weights), abs=1e-5
        )
        assert expected_tokens.total() == approx(
            0.25 * sum_tokens_by(rows, column).total()
        )
        assert normalize_weights(sum_tokens_by(rows, column, "selected")) == approx(
            normalize_weights(weights), abs=0.02
        )


def test_class_smaller_than_its_target_is_fully_sampled(outline):
    config = MixingConfig(
        {"source": {"web": 1, "news": 1, "absent": 1}}, keep_share=0.5
    )
    rows = mixing_decisions(outline, config, "n").collect()
    available_tokens = sum_tokens_by(rows, "source")
    expected_tokens = sum_tokens_by(rows, "source", "probability")
    assert (expected_tokens["news"], expected_tokens.total()) == approx(
        (available_tokens["news"], available_tokens.total() / 2)
    )


def test_temperature_weighting_assigns_share_to_each_value_including_null(outline):
    rows = mixing_decisions(
        outline, MixingConfig({"source": TemperatureWeighting(0)}, 0.1), "n"
    ).collect()
    assert [
        *normalize_weights(sum_tokens_by(rows, "source", "probability")).values()
    ] == approx([0.25] * 4)
    assert len({row.probability for row in rows}) == 4


def test_meets_targets_for_high_cardinality_skewed_sources(spark):
    df = spark.range(4000).selectExpr(
        *(
            "id AS doc_id",
            "nullif(id % 1000, 999) AS source",
            "if(id < 1000, 'fr', 'en') AS lang",
        ),
        *("'x' AS topic", "if(id % 1000 < 500, 250000, 2500) AS n"),
    )
    actual = mixing_decisions(df, queries.BALANCED_MIX, "n").collect()
    expected = dict.fromkeys(range(500), 596_000) | dict.fromkeys(
        [*range(500, 999), None], 10_000
    )
    assert sum_tokens_by(actual, "source", "probability") == approx(expected)
    assert all(row.selected for row in actual if row.n == 2500)


def test_distributed_raking_matches_in_memory_raking(spark, outline, monkeypatch):
    topic = when(col("doc_id") % 9 > 0, col("topic")).when(isnull("source"), "x")
    df = with_conflicting_columns(outline.withColumn("theme", topic))
    config = MixingConfig(
        {"source": TemperatureWeighting(0), "theme": {"x": 3, "y": 2, "absent": 1}},
        0.25,
    )
    expected = dict(
        mixing_decisions(df, config, "n").select("doc_id", "probability").collect()
    )
    monkeypatch.setattr(mixing, "CELLS_IN_MEMORY", 0)
    with configured(spark, NO_BROADCAST), checking_writes():
        actual = mixing_decisions(df, config, "n").collect()
    assert {row.doc_id: row.probability for row in actual} == approx(expected, abs=1e-9)
    assert len(actual) == len(expected) and {0, 1} < set(expected.values())
    assert_extra_columns_preserved(actual)


def test_preserves_columns_with_high_cardinality_sources(spark):
    rows = [(n, generate_text(n, 3), None, str(n)) for n in range(1500)]
    docs = with_conflicting_columns(create_corpus(spark, rows))
    sampled_df = mix_documents(
        docs,
        MixingConfig(
            {"source": TemperatureWeighting(0), "topic": TemperatureWeighting(1)},
            keep_share=1,
        ),
    )
    assert sampled_df.columns == docs.columns
    assert_rows_equal(sampled_df, docs.collect())


def test_raking_preserves_odds_ratio_and_logs_infeasible_targets(caplog):
    classes = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])
    tokens = np.array([900, 100, 100, 100])
    row_factors, column_factors = np.exp(
        rake(classes, tokens, [np.array([40, 40])] * 2)
    )
    assert tokens * row_factors[classes[0]] * column_factors[classes[1]] == approx(
        [30, 10, 10, 30], abs=1e-3
    )
    assert not caplog.records

    row_factors, column_factors = rake(
        classes[:, ::3], tokens[::3], [np.array([60, 20]), np.array([20, 60])]
    )
    assert tokens[::3] * np.exp(row_factors + column_factors) == approx([60, 20])
    assert "cannot all be met" in caplog.text


def test_query_meets_temperature_weighted_targets(spark, sample_dir):
    rows = queries.source_mixture(spark, sample_dir).collect()
    assert (
        len(rows) == queries.read_corpus_table(spark, sample_dir, "documents").count()
    )
    for column, target in queries.BALANCED_MIX.targets.items():
        word_counts = sum_tokens_by(rows, column, tokens="n_words")
        target_shares = normalize_weights(
            {value: n_words**target.exponent for value, n_words in word_counts.items()}
        )
        assert normalize_weights(
            sum_tokens_by(rows, column, "probability", "n_words")
        ) == approx(target_shares, abs=1e-5)


def test_assigns_topic_by_keyword_frequency(spark):
    texts = ["Copyright: API, api!", "license/server", "nothing here", None]
    actual = create_corpus(spark, enumerate(texts)).select(
        length_and_topic(spark).alias("profile")
    )
    expected = [(3, "technical"), (2, "legal"), (2, "general"), (0, "general")]
    assert_rows_equal(actual.select("profile.*"), expected)


def test_samples_by_document_topic_regardless_of_partitioning(spark):
    rows = [
        (n, f"{generate_text(n, 9)} {'copyright' if n % 10 else 'server'}")
        for n in range(1000)
    ]
    docs = with_conflicting_columns(create_corpus(spark, rows))
    config = MixingConfig({"topic": {"legal": 1, "technical": 1}}, keep_share=0.2)
    actual = mix_documents(docs, config).collect()
    assert (
        sum(row.doc_id % 10 == 0 for row in actual) == 100 and 170 < len(actual) < 230
    )
    assert_extra_columns_preserved(actual)
    assert_rows_equal(mix_documents(docs.repartition(7), config), actual)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "wordless", "none"]
)
def test_noop_config_keeps_all_rows(spark, rows):
    noop_config = MixingConfig(
        dict.fromkeys(["source", "lang", "topic"], TemperatureWeighting(1)),
        keep_share=1,
    )
    assert_rows_equal(
        mix_documents(create_corpus(spark, rows), noop_config).select("doc_id", "text"),
        rows,
    )


@pytest.mark.parametrize(
    "arguments", [({}, 1), ({"lang": {"en": -1}}, 1), ({"lang": {}}, 0)]
)
def test_rejects_invalid_config(arguments):
    with pytest.raises(ValueError):
        MixingConfig(*arguments)
