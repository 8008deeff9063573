"""Tests for the toxicity classifier: gradients, held-out accuracy and threshold calibration."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal, fetch_rows
from tests.conftest import get_test_data_dir
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_corpus,
    generate_text,
    with_conflicting_columns,
)
from tillsight.llm import queries, text_cnn, toxicity
from tillsight.llm.text_cnn import TextCnnConfig, TextCnn
from tillsight.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    calibrate_language_thresholds,
    score_toxicity,
)
from tillsight.operators.literals import literal_table

# A made-up insult.
TOXIC_WORD = "grumblewort"
SMALL_MODEL_SETTINGS = ToxicitySettings(
    network=TextCnnConfig(hash_buckets=1 << 16, steps=200)
)


def generate_training_rows(count: int = 200) -> list[tuple]:
    """Generate (doc_id, text, label) rows where every fourth row is toxic."""
    doc_ids = range(1000, 1000 + count)
    return [
        (n, f"{generate_text(n)} {TOXIC_WORD * (n % 4 == 0)}", int(n % 4 == 0))
        for n in doc_ids
    ]


def label_table(spark, rows):
    return literal_table(spark, rows, "doc_id long, toxic int")


def test_gradients_match_finite_differences():
    model = TextCnn(TextCnnConfig(hash_buckets=50, dimensions=3))
    rng = np.random.default_rng(1)
    params = [model.filters, model.filter_bias, model.output, model.output_bias]
    for param in (*params[1:], model.embeddings[1:]):
        param[:] = rng.normal(0, 0.5, param.shape)
    texts = ["ka lo mi ren", "", "tu ka"]
    labels = np.array([1, 0, 0])
    features = model._features(pa.array(" ".join(texts).split()))
    dense_grads, row_indices, row_grads = model.gradients(
        np.split(features, [4, 4]), labels
    )
    embedding_grads = np.zeros(model.embeddings.shape)
    embedding_grads[row_indices] = row_grads

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.scores(pa.array(texts)))).mean()

    for param, gradient in zip(
        [*params, model.embeddings], [*dense_grads, embedding_grads]
    ):
        perturbation = rng.normal(0, 1e-4, param.shape) * (param != 0)
        baseline_loss = compute_loss()
        param += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=0.05
        )


def test_wider_filters_learn_order_dependent_phrase():
    def generate_examples(seeds: range) -> tuple[pa.Array, np.ndarray]:
        phrases = ["plum you", "you plum"]
        texts = [
            f"{generate_text(n, 4)} {phrases[n % 2]} {generate_text(-n - 9999, 4)}"
            for n in seeds
        ]
        return pa.array(texts), np.array(seeds) % 2

    model = TextCnn(TextCnnConfig()).fit(*generate_examples(range(2000)))
    texts, labels = generate_examples(range(5000, 5200))
    assert ((model.scores(texts) > 0.5) == labels).mean() > 0.9


def test_scores_are_independent_of_batching_and_chunk_size(monkeypatch):
    _, texts, labels = zip(*generate_training_rows())
    model = TextCnn(SMALL_MODEL_SETTINGS.network).fit(pa.array(texts), np.array(labels))
    unbatched_scores = [model.scores(pa.array([text]))[0] for text in ("", *texts[:20])]
    monkeypatch.setattr(text_cnn, "STRETCH", 7)
    assert model.scores(pa.array(["", *texts[:20]])) == pytest.approx(
        unbatched_scores, abs=1e-5
    )


def test_long_training_texts_reduce_batch_size(monkeypatch):
    model = TextCnn(TextCnnConfig(steps=3))
    batch_labels = []

    def gradients_spy(texts, labels):
        batch_labels.append(labels.tolist())
        return TextCnn.gradients(model, texts, labels)

    monkeypatch.setattr(model, "gradients", gradients_spy)
    model.fit(
        pa.array([generate_text(1, 30_000), generate_text(2, 30_000)]), np.array([0, 1])
    )
    assert batch_labels == [[0, 1]] * 3


def test_query_is_accurate_on_held_out_labels(spark):
    # Smaller datasets have too few held-out labels to distinguish a 2% false positive rate from 0%.
    data_dir = get_test_data_dir("sf0.1")
    labels = dict(fetch_rows(data_dir, "SELECT doc_id, toxic FROM labels"))
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert len(rows) == queries.read_corpus_table(spark, data_dir, "documents").count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    clean_predictions, toxic_predictions = (
        [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(toxic_predictions) >= 0.85 and np.mean(clean_predictions) <= 0.02


def test_keeps_edge_case_rows_and_detects_toxic_word_in_long_text(spark):
    long_toxic_row = (
        20,
        f"{generate_text(20, 40_000)} {TOXIC_WORD.upper()}! {generate_text(21)}",
    )
    rows = [row[:2] for row in generate_training_rows()] + EDGE_CASE_ROWS
    labels = [row[::2] for row in generate_training_rows()] + [
        (1000, 0),
        (1001, None),
        (None, 1),
        (-5, 1),
    ]
    docs = with_conflicting_columns(
        create_corpus(spark, [*rows, long_toxic_row])
    ).selectExpr("*", "0 AS score")
    filtered_df = drop_toxic(docs, label_table(spark, labels), SMALL_MODEL_SETTINGS)
    actual = filtered_df.collect()
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        [row[:2] for row in actual],
        [row for row in rows if TOXIC_WORD not in (row[1] or "")],
    )
    assert_extra_columns_preserved(actual)


@pytest.mark.parametrize("labels", [[], [(6, 1)]], ids=["no labels", "one class"])
def test_flags_no_documents_when_label_class_is_missing(spark, labels):
    actual = score_toxicity(
        create_corpus(spark, EDGE_CASE_ROWS),
        label_table(spark, labels),
        SMALL_MODEL_SETTINGS,
    )
    assert_rows_equal(
        actual.select("threshold", "toxic"), [(0.7, False)] * len(EDGE_CASE_ROWS)
    )


def test_handles_empty_input(spark):
    assert (
        drop_toxic(
            create_corpus(spark, []), label_table(spark, [(1, 1)]), SMALL_MODEL_SETTINGS
        ).collect()
        == []
    )


def test_training_sample_respects_document_and_byte_limits(spark):
    rows = generate_training_rows()
    docs = create_corpus(spark, [row[:2] for row in rows * 2])
    labels_df = literal_table(
        spark, [row[::2] for row in rows], "doc_id long, label int"
    )
    count_limited_sample = toxicity._sample_training_data(
        docs, labels_df, ToxicitySettings(sample_docs=9)
    )
    assert count_limited_sample["label"].to_pylist() == [0] * 9 + [1] * 9
    weights_df = labels_df.select(
        "label", toxicity._class_weight(labels_df, [0] * 30 + [1] * 30)
    )
    assert_rows_equal(weights_df.distinct(), [(0, 1.0), (1, 2.0)])
    byte_limited_sample = toxicity._sample_training_data(
        docs, labels_df, ToxicitySettings(sample_bytes=2000)
    )
    assert (
        3000
        < sum(len(text.encode()) for text in byte_limited_sample["text"].to_pylist())
        <= 4000
    )


def test_calibrates_threshold_per_language(spark):
    rng = Random(7)
    score_bounds = {"meek": (0.1, 0.305), "loud": (0.845, 0.95), None: (0.2, 0.9)}
    rows = [
        (lang, label, rng.choice([bounds[label], float(label)]))
        for lang, bounds in score_bounds.items()
        for label in (0, 1) * 30
    ]
    scored_df = literal_table(
        spark, [*rows, ("rare", 1, 0.2)], "lang string, label int, score double"
    )
    expected = [("meek", 0.3), ("loud", 0.85), (None, 0.7), ("rare", 0.7)]
    actual = calibrate_language_thresholds(
        scored_df.selectExpr("*", "1 AS weight"), ToxicitySettings()
    )
    assert_rows_equal(actual, expected)
