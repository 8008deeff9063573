"""Toxicity scoring and filtering with per-language thresholds.

A convolutional classifier is trained on a bounded sample of the labelled documents, using only
their text. All held-out labelled documents are then used to calibrate a threshold per language,
because score distributions vary with how well the model handles each language.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tillsight.llm.frames import materialize_for_join, unique_column_name, text_or_empty
from tillsight.llm.tasks import apply_text_udf
from tillsight.llm.text_cnn import TextCnnConfig, TextCnn
from tillsight.operators.literals import literal_table
from tillsight.storage.scratch import ScratchTable, materialize

# Thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for sampling, training and threshold calibration.

    The training sample is capped at ``sample_docs`` documents and ``sample_bytes`` of text per
    class. It excludes texts over ``longest_sample_bytes`` and a ``calibration_share`` holdout.
    Each language's threshold minimizes misclassifications plus a penalty of ``prior_mistakes`` per
    unit of distance from ``default_threshold``, so languages with few or no labels keep the default.
    """

    sample_docs: int = 6000
    sample_bytes: int = 24 << 20
    longest_sample_bytes: int = 1 << 20
    calibration_share: float = 0.15
    default_threshold: float = 0.7
    prior_mistakes: float = 10.0
    network: TextCnnConfig = TextCnnConfig()


STANDARD_SETTINGS = ToxicitySettings()


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = STANDARD_SETTINGS
) -> DataFrame:
    """Add a ``score`` in [0, 1], the ``threshold`` for the row's ``lang``, and a ``toxic`` flag.

    ``labels`` provides ``toxic`` (0 or 1) for a subset of ``doc_id`` values. Null labels are
    ignored, and conflicting labels resolve to 1. Nothing is flagged unless both classes have
    examples. Null and empty texts are scored normally, a null ``lang`` is treated as its own
    language, and rows are scored independently regardless of id. Empty input returns an empty
    DataFrame.
    """
    scored_df = _with_toxicity_prediction(docs, labels, settings, "score", "threshold")
    return scored_df.withColumn("toxic", col("score") >= col("threshold"))


def drop_toxic(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = STANDARD_SETTINGS
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` flags as toxic, preserving the input schema."""
    score_col = unique_column_name(docs, "score")
    threshold_col = unique_column_name(docs, "threshold")
    scored_df = _with_toxicity_prediction(
        docs, labels, settings, score_col, threshold_col
    )
    return scored_df.filter(col(score_col) < col(threshold_col)).drop(
        score_col, threshold_col
    )


def calibrate_language_thresholds(
    scored_df: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Grid-search the best ``threshold`` per ``lang`` from ``score``, ``label`` and ``weight``."""
    histogram_df = scored_df.groupBy(
        "lang", "label", floor(col("score") * THRESHOLD_STEPS).alias("reached")
    ).agg(F.sum("weight").alias("weight"))
    candidates_df = histogram_df.withColumn(
        "step", explode(lit(list(range(1, THRESHOLD_STEPS))))
    )
    is_misclassified = (col("reached") >= col("step")) != (col("label") == 1)
    errors_df = candidates_df.groupBy(
        "lang", (col("step") / THRESHOLD_STEPS).alias("threshold")
    ).agg(F.sum(col("weight") * is_misclassified.cast("int")).alias("mistakes"))
    penalty = (
        F.abs(col("threshold") - settings.default_threshold) * settings.prior_mistakes
    )
    best_threshold = min_by("threshold", struct(col("mistakes") + penalty, "threshold"))
    return errors_df.groupBy("lang").agg(best_threshold.alias("threshold"))


def _with_toxicity_prediction(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings,
    score_col: str,
    threshold_col: str,
) -> DataFrame:
    """Train and calibrate the model, then add ``score_col`` and ``threshold_col`` to ``docs``."""
    spark = docs.sparkSession
    doc_labels_df = materialize_for_join(
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean").cast("int")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample = _sample_training_data(docs, doc_labels_df, settings)
    train_texts = sample["text"].combine_chunks()
    train_labels = sample["label"].to_numpy()
    model = spark.sparkContext.broadcast(
        TextCnn(settings.network).fit(train_texts, train_labels)
    )

    def score_text() -> Column:
        return apply_text_udf(
            spark, lambda batch: pa.array(model.value.scores(batch)), "double"
        )

    train_ids_df = broadcast(spark.createDataFrame(sample.select(["doc_id"])))
    holdout_df = docs.select("doc_id", "text", "lang").join(
        train_ids_df, "doc_id", "left_anti"
    )
    scored_df = holdout_df.join(doc_labels_df, "doc_id").withColumns(
        {
            "score": score_text(),
            "weight": _class_weight(doc_labels_df, train_labels.tolist()),
        }
    )
    lang_col = unique_column_name(docs, "language")
    cutoff_col = unique_column_name(docs, "limit")
    thresholds_df = materialize(
        calibrate_language_thresholds(scored_df, settings).toDF(lang_col, cutoff_col)
    )
    return (
        docs.withColumn(score_col, score_text())
        .join(thresholds_df, col("lang").eqNullSafe(col(lang_col)), "left")
        .withColumn(
            threshold_col, coalesce(cutoff_col, lit(settings.default_threshold))
        )
        .drop(lang_col, cutoff_col)
    )


def _class_weight(doc_labels_df: DataFrame, train_labels: list[int]) -> Column:
    """Return class weights that correct the holdout for sampling bias, scaled to a minimum of 1.

    The bias arises because the training sample takes a larger fraction of the minority class.
    """
    class_counts = doc_labels_df.groupBy("label").count().collect()
    weights = {
        label: total / max(total - train_labels.count(label), 1)
        for label, total in class_counts
    }
    min_weight = min(weights.values(), default=1.0)
    return lit([weights.get(label, min_weight) / min_weight for label in (0, 1)])[
        col("label")
    ]


def _sample_training_data(
    docs: DataFrame, doc_labels_df: DataFrame, settings: ToxicitySettings
) -> pa.Table:
    """Sample untruncated texts from each class by ``doc_id`` hash, within the row and byte limits."""
    sample_key = pmod(xxhash64("doc_id"), lit(2**32)) / 2**32
    eligible_df = doc_labels_df.filter(sample_key >= settings.calibration_share)
    sort_keys = [sample_key, "doc_id"]
    non_toxic_df, toxic_df = (
        eligible_df.filter(col("label") == label)
        .orderBy(*sort_keys)
        .limit(settings.sample_docs)
        for label in (0, 1)
    )
    candidates_df = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(non_toxic_df.union(toxic_df)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    with ScratchTable(candidates_df) as scratch:
        sizes = scratch.rows.select(*sort_keys, "label", octet_length("text")).collect()
        remaining_bytes = [settings.sample_bytes] * 2
        selected_ids = []
        for _, doc_id, label, size in sorted(sizes):
            if size <= min(remaining_bytes[label], settings.longest_sample_bytes):
                remaining_bytes[label] -= size
                selected_ids.append((doc_id,))
        selected_ids_df = broadcast(
            literal_table(docs.sparkSession, selected_ids, "doc_id long")
        )
        sample = scratch.rows.join(selected_ids_df, "doc_id").toArrow()
    return sample.sort_by([("label", "ascending"), ("doc_id", "ascending")])
