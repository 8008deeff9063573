"""Logistic regression model for the probability that a payment is denied.

Features are limited to what is known at authorization time: amount, installment plan, hour,
channel, and the card's and merchant's denial rates in the training period. The solver makes many
passes over the data, so features are first quantized to a grid and aggregated into weighted
examples. Training cost is then bounded by the grid size rather than the number of payments.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    count_if,
    exp,
    lit,
    log,
    log1p,
    rint,
    sin,
    when,
)

from tillsight.operators.joins import lookup
from tillsight.session import map_concurrently
from tillsight.storage.scratch import ScratchTable, materialize

ENTITY_COLUMNS = ("customer_id", "merchant_id")
ONLINE_CITY_ID = -1
MAX_VALID_INSTALLMENTS = 48

# Pseudo-count used to smooth each entity's denial rate towards the base rate.
PRIOR_ATTEMPTS = 25
# Keeps predicted probabilities away from 0 and 1.
MIN_PROBABILITY = 1e-4
# Training features are rounded to multiples of this.
GRID_STEP = 0.5


def _features(base_rate: float, leave_out_own: bool) -> list[Column]:
    """Build the feature columns. Set ``leave_out_own`` in training to avoid target leakage."""
    installments = col("installments")
    hour = F.hour("purchase_date")
    is_installment = installments.between(2, MAX_VALID_INSTALLMENTS)
    hour_angle = hour * (2 * math.pi / 24)
    features = [
        log1p(F.abs("purchase_amount")),
        is_installment,
        when(is_installment, log(installments)),
        col("city_id") == ONLINE_CITY_ID,
        hour < 5,
        sin(hour_angle),
        cos(hour_angle),
    ]
    for party in ENTITY_COLUMNS:
        attempts = col(f"{party}_attempts")
        denials = col(f"{party}_denials")
        if leave_out_own:
            attempts = attempts - 1
            denials = denials - col("is_denied").cast("int")
        smoothed_rate = (denials + PRIOR_ATTEMPTS * base_rate) / (
            attempts + PRIOR_ATTEMPTS
        )
        features.append(log(smoothed_rate / (1 - smoothed_rate)) - _log_odds(base_rate))
    return [coalesce(feature.cast("double"), lit(0.0)) for feature in features]


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _aggregate_denial_stats(attempts: DataFrame, party: str) -> DataFrame:
    """Count attempts and denials per ``party``, the customer or merchant id column."""
    return materialize(
        attempts.groupBy(party).agg(
            count("*").alias(f"{party}_attempts"),
            count_if("is_denied").alias(f"{party}_denials"),
        )
    )


def _build_training_examples(attempts: DataFrame, base_rate: float) -> DataFrame:
    """Return the ``count`` of attempts per ``label`` and quantized ``features`` vector."""
    quantized = [
        (rint(feature / GRID_STEP) * GRID_STEP).alias(f"x{index}")
        for index, feature in enumerate(_features(base_rate, leave_out_own=True))
    ]
    counts = attempts.groupBy(
        *quantized, col("is_denied").cast("double").alias("label")
    ).count()
    features = array_to_vector(array(*counts.columns[: len(quantized)]))
    return counts.select(features.alias("features"), "label", "count")


def _with_denial_stats(
    attempts: DataFrame, denial_stats: Mapping[str, DataFrame]
) -> DataFrame:
    for party, stats in denial_stats.items():
        attempts = lookup(attempts, stats, party)
    return attempts


@dataclass(frozen=True)
class DenialModel:
    """A fitted denial model. Per-card and per-merchant stats stay distributed in ``records``."""

    base_rate: float
    records: Mapping[str, DataFrame]
    intercept: float
    weights: Sequence[float] = ()

    @classmethod
    def fit(cls, attempts: DataFrame) -> DenialModel:
        """Fit on the ``is_denied`` label. Fall back to the base rate if either class is missing."""
        staged = ScratchTable(attempts, total=count("*"), denials=count_if("is_denied"))
        total = staged.metrics["total"]
        denials = staged.metrics["denials"]
        base_rate = (denials + 1) / (total + 2)
        with staged:
            if denials in (0, total):
                return cls(base_rate, {}, _log_odds(base_rate))
            stats = map_concurrently(
                attempts.sparkSession,
                partial(_aggregate_denial_stats, staged.rows),
                ENTITY_COLUMNS,
            )
            examples = ScratchTable(
                _build_training_examples(
                    _with_denial_stats(staged.rows, stats), base_rate
                )
            )
        with examples:
            regression = LogisticRegression(
                regParam=1 / total, tol=1e-4, weightCol="count"
            )
            model = regression.fit(examples.rows)
        return cls(
            base_rate, stats, model.intercept, model.coefficients.toArray().tolist()
        )

    def score(self, attempts: DataFrame) -> DataFrame:
        """Add the denial ``probability``. Unseen cards and merchants default to the base rate."""
        log_odds = lit(self.intercept)
        for weight, feature in zip(
            self.weights, _features(self.base_rate, leave_out_own=False)
        ):
            log_odds += weight * feature
        probability = 1 / (1 + exp(-log_odds))
        bounded_probability = MIN_PROBABILITY + (1 - 2 * MIN_PROBABILITY) * probability
        enriched = _with_denial_stats(attempts, self.records)
        return enriched.select(
            *attempts.columns, bounded_probability.alias("probability")
        )
