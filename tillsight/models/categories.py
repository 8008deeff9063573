"""Sale category prediction from category frequencies by merchant, merchant category and subsector."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, greatest, lit, struct

from tillsight.operators.joins import lookup
from tillsight.operators.ranking import argmax
from tillsight.quality.rules import UNKNOWN_CATEGORY
from tillsight.storage.scratch import materialize

PREDICTORS = ("merchant_id", "merchant_category_id", "subsector_id")

# Pseudocount for other categories, which lowers the confidence of predictor values with few sales.
SMOOTHING = 2


@dataclass(frozen=True)
class CategoryModel:
    """Stores the most frequent category and its confidence for each value of each predictor column.

    The highest-confidence predictor determines a sale's category: the merchant if it has enough
    consistent history, otherwise its merchant category or subsector. If all three values are
    unseen, the model falls back to the most frequent category overall.
    """

    guesses: Mapping[str, DataFrame]
    fallback: str

    @classmethod
    def fit(cls, sales: DataFrame) -> CategoryModel:
        """Fit the model on sales with a non-null category."""
        labelled_df = sales.dropna(subset="category")
        counts_df = materialize(labelled_df.groupBy(*PREDICTORS, "category").count())

        def count_sales(*group_cols: str) -> DataFrame:
            return counts_df.groupBy(*group_cols, "category").agg(
                F.sum("count").alias("sales")
            )

        def build_lookup(predictor: str) -> DataFrame:
            confidence = F.max("sales") / (F.sum("sales") + SMOOTHING)
            category = argmax("category", col("sales"))
            prediction = struct(
                confidence.alias("confidence"), category.alias("category")
            )
            return (
                count_sales(predictor)
                .groupBy(predictor)
                .agg(prediction.alias(f"{predictor}_guess"))
            )

        most_frequent = count_sales().orderBy(desc("sales"), "category").first()
        fallback = most_frequent.category if most_frequent else UNKNOWN_CATEGORY
        return cls(
            {predictor: build_lookup(predictor) for predictor in PREDICTORS}, fallback
        )

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add ``predicted_category``, ignoring each sale's existing category."""
        joined_df = sales
        for predictor, lookup_df in self.guesses.items():
            joined_df = lookup(joined_df, lookup_df, predictor)
        best_category = greatest(*(f"{predictor}_guess" for predictor in self.guesses))[
            "category"
        ]
        prediction = coalesce(best_category, lit(self.fallback))
        return joined_df.select(*sales.columns, prediction.alias("predicted_category"))
