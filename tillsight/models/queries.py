"""Named queries that fit a model and apply it. Each takes a session and a data directory.

Queries with a ``cutoff`` train only on payments before it, so later payments in the result form a
holdout set.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tillsight.analytics.tally import aggregate_sales
from tillsight.functions.clock import midnight
from tillsight.models.categories import PREDICTORS, CategoryModel
from tillsight.models.denials import DenialModel
from tillsight.models.forecast import forecast_city_sales
from tillsight.models.recommendations import recommend
from tillsight.models.segments import segment_merchants
from tillsight.models.uplift import estimate_volume_uplift
from tillsight.quality.rules import BUSINESS_KEY, STANDARD_RULES
from tillsight.quality.sales import distinct_sales, payment_attempts, select_sales
from tillsight.sources.readers import DataDirectory
from tillsight.storage.scratch import materialize

# The default holdout is the last quarter of the history, or the last four weeks for the forecast.
TRAINING_CUTOFF = date(2023, 10, 1)
FORECAST_CUTOFF = date(2023, 12, 4)


def denial_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return payments on or after the cutoff with their denial probability and actual outcome."""
    attempts = payment_attempts(DataDirectory(spark, data_dir).transactions)
    is_training = col("purchase_date") < midnight(cutoff)
    return DenialModel.fit(attempts.filter(is_training)).score(
        attempts.filter(~is_training)
    )


def missing_category_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict categories for uncategorized sales and for all sales on or after the cutoff."""
    sales = distinct_sales(DataDirectory(spark, data_dir).transactions)
    sales = materialize(
        sales.select(*dict.fromkeys((*BUSINESS_KEY, *PREDICTORS)), "category")
    )
    is_training = (col("purchase_date") < midnight(cutoff)) & isnotnull("category")
    predictions = CategoryModel.fit(sales.filter(is_training)).predict(
        sales.filter(~is_training)
    )
    actual = col("category").alias("actual_category")
    return predictions.select(*BUSINESS_KEY, actual, "predicted_category")


def merchant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster merchants into six segments by volume, ticket size, installment and evening share."""
    return segment_merchants(select_sales(DataDirectory(spark, data_dir).transactions))


def city_sales_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast daily sales counts per city for the four weeks starting at the cutoff."""
    return forecast_city_sales(
        aggregate_sales(DataDirectory(spark, data_dir).transactions), cutoff
    )


def merchant_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten merchants per customer, excluding those visited before the cutoff."""
    is_training = STANDARD_RULES.is_sale() & (col("purchase_date") < midnight(cutoff))
    return recommend(DataDirectory(spark, data_dir).transactions.filter(is_training))


def installment_volume_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate whether the revenue uplift from accepting installments covers default losses."""
    data = DataDirectory(spark, data_dir)
    return estimate_volume_uplift(
        aggregate_sales(data.store_card, "subsector_id"), data.installment_terms
    )
