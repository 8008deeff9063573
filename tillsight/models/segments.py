"""Merchant segmentation by k-means clustering on sales features."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    hour,
    lit,
    log,
    stddev_pop,
    when,
)

from tillsight.analytics.installments import is_installment_plan
from tillsight.functions.money import money_mean, money_sum
from tillsight.session import map_concurrently
from tillsight.storage.scratch import ScratchTable

EVENING_HOUR = 18


def segment_merchants(
    sales: DataFrame, segments: int = 6, starts: int = 3
) -> DataFrame:
    """Return each merchant id with its sales profile and assigned ``segment``.

    The features are log volume, log average ticket, and the shares of installment and evening
    sales, all standardized. K-means can converge to a local optimum, so ``starts`` seeded models
    are fitted concurrently and the one with the lowest training cost is used.
    """
    count = F.count("*")
    profiles = sales.groupBy("merchant_id").agg(
        count.alias("sales_count"),
        money_mean(money_sum("purchase_amount"), count).alias("avg_ticket"),
        (count_if(is_installment_plan()) / count).alias("plan_share"),
        (count_if(hour("purchase_date") >= EVENING_HOUR) / count).alias(
            "evening_share"
        ),
    )
    features = {
        "volume": log("sales_count"),
        "ticket": log("avg_ticket"),
        "plans": col("plan_share"),
        "evening": col("evening_share"),
    }
    staged = ScratchTable(
        profiles,
        **{f"{name}_mean": avg(feature) for name, feature in features.items()},
        **{
            f"{name}_spread": when(F.min(feature) < F.max(feature), stddev_pop(feature))
            for name, feature in features.items()
        },
    )
    scaled_features = [
        (feature - staged.metrics[f"{name}_mean"]) / stddev
        for name, feature in features.items()
        if (stddev := staged.metrics[f"{name}_spread"])
    ]
    if not scaled_features:
        return staged.rows.withColumn("segment", lit(0))
    features_df = staged.rows.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )

    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
        )
        return k_means.fit(features_df)

    models = map_concurrently(sales.sparkSession, fit, range(starts)).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
