"""Graph analytics on merchants linked by ownership, shared customers and customer transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, trim

from tillsight.operators.components import connected_components
from tillsight.operators.joins import lookup
from tillsight.operators.overlap import top_overlaps
from tillsight.operators.pagerank import pagerank
from tillsight.operators.timeline import consecutive_pairs
from tillsight.storage.scratch import ScratchTable


def identity_clusters(merchants: DataFrame) -> DataFrame:
    """Cluster merchant IDs into businesses using connected components on owner group and name.

    Names are trimmed and matched case-insensitively. IDs that share an attribute are linked to the
    minimum ID rather than pairwise, so a large owner group adds only one edge per merchant.
    """
    valid_merchants = merchants.dropna(subset="merchant_id")
    attributes = (
        valid_merchants.select(
            "merchant_id",
            col("merchant_group_id").alias("owner"),
            lower(trim("merchant_name")).alias("name"),
        )
        .unpivot("merchant_id", ["owner", "name"], "kind", "trait")
        .filter(col("trait") != "")
    )
    representatives = (
        attributes.groupBy("trait", "kind")
        .agg(F.min("merchant_id").alias("anchor"), F.count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = lookup(attributes, representatives, ["trait", "kind"], "inner")
    components = connected_components(edges, "merchant_id", "anchor").toDF(
        "merchant_id", "cluster_id"
    )

    cluster_sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    cluster_members = (
        valid_merchants.select("merchant_id")
        .distinct()
        .join(components, "merchant_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "merchant_id"))
    )
    return (
        lookup(cluster_members, cluster_sizes, "cluster_id")
        .fillna(1, subset="cluster_size")
        .select("merchant_id", "cluster_id", "cluster_size")
    )


def shared_customers(sales: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` other merchants by shared customers for each merchant ID.

    Duplicates do not affect the result, so ``sales`` needs no deduplication.
    """
    merchant_customers = (
        sales.select("merchant_id", "customer_id")
        .dropna()
        .distinct()
        .toDF("id", "member")
    )
    return top_overlaps(merchant_customers, count).toDF(
        "merchant_id", "other_merchant_id", "position", "shared_customers", "overlap"
    )


def flow_rank(sales: DataFrame) -> DataFrame:
    """Compute PageRank over customer transitions between merchant IDs.

    Duplicates do not affect the result, so ``sales`` needs no deduplication.
    """
    customer_sales = sales.dropna(subset="customer_id")
    edges = (
        consecutive_pairs(
            customer_sales, ["customer_id"], "purchase_date", "merchant_id"
        )
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    nodes = sales.select(col("merchant_id").alias("node"))
    with ScratchTable(edges) as edge_table:
        return pagerank(nodes, edge_table.rows).toDF("merchant_id", "moves_in", "score")
