"""Customer analytics: value scores, segments and identity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.operators.components import connected_components
from tidemart.operators.ranking import count_strictly_worse


def rfm_table(clv: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of every customer with a dated order."""
    dated = clv.where(F.col("last_order_date").isNotNull())
    latest = dated.agg(F.max(F.to_date("last_order_date")).alias("_asof"))
    return dated.crossJoin(latest).select(
        "customer_id",
        F.datediff(F.col("_asof"), F.to_date("last_order_date")).alias("recency_days"),
        F.col("total_orders").cast("bigint").alias("frequency"),
        F.coalesce(F.col("lifetime_revenue_usd"), F.lit(0)).cast("decimal(38,6)").alias("monetary"),
    )


def _score(w: str, n: str) -> F.Column:
    return (F.lit(1) + F.floor(F.lit(5) * F.col(w) / F.col(n))).cast("int")


def rfm_scores(clv: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5; ties share a score.

    A customer's score is 1 + floor(5 w / n), w being the number of customers with a
    strictly worse value, so the scores are exact quintiles of the customer base.
    """
    t = rfm_table(clv).checkpoint()
    t = count_strictly_worse(t, "recency_days", "_wr", worse="higher")
    t = count_strictly_worse(t, "frequency", "_wf", worse="lower")
    t = count_strictly_worse(t, "monetary", "_wm", worse="lower")
    scored = t.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        _score("_wr", "_wr_n").alias("r_score"),
        _score("_wf", "_wf_n").alias("f_score"),
        _score("_wm", "_wm_n").alias("m_score"),
    )
    return scored.withColumn("rfm", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")))


def rfm_kmeans_segments(clv: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Customer segments from k-means on standardised recency, frequency and log monetary value.

    Segments are numbered from 0 by descending mean monetary value of their members,
    so segment 0 is always the most valuable group.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    t = rfm_table(clv).withColumn("_log_monetary", F.log1p(F.col("monetary").cast("double")))
    t = t.withColumn("_recency", F.col("recency_days").cast("double")).withColumn("_frequency", F.col("frequency").cast("double"))
    # k-means makes one pass per iteration; cut the lineage so each pass reads stored rows.
    t = t.checkpoint()
    if t.isEmpty():
        return t.select("customer_id", F.lit(0).alias("segment"), "recency_days", "frequency", "monetary")
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_recency", "_frequency", "_log_monetary"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="_cluster"),
        ]
    )
    assigned = pipe.fit(t).transform(t)
    order = assigned.groupBy("_cluster").agg(F.avg(F.col("monetary").cast("double")).alias("_mean_value"))
    from pyspark.sql import Window

    # one row per cluster: k rows
    order = order.withColumn("segment", (F.row_number().over(Window.orderBy(F.col("_mean_value").desc(), "_cluster")) - 1).cast("int"))
    return assigned.join(F.broadcast(order.select("_cluster", "segment")), "_cluster").select(
        "customer_id", "segment", "recency_days", "frequency", "monetary"
    )


def identity_links(customers: DataFrame) -> DataFrame:
    """(customer_id, token) pairs for every usable email and phone of a customer."""
    email = customers.where(~F.col("is_email_missing")).select(
        "customer_id", F.concat(F.lit("email:"), F.col("email")).alias("token")
    )
    phone = customers.where(~F.col("is_phone_missing")).select(
        "customer_id", F.concat(F.lit("phone:"), F.col("phone")).alias("token")
    )
    return email.unionByName(phone).distinct()


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Connected groups of customers linked by a shared email or phone.

    Each token links its customers to the smallest of them, so an email shared by a huge
    number of customers costs one link per customer, and the groups are the connected
    components of those links, however long a chain is.
    """
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    tokens = identity_links(customers)
    first = tokens.groupBy("token").agg(F.min("customer_id").alias("_first"))
    groups = connected_components(tokens.join(first, "token").select("customer_id", "_first"), "customer_id", "_first")
    labels = ids.join(groups, ids.customer_id == groups.node, "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("cluster_id")
    )
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")
