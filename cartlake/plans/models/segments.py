"""Client segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, lit, log1p, stddev_pop

from cartlake.plans.clients.loyalty import compute_rfm_metrics, get_client_purchases
from cartlake.plans.shop import Shop
from cartlake.registry import job
from cartlake.sources.scratch import materialize

NUM_SEGMENTS = 5
RFM_COLUMNS = ("recency_days", "purchases", "usd")


@job
def client_segments(
    spark: SparkSession, data_dir: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster buyers into segments (five by default) using k-means on their RFM metrics.

    Metrics are log-transformed and standardized so that neither their units nor a few very large
    accounts dominate the clustering. Segment ids are arbitrary.
    """
    purchases = get_client_purchases(Shop(spark, data_dir)).filter(col("monto_dls") > 0)
    clients = materialize(compute_rfm_metrics(purchases))
    log_metrics = [log1p(name) for name in RFM_COLUMNS]
    num_clients, means, stddevs = clients.agg(
        count("*"), array(*map(avg, log_metrics)), array(*map(stddev_pop, log_metrics))
    ).first()
    if not num_clients:
        return clients.withColumn("segment", lit(0))
    z_scores = (
        (log_metric - mean) / stddev if stddev else lit(0.0)
        for log_metric, mean, stddev in zip(log_metrics, means, stddevs)
    )
    client_features = clients.withColumn("features", array_to_vector(array(*z_scores)))
    model = KMeans(
        k=segments, seed=1, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(client_features)
    return model.transform(client_features).drop("features")
