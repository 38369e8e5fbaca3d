"""Audit change feed deliveries for volume, duplicates and late-arriving changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, struct

from cartlake.operators.frames import union_all
from cartlake.plans.changes.feed import VERSION_COLUMNS
from cartlake.registry import job
from cartlake.sources.catalog import CART_CHANGES, CLIENT_CHANGES
from cartlake.sources.tables import read_tables


@job
def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct changes and distinct ids per feed and delivery.

    `stale_ids` counts the ids that already had a newer change in an earlier delivery. These are
    the ids that a last-write-wins merge in delivery order would corrupt.
    """
    changes = union_all(
        df.select(lit(feed.name).alias("feed"), "lote", "id", *VERSION_COLUMNS)
        for feed, df in read_tables(
            spark, data_dir, [CART_CHANGES, CLIENT_CHANGES]
        ).items()
    )
    id_stats = changes.groupBy("feed", "id", "lote").agg(
        count("*").alias("n_rows"),
        count_distinct("id_novedad").alias("changes"),
        F.max(struct(*VERSION_COLUMNS)).alias("last"),
    )
    # After aggregation each id has one row per delivery, regardless of how often it changes.
    window = Window.partitionBy("feed", "id").orderBy("lote")
    max_prior_version = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        id_stats.withColumn("stale", max_prior_version > col("last"))
        .groupBy("feed", "lote")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("changes").alias("changes"),
            count("*").alias("ids"),
            count_if("stale").alias("stale_ids"),
        )
    )
