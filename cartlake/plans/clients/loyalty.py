"""Client loyalty metrics: RFM (recency, frequency, monetary) scores and cohort retention."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    lit,
    months_between,
    when,
)

from cartlake.functions.dates import date_to_epoch, month_label, utc_date, utc_month
from cartlake.functions.money import from_cents, money_sum, to_cents
from cartlake.operators.ordered import group_sum, scan_groups, sum_before
from cartlake.plans.shop import Shop, has_order_time
from cartlake.registry import job
from cartlake.sources.catalog import EXPORT_DATE
from cartlake.sources.scratch import materialize

NUM_SCORE_BUCKETS = 5


def get_client_purchases(shop: Shop) -> DataFrame:
    """Return the paid carts that have a client id and a valid order time."""
    carts = shop.paid_carts("id_cliente", "fecha_unix", "monto_dls")
    return carts.filter(col("id_cliente").isNotNull() & has_order_time())


def compute_rfm_metrics(purchases: DataFrame) -> DataFrame:
    """Compute `recency_days`, `purchases` and `usd` for each client as of the export date."""
    return (
        purchases.filter(col("fecha_unix") < date_to_epoch(EXPORT_DATE))
        .groupBy("id_cliente")
        .agg(
            datediff(lit(EXPORT_DATE), utc_date(F.max("fecha_unix"))).alias(
                "recency_days"
            ),
            count("*").alias("purchases"),
            coalesce(money_sum("monto_dls"), lit(0)).alias("usd"),
        )
    )


def _build_quantile_scores(
    clients: DataFrame, metrics: dict[str, Column]
) -> dict[str, Column]:
    """Build a score expression for each metric from the fraction of clients with a lower value.

    Only each bucket's lower bound is collected to the driver, so scoring avoids a skewed join on
    values that most clients share.
    """
    values = clients.select(
        *(metric.cast("double").alias(name) for name, metric in metrics.items())
    )
    unpivoted = values.unpivot([], list(metrics), "score", "merit")
    frequencies = unpivoted.groupBy("score", "merit").count()
    count_aggs = {"worse": sum_before("count"), "everyone": group_sum("count")}
    lower_bounds = (
        scan_groups(frequencies, ["score"], ["merit"], count_aggs)
        .groupBy(
            "score",
            expr(f"1 + {NUM_SCORE_BUCKETS} * worse DIV everyone").alias("grade"),
        )
        .agg(F.min("merit"))
    )
    scores = dict.fromkeys(metrics, lit(1))
    for name, score, lower_bound in sorted(lower_bounds.collect()):
        scores[name] = when(metrics[name] >= lower_bound, score).otherwise(scores[name])
    return scores


@job
def client_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value; ties share a score."""
    clients = materialize(
        compute_rfm_metrics(get_client_purchases(Shop(spark, data_dir)))
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("purchases"),
        "m_score": col("usd"),
    }
    return clients.withColumns(_build_quantile_scores(clients, metrics))


@job
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and spend for client cohorts defined by first purchase month."""
    # Aggregate to one row per client and month, so window partitions stay small for heavy buyers.
    monthly_activity = (
        get_client_purchases(Shop(spark, data_dir))
        .groupBy("id_cliente", utc_month("fecha_unix").alias("month"))
        .agg(F.sum(to_cents("monto_dls")).alias("cents"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("id_cliente")))
    )
    cohort_metrics = monthly_activity.groupBy(
        "cohort", months_between("month", "cohort").cast("int").alias("months_since")
    ).agg(count("*").alias("buyers"), from_cents(F.sum("cents")).alias("usd"))
    # Every client buys in their cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort"))
    return cohort_metrics.select(
        month_label("cohort").alias("cohort"),
        "months_since",
        "buyers",
        (col("buyers") / cohort_size).alias("retention"),
        "usd",
    )
