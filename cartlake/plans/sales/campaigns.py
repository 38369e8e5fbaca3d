"""Campaign performance, buyer demographics and client acquisition value."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from cartlake.functions.money import from_cents, money_sum, to_cents
from cartlake.functions.text import upper_trimmed
from cartlake.plans.shop import Shop, has_order_time
from cartlake.registry import job
from cartlake.sources.catalog import CAMPAIGNS, CLIENTS

# Valid sex codes; any other value is treated as unknown.
SEXES = ("F", "M", "X")


@job
def campaign_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion, buyers, revenue and revenue per contact for each campaign.

    Campaigns with no carts are included.
    """
    shop = Shop(spark, data_dir)
    carts = shop.with_paid(
        shop.carts("id_campania", "id_cliente", "estado_pago", "monto_dls")
    )
    is_paid = col("paid")
    metrics = carts.groupBy("id_campania").agg(
        count("*").alias("carts"),
        count_if(is_paid).alias("paid_carts"),
        count_distinct(when(is_paid, col("id_cliente"))).alias("buyers"),
        money_sum(when(is_paid, col("monto_dls"))).alias("usd"),
    )
    contacts = when(col("contacts") > 0, col("contacts"))
    return (
        shop.labels(CAMPAIGNS, campania="campania", contacts="dbsize")
        .join(metrics, "id_campania", "left")
        .withColumn("conversion", col("paid_carts") / col("carts"))
        .withColumn("usd_per_contact", col("usd") / contacts)
        .fillna(0, subset=["carts", "paid_carts", "buyers"])
        .drop("contacts")
    )


@job
def campaign_acquisition_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each client's first and repeat purchases to the campaign of their first purchase."""
    purchases = (
        Shop(spark, data_dir)
        .paid_carts(
            "id_cliente",
            "id_campania",
            "fecha_unix",
            to_cents("monto_dls").alias("cents"),
        )
        .filter(col("id_cliente").isNotNull() & has_order_time())
    )
    # Use only aggregates to avoid shuffling all of a client's carts to one task.
    # Repeat revenue is the total minus the first purchase.
    client_totals = purchases.groupBy("id_cliente").agg(
        F.min(struct("fecha_unix", "id", "id_campania", "cents")).alias("first"),
        count("*").alias("carts"),
        count("cents").alias("priced"),
        F.sum("cents").alias("cents"),
    )
    first_cents = col("first.cents")
    priced_repeat_count = col("priced") - first_cents.isNotNull().cast("int")
    repeat_cents = when(
        priced_repeat_count > 0, col("cents") - coalesce(first_cents, lit(0))
    )
    return client_totals.groupBy(col("first.id_campania").alias("id_campania")).agg(
        count("*").alias("clients_won"),
        count_if(col("carts") > 1).alias("repeat_clients"),
        from_cents(F.sum(first_cents)).alias("first_usd"),
        from_cents(F.sum(repeat_cents)).alias("later_usd"),
    )


@job
def campaign_buyers_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyers and USD revenue by campaign and sex to compare demographic reach.

    `buyer_share` is the sex's share of the campaign's buyers. `lift` is that share divided by
    the same share across all campaigns.
    """
    shop = Shop(spark, data_dir)
    group_keys = ["id_campania", "id_cliente"]
    paid_carts = shop.paid_carts(*group_keys, "monto_dls").dropna(subset=group_keys)
    buyers = paid_carts.groupBy(*group_keys).agg(
        F.sum(to_cents("monto_dls")).alias("cents")
    )
    sex = upper_trimmed("sexo")
    segments = (
        shop.label(buyers, CLIENTS, sexo=when(sex.isin(*SEXES), sex))
        .groupBy("id_campania", "sexo")
        .agg(count("*").alias("buyers"), from_cents(F.sum("cents")).alias("usd"))
    )

    # The window input is small: at most four rows per campaign.
    def sum_buyers_by(*keys: str) -> Column:
        return F.sum("buyers").over(Window.partitionBy(*keys))

    share = col("buyers") / sum_buyers_by("id_campania")
    baseline_share = sum_buyers_by("sexo") / sum_buyers_by()
    return segments.withColumns({"buyer_share": share, "lift": share / baseline_share})
