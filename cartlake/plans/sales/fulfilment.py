"""Order fulfilment metrics: payment delays, delivery times and unpaid cart recovery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from cartlake.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR
from cartlake.functions.text import upper_trimmed
from cartlake.operators.ordered import first_after, scan_groups
from cartlake.operators.quantiles import exact_quantiles
from cartlake.plans.shop import Shop, delivery_days, has_order_time
from cartlake.registry import job
from cartlake.sources.catalog import CARTS, PAYMENT_METHODS
from cartlake.sources.scratch import materialize

RECOVERY_SECONDS = 7 * SECONDS_PER_DAY


@job
def courier_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and 90th-percentile delivery days by courier and province."""
    shop = Shop(spark, data_dir)
    carts = shop.carts(
        "id_cliente", "provincia", "courier", delivery_days().alias("days")
    )
    deliveries = shop.with_province(carts.dropna(subset="days")).select(
        "id", upper_trimmed("courier").alias("courier"), "provincia", "days"
    )
    group_keys = ["courier", "provincia"]
    quantiles = {"median_days": 0.5, "p90_days": 0.9}
    delivery_times = exact_quantiles(
        materialize(deliveries), group_keys, "days", "id", quantiles
    )
    return delivery_times.withColumnRenamed("n", "deliveries")


@job
def payment_delay_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and 90th-percentile hours from order to payment, by payment method.

    Use these to decide when to send reminders for unpaid carts.
    """
    shop = Shop(spark, data_dir)
    delay_hours = when(
        has_order_time(), (col("fecha_pago") - col("fecha_unix")) / SECONDS_PER_HOUR
    )
    paid_carts = shop.paid_carts("id_fpago", delay_hours.alias("hours")).filter(
        col("hours") >= 0
    )
    payments = materialize(
        shop.attach(paid_carts, PAYMENT_METHODS, formapago="formapago")
    )
    quantiles = {"median_hours": 0.5, "p90_hours": 0.9}
    delays = exact_quantiles(payments, ["formapago"], "hours", "id", quantiles)
    return delays.withColumnRenamed("n", "payments")


@job
def unpaid_cart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unpaid cart to the client's next paid cart for that article within a week, if any."""
    shop = Shop(spark, data_dir)
    group_keys = ["id_cliente", "id_articulo_ppal"]
    carts = (
        shop.carts(*group_keys, "fecha_unix", "estado_pago")
        .dropna(subset=group_keys)
        .filter(has_order_time())
    )
    is_paid = col("paid")
    # Sort paid carts first on timestamp ties: a purchase in the same second is not a recovery.
    with_next_purchase = scan_groups(
        shop.with_paid(carts).drop("estado_pago"),
        group_keys,
        ["fecha_unix", is_paid.desc(), "id"],
        {"purchase": first_after(when(is_paid, struct("id", "fecha_unix")))},
        census=shop.raw(CARTS).dropna(subset=group_keys),
    )
    wait_seconds = col("purchase.fecha_unix") - col("fecha_unix")
    is_recovered = wait_seconds <= RECOVERY_SECONDS
    return with_next_purchase.filter(~is_paid).select(
        "id",
        "id_cliente",
        when(is_recovered, col("purchase.id")).alias("recovered_by"),
        when(is_recovered, wait_seconds).alias("wait_seconds"),
    )
