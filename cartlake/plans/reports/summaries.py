"""Counts and totals by state, payment method, campaign, province and sex.

Standalone reports join only the dimensions they need instead of building the wide table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cartlake.functions.money import percentage
from cartlake.plans.reports.definitions import (
    build_all_reports,
    get_top_campaigns,
    get_top_payment_methods,
    get_top_provinces,
    open_wide_table,
    count_carts_by_sex,
    state_shares,
)
from cartlake.plans.shop import Shop
from cartlake.plans.trusted.wide import store_wide_table
from cartlake.registry import job
from cartlake.sources.catalog import (
    CAMPAIGNS,
    CART_STATES,
    CLIENTS,
    PAYMENT_METHODS,
    PAYMENT_STATES,
)


@job
def trusted_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide table once, then read it back to build all seven reports."""
    trusted = store_wide_table(spark, data_dir, output_dir)
    return build_all_reports(open_wide_table(spark, trusted))


@job
def payment_state_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of carts in each payment state."""
    shop = Shop(spark, data_dir)
    counts = shop.cart_counts("estado_pago")
    return state_shares(shop.label(counts, PAYMENT_STATES, estado_shestp="estado"))


@job
def cart_state_by_payment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count carts by cart state and payment state to show where orders stall.

    `state_pct` is the cart state's share of all carts; `pct_of_state` is the row's share of its
    cart state.
    """
    shop = Shop(spark, data_dir)
    counts = shop.cart_counts("estado", "estado_pago")
    counts = shop.label(counts, CART_STATES, estado_shest="estado")
    counts = shop.label(counts, PAYMENT_STATES, estado_shestp="estado")
    pair_counts = counts.groupBy("estado_shest", "estado_shestp").agg(
        F.sum("carts").alias("carts")
    )
    # The window input is small: one row per pair of states.
    state_total = F.sum("carts").over(Window.partitionBy("estado_shest"))
    return pair_counts.withColumns(
        {
            "state_pct": percentage(
                state_total, F.sum("carts").over(Window.partitionBy())
            ),
            "pct_of_state": col("carts") * 100 / state_total,
        }
    )


@job
def top_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five payment methods by cart count, including unpaid carts."""
    shop = Shop(spark, data_dir)
    counts = shop.cart_counts("id_fpago")
    return get_top_payment_methods(
        shop.label(counts, PAYMENT_METHODS, formapago="formapago")
    )


@job
def top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten campaigns by paid USD revenue, grouped by name rather than id."""
    shop = Shop(spark, data_dir)
    paid_carts = shop.paid_carts("id_campania", "monto_dls")
    return get_top_campaigns(shop.attach(paid_carts, CAMPAIGNS, campania="campania"))


@job
def top_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten provinces by total USD amount, including unpaid carts."""
    shop = Shop(spark, data_dir)
    return get_top_provinces(
        shop.with_province(shop.carts("id_cliente", "provincia", "monto_dls"))
    )


@job
def carts_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count carts and known clients by the client's recorded sex, without normalizing it."""
    shop = Shop(spark, data_dir)
    clients = shop.label(
        shop.cart_counts("id_cliente"), CLIENTS, sexo="sexo", id_shcli="id"
    )
    return count_carts_by_sex(clients, count("id_shcli").alias("known_clients"))
