"""Rankings of paid purchases and clients."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from cartlake.functions.money import money_sum
from cartlake.functions.text import capitalize_name
from cartlake.operators.ranking import (
    descending_order,
    top_distinct_rows,
    top_rows,
    with_rank,
)
from cartlake.plans.reports.definitions import TOP_COUNT
from cartlake.plans.shop import Shop
from cartlake.registry import job
from cartlake.sources.catalog import CLIENTS
from cartlake.sources.scratch import materialize


def _name_columns() -> dict[str, Column]:
    return {name: capitalize_name(name) for name in ("nombre", "apellido")}


def _with_client_names(shop: Shop, top_df: DataFrame) -> DataFrame:
    """Join client names to materialized top-N rows, filtering first to avoid shuffling other clients."""
    client_ids = broadcast(top_df.select("id_cliente"))
    names = shop.labels(CLIENTS, **_name_columns()).join(
        client_ids, "id_cliente", "left_semi"
    )
    return top_df.join(broadcast(names), "id_cliente", "left")


def _get_top_purchases(shop: Shop, measure: str) -> DataFrame:
    purchases = shop.paid_rows("id", "id_cliente", measure)
    top_df = top_distinct_rows(purchases, descending_order(measure, "id"), TOP_COUNT)
    return _with_client_names(shop, top_df).select(
        "rank", "nombre", "apellido", measure
    )


def _get_top_clients(
    shop: Shop, measure: str, agg_expr: Column, ranked_by: str
) -> DataFrame:
    client_totals = (
        shop.paid_carts("id_cliente", measure)
        .dropna(subset="id_cliente")
        .groupBy("id_cliente")
        .agg(count("*").alias("purchases"), agg_expr.alias(measure))
    )
    top_df = materialize(
        top_rows(client_totals, descending_order(ranked_by, "id_cliente"), TOP_COUNT)
    )
    return _with_client_names(shop, top_df).select(
        "rank", "id_cliente", *_name_columns(), "purchases", measure
    )


@job
def top_purchases_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten paid carts by amount, with the buyer's name."""
    return _get_top_purchases(Shop(spark, data_dir), "monto")


@job
def top_purchases_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten paid carts by quantity, with the buyer's name."""
    return _get_top_purchases(Shop(spark, data_dir), "cantidad")


@job
def top_clients_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clients by total paid amount."""
    return _get_top_clients(
        Shop(spark, data_dir), "monto", money_sum("monto"), ranked_by="monto"
    )


@job
def top_clients_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clients by paid cart count, with their total units purchased."""
    return _get_top_clients(
        Shop(spark, data_dir), "cantidad", F.sum("cantidad"), ranked_by="purchases"
    )


@job
def paid_purchase_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all paid carts by amount and by quantity, in the same order as the top-ten reports."""
    shop = Shop(spark, data_dir)
    carts = shop.paid_carts("id_cliente", "monto", "cantidad")
    carts = with_rank(carts, descending_order("monto", "id"), "amount_rank")
    carts = with_rank(carts, descending_order("cantidad", "id"), "quantity_rank")
    return shop.attach(carts, CLIENTS, **_name_columns()).select(
        "id", "amount_rank", "quantity_rank", "nombre", "apellido", "monto", "cantidad"
    )
