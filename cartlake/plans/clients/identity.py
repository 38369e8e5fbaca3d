"""Identity resolution: find the accounts that belong to the same person."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    max_by,
    nullif,
    trim,
    when,
)

from cartlake.functions.money import from_cents, to_cents
from cartlake.functions.text import (
    clean_email,
    is_valid_email,
    capitalize_name,
    upper_trimmed,
)
from cartlake.operators.components import connected_components
from cartlake.operators.frames import with_suffix
from cartlake.operators.ranking import descending_order, top_rows
from cartlake.operators.similarity import find_one_edit_pairs
from cartlake.operators.skew import lookup, tiled_join
from cartlake.plans.reports.definitions import TOP_COUNT
from cartlake.plans.shop import Shop
from cartlake.registry import job
from cartlake.sources.catalog import CLIENTS
from cartlake.sources.scratch import materialize

# Placeholders the source system uses for an unknown identity document or phone number.
MISSING_VALUE_PLACEHOLDERS = ("", "0")


def _identifier_columns() -> list[Column]:
    """Return the identity document, phone and cleaned email columns, null if missing or invalid."""
    email = clean_email("email")
    number_cols = (
        when(~col(name).isin(*MISSING_VALUE_PLACEHOLDERS), col(name)).alias(name)
        for name in ("documento", "telefono")
    )
    return [*number_cols, when(is_valid_email(email), email).alias("email")]


def build_identity_clusters(clients: DataFrame) -> DataFrame:
    """Map each client `id` to a `cluster_id` (smallest linked id) and cluster size (`accounts`)."""
    accounts = materialize(clients.select("id", *_identifier_columns()).distinct())
    identifiers = accounts.unpivot("id", None, "kind", "value").dropna()
    # Linking each account to the smallest id with the same identifier needs n edges instead of n^2.
    shared_identifiers = (
        identifiers.groupBy("kind", "value")
        .agg(F.min("id").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = lookup(identifiers, shared_identifiers, ["kind", "value"], "inner").select(
        "id", "first_holder"
    )
    components = connected_components(edges).withColumnRenamed("node", "id")
    return accounts.join(components, "id", "left").select(
        "id",
        coalesce("component", "id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("accounts"),
    )


@job
def client_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked directly or transitively by identity document, phone or email."""
    return build_identity_clusters(Shop(spark, data_dir).raw(CLIENTS))


@job
def merged_client_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten clients by paid amount after merging linked accounts."""
    shop = Shop(spark, data_dir)
    spending = (
        shop.paid_carts("id_cliente", "monto")
        .groupBy(col("id_cliente").alias("id"))
        .agg(count("*").alias("purchases"), F.sum(to_cents("monto")).alias("cents"))
    )
    clusters = (
        spending.join(build_identity_clusters(shop.raw(CLIENTS)), "id")
        .groupBy("cluster_id", "accounts")
        .agg(
            F.sum("purchases").alias("purchases"),
            from_cents(F.sum("cents")).alias("monto"),
        )
    )
    top_clusters = top_rows(
        clusters, descending_order("monto", "cluster_id"), TOP_COUNT
    )
    return top_clusters.select("rank", *clusters.columns)


@job
def merged_client_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one contact record per identity cluster, so campaigns contact each person only once.

    Each field takes its value from the latest account (highest id) in which it is populated.
    """
    shop = Shop(spark, data_dir)
    name_cols = {name: capitalize_name(trim(name)) for name in ("nombre", "apellido")}
    profile_cols = name_cols | {"localidad": upper_trimmed("localidad")}
    cleaned_cols = (
        nullif(value, lit("")).alias(name) for name, value in profile_cols.items()
    )
    accounts = shop.distinct(CLIENTS, *cleaned_cols, *_identifier_columns())
    latest_values = (
        max_by(name, when(col(name).isNotNull(), col("id"))).alias(name)
        for name in accounts.columns[1:]
    )
    clustered = accounts.join(build_identity_clusters(shop.raw(CLIENTS)), "id")
    return clustered.groupBy("cluster_id", "accounts").agg(*latest_values)


@job
def similar_client_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merge candidates: accounts in the same town whose full names are within one edit.

    Fuzzy matching runs on distinct names. Only matched names are joined back to their accounts,
    so every generated pair appears in the result.
    """
    first_name, last_name, town = map(
        upper_trimmed, ("nombre", "apellido", "localidad")
    )
    named_clients = (
        Shop(spark, data_dir)
        .raw(CLIENTS)
        .filter((first_name != "") & (last_name != "") & (town != ""))
        .select(
            "id",
            town.alias("town"),
            concat_ws(" ", first_name, last_name).alias("name"),
        )
    )
    accounts = materialize(named_clients.distinct())
    names = materialize(
        accounts.groupBy("town", "name").agg(
            F.min("id").alias("key"), count("*").alias("size")
        )
    )
    exact_matches = names.filter(col("size") > 1).select(
        *(
            col(name).alias(name + suffix)
            for suffix in ("_a", "_b")
            for name in names.columns
        )
    )
    matches = materialize(
        find_one_edit_pairs(names, "key", "name", ["town"]).unionByName(exact_matches)
    )

    join_keys = ["key_a", "key_b", "size_a", "size_b"]

    def get_matched_accounts(suffix: str) -> DataFrame:
        name_keys = [f"town{suffix}", f"name{suffix}"]
        matched = lookup(with_suffix(accounts, suffix), matches, name_keys, "inner")
        return matched.select(*join_keys, f"id{suffix}")

    names_differ = col("key_a") != col("key_b")
    return (
        tiled_join(
            get_matched_accounts("_a"),
            get_matched_accounts("_b"),
            join_keys,
            "size_a",
            "size_b",
        )
        .filter(names_differ | (col("id_a") < col("id_b")))
        .select(
            least("id_a", "id_b").alias("id_a"),
            greatest("id_a", "id_b").alias("id_b"),
            names_differ.cast("int").alias("edits"),
        )
    )
