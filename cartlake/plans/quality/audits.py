"""Audit the source tables for missing data and for the effects of cleaning and joins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    trunc,
    try_divide,
    upper,
    when,
)

from cartlake.functions.dates import month_label, utc_month
from cartlake.functions.money import from_cents, to_cents
from cartlake.functions.text import clean_email, email_domain, upper_trimmed
from cartlake.operators.frames import literal_rows, union_all
from cartlake.operators.nulls import NullScope, is_null_heavy, count_nulls
from cartlake.plans.shop import Shop
from cartlake.plans.trusted.cleaning import get_null_count_key
from cartlake.plans.trusted.wide import raw_to_trusted
from cartlake.registry import job
from cartlake.sources.catalog import CARTS, CLIENTS, RELATIONS
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import read_table, read_tables


class ReconciliationError(RuntimeError):
    """Raised when cart counts differ between the wide table and the deduplicated raw table."""


@job
def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per source column as cleaning does, and flag columns at least 70% null."""
    scopes = {
        table.name: NullScope(df, df.columns, get_null_count_key(table))
        for table, df in read_tables(spark, data_dir).items()
    }
    counts = count_nulls(scopes).withColumnRenamed("table", "tabla")
    null_count = col("n_nulls")
    row_count = col("n_rows")
    return counts.withColumns(
        {
            "null_pct": try_divide(null_count * 100, row_count),
            "null_heavy": is_null_heavy(null_count, row_count),
        }
    )


@job
def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, null and orphan values and unused ids for the six cart foreign keys."""
    shop = Shop(spark, data_dir)
    foreign_keys = [relation.key for relation in RELATIONS]
    references = shop.carts(*foreign_keys).unpivot(
        [], foreign_keys, "key_column", "key"
    )
    dimension_ids = union_all(
        shop.raw(relation.table).selectExpr(
            f"'{relation.key}' AS key_column", "id AS key"
        )
        for relation in RELATIONS
    )
    # Union and aggregate instead of joining, so skewed keys are reduced before the shuffle.
    key_counts = (
        references.withColumn("is_id", lit(False))
        .unionByName(dimension_ids.withColumn("is_id", lit(True)))
        .groupBy("key_column", "key")
        .agg(count_if(~col("is_id")).alias("carts"), F.max("is_id").alias("known"))
    )
    is_known = col("known")
    is_null = col("key").isNull()
    cart_count = col("carts")
    audit = key_counts.groupBy("key_column").agg(
        F.sum(when(is_known, cart_count)).alias("matched_carts"),
        F.sum(when(is_null, cart_count)).alias("null_carts"),
        F.sum(when(~is_known & ~is_null, cart_count)).alias("orphan_carts"),
        count_if(~is_known & ~is_null).alias("orphan_keys"),
        count_if(cart_count == 0).alias("unused_ids"),
    )
    relations = literal_rows(
        spark, ({"key_column": key} for key in foreign_keys), "key_column string"
    )
    return relations.join(audit, "key_column", "left").fillna(0)


def _fill_outcome(cart_value: Column, client_value: Column) -> Column:
    return (
        when(cart_value == client_value, "agree")
        .when(cart_value != client_value, "differ")
        .when(cart_value.isNotNull(), "cart_only")
        .when(client_value.isNotNull(), "filled")
        .otherwise("missing")
    )


@job
def client_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count carts whose email and province the client record fills, matches or contradicts."""
    shop = Shop(spark, data_dir)
    carts = shop.carts_with_client(
        clean_email("email").alias("email"),
        upper_trimmed("provincia").alias("place"),
        client_email=clean_email("email"),
        client_place=upper("localidad"),
    )
    outcomes = carts.groupBy(
        _fill_outcome(col("email"), col("client_email")).alias("email"),
        _fill_outcome(col("place"), col("client_place")).alias("provincia"),
    ).count()
    by_field = outcomes.unpivot(
        "count", ["email", "provincia"], "field_name", "outcome"
    )
    return by_field.groupBy("field_name", "outcome").agg(F.sum("count").alias("carts"))


@job
def email_domain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the email addresses that cleaning retains and modifies, per table and domain.

    Addresses discarded by cleaning are grouped under a null domain.
    """
    shop = Shop(spark, data_dir)
    emails = union_all(
        shop.distinct(table, "email").dropna().withColumn("tabla", lit(table.name))
        for table in (CARTS, CLIENTS)
    )
    addresses = (
        emails.withColumn("address", clean_email("email"))
        .groupBy("tabla", "address")
        .agg(
            count("*").alias("n_rows"),
            count_if(~col("address").eqNullSafe(col("email"))).alias("altered"),
        )
    )
    return addresses.groupBy(
        "tabla", email_domain("address").alias("email_domain")
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        count("address").alias("addresses"),
        F.sum("altered").alias("altered"),
    )


def reconcile(raw_carts: DataFrame, wide_table: DataFrame) -> DataFrame:
    """Return monthly row counts and USD totals for the raw and wide tables.

    Raises `ReconciliationError` if any month's counts differ after accounting for raw duplicates.
    """
    counts_per_cart = raw_carts.groupBy("id", "fecha_unix", "monto_dls").count()
    raw = counts_per_cart.select(
        utc_month("fecha_unix").alias("month"),
        col("count").alias("raw_rows"),
        (to_cents("monto_dls") * col("count")).alias("raw_cents"),
    )
    trusted = wide_table.select(
        trunc("fecha", "month").alias("month"),
        lit(1).alias("trusted_rows"),
        to_cents("monto_dls").alias("trusted_cents"),
    )
    monthly_totals = (
        raw.unionByName(trusted, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            coalesce(F.sum("raw_rows"), lit(0)).alias("raw_rows"),
            coalesce(F.sum(col("raw_rows") - 1), lit(0)).alias("repeated_rows"),
            count("trusted_rows").alias("trusted_rows"),
            from_cents(F.sum("raw_cents")).alias("raw_usd"),
            from_cents(F.sum("trusted_cents")).alias("trusted_usd"),
        )
    )
    monthly_totals = materialize(
        monthly_totals.select(month_label("month").alias("cart_month"), "*").drop(
            "month"
        )
    )
    mismatches = monthly_totals.filter(
        "trusted_rows + repeated_rows != raw_rows"
    ).collect()
    if mismatches:
        raise ReconciliationError(
            f"carts lost or gained in {[m.cart_month for m in mismatches]}"
        )
    return monthly_totals


@job
def zone_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide table and reconcile its monthly counts against the deduplicated raw carts."""
    wide_table = raw_to_trusted(spark, data_dir, output_dir)
    return reconcile(read_table(spark, data_dir, CARTS), wide_table)
