"""Parquet cart table partitioned by month, where changes overwrite only affected partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from cartlake.functions.dates import month_label, utc_date
from cartlake.functions.money import money_sum
from cartlake.operators.frames import literal_rows, within_range
from cartlake.plans.changes.feed import (
    VERSION_COLUMNS,
    content_fingerprint,
    is_delete,
    get_latest_changes,
    get_unapplied_changes,
)
from cartlake.registry import job
from cartlake.sources.catalog import CART_CHANGES, CARTS
from cartlake.sources.commits import KeyedTable
from cartlake.sources.files import exists, write_marker
from cartlake.sources.scratch import materialize, resolve_output_dir, scratch_scope
from cartlake.sources.tables import read_table

MONTH = "cart_month"
NO_MONTH = "none"
# Relative to the table directory. The leading underscore hides them from readers.
_STAGING_DIR = "_staged/carts"
_VERSIONS_DIR = "_versions"
_VERSION_SCHEMA = "id bigint, momento_unix bigint, id_novedad bigint"


def _with_month(carts: DataFrame) -> DataFrame:
    month = coalesce(month_label(utc_date("fecha_unix")), lit(NO_MONTH))
    return carts.select(*CARTS.core, month.alias(MONTH))


def _write_partitions(carts: DataFrame, path: str, overwrite_mode: str) -> None:
    """Write carts partitioned by month, rebalancing first to avoid small files."""
    writer = carts.hint("rebalance", MONTH).write.option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.mode("overwrite").parquet(path, partitionBy=MONTH)


def write_months(raw_carts: DataFrame, path: str) -> None:
    """Write the deduplicated core cart columns, partitioned by UTC month."""
    _write_partitions(
        _with_month(raw_carts.select(*CARTS.core).distinct()), path, "static"
    )


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored carts, including the month partition column."""
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in (CARTS.core | {MONTH: "string"}).items()
    )
    return spark.read.schema(schema).parquet(path)


def _build_month_placeholders(spark: SparkSession, months: Sequence[str]) -> DataFrame:
    """Build one placeholder row per month so that empty partitions are still represented."""
    return literal_rows(spark, ({MONTH: month} for month in months), f"{MONTH} string")


def _commit_staged_partitions(spark: SparkSession, path: str) -> None:
    """Overwrite table partitions with the staged ones, if ready and not yet committed."""
    staging_path = f"{path}/{_STAGING_DIR}"
    if not exists(spark, f"{staging_path}/_READY") or exists(
        spark, f"{staging_path}/_SWAPPED"
    ):
        return
    staged = read_months(spark, staging_path)
    _write_partitions(staged.dropna(subset="id"), path, "dynamic")
    # Dynamic overwrite only replaces partitions that receive rows, so clear empty ones explicitly.
    partition_counts = staged.groupBy(MONTH).agg(count("id").alias("carts"))
    for month, _ in partition_counts.filter(col("carts") == 0).collect():
        staged.drop(MONTH).limit(0).write.mode("overwrite").parquet(
            f"{path}/{MONTH}={month}"
        )
    write_marker(spark, f"{staging_path}/_SWAPPED")


def _resolve_latest_changes(changes: DataFrame, path: str) -> DataFrame:
    """Return the latest change for each cart, unless a previous refresh recorded a newer one.

    Versions are recorded before they are applied. Changes matching the recorded version are still
    returned, so a refresh can be retried.
    """
    versions = KeyedTable(
        changes.sparkSession, f"{path}/{_VERSIONS_DIR}", ["id"], _VERSION_SCHEMA
    )
    incoming = changes.select("id", *VERSION_COLUMNS)
    versions.merge(
        content_fingerprint(incoming),
        lambda: get_unapplied_changes(incoming, versions).drop("stored"),
    )
    return get_latest_changes(changes).join(
        versions.find(changes), incoming.columns, "left_semi"
    )


def refresh_months(changes: DataFrame, path: str) -> list[str]:
    """Apply each cart's latest change by event time and return the rewritten months.

    A month is rewritten if it contains a changed cart before or after the change. The lookup scans
    only stored ids within the range of the changed ids, and other partitions are left untouched.

    Spark's partition overwrite is not atomic: it deletes and replaces each partition in turn. The
    new partitions are staged first so that the next refresh can complete an interrupted commit.
    """
    spark = changes.sparkSession
    _commit_staged_partitions(spark, path)
    stored = read_months(spark, path)
    with scratch_scope():
        latest = materialize(_resolve_latest_changes(changes, path))
        changed_ids = latest.select("id")
        upserts = _with_month(latest.filter(~is_delete()))
        old_rows = stored.filter(within_range(changed_ids, "id")).join(
            changed_ids, "id", "left_semi"
        )
        months = old_rows.unionByName(upserts).select(MONTH).distinct()
        affected_months = sorted(month for (month,) in months.collect())

        unchanged = stored.filter(col(MONTH).isin(affected_months)).join(
            changed_ids, "id", "left_anti"
        )
        new_rows = upserts.unionByName(
            _build_month_placeholders(spark, affected_months), allowMissingColumns=True
        )
        unchanged.unionByName(new_rows).write.mode("overwrite").parquet(
            f"{path}/{_STAGING_DIR}"
        )
    write_marker(spark, f"{path}/{_STAGING_DIR}/_READY")
    _commit_staged_partitions(spark, path)
    return affected_months


@job
def cart_month_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition carts by month, apply changes, and return monthly cart counts and USD totals."""
    path = resolve_output_dir(spark, output_dir, "months")
    write_months(read_table(spark, data_dir, CARTS), path)
    rewritten_months = refresh_months(read_table(spark, data_dir, CART_CHANGES), path)
    return (
        read_months(spark, path)
        .unionByName(
            _build_month_placeholders(spark, rewritten_months), allowMissingColumns=True
        )
        .groupBy(MONTH)
        .agg(
            col(MONTH).isin(rewritten_months).alias("rewritten"),
            count("id").alias("carts"),
            money_sum("monto_dls").alias("usd"),
        )
    )
