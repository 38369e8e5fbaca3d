"""Approximate profiling of the large tables: cardinality, heavy hitters and amount quantiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    percentile_approx,
    when,
)

from cartlake.operators.frames import union_all
from cartlake.plans.shop import Shop
from cartlake.registry import job
from cartlake.sources.catalog import ARTICLES, CARTS, CLIENTS, Table

# HyperLogLog with 2**13 registers: 8 KiB per sketch and a standard error of 1.2%.
HLL_LG_CONFIG_K = 13
HEAVY_HITTER_KEYS = ("id_cliente", "id_articulo_ppal", "id_campania")
HEAVY_HITTER_PCT = 1
TICKET_QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _estimate_distinct_counts(df: DataFrame, table: Table) -> DataFrame:
    def build_sketch_sql(name: str, data_type: str) -> str:
        # Hash first so the sketch accepts any type and counts empty strings, which it otherwise ignores.
        value_sql = (
            name
            if data_type.endswith("int")
            else f"if({name} IS NULL, NULL, xxhash64({name}))"
        )
        return f"hll_sketch_agg({value_sql}, {HLL_LG_CONFIG_K})"

    entries = ", ".join(
        f"'{name}', {build_sketch_sql(name, dtype)}"
        for name, dtype in table.columns.items()
    )
    return (
        df.selectExpr(f"map({entries}) AS sketches")
        .selectExpr(
            f"'{table.name}' AS tabla", "explode(sketches) AS (column_name, sketch)"
        )
        .select(
            "tabla",
            "column_name",
            hll_sketch_estimate("sketch").alias("distinct_estimate"),
        )
    )


@job
def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each cart, client and article column in one pass per table."""
    shop = Shop(spark, data_dir)
    return union_all(
        _estimate_distinct_counts(shop.raw(t), t) for t in (CARTS, CLIENTS, ARTICLES)
    )


@job
def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clients, articles and campaigns that appear in at least 1% of cart rows.

    The first pass finds candidates using a few hundred counters per column, with no false
    negatives. The second counts only those candidates, so long-tail keys are never shuffled.
    """
    carts = Shop(spark, data_dir).raw(CARTS).select(*HEAVY_HITTER_KEYS)
    candidates = carts.freqItems(
        HEAVY_HITTER_KEYS, support=HEAVY_HITTER_PCT / 200
    ).first()
    candidate_keys_df = carts.select(
        *(
            when(col(name).isin(keys), col(name)).alias(name)
            for name, keys in zip(HEAVY_HITTER_KEYS, candidates)
        )
    )
    counts = (
        candidate_keys_df.unpivot([], HEAVY_HITTER_KEYS, "key_column", "key_value")
        .groupBy("key_column", "key_value")
        .agg(count("*").alias("rows_estimate"))
        .withColumn(
            "total", F.sum("rows_estimate").over(Window.partitionBy("key_column"))
        )
    )
    is_heavy_hitter = col("rows_estimate") * 100 >= col("total") * HEAVY_HITTER_PCT
    return counts.filter(col("key_value").isNotNull() & is_heavy_hitter).drop("total")


@job
def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of paid USD amounts by province."""
    shop = Shop(spark, data_dir)
    carts = shop.paid_carts("id_cliente", "provincia", "monto_dls").dropna(
        subset="monto_dls"
    )
    quantiles = percentile_approx(
        "monto_dls", [*TICKET_QUANTILES.values()], QUANTILE_ACCURACY
    )
    return (
        shop.with_province(carts)
        .groupBy("provincia")
        .agg(
            count("*").alias("paid_carts"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(TICKET_QUANTILES)
            ),
        )
    )
