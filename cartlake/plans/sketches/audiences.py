"""Campaign audience sketches that can be merged and intersected without rereading the carts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from cartlake.functions.dates import month_label, utc_month
from cartlake.operators.frames import with_suffix
from cartlake.operators.skew import tiled_join
from cartlake.plans.shop import Shop
from cartlake.plans.sketches.profiles import HLL_LG_CONFIG_K
from cartlake.registry import job
from cartlake.sources.catalog import CARTS
from cartlake.sources.scratch import materialize, resolve_output_dir, store

# Theta sketches with 2**14 nominal entries: exact for smaller audiences, otherwise 0.8% standard error.
THETA_LG_NOM_ENTRIES = 14
# Sketches can reach a few hundred KiB, so limit how many a task reads from each side of the join.
SKETCHES_PER_TILE = 32


def build_monthly_buyer_sketches(paid_carts: DataFrame) -> DataFrame:
    """Build an HLL `sketch` of buyers per campaign and month. Duplicate rows have no effect."""
    return (
        paid_carts.dropna(subset=["id_cliente", "id_campania", "fecha_unix"])
        .groupBy("id_campania", utc_month("fecha_unix").alias("cart_month"))
        .agg(hll_sketch_agg("id_cliente", HLL_LG_CONFIG_K).alias("sketch"))
        .withColumn("cart_month", month_label("cart_month"))
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers at campaign-month, campaign and month grain."""
    campaign = col("id_campania")
    month = col("cart_month")
    grain = (
        when(grouping(campaign) == 1, "month")
        .when(grouping(month) == 1, "campaign")
        .otherwise("campaign_month")
    )
    buyers_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.groupingSets([[campaign, month], [campaign], [month]], campaign, month)
        .agg(grain.alias("grain"), buyers_estimate.alias("buyers_estimate"))
        .select("grain", campaign, month, "buyers_estimate")
    )


@job
def approx_campaign_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly buyer sketches per campaign and use them to estimate buyers at every grain."""
    paid_carts = Shop(spark, data_dir).paid_rows(
        "id_cliente", "id_campania", "fecha_unix"
    )
    path = resolve_output_dir(spark, output_dir, "buyer-sketches")
    return estimate_distinct_buyers(
        store(build_monthly_buyer_sketches(paid_carts), path)
    )


@job
def approx_campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of campaigns with clients.

    The full overlap matrix is computed from one sketch per campaign, so its cost scales with the
    number of campaigns rather than the number of carts or clients.
    """
    carts = (
        Shop(spark, data_dir).raw(CARTS).select("id_campania", "id_cliente").dropna()
    )
    audiences = materialize(
        carts.groupBy(col("id_campania").alias("campaign"))
        .agg(theta_sketch_agg("id_cliente", THETA_LG_NOM_ENTRIES).alias("sketch"))
        .withColumn("clients", theta_sketch_estimate("sketch"))
    )
    campaign_count = lit(audiences.count())
    join_sides = (with_suffix(audiences, suffix) for suffix in ("_a", "_b"))
    campaign_pairs = tiled_join(
        *join_sides, [], campaign_count, campaign_count, SKETCHES_PER_TILE
    )
    intersection_estimate = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    shared_estimate = least(intersection_estimate, "clients_a", "clients_b")
    return campaign_pairs.filter(col("campaign_a") < col("campaign_b")).select(
        "campaign_a",
        "campaign_b",
        (col("clients_a") + col("clients_b") - shared_estimate).alias("union_estimate"),
        shared_estimate.alias("shared_estimate"),
    )
