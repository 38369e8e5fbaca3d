"""Track null-rate drift in optional columns, which determines whether the wide table keeps them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from cartlake.functions.dates import month_label, utc_month
from cartlake.operators.nulls import is_null_heavy
from cartlake.plans.shop import Shop, has_order_time
from cartlake.registry import job
from cartlake.sources.catalog import CARTS


@job
def optional_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each optional cart column's null rate by order month, to warn of schema drift.

    `kept_so_far` indicates whether cleaning would have kept the column had the export ended that
    month. Carts without a valid order time have a null month and count toward every running total.
    """
    month = when(has_order_time(), utc_month("fecha_unix")).alias("month")
    null_flags = (isnull(name).alias(name) for name in CARTS.optional)
    monthly_counts = (
        Shop(spark, data_dir)
        .cart_counts(month, *null_flags)
        .unpivot(["month", "carts"], [*CARTS.optional], "column_name", "is_null")
        .groupBy("column_name", "month")
        .agg(
            F.sum("carts").alias("carts"),
            F.sum(when(col("is_null"), col("carts")).otherwise(0)).alias("n_nulls"),
        )
    )
    # Each window partition has only one row per month.
    cumulative_window = Window.partitionBy("column_name").orderBy("month")
    cumulative_nulls, cumulative_carts = (
        F.sum(name).over(cumulative_window) for name in ("n_nulls", "carts")
    )
    return monthly_counts.select(
        "column_name",
        month_label("month").alias("cart_month"),
        "carts",
        "n_nulls",
        (col("n_nulls") * 100 / col("carts")).alias("null_pct"),
        (cumulative_nulls * 100 / cumulative_carts).alias("null_pct_so_far"),
        (~is_null_heavy(cumulative_nulls, cumulative_carts)).alias("kept_so_far"),
    )
