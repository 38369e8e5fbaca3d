"""Sales time series and the sales cube used by dashboards."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping_id,
    lit,
    shiftright,
    trunc,
    unix_date,
    when,
    year,
)

from cartlake.functions.dates import month_label, utc_date, utc_month, zoned_date
from cartlake.functions.money import REPORT_DECIMALS, from_cents, to_cents
from cartlake.operators.idsets import bitmap_word_index, bitmap_cardinality
from cartlake.plans.shop import Shop, has_order_time, is_paid_label
from cartlake.registry import job
from cartlake.sources.catalog import ARTICLES, PAYMENT_METHODS, PAYMENT_STATES

SHOP_TIME_ZONE = "-03:00"


@job
def daily_revenue_trend(
    spark: SparkSession, data_dir: str, time_zone: str = SHOP_TIME_ZONE
) -> DataFrame:
    """Compute paid USD revenue per local day, with a 7-day average, 7-day lag and month-to-date total.

    Days without sales have no output row but count as 0 in the three window metrics.
    """
    daily_totals = (
        Shop(spark, data_dir)
        .paid_carts("fecha_unix", "monto_dls")
        .filter(has_order_time())
        .groupBy(zoned_date("fecha_unix", time_zone).alias("local_date"))
        .agg(
            count("*").alias("paid_carts"), F.sum(to_cents("monto_dls")).alias("cents")
        )
    )
    # The window input is small: one row per day, regardless of cart volume.
    date_window = Window.orderBy(unix_date("local_date"))
    month_window = Window.partitionBy(trunc("local_date", "month")).orderBy(
        "local_date"
    )

    def to_rounded_usd(cents: Column) -> Column:
        return F.round(from_cents(coalesce(cents, lit(0))), REPORT_DECIMALS)

    return daily_totals.select(
        "local_date",
        "paid_carts",
        to_rounded_usd(col("cents")).alias("usd"),
        to_rounded_usd(F.sum("cents").over(date_window.rangeBetween(-6, 0)) / 7).alias(
            "usd_week_avg"
        ),
        to_rounded_usd(F.sum("cents").over(date_window.rangeBetween(-7, -7))).alias(
            "usd_week_ago"
        ),
        to_rounded_usd(F.sum("cents").over(month_window)).alias("usd_month_to_date"),
    )


@job
def payment_method_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's monthly share of carts and payment completion rate."""
    shop = Shop(spark, data_dir)
    counts = shop.cart_counts(
        "id_fpago", "estado_pago", utc_month("fecha_unix").alias("month")
    )
    counts = shop.label(counts, PAYMENT_STATES, paid=is_paid_label())
    counts = shop.label(counts, PAYMENT_METHODS, formapago="formapago")
    monthly_counts = counts.groupBy("month", "formapago").agg(
        F.sum("carts").alias("carts"),
        F.sum(when(col("paid"), col("carts")).otherwise(0)).alias("paid_carts"),
    )
    return monthly_counts.select(
        month_label("month").alias("cart_month"),
        "formapago",
        "carts",
        "paid_carts",
        (col("carts") / F.sum("carts").over(Window.partitionBy("month"))).alias(
            "month_share"
        ),
        (col("paid_carts") / col("carts")).alias("paid_share"),
    )


@job
def paid_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of paid carts, buyers and USD revenue by year, province and article category.

    `rolled_up` distinguishes subtotals from null values. It is a bitmask of the rolled-up
    dimensions: 4 for year, 2 for province and 1 for category.
    """
    shop = Shop(spark, data_dir)
    join_keys = ["id_cliente", "id_articulo_ppal"]
    carts = shop.with_province(
        shop.paid_carts(*join_keys, "fecha_unix", "provincia", "monto_dls")
    )
    sales = shop.attach(carts, ARTICLES, rubro="rubro").withColumns(
        {
            "cart_year": year(utc_date("fecha_unix")),
            "word": bitmap_word_index("id_cliente"),
            "cents": to_cents("monto_dls"),
        }
    )
    # Count distinct buyers in 64-bit bitmap words, so subtotals shuffle far fewer rows than buyers.
    # The word index is the last grouping column and is included in every grouping set.
    dimensions = ["cart_year", "provincia", "rubro"]
    grouping_sets = [
        [*subset, "word"]
        for size in range(4)
        for subset in combinations(dimensions, size)
    ]
    partial_totals = sales.groupingSets(grouping_sets, *dimensions, "word").agg(
        shiftright(grouping_id(), 1).cast("int").alias("rolled_up"),
        count("*").alias("paid_carts"),
        bitmap_cardinality("id_cliente").alias("buyers"),
        F.sum("cents").alias("cents"),
    )
    return partial_totals.groupBy("rolled_up", *dimensions).agg(
        F.sum("paid_carts").alias("paid_carts"),
        F.sum("buyers").alias("buyers"),
        from_cents(F.sum("cents")).alias("usd"),
    )
