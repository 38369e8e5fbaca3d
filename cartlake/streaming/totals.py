"""Streaming aggregates: cart counts per payment state and daily revenue per campaign."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.dates import utc_date
from cartlake.functions.money import money_sum, percentage
from cartlake.plans.changes.feed import VERSION_COLUMNS
from cartlake.plans.changes.running_totals import RunningTotals, ledger_entry
from cartlake.plans.shop import Shop
from cartlake.registry import job
from cartlake.sources.catalog import CART_CHANGES, CARTS, PAYMENT_STATES
from cartlake.sources.commits import KeyedTable
from cartlake.sources.scratch import materialize, resolve_output_dir
from cartlake.sources.tables import stream_table
from cartlake.streaming.arrivals import StreamDeduplicator
from cartlake.streaming.runner import start_batches

DAILY_KEYS = ("fecha", "id_campania")
DAILY_SCHEMA = (
    "fecha date, id_campania bigint, carts bigint, paid_carts bigint, usd double"
)


def _with_share(totals: DataFrame) -> DataFrame:
    total_carts = F.sum("carts").over(Window.partitionBy())
    return totals.withColumn("porcentaje", percentage("carts", total_carts))


def start_state_shares(
    changes: DataFrame,
    shop: Shop,
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Initialize payment state shares from the exported carts and update them as changes arrive."""

    def with_ledger_entry(
        carts: DataFrame, census: DataFrame | None = None
    ) -> DataFrame:
        return shop.attach(carts, PAYMENT_STATES, census, state="estado").withColumn(
            "entry", ledger_entry("state")
        )

    shares = RunningTotals(shop.spark, output_path, complete=_with_share)
    shares.create(with_ledger_entry(shop.carts("estado_pago")))
    return start_batches(
        changes.select("id", *VERSION_COLUMNS, "operacion", "estado_pago"),
        output_path,
        lambda batch_name, batch_df: shares.apply(
            batch_name, with_ledger_entry(batch_df, census=batch_df)
        ),
        trigger_interval,
    )


@job
def stream_payment_state_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process available changes and return the count and percentage of carts per payment state."""
    output_path = resolve_output_dir(spark, output_dir, "state-shares")
    changes = stream_table(spark, data_dir, CART_CHANGES)
    start_state_shares(changes, Shop(spark, data_dir), output_path).awaitTermination()
    shares = RunningTotals(spark, output_path).totals.read()
    return shares.selectExpr(
        "`group` AS estado_compras", "carts AS count", "porcentaje"
    )


def open_daily_revenue_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Open the table of totals keyed by day and campaign."""
    return KeyedTable(spark, output_path, DAILY_KEYS, DAILY_SCHEMA)


def _aggregate_daily_totals(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    return totals.groupBy(*DAILY_KEYS).agg(
        F.sum("carts").alias("carts"),
        F.sum("paid_carts").alias("paid_carts"),
        money_sum("usd").alias("usd"),
        *extra_aggs,
    )


def _compute_updated_totals(carts: DataFrame, revenue_table: KeyedTable) -> DataFrame:
    """Add new carts to the stored totals and return only the rows to upsert."""
    is_paid = col("paid")
    cart_metrics = carts.select(
        utc_date("fecha_unix").alias("fecha"),
        "id_campania",
        lit(1).alias("carts"),
        is_paid.cast("int").alias("paid_carts"),
        when(is_paid, col("monto_dls")).alias("usd"),
    )
    batch_totals = materialize(_aggregate_daily_totals(cart_metrics)).withColumn(
        "is_new", lit(True)
    )
    combined_totals = batch_totals.unionByName(
        revenue_table.read_matching(batch_totals), allowMissingColumns=True
    )
    return (
        _aggregate_daily_totals(combined_totals, F.max("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def start_daily_revenue(
    carts: DataFrame, shop: Shop, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain cart counts and paid USD per UTC day and campaign, upserting only affected rows."""
    revenue_table = open_daily_revenue_table(shop.spark, output_path)
    deduplicator = StreamDeduplicator(shop.spark, output_path)

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        new_carts = deduplicator.first_time(batch_name, batch_df)
        revenue_table.merge(
            batch_name,
            lambda: _compute_updated_totals(
                shop.with_paid(new_carts, census=batch_df), revenue_table
            ),
        )

    input_df = carts.select(
        "id", "fecha_unix", "id_campania", "estado_pago", "monto_dls"
    )
    return start_batches(
        input_df.dropna(subset="fecha_unix"),
        output_path,
        process_batch,
        trigger_interval,
    )


@job
def stream_campaign_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily cart counts and paid USD per campaign for available carts, even late ones."""
    output_path = resolve_output_dir(spark, output_dir, "daily-revenue")
    carts = stream_table(spark, data_dir, CARTS)
    start_daily_revenue(carts, Shop(spark, data_dir), output_path).awaitTermination()
    return open_daily_revenue_table(spark, output_path).read()
