"""Sessionize each client's carts into shopping visits using a 30-minute inactivity gap.

Spark's session windows close at the watermark and then drop late rows. Instead, each batch is
merged with the stored visits in the affected period partitions, so an arbitrarily late cart can
extend a visit or merge two. Other partitions are neither read nor written.
"""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.money import money_sum
from cartlake.operators.intervals import with_run_start
from cartlake.plans.shop import has_order_time
from cartlake.registry import job
from cartlake.sources.catalog import CARTS
from cartlake.sources.periods import (
    PERIOD_COLUMN,
    PeriodTable,
    period_of,
    collect_periods,
)
from cartlake.sources.scratch import materialize, resolve_output_dir
from cartlake.sources.tables import stream_table
from cartlake.streaming.arrivals import StreamDeduplicator
from cartlake.streaming.runner import start_batches

VISIT_GAP_SECONDS = 1800
VISIT_SCHEMA = (
    "id_cliente bigint, start_unix bigint, end_unix bigint, carts bigint, usd double"
)


def _open_visit_fragments_table(spark: SparkSession, output_path: str) -> PeriodTable:
    """Open the table of visits, stored as fragments split at period boundaries."""
    return PeriodTable(spark, output_path, VISIT_SCHEMA, "start_unix")


def _merge_span_groups(grouped_spans: GroupedData) -> DataFrame:
    """Aggregate each group of time spans into a single span."""
    return grouped_spans.agg(
        F.min("start_unix").alias("start_unix"),
        F.max("end_unix").alias("end_unix"),
        F.sum("carts").alias("carts"),
        money_sum("usd").alias("usd"),
    )


def _sessionize_spans(spans: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge spans within the inactivity gap into sessions, per client and `extra_keys`."""
    keys = ["id_cliente", *extra_keys]
    labeled_spans = with_run_start(
        spans, keys, "start_unix", "end_unix", VISIT_GAP_SECONDS, "visit"
    )
    return _merge_span_groups(labeled_spans.groupBy(*keys, "visit")).drop(
        *extra_keys, "visit"
    )


def _merge_carts_into_visits(existing_visits: DataFrame, carts: DataFrame) -> DataFrame:
    """Merge new carts into the existing visits for the same periods."""
    # A client's carts in the same 30-minute bucket share a visit and a period. Pre-aggregating them
    # limits even the busiest client to 48 spans per day.
    cart_spans = carts.selectExpr(
        "id_cliente",
        f"fecha_unix DIV {VISIT_GAP_SECONDS} AS slot",
        "fecha_unix AS start_unix",
        "fecha_unix AS end_unix",
        "1 AS carts",
        "monto_dls AS usd",
    )
    spans = (
        _merge_span_groups(cart_spans.groupBy("id_cliente", "slot"))
        .drop("slot")
        .unionByName(existing_visits)
    )
    return _sessionize_spans(
        spans.withColumn(PERIOD_COLUMN, period_of("start_unix")), PERIOD_COLUMN
    )


def read_visits(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the stored visits, shuffling and merging only the fragments near a period boundary."""
    fragments = _open_visit_fragments_table(spark, output_path).read()
    earliest_period = period_of(col("start_unix") - VISIT_GAP_SECONDS)
    near_boundary = earliest_period != period_of(col("end_unix") + VISIT_GAP_SECONDS)
    return fragments.filter(~near_boundary).unionByName(
        _sessionize_spans(fragments.filter(near_boundary))
    )


def start_visits(
    carts: DataFrame, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that deduplicates carts and merges them into the stored visits."""
    spark = carts.sparkSession
    fragments_table = _open_visit_fragments_table(spark, output_path)
    deduplicator = StreamDeduplicator(spark, output_path)

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        new_carts = materialize(deduplicator.first_time(batch_name, batch_df))
        fragments_table.rewrite(
            batch_name,
            collect_periods(new_carts, "fecha_unix"),
            lambda existing: _merge_carts_into_visits(existing, new_carts),
        )

    input_df = carts.select("id", "id_cliente", "fecha_unix", "monto_dls")
    valid_df = input_df.filter(col("id_cliente").isNotNull() & has_order_time())
    return start_batches(valid_df, output_path, process_batch, trigger_interval)


@job
def stream_client_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process available carts and return each client's visits with cart counts and USD totals."""
    output_path = resolve_output_dir(spark, output_dir, "visits")
    start_visits(stream_table(spark, data_dir, CARTS), output_path).awaitTermination()
    return read_visits(spark, output_path)
