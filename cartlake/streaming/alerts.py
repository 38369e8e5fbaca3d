"""Alerts on new carts that were neither paid nor deleted within 48 hours.

Deadlines are checked against event time: the latest change timestamp seen so far. An alert is
retracted when late-arriving data shows the cart was paid on time, either through the payment itself
or through an earlier opening event that puts a payment inside the window.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.dates import SECONDS_PER_DAY
from cartlake.operators.frames import within_range
from cartlake.operators.skew import lookup
from cartlake.plans.changes.feed import INSERT, VERSION_COLUMNS, is_delete
from cartlake.plans.shop import Shop
from cartlake.registry import job
from cartlake.sources.catalog import CART_CHANGES
from cartlake.sources.commits import AppendTable
from cartlake.sources.periods import PeriodTable, collect_periods
from cartlake.sources.scratch import materialize, resolve_output_dir
from cartlake.sources.tables import stream_table
from cartlake.streaming.runner import start_batches

PAYMENT_WINDOW_SECONDS = 2 * SECONDS_PER_DAY

_EVENT_SCHEMA = """id bigint, id_novedad bigint, momento_unix bigint, id_cliente bigint,
    monto_dls double, opens boolean, settles boolean"""
_ALERT_SCHEMA = "id bigint, id_cliente bigint, deadline_unix bigint, monto_dls double"


class UnpaidAlerts:
    """Stored unpaid-cart alerts and the state needed to raise and retract them.

    `events` holds the changes that open or settle a cart, partitioned by event time. `alerts` holds
    only unsettled carts, partitioned by deadline. An alert is active once `clock`, the maximum
    event time, passes its deadline. Advancing the clock therefore rewrites no partitions, and a
    batch rewrites only the partitions of the carts it contains.
    """

    def __init__(self, spark: SparkSession, output_path: str):
        self.events = PeriodTable(
            spark, f"{output_path}/events", _EVENT_SCHEMA, "momento_unix"
        )
        self.alerts = PeriodTable(
            spark, f"{output_path}/alerts", _ALERT_SCHEMA, "deadline_unix"
        )
        self.clock = AppendTable(spark, f"{output_path}/clock", "now bigint")

    def apply(self, batch_name: str, changes: DataFrame) -> None:
        """Update the alert state from a batch of cart changes with `opens` and `settles` flags."""
        new_events = materialize(changes.filter(col("opens") | col("settles")))
        periods = collect_periods(new_events, "momento_unix")
        self.events.rewrite(
            batch_name,
            periods,
            lambda existing: existing.unionByName(new_events).distinct(),
        )

        # IDs increase over time, so an ID range filter lets Parquet skip events from older periods.
        cart_ids = new_events.select("id").distinct()
        events_in_range = self.events.read().filter(within_range(new_events, "id"))
        events = materialize(lookup(events_in_range, cart_ids, "id", "left_semi"))
        unsettled = (
            _evaluate_payment_deadlines(events).filter(~col("settled")).drop("settled")
        )
        deadlines = col("momento_unix") + PAYMENT_WINDOW_SECONDS
        self.alerts.rewrite(
            batch_name,
            collect_periods(events.filter("opens"), deadlines),
            lambda existing: existing.join(cart_ids, "id", "left_anti").unionByName(
                unsettled
            ),
        )
        event_times = self.clock.read().union(changes.select("momento_unix"))
        self.clock.replace(
            batch_name, lambda: event_times.agg(F.max("now").alias("now"))
        )

    def standing(self) -> DataFrame:
        """Return the active alerts: overdue carts with their original client and amount."""
        (max_event_time,) = self.clock.read().agg(F.max("now")).first()
        return self.alerts.read().filter(col("deadline_unix") < lit(max_event_time))


def _evaluate_payment_deadlines(events: DataFrame) -> DataFrame:
    """Return one row per opened cart with its deadline and whether it was `settled` on time."""
    first_event = F.min(struct(*VERSION_COLUMNS, "id_cliente", "monto_dls"))
    opening_events = (
        events.filter("opens").groupBy("id").agg(first_event.alias("opening"))
    )
    opened_at = col("opening.momento_unix")
    deadline = opened_at + PAYMENT_WINDOW_SECONDS
    settled_on_time = col("settles") & col("momento_unix").between(opened_at, deadline)
    return (
        lookup(events, opening_events, "id", "inner")
        .groupBy(
            "id",
            "opening.id_cliente",
            deadline.alias("deadline_unix"),
            "opening.monto_dls",
        )
        .agg(F.max(settled_on_time).alias("settled"))
    )


def start_unpaid_alerts(
    changes: DataFrame,
    shop: Shop,
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the alerts from cart changes, which may arrive out of order."""
    alerts = UnpaidAlerts(shop.spark, output_path)
    event_columns = ["id", *VERSION_COLUMNS, "id_cliente", "monto_dls"]

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        opens = (col("operacion") == INSERT).alias("opens")
        settles = (is_delete() | col("paid")).alias("settles")
        alerts.apply(
            batch_name,
            shop.with_paid(batch_df, census=batch_df).select(
                *event_columns, opens, settles
            ),
        )

    input_df = changes.select(*event_columns, "operacion", "estado_pago")
    return start_batches(input_df, output_path, process_batch, trigger_interval)


@job
def stream_unpaid_cart_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process available changes and return new carts still unpaid 48 hours after opening."""
    output_path = resolve_output_dir(spark, output_dir, "alerts")
    changes = stream_table(spark, data_dir, CART_CHANGES)
    start_unpaid_alerts(changes, Shop(spark, data_dir), output_path).awaitTermination()
    return UnpaidAlerts(spark, output_path).standing()
