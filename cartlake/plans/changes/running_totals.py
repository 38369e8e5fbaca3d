"""Cart aggregates updated incrementally with each delivery, avoiding a full recompute."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from cartlake.functions.money import from_cents, to_cents
from cartlake.operators.frames import union_all
from cartlake.plans.changes.feed import (
    VERSION_COLUMNS,
    with_null_version,
    deliveries,
    is_delete,
    get_unapplied_changes,
)
from cartlake.plans.shop import Shop
from cartlake.registry import job
from cartlake.sources.catalog import CART_CHANGES
from cartlake.sources.commits import AppendTable, KeyedTable
from cartlake.sources.scratch import resolve_output_dir


def ledger_entry(group_col: str, amount_col: str | None = None) -> Column:
    """Build a cart's contribution to the totals: its group key and optional amount in cents."""
    cents = to_cents(amount_col) if amount_col else lit(None).cast("double")
    return struct(col(group_col).alias("group"), cents.alias("cents"))


class RunningTotals:
    """Incremental totals of `carts`, `priced` (carts with an amount) and `cents` per `group`.

    Input rows need an `entry` column built by `ledger_entry`, or null to exclude the cart.
    A ledger stores each cart's entry so that a later change can retract it. The `complete`
    callback can add columns to the totals before they are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        complete: Callable[[DataFrame], DataFrame] = lambda totals: totals,
    ):
        self.ledger = KeyedTable(spark, f"{store_dir}/ledger", ["id"])
        self.totals = AppendTable(spark, f"{store_dir}/totals")
        self._complete = complete

    def create(self, carts: DataFrame) -> None:
        """Initialize the ledger and totals from the exported carts, unless they already exist."""
        null_entry = lit(None).cast(carts.schema["entry"].dataType).alias("replaced")
        self.ledger.create(
            lambda: with_null_version(carts.select("id", "entry", null_entry))
        )
        self.totals.replace("export", lambda: self._sum(_to_deltas(self.ledger.read())))

    def apply(self, batch_name: str, changes: DataFrame) -> None:
        """Update the totals from a delivery of cart changes, unless it was already applied."""

        def build_ledger_updates() -> DataFrame:
            return get_unapplied_changes(changes, self.ledger, "entry").select(
                "id",
                *VERSION_COLUMNS,
                when(~is_delete(), col("entry")).alias("entry"),
                col("stored.entry").alias("replaced"),
            )

        def compute_totals() -> DataFrame:
            deltas = _to_deltas(self.ledger.read_commit(batch_name))
            return self._sum(
                self.totals.read().select(*deltas.columns).unionByName(deltas)
            )

        self.ledger.merge(batch_name, build_ledger_updates)
        self.totals.replace(batch_name, compute_totals)

    def _sum(self, deltas: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("carts", "priced", "cents"))
        return self._complete(
            deltas.groupBy("group").agg(*sums).filter(col("carts") > 0)
        )


def _to_deltas(ledger_rows: DataFrame) -> DataFrame:
    """Emit a positive delta for each new entry and a negative delta for the entry it replaced."""
    sign, cents = col("sign"), col("posted.cents")
    return (
        ledger_rows.selectExpr("stack(2, 1, entry, -1, replaced) AS (sign, posted)")
        .filter(col("posted").isNotNull())
        .select(
            "posted.group",
            sign.alias("carts"),
            when(cents.isNotNull(), sign).otherwise(0).alias("priced"),
            (sign * cents).alias("cents"),
        )
    )


def _with_campaign_entry(carts: DataFrame) -> DataFrame:
    entry = ledger_entry("id_campania", "monto_dls")
    return carts.withColumn("entry", when(col("paid"), entry))


def _format_campaign_totals(totals: DataFrame, batch_id: int | None) -> DataFrame:
    return totals.select(
        lit(batch_id).cast("int").alias("lote"),
        col("group").alias("id_campania"),
        col("carts").alias("paid_carts"),
        when(col("priced") > 0, from_cents("cents")).alias("usd"),
    )


@job
def campaign_totals_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return net paid cart counts and USD totals per campaign after each delivery."""
    shop = Shop(spark, data_dir)
    store = RunningTotals(
        spark, resolve_output_dir(spark, output_dir, "campaign-totals")
    )
    paid_carts = shop.paid_carts("id_campania", "monto_dls").withColumn(
        "paid", lit(True)
    )
    store.create(_with_campaign_entry(paid_carts))
    results = [_format_campaign_totals(store.totals.read(), None).limit(0)]
    for batch_id, changes in deliveries(shop.raw(CART_CHANGES)):
        store.apply(
            str(batch_id), _with_campaign_entry(shop.with_paid(changes, changes))
        )
        results.append(
            _format_campaign_totals(store.totals.read_commit(str(batch_id)), batch_id)
        )
    return union_all(results)
