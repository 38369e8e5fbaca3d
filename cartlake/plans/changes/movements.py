"""Net changes and payment state transitions derived from the cart change feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, struct, when

from cartlake.operators.frames import within_range
from cartlake.operators.ordered import last_before, scan_groups
from cartlake.plans.changes.feed import VERSION_COLUMNS, is_delete, get_latest_changes
from cartlake.plans.shop import Shop
from cartlake.registry import job
from cartlake.sources.catalog import CART_CHANGES, CARTS, PAYMENT_STATES


@job
def cart_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carts inserted, deleted or updated since the export, with the changed columns."""
    shop = Shop(spark, data_dir)
    changes = shop.raw(CART_CHANGES)
    cart = struct(*CARTS.core)
    before, after = col("before"), col("after")
    latest = get_latest_changes(changes).select(
        "id", when(~is_delete(), cart).alias("after")
    )
    # Changes affect recent carts, so the range filter skips most of the export. Deduplicating by
    # id leaves the remaining rows partitioned by the join key.
    exported = (
        shop.raw(CARTS).filter(within_range(changes, "id")).dropDuplicates(["id"])
    )

    joined = latest.join(exported.select("id", cart.alias("before")), "id", "left")
    kind = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("altered")
    )
    changed_columns = (
        when(~before[name].eqNullSafe(after[name]), name) for name in CARTS.core
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        "id",
        kind.alias("change_kind"),
        when(kind == "altered", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )


@job
def payment_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each payment state transition and the mean time to transition."""
    shop = Shop(spark, data_dir)
    updates = shop.raw(CART_CHANGES).filter(~is_delete())
    changes = updates.select("id", *VERSION_COLUMNS, "estado_pago").distinct()
    changes = shop.attach(changes, PAYMENT_STATES, census=updates, state="estado")
    # Wrap the state in a struct to distinguish a null state from a missing previous row.
    state = struct("state")
    is_new_state = ~state.eqNullSafe(col("previous"))
    state_history = scan_groups(
        changes,
        ["id"],
        VERSION_COLUMNS,
        {"previous": last_before(state)},
        {"since": last_before(when(is_new_state, col("momento_unix")))},
        census=updates,
    )
    transitions = (
        state_history.filter(is_new_state & col("previous").isNotNull())
        .groupBy(
            col("previous.state").alias("from_state"), col("state").alias("to_state")
        )
        .agg(
            count("*").alias("moves"),
            avg(col("momento_unix") - col("since")).alias("mean_seconds"),
        )
    )
    total_outgoing = F.sum("moves").over(Window.partitionBy("from_state"))
    share = (col("moves") / total_outgoing).alias("move_share")
    return transitions.select("from_state", "to_state", "moves", share, "mean_seconds")
