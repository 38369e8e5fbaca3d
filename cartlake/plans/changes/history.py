"""Client history as a type 2 slowly changing dimension (SCD), with validity intervals."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, col, desc, isnull, lit, struct, when

from cartlake.operators.asof import asof_join
from cartlake.operators.ordered import first_after, last_before, scan_groups, sum_before
from cartlake.operators.ranking import top_per_group
from cartlake.plans.changes.erased import ErasedClients
from cartlake.plans.changes.feed import (
    VERSION_COLUMNS,
    with_null_version,
    deliveries,
    is_delete,
)
from cartlake.plans.shop import Shop
from cartlake.registry import job
from cartlake.sources.catalog import CART_CHANGES, CLIENT_CHANGES, CLIENTS
from cartlake.sources.commits import KeyedTable
from cartlake.sources.files import exists, write_marker
from cartlake.sources.scratch import materialize, resolve_output_dir

TRACKED_COLUMNS = ("nombre", "apellido", "email", "localidad", "sexo")


class ClientHistory:
    """SCD type 2 client table that supports out-of-order deliveries.

    The table stores one state per client and event time. A state identical to the previous one has
    a null `version_no` but is retained, because a late-arriving change may fall between the two.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.states = KeyedTable(spark, store_dir, ["id", "momento_unix"])
        self.erased = ErasedClients(spark, store_dir)

    def create(self, clients: DataFrame) -> None:
        """Load each exported client as version 1, unless the table already exists."""
        initial_version = {"version_no": lit(1), "to_unix": lit(None).cast("bigint")}
        exported = clients.select("id", *TRACKED_COLUMNS).distinct()
        self.states.create(
            lambda: with_null_version(exported).withColumns(initial_version)
        )

    def apply(self, batch_name: str, changes: DataFrame) -> None:
        """Merge a delivery, reading and rewriting only the history of the affected clients."""

        def recompute_versions() -> DataFrame:
            columns = ["id", *VERSION_COLUMNS, *TRACKED_COLUMNS]
            incoming = self.erased.without(changes.select(*columns))
            combined = self.states.find(changes).select(*columns).unionByName(incoming)
            states = top_per_group(combined, self.states.keys, [desc("id_novedad")], 1)
            return _with_versions(materialize(states.drop("rank")))

        if not exists(self.spark, self._backlog_marker(batch_name)):
            self.states.merge(batch_name, recompute_versions)

    def apply_backlog(self, batch_ids: Iterable[int], feed: DataFrame) -> None:
        """Merge all pending deliveries in a single pass over the history.

        The commit is named after the first delivery, and marker files make `apply` skip the rest.
        A backlog with null ids is left to `apply`, because those rows are versioned per delivery.
        """
        pending_ids = [
            batch_id for batch_id in batch_ids if not self._holds(str(batch_id))
        ]
        backlog = feed.filter(col("lote").isin(pending_ids))
        if len(pending_ids) > 1 and backlog.filter(isnull("id")).isEmpty():
            first_name, *remaining_names = map(str, pending_ids)
            self.apply(first_name, backlog)
            for batch_name in remaining_names:
                write_marker(self.spark, self._backlog_marker(batch_name))

    def erase(self, requests: DataFrame) -> None:
        """Purge the history of the clients in `requests` and suppress their future changes."""
        self.states.redact(self.erased.add(requests), self.erased.without)

    def read(self) -> DataFrame:
        """Return all versions. `from_unix` is null if exported; `to_unix` is null if current."""
        versions = self.states.read().filter(col("version_no").isNotNull())
        valid_from = col("momento_unix").alias("from_unix")
        return versions.select(
            "id", "version_no", *TRACKED_COLUMNS, valid_from, "to_unix"
        )

    def _holds(self, name: str) -> bool:
        return self.states.has_commit(name) or exists(
            self.spark, self._backlog_marker(name)
        )

    def _backlog_marker(self, name: str) -> str:
        return f"{self.states.path}/_backlog/{name}"


def _with_versions(states: DataFrame) -> DataFrame:
    tracked_values = struct(*TRACKED_COLUMNS)
    has_changed = ~tracked_values.eqNullSafe(col("previous"))
    scanned = scan_groups(
        states,
        ["id"],
        [asc_nulls_first("momento_unix")],
        {"previous": last_before(tracked_values)},
        {
            "earlier": sum_before(has_changed.cast("int")),
            "to_unix": first_after(when(has_changed, col("momento_unix"))),
        },
    )
    version_no = when(has_changed, col("earlier") + 1).cast("int")
    return scanned.select(*states.columns, version_no.alias("version_no"), "to_unix")


def sync_history(
    spark: SparkSession, data_dir: str, output_dir: str | None, at_once: bool = False
) -> ClientHistory:
    """Merge pending deliveries into the history in `output_dir` and return it.

    Setting `at_once` produces the same history without a separate commit per delivery.
    """
    shop = Shop(spark, data_dir)
    history = ClientHistory(spark, resolve_output_dir(spark, output_dir, "history"))
    history.create(shop.raw(CLIENTS))
    feed = shop.raw(CLIENT_CHANGES)
    batches = dict(deliveries(feed))
    if at_once:
        history.apply_backlog(batches, feed)
    for batch_id, changes in batches.items():
        history.apply(str(batch_id), changes)
    return history


@job
def client_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the client history table one delivery at a time and return all versions."""
    return sync_history(spark, data_dir, output_dir).read()


@job
def cart_changes_client_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each cart change with the client's email and town as of its event time.

    `client_change` is the id of the matched client change, or null for values from the export.
    """
    shop = Shop(spark, data_dir)
    cart_cols = ["id_novedad", "id", "id_cliente", "momento_unix"]
    contact_cols = ["email", "localidad"]
    changes = shop.raw(CART_CHANGES).filter(~is_delete()).select(*cart_cols)
    updates = shop.raw(CLIENT_CHANGES).select("id", *contact_cols, *VERSION_COLUMNS)
    states = with_null_version(shop.distinct(CLIENTS, *contact_cols)).unionByName(
        updates.distinct()
    )
    joined = asof_join(
        changes.distinct(),
        states.withColumnRenamed("id", "id_cliente"),
        ["id_cliente"],
        *VERSION_COLUMNS,
        name="client",
        census=changes.select("id_cliente").union(updates.select("id")),
    )
    client_change_id = col("client.id_novedad").alias("client_change")
    return joined.select(
        *cart_cols, client_change_id, "client.email", "client.localidad"
    )
