"""Persisted wide table, updated incrementally from cart and client changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from cartlake.concurrency import map_concurrently
from cartlake.operators.sizing import fits_broadcast
from cartlake.operators.skew import KeyHistogram
from cartlake.operators.star import join_dimension, resolve_column_names
from cartlake.plans.changes.erased import REQUESTED_AT, ErasedClients
from cartlake.plans.changes.feed import (
    VERSION_COLUMNS,
    with_null_version,
    content_fingerprint,
    deliveries,
    is_delete,
    get_unapplied_changes,
    was_changed,
)
from cartlake.plans.reports.definitions import build_all_reports, open_wide_table
from cartlake.plans.trusted.cleaning import (
    clean_rows,
    normalize_carts,
    normalize_clients,
    prune_columns,
)
from cartlake.plans.trusted.wide import join_dimensions, join_dimensions_for_batch
from cartlake.registry import job
from cartlake.sources.catalog import (
    CART_CHANGES,
    CARTS,
    CLIENT_CHANGES,
    CLIENTS,
    DIMENSIONS,
    Table,
    get_relation,
)
from cartlake.sources.commits import TOMBSTONE_COLUMN, AppendTable, KeyedTable
from cartlake.sources.scratch import materialize, resolve_output_dir
from cartlake.sources.tables import Tables, read_table, read_tables

# Maps each cart column that falls back to the client's value to its "originally null" flag.
FILLED_FLAGS = {"email": "email_from_client", "provincia": "provincia_from_client"}
_REPORTS_SCHEMA = """
    lote int, report string, rank bigint, label string, measure double, porcentaje double"""


def _with_filled_flags(carts: DataFrame) -> DataFrame:
    return carts.withColumns(
        {flag: isnull(name) for name, flag in FILLED_FLAGS.items()}
    )


class TrustedStore:
    """The wide table and its cleaned dimensions, stored under one directory.

    In addition to the wide columns, each cart row stores its latest change version and the
    `FILLED_FLAGS`. Each delivery writes only changed rows. Applying a delivery is idempotent and
    safe to retry after a failure.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.folder = store_dir
        self.erased = ErasedClients(spark, store_dir)
        self.wide = KeyedTable(spark, f"{store_dir}/wide", ["id"])
        self.dimensions = {
            t: KeyedTable(spark, f"{store_dir}/{t.name}", ["id"]) for t in DIMENSIONS
        }

    def create(self, raw_tables: Tables) -> None:
        """Clean, join and write the seven raw tables, unless the wide table already exists."""
        if self.wide.exists():
            return
        pruned = prune_columns(raw_tables)

        def create_dimension(table: Table) -> None:
            self.dimensions[table].create(
                lambda: with_null_version(clean_rows(table, pruned[table]))
            )

        def build_wide_table() -> DataFrame:
            carts = _with_filled_flags(
                with_null_version(normalize_carts(pruned[CARTS]))
            )
            return join_dimensions(
                carts, self._current_dimensions(), pruned[CARTS], has_copies=True
            )

        map_concurrently(self.spark, create_dimension, DIMENSIONS)
        self.wide.create(build_wide_table)

    def apply_cart_changes(self, batch_name: str, changes: DataFrame) -> None:
        """Merge a delivery of cart inserts, updates and deletes."""

        def build_cart_updates() -> DataFrame:
            pending = get_unapplied_changes(changes, self.wide)
            carts = pending.select(
                *CARTS.core, *VERSION_COLUMNS, is_delete().alias(TOMBSTONE_COLUMN)
            )
            carts = self._anonymous_carts(_with_filled_flags(normalize_carts(carts)))
            return join_dimensions_for_batch(carts, self._current_dimensions(), changes)

        self.wide.merge(f"carts-{batch_name}", build_cart_updates)

    def apply_client_changes(self, batch_name: str, changes: DataFrame) -> None:
        """Upsert a delivery of client changes and propagate them to those clients' carts."""
        clients = self.dimensions[CLIENTS]

        def build_client_updates() -> DataFrame:
            pending = get_unapplied_changes(self.erased.without(changes), clients)
            return normalize_clients(pending.select(*CLIENTS.core, *VERSION_COLUMNS))

        clients.merge(batch_name, build_client_updates)
        self.wide.merge(
            f"clients-{batch_name}",
            lambda: self._carts_of(clients.read_commit(batch_name)),
        )

    def erase(self, requests: DataFrame) -> None:
        """Redact the PII of the clients in `requests` from all data files."""
        commit_name = self.erased.add(requests)
        self.dimensions[CLIENTS].redact(commit_name, self._anonymous_clients)
        self.wide.redact(commit_name, self._anonymous_carts)

    def _current_dimensions(self) -> Tables:
        return {
            table: stored.read().drop(*VERSION_COLUMNS)
            for table, stored in self.dimensions.items()
        }

    def _client_columns(self) -> list[str]:
        """Return the wide columns sourced only from the client dimension, client id first."""
        relation = get_relation(CLIENTS)
        columns = [
            name
            for name in self.dimensions[CLIENTS].columns
            if name not in (*VERSION_COLUMNS, TOMBSTONE_COLUMN)
        ]
        mapping = resolve_column_names(
            ["id", *FILLED_FLAGS], columns, relation.suffix, relation.fills
        )
        return list(mapping.added)

    def _carts_of(self, changed_clients: DataFrame) -> DataFrame:
        """Return the stored carts of `changed_clients` with their client attributes refreshed."""
        relation = get_relation(CLIENTS)
        current = self.dimensions[CLIENTS].find(changed_clients, among=was_changed())
        clients = materialize(current.drop(*VERSION_COLUMNS, TOMBSTONE_COLUMN))
        client_keys = clients.select(col("id").alias(relation.key))
        has_merges = self.wide.has_merges()
        needs_shuffle = not fits_broadcast(clients)
        carts = self.wide.read(
            sifted_by=client_keys if has_merges or needs_shuffle else None
        )
        originals = {
            name: when(~col(flag), col(name)) for name, flag in FILLED_FLAGS.items()
        }
        facts = carts.drop(*self._client_columns()).withColumns(originals)
        if has_merges and needs_shuffle:
            # Materialize so the key histogram and the join don't each recompute the table snapshot.
            facts = materialize(facts)
        histogram = KeyHistogram(facts, wide=True)
        return join_dimension(
            facts,
            clients,
            relation.key,
            relation.suffix,
            relation.fills,
            how="inner",
            census=histogram,
        )

    def _anonymous_clients(self, clients: DataFrame) -> DataFrame:
        """Null out all attributes of erased clients, keeping only the id and metadata columns."""
        pii_columns = clients.drop("id", *VERSION_COLUMNS, TOMBSTONE_COLUMN).columns
        redacted = {name: when(isnull(REQUESTED_AT), col(name)) for name in pii_columns}
        return self.erased.mark(clients, "id").withColumns(redacted).drop(REQUESTED_AT)

    def _anonymous_carts(self, carts: DataFrame) -> DataFrame:
        """Null out the email and client-sourced attributes on the carts of erased clients."""
        _, *client_columns = self._client_columns()
        not_erased = isnull(REQUESTED_AT)
        pii_columns = [
            name for name in ("email", *client_columns) if name in carts.columns
        ]
        redacted = {name: when(not_erased, col(name)) for name in pii_columns}
        province = when(not_erased | ~col(FILLED_FLAGS["provincia"]), col("provincia"))
        flagged = self.erased.mark(carts, "id_cliente")
        return flagged.withColumns(redacted | {"provincia": province}).drop(
            REQUESTED_AT
        )


def get_or_create_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> TrustedStore:
    """Return the store in `output_dir`, creating it from the tables in `data_dir` if needed."""
    trusted = TrustedStore(
        spark, resolve_output_dir(spark, output_dir, "trusted-store")
    )
    trusted.create(read_tables(spark, data_dir))
    return trusted


@job
def trusted_cart_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each delivery of cart changes into the wide table and return the result."""
    trusted = get_or_create_store(spark, data_dir, output_dir)
    for batch_id, changes in deliveries(read_table(spark, data_dir, CART_CHANGES)):
        trusted.apply_cart_changes(str(batch_id), changes)
    label_columns = ["provincia", "campania", "estado_shestp"]
    return trusted.wide.read().select(
        "id", "id_novedad", "id_cliente", "fecha", *label_columns, "monto_dls"
    )


@job
def trusted_client_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propagate updated and late-arriving clients to the wide table, including fallback values.

    A client's carts are spread across the table, so all deliveries are applied in a single pass.
    A rerun picks up any rows added to the feed since, regardless of their batch id.
    """
    trusted = get_or_create_store(spark, data_dir, output_dir)
    changes = read_table(spark, data_dir, CLIENT_CHANGES)
    trusted.apply_client_changes(content_fingerprint(changes), changes)
    return trusted.wide.read().select(
        "id", "id_shcli", "nombre", "apellido", "sexo", "email", "provincia"
    )


@job
def deliveries_to_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the weekly pipeline: merge each delivery of both feeds and report on each snapshot.

    A delivery's seven reports are committed once it is fully merged, so a rerun skips both steps.
    The current carts are exposed to SQL as `wide_carts`.
    """
    trusted = get_or_create_store(spark, data_dir, output_dir)
    reports = AppendTable(spark, f"{trusted.folder}/reports", _REPORTS_SCHEMA)
    cart_batches = dict(deliveries(read_table(spark, data_dir, CART_CHANGES)))
    client_batches = dict(deliveries(read_table(spark, data_dir, CLIENT_CHANGES)))

    def merge_and_report(batch_id: int) -> DataFrame:
        if batch_id in client_batches:
            trusted.apply_client_changes(str(batch_id), client_batches[batch_id])
        if batch_id in cart_batches:
            trusted.apply_cart_changes(str(batch_id), cart_batches[batch_id])
        return build_all_reports(trusted.wide.read()).select(
            lit(batch_id).alias("lote"), "*"
        )

    for batch_id in sorted(cart_batches.keys() | client_batches.keys()):
        reports.append(str(batch_id), partial(merge_and_report, batch_id))
    open_wide_table(spark, trusted.wide.path)
    return reports.read()
