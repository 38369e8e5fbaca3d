"""Column-pruned views of the source tables, used as input by most jobs.

The exports contain exact duplicate rows. Views select `id` and the requested columns before
deduplicating, so only those columns are read and shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, upper, when

from cartlake.functions.dates import SECONDS_PER_DAY
from cartlake.functions.names import ColumnOrName, as_column
from cartlake.functions.text import upper_trimmed
from cartlake.operators.idsets import count_distinct_ids
from cartlake.operators.skew import lookup
from cartlake.sources.catalog import (
    CARTS,
    CLIENTS,
    PAID_LABEL,
    PAYMENT_STATES,
    Table,
    get_relation,
)
from cartlake.sources.tables import read_table


def has_order_time() -> Column:
    """Check whether a cart has a valid order timestamp; the source uses 0 or -1 for unknown."""
    return col("fecha_unix") > 0


def is_paid_label(label_column: str = "estado") -> Column:
    """Check whether a payment state's label means paid in full; false for null."""
    return col(label_column).eqNullSafe(PAID_LABEL)


def delivery_days() -> Column:
    """Return days from order to delivery; null if either is unknown or delivery precedes the order."""
    ordered_at = col("fecha_unix")
    delivered_at = col("fecha_entrega")
    return when(
        has_order_time() & (delivered_at >= ordered_at),
        (delivered_at - ordered_at) / SECONDS_PER_DAY,
    )


class Shop:
    """Views and dimension joins over the source tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, table: Table) -> DataFrame:
        """Read a table as exported, including duplicates."""
        return read_table(self.spark, self.data_dir, table)

    def distinct(self, table: Table, *columns: ColumnOrName) -> DataFrame:
        """Select `id` and the given columns from a source table and drop duplicate rows."""
        return self.raw(table).select("id", *columns).distinct()

    def carts(self, *columns: ColumnOrName) -> DataFrame:
        """Return one row per cart, with `id` and the given columns."""
        return self.distinct(CARTS, *columns)

    def cart_counts(self, *columns: ColumnOrName) -> DataFrame:
        """Count distinct carts grouped by the given columns, in a `carts` column.

        When only counts are needed, this shuffles far less than `carts()` and avoids key skew
        in downstream joins.
        """
        df = self.raw(CARTS).select("id", *columns)
        return count_distinct_ids(df, df.columns[1:], "carts")

    def paid_carts(self, *columns: ColumnOrName) -> DataFrame:
        """Return one row per paid cart, with `id` and the given columns."""
        return self._only_paid(self.carts("estado_pago", *columns))

    def paid_rows(self, *columns: ColumnOrName) -> DataFrame:
        """Select paid cart columns without deduplicating, for duplicate-insensitive operations."""
        return self._only_paid(self.raw(CARTS).select("estado_pago", *columns))

    def labels(self, dimension: Table, **columns: ColumnOrName) -> DataFrame:
        """Select aliased dimension columns, with `id` renamed to the cart table's foreign key."""
        aliased_columns = (
            as_column(value).alias(name) for name, value in columns.items()
        )
        return self.distinct(dimension, *aliased_columns).withColumnRenamed(
            "id", get_relation(dimension).key
        )

    def attach(
        self,
        df: DataFrame,
        dimension: Table,
        census: DataFrame | None = None,
        **columns: ColumnOrName,
    ) -> DataFrame:
        """Left-join a dimension's `labels` to `df`; unmatched rows get nulls.

        Skewed keys are detected from `census`, which defaults to the cart table. Pass it when
        `df` comes from another source.
        """
        census = self.raw(CARTS) if census is None else census
        labels = self.labels(dimension, **columns)
        return lookup(df, labels, get_relation(dimension).key, census=census)

    def carts_with_client(
        self, *columns: ColumnOrName, **client_columns: ColumnOrName
    ) -> DataFrame:
        """Deduplicate carts and join the given client columns, shuffling the carts only once."""
        df = self.raw(CARTS).select("id", "id_cliente", *columns)
        return lookup(
            df, self.labels(CLIENTS, **client_columns), "id_cliente", once_per="id"
        )

    def label(
        self, totals: DataFrame, dimension: Table, **columns: ColumnOrName
    ) -> DataFrame:
        """Left-join a dimension's `labels` to aggregated rows, which need no skew handling."""
        return totals.join(
            self.labels(dimension, **columns), get_relation(dimension).key, "left"
        )

    def with_paid(self, df: DataFrame, census: DataFrame | None = None) -> DataFrame:
        """Add a `paid` flag, treating null and unknown payment states as unpaid."""
        return self.attach(df, PAYMENT_STATES, census, paid=is_paid_label()).fillna(
            {"paid": False}
        )

    def with_province(self, carts: DataFrame) -> DataFrame:
        """Normalize `provincia` as in the wide table, falling back to the client's town if null.

        Only the minority of carts with a null province are joined to the client table.
        """
        is_missing = col("provincia").isNull()
        populated_df = carts.filter(~is_missing).withColumn(
            "provincia", upper_trimmed("provincia")
        )
        missing_df = carts.filter(is_missing).drop("provincia")
        return populated_df.unionByName(
            self.attach(missing_df, CLIENTS, provincia=upper("localidad"))
        )

    def _only_paid(self, carts: DataFrame) -> DataFrame:
        paid_states = (
            self.raw(PAYMENT_STATES)
            .filter(is_paid_label())
            .selectExpr("id AS estado_pago")
        )
        return lookup(
            carts, paid_states, "estado_pago", "left_semi", self.raw(CARTS)
        ).drop("estado_pago")
