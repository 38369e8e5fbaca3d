"""Clean the seven source tables: prune columns, deduplicate rows and normalize dates and text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, upper
from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from cartlake.concurrency import run_concurrently
from cartlake.functions.dates import utc_date
from cartlake.functions.names import as_column, quoted
from cartlake.functions.parsing import build_parse_sql
from cartlake.functions.text import clean_email, capitalize_name, upper_trimmed
from cartlake.operators.frames import union_all
from cartlake.operators.nulls import (
    NULL_LIMIT_PCT,
    NullScope,
    drop_null_heavy,
    materialize_without_null_heavy,
)
from cartlake.operators.star import find_duplicate_keys, require_unique_keys
from cartlake.registry import job
from cartlake.sources.catalog import (
    ARTICLES,
    CAMPAIGNS,
    CART_STATES,
    CARTS,
    CLIENTS,
    PAYMENT_METHODS,
    PAYMENT_STATES,
    Table,
)
from cartlake.sources.tables import Tables, read_tables

# Columns renamed during cleaning. The client's town replaces the unreliable province column.
COLUMN_RENAMES = {CARTS: {"fecha_unix": "fecha"}, CLIENTS: {"localidad": "provincia"}}
# Cart columns whose names contain this substring hold epoch seconds.
DATE_COLUMN_MARKER = "fecha"
# The label column of each small dimension table.
LABEL_COLUMNS = {
    CAMPAIGNS: "campania",
    PAYMENT_METHODS: "formapago",
    CART_STATES: "estado",
    PAYMENT_STATES: "estado",
}


def get_null_count_key(table: Table) -> str | None:
    """Return the deduplication key for null counts, or None to count all rows (clients and articles)."""
    return None if table in (CLIENTS, ARTICLES) else "id"


def _build_null_scope(df: DataFrame, table: Table, dedup_key: str | None) -> NullScope:
    """Build a scope in which any non-core column can be dropped, even one not in the catalog."""
    return NullScope(
        df, [c for c in df.columns if c.lower() not in table.core], dedup_key
    )


def _as_date(name: str, data_type: DataType) -> Column:
    """Convert a column to a date based on its declared or inferred type."""
    if isinstance(data_type, NumericType):
        return utc_date(name)
    if isinstance(data_type, StringType):
        epoch, timestamp = (
            expr(build_parse_sql(quoted(name), t)) for t in ("bigint", "timestamp_ntz")
        )
        return coalesce(utc_date(epoch), timestamp.cast("date"))
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return as_column(name).cast("date")
    return as_column(name)


def normalize_carts(carts: DataFrame) -> DataFrame:
    """Convert epoch seconds to UTC dates and normalize province, courier and email."""
    date_columns = {
        f.name: _as_date(f.name, f.dataType)
        for f in carts.schema
        if DATE_COLUMN_MARKER in f.name
    }
    text_columns = {name: upper_trimmed(name) for name in ("provincia", "courier")}
    carts = carts.withColumns(
        date_columns | text_columns | {"email": clean_email("email")}
    )
    invalid_columns = [
        name for name, dtype in carts.dtypes if name in date_columns and dtype != "date"
    ]
    if invalid_columns:
        raise TypeError(f"cart columns {invalid_columns} cannot be read as dates")
    return carts.withColumnsRenamed(COLUMN_RENAMES[CARTS])


def normalize_clients(clients: DataFrame) -> DataFrame:
    """Normalize names, email and town, and rename the town column to `provincia`."""
    name_columns = {name: capitalize_name(name) for name in ("nombre", "apellido")}
    contact_columns = {"email": clean_email("email"), "localidad": upper("localidad")}
    return clients.withColumns(name_columns | contact_columns).withColumnsRenamed(
        COLUMN_RENAMES[CLIENTS]
    )


def _drop_sparse_columns(
    tables: Tables, keyed_carts: bool, null_limit_pct: float
) -> dict[str, DataFrame]:
    scopes = {
        t.name: _build_null_scope(df, t, get_null_count_key(t))
        for t, df in tables.items()
    }
    if not keyed_carts:
        df, columns, _ = scopes.pop(CARTS.name)
        carts = materialize_without_null_heavy(df.distinct(), columns, null_limit_pct)
        return {CARTS.name: carts} | (
            drop_null_heavy(scopes, null_limit_pct) if scopes else {}
        )
    return drop_null_heavy(scopes, null_limit_pct)


def prune_columns(
    raw_tables: Tables, keyed_carts: bool = True, null_limit_pct: float = NULL_LIMIT_PCT
) -> Tables:
    """Drop surplus and mostly null columns; fail if a dimension has conflicting rows for an id.

    `keyed_carts` assumes that carts with the same id are exact duplicates, so nulls can be counted
    by id alone. Otherwise, deduplicated carts are materialized first and returned in place of the
    raw ones, which also avoids parsing text sources twice.
    """
    if not 0 <= null_limit_pct <= 100:
        raise ValueError("null_limit_pct must be between 0 and 100")
    projected = {table: df.drop(*table.surplus) for table, df in raw_tables.items()}
    pruned, tables_with_duplicates = run_concurrently(
        next(iter(raw_tables.values())).sparkSession,
        lambda: _drop_sparse_columns(projected, keyed_carts, null_limit_pct),
        lambda: find_duplicate_keys(
            {t.name: df for t, df in projected.items() if t is not CARTS}
        ),
    )
    # Recheck after pruning: rows that differed only in dropped columns are now harmless duplicates.
    require_unique_keys({name: pruned[name] for name in tables_with_duplicates})
    return {table: pruned[table.name] for table in raw_tables}


def clean_rows(table: Table, df: DataFrame) -> DataFrame:
    """Deduplicate a source table and apply its normalization, if any."""
    normalize = {CARTS: normalize_carts, CLIENTS: normalize_clients}.get(table)
    return normalize(df.distinct()) if normalize else df.distinct()


def clean_tables(raw_tables: Tables) -> Tables:
    """Prune the columns of the given source tables, then deduplicate and normalize their rows."""
    return {
        table: clean_rows(table, df) for table, df in prune_columns(raw_tables).items()
    }


def _restore_dropped_columns(cleaned_df: DataFrame, table: Table) -> DataFrame:
    """Select the core and optional columns, filling dropped ones with nulls for a stable schema."""
    select_exprs = []
    for name, data_type in (table.core | table.optional).items():
        name = COLUMN_RENAMES.get(table, {}).get(name, name)
        data_type = "date" if DATE_COLUMN_MARKER in name else data_type
        select_exprs.append(
            name
            if name in cleaned_df.columns
            else f"CAST(NULL AS {data_type}) AS {name}"
        )
    return cleaned_df.selectExpr(*select_exprs)


def _read_and_clean_table(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    return _restore_dropped_columns(
        clean_tables(read_tables(spark, data_dir, [table]))[table], table
    )


@job
def clean_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate carts, convert epochs to dates and normalize province, courier and email."""
    return _read_and_clean_table(spark, data_dir, CARTS)


@job
def clean_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate clients, normalize names and email, and use the town as the province."""
    return _read_and_clean_table(spark, data_dir, CLIENTS)


@job
def clean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate articles and prune surplus and mostly null columns."""
    return _read_and_clean_table(spark, data_dir, ARTICLES)


@job
def clean_small_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union campaigns, payment methods and both state tables, deduplicated to prevent join fan-out."""
    cleaned_tables = clean_tables(read_tables(spark, data_dir, LABEL_COLUMNS))
    return union_all(
        _restore_dropped_columns(df, table).select(
            lit(table.name).alias("tabla"),
            "id",
            col(LABEL_COLUMNS[table]).alias("label"),
            "nota",
        )
        for table, df in cleaned_tables.items()
    )
