"""Change feed helpers for splitting deliveries and resolving the latest change by event time."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
)

from cartlake.operators.ranking import top_per_group
from cartlake.sources.commits import KeyedTable

# Changes are ordered by event time, with the change id as a tiebreaker.
VERSION_COLUMNS = ("momento_unix", "id_novedad")
INSERT = "I"
DELETE = "D"


def is_delete() -> Column:
    """Return a predicate matching cart delete operations."""
    return col("operacion") == DELETE


def deliveries(changes: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield the batch id and rows of each weekly delivery, oldest first."""
    for (batch_id,) in sorted(changes.select("lote").distinct().collect()):
        yield batch_id, changes.filter(col("lote") == batch_id)


def content_fingerprint(df: DataFrame) -> str:
    """Return an order-independent fingerprint of the rows, for use as a commit name."""
    # Spark's hash skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    row_count, hash_sum = df.agg(
        count("*"), F.sum(row_hash.cast("decimal(28)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


def with_null_version(df: DataFrame) -> DataFrame:
    """Add null version columns so that rows from the initial export sort before any change."""
    return df.withColumns(dict.fromkeys(VERSION_COLUMNS, lit(None).cast("bigint")))


def was_changed() -> Column:
    """Match rows with a non-null version. Predicate pushdown skips export-only Parquet files."""
    event_time_col, change_id_col = VERSION_COLUMNS
    return isnotnull(event_time_col) | isnotnull(change_id_col)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each id."""
    return top_per_group(
        changes, ["id"], [desc(name) for name in VERSION_COLUMNS], 1
    ).drop("rank")


def get_unapplied_changes(
    changes: DataFrame, table: KeyedTable, *stored_columns: str
) -> DataFrame:
    """Return the latest change for each id, if it is newer than the version in `table`.

    Tombstones retain their version, so a late-arriving update cannot restore a deleted row. The
    `stored` struct contains the `stored_columns` of the row being replaced.
    """
    # Any change supersedes an exported row, so only read those if `stored_columns` are requested.
    existing = table.find(changes, among=None if stored_columns else was_changed())
    stored = existing.select(
        "id", struct(*VERSION_COLUMNS, *stored_columns).alias("stored")
    )
    stored_version = struct(
        *(col("stored")[name].alias(name) for name in VERSION_COLUMNS)
    )
    candidates = get_latest_changes(changes).join(stored, "id", "left")
    return candidates.filter(struct(*VERSION_COLUMNS) > stored_version)
