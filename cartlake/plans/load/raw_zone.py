"""The raw zone: one directory of comma-separated files per source table, all values as strings."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartlake.concurrency import map_concurrently, run_concurrently
from cartlake.functions.parsing import build_parse_sql
from cartlake.operators.frames import union_all
from cartlake.operators.sizing import ensure_parallelism
from cartlake.registry import job
from cartlake.sources.catalog import (
    CARTS,
    DIMENSIONS,
    EXPORT_RECORDS,
    SOURCE_TABLES,
    Table,
)
from cartlake.sources.delimited import Dialect, read_csv, write_csv
from cartlake.sources.records import (
    split_records,
    materialize_by_table,
    filter_data_records,
)
from cartlake.sources.scratch import resolve_output_dir, scratch_scope
from cartlake.sources.tables import Tables, read_table

# Cart columns most prone to corruption in a CSV round trip: free text, padding, zeros and decimals.
FRAGILE_COLUMNS = """
    id id_cliente fecha_unix email provincia monto cantidad cp comentarios comentarios_internos
    costo_logistica
""".split()


def raw_path(raw_dir: str, table: Table) -> str:
    """Return a table's directory in the raw zone."""
    return f"{raw_dir}/{table.name}"


def raw_rows(records: DataFrame, table: Table) -> DataFrame:
    """Parse a table's records into raw rows, spreading carts (most of the data) over all cores."""
    if table.name == CARTS.name:
        records = ensure_parallelism(filter_data_records(records, table))
    return split_records(records, table)


def write_raw_zone(
    spark: SparkSession,
    raw_dir: str,
    get_rows: Callable[[Table], DataFrame],
    tables: Sequence[Table] = SOURCE_TABLES,
) -> None:
    """Write tables to the raw zone concurrently, overwriting their previous output."""
    map_concurrently(
        spark, lambda t: write_csv(get_rows(t), raw_path(raw_dir, t)), tables
    )


def read_raw_text(spark: SparkSession, raw_dir: str, table: Table) -> DataFrame:
    """Read a raw table with all columns as strings."""
    return read_csv(spark, raw_path(raw_dir, table), table.text_schema)


def cast_to_declared_types(df: DataFrame, table: Table) -> DataFrame:
    """Select core and optional columns, cast to their declared types; invalid values become null."""
    column_types = table.core | table.optional
    return df.selectExpr(
        *(
            f"{build_parse_sql(name, dtype)} AS {name}"
            for name, dtype in column_types.items()
        )
    )


def read_raw_zone(spark: SparkSession, raw_dir: str) -> Tables:
    """Read the seven raw tables with their declared schemas."""
    return {
        t: cast_to_declared_types(read_raw_text(spark, raw_dir, t), t)
        for t in SOURCE_TABLES
    }


@job
def origin_to_raw(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy export records to the raw zone, regardless of separator, and return its contents.

    No validation or casting is applied. Each output row contains a record's values joined by '|'.
    """
    raw_dir = resolve_output_dir(spark, output_dir, "raw")
    records = read_table(spark, data_dir, EXPORT_RECORDS)

    def copy_to_raw(source: DataFrame, tables: Sequence[Table]) -> None:
        write_raw_zone(spark, raw_dir, lambda table: raw_rows(source, table), tables)

    # Two scans: one writes the carts directly, the other materializes the six dimensions by table.
    with scratch_scope():
        run_concurrently(
            spark,
            lambda: copy_to_raw(records, [CARTS]),
            lambda: copy_to_raw(
                materialize_by_table(filter_data_records(records, *DIMENSIONS)),
                DIMENSIONS,
            ),
        )
    return union_all(
        read_raw_text(spark, raw_dir, table).selectExpr(
            f"'{table.name}' AS tabla",
            "id",
            f"array_join(array({', '.join(table.columns)}), '|', '') AS field_values",
        )
        for table in SOURCE_TABLES
    )


@job
def raw_carts_typed_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast exported carts to their declared types and deduplicate them, ignoring surplus columns.

    `copies` is the number of source records merged into each row.
    """
    raw_carts = split_records(read_table(spark, data_dir, EXPORT_RECORDS), CARTS)
    carts = cast_to_declared_types(raw_carts, CARTS)
    return carts.groupBy(*carts.columns).count().withColumnRenamed("count", "copies")


@job
def csv_zone_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip full cart rows through a semicolon CSV and the raw zone to show no data is lost.

    The only change is that empty strings are read back as null.
    """
    base_dir = resolve_output_dir(spark, output_dir, "roundtrip")
    export_path = f"{base_dir}/export"
    raw_carts_path = raw_path(f"{base_dir}/raw", CARTS)
    export_dialect = Dialect(CARTS.separator)
    write_csv(
        ensure_parallelism(read_table(spark, data_dir, CARTS)),
        export_path,
        export_dialect,
    )
    write_csv(
        read_csv(spark, export_path, CARTS.text_schema, export_dialect), raw_carts_path
    )
    return read_csv(spark, raw_carts_path, CARTS.schema).select(*FRAGILE_COLUMNS)
