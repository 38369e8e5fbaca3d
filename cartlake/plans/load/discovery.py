"""Schema discovery for loads: read column names from headers and infer types from values."""

import re
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, lower, translate, when

from cartlake.concurrency import map_concurrently
from cartlake.functions.names import quoted
from cartlake.functions.parsing import build_parse_sql
from cartlake.operators.frames import literal_rows, union_all
from cartlake.operators.nulls import NULL_LIMIT_PCT
from cartlake.operators.sizing import fits_broadcast
from cartlake.plans.load.pipeline import Load, Zones
from cartlake.plans.load.raw_zone import raw_path, raw_rows
from cartlake.plans.trusted.cleaning import DATE_COLUMN_MARKER, prune_columns
from cartlake.plans.trusted.wide import join_tables, align_to_wide_schema
from cartlake.registry import job
from cartlake.sources.catalog import DIMENSIONS, EXPORT_RECORDS, SOURCE_TABLES, Table
from cartlake.sources.delimited import read_csv_inferred
from cartlake.sources.files import list_names
from cartlake.sources.scratch import (
    cached_on_disk,
    scratch_folder,
    scratch_scope,
    store,
)
from cartlake.sources.tables import Tables, read_table

# Narrowest to widest. Each type can widen to any later one, except numeric to date or timestamp.
INFERRED_TYPES = ("int", "bigint", "double", "date", "timestamp", "string")
_INT, _BIGINT, _DOUBLE, _DATE, _TIMESTAMP, _STRING = range(len(INFERRED_TYPES))
# Matches the names of a Parquet table's data files and marker files.
_TABLE_FILE_PATTERN = re.compile(r"part-.*\.parquet|_SUCCESS|_LOADED-.*|_temporary")


def _infer_type_index(col_name: str) -> Column:
    """Return the index in `INFERRED_TYPES` of the narrowest type each string value parses as.

    Plain text and short integers make up nearly all values, so cheap checks for them run first.
    """

    def can_parse_as(dtype: str) -> Column:
        return expr(build_parse_sql(col_name, dtype)).isNotNull()

    value = col(col_name)
    numeric_type = (
        when(can_parse_as("int"), _INT)
        .when(can_parse_as("bigint"), _BIGINT)
        .otherwise(_DOUBLE)
    )
    return (
        when(value > ":", _STRING)
        .when(value.rlike(r"\A[0-9]{1,9}\z"), _INT)
        .when(value.rlike(r"\A-?[0-9]+([.][0-9]+)?\z"), numeric_type)
        .when(~can_parse_as("timestamp_ntz"), _STRING)
        .when(can_parse_as("date"), _DATE)
        .otherwise(_TIMESTAMP)
    )


@job
def raw_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type that fits all values of each export column; one outlier widens it."""
    records = read_table(spark, data_dir, EXPORT_RECORDS)
    values = union_all(
        raw_rows(records, table).selectExpr(
            f"'{table.name}' AS tabla", "posexplode(array(*)) AS (place, value)"
        )
        for table in SOURCE_TABLES
    )
    narrowest, widest = F.min("type"), F.max("type")
    common_type = when((narrowest <= _DOUBLE) & (widest >= _DATE), _STRING).otherwise(
        widest
    )
    inferred_type = lit([*INFERRED_TYPES])[common_type].alias("inferred_type")
    column_stats = (
        values.dropna()
        .withColumn("type", _infer_type_index("value"))
        .groupBy("tabla", (col("place") + 1).alias("column_no"))
        .agg(count("*").alias("n_values"), inferred_type)
    )
    catalog_columns = literal_rows(
        spark,
        (
            {"tabla": table.name, "column_name": name, "column_no": position}
            for table in SOURCE_TABLES
            for position, name in enumerate(table.columns, 1)
        ),
        "tabla string, column_name string, column_no int",
    )
    return (
        catalog_columns.join(column_stats, ["tabla", "column_no"], "left")
        .fillna({"n_values": 0, "inferred_type": "string"})
        .select(*catalog_columns.columns, "n_values", "inferred_type")
    )


def _build_table_schema(table: Table, header: str, typed: bool) -> Table:
    names = header.split(table.separator)
    missing = sorted(set(table.core) - set(names))
    if missing:
        raise ValueError(f"the header of {table.name} lacks the columns {missing}")
    if "" in names or len(set(names)) < len(names):
        raise ValueError(f"the header of {table.name} has an empty or a repeated name")
    types = table.columns if typed else {"id": table.core["id"]}
    columns = {name: types.get(name, "string") for name in names}
    return Table(table.name, columns, separator=table.separator)


def discover_schemas(records: DataFrame, typed: bool = False) -> list[Table]:
    """Build the seven source table schemas from their export headers, preserving column order.

    All columns except the id are strings, unless `typed` is set, in which case known columns use
    their declared types. A header must include all core columns, have no duplicates and match
    across a table's files. Only a table with no header falls back to its declared columns.
    """
    header = lower(translate("texto", '\ufeff"', ""))
    headers = records.filter((col("nro") == 0) & (col("texto") != ""))
    source_headers = headers.filter(
        col("tabla").isin([table.name for table in SOURCE_TABLES])
    )
    header_bounds = (
        source_headers.groupBy("tabla").agg(F.min(header), F.max(header)).collect()
    )
    mismatched = sorted(
        name
        for name, min_header, max_header in header_bounds
        if min_header != max_header
    )
    if mismatched:
        raise ValueError(f"the export files of {mismatched} have different headers")
    header_by_table = {name: min_header for name, min_header, _ in header_bounds}
    return [
        _build_table_schema(
            table,
            header_by_table.get(table.name, table.separator.join(table.columns)),
            typed,
        )
        for table in SOURCE_TABLES
    ]


def _cast_core_columns(df: DataFrame, table: Table) -> DataFrame:
    """Cast the core columns, which joins and reports rely on, to their declared types.

    A single malformed value causes a key or amount column to be inferred as string. That value
    becomes null here instead of failing the run. Non-core columns keep their inferred types, as do
    date columns, because the cleaning step accepts dates of any type.
    """
    missing = set(table.core) - {name.lower() for name in df.columns}
    if missing:
        raise ValueError(f"raw table {table.name} lacks the columns {sorted(missing)}")

    def build_cast_sql(name: str, dtype: str) -> str:
        target_type = (
            dtype if DATE_COLUMN_MARKER in name else table.core.get(name.lower(), dtype)
        )
        if dtype == "string":
            return build_parse_sql(quoted(name), target_type)
        return f"try_cast({quoted(name)} AS {target_type})"

    cast_exprs = (
        f"{build_cast_sql(name, dtype)} AS {quoted(name)}" for name, dtype in df.dtypes
    )
    return df.selectExpr(*cast_exprs)


def infer_raw_zone(spark: SparkSession, raw_dir: str) -> Tables:
    """Read the seven raw tables, inferring their schemas from the current files.

    Columns declared as strings stay strings, to preserve leading zeros in names and phone numbers.
    """

    def read_raw_table(table: Table) -> DataFrame:
        string_cols = [
            name for name, dtype in table.columns.items() if dtype == "string"
        ]
        return _cast_core_columns(
            read_csv_inferred(spark, raw_path(raw_dir, table), string_cols), table
        )

    return dict(
        zip(SOURCE_TABLES, map_concurrently(spark, read_raw_table, SOURCE_TABLES))
    )


class SchemaDiscoveryLoad(Load):
    """A load whose raw tables take their columns from the export headers."""

    def read_raw(self) -> Tables:
        """Read the raw zone with inferred schemas."""
        return infer_raw_zone(self.spark, self.zones.raw)


def run_trusted_stage(
    spark: SparkSession,
    raw_dir: str,
    trusted_dir: str,
    null_limit_pct: float = NULL_LIMIT_PCT,
) -> DataFrame:
    """Clean and join the tables of an existing CSV raw zone, and overwrite the wide table.

    Optional columns that are null in at least `null_limit_pct` percent of their table's rows are
    not written. Returns the table as read back, with `align_to_wide_schema` applied. Raises
    ValueError if `trusted_dir` contains anything other than a previous Parquet table.
    """
    unexpected_files = [
        name
        for name in list_names(spark, trusted_dir)
        if not _TABLE_FILE_PATTERN.fullmatch(name)
    ]
    if unexpected_files:
        raise ValueError(
            f"{trusted_dir} holds {unexpected_files[0]}, which is no part of a wide table"
        )
    with scratch_scope(), ExitStack() as stack:
        raw_tables = infer_raw_zone(spark, raw_dir)
        # Cache large dimensions so the key check, null count and join don't each re-parse the CSV.
        cached_dimensions = {
            table: stack.enter_context(
                cached_on_disk(raw_tables[table].drop(*table.surplus))
            )
            for table in DIMENSIONS
            if not fits_broadcast(raw_tables[table])
        }
        pruned = prune_columns(raw_tables | cached_dimensions, False, null_limit_pct)
        return align_to_wide_schema(
            store(join_tables(pruned, has_copies=False), trusted_dir), pruned
        )


@job
def trusted_with_inferred_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the wide table from raw CSV files with inferred schemas.

    Records are quarantined only for field count or id errors. Columns missing from the catalog
    are treated as optional, so new export columns propagate to the wide table automatically.
    """
    zones = Zones.under(output_dir or scratch_folder(spark, "zones"))
    records = read_table(spark, data_dir, EXPORT_RECORDS)
    SchemaDiscoveryLoad(records, zones).run(discover_schemas(records))
    return spark.read.parquet(zones.trusted)
