"""Diagnose records rejected for invalid numeric values, so they can be fixed at the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    when,
)

from cartlake.functions.parsing import NUMBER_TYPES, build_parse_sql
from cartlake.operators.frames import union_all
from cartlake.plans.load.validation import BAD_NUMBER, record_level_verdict
from cartlake.registry import job
from cartlake.sources.catalog import EXPORT_RECORDS, SOURCE_TABLES, Table
from cartlake.sources.records import record_fields, filter_data_records
from cartlake.sources.tables import read_table

# Patterns that classify invalid numeric values. The first match determines the error type.
NUMBER_ERROR_PATTERNS = {
    "out_of_range": r"\A-?[0-9]+\z",
    "fraction": r"\A-?[0-9]+[.][0-9]+\z",
    "decimal_comma": r"\A-?[0-9]+,[0-9]+\z",
    "date": r"\A[0-9]+[-/][0-9]+[-/][0-9]+",
    "padded": r"\A[ \t]|[ \t]\z",
}
OTHER_ERROR_TYPE = "other"


def _extract_rejected_numeric_fields(records: DataFrame, table: Table) -> DataFrame:
    """Explode the table's 'bad_number' records into one row per numeric field."""
    rejected = filter_data_records(records, table).filter(
        record_level_verdict([table]) == BAD_NUMBER
    )
    numeric_cols = {
        name: dtype for name, dtype in table.columns.items() if dtype in NUMBER_TYPES
    }
    position = col("pos")
    return (
        rejected.select("tabla", "id_linea", record_fields(table))
        .select(
            "tabla", "id_linea", posexplode(array(*numeric_cols)).alias("pos", "value")
        )
        .withColumn("column_name", lit([*numeric_cols])[position])
        .withColumn("data_type", lit([*numeric_cols.values()])[position])
    )


@job
def damaged_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cause 'bad_number' rejections, by table, column and error type.

    `first_line` is the `id_linea` of an example record, available in full in the quarantine.
    """
    records = read_table(spark, data_dir, EXPORT_RECORDS)
    values = union_all(
        _extract_rejected_numeric_fields(records, table) for table in SOURCE_TABLES
    ).dropna()
    parse_failures = (
        when(col("data_type") == dtype, expr(build_parse_sql("value", dtype)).isNull())
        for dtype in NUMBER_TYPES
    )
    error_types = (
        when(col("value").rlike(pattern), name)
        for name, pattern in NUMBER_ERROR_PATTERNS.items()
    )
    return (
        values.filter(coalesce(*parse_failures))
        .groupBy(
            "tabla",
            "column_name",
            coalesce(*error_types, lit(OTHER_ERROR_TYPE)).alias("damage"),
        )
        .agg(count("*").alias("n_values"), F.min("id_linea").alias("first_line"))
    )
