"""Read Parquet tables from a data directory, each a file or directory named `<table>.parquet`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cartlake.sources.catalog import SOURCE_TABLES, Table

Tables = dict[Table, DataFrame]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job over file footers."""
    return spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[Table] = SOURCE_TABLES
) -> Tables:
    """Read several tables, by default the carts and their six dimensions."""
    return {table: read_table(spark, data_dir, table) for table in tables}


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a file stream, splitting any backlog across micro-batches."""
    # The file source only accepts directories and globs. The braces turn the name into a glob, so
    # single-file tables can be streamed too.
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{{table.name}.parquet}}")
    )
