"""Stream export records into the raw zone and track ingestion metrics per export file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size, when
from pyspark.sql.streaming import StreamingQuery

from cartlake.concurrency import map_concurrently
from cartlake.operators.sizing import ensure_parallelism
from cartlake.plans.load.raw_zone import raw_path
from cartlake.registry import job
from cartlake.sources.catalog import EXPORT_RECORDS, SOURCE_TABLES, Table
from cartlake.sources.commits import AppendTable
from cartlake.sources.delimited import write_csv
from cartlake.sources.records import (
    case_by_table,
    field_count_difference,
    parse_record,
    materialize_by_table,
    filter_data_records,
)
from cartlake.sources.scratch import resolve_output_dir
from cartlake.sources.tables import stream_table
from cartlake.streaming.runner import start_batches

_COUNT_COLUMNS = ("records", "short_records", "long_records", "n_values")


def _open_metrics_table(spark: SparkSession, output_path: str) -> AppendTable:
    counts_schema = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    return AppendTable(
        spark, f"{output_path}/tally", f"tabla string, archivo string, {counts_schema}"
    )


def _parse_batch(batch_df: DataFrame) -> DataFrame:
    """Parse and materialize a batch, with each record's fields in a struct named for its table."""
    parsed_structs = (
        when(col("tabla") == table.name, parse_record(table)).alias(table.name)
        for table in SOURCE_TABLES
    )
    records = ensure_parallelism(filter_data_records(batch_df, *SOURCE_TABLES))
    field_count_diff = field_count_difference(SOURCE_TABLES).alias("excess")
    return materialize_by_table(
        records.select("tabla", "archivo", field_count_diff, *parsed_structs)
    )


def _compute_record_metrics(parsed_df: DataFrame) -> DataFrame:
    """Compute per-record metrics from the same parsed values that are written to the raw zone."""
    values = case_by_table(SOURCE_TABLES, lambda table: expr(f"array({table.name}.*)"))
    return parsed_df.select(
        "tabla",
        "archivo",
        lit(1).alias("records"),
        (col("excess") < 0).cast("int").alias("short_records"),
        (col("excess") > 0).cast("int").alias("long_records"),
        size(F.filter(values, lambda value: value != "")).alias("n_values"),
    )


def start_raw_zone(
    records: DataFrame, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends records to the tables in `<output_path>/raw` and updates metrics.

    Each batch writes to its own subdirectory of each table. A batch replayed after a restart
    overwrites that subdirectory, so no records are lost or duplicated.
    """
    spark = records.sparkSession
    metrics_table = _open_metrics_table(spark, output_path)

    def write_and_compute_metrics(batch_name: str, batch_df: DataFrame) -> DataFrame:
        parsed_df = _parse_batch(batch_df)

        def write_table(table: Table) -> None:
            table_df = parsed_df.filter(col("tabla") == table.name).select(
                f"{table.name}.*"
            )
            write_csv(table_df, f"{raw_path(f'{output_path}/raw', table)}/{batch_name}")

        map_concurrently(spark, write_table, SOURCE_TABLES)
        metrics_by_file = (
            metrics_table.read()
            .unionByName(_compute_record_metrics(parsed_df))
            .groupBy("tabla", "archivo")
        )
        return metrics_by_file.agg(
            *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
        )

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        metrics_table.replace(
            batch_name, lambda: write_and_compute_metrics(batch_name, batch_df)
        )

    return start_batches(records, output_path, process_batch, trigger_interval)


def read_ingest_metrics(spark: SparkSession, output_path: str) -> DataFrame:
    """Read per-file counts of records, records with missing or extra fields, and values."""
    return _open_metrics_table(spark, output_path).read()


@job
def stream_origin_to_raw(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append available export records to the raw zone and return per-file ingestion metrics."""
    output_path = resolve_output_dir(spark, output_dir, "raw-stream")
    start_raw_zone(
        stream_table(spark, data_dir, EXPORT_RECORDS), output_path
    ).awaitTermination()
    return read_ingest_metrics(spark, output_path)
