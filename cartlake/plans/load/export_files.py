"""Load CSV exports from a directory containing one file or subdirectory per table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans.load.discovery import SchemaDiscoveryLoad, discover_schemas
from cartlake.plans.load.pipeline import Zones
from cartlake.plans.reports.definitions import build_all_reports, open_wide_table
from cartlake.sources.catalog import SOURCE_TABLES
from cartlake.sources.csv_records import read_records
from cartlake.sources.records import materialize_by_table
from cartlake.sources.scratch import scratch_scope


def read_export_files(
    spark: SparkSession, source_dir: str, file_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the records of the seven exports, each in its table's CSV dialect.

    Each export is read from the file or directory `<table>.csv`, unless overridden in `file_names`.
    """
    file_by_table = {table.name: f"{table.name}.csv" for table in SOURCE_TABLES}
    unknown = set(file_names or {}) - set(file_by_table)
    if unknown:
        raise ValueError(
            f"{sorted(unknown)} are not among the source tables {sorted(file_by_table)}"
        )
    file_by_table.update(file_names or {})
    return read_records(
        spark, {t: f"{source_dir}/{file_by_table[t.name]}" for t in SOURCE_TABLES}
    )


def load_export_files(
    spark: SparkSession,
    source_dir: str,
    zones: Zones,
    file_names: Mapping[str, str] | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Validate export files, load the raw and trusted zones, and return the seven reports.

    Columns are matched by header name, so the files only need each table's core columns, in any
    order. Invalid records are quarantined with their file and line. Rerunning with the same
    `load_id` resumes an interrupted load and writes only the incomplete outputs.
    """
    with scratch_scope():
        records = materialize_by_table(read_export_files(spark, source_dir, file_names))
        SchemaDiscoveryLoad(records, zones, load_id).run(
            discover_schemas(records, typed=True)
        )
    return build_all_reports(open_wide_table(spark, zones.trusted))
