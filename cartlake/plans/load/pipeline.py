"""End-to-end load pipeline from export records to the wide table, resumable at any point."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.concurrency import map_concurrently
from cartlake.operators.frames import literal_rows, union_all
from cartlake.plans.load.raw_zone import (
    raw_path,
    raw_rows,
    read_raw_text,
    read_raw_zone,
)
from cartlake.plans.load.validation import ACCEPTED, QUARANTINE_SCHEMA, validate_records
from cartlake.plans.reports.definitions import build_all_reports, open_wide_table
from cartlake.plans.trusted.wide import build_wide_table
from cartlake.registry import job
from cartlake.sources.catalog import CARTS, EXPORT_RECORDS, SOURCE_TABLES, Table
from cartlake.sources.delimited import write_csv
from cartlake.sources.files import exists, write_marker
from cartlake.sources.records import filter_data_records
from cartlake.sources.scratch import scratch_folder, scratch_scope
from cartlake.sources.tables import Tables, read_table


@dataclass(frozen=True)
class Zones:
    """Output paths for a load's raw tables, rejected records and wide table."""

    raw: str
    quarantine: str
    trusted: str

    @classmethod
    def under(cls, base_dir: str) -> "Zones":
        """Return the three zones as subdirectories of `base_dir`."""
        return cls(f"{base_dir}/raw", f"{base_dir}/quarantine", f"{base_dir}/trusted")


class Load:
    """A single load of export records into the zones, overwriting the output of previous loads.

    Each completed output gets a marker file with the load id. The marker is stored in the output
    directory, so overwriting the directory also removes it. A rerun with the same id therefore
    skips exactly the outputs that are complete and have not been overwritten by another load.
    """

    def __init__(self, records: DataFrame, zones: Zones, load_id: str | None = None):
        self.spark = records.sparkSession
        self.records = records
        self.zones = zones
        self.load_id = load_id or uuid.uuid4().hex

    def run(self, tables: Sequence[Table] = SOURCE_TABLES) -> None:
        """Load all zones, skipping outputs that are already complete."""
        self.fill_raw_zone(tables)
        if not self.is_complete(self.zones.trusted):
            self.rebuild_trusted_zone()

    def fill_raw_zone(self, tables: Sequence[Table] = SOURCE_TABLES) -> None:
        """Validate the records, write valid ones to their raw tables and quarantine the rest."""
        table_by_path = {raw_path(self.zones.raw, table): table for table in tables}
        pending = [
            path
            for path in (self.zones.quarantine, *table_by_path)
            if not self.is_complete(path)
        ]
        if not pending:
            return
        with scratch_scope():
            validated = validate_records(self.records, tables)

            def write_output(path: str) -> None:
                if path in table_by_path:
                    self.write_raw(
                        raw_rows(
                            validated.accepted(table_by_path[path]), table_by_path[path]
                        ),
                        path,
                    )
                else:
                    self.write_parquet(validated.rejected(), path)
                self.mark_complete(path)

            map_concurrently(self.spark, write_output, pending)

    def rebuild_trusted_zone(self) -> None:
        """Build the wide table from the raw zone and write it to the trusted zone."""
        with scratch_scope():
            wide_table = build_wide_table(self.read_raw(), keyed_carts=False)
            self.write_parquet(wide_table, self.zones.trusted)
        self.mark_complete(self.zones.trusted)

    def read_raw(self) -> Tables:
        """Read the raw zone with the declared schemas."""
        return read_raw_zone(self.spark, self.zones.raw)

    def mark_complete(self, path: str) -> None:
        """Write this load's completion marker for the output at `path`."""
        write_marker(self.spark, self._marker(path))

    def is_complete(self, path: str) -> bool:
        """Return whether this load has completed the output at `path`."""
        return exists(self.spark, self._marker(path))

    def write_raw(self, df: DataFrame, path: str) -> None:
        """Write one raw table as CSV."""
        write_csv(df, path)

    def write_parquet(self, df: DataFrame, path: str) -> None:
        """Write the quarantine or the wide table as Parquet, overwriting `path`."""
        df.write.mode("overwrite").parquet(path)

    def _marker(self, path: str) -> str:
        return f"{path}/_LOADED-{self.load_id}"


def read_quarantine(spark: SparkSession, zones: Zones) -> DataFrame:
    """Read the rejected records with their validation verdicts."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(zones.quarantine)


def zone_row_counts(spark: SparkSession, zones: Zones) -> DataFrame:
    """Count rows per zone and table, reporting 0 for empty tables."""
    datasets = {
        ("raw", t.name): read_raw_text(spark, zones.raw, t) for t in SOURCE_TABLES
    }
    datasets["trusted", CARTS.name] = spark.read.parquet(zones.trusted)
    group_keys = [*datasets, *(("rejected", table.name) for table in SOURCE_TABLES)]
    zero_counts = literal_rows(
        spark,
        ({"zone_name": zone, "tabla": table, "n": 0} for zone, table in group_keys),
        "zone_name string, tabla string, n int",
    )
    tagged_dfs = [
        df.selectExpr(f"'{zone}' AS zone_name", f"'{table}' AS tabla", "1 AS n")
        for (zone, table), df in datasets.items()
    ]
    quarantine = read_quarantine(spark, zones)
    rejected = quarantine.selectExpr("'rejected' AS zone_name", "tabla", "1 AS n")
    combined = union_all([zero_counts, rejected, *tagged_dfs])
    return combined.groupBy("zone_name", "tabla").agg(F.sum("n").alias("n_rows"))


def load_and_report(
    records: DataFrame, zones: Zones, load_id: str | None = None
) -> DataFrame:
    """Run a `Load` and return the seven reports built from the resulting wide table."""
    Load(records, zones, load_id).run()
    return build_all_reports(open_wide_table(records.sparkSession, zones.trusted))


@job
def origin_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route export records to the raw zone or the quarantine, and return each record's verdict."""
    zones = Zones.under(output_dir or scratch_folder(spark, "zones"))
    records = read_table(spark, data_dir, EXPORT_RECORDS)
    Load(records, zones).fill_raw_zone()
    verdicts = read_quarantine(spark, zones).select("id_linea", "verdict")
    data_records = filter_data_records(records, *SOURCE_TABLES).select(
        "id_linea", "tabla", "archivo"
    )
    return data_records.join(verdicts, "id_linea", "left").fillna({"verdict": ACCEPTED})


@job
def origin_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Validate export records, load the raw and trusted zones, and return the reports.

    Rerunning with the same `output_dir` and `load_id` resumes an interrupted load.
    """
    zones = Zones.under(output_dir or scratch_folder(spark, "zones"))
    return load_and_report(read_table(spark, data_dir, EXPORT_RECORDS), zones, load_id)
