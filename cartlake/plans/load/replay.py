"""Repair and replay quarantined records with recoverable numeric errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    isnull,
    lit,
    regexp_replace,
    transform,
    translate,
    unix_date,
    when,
)

from cartlake.concurrency import map_concurrently
from cartlake.functions.dates import SECONDS_PER_DAY
from cartlake.functions.parsing import TYPE_PATTERNS, NUMBER_TYPES
from cartlake.operators.frames import union_all
from cartlake.plans.load.pipeline import Load, Zones, read_quarantine
from cartlake.plans.load.raw_zone import raw_path, read_raw_text
from cartlake.plans.load.validation import (
    ACCEPTED,
    BAD_NUMBER,
    record_level_verdict,
    record_id,
)
from cartlake.plans.trusted.cleaning import DATE_COLUMN_MARKER
from cartlake.plans.trusted.wide import CORE_COLUMNS
from cartlake.registry import job
from cartlake.sources.catalog import (
    CARTS,
    DIMENSIONS,
    EXPORT_RECORDS,
    SOURCE_TABLES,
    Table,
)
from cartlake.sources.files import exists, write_marker
from cartlake.sources.records import (
    case_by_separator,
    case_by_table,
    split_records,
    split_raw_fields,
)
from cartlake.sources.scratch import materialize, scratch_folder, scratch_scope
from cartlake.sources.tables import read_table

_DECIMAL_COMMA = r"\A-?[0-9]+,[0-9]+\z"
_DAY_MONTH_YEAR = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def _repair_strategies(table: Table) -> Column:
    """Return an array of each column's repair strategy for invalid numbers, in file order."""

    def choose_strategy(name: str, dtype: str) -> str:
        if name in table.surplus:
            return "blank"
        return (
            "point"
            if dtype == "double"
            else "epoch" if DATE_COLUMN_MARKER in name else "none"
        )

    return lit([choose_strategy(*column) for column in table.columns.items()])


def _repair_field(written: Column, place: Column) -> Column:
    dtype = col("types")[place]
    strategy = col("remedies")[place]
    value = regexp_replace(written, r'(?s)\A"(.*)"\z', "$1")
    is_invalid = coalesce(
        *(
            when(dtype == t, ~value.rlike(rf"\A(?:{TYPE_PATTERNS[t]})?\z"))
            for t in NUMBER_TYPES
        )
    )
    parsed_date = regexp_replace(value, _DAY_MONTH_YEAR, "$3-$2-$1").try_cast("date")
    epoch_seconds = (unix_date(parsed_date).cast("bigint") * SECONDS_PER_DAY).cast(
        "string"
    )
    repaired = (
        when(strategy == "blank", "")
        .when(
            (strategy == "point") & value.rlike(_DECIMAL_COMMA),
            translate(value, ",", "."),
        )
        .when((strategy == "epoch") & value.rlike(_DAY_MONTH_YEAR), epoch_seconds)
    )
    return coalesce(when(is_invalid, repaired), written)


def repair_records(quarantine: DataFrame) -> DataFrame:
    """Repair the records rejected as 'bad_number' and return those that now pass validation.

    Invalid numbers in surplus columns are blanked, decimal commas become decimal points, and
    d/M/yyyy dates in epoch columns are converted to epoch seconds at midnight UTC.
    """
    metadata_cols = {
        "types": case_by_table(
            SOURCE_TABLES, lambda table: lit(list(table.columns.values()))
        ),
        "remedies": case_by_table(SOURCE_TABLES, _repair_strategies),
    }
    text = case_by_separator(
        SOURCE_TABLES, lambda separator: array_join("fields", separator)
    )
    repaired = materialize(
        quarantine.filter(col("verdict") == BAD_NUMBER)
        .withColumns(metadata_cols)
        .withColumn("fields", transform(split_raw_fields(SOURCE_TABLES), _repair_field))
        .select("id_linea", "tabla", text.alias("texto"))
    )
    return repaired.filter(record_level_verdict(SOURCE_TABLES) == ACCEPTED)


def _select_replayable_records(repaired: DataFrame, raw_dir: str) -> DataFrame:
    """Return all repaired carts, plus the first record for each dimension id not in the raw zone."""
    is_cart = col("tabla") == CARTS.name
    candidates = repaired.filter(~is_cart).select(
        "tabla", record_id(DIMENSIONS).alias("id"), "id_linea"
    )
    existing_keys = union_all(
        read_raw_text(repaired.sparkSession, raw_dir, table).select(
            lit(table.name).alias("tabla"), col("id").cast("bigint")
        )
        for table in DIMENSIONS
    )
    first_per_key = candidates.groupBy("tabla", "id").agg(
        F.min("id_linea").alias("id_linea")
    )
    new_keys = first_per_key.join(
        existing_keys.distinct(), ["tabla", "id"], "left_anti"
    )
    return repaired.filter(is_cart).unionByName(
        repaired.join(new_keys, "id_linea", "left_semi")
    )


def replay_quarantine(load: Load) -> None:
    """Move a completed load's repairable records from quarantine to the raw and trusted zones.

    The records to replay are selected once and checkpointed. Every later step overwrites its own
    output from that checkpoint, so an interrupted replay can be retried and rerunning a completed
    one is a no-op.
    """
    spark, zones = load.spark, load.zones
    if not load.is_complete(raw_path(zones.raw, CARTS)):
        raise ValueError(f"the zones do not hold the load {load.load_id}")
    checkpoint_dir = f"{zones.quarantine}-replay"
    checkpoint_marker, done_marker = (
        f"{checkpoint_dir}/_{step}-{load.load_id}" for step in ("DECIDED", "FINISHED")
    )
    if exists(spark, done_marker):
        return
    if not exists(spark, checkpoint_marker):
        with scratch_scope():
            quarantine = read_quarantine(spark, zones)
            replayable = _select_replayable_records(
                materialize(repair_records(quarantine)), zones.raw
            )
            repaired_text = replayable.select("id_linea", col("texto").alias("mended"))
            load.write_parquet(
                quarantine.join(repaired_text, "id_linea", "left"), checkpoint_dir
            )
        write_marker(spark, checkpoint_marker)

    records = spark.read.parquet(checkpoint_dir)
    replayable = records.withColumn("texto", col("mended"))

    def replay_table(table: Table) -> None:
        load.write_raw(
            split_records(replayable, table), f"{raw_path(zones.raw, table)}/released"
        )

    map_concurrently(spark, replay_table, SOURCE_TABLES)
    load.write_parquet(
        records.filter(isnull("mended")).drop("mended"), zones.quarantine
    )
    load.mark_complete(zones.quarantine)
    load.rebuild_trusted_zone()
    write_marker(spark, done_marker)


@job
def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Repair and replay recoverable quarantined records, and return the updated wide table.

    Pass the `output_dir` and `load_id` of a previous load to avoid reloading the exports.
    """
    zones = Zones.under(output_dir or scratch_folder(spark, "zones"))
    load = Load(read_table(spark, data_dir, EXPORT_RECORDS), zones, load_id)
    load.run()
    replay_quarantine(load)
    return spark.read.parquet(zones.trusted).select(*CORE_COLUMNS)
