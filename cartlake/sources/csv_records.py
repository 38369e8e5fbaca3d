"""Parallel reader for CSV files whose quoted fields may contain line breaks.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell
whether it is inside a quoted field. Here each task computes every line's quote state transition for
both start states, and a prefix scan over the file then resolves each line's actual state.

Lines end at a line feed. A carriage return is stripped at the end of a record and kept elsewhere.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    shiftleft,
    sort_array,
    struct,
    when,
)

from cartlake.operators.frames import union_all
from cartlake.operators.ordered import last_before, scan_groups, sum_before
from cartlake.operators.ranking import with_rank
from cartlake.operators.skew import lookup
from cartlake.sources.catalog import EXPORT_RECORDS, Table
from cartlake.sources.records import (
    OPEN_FIELD_PATTERN,
    case_by_separator,
    ends_inside_quotes,
)
from cartlake.sources.scratch import materialize

# Maximum size of a multiline record. Above it, the opening quote is treated as unmatched.
MAX_RECORD_BYTES = 16 << 20

_FILE_KEYS = ["tabla", "archivo"]


def _with_quote_transitions(lines: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Add `from_outside` and `from_inside`: 1 if a line ends inside quotes from that state, else 0.

    A line whose closing quote would not be followed by a separator or the line end cannot continue
    a quoted field. It is flagged `restarts` and begins a new record even after an unclosed quote.
    """
    line = col("value")
    has_quote = line.contains('"')
    continuation = concat(lit('"'), line)

    def has_invalid_closing_quote(separator: str) -> Column:
        return continuation.rlike(rf'(?s)\A{OPEN_FIELD_PATTERN}"(?!{separator}|\r?\z)')

    from_outside = has_quote & ends_inside_quotes(line, tables)
    from_inside = ~has_quote | ends_inside_quotes(continuation, tables)
    return (
        lines.withColumn("from_outside", from_outside.cast("int"))
        .withColumn(
            "restarts", has_quote & case_by_separator(tables, has_invalid_closing_quote)
        )
        .withColumn(
            "from_inside",
            when(col("restarts"), col("from_outside")).otherwise(
                from_inside.cast("int")
            ),
        )
    )


def _read_numbered_lines(spark: SparkSession, paths: Mapping[Table, str]) -> DataFrame:
    """Read lines with their number (`nro`), `record` id and boundary flags (`opens`, `closes`)."""
    lines = union_all(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
            lit(table.name).alias("tabla"),
            col("_metadata.file_path").alias("archivo"),
            col("_metadata.file_block_start").alias("block"),
            "value",
        )
        for table, path in paths.items()
    )
    indexed_lines = lines.withColumn("place", monotonically_increasing_id())
    from_outside, from_inside, toggle_count = map(
        col, ("from_outside", "from_inside", "flips")
    )
    has_text = ~col("value").isin("", "\r")
    # Each line preserves, toggles or unconditionally sets the quote state. A line's start state is
    # therefore the last state set, adjusted by the parity of the toggles since then.
    starts_in_quotes = (coalesce("last_set", lit(0)) + toggle_count) % 2 == 1
    starts_record = ~starts_in_quotes | col("restarts")
    ends_record = when(starts_in_quotes, from_inside).otherwise(from_outside) == 0
    header_reached = has_text | (col("texts") > 0)
    scanned_lines = scan_groups(
        _with_quote_transitions(indexed_lines, list(paths)),
        _FILE_KEYS,
        ["block", "place"],
        {
            "flips": sum_before((from_outside > from_inside).cast("int")),
            "texts": sum_before(has_text.cast("int")),
        },
        {
            "last_set": last_before(
                when(from_outside == from_inside, from_inside - toggle_count)
            ),
            "nro": sum_before(header_reached.cast("int")),
        },
        {"opened": sum_before(starts_record.cast("int"))},
        census=lines,
    )
    return scanned_lines.filter(header_reached).select(
        *_FILE_KEYS,
        col("nro").cast("int"),
        "value",
        (col("opened") + starts_record.cast("int")).alias("record"),
        starts_record.alias("opens"),
        ends_record.alias("closes"),
    )


def _assemble_multiline_records(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Reassemble multiline records that are terminated and within `max_record_bytes`."""
    record_keys = [*_FILE_KEYS, "record"]
    is_single_line = col("opens") & col("closes")
    fragments = lines.filter(~is_single_line)
    is_valid = F.max("closes") & (F.sum(octet_length("value") + 1) <= max_record_bytes)
    record_starts = fragments.groupBy(*record_keys).agg(
        when(is_valid, F.min("nro")).alias("start")
    )
    sorted_lines = sort_array(collect_list(struct("nro", "value")))["value"]
    assembled_df = (
        lookup(fragments, record_starts, record_keys)
        .groupBy(*_FILE_KEYS, coalesce("start", "nro"))
        .agg(array_join(sorted_lines, "\n"))
    )
    return (
        lines.filter(is_single_line)
        .select(*_FILE_KEYS, "nro", "value")
        .union(assembled_df)
    )


def read_records(
    spark: SparkSession,
    paths: Mapping[Table, str],
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read each table's export file or directory as `EXPORT_RECORDS`, consistently at any size.

    `nro` is a record's starting line, counted from the header (the first non-blank line).
    `id_linea` increases with file path and `nro`. An unterminated quote does not consume later
    lines: each line becomes a separate record, and the first one fails validation.
    """
    lines = materialize(_read_numbered_lines(spark, paths))
    files = materialize(
        with_rank(lines.select(*_FILE_KEYS).distinct(), _FILE_KEYS, "file_no")
    )
    return (
        lookup(
            _assemble_multiline_records(lines, max_record_bytes),
            files,
            _FILE_KEYS,
            census=lines,
        )
        .withColumn("id_linea", shiftleft("file_no", 32) + col("nro"))
        .withColumn("texto", regexp_replace("value", r"\r\z", ""))
        .select(*EXPORT_RECORDS.columns)
    )
