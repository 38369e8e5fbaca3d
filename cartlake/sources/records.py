"""Parse export files delivered as a batch or streaming table of text records (`EXPORT_RECORDS`)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_csv,
    inline,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_substr,
    size,
    split,
    when,
)

from cartlake.functions.names import quoted
from cartlake.functions.parsing import TYPE_PATTERNS, NUMBER_TYPES
from cartlake.sources.catalog import Table
from cartlake.sources.delimited import export_dialect
from cartlake.sources.scratch import scratch_folder

# Spark's CSV parser fails the whole job on a record with more fields than this.
_PARSER_MAX_FIELDS = 20_480
# Matches a quoted field, up to but not including its closing quote.
OPEN_FIELD_PATTERN = r'"(?:[^"\\]++|\\.?)*+'


def field_pattern(separator: str) -> str:
    """Return the regex for a field. Only a leading quote starts quoting; inch marks are literal."""
    return f'(?:{OPEN_FIELD_PATTERN}"|(?!"))[^{separator}]*+'


def filter_data_records(records: DataFrame, *tables: Table) -> DataFrame:
    """Return the records of the given tables, excluding headers and blank lines."""
    in_tables = col("tabla").isin([table.name for table in tables])
    return records.filter(in_tables & (col("nro") > 0) & (col("texto") != ""))


def case_by_table(
    tables: Sequence[Table], value_fn: Callable[[Table], Column | str | int]
) -> Column:
    """Build a conditional expression that selects `value_fn(table)` for each record's table."""
    return coalesce(*(when(col("tabla") == t.name, value_fn(t)) for t in tables))


def case_by_separator(
    tables: Sequence[Table], value_fn: Callable[[str], Column]
) -> Column:
    """Build a conditional expression that selects `value_fn(separator)` for each record's table."""
    record_separator = case_by_table(tables, lambda table: table.separator)
    separators = sorted({table.separator for table in tables})
    return coalesce(
        *(when(record_separator == sep, value_fn(sep)) for sep in separators)
    )


def materialize_by_table(records: DataFrame) -> DataFrame:
    """Materialize records partitioned by table, so per-table reads can use partition pruning."""
    spark = records.sparkSession
    path = f"{scratch_folder(spark, 'records')}/rows"
    records.write.partitionBy("tabla").parquet(path)
    return spark.read.schema(records.schema).parquet(path).select(*records.columns)


def ends_inside_quotes(text: Column, tables: Sequence[Table]) -> Column:
    """Check whether a record's text ends inside a quoted field."""

    def has_unclosed_quote(separator: str) -> Column:
        return text.rlike(
            rf"(?s)\A(?:{field_pattern(separator)}{separator})*+{OPEN_FIELD_PATTERN}\z"
        )

    return case_by_separator(tables, has_unclosed_quote)


def parse_record(table: Table) -> Column:
    """Parse a record into a struct of strings (null if missing or empty), dropping extra fields."""
    schema = ", ".join(f"{quoted(name)} string" for name in table.columns)
    field_regex = field_pattern(table.separator) + table.separator
    expected_fields_regex = rf"(?s)\A(?>{field_regex}){{{len(table.columns)}}}"
    may_overflow = (octet_length("texto") >= _PARSER_MAX_FIELDS) & (
        field_count_difference([table]) > 0
    )
    truncated_text = when(
        may_overflow, regexp_substr("texto", lit(expected_fields_regex))
    )
    text = coalesce(truncated_text, "texto")
    return from_csv(text, schema, export_dialect(table).field_options)


def record_fields(table: Table) -> Column:
    """Return a generator expression that expands the `parse_record` struct into columns.

    The generator ensures each record is parsed once: Spark would inline a plain `from_csv` into
    every filter that references one of its fields.
    """
    return inline(array(parse_record(table)))


def split_raw_fields(tables: Sequence[Table]) -> Column:
    """Split a record into raw fields using its table's separator, preserving quotes."""

    def split_fields(separator: str) -> Column:
        field_regex = lit(f"(?s)({field_pattern(separator)}){separator}")
        quote_aware_split = regexp_extract_all(
            concat("texto", lit(separator)), field_regex
        )
        has_quotes = col("texto").contains('"')
        return when(has_quotes, quote_aware_split).otherwise(split("texto", separator))

    return case_by_separator(tables, split_fields)


def expected_field_count(tables: Sequence[Table]) -> Column:
    """Return the number of fields in the schema of each record's table."""
    return case_by_table(tables, lambda table: len(table.columns))


def field_count_difference(tables: Sequence[Table]) -> Column:
    """Return a record's actual minus expected field count; negative if fields are missing."""
    return size(split_raw_fields(tables)) - expected_field_count(tables)


def fits_layout(table: Table) -> Column:
    """Check that a record has the expected field count and each numeric field is valid or empty.

    Matching one regex against the whole record is several times faster than splitting it and
    validating each field. Atomic groups prevent backtracking over earlier fields on a mismatch.
    """

    def build_field_regex(data_type: str) -> str:
        if data_type in NUMBER_TYPES:
            # Fast path: most fields are empty or a few digits, which fit any numeric type.
            return f'(?:[0-9]{{0,9}}+|{TYPE_PATTERNS[data_type]}|"(?:{TYPE_PATTERNS[data_type]})?")'
        return field_pattern(table.separator)

    *leading, last = map(build_field_regex, table.columns.values())
    pattern = (
        "".join(f"(?>{field_regex}{table.separator})" for field_regex in leading) + last
    )
    return col("texto").rlike(rf"(?s)\A{pattern}\z")


def split_records(records: DataFrame, table: Table) -> DataFrame:
    """Parse one table's data records into rows of string columns."""
    return filter_data_records(records, table).select(record_fields(table))
