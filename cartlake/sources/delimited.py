"""CSV readers and writers for the source export dialects and the single raw zone dialect."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cartlake.sources.catalog import Table

# Line breaks inside fields make a file unsplittable, so cap the size of each file.
MAX_RECORDS_PER_FILE = 500_000


@dataclass(frozen=True)
class Dialect:
    """A CSV dialect: the field separator and the escape character for quotes in quoted fields."""

    separator: str = ","
    escape: str = '"'

    @property
    def field_options(self) -> dict[str, str]:
        """Field-level Spark CSV options. Leading and trailing whitespace is preserved."""
        return {
            "sep": self.separator,
            "escape": self.escape,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }

    @property
    def read_options(self) -> dict[str, str]:
        """Options for recursively reading multiline CSV files with headers."""
        file_options = dict.fromkeys(
            ["header", "multiLine", "recursiveFileLookup"], "true"
        )
        return self.field_options | file_options

    @property
    def write_options(self) -> dict[str, str]:
        """Options for writing files that round-trip with `read_options`."""
        return self.field_options | {
            "header": "true",
            "maxRecordsPerFile": str(MAX_RECORDS_PER_FILE),
        }


# RFC 4180: comma-separated, with quotes escaped by doubling. Backslashes are literal.
RAW_DIALECT = Dialect()


def export_dialect(table: Table) -> Dialect:
    """Return a table's source export dialect: its own separator and backslash-escaped quotes."""
    return Dialect(table.separator, escape="\\")


def write_csv(df: DataFrame, path: str, dialect: Dialect = RAW_DIALECT) -> None:
    """Write a directory of CSV files with headers, overwriting any existing output."""
    df.write.mode("overwrite").options(**dialect.write_options).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    dialect: Dialect = RAW_DIALECT,
) -> DataFrame:
    """Read CSV files with `schema`, or as string columns named by the header if it is omitted.

    Empty fields and fields that cannot be parsed as their declared type become null. A header that
    does not match the schema is an error, since values would otherwise load into the wrong columns.
    """
    return spark.read.options(**dialect.read_options).csv(
        path, schema, enforceSchema=False
    )


def read_csv_inferred(
    spark: SparkSession, path: str, string_columns: Collection[str] = ()
) -> DataFrame:
    """Read raw CSV files with a schema inferred from all values, at the cost of a second pass.

    `string_columns` (lowercase names) remain strings even if all their values look numeric.
    """
    reader = spark.read.options(**RAW_DIALECT.read_options, enforceSchema=False)
    fields = [
        (
            StructField(field.name, StringType())
            if field.name.lower() in string_columns
            else field
        )
        for field in reader.csv(path, inferSchema=True).schema
    ]
    return reader.csv(path, StructType(fields))
