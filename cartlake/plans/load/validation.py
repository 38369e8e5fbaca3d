"""Validate export records so that malformed ones never reach the joins.

A record's verdict is the first of these that applies: 'open_quote' (unterminated quoted field),
'field_count' (too few or too many fields), 'bad_number' (invalid value in a numeric column),
'no_id', 'conflict' (an earlier valid dimension record has the same id but different text) or 'ok'.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, regexp_extract, when, xxhash64

from cartlake.operators.skew import lookup
from cartlake.sources.catalog import CARTS, EXPORT_RECORDS, SOURCE_TABLES, Table
from cartlake.sources.records import (
    case_by_table,
    ends_inside_quotes,
    field_count_difference,
    field_pattern,
    fits_layout,
    materialize_by_table,
    filter_data_records,
)
from cartlake.sources.scratch import materialize

ACCEPTED = "ok"
BAD_NUMBER = "bad_number"
QUARANTINE_SCHEMA = f"{EXPORT_RECORDS.schema}, verdict string"


def record_id(tables: Sequence[Table]) -> Column:
    """Extract the id from a record that matches its table's schema; null if the field is empty."""

    def extract_id(table: Table) -> Column:
        field_regex = field_pattern(table.separator) + table.separator
        id_index = list(table.columns).index("id")
        return regexp_extract(
            "texto", rf'(?s)\A(?>{field_regex}){{{id_index}}}"?(-?[0-9]+)', 1
        )

    return case_by_table(tables, extract_id).try_cast("bigint")


def record_level_verdict(tables: Sequence[Table]) -> Column:
    """Return the verdict of the checks that do not depend on other records."""
    id_verdict = when(record_id(tables).isNotNull(), ACCEPTED).otherwise("no_id")
    return (
        when(case_by_table(tables, fits_layout), id_verdict)
        .when(ends_inside_quotes(col("texto"), tables), "open_quote")
        .when(field_count_difference(tables) != 0, "field_count")
        .otherwise(BAD_NUMBER)
    )


def _flag_id_conflicts(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Flag valid records whose text differs from the first valid record with the same id.

    Only ids and text hashes are shuffled to find the conflicting ids, which are usually few.
    """
    valid_id = when(col("verdict") == ACCEPTED, record_id(tables))
    hashed = records.withColumns({"id": valid_id, "text": xxhash64("texto")})
    conflicts = (
        hashed.groupBy("tabla", "id")
        .agg(
            min_by("text", "id_linea").alias("first_text"),
            ((count("id") > 0) & (F.min("text") != F.max("text"))).alias("disputed"),
        )
        .filter("disputed")
    )
    verdict = when(col("text") != col("first_text"), "conflict").otherwise(
        col("verdict")
    )
    flagged = lookup(hashed, materialize(conflicts), ["tabla", "id"]).withColumn(
        "verdict", verdict
    )
    return flagged.select(*records.columns)


class ValidatedRecords(NamedTuple):
    """Export data records, each with its validation `verdict`.

    Cart ids need not be unique, so cart records (most of the data) are validated without a shuffle.
    """

    carts: DataFrame
    dimensions: DataFrame

    def accepted(self, table: Table) -> DataFrame:
        """Return the valid records of one table."""
        records = self.carts if table.name == CARTS.name else self.dimensions
        return filter_data_records(records, table).filter(col("verdict") == ACCEPTED)

    def rejected(self) -> DataFrame:
        """Return the rejected records of all tables."""
        return self.carts.unionByName(self.dimensions).filter(
            col("verdict") != ACCEPTED
        )


def validate_records(
    records: DataFrame, tables: Sequence[Table] = SOURCE_TABLES
) -> ValidatedRecords:
    """Validate export records against their table schemas in a single materialized pass."""
    data_records = filter_data_records(records, *tables).withColumn(
        "verdict", record_level_verdict(tables)
    )
    validated = materialize_by_table(data_records)
    is_cart = col("tabla") == CARTS.name
    return ValidatedRecords(
        validated.filter(is_cart),
        _flag_id_conflicts(validated.filter(~is_cart), tables),
    )
