"""Helpers for building document keys and passing extra columns through operators unchanged.

A document table has `doc_id`, `text` and any number of extra columns. Unless an operator specifies
otherwise:

- Null text is treated as an empty string.
- Rows with the same id and text are the same document and get the same result.
- Documents are ordered by id with nulls last, then by text hash.
- An output column replaces an input column of the same name. Other columns are unchanged.
- Empty input returns an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, struct, xxhash64

# Column names for the document key (also the sort key) and the struct holding the input row.
DOC_KEY = "doc"
PACKED_ROW = "row"

_MAX_ID = 2**63 - 1


def document_key() -> Column:
    """Build the `DOC_KEY` value: never null, and equal only for rows with the same id and text."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    # Match the stored key's type so joins need no cast, which would hide the key's partitioning.
    return struct(doc_id, xxhash64("text")).cast(
        "struct<id: bigint, text_hash: bigint>"
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only `DOC_KEY` and `text` for each row."""
    return docs.select(document_key().alias(DOC_KEY), text_or_empty().alias("text"))


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a `PACKED_ROW` struct to avoid name collisions, and add `columns`."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias(PACKED_ROW), *aliased_cols)


def unpack_rows(df: DataFrame, *extra_cols: str, **columns: Column) -> DataFrame:
    """Unpack `PACKED_ROW` and add `extra_cols` and `columns`, replacing fields of the same name."""
    new_cols = {name: col(name) for name in extra_cols} | columns
    unpacked_cols = [
        (
            new_cols.pop(name.lower()).alias(name.lower())
            if name.lower() in new_cols
            else col(PACKED_ROW).getField(name).alias(name)
        )
        for name in df.schema[PACKED_ROW].dataType.names
    ]
    return df.select(
        *unpacked_cols, *(column.alias(name) for name, column in new_cols.items())
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, how: str, **columns: Column
) -> DataFrame:
    """Pack `docs` and join them to `findings`, which has at most one narrow row per `DOC_KEY`.

    Uses a shuffle hash join with `findings` as the build side to avoid sorting the document text.
    """
    return pack_rows(docs, doc=document_key(), **columns).join(
        findings.hint("shuffle_hash"), DOC_KEY, how
    )


def updated_text_columns(docs: DataFrame, text: Column) -> dict[str, Column]:
    """Return the column updates for rewritten text: `text`, plus `n_chars` if `docs` has it."""
    length_cols = (
        {"n_chars": length(text).cast("long")} if "n_chars" in docs.columns else {}
    )
    return {"text": text, **length_cols}
