"""Synthetic text, edge-case documents and reference implementations for corpus operator tests."""

import os
import random
import re
from collections.abc import Hashable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartlake.statements import build_statement
from tests.support import make_arrow_table, diff_results, make_df

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wé xö ñy".split()
COLUMNS = {
    "documents": {"doc_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "line",
    "words",
    "bucket",
    "start",
    "first",
    "lines",
    "input_0",
    "a.b",
)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate synthetic text in which short words repeat often and long words rarely do."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to `num_edits` random word substitutions, deletions or insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        replacement = generate_text(rng, rng.randint(len(words) < 2, 1))
        words[index : index + rng.randint(0, 1)] = replacement.split()
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def make_edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, blank, unusual Unicode and very long texts, each with a unique ID."""
    rng = random.Random(99)
    texts = [
        None,
        None,
        "",
        " \t\n\r\n\x0b\x0c",
        "one",
        "Two  WORDS\r\n",
        "İSTANBUL ΣΟΦΟΣ K 👩‍👩‍👧 日本語 x\x00y\x1fz\x85w",
        generate_text(rng, 20_000),
        "\n".join(["again and again"] * 300),
    ]
    return list(enumerate(texts, first_id))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` rows."""
    return make_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, using its name as its value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    """Assert that `rows` is non-empty and the columns from `with_conflicting_columns` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables to `data_dir` as Parquet; omitted tables are written empty."""
    for name, columns in COLUMNS.items():
        rows = (dict(zip(columns, row, strict=True)) for row in tables.get(name, []))
        pq.write_table(make_arrow_table(columns, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def assert_matches_sql(
    result_df: DataFrame, statement_name: str, data_dir: str
) -> None:
    """Assert that the result matches the named SQL statement in DuckDB, on that statement's columns."""
    connection = duckdb.connect()
    for table in COLUMNS:
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = pa.table(connection.sql(build_statement(statement_name)))
    assert (
        diff_results(result_df.select(*expected.column_names).toArrow(), expected)
        is None
    )


def tokenizer_path(filename: str) -> str:
    """Return the path to a vocabulary file in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
