"""Apply Python functions to rows in Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import Context
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructType

from cartlake.functions.names import quoted
from cartlake.llm.rows import PACKED_ROW, unpack_rows
from cartlake.sources.files import resolve_hadoop_path
from cartlake.sources.scratch import scratch_folder

# Limits on how much data is converted to Python objects at once. An oversized text is never split.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024

_ARCHIVE = "cartlake-workers.zip"
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable by the executors' Python workers, once per application.

    If the library was imported from an archive, assume `--py-files` has already distributed it.
    """
    with _ship_lock:
        if any(name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles):
            return
        package_dir = Path(__file__).parents[1]
        buffer = io.BytesIO()
        if not package_dir.is_dir():
            return
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        # Create the file outside any scratch scope, since executors that start later still need it.
        path = f"{Context().run(scratch_folder, spark, 'code')}/{_ARCHIVE}"
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        stream = file_system.create(hadoop_path, False)
        stream.write(buffer.getvalue())
        stream.close()
        spark.sparkContext.addPyFile(file_system.makeQualified(hadoop_path).toString())


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose binary columns total about `SLICE_BYTES`."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, SLICE_BYTES // SLICE_ROWS)
        for column in batch.columns:
            if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        _, offsets, lengths = np.unique(
            row_sizes.cumsum() // SLICE_BYTES, return_index=True, return_counts=True
        )
        yield from map(batch.slice, offsets, lengths)


def map_columns(
    rows: DataFrame,
    function: Callable[..., Iterable],
    inputs: Sequence[str],
    outputs: str,
) -> DataFrame:
    """Apply `function` to each batch slice, replacing the `inputs` columns with `outputs`.

    `outputs` is a DDL schema such as `"n long, label string"`. The function takes a list per input
    and returns a list per output. Strings are passed as UTF-8 bytes, and null strings as `b""`.
    """
    ship_library(rows.sparkSession)
    output_schema = StructType.fromDDL(outputs)
    arrow_types = [to_arrow_type(field.dataType) for field in output_schema]
    column_names = [PACKED_ROW, *output_schema.names]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            passthrough, *input_arrays = batch.columns
            results = function(*(column.to_pylist() for column in input_arrays))
            yield pa.record_batch(
                [passthrough, *map(pa.array, results, arrow_types)], column_names
            )

    input_cols = [
        (
            coalesce(col(field.name), lit("")).cast("binary")
            if isinstance(field.dataType, StringType)
            else col(field.name)
        )
        for field in rows.select(*inputs).schema
    ]
    input_df = rows.select(
        struct(*map(quoted, rows.drop(*inputs).columns)).alias(PACKED_ROW),
        *(column.alias(f"input_{index}") for index, column in enumerate(input_cols)),
    )
    mapped_df = input_df.mapInArrow(
        process_batches, StructType([input_df.schema[PACKED_ROW], *output_schema])
    )
    return unpack_rows(mapped_df, *output_schema.names)


def map_rows(
    rows: DataFrame, function: Callable[..., tuple], inputs: Sequence[str], outputs: str
) -> DataFrame:
    """Like `map_columns`, but call `function` once per row."""
    return map_columns(
        rows, lambda *columns: zip(*map(function, *columns)), inputs, outputs
    )
