"""Clean streaming carts, join them to their dimensions and append them to the wide table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartlake.operators.sizing import fits_broadcast
from cartlake.plans.trusted.cleaning import clean_tables, normalize_carts
from cartlake.plans.trusted.wide import join_dimensions_for_batch
from cartlake.registry import job
from cartlake.sources.catalog import CARTS, DIMENSIONS
from cartlake.sources.commits import AppendTable
from cartlake.sources.scratch import materialize, resolve_output_dir
from cartlake.sources.tables import Tables, read_tables, stream_table
from cartlake.streaming.arrivals import StreamDeduplicator
from cartlake.streaming.runner import start_batches


def start_trusted_ingest(
    carts: DataFrame,
    raw_dimensions: Tables,
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the wide table's core columns for each new cart, deduplicating across all batches."""
    wide_table = AppendTable(carts.sparkSession, output_path)
    deduplicator = StreamDeduplicator(carts.sparkSession, output_path)
    cleaned_dimensions = clean_tables(
        {t: df.select(*t.core) for t, df in raw_dimensions.items()}
    )
    # Materialize large dimensions to avoid deduplicating them again in every batch.
    dimensions = {
        t: df if fits_broadcast(df) else materialize(df)
        for t, df in cleaned_dimensions.items()
    }

    # Join per batch rather than on the stream, so skewed client keys can be detected and salted.
    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        new_carts = normalize_carts(deduplicator.first_time(batch_name, batch_df))
        wide_table.append(
            batch_name,
            lambda: join_dimensions_for_batch(new_carts, dimensions, batch_df),
        )

    return start_batches(
        carts.select(*CARTS.core), output_path, process_batch, trigger_interval
    )


@job
def stream_trusted_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append available carts to the wide table and return its carts with their cleaned labels."""
    output_path = resolve_output_dir(spark, output_dir, "trusted-stream")
    carts = stream_table(spark, data_dir, CARTS)
    start_trusted_ingest(
        carts, read_tables(spark, data_dir, DIMENSIONS), output_path
    ).awaitTermination()
    base_columns = ["id", "fecha", "email", "provincia", "monto_dls"]
    label_columns = ["campania", "rubro", "formapago", "estado_shest", "estado_shestp"]
    return AppendTable(spark, output_path).read().select(*base_columns, *label_columns)
