"""Start streaming queries whose micro-batches are committed exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartlake.sources.scratch import scratch_scope


def start_batches(
    stream_df: DataFrame,
    output_path: str,
    process_batch: Callable[[str, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch's name and DataFrame.

    The query runs every `trigger_interval` if set; otherwise it processes all available data and
    stops. A batch replayed after a restart keeps its name, which tables use to detect the replay.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(f"batch-{batch_id}", batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(on_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{output_path}/_checkpoint").start()
