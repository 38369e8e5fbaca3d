"""Deduplicate a stream across micro-batches, however late the duplicates arrive.

A streaming `dropDuplicates` without a watermark would keep a state row for every ID ever seen and
send all duplicates of a row to one task. Instead, seen IDs are stored in a bitmap table with 64 IDs
per row, and duplicates within a batch are combined before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake.operators.idsets import bitmap_bit_mask, id_words, bitmap_word_index
from cartlake.sources.commits import KeyedTable
from cartlake.sources.scratch import materialize


class StreamDeduplicator:
    """Deduplicate a stream by tracking seen IDs. Rows with the same `id` must be exact duplicates.

    Each commit also records, in `repeated`, which of the batch's IDs were already seen. This makes
    deduplication idempotent: a batch replayed after a restart produces the same result.
    """

    def __init__(self, spark: SparkSession, output_path: str):
        schema = "word bigint, bits bigint, repeated bigint"
        self.seen = KeyedTable(spark, f"{output_path}/_arrivals", ["word"], schema)

    def first_time(self, batch_name: str, batch_df: DataFrame) -> DataFrame:
        """Record the batch's IDs and return its distinct rows not seen in earlier batches."""
        self.seen.merge(
            batch_name, lambda: self._with_earlier_bits(materialize(id_words(batch_df)))
        )
        duplicate_words = self.seen.read_commit(batch_name).filter(col("repeated") != 0)
        already_seen = (bitmap_word_index("id") == duplicate_words["word"]) & (
            bitmap_bit_mask("id").bitwiseAND(duplicate_words["repeated"]) != 0
        )
        return batch_df.distinct().join(duplicate_words, already_seen, "left_anti")

    def _with_earlier_bits(self, bitmap_words: DataFrame) -> DataFrame:
        existing_words = self.seen.find(bitmap_words).selectExpr(
            "word", "bits AS earlier"
        )
        return bitmap_words.join(existing_words, "word", "left").selectExpr(
            "word",
            "bits | nvl(earlier, 0) AS bits",
            "bits & nvl(earlier, 0) AS repeated",
        )
