"""Suppression list of erased clients, whose personal data must not be ingested again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from cartlake.operators.skew import KeyHistogram, lookup
from cartlake.plans.changes.feed import content_fingerprint
from cartlake.sources.commits import AppendTable

REQUESTED_AT = "requested_unix"


class ErasedClients:
    """Suppression list that stores only each erased `id_cliente` and its earliest request time."""

    def __init__(self, spark: SparkSession, store_dir: str):
        schema = f"id_cliente bigint, {REQUESTED_AT} bigint"
        self.table = AppendTable(spark, f"{store_dir}/_erased", schema)

    def add(self, requests: DataFrame) -> str:
        """Record the clients in the erasure requests and return a content-based commit name."""
        incoming = requests.select(
            "id_cliente", col("momento_unix").alias(REQUESTED_AT)
        )
        incoming = incoming.dropna(subset="id_cliente")
        commit_name = f"erasure-{content_fingerprint(incoming)}"
        grouped = self.table.read().unionByName(incoming).groupBy("id_cliente")
        self.table.replace(
            commit_name, lambda: grouped.agg(F.min(REQUESTED_AT).alias(REQUESTED_AT))
        )
        return commit_name

    def mark(self, df: DataFrame, join_key: str) -> DataFrame:
        """Add `REQUESTED_AT` for the client id in `join_key`, or null if it is not erased."""
        if not self.table.exists():
            return df.withColumn(REQUESTED_AT, lit(None).cast("bigint"))
        erased = self.table.read().withColumnRenamed("id_cliente", join_key)
        joined = lookup(df, erased, join_key, census=KeyHistogram(df, wide=True))
        return joined.select(*df.columns, REQUESTED_AT)

    def without(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose `id` belongs to an erased client."""
        return self.mark(df, "id").filter(isnull(REQUESTED_AT)).drop(REQUESTED_AT)
