"""Process client requests to erase personal data (PII)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartlake.concurrency import map_concurrently, run_concurrently
from cartlake.plans.changes.erased import REQUESTED_AT
from cartlake.plans.changes.history import sync_history
from cartlake.plans.changes.trusted_store import get_or_create_store
from cartlake.registry import job
from cartlake.sources.catalog import ERASURE_REQUESTS
from cartlake.sources.tables import read_table

_PII_COLUMNS = ("nombre", "apellido", "email", "sexo")


@job
def client_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply erasure requests to the wide table and client history, and return the rows of both.

    Each client's history is deleted and their carts are anonymized. Earlier versions of both
    tables are also redacted, and later deliveries cannot reintroduce the data.
    `requested_unix` is the time of the client's earliest request.
    """
    trusted, history = stores = run_concurrently(
        spark,
        lambda: get_or_create_store(spark, data_dir, output_dir),
        lambda: sync_history(spark, data_dir, output_dir, at_once=True),
    )
    requests = read_table(spark, data_dir, ERASURE_REQUESTS)
    map_concurrently(spark, lambda store: store.erase(requests), stores)

    carts = trusted.erased.mark(trusted.wide.read(), "id_cliente").select(
        lit("trusted").alias("stored_in"),
        "id",
        lit(0).alias("version_no"),
        "id_cliente",
        *_PII_COLUMNS,
        col("provincia").alias("place"),
        "monto_dls",
        REQUESTED_AT,
    )
    versions = history.read().select(
        lit("history").alias("stored_in"),
        "id",
        "version_no",
        col("id").alias("id_cliente"),
        *_PII_COLUMNS,
        col("localidad").alias("place"),
    )
    return carts.unionByName(versions, allowMissingColumns=True)
