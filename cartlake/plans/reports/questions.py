"""Ad hoc Spark SQL queries against the stored wide table."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans.reports.definitions import WIDE_VIEW, open_wide_table
from cartlake.plans.trusted.wide import store_wide_table
from cartlake.registry import job
from cartlake.sources.catalog import PAID_LABEL

CAMPAIGN_SALES_BY_PROVINCE = f"""
    SELECT provincia, campania, count(*) AS paid_carts, round(sum(monto_dls), 3) AS usd
    FROM {WIDE_VIEW} WHERE estado_shestp = '{PAID_LABEL}' GROUP BY ALL"""


def query_wide_table(
    spark: SparkSession, trusted_dir: str, sql: str, view_name: str = WIDE_VIEW
) -> DataFrame:
    """Register the wide table in `trusted_dir` as the temp view `view_name` and run `sql`."""
    open_wide_table(spark, trusted_dir, view_name)
    return spark.sql(sql)


@job
def wide_table_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sql: str = CAMPAIGN_SALES_BY_PROVINCE,
) -> DataFrame:
    """Write the wide table and run `sql` against it (campaign sales by province by default)."""
    trusted_dir = store_wide_table(spark, data_dir, output_dir)
    return query_wide_table(spark, trusted_dir, sql)
