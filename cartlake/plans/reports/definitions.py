"""Definitions of the seven reports, over any DataFrame with the required wide table columns.

Count-based reports take pre-aggregated rows with a `carts` count. Null is treated as its own group,
and every ranking has a tie-breaker so results are deterministic.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    lit,
    row_number,
    when,
)

from cartlake.functions.money import percentage, report_sum
from cartlake.operators.frames import union_all
from cartlake.operators.ranking import descending_order, top_per_group, top_rows
from cartlake.sources.catalog import PAID_LABEL
from cartlake.sources.commits import read_current

# Name of the temp view that exposes the wide table to SQL.
WIDE_VIEW = "wide_carts"
TOP_COUNT = 10
TOP_METHODS = 5
# Grouping column for each grouped report.
GROUP_BY_COLUMNS = {
    "states": "estado_shestp",
    "methods": "formapago",
    "campaigns": "campania",
    "provinces": "provincia",
    "sex": "sexo",
}


def _get_top_groups(
    carts: DataFrame, group_column: str, measure_name: str, measure: Column, limit: int
) -> DataFrame:
    totals = carts.groupBy(group_column).agg(measure.alias(measure_name))
    return totals.orderBy(*descending_order(measure_name, group_column)).limit(limit)


def state_shares(counts: DataFrame) -> DataFrame:
    """Return the cart count and percentage of all carts for each payment state."""
    state = col("estado_shestp").alias("estado_compras")
    state_counts = counts.groupBy(state).agg(F.sum("carts").alias("count"))
    # The unpartitioned window is safe because there is only one row per state.
    total = F.sum("count").over(Window.partitionBy())
    return state_counts.withColumn("porcentaje", percentage("count", total))


def count_carts_by_sex(counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count carts by the client's recorded sex, along with any `extra_aggs`."""
    return counts.groupBy("sexo").agg(F.sum("carts").alias("cant"), *extra_aggs)


def get_top_payment_methods(counts: DataFrame, limit: int = TOP_METHODS) -> DataFrame:
    """Return the top payment methods by cart count."""
    return _get_top_groups(counts, "formapago", "usos", F.sum("carts"), limit)


def get_top_campaigns(paid_carts: DataFrame, limit: int = TOP_COUNT) -> DataFrame:
    """Return the top campaigns by USD revenue, grouped by campaign name."""
    total_usd = report_sum("monto_dls")
    return _get_top_groups(
        paid_carts, "campania", "monto_por_campania", total_usd, limit
    )


def get_top_provinces(carts: DataFrame, limit: int = TOP_COUNT) -> DataFrame:
    """Return the top provinces by total cart amount in USD."""
    return _get_top_groups(carts, "provincia", "usd", report_sum("monto_dls"), limit)


def _build_purchase_report(
    report_name: str, paid_carts: DataFrame, measure: str
) -> DataFrame:
    buyer = array_join(array("nombre", "apellido"), " ", null_replacement="")
    purchases = paid_carts.select("id", buyer.alias("label"), "monto", "cantidad")
    # Both rankings use the same tie-breaker columns, so Spark can reuse any upstream shuffle.
    return top_rows(
        purchases, descending_order(measure, *purchases.columns), TOP_COUNT
    ).select(
        lit(report_name).alias("report"),
        "rank",
        "label",
        col(measure).cast("double").alias("measure"),
        lit(None).cast("double").alias("porcentaje"),
    )


def _build_grouped_reports(wide_table: DataFrame) -> DataFrame:
    """Build the five grouped reports in a single scan using grouping sets."""
    group_columns = list(GROUP_BY_COLUMNS.values())
    report_name = coalesce(
        *(
            when(grouping(column) == 0, report)
            for report, column in GROUP_BY_COLUMNS.items()
        )
    )
    totals = wide_table.groupingSets(
        [[column] for column in group_columns], *group_columns
    ).agg(
        report_name.alias("report"),
        count("*").cast("double").alias("carts"),
        count_if("is_paid").alias("paid_carts"),
        report_sum("monto_dls").alias("usd"),
        report_sum(when(col("is_paid"), col("monto_dls"))).alias("paid_usd"),
    )
    report = col("report")
    measure = when(report == "campaigns", col("paid_usd")).when(
        report == "provinces", col("usd")
    )
    label = coalesce(*group_columns)
    # Give each "states" and "sex" row its own ranking group so the top-N filter keeps them all.
    report_rows = totals.filter(
        (report != "campaigns") | (col("paid_carts") > 0)
    ).select(
        report,
        label.alias("label"),
        measure.otherwise(col("carts")).alias("measure"),
        when(report.isin("states", "sex"), label).alias("contest"),
    )
    sort_order = descending_order("measure", "label")
    report_window = Window.partitionBy(report)
    share = when(
        report == "states", percentage("measure", F.sum("measure").over(report_window))
    )
    ranked = top_per_group(
        report_rows, ["report", "contest"], sort_order, TOP_COUNT
    ).select(
        report,
        row_number()
        .over(report_window.orderBy(*sort_order))
        .cast("bigint")
        .alias("rank"),
        "label",
        "measure",
        share.alias("porcentaje"),
    )
    return ranked.filter((report != "methods") | (col("rank") <= TOP_METHODS))


def build_all_reports(wide_table: DataFrame) -> DataFrame:
    """Build all seven reports as one DataFrame, using three column-pruned scans."""
    is_paid = col("estado_shestp") == PAID_LABEL
    amount_report = _build_purchase_report(
        "amount", wide_table.filter(is_paid), "monto"
    )
    quantity_report = _build_purchase_report(
        "quantity", wide_table.filter(is_paid), "cantidad"
    )
    return union_all(
        [
            _build_grouped_reports(wide_table.withColumn("is_paid", is_paid)),
            amount_report,
            quantity_report,
        ]
    )


def open_wide_table(
    spark: SparkSession, path: str, view_name: str = WIDE_VIEW
) -> DataFrame:
    """Read the stored wide table and register it as the temp view `view_name`.

    For tables updated by incremental loads or streaming, only each cart's current version is read.
    """
    wide_table = read_current(spark, path, ["id"])
    wide_table.createOrReplaceTempView(view_name)
    return wide_table
