"""Estimate each campaign's incremental revenue against a stratified control group.

The data records who opened a cart, but not who was contacted. Comparing those clients with inactive
ones would measure the effect of having a cart, regardless of campaign. A campaign's carts are
therefore compared with the other carts in their stratum: same month, recorded client sex and prior
purchase frequency bucket. Randomly assigned campaigns then have an expected uplift of zero.

The estimate is conservative. It does not attribute the visit itself to the campaign, and the
control carts may have benefited from other campaigns.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    length,
    lit,
    sqrt,
    trim,
    upper,
    when,
)

from cartlake.functions.dates import date_to_epoch, utc_month
from cartlake.functions.money import REPORT_DECIMALS, money_sum
from cartlake.plans.shop import Shop, has_order_time
from cartlake.registry import job
from cartlake.sources.catalog import CAMPAIGNS, CLIENTS, EXPORT_DATE
from cartlake.sources.scratch import materialize

STRATUM_COLUMNS = ["month", "sex", "habit"]
MIN_CONTROLS = 5
_SUM_COLUMNS = ("carts", "usd", "squares")


def _frequency_bucket(purchase_count: Column) -> Column:
    """Bucket a purchase count into ranges that double in width: 0, 1-2, 3-6 and so on."""
    return length(F.bin(purchase_count + 1)) - 1


def _aggregate_campaign_exposures(shop: Shop) -> DataFrame:
    """Return the stratum, cart count and paid USD per known client, month and campaign.

    Carts without a campaign are grouped under null.
    """
    carts = shop.carts(
        "id_cliente", "id_campania", "fecha_unix", "estado_pago", "monto_dls"
    )
    carts = shop.with_paid(
        carts.filter(
            has_order_time() & (col("fecha_unix") < date_to_epoch(EXPORT_DATE))
        )
    )
    usd = coalesce(when(col("paid"), col("monto_dls")), lit(0))
    month = utc_month("fecha_unix").alias("month")
    exposures = carts.groupBy("id_cliente", month, "id_campania").agg(
        count("*").alias("carts"),
        count_if("paid").alias("purchases"),
        money_sum(usd).alias("usd"),
        F.sum(usd**2).alias("squares"),
    )
    # Each window partition has at most one row per month and campaign, regardless of cart volume.
    cumulative_window = Window.partitionBy("id_cliente").orderBy("month")
    month_window = cumulative_window.rangeBetween(Window.currentRow, Window.currentRow)
    prior_purchases = F.sum("purchases").over(cumulative_window) - F.sum(
        "purchases"
    ).over(month_window)
    clients = shop.labels(CLIENTS, sex=coalesce(upper(trim("sexo")), lit("")))
    return exposures.join(clients, "id_cliente").withColumn(
        "habit", _frequency_bucket(prior_purchases)
    )


def _estimate_stratified_uplift(campaign_strata: DataFrame) -> DataFrame:
    """Estimate each campaign's uplift over the rest of each stratum, summed across strata.

    The variance assumes campaigns are randomly assigned within each stratum.
    """
    stratum_totals = campaign_strata.groupBy(*STRATUM_COLUMNS).agg(
        *(F.sum(name).alias(f"all_{name}") for name in _SUM_COLUMNS)
    )
    carts, usd, all_carts, all_usd = map(col, ("carts", "usd", "all_carts", "all_usd"))
    control_count = all_carts - carts
    baseline = carts * (all_usd - usd) / control_count
    variance = greatest(col("all_squares") - all_usd**2 / all_carts, lit(0)) / (
        all_carts - 1
    )

    def sum_eligible_strata(value: Column) -> Column:
        return F.sum(when(control_count >= MIN_CONTROLS, value))

    usd_metrics = {
        "usd": F.sum(usd),
        "compared_usd": sum_eligible_strata(usd),
        "baseline_usd": sum_eligible_strata(baseline),
        "uplift_usd": sum_eligible_strata(usd - baseline),
        "uplift_std_error": sqrt(
            sum_eligible_strata(variance * carts * all_carts / control_count)
        ),
    }
    return (
        campaign_strata.join(stratum_totals, STRATUM_COLUMNS)
        .groupBy("id_campania")
        .agg(
            F.sum(carts).alias("carts"),
            *(
                F.round(value, REPORT_DECIMALS).alias(name)
                for name, value in usd_metrics.items()
            ),
        )
    )


@job
def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's incremental paid USD over an equal number of control carts.

    `usd` is what known clients paid for the campaign's `carts`, and `compared_usd` is the portion
    from strata with enough controls. `uplift_usd` is `compared_usd` minus `baseline_usd`. An uplift
    within twice `uplift_std_error` of zero is not statistically significant.
    """
    shop = Shop(spark, data_dir)
    sums = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    estimates = _estimate_stratified_uplift(
        materialize(
            _aggregate_campaign_exposures(shop)
            .groupBy("id_campania", *STRATUM_COLUMNS)
            .agg(*sums)
        )
    )
    campaigns = shop.labels(CAMPAIGNS, campania="campania")
    return campaigns.join(estimates, "id_campania", "left").fillna({"carts": 0})
