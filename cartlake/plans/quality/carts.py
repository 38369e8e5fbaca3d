"""Detect invalid cart values and duplicate submissions, and impute missing USD amounts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    split,
    try_divide,
    when,
)

from cartlake.functions.dates import date_to_epoch, utc_date
from cartlake.functions.text import is_valid_email
from cartlake.operators.ordered import last_before, scan_groups
from cartlake.operators.quantiles import exact_quantiles
from cartlake.operators.skew import lookup
from cartlake.plans.shop import Shop, has_order_time
from cartlake.registry import job
from cartlake.sources.catalog import CARTS, EXPORT_DATE
from cartlake.sources.scratch import resolve_output_dir, store

RESUBMISSION_SECONDS = 600
OUTLIER_FACTOR = 5
OUTLIER_MIN_CARTS = 5
# The source stores timestamps as signed 32-bit epoch seconds.
LAST_EPOCH = 2**31 - 1


def _failed_checks() -> Column:
    """Return the comma-separated names of the validation checks that a cart fails."""
    order_time = col("fecha_unix")

    def is_false_or_null(condition: Column) -> Column:
        return ~coalesce(condition, lit(False))

    failure_conditions = {
        "amount": is_false_or_null(col("monto") > 0),
        "quantity": is_false_or_null(col("cantidad") > 0),
        "order_date": is_false_or_null(
            has_order_time() & (order_time < date_to_epoch(EXPORT_DATE))
        ),
        "payment_date": col("fecha_pago") < order_time,
        "paid_without_usd": col("paid") & col("monto_dls").isNull(),
        "email": ~is_valid_email("email"),
    }
    return concat_ws(
        ",", *(when(condition, name) for name, condition in failure_conditions.items())
    )


@job
def cart_value_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine carts with an invalid amount, quantity, date or email, and list the failures.

    The quarantine table has one row per cart, with the checked values and all its failed checks.
    """
    shop = Shop(spark, data_dir)
    carts = shop.carts(
        "estado_pago",
        "fecha_unix",
        "fecha_pago",
        "email",
        "monto",
        "monto_dls",
        "cantidad",
    )
    failed_checks = _failed_checks()
    invalid_carts = shop.with_paid(carts).filter(failed_checks != "")
    invalid_carts = invalid_carts.withColumn("failed_checks", split(failed_checks, ","))
    quarantine = store(
        invalid_carts, resolve_output_dir(spark, output_dir, "cart-quarantine")
    )
    return quarantine.select("id", explode("failed_checks").alias("failed_check"))


@job
def double_submitted_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders resubmitted under a new id: same client, article and amount within ten minutes.

    Each row includes the id of the first cart in its sequence and the seconds since the previous one.
    """
    shop = Shop(spark, data_dir)
    match_keys = ["id_cliente", "id_articulo_ppal", "monto"]
    carts = shop.carts(*match_keys, "fecha_unix").dropna().filter(has_order_time())
    gap_seconds = col("fecha_unix") - col("previous_unix")
    is_resubmission = coalesce(gap_seconds <= RESUBMISSION_SECONDS, lit(False))
    sequenced_carts = scan_groups(
        carts,
        match_keys,
        ["fecha_unix", "id"],
        {"previous_unix": last_before("fecha_unix")},
        {"first_id": last_before(when(~is_resubmission, col("id")))},
        census=shop.raw(CARTS).dropna(subset=match_keys),
    )
    return sequenced_carts.filter(is_resubmission).select(
        "id", "id_cliente", "first_id", gap_seconds.alias("gap_seconds")
    )


@job
def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit prices more than 5x above or below the article median, e.g. misplaced decimals."""
    article_key = "id_articulo_ppal"
    unit_prices = (
        Shop(spark, data_dir)
        .raw(CARTS)
        .filter(
            col(article_key).isNotNull()
            & (col("monto_dls") > 0)
            & (col("cantidad") > 0)
        )
        .select(
            "id", article_key, try_divide("monto_dls", "cantidad").alias("unit_usd")
        )
    )
    medians = exact_quantiles(
        unit_prices.distinct(),
        [article_key],
        "unit_usd",
        "id",
        {"median_usd": 0.5},
        census=unit_prices,
    ).filter(col("n") >= OUTLIER_MIN_CARTS)
    unit_price = col("unit_usd")
    median = col("median_usd")
    return (
        lookup(
            unit_prices.distinct(), medians, article_key, "inner", census=unit_prices
        )
        .filter(
            (unit_price > median * OUTLIER_FACTOR)
            | (unit_price < median / OUTLIER_FACTOR)
        )
        .select("id", article_key, unit_price, median)
    )


def _compute_effective_rates(dated_carts: DataFrame) -> DataFrame:
    """Compute the daily median implied exchange rate, forward-filling days without one."""
    implied_rates = dated_carts.filter(
        (col("monto") > 0) & (col("monto_dls") > 0)
    ).select(
        "id",
        col("fecha").alias("rate_date"),
        try_divide("monto", "monto_dls").alias("implied"),
    )
    rates = exact_quantiles(
        implied_rates.distinct(),
        ["rate_date"],
        "implied",
        "id",
        {"rate": 0.5},
        census=implied_rates,
    )
    next_date = lead("rate_date").over(Window.orderBy("rate_date"))
    valid_until = coalesce(date_sub(next_date, 1), utc_date(lit(LAST_EPOCH)))
    effective_dates = explode(sequence("rate_date", "until")).alias("fecha")
    return rates.withColumn("until", valid_until).select(
        effective_dates, "rate_date", "rate"
    )


@job
def usd_amount_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing USD amounts using the latest implied exchange rate as of the order date."""
    carts = (
        Shop(spark, data_dir)
        .raw(CARTS)
        .filter(has_order_time())
        .select("id", utc_date("fecha_unix").alias("fecha"), "monto", "monto_dls")
    )
    missing_usd = carts.filter(
        col("monto").isNotNull() & col("monto_dls").isNull()
    ).distinct()
    # Safe to broadcast: at most one row per day from 1970 to 2038, regardless of cart volume.
    rates = broadcast(_compute_effective_rates(carts))
    return missing_usd.join(rates, "fecha", "left").select(
        "id",
        "fecha",
        "rate_date",
        "rate",
        (col("monto") / col("rate")).alias("filled_usd"),
    )
