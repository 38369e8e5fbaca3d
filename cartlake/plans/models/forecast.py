"""Forecast daily cart counts per article category for the coming weeks."""

import datetime as dt
import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    log,
    pmod,
    sequence,
    struct,
    when,
)

from cartlake.functions.dates import utc_date
from cartlake.plans.shop import Shop, has_order_time
from cartlake.registry import job
from cartlake.sources.catalog import ARTICLES
from cartlake.sources.scratch import materialize

FORECAST_START = dt.date(2023, 12, 4)
FORECAST_DAYS = 28
# A week that deviates from the trend by this factor (e.g. a sale or outage) gets a weight of 0.25.
ANOMALY_FACTOR = 1.2
# Exponential decay per week of age, used when estimating a category's share of the trend.
WEEKLY_DECAY = 0.9
# A category needs about this many carts before its weekday seasonality outweighs the global prior.
SEASONALITY_PRIOR_CARTS = 5000


class Trend(NamedTuple):
    """Linear trend of total weekly carts, where week 0 is the first forecast week."""

    level: float
    slope: float

    @classmethod
    def through(cls, weekly_totals: dict[int, int]) -> "Trend":
        """Fit the weekly totals with the Theil-Sen estimator, which is robust to outliers."""
        weeks, carts = np.array(sorted(weekly_totals.items()) or [(0, 0)], float).T
        earlier_idx, later_idx = np.triu_indices(len(weeks), 1)
        slopes = (carts[later_idx] - carts[earlier_idx]) / (
            weeks[later_idx] - weeks[earlier_idx]
        )
        slope = float(np.median(slopes)) if len(slopes) else 0.0
        return cls(float(np.median(carts - slope * weeks)), slope)

    def at(self, week: Column) -> Column:
        """Return the expected cart count for `week`, clamped to a minimum of one."""
        return greatest(self.level + self.slope * week, lit(1.0))


def _fit_category_models(
    history: DataFrame, weekly_totals: DataFrame, trend: Trend
) -> DataFrame:
    """Estimate each category's recency-weighted `share` of the trend and seven `weekday_shares`."""
    week, carts = col("week"), col("carts")
    scaled_residual = log(col("total") / trend.at(week)) / math.log(ANOMALY_FACTOR)
    robust_weight = F.pow(1 + scaled_residual**2, -2)
    weight = robust_weight * F.pow(WEEKLY_DECAY, -week)
    # There is one row per calendar week, which bounds both this window and the broadcast.
    week_weights = weekly_totals.select(
        week,
        robust_weight.alias("usual"),
        (weight / F.sum(weight * trend.at(week)).over(Window.partitionBy())).alias(
            "weight"
        ),
    )
    weighted_carts = carts * col("usual")
    weekday_totals = [
        F.sum(when(col("weekday") == day, weighted_carts).otherwise(0))
        for day in range(7)
    ]
    categories = (
        history.join(broadcast(week_weights), "week")
        .groupBy("category")
        .agg(
            F.sum(carts * col("weight")).alias("share"),
            F.sum(weighted_carts).alias("carts"),
            array(*weekday_totals).alias("on_day"),
        )
    )
    global_window = Window.partitionBy()
    shares = (
        (
            weekday_carts
            + SEASONALITY_PRIOR_CARTS
            * F.sum(weekday_carts).over(global_window)
            / F.sum("carts").over(global_window)
        )
        / (col("carts") + SEASONALITY_PRIOR_CARTS)
        for weekday_carts in (col("on_day")[day] for day in range(7))
    )
    return categories.withColumn("weekday_shares", array(*shares)).drop(
        "carts", "on_day"
    )


@job
def daily_cart_forecast(
    spark: SparkSession, data_dir: str, start: dt.date = FORECAST_START
) -> DataFrame:
    """Return four weeks of forecast and actual carts per category, fitted on data before `start`.

    The forecast is the category's share of the overall trend, distributed by weekday seasonality.
    All earlier weeks are used, with older and anomalous weeks (such as sales) downweighted.
    """
    shop = Shop(spark, data_dir)
    carts = shop.carts("id_articulo_ppal", "fecha_unix").filter(has_order_time())
    day_offset = datediff(utc_date("fecha_unix"), lit(start)).alias("day")
    # Wrap the category in a struct to make the join key null-safe.
    daily_counts = materialize(
        shop.attach(carts, ARTICLES, rubro="rubro")
        .groupBy(struct("rubro").alias("category"), day_offset)
        .agg(count("*").alias("carts"))
    )
    calendar_columns = {"week": floor(col("day") / 7), "weekday": pmod("day", lit(7))}
    history = daily_counts.filter(col("day") < 0).withColumns(calendar_columns)
    weekly_totals = history.groupBy("week").agg(F.sum("carts").alias("total"))
    trend = Trend.through(dict(weekly_totals.collect()))

    forecast = (
        col("share") * trend.at(col("week")) * col("weekday_shares")[col("weekday")]
    )
    return (
        _fit_category_models(history, weekly_totals, trend)
        .withColumn("day", explode(sequence(lit(0), lit(FORECAST_DAYS - 1))))
        .withColumns(calendar_columns)
        .join(daily_counts, ["category", "day"], "left")
        .select(
            "category.rubro",
            date_add(lit(start), "day").alias("fecha"),
            coalesce("carts", lit(0)).alias("actual_carts"),
            forecast.alias("forecast_carts"),
        )
    )
