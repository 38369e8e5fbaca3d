"""Linear models over hashed features that predict payment probability and delivery time.

Feature hashing gives a fixed-size model with no vocabulary to build, and accepts null and unseen
values, which contribute nothing. Carts with identical inputs are first aggregated into one weighted
example, so training iterates over the distinct inputs rather than over the carts.
"""

import datetime as dt
from collections.abc import Iterable

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    nullif,
    rint,
    upper,
    when,
)

from cartlake.functions.dates import date_to_epoch
from cartlake.functions.text import to_ascii_letters
from cartlake.plans.shop import Shop, delivery_days, has_order_time
from cartlake.registry import job
from cartlake.sources.scratch import materialize, resolve_output_dir

PAYMENT_CUTOFF = dt.date(2023, 10, 1)
DELIVERY_CUTOFF = dt.date(2023, 7, 1)
NUM_HASH_FEATURES = 2**15
# L2 penalty in units of carts: values seen in far fewer carts get near-zero coefficients.
REGULARIZATION_CARTS = 5
_SOLVER_PARAMS = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 25,
    "tol": 1e-4,
}


def _with_features(df: DataFrame, inputs: Iterable[str]) -> DataFrame:
    """Add hashed `features`, treating strings as categorical and numbers as continuous."""
    hasher = FeatureHasher(
        inputCols=list(inputs), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return hasher.transform(df)


def _train(
    estimator: Estimator, examples: DataFrame, num_carts: int, output_dir: str | None
) -> Model:
    """Fit a model on `examples` with a `label` and a `weight`, representing `num_carts` carts.

    Each model is saved to a new directory and reloaded. This drops its training summary, which
    references the SparkSession and cannot always be serialized to executors.
    """
    model = estimator.setParams(
        regParam=REGULARIZATION_CARTS / num_carts, **_SOLVER_PARAMS
    ).fit(examples)
    path = (
        f"{resolve_output_dir(examples.sparkSession, output_dir, 'models')}/{model.uid}"
    )
    model.save(path)
    return type(model).load(path)


def _log_bucket(column_name: str) -> Column:
    """Round the log of a positive value to the nearest 0.25 so similar carts group together."""
    return when(col(column_name) > 0, rint(log(column_name) * 4) / 4)


@job
def payment_propensity_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = PAYMENT_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict payment probability for carts placed on or after `cutoff` with logistic regression.

    Features are limited to what is known at order time: payment method, campaign, contact
    direction, amount and quantity. `paid` is the actual outcome, included for evaluation.
    """
    shop = Shop(spark, data_dir)
    inputs = {
        "method": col("id_fpago").cast("string"),
        "campaign": col("id_campania").cast("string"),
        "contact": col("inbound").cast("string"),
        "log_usd": _log_bucket("monto_dls"),
        "has_usd": _log_bucket("monto_dls").isNotNull(),
        "log_units": _log_bucket("cantidad"),
    }
    carts = shop.carts(
        "fecha_unix",
        "estado_pago",
        "id_campania",
        "id_fpago",
        "inbound",
        "monto_dls",
        "cantidad",
    )
    carts = shop.with_paid(carts.filter(has_order_time())).withColumns(inputs)
    before_cutoff = col("fecha_unix") < date_to_epoch(cutoff)
    examples = materialize(
        carts.filter(before_cutoff)
        .groupBy(*inputs, col("paid").cast("int").alias("label"))
        .agg(count("*").alias("weight"))
        .sortWithinPartitions(*inputs, "label")
    )
    label_counts = dict(examples.groupBy("label").sum("weight").collect())
    num_carts = sum(label_counts.values())
    holdout = carts.filter(~before_cutoff)
    if len(label_counts) == 2:
        model = _train(
            LogisticRegression(),
            _with_features(examples, inputs),
            num_carts,
            output_dir,
        )
        holdout = model.transform(_with_features(holdout, inputs))
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit((label_counts.get(1, 0) + 1) / (num_carts + 2))
    return holdout.select("id", "paid", probability.alias("paid_probability"))


@job
def delivery_time_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = DELIVERY_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Return predicted and actual delivery days for carts ordered on or after `cutoff`.

    Courier and destination have multiplicative effects, so the model is log-linear. As a result it
    predicts the typical delivery time rather than a mean inflated by a few lost parcels. It is
    trained only on carts delivered before `cutoff`.
    """
    province = nullif(to_ascii_letters(upper("provincia")), lit(""))
    inputs = {
        "carrier": to_ascii_letters(upper("courier")),
        "destination": coalesce(province, "cp"),
    }
    delivered = (
        Shop(spark, data_dir)
        .carts("fecha_unix", "fecha_entrega", "courier", "provincia", "cp")
        .withColumns(inputs | {"actual_days": delivery_days()})
        .dropna(subset="actual_days")
    )
    examples = materialize(
        delivered.filter(col("fecha_entrega") < date_to_epoch(cutoff))
        .groupBy(*inputs)
        .agg(avg(log1p("actual_days")).alias("label"), count("*").alias("weight"))
        .sortWithinPartitions(*inputs)
    )
    num_carts, min_label, max_label = examples.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    holdout = delivered.filter(col("fecha_unix") >= date_to_epoch(cutoff))
    if min_label != max_label:
        model = _train(
            LinearRegression(), _with_features(examples, inputs), num_carts, output_dir
        )
        holdout = model.transform(_with_features(holdout, inputs))
    else:
        holdout = holdout.withColumn("prediction", lit(min_label or 0.0))
    predicted_days = greatest(expm1("prediction"), lit(0.0))
    return holdout.select("id", "actual_days", predicted_days.alias("predicted_days"))
