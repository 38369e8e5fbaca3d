"""Correct and impute the province values that the regional reports depend on."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, struct

from cartlake.functions.text import to_ascii_letters, upper_trimmed
from cartlake.operators.similarity import find_one_edit_pairs
from cartlake.operators.skew import lookup
from cartlake.plans.shop import Shop
from cartlake.registry import job
from cartlake.sources.scratch import materialize


def _most_frequent(value_column: str, count_column: str) -> Column:
    """Aggregate to the mode as a (`minus_count`, `value`) struct; ties go to the smallest value."""
    return F.min(
        struct(
            (-col(count_column)).alias("minus_count"), col(value_column).alias("value")
        )
    )


@job
def province_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each province spelling to the most frequent spelling within an edit distance of one.

    Accents, spaces and punctuation are ignored. Spellings without letters map to null.
    """
    spellings = materialize(
        Shop(spark, data_dir)
        .cart_counts("provincia")
        .dropna()
        .groupBy(upper_trimmed("provincia").alias("spelling"))
        .agg(F.sum("carts").alias("carts"))
        .withColumn("letters", to_ascii_letters("spelling"))
    )
    normalized_forms = (
        spellings.filter(col("letters") != "")
        .groupBy("letters")
        .agg(_most_frequent("spelling", "carts").alias("best"))
    )
    fuzzy_matches = find_one_edit_pairs(
        normalized_forms, key="letters", text="letters"
    ).selectExpr("stack(2, letters_a, best_b, letters_b, best_a) AS (letters, best)")
    corrections = (
        normalized_forms.unionByName(fuzzy_matches)
        .groupBy("letters")
        .agg(F.min("best")["value"].alias("repaired"))
    )
    return lookup(spellings, corrections, "letters").select(
        "spelling", "carts", "repaired"
    )


def _normalize_location(column_name: str) -> Column:
    return nullif(upper_trimmed(column_name), lit("")).alias(column_name)


@job
def province_from_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing provinces with the most frequent one among carts from the same locality."""
    shop = Shop(spark, data_dir)
    carts = shop.carts_with_client(
        _normalize_location("provincia"), localidad=_normalize_location("localidad")
    )
    province_by_locality = (
        carts.filter(col("localidad").isNotNull() & col("provincia").isNotNull())
        .groupBy("localidad", "provincia")
        .agg(count("*").alias("votes"))
        .groupBy("localidad")
        .agg(
            _most_frequent("provincia", "votes").alias("best"),
            F.sum("votes").alias("votes"),
        )
        .select(
            "localidad",
            col("best.value").alias("inferred_provincia"),
            (-col("best.minus_count") / col("votes")).alias("vote_share"),
        )
    )
    missing_province = carts.filter(col("provincia").isNull())
    return lookup(
        missing_province, materialize(province_by_locality), "localidad"
    ).select("id", "localidad", "inferred_provincia", "vote_share")
