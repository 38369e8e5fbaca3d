"""Article sales: rankings by province, ABC classification, affinity and hierarchy rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from cartlake.functions.money import from_cents, money_sum, to_cents
from cartlake.operators.cooccurrence import find_frequent_pairs
from cartlake.operators.hierarchy import roll_up
from cartlake.operators.ordered import group_sum, scan_groups, sum_before
from cartlake.operators.ranking import descending_order, top_per_group
from cartlake.plans.shop import Shop
from cartlake.registry import job
from cartlake.sources.catalog import ARTICLES
from cartlake.sources.scratch import materialize

ARTICLE_KEY = "id_articulo_ppal"
TOP_ARTICLES = 3
# An article qualifies for a class if higher-ranked articles total less than this percentage of revenue.
CLASS_A_PCT = 80
CLASS_B_PCT = 95
MIN_COMMON_BUYERS = 3


def _sum_paid_cents_by_article(shop: Shop) -> DataFrame:
    carts = shop.paid_carts(ARTICLE_KEY, "monto_dls").dropna()
    return carts.groupBy(ARTICLE_KEY).agg(F.sum(to_cents("monto_dls")).alias("cents"))


@job
def top_articles_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three articles by paid USD revenue in each province."""
    shop = Shop(spark, data_dir)
    carts = shop.paid_carts("id_cliente", ARTICLE_KEY, "provincia", "monto_dls").dropna(
        subset=ARTICLE_KEY
    )
    grouped_sales = shop.with_province(carts).groupBy("provincia", ARTICLE_KEY)
    totals = grouped_sales.agg(money_sum("monto_dls").alias("usd"))
    top_df = top_per_group(
        totals, ["provincia"], descending_order("usd", ARTICLE_KEY), TOP_ARTICLES
    )
    enriched_df = top_df.join(
        shop.labels(ARTICLES, nombre_shart="nombre"), ARTICLE_KEY, "left"
    )
    return enriched_df.select("provincia", "rank", ARTICLE_KEY, "nombre_shart", "usd")


@job
def article_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify articles as A, B or C by cumulative share of paid revenue."""
    ranked_articles = scan_groups(
        _sum_paid_cents_by_article(Shop(spark, data_dir)).filter(col("cents") > 0),
        [],
        descending_order("cents", ARTICLE_KEY),
        {
            "ahead": sum_before(lit(1)),
            "earlier": sum_before("cents"),
            "total": group_sum("cents"),
        },
    )
    preceding_cents = col("earlier")
    total_cents = col("total")
    return ranked_articles.select(
        ARTICLE_KEY,
        (col("ahead") + 1).alias("rank"),
        from_cents("cents").alias("usd"),
        ((preceding_cents + col("cents")) / total_cents).alias("cumulative_share"),
        when(preceding_cents * 100 < total_cents * CLASS_A_PCT, "A")
        .when(preceding_cents * 100 < total_cents * CLASS_B_PCT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


@job
def article_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article pairs with at least three buyers in common, for cross-selling.

    `lift` is the ratio of observed co-occurrence to that expected for independent purchases.
    """
    # Deduplicating by client and article also removes duplicate source rows.
    paid_carts = Shop(spark, data_dir).paid_rows("id_cliente", ARTICLE_KEY)
    purchases = materialize(paid_carts.dropna().distinct().toDF("basket", "item"))
    client_count = purchases.agg(count_distinct("basket").cast("double")).scalar()
    support_product = col("baskets_a").cast("double") * col("baskets_b")
    return find_frequent_pairs(purchases, MIN_COMMON_BUYERS).select(
        col("item_a").alias("article_a"),
        col("item_b").alias("article_b"),
        col("shared").alias("both_buyers"),
        col("baskets_a").alias("buyers_a"),
        col("baskets_b").alias("buyers_b"),
        (col("shared") * client_count / support_product).alias("lift"),
    )


@job
def article_family_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's own paid USD revenue and the total including all descendant variants.

    Articles with a cycle in their parent chain have no root, depth or branch total.
    """
    shop = Shop(spark, data_dir)
    articles = shop.labels(ARTICLES, parent="parent_articulo")
    nodes = articles.join(_sum_paid_cents_by_article(shop), ARTICLE_KEY, "left").toDF(
        "id", "parent", "own"
    )
    return roll_up(nodes).select(
        "id",
        col("root").alias("root_id"),
        col("depth").cast("int"),
        from_cents("own").alias("own_usd"),
        from_cents("branch").alias("branch_usd"),
    )
