"""Recommend articles based on the purchases of similar clients.

Clients are clustered by label propagation on the bipartite client-article graph, with the cluster
label stored in `taste`. Each article starts with its own label. For a few iterations, each client
takes the most common label among its articles, and each article takes the label with the highest
weighted vote among its buyers. A client is then recommended the best sellers of its cluster,
followed by the global best sellers.

Each purchase casts one vote per pass and purchases are never self-joined, so the cost is linear in
the number of purchases regardless of basket size.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_and,
    ceil,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from cartlake.functions.dates import date_to_epoch
from cartlake.operators.ordered import scan_groups, sum_before
from cartlake.operators.ranking import descending_order, top_per_group
from cartlake.operators.skew import KeyHistogram, lookup
from cartlake.plans.shop import Shop, has_order_time
from cartlake.registry import job
from cartlake.sources.scratch import materialize

RECOMMENDATION_CUTOFF = dt.date(2023, 7, 1)
NUM_RECOMMENDATIONS = 5
LABEL_PROPAGATION_ITERATIONS = 5
# Vote weight split across a basket's articles. Integer weights keep sums independent of row order.
_BASKET_VOTE_WEIGHT = 1_000_000
_RANKS_PER_ROW = 10_000


def _select_labels_by_vote(
    votes: DataFrame, node_column: str, weight: Column, tie_breaker: Column
) -> DataFrame:
    totals = votes.groupBy(node_column, "taste").agg(F.sum(weight).alias("votes"))
    top_labels = top_per_group(totals, [node_column], [desc("votes"), tie_breaker], 1)
    return materialize(top_labels.select(node_column, "taste"))


def _cluster_clients(purchases: DataFrame) -> DataFrame:
    """Assign each `client` a cluster label, `taste`: the seed article's buyer count and id.

    Clients break ties toward the more popular label and articles toward the less popular, which
    stops best sellers from absorbing every cluster. Single-article baskets link no articles, so
    they get zero weight.
    """
    weight = when(col("size") > 1, ceil(_BASKET_VOTE_WEIGHT / col("size"))).otherwise(0)

    def propagate_to_clients(article_labels: DataFrame) -> DataFrame:
        votes = lookup(purchases, article_labels, "article", census=key_histogram)
        return _select_labels_by_vote(votes, "client", lit(1), desc("taste"))

    key_histogram = KeyHistogram(purchases, [["client"], ["article"]])
    initial_label = struct(count("*").alias("buyers"), "article").alias("taste")
    client_labels = propagate_to_clients(
        purchases.groupBy("article").agg(initial_label)
    )
    for _ in range(LABEL_PROPAGATION_ITERATIONS):
        votes = lookup(purchases, client_labels, "client", census=key_histogram)
        client_labels = propagate_to_clients(
            _select_labels_by_vote(votes, "article", weight, asc("taste"))
        )
    return client_labels


def _expand_to_cluster_and_global_lists(df: DataFrame) -> DataFrame:
    """Emit each row twice: for its cluster's `list` and for the global list (null `taste`)."""
    list_keys = transform(
        array("taste", lit(None)), lambda label: struct(label.alias("taste"))
    )
    return df.withColumn("list", explode(list_keys)).drop("taste")


def _places_to_read(readers: DataFrame, lists: DataFrame, wanted: int) -> DataFrame:
    """Return the candidate positions (`list`, `place`) to look up for each `client`.

    For a client who bought n articles, the top n + `wanted` positions of a list contain at least
    `wanted` unpurchased articles that outrank the rest, so later positions can safely be pruned.
    """
    list_lengths = lists.groupBy("list").agg(count("*").alias("length"))
    rank_ranges = lookup(
        materialize(readers), list_lengths, "list", "inner"
    ).selectExpr("client", "list", f"least(size + {wanted}, length) - 1 AS last")
    # Explode in two steps to bound array size for clients with many purchases.
    chunk_starts = f"explode(sequence(0, last, {_RANKS_PER_ROW})) AS start"
    positions = (
        f"explode(sequence(start, least(start + {_RANKS_PER_ROW - 1}, last))) AS place"
    )
    return (
        materialize(rank_ranges)
        .selectExpr("*", chunk_starts)
        .selectExpr("client", "list", positions)
    )


def recommend(purchases: DataFrame, wanted: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return the top `wanted` unpurchased articles for each `client`, with their `rank`.

    Fewer are returned only if the client has bought every other article. `purchases` must have one
    row per `client` and `article`, and is scanned multiple times.
    """
    basket_sizes = purchases.groupBy("client").agg(count("*").alias("size"))
    client_labels = _cluster_clients(
        materialize(lookup(purchases, basket_sizes, "client"))
    )
    buyer_counts = (
        _expand_to_cluster_and_global_lists(lookup(purchases, client_labels, "client"))
        .groupBy("list", "article")
        .count()
    )
    sort_order = descending_order("count", "article")
    rank_columns = {"place": sum_before(lit(1))}
    ranked_lists = materialize(
        scan_groups(materialize(buyer_counts), ["list"], sort_order, rank_columns)
    )

    client_lists = _expand_to_cluster_and_global_lists(
        basket_sizes.join(client_labels, "client")
    )
    ranked_articles = lookup(
        _places_to_read(client_lists, ranked_lists, wanted),
        ranked_lists,
        ["list", "place"],
    )
    priority = F.min(struct(isnull("list.taste"), "place")).alias("turn")
    candidates = (
        ranked_articles.unionByName(
            purchases.select("client", "article"), allowMissingColumns=True
        )
        .groupBy("client", "article")
        .agg(priority, bool_and(col("place").isNotNull()).alias("is_new"))
        .filter("is_new")
    )
    recommendations = top_per_group(candidates, ["client"], ["turn"], wanted)
    return recommendations.select("client", "rank", "article")


@job
def article_recommendations(
    spark: SparkSession, data_dir: str, cutoff: dt.date = RECOMMENDATION_CUTOFF
) -> DataFrame:
    """Rank the top five unpurchased articles for each client with a purchase before `cutoff`."""
    paid_carts = Shop(spark, data_dir).paid_rows(
        "id_cliente", "id_articulo_ppal", "fecha_unix"
    )
    purchases = (
        paid_carts.dropna()
        .filter(has_order_time() & (col("fecha_unix") < date_to_epoch(cutoff)))
        .select(
            col("id_cliente").alias("client"), col("id_articulo_ppal").alias("article")
        )
        .distinct()
    )
    return recommend(materialize(purchases)).toDF(
        "id_cliente", "rank", "id_articulo_ppal"
    )
