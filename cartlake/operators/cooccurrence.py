"""Frequent item pair mining that stays exact even when a basket contains most of the items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    struct,
    when,
)

from cartlake.operators.frames import with_suffix
from cartlake.operators.ranking import top_per_group
from cartlake.operators.skew import lookup, tiled_join
from cartlake.sources.scratch import materialize


def find_frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the item pairs that co-occur in at least `min_baskets` (2 or more) baskets.

    `basket_items` must have distinct, non-null (`basket`, `item`) rows and is scanned several
    times. The result has `item_a` < `item_b`, the co-occurrence count `shared`, and each item's
    basket count in `baskets_a` and `baskets_b`.

    This is a prefix-filtered set-overlap join. Each item's `min_baskets - 1` largest baskets are
    deferred. A frequent pair must still co-occur in a basket deferred for neither item, so very
    large baskets, whose pairs would dominate the cost, generate no candidates. They are counted
    afterwards with lookups for each candidate pair.
    """
    if min_baskets < 2:
        raise ValueError("min_baskets must be at least 2")
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    with_sizes = lookup(basket_items, basket_sizes, "basket", "inner")
    items = materialize(_find_frequent_items(basket_items, with_sizes, min_baskets))

    prefix_entries = (
        lookup(
            with_sizes,
            items.select("item", "cut"),
            "item",
            "inner",
            census=basket_items,
        )
        .filter((col("size") > 1) & (struct("size", "basket") < col("cut")))
        .drop("cut")
    )
    join_keys = ["basket", "size"]
    join_sides = (
        with_suffix(prefix_entries, suffix, keep=join_keys) for suffix in ("_a", "_b")
    )
    pairs = materialize(
        tiled_join(*join_sides, join_keys, "size", "size")
        .filter(col("item_a") < col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("shared"))
    )
    with_item_a = lookup(pairs, with_suffix(items, "_a"), "item_a", "inner")
    candidates = materialize(
        lookup(with_item_a, with_suffix(items, "_b"), "item_b", "inner", pairs)
    )
    pair_counts = _add_deferred_basket_counts(candidates, basket_items, min_baskets - 1)
    frequent_pairs = pair_counts.filter(col("shared") >= min_baskets)
    return frequent_pairs.select("item_a", "item_b", "shared", "baskets_a", "baskets_b")


def _find_frequent_items(
    basket_items: DataFrame, with_sizes: DataFrame, min_baskets: int
) -> DataFrame:
    """Return the items whose basket count (`baskets`) is at least `min_baskets`.

    `aside` lists each item's deferred baskets, and the cutoff `cut` is the smallest of them.
    """
    largest_baskets = top_per_group(
        with_sizes, ["item"], [desc("size"), desc("basket")], min_baskets - 1
    )
    deferred_baskets = largest_baskets.groupBy("item").agg(
        collect_list("basket").alias("aside"),
        F.min(struct("size", "basket")).alias("cut"),
    )
    support = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    return support.filter(col("baskets") >= min_baskets).join(deferred_baskets, "item")


def _add_deferred_basket_counts(
    candidates: DataFrame, basket_items: DataFrame, num_deferred: int
) -> DataFrame:
    """Add deferred baskets to `shared`, which so far only counts those below both items' cutoffs.

    Every remaining shared basket was deferred for the item with the lower cutoff, so it is enough
    to check whether each of that item's deferred baskets contains the other item.
    """
    a_has_lower_cutoff = col("cut_a") <= col("cut_b")
    deferred_baskets = when(a_has_lower_cutoff, col("aside_a")).otherwise(
        col("aside_b")
    )
    other_item = when(a_has_lower_cutoff, col("item_b")).otherwise(col("item_a"))
    membership = basket_items.withColumn("holds", lit(1))
    pair_counts = candidates
    for index in range(num_deferred):
        lookup_keys = {"basket": deferred_baskets[index], "item": other_item}
        keys_df = candidates.withColumns(lookup_keys)
        pair_counts = (
            lookup(
                pair_counts.withColumns(lookup_keys),
                membership,
                list(lookup_keys),
                census=keys_df,
            )
            .withColumn("shared", col("shared") + coalesce("holds", lit(0)))
            .drop("holds")
        )
    return pair_counts
