"""Connected components by iterative graph contraction.

Each iteration assigns every node a leader, the node with the smallest hash within two hops, and
rewrites the edges to connect those leaders (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale
via Local Contractions", 2018). Stars collapse in one iteration and paths shrink to about a third,
so the number of iterations is logarithmic and each processes less data than the previous one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from cartlake.operators.skew import lookup
from cartlake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component` (smallest node id) and component `size`.

    `edges` must have two non-null bigint columns. Edge direction and duplicates are ignored.
    """
    edges = _materialize_edges(edges.toDF("a", "b"))
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = _materialize_edges(
            _replace_with_leader(
                _replace_with_leader(edges, leaders, "a", edges), leaders, "b", edges
            )
        )

    # Compose the mappings in reverse, so each is joined to the smaller one from the next iteration.
    final_leaders = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        final_leaders = _replace_with_leader(leaders, final_leaders, "leader", leaders)
    members = materialize(final_leaders)
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup(members, components, "leader").drop("leader")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    normalized = without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(normalized.distinct())


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to its `leader`. Reseeding each iteration avoids repeating a bad ordering."""
    neighbours = edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, leader)")
    min_hash_leader = min_by("leader", xxhash64(lit(seed), "leader")).alias("leader")
    one_hop_leaders = neighbours.groupBy("node").agg(min_hash_leader)
    adjacent = neighbours.filter(col("node") != col("leader"))
    return (
        _replace_with_leader(adjacent, one_hop_leaders, "leader", adjacent)
        .groupBy("node")
        .agg(min_hash_leader)
    )


def _replace_with_leader(
    df: DataFrame, leaders: DataFrame, column: str, census: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its leader, leaving unmatched nodes unchanged."""
    mapping = leaders.select(col("node").alias(column), col("leader").alias("_next"))
    joined = lookup(df, mapping, column, census=census)
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")
