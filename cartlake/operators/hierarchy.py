"""Roots, depths and subtree totals for a parent-child hierarchy of any depth, by pointer doubling.

After k iterations each node points to its ancestor 2**k levels up, or to its root if that is
closer, and has summed its descendants fewer than 2**k levels down. The state stays at one row per
node, and no ancestor lists are built.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from cartlake.operators.skew import lookup
from cartlake.sources.scratch import materialize


def roll_up(nodes: DataFrame) -> DataFrame:
    """Compute `root`, `depth` and `branch` from a unique `id`, a `parent` and a numeric `own`.

    A node whose parent is null or unknown is a root. `branch` sums `own` over the node and its
    descendants, ignoring nulls. All three are null for nodes that are in or lead into a cycle.
    """
    known_parents = nodes.select(col("id").alias("parent"), col("id").alias("ancestor"))
    ancestor = col("ancestor")
    state, num_unresolved = _materialize_state(
        lookup(nodes, known_parents, "parent").select(
            "id",
            "own",
            ancestor,
            coalesce(ancestor, col("id")).alias("root"),
            ancestor.isNotNull().cast("bigint").alias("depth"),
            col("own").alias("branch"),
        )
    )
    # Each iteration resolves at least one node in every unfinished tree, so if an iteration makes
    # no progress, only cycles remain.
    prev_num_unresolved = None
    while num_unresolved not in (0, prev_num_unresolved):
        prev_num_unresolved = num_unresolved
        state, num_unresolved = _materialize_state(_jump_pointers(state))
    resolved_cols = (
        when(ancestor.isNull(), col(c)).alias(c) for c in ("root", "depth", "branch")
    )
    return state.select("id", "own", *resolved_cols)


def _materialize_state(state: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the state and count the unresolved nodes (those with a non-null `ancestor`)."""
    materialized = materialize(state)
    return materialized, materialized.dropna(subset="ancestor").count()


def _jump_pointers(state: DataFrame) -> DataFrame:
    ancestor_state = state.select(
        col("id").alias("ancestor"), struct("ancestor", "root", "depth").alias("above")
    )
    descendant_totals = (
        state.filter(col("ancestor").isNotNull())
        .groupBy(col("ancestor").alias("id"))
        .agg(F.sum("branch").alias("below"))
    )
    joined = lookup(state, ancestor_state, "ancestor").join(
        descendant_totals, "id", "left"
    )
    return joined.select(
        "id",
        "own",
        col("above.ancestor").alias("ancestor"),
        coalesce("above.root", "root").alias("root"),
        (col("depth") + coalesce("above.depth", lit(0))).alias("depth"),
        coalesce(col("branch") + col("below"), "branch", "below").alias("branch"),
    )
