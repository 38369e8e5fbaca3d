"""Compare the generic operators with brute-force implementations on skewed data."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from cartlake.operators.asof import asof_join
from cartlake.operators.components import connected_components
from cartlake.operators.cooccurrence import find_frequent_pairs
from cartlake.operators.hierarchy import roll_up
from cartlake.operators.idsets import count_distinct_ids
from cartlake.operators.intervals import with_run_start
from cartlake.operators.ordered import (
    first_after,
    group_sum,
    last_before,
    scan_groups,
    sum_before,
)
from cartlake.operators.quantiles import exact_quantiles
from cartlake.operators.ranking import (
    descending_order,
    top_distinct_rows,
    top_per_group,
    with_rank,
)
from cartlake.operators.sieve import split_by_bloom_filter
from cartlake.operators.similarity import find_one_edit_pairs
from cartlake.operators.sizing import fits_broadcast, ensure_parallelism
from cartlake.operators.skew import (
    HOT_ROWS_SETTING,
    find_skewed_buckets,
    skew_join,
    lookup,
    tiled_join,
)
from cartlake.operators.star import prune_dimension
from tests.support import make_df, sort_rows, collect_sorted

SCHEMA = "id bigint, key bigint, value bigint"


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def rows(rng) -> list[tuple]:
    """Return skewed rows matching `SCHEMA`: about a third have key 1 and a sixth have a null key."""
    keys = [1] * 10 + [None] * 5 + list(range(2, 17))
    return [
        (n, rng.choice(keys), rng.choice([None, None, *range(6)])) for n in range(300)
    ]


def group_rows_by_key(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    return groups


def largest_task_share(df) -> float:
    partition_counts_df = df.groupBy(spark_partition_id().alias("task")).count()
    sizes = [size for _, size in partition_counts_df.collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(any_spark, rows, how):
    left_df = make_df(any_spark, SCHEMA, rows)
    labels = [(1, "a"), (1, "b"), (3, "c"), (None, "d")]
    lookup_df = make_df(any_spark, "key bigint, label string", labels)
    assert collect_sorted(lookup(left_df, lookup_df, "key", how)) == collect_sorted(
        left_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot", [1, None])
def test_lookup_distributes_hot_key_across_partitions(cramped, hot):
    cramped.conf.set("spark.sql.shuffle.partitions", "16")
    join_key = when(col("id") < 4000, hot).otherwise(col("id"))
    left_df = cramped.range(8000).withColumn("key", join_key)
    lookup_df = cramped.range(8000).toDF("key").withColumn("label", col("key") * 2)
    assert largest_task_share(left_df.join(lookup_df, "key", "left")) > 0.5
    assert largest_task_share(lookup(left_df, lookup_df, "key")) < 0.2


@pytest.mark.parametrize("copies_of_one", [0, 200])
def test_lookup_deduplicates_with_once_per(any_spark, rows, copies_of_one):
    left_df = make_df(any_spark, SCHEMA, rows + rows[:20] + rows[:1] * copies_of_one)
    lookup_df = make_df(any_spark, "key bigint, label string", [(1, "a"), (3, "c")])
    expected_df = left_df.distinct().join(lookup_df, "key", "left")
    assert collect_sorted(
        lookup(left_df, lookup_df, "key", once_per="id")
    ) == collect_sorted(expected_df)


def test_skew_threshold_decreases_with_more_shuffle_partitions(spark):
    session = spark.newSession()
    df = session.range(400_000, numPartitions=2).selectExpr("greatest(id, 100) AS key")
    assert not find_skewed_buckets(df, ["key"])
    session.conf.set(HOT_ROWS_SETTING, "5")
    assert not find_skewed_buckets(df, ["key"])
    session.conf.set("spark.sql.shuffle.partitions", "30000")
    assert len(find_skewed_buckets(df, ["key"])) == 1


def test_lookup_rejects_mismatched_join_key_types(cramped, rows):
    with pytest.raises(TypeError, match="same types"):
        lookup(
            make_df(cramped, SCHEMA, rows), make_df(cramped, "key int", [(1,)]), "key"
        )


@pytest.mark.parametrize(
    ("limit", "fits"), [("8k", True), ("7KB", False), ("8000", True), ("-1", False)]
)
def test_fits_broadcast_uses_session_threshold(cramped, limit, fits):
    cramped.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert fits_broadcast(cramped.range(1000)) is fits


@pytest.mark.parametrize(("facts", "kept"), [(6, 3), (5000, 1000)])
def test_large_dimension_is_pruned_only_for_small_batches(cramped, facts, kept):
    cramped.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    batch_df = cramped.range(facts).selectExpr("id % 3 AS key")
    assert prune_dimension(cramped.range(1000), batch_df, "key").count() == kept


def test_ensure_parallelism_repartitions_only_small_inputs(cramped, tmp_path):
    cramped.range(10_000, numPartitions=1).write.parquet(str(tmp_path / "one"))
    df = cramped.read.parquet(str(tmp_path / "one"))
    assert (
        largest_task_share(ensure_parallelism(df))
        < 1.1 / cramped.sparkContext.defaultParallelism
    )
    cramped.conf.set("spark.sql.files.maxPartitionBytes", "10")
    assert ensure_parallelism(df) is df


def test_tiled_join_emits_each_match_once_and_balances_partitions(cramped):
    cramped.conf.set("spark.sql.shuffle.partitions", "16")
    left_df, right_df = (
        cramped.range(60).selectExpr(f"id AS {s}", "1 AS key") for s in "ab"
    )
    joined_df = tiled_join(left_df, right_df, ["key"], lit(60), lit(60), tile_rows=5)
    assert collect_sorted(joined_df.select("a", "b")) == list(
        product(range(60), repeat=2)
    )
    assert largest_task_share(joined_df) < 0.25


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_groups_matches_sequential_scan(any_spark, rows, keys):
    expected = []
    for group in group_rows_by_key(rows).values() if keys else [rows]:
        values = [value for _, _, value in group]
        non_null = [value for value in values if value is not None]
        for index, row in enumerate(group):
            preceding = [value for value in values[:index] if value is not None]
            following = [value for value in values[index + 1 :] if value is not None]
            neighbors = preceding[-1] if preceding else None, (
                following[0] if following else None
            )
            expected.append(
                (*row, *neighbors, sum(preceding), sum(non_null) if non_null else None)
            )
    aggregates = {
        "last": last_before("value"),
        "next": first_after("value"),
        "so_far": sum_before("value"),
        "total": group_sum("value"),
    }
    scanned_df = scan_groups(make_df(any_spark, SCHEMA, rows), keys, ["id"], aggregates)
    assert collect_sorted(
        scanned_df.select("id", "key", "value", *aggregates)
    ) == sort_rows(expected)


def test_scan_groups_distributes_skewed_group_across_partitions(cramped):
    cramped.conf.set("spark.sql.shuffle.partitions", "16")
    single_group_df = cramped.range(8000).withColumn("key", lit(1))
    scanned_df = scan_groups(
        single_group_df, ["key"], ["id"], {"place": sum_before(lit(1))}
    )
    assert largest_task_share(scanned_df.filter("place = id")) < 0.35


def test_asof_join_matches_latest_event_at_or_before_each_row(any_spark, rows, rng):
    left_rows = [(n, key, rng.randrange(20)) for n, key, _ in rows]
    events = [(n, key, rng.choice([None, *range(20)])) for n, key, _ in rows[:150]]

    def find_latest_event_id(key: int | None, time: int) -> int | None:
        candidates = [
            (-1 if t is None else t, n)
            for n, k, t in events
            if key is not None and k == key
        ]
        return max(
            (event for event in candidates if event[0] <= time), default=(None, None)
        )[1]

    input_dfs = (make_df(any_spark, SCHEMA, side) for side in (left_rows, events))
    joined_df = asof_join(*input_dfs, ["key"], "value", "id", name="event")
    matches_df = joined_df.select("id", col("event.id").alias("event"))
    assert collect_sorted(matches_df) == [
        (n, find_latest_event_id(key, time)) for n, key, time in left_rows
    ]


def test_quantiles_are_exact(any_spark, rows):
    rows = [row for row in rows if row[2] is not None]
    probabilities = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    actual_df = exact_quantiles(
        make_df(any_spark, SCHEMA, rows), ["key"], "value", "id", probabilities
    )
    groups = group_rows_by_key(rows)
    assert actual_df.count() == len(groups)
    for key, n, *quantiles in collect_sorted(actual_df):
        values = [value for _, _, value in groups[key]]
        assert n == len(values)
        assert quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )


def reference_rank(rows: list[tuple]) -> list[tuple]:
    sorted_rows = sorted(rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[0]))
    return [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]


def test_ranks_have_no_gaps_and_put_nulls_last(any_spark, rows):
    ranked_df = with_rank(
        make_df(any_spark, SCHEMA, rows), descending_order("value", "id")
    )
    assert collect_sorted(ranked_df) == sort_rows(reference_rank(rows))


def test_top_per_group_matches_reference_ranking(spark, rows):
    top_df = top_per_group(
        make_df(spark, SCHEMA, rows), ["key"], descending_order("value", "id"), 2
    )
    assert collect_sorted(top_df) == sort_rows(
        row for g in group_rows_by_key(rows).values() for row in reference_rank(g)[:2]
    )


@pytest.mark.parametrize("copies", [0, 3, 500])
def test_top_distinct_rows_ignores_duplicates(spark, rows, copies):
    rows_with_duplicates = rows + [reference_rank(rows)[1][:3]] * copies
    top_df = top_distinct_rows(
        make_df(spark, SCHEMA, rows_with_duplicates), descending_order("value", "id"), 5
    )
    assert collect_sorted(top_df) == sort_rows(reference_rank(rows)[:5])


def test_count_distinct_ids_is_exact_across_bigint_range(spark, rng):
    ids = [
        -(2**63),
        2**63 - 1,
        *range(-130, 130),
        *(rng.getrandbits(62) for _ in range(20)),
    ]
    rows = [(rng.choice(ids), rng.choice([None, 1, 2])) for _ in range(2000)] + [
        (None, 3)
    ]
    expected = Counter(key for row_id, key in set(rows) if row_id is not None)
    counts_df = count_distinct_ids(
        make_df(spark, "id bigint, key bigint", rows), ["key"], "ids"
    )
    assert dict(collect_sorted(counts_df)) == {**expected, 3: 0}


def test_connected_components_handles_long_chains_and_large_stars(any_spark, rng):
    nodes = rng.sample(range(-500, 500), 260)
    chain = nodes[:120]
    star = nodes[120:250]
    ring = nodes[250:]
    edges = [
        *pairwise(chain),
        *((star[0], n) for n in star),
        *pairwise(ring + ring),
        (999, 999),
    ]
    actual_df = connected_components(make_df(any_spark, "a bigint, b bigint", edges))
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, ring)
        for node in component
    ]
    assert collect_sorted(actual_df.select("node", "component", "size")) == sort_rows(
        expected
    )


def test_roll_up_handles_any_depth_and_returns_null_for_cycles(any_spark, rng):
    parents = {n: n - 1 for n in range(1, 40)}
    parents |= {n: rng.choice([3, 3, n - 1]) for n in range(40, 90)}
    parents |= {100: 101, 101: 102, 102: 100, 103: 100, 104: 104, 105: None, 106: 105}
    values = {node: rng.choice([None, 1, -4, 10]) for node in parents}

    def get_path_to_root(node: int) -> list[int]:
        path = [node]
        while parents[path[-1]] in parents:
            path.append(parents[path[-1]])
            if len(path) > len(parents):
                return []
        return path

    def build_expected_row(node: int) -> tuple:
        if not get_path_to_root(node):
            return node, None, None, None
        subtree_values = [
            values[n]
            for n in parents
            if node in get_path_to_root(n) and values[n] is not None
        ]
        return (
            node,
            get_path_to_root(node)[-1],
            len(get_path_to_root(node)) - 1,
            sum(subtree_values) if subtree_values else None,
        )

    nodes = [(node, parent, values[node]) for node, parent in parents.items()]
    rollup_df = roll_up(
        make_df(any_spark, "id bigint, parent bigint, own bigint", nodes)
    )
    actual = collect_sorted(rollup_df.select("id", "root", "depth", "branch"))
    assert actual == sort_rows(map(build_expected_row, parents))


@pytest.mark.parametrize("least", [2, 3])
def test_frequent_pairs_include_very_large_baskets(any_spark, rng, least):
    small_baskets = (rng.sample(range(45), rng.randint(1, 6)) for _ in range(40))
    baskets = [range(40), range(5, 40), *small_baskets]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= least
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual_df = find_frequent_pairs(
        make_df(any_spark, "basket bigint, item bigint", basket_items), least
    )
    assert collect_sorted(actual_df) == sort_rows(expected)


def test_one_edit_pairs_match_brute_force(spark):
    texts = [
        "".join(letters) for size in range(5) for letters in product("aé𝄞", repeat=size)
    ]

    def is_one_edit_apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    rows = [(row_id, text, row_id % 2) for row_id, text in enumerate(texts)]
    expected = [
        (id_a, id_b)
        for (id_a, text_a, town_a), (id_b, text_b, town_b) in combinations(rows, 2)
        if town_a == town_b and is_one_edit_apart(text_a, text_b)
    ]
    texts_df = make_df(spark, "id bigint, text string, town bigint", rows)
    assert (
        collect_sorted(
            find_one_edit_pairs(texts_df, "id", "text", ["town"]).select("id_a", "id_b")
        )
        == expected
    )


def test_with_run_start_groups_nested_intervals_and_those_within_max_gap(spark):
    intervals = [(1, 0, 100), (1, 10, 20), (1, 110, 110), (1, 121, 130), (2, 115, 115)]
    intervals_df = make_df(spark, "key bigint, start bigint, end bigint", intervals)
    runs_df = with_run_start(intervals_df, ["key"], "start", "end", 10, "run")
    assert [run_start for *_, run_start in collect_sorted(runs_df)] == [
        0,
        0,
        0,
        121,
        115,
    ]


def test_skew_join_matches_plain_join_when_both_sides_are_skewed(cramped):
    left_df = make_df(
        cramped, "key bigint, a bigint", [(max(n, 40), n) for n in range(60)]
    )
    right_df = make_df(
        cramped, "key bigint, b bigint", [(min(n, 40), n) for n in range(70)]
    )
    assert collect_sorted(skew_join(left_df, right_df, ["key"])) == collect_sorted(
        left_df.join(right_df, "key")
    )


def test_bloom_filter_split_has_no_false_negatives_and_preserves_all_rows(spark):
    df = make_df(spark, "key bigint", [(None,), *((n,) for n in range(1000))])
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, make_df(spark, "key bigint", [(5,), (5,), (None,)]), ["key"]
    )
    assert collect_sorted(candidates_df) == [(5,), (None,)]
    assert collect_sorted(candidates_df.union(unmatched_df)) == collect_sorted(df)
