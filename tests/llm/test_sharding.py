"""Tests for the external shuffle against a reference Fisher-Yates, and for its output shards."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from cartlake.llm.sharding import (
    with_fisher_yates_permutation,
    distribute_to_buckets,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_documents,
    records,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted


def test_permutation_matches_sequential_fisher_yates(spark):
    buckets = make_df(
        spark, "bucket bigint, n bigint", enumerate([*range(1, 40), 1000, 20_000])
    )
    draws_expr = (
        "transform(sequence(0, int(n) - 1), i -> pmod(xxhash64(5, bucket, i), i + 1))"
    )
    for row in records(
        with_fisher_yates_permutation(buckets, 5).selectExpr(
            "*", f"{draws_expr} AS draws"
        )
    ):
        order = list(range(row["n"]))
        for i, j in enumerate(row["draws"]):
            order[i], order[j] = order[j], order[i]
        assert [order[position] for position in row["places"]] == list(range(row["n"]))


def test_bucket_permutations_are_uniformly_distributed(spark):
    buckets = spark.range(24_000).selectExpr("id AS bucket", "4 AS n")
    counts = [
        n
        for _, n in collect_sorted(
            with_fisher_yates_permutation(buckets, 0).groupBy("places").count()
        )
    ]
    assert len(counts) == 24 and 880 < min(counts) and max(counts) < 1120


def test_order_depends_on_seed_not_partitioning(any_spark):
    docs = documents(any_spark, [(doc_id, "same text") for doc_id in range(1003)])
    baseline, repartitioned, reseeded = (
        collect_sorted(shuffle_into_shards(df, 7, seed, bucket_bytes=30_000))
        for df, seed in ((docs, 1), (docs.repartition(5), 1), (docs, 2))
    )
    assert baseline == repartitioned != reseeded
    sizes = Counter(shard for *_, shard, _ in baseline)
    assert set(sizes.values()) == {143, 144}
    assert {row[2:] for row in baseline} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }
    assert 400 < sum(row[0] for row in baseline if row[2] == 0) / sizes[0] < 600


def test_write_shards_writes_edge_case_rows_once_in_slot_order(spark, tmp_path):
    rows = [
        *make_edge_case_documents(),
        (None, None),
        (None, "x"),
        (1, "twice"),
        (1, "twice"),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS Slot"
    )
    written_rows = records(write_shards(docs, str(tmp_path / "shards"), 3))
    assert_conflicting_columns_preserved(written_rows)
    assert Counter((row["doc_id"], row["text"]) for row in written_rows) == Counter(
        rows
    )
    for shard, size in enumerate([5, 4, 4]):
        slots = pq.read_table(tmp_path / "shards" / f"shard={shard}")["slot"]
        assert slots.to_pylist() == list(range(size))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(docs, str(tmp_path / "shards"), 3)


def test_rows_get_distinct_shards_when_fewer_rows_than_shards(spark):
    sharded_rows = collect_sorted(
        shuffle_into_shards(documents(spark, [(1, "a"), (2, "b"), (3, "c")]), 40)
    )
    assert len({shard for *_, shard, _ in sharded_rows}) == 3 and {
        row[-1] for row in sharded_rows
    } == {0}


def test_duplicate_rows_do_not_skew_buckets(any_spark):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(400)] + [
        (None, "a copy")
    ] * 200
    docs = with_conflicting_columns(documents(any_spark, rows))
    _, bucket_sizes = distribute_to_buckets(
        docs, seed=0, bucket_count=40, bucket_bytes=8000
    )
    counts = [row["n"] for row in bucket_sizes.collect()]
    assert sum(counts) == 600 and max(counts) < 35

    sharded_rows = shuffle_into_shards(docs, 5, bucket_bytes=8000).collect()
    assert sorted((row["shard"], row["slot"]) for row in sharded_rows) == [
        divmod(position, 120) for position in range(600)
    ]
    assert Counter((row["doc_id"], row["text"]) for row in sharded_rows) == Counter(
        rows
    )
    duplicates_per_shard = Counter(
        row["shard"] for row in sharded_rows if row["doc_id"] is None
    )
    assert all(20 < duplicates_per_shard[shard] < 60 for shard in range(5))
