"""Seeded shuffle of any number of records into equal-sized shards.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket and writes it. Concatenated, the buckets form a
uniformly random permutation of all records, and each shard is a contiguous range of it. Records
cross the network once, and there is no global sort.

Random values come from hashes rather than a stateful generator, so retried tasks produce the same
output. Only built-in Spark functions are used.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrays_zip,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cartlake.llm.rows import PACKED_ROW, pack_rows, text_or_empty, unpack_rows
from cartlake.llm.steps import settled
from cartlake.operators.ordered import scan_groups, sum_before
from cartlake.operators.skew import lookup
from cartlake.sources.scratch import materialize

# Per-record memory overhead, excluding the text.
RECORD_OVERHEAD_BYTES = 512
BUCKETS_PER_TASK = 4
# A bucket is oversized above this multiple of its target size, excluding its largest record.
BUCKET_OVERFLOW_FACTOR = 4


def with_fisher_yates_permutation(buckets: DataFrame, seed: int) -> DataFrame:
    """Add `places`, a Fisher-Yates permutation of the `n` record positions in each `bucket`.

    Step i swaps position i with a random position from 0 to i. Spark arrays are immutable, so each
    swap would copy the array; instead, the swaps are traced in O(n log n) time. Each step makes two
    moves: move i puts record i at the random position, and move n + i puts the displaced record at
    position i. A moved record stays until the next step that touches its position, then makes that
    step's second move. Pointer jumping along these chains gives each record's final position.
    """
    n = col("n").cast("int")
    moves = col("moves")
    links = col("hops")
    steps = sequence(lit(0), n - 1)

    def build_move(position: Column, step: Column, move_id: Column) -> Column:
        return struct(
            position.alias("place"), step.alias("step"), move_id.alias("number")
        )

    def build_swap_moves(step: Column) -> Column:
        swap_index = pmod(xxhash64(lit(seed), "bucket", step), step + 1).cast("int")
        return array(
            build_move(swap_index, step, step), build_move(step, step, n + step)
        )

    def link_to_next_move(move: Column, index: Column) -> Column:
        next_move = get(moves, index + 1)
        successor_id = when(next_move["place"] == move["place"], n + next_move["step"])
        return struct(
            move["number"].alias("number"),
            move["place"].alias("place"),
            coalesce(successor_id, move["number"]).alias("onward"),
        )

    def jump_pointers(successors: Column, _: Column) -> Column:
        return transform(successors, lambda move_id: successors[move_id])

    last_moves = aggregate(
        sequence(lit(0), ceil(log2(n))), links["onward"], jump_pointers
    )
    positions = transform(
        F.slice(last_moves, 1, n), lambda move_id: links[move_id]["place"]
    )
    return (
        buckets.withColumn(
            "moves", sort_array(flatten(transform(steps, build_swap_moves)))
        )
        .withColumn("hops", sort_array(transform(moves, link_to_next_move)))
        .select(*buckets.columns, positions.alias("places"))
    )


def _compare_shuffle_keys(left: Column, right: Column) -> Column:
    return when(left["ticket"] < right["ticket"], -1).otherwise(
        (left["ticket"] > right["ticket"]).cast("int")
    )


def _record_bytes() -> Column:
    return octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES


def _assign_buckets(
    keyed_rows: DataFrame, bucket_count: int
) -> tuple[DataFrame, DataFrame]:
    bucketed = keyed_rows.withColumn("bucket", pmod("ticket", lit(bucket_count)))
    load = (F.sum("bytes") - F.max("bytes")).alias("load")
    return bucketed, materialize(
        bucketed.groupBy("bucket").agg(count("*").alias("n"), load)
    )


def distribute_to_buckets(
    docs: DataFrame, seed: int, bucket_count: int, bucket_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the packed rows with `ticket` and `bucket`, and the row count `n` of each bucket.

    The shuffle key `ticket` is a hash of the id and text, so duplicates share a key. In oversized
    buckets, keys are salted with each duplicate's index and the rows are redistributed.
    """
    shuffle_key = xxhash64(lit(seed), "doc_id", "text")
    bucketed, sizes = _assign_buckets(
        pack_rows(docs, ticket=shuffle_key, bytes=_record_bytes()), bucket_count
    )
    oversized = sizes.filter(
        col("load") > BUCKET_OVERFLOW_FACTOR * bucket_bytes
    ).select("bucket")
    if oversized.isEmpty():
        return bucketed, sizes
    oversized = materialize(oversized)
    skewed, rest = (
        lookup(bucketed, oversized, "bucket", how) for how in ("left_semi", "left_anti")
    )
    skewed = materialize(skewed.withColumn("arrival", monotonically_increasing_id()))
    numbered = scan_groups(
        skewed, ["ticket"], ["arrival"], {"copy": sum_before(lit(1))}
    )
    salted = numbered.withColumn("ticket", xxhash64("ticket", "copy")).select(
        *rest.columns
    )
    return _assign_buckets(rest.union(salted), bucket_count)


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    Shard row counts differ by at most one; with fewer rows than shards, some shards are empty. The
    order depends on the rows, the seed and `bucket_bytes`, but not on the input partitioning.
    Every row gets its own slot, including duplicates and rows with nulls. Rows with the same
    `doc_id` and `text` are interchangeable, and large groups of them are spread across all buckets.
    A text larger than `bucket_bytes` enlarges only its own bucket. Input columns named `shard` or
    `slot` are replaced, and empty input returns an empty result.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive")
    total_rows, total_bytes = docs.agg(count("*"), F.sum(_record_bytes())).first()
    bucket_count = math.ceil((total_bytes or 1) / bucket_bytes)
    n_tasks = math.ceil(bucket_count / BUCKETS_PER_TASK)

    bucketed, sizes = distribute_to_buckets(docs, seed, bucket_count, bucket_bytes)
    offsets = scan_groups(
        sizes.select("bucket", "n"), [], ["bucket"], {"start": sum_before("n")}
    )
    permutations = settled(
        with_fisher_yates_permutation(offsets.repartition(n_tasks, "bucket"), seed)
    )

    records = array_sort(
        collect_list(struct("ticket", PACKED_ROW)), _compare_shuffle_keys
    )[PACKED_ROW]
    buckets = (
        bucketed.repartition(n_tasks, "bucket")
        .groupBy("bucket")
        .agg(records.alias(PACKED_ROW))
    )
    shuffled = buckets.join(permutations.hint("shuffle_hash"), "bucket").select(
        "start", inline(arrays_zip(PACKED_ROW, "places")).alias(PACKED_ROW, "place")
    )

    def int_divide(dividend: Column, divisor: int) -> Column:
        return call_function("div", dividend, lit(divisor))

    position = col("start") + col("place")
    shard = int_divide(position * shards, max(total_rows, 1))
    shard_start = int_divide(shard * total_rows + shards - 1, shards)
    return unpack_rows(shuffled, shard=shard.cast("int"), slot=position - shard_start)


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0) -> DataFrame:
    """Write the output of `shuffle_into_shards` to the new directory `path` and read it back.

    Each shard is a Parquet partition `shard=<number>`, with rows sorted by slot within each file.
    """
    sharded = shuffle_into_shards(docs, shards, seed)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
