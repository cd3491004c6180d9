"""Uniform random shuffle into shards of exact sizes (Gustedt, "Randomized Permutations in a Coarse Grained Parallel
Environment", 2003).

Under a uniform random permutation, the row counts sent from each partition to each shard follow a multivariate
hypergeometric distribution. This communication matrix is sampled first, using only the partition sizes. Each partition
then permutes its rows and assigns them to shards according to its row of the matrix, and each shard permutes the rows
it receives. Rows stay in the JVM and cross the network once.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.frames import create_integer_df
from tillroll.sources.folders import checkpoint_rows

MAX_CELLS = 1 << 19

_BUCKETS_PER_TASK = 4
_ROW_INDEX_BITS = 33


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add a 0-based `shard` and `slot`, the row's contiguous index in that shard. Shard sizes differ by at most one.

    Assignment ignores column values, so nulls and duplicates are distributed like any other rows. The order depends on
    the seed and the input partitioning. The input is checkpointed first so that task retries assign the same rows.

    Each of the two broadcast tables has at most `MAX_CELLS` rows.
    """
    if not 1 <= num_shards <= MAX_CELLS:
        raise ValueError(f"shards must be between 1 and {MAX_CELLS}")
    spark = df.sparkSession
    checkpointed = checkpoint_rows(
        df.select(F.struct("*").alias("row")).coalesce(MAX_CELLS // num_shards)
    )
    partition_sizes = dict(
        sorted(checkpointed.groupBy(F.spark_partition_id()).count().collect())
    )
    matrix = sample_communication_matrix(
        list(partition_sizes.values()), num_shards, np.random.default_rng(seed)
    )
    cells = [
        (partition, shard, end - count, end)
        for partition, counts in zip(partition_sizes, matrix)
        for shard, (count, end) in enumerate(
            zip(counts.tolist(), counts.cumsum().tolist())
        )
        if count
    ]
    shard_ranges = F.broadcast(
        create_integer_df(spark, cells, ["partition", "shard", "first", "end"])
    )
    # A shard may be too large for one task, so each row gets a random bucket (`lane`) and a random position within it.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(
        math.ceil(num_partitions * _BUCKETS_PER_TASK / num_shards),
        MAX_CELLS // num_shards,
    )

    # Buckets depend only on row position, not content, so their sizes can be counted without permuting the rows.
    bucket_sizes = (
        _assign_shards(checkpointed, shard_ranges, num_buckets, seed)
        .groupBy("shard", "lane")
        .count()
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = bucket_sizes.select("shard", "lane", bucket_offset.alias("ahead"))

    random_key = F.xxhash64(
        F.lit(seed), F.lit("sender"), F.monotonically_increasing_id()
    )
    permuted = checkpointed.withColumn("draw", random_key).sortWithinPartitions("draw")
    assigned = _assign_shards(permuted, shard_ranges, num_buckets, seed).join(
        F.broadcast(bucket_offsets), ["shard", "lane"]
    )
    index_in_bucket = (
        F.row_number().over(
            Window.partitionBy("shard", "lane").orderBy("draw", "origin")
        )
        - 1
    )
    with_slots = assigned.select(
        "row",
        F.col("shard").cast("int"),
        (F.col("ahead") + index_in_bucket).alias("slot"),
    )
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return with_slots.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write Parquet files partitioned by `shard`, each sorted by `slot`. `folder` must not already exist."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _assign_shards(
    df: DataFrame, shard_ranges: DataFrame, num_buckets: int, seed: int
) -> DataFrame:
    """Assign each row a shard by its index within its partition, plus a random bucket (`lane`) and sort key (`draw`)."""
    row_id = F.col("origin")
    row_index = row_id.bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    random_key = F.xxhash64(F.lit(seed), F.lit("receiver"), row_id)
    return (
        df.select(
            "row",
            F.spark_partition_id().alias("partition"),
            F.monotonically_increasing_id().alias("origin"),
        )
        .join(shard_ranges, "partition")
        .where((row_index >= F.col("first")) & (row_index < F.col("end")))
        .select(
            "row",
            "origin",
            "shard",
            F.pmod(random_key, F.lit(num_buckets)).alias("lane"),
            random_key.alias("draw"),
        )
    )


def sample_communication_matrix(
    partition_sizes: Sequence[int], num_shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows that each partition sends to each of `num_shards` evenly sized shards."""
    unassigned_rows = sum(partition_sizes)
    capacities = [
        unassigned_rows // num_shards + (shard < unassigned_rows % num_shards)
        for shard in range(num_shards)
    ]
    matrix = np.zeros((len(partition_sizes), num_shards), np.int64)
    for partition, size in enumerate(partition_sizes):
        other_capacity, unassigned_rows = unassigned_rows, unassigned_rows - size
        for shard in range(num_shards):
            other_capacity -= capacities[shard]
            matrix[partition, shard] = num_assigned = _sample_hypergeometric(
                capacities[shard], other_capacity, size, rng
            )
            capacities[shard] -= num_assigned
            size -= num_assigned
    return matrix


def _sample_hypergeometric(
    num_good: int, num_bad: int, num_draws: int, rng: np.random.Generator
) -> int:
    """Sample the number of successes in `num_draws` draws without replacement. NumPy's sampler is limited to 1e9 items.

    Uses inverse transform sampling on a range around the mean. The probability outside it is below double precision.
    """
    mean = num_draws * num_good // max(num_good + num_bad, 1)
    half_width = 40 + 12 * math.isqrt(mean)
    lower = max(0, num_draws - num_bad, mean - half_width)
    upper = min(num_draws, num_good, mean + half_width)
    counts = np.arange(lower, upper, dtype=float)
    log_ratios = np.log(
        (num_good - counts)
        * (num_draws - counts)
        / ((counts + 1) * (num_bad - num_draws + counts + 1))
    )
    log_weights = np.append(0, log_ratios.cumsum())
    cumulative_weights = np.exp(log_weights - log_weights.max()).cumsum()
    return lower + int(
        np.searchsorted(cumulative_weights, rng.random() * cumulative_weights[-1])
    )
