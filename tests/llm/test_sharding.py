"""Test that sharding produces balanced shards, preserves all rows and shuffles them uniformly."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_scalable_plan, create_df, collect_sorted_rows
from tests.test_lost_tasks import fail_first_task_attempt
from tillroll.llm.queries import document_shards, read_table
from tillroll.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)


def assert_balanced_shards(sharded_df, num_shards):
    positions = collect_sorted_rows(sharded_df.select("shard", "slot"))
    base_size, remainder = divmod(len(positions), num_shards)
    assert positions == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(base_size + (shard < remainder))
    ]


@pytest.mark.parametrize(
    "sizes", [[], [0, 1], [5, 0, 1000, 3], [4 * 10**9, 7, 3 * 10**10]]
)
def test_communication_matrix_has_exact_marginals(sizes):
    matrix = sample_communication_matrix(sizes, 7, np.random.default_rng(0))
    assert (
        matrix.sum(axis=1).tolist() == sizes
        and np.ptp(matrix.sum(axis=0)) <= 1
        and (matrix >= 0).all()
    )


@pytest.mark.parametrize(("partition", "shard"), [(0, 0), (1, 1), (2, 2)])
def test_matrix_cell_follows_hypergeometric_distribution(partition, shard):
    sizes, rng = [5, 9, 4], np.random.default_rng(1)
    observed = Counter(
        sample_communication_matrix(sizes, 3, rng)[partition, shard]
        for _ in range(4000)
    )
    for count in range(sizes[partition] + 1):
        probability = (
            math.comb(6, count)
            * math.comb(12, sizes[partition] - count)
            / math.comb(18, sizes[partition])
        )
        assert observed[count] / 4000 == pytest.approx(probability, abs=0.025)


def test_shuffle_is_uniform_and_deterministic_per_seed(spark):
    df = spark.range(0, 30_000, numPartitions=1).union(
        spark.range(30_000, 60_000, numPartitions=5)
    )

    def get_shuffled_ids(seed):
        sharded_df = shuffle_into_shards(df, 6, seed)
        assert_balanced_shards(sharded_df, 6)
        return np.array(
            [
                row[2]
                for row in collect_sorted_rows(sharded_df.select("shard", "slot", "id"))
            ]
        )

    ids = get_shuffled_ids(1)
    assert sorted(ids) == list(range(60_000))
    for x, y in ((ids, np.arange(len(ids))), (ids, np.roll(ids, 1))):
        counts = np.histogram2d(x, y, 20)[0]
        assert 280 < ((counts - 150) ** 2 / 150).sum() < 450
    assert (get_shuffled_ids(1) == ids).all() and (
        get_shuffled_ids(2) != ids
    ).mean() > 0.99


def test_preserves_edge_case_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)]),
        (None, None),
        *[(1, "copy")] * 100,
    ]
    df = with_extra_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), ["row", "lane", "draw", "a.b", "shard"]
    )
    sharded_df = shuffle_into_shards(df, 5)
    assert_balanced_shards(sharded_df, 5)
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        df.drop("shard")
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    sharded_df = shuffle_into_shards(create_documents_df(spark, ["a"] * count), 24)
    assert sharded_df.count() == count
    assert_balanced_shards(sharded_df, 24)


def test_task_retries_do_not_drop_or_duplicate_rows(spark):
    df = spark.range(5000, numPartitions=4)
    assert collect_sorted_rows(
        shuffle_into_shards(fail_first_task_attempt(df), 3)
    ) == collect_sorted_rows(shuffle_into_shards(df, 3))


def test_write_shards(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(100), 3), str(tmp_path / "shards"))
    assert_balanced_shards(spark.read.parquet(str(tmp_path / "shards")), 3)


def test_document_shards_on_sample_corpus(spark, sample):
    sharded_df = document_shards(spark, sample)
    assert_no_python_udfs(sharded_df)
    assert_scalable_plan(sharded_df)
    assert_balanced_shards(sharded_df, 24)
    expected_df = read_table(spark, sample, "documents").select(
        "doc_id", F.octet_length("text") + 8, F.crc32("text")
    )
    assert collect_sorted_rows(
        sharded_df.select("doc_id", "size", "text_crc32")
    ) == collect_sorted_rows(expected_df)
