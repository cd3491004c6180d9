"""Tests comparing the generic operators with brute-force reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, groupby, pairwise
from operator import ge, itemgetter, le

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST_CONF,
    parse_timestamp,
    exact_page_rank,
    create_df,
    collect_sorted_rows,
    settings,
)
from tillroll.operators.baskets import count_pairs, find_frequent_itemsets
from tillroll.operators.graphs import (
    connected_components,
    build_star_edges,
    page_rank,
    find_roots,
)
from tillroll.operators.quantiles import exact_quantiles, rank_values
from tillroll.operators.similarity import find_similar_sets
from tillroll.operators.skew import skew_safe_join, with_group_totals
from tillroll.operators.timeline import (
    consecutive_pairs,
    greatest_until,
    least_since,
    number_events,
)


@pytest.fixture
def rng():
    return random.Random(3)


def test_exact_quantiles_match_numpy(spark, rng):
    groups = {
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 20) for _ in range(500)],
        "narrow": [1000 + rng.random() for _ in range(200)],
        "repeats": [float(rng.randint(-1, 1)) for _ in range(100)] + [-0.0],
        "single": [4.0],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    probabilities = {
        "low": 0.0,
        "quartile": 0.25,
        "median": 0.5,
        "odd": 0.999,
        "high": 1.0,
    }
    actual = exact_quantiles(
        create_df(spark, rows, "name string, x double"), ["name"], "x", probabilities
    ).collect()
    assert len(actual) == len(groups)
    for name, count, *quantiles in actual:
        assert count == len(groups[name])
        assert quantiles == pytest.approx(
            np.quantile(groups[name], list(probabilities.values())), rel=1e-12, abs=0
        )


def test_rank_values_counts_strictly_smaller_rows(spark, rng):
    values = [rng.randint(-50, 5000) for _ in range(800)]
    ranked_df = rank_values(
        create_df(spark, [(1, value) for value in values], "key int, x int"),
        ["key"],
        "x",
    )
    expected = {
        (1, value, values.count(value), sum(other < value for other in values), 800)
        for value in values
    }
    assert set(collect_sorted_rows(ranked_df)) == expected


def random_time(rng):
    return parse_timestamp("2022-03-12") + timedelta(
        minutes=20 * rng.randrange(200), microseconds=rng.choice([0, 0, -1, 1])
    )


@pytest.mark.parametrize(
    ("as_of", "best", "counts"), [(least_since, min, ge), (greatest_until, max, le)]
)
def test_as_of_aggregates(spark, rng, as_of, best, counts):
    events = [
        (rng.choice([1, 1, 2, None]), random_time(rng), rng.choice([None, i]))
        for i in range(150)
    ]
    events += [(1, None, -1), (1, None, 999)]
    probes = [
        (i, rng.choice([1, 2, 3, None]), random_time(rng)) for i in range(150)
    ] + [(150, 1, None)] * 2
    result_df = as_of(
        create_df(spark, probes, "id int, key int, asked timestamp_ntz"),
        create_df(spark, events, "key int, time timestamp_ntz, x int"),
        *("key", "asked", "time", {"value": F.col("x"), "nearest": F.col("time")}),
    )

    def compute_expected(key, probe_time):
        key_events = [
            (time, x)
            for event_key, time, x in events
            if key and time and event_key == key
        ]
        in_range = [
            (time, x)
            for time, x in key_events
            if probe_time and counts(time, probe_time)
        ]
        return best((x for _, x in in_range if x is not None), default=None), best(
            (time for time, _ in in_range), default=None
        )

    assert collect_sorted_rows(result_df) == [
        (probe_id, key, probe_time, *compute_expected(key, probe_time))
        for probe_id, key, probe_time in probes
    ]


def test_consecutive_pairs_span_time_slices_and_id_blocks(spark, rng):
    ids = rng.sample(range(-200_000, 200_000), 401)
    rows = [
        (rng.choice([1, 1, 1, 2, 3]), random_time(rng), event_id)
        for event_id in ids[:300]
    ]
    rows += [
        (1, parse_timestamp("2022-03-13 02:20"), event_id) for event_id in ids[300:400]
    ] + [(4, parse_timestamp("2022-01-01"), ids[400])]
    pairs_df = consecutive_pairs(
        create_df(spark, rows, "key int, time timestamp_ntz, id int"),
        ["key"],
        "time",
        "id",
        "id",
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (a[0], a[2], b[2]) for a, b in pairwise(sorted(rows)) if a[0] == b[0]
    )


@pytest.mark.parametrize(
    ("crowd", "changes"), [(0, {}), (30, {}), (30, NO_BROADCAST_CONF), (1000, {})]
)
def test_event_numbers_are_contiguous_across_sparse_and_skewed_months(
    spark, rng, crowd, changes
):
    boundary_times = [
        parse_timestamp(text)
        for text in (
            "1969-12-31 23:30",
            "2022-02-28 23:59:59.999999",
            "2022-03-01",
            "2022-06-01",
        )
    ]
    times = [*(random_time(rng) for _ in range(150)), *boundary_times * 6]
    rows = [
        (rng.choice([1] * 8 + [2]), time, rng.choice([None, 1, 2])) for time in times
    ]
    rows += [(1, parse_timestamp("2022-03-13 02:20"), None)] * 40 + [
        (3, boundary_times[2], 1)
    ]
    events_df = create_df(spark, rows, "key int, time timestamp_ntz, x int")
    expected = [
        (*event, row_number, previous and previous[1], f"{event[1]:%Y-%m}")
        for _, key_events in groupby(collect_sorted_rows(events_df), itemgetter(0))
        for row_number, (previous, event) in enumerate(pairwise([None, *key_events]), 1)
    ]
    with settings(spark, changes):
        assert (
            collect_sorted_rows(number_events(events_df, "key", "time", ["x"], crowd))
            == expected
        )


def test_number_events_spreads_skewed_month_across_partitions(spark):
    event_time = F.lit("2022-05-01").cast("timestamp_ntz") + F.make_dt_interval(
        mins=F.col("id").cast("int")
    )
    events_df = spark.range(20_000).withColumns({"key": F.lit(1), "time": event_time})
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        correctly_numbered_df = number_events(
            events_df, "key", "time", ["id"], crowd=1000
        ).where("number = id + 1")
        partition_sizes = [
            size
            for _, size in correctly_numbered_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert (
        sum(partition_sizes) == 20_000
        and len(partition_sizes) == 8
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_group_totals_are_added_to_every_row(spark):
    rows = [(i, 0) for i in range(2000)] + [(1, 1), (1, 1), (2, None)]
    result_df = with_group_totals(
        create_df(spark, rows, "id int, team int"), ["team"], {"size": F.count("*")}
    )
    assert Counter(row[1:] for row in collect_sorted_rows(result_df)) == {
        (0, 2000): 2000,
        (1, 2): 2,
        (None, None): 1,
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_without_broadcast_matches_plain_join_and_balances_partitions(
    spark, how
):
    join_key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    skewed_df = spark.range(30_000).withColumn("key", join_key)
    lookup_df = spark.range(0, 30_000, 2).toDF("key")
    with settings(spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_safe_join(skewed_df, lookup_df, ["key"], how)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed_df.join(lookup_df, "key", how)
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.3 * np.mean(
        partition_sizes
    )


def test_find_roots_handles_large_tree_without_broadcast(spark):
    parents_df = spark.range(1, 20_000).select(
        F.col("id").alias("node"), F.floor(F.log10("id")).alias("parent")
    )
    with settings(spark, NO_BROADCAST_CONF):
        actual = collect_sorted_rows(
            find_roots(parents_df).groupBy("root", "depth").count()
        )
    assert actual == [(0, 0, 1), (0, 1, 9), (0, 2, 19_990)]


def test_connected_components_of_long_chain_large_group_and_cycle(spark, rng):
    chain = rng.sample(range(300), 300)
    large_group = list(range(1000, 1500))
    cycle = [-5, 2**62, 700, -5]
    groups = [*pairwise(chain), large_group, *pairwise(cycle), [9000, 9000]]
    members_df = create_df(
        spark,
        [
            (group_id, member)
            for group_id, group in enumerate(groups)
            for member in group
        ],
        "token int, m bigint",
    )
    actual = dict(
        collect_sorted_rows(
            connected_components(build_star_edges(members_df, ["token"], "m"))
        )
    )
    assert actual == {
        node: min(group) for group in (chain, large_group, cycle) for node in group
    }


def test_find_roots_resolves_deep_trees_and_returns_null_for_cycles(spark, rng):
    parents = {node: node - 1 for node in range(1, 130)} | {
        node: rng.randrange(130) for node in range(200, 300)
    }
    parents |= {
        500: 501,
        501: 502,
        502: 500,
        503: 502,
        504: 503,
        600: 601,
        601: 600,
        700: 701,
    }

    def find_root_and_depth(node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    actual = collect_sorted_rows(
        find_roots(
            create_df(spark, list(parents.items()), "node bigint, parent bigint")
        )
    )
    assert actual == [
        (node, parents.get(node), *find_root_and_depth(node))
        for node in sorted({*parents, *parents.values()})
    ]


@pytest.mark.parametrize("shape", ["single edge", "two-way edge", "tangle", "funnel"])
def test_page_rank_matches_exact_solution(spark, rng, shape):
    random_graph = {
        (rng.randrange(40), rng.randrange(50)): rng.randint(1, 9) for _ in range(90)
    }
    fan_in_graph = {(node, min(node - 1, 30)): 1 for node in range(1, 500)}
    graphs = {
        "single edge": {(1, 2): 3},
        "two-way edge": {(1, 2): 1, (2, 1): 5},
        "tangle": random_graph,
        "funnel": fan_in_graph,
    }
    rows = [(*edge, weight) for edge, weight in graphs[shape].items()]
    actual = dict(
        collect_sorted_rows(
            page_rank(
                create_df(
                    spark, rows, "origin bigint, destination bigint, weight bigint"
                )
            )
        )
    )
    assert actual == pytest.approx(exact_page_rank(rows), abs=1e-9, rel=0)


def random_baskets(rng):
    items = ["", "a", "B", "a|b", "é", "Ｚ", "😀", *"cdefg"]
    return [rng.sample(items, rng.randint(0, 8)) for _ in range(60)] + [items]


def count_frequent_itemsets(baskets, sizes, min_support):
    counts = Counter(
        itemset
        for basket in baskets
        for size in sizes
        for itemset in combinations(sorted(basket), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_support}


@pytest.mark.parametrize("tile", [5, 1024])
def test_count_pairs_matches_brute_force(spark, rng, tile):
    baskets = random_baskets(rng)
    pairs_df = count_pairs(
        spark.createDataFrame(pa.table({"basket": baskets})).repartition(3), 8, tile
    )
    assert {
        (first, second): count for first, second, count in collect_sorted_rows(pairs_df)
    } == count_frequent_itemsets(baskets, [2], 8)


def test_count_pairs_handles_high_cardinality_items(spark, rng):
    baskets = [
        [f"item {item_id}" for item_id in rng.sample(range(30_000), 6)]
        for _ in range(5000)
    ]
    pairs_df = count_pairs(
        spark.createDataFrame(pa.table({"basket": baskets + baskets[:50]})), 2
    )
    expected = count_frequent_itemsets(baskets + baskets[:50], [2], 2)
    assert {
        (first, second): count for first, second, count in collect_sorted_rows(pairs_df)
    } == expected


def test_finds_frequent_itemsets_of_every_size(spark, rng):
    baskets = random_baskets(rng)
    actual = collect_sorted_rows(
        find_frequent_itemsets(spark.createDataFrame(pa.table({"basket": baskets})), 4)
    )
    expected = count_frequent_itemsets(baskets, range(2, 13), 4)
    assert max(map(len, expected)) >= 5
    assert [(tuple(items), count) for items, count in actual] == sorted(
        expected.items()
    )


def test_similarity_search_limits_neighbours_for_many_identical_sets(spark):
    sets = {set_id: [1, 2, 3] for set_id in range(3000)} | {
        -1: [7, 8, 9],
        -2: [7, 8, 10, 11],
        -3: [20, 21, 22],
    }
    sets[-4] = list(range(10_000))
    sets_df = spark.createDataFrame(
        pa.table({"id": list(sets), "items": list(sets.values())})
    )
    actual = collect_sorted_rows(
        find_similar_sets(sets_df, neighbours=5, min_similarity=0.25)
    )
    assert actual[:2] == [(-2, -1, 0.4), (-1, -2, 0.4)]
    assert Counter(set_id for set_id, _, _ in actual[2:]) == dict.fromkeys(
        range(3000), 5
    )
    assert len(set(actual)) == len(actual)
    assert all(
        set_id != neighbour_id and similarity == 1
        for set_id, neighbour_id, similarity in actual[2:]
    )


def test_similarity_search_reaches_target_recall_and_is_independent_of_partitioning(
    spark, rng
):
    sets = [set(rng.sample(range(60), rng.randint(3, 8))) for _ in range(1500)]
    sets_df = spark.createDataFrame(
        pa.table({"id": range(len(sets)), "items": list(map(sorted, sets))})
    )
    jaccard_scores = (
        sorted(
            len(left & right) / len(left | right) for right in sets if right is not left
        )
        for left in sets
    )
    max_total_similarity = sum(
        score
        for sorted_scores in jaccard_scores
        for score in sorted_scores[-5:]
        if score >= 0.25
    )
    actual = collect_sorted_rows(find_similar_sets(sets_df, 5, 0.25, block=16))
    assert sum(similarity for _, _, similarity in actual) > 0.94 * max_total_similarity
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
        },
    ):
        assert (
            collect_sorted_rows(
                find_similar_sets(sets_df.repartition(5), 5, 0.25, block=16)
            )
            == actual
        )
