"""Item co-occurrence and frequent itemset mining. Inputs have one row per `basket`, an array of distinct items."""

import json
import math
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.frames import union_by_name
from tillroll.operators.skew import skew_safe_join
from tillroll.sources.folders import IterationState, materialise


def count_pairs(
    baskets: DataFrame, min_baskets: int, tile_size: int = 1024
) -> DataFrame:
    """Return item pairs `first` < `second` that co-occur in at least `min_baskets` baskets, counted in `baskets`.

    Baskets are never exploded into pairs. Each task multiplies its batch's item-by-basket matrix by its
    transpose, `tile_size` items at a time to bound memory use, and Spark sums the per-batch counts.
    """

    def build_incidence_matrix(
        entries: np.ndarray, selected_baskets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tile's items that occur in `selected_baskets`, and their item-by-basket matrix."""
        item_ids, basket_ids = entries[:, np.isin(entries[1], selected_baskets)]
        items, rows = np.unique(item_ids, return_inverse=True)
        matrix = np.zeros((len(items), len(selected_baskets)), np.float32)
        matrix[rows, np.searchsorted(selected_baskets, basket_ids)] = 1
        return items, matrix

    def count_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_items = batch["basket"].flatten()
            vocabulary = pc.unique(flat_items).sort()
            entries = np.array(
                [
                    pc.index_in(flat_items, vocabulary),
                    pc.list_parent_indices(batch["basket"]),
                ]
            )
            tiles = [
                entries[:, entries[0] // tile_size == i]
                for i in range(math.ceil(len(vocabulary) / tile_size))
            ]
            for left_tile, right_tile in combinations_with_replacement(tiles, 2):
                common_baskets = np.intersect1d(left_tile[1], right_tile[1])
                (left_items, left), (right_items, right) = build_incidence_matrix(
                    left_tile, common_baskets
                ), build_incidence_matrix(right_tile, common_baskets)
                counts = (left @ right.T).astype(np.int64) * (
                    left_items[:, None] < right_items
                )
                rows, columns = np.nonzero(counts)
                pairs = [
                    vocabulary.take(left_items[rows]),
                    vocabulary.take(right_items[columns]),
                    counts[rows, columns],
                ]
                yield pa.record_batch(pairs, names=["first", "second", "baskets"])

    item_type = baskets.schema["basket"].dataType.elementType.simpleString()
    return (
        baskets.select("basket")
        .where(F.size("basket") > 1)
        .mapInArrow(
            count_in_batches, f"first {item_type}, second {item_type}, baskets bigint"
        )
        .groupBy("first", "second")
        .agg(F.sum("baskets").alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )


def find_frequent_itemsets(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return every sorted set of two or more string `items` that occurs in at least `min_baskets` baskets.

    Frequent items are dictionary-encoded and the rest are pruned, which cannot lose a frequent itemset. The number of
    frequent items is at most the total item count across all baskets divided by `min_baskets`.

    Itemsets then grow by one item per pass, and each pass is checkpointed. A basket extends only the frequent itemsets
    it contains, and only with later items that form a frequent pair with every member. FP-growth would instead load
    all baskets containing an item into a single task's memory.
    """
    item_counts = (
        baskets.select(F.explode("basket").alias("item")).groupBy("item").count()
    )
    vocabulary = (
        item_counts.where(F.col("count") >= min_baskets)
        .toArrow()["item"]
        .combine_chunks()
        .sort()
    )
    encoded_df = materialise(_encode_items(baskets, vocabulary), "coded-baskets")
    pairs = materialise(count_pairs(encoded_df, min_baskets), "frequent-pairs")
    partners = pairs.groupBy(F.col("first").alias("last")).agg(
        F.collect_list("second").alias("partners")
    )

    def extend_itemsets(itemsets: DataFrame) -> DataFrame:
        """Extend each itemset with each item in `rest`, leaving only the later items in `rest`."""
        suffix = F.slice("rest", F.col("place") + 2, F.size("rest"))
        extended = itemsets.select("*", F.posexplode("rest").alias("place", "last"))
        return extended.withColumns(
            {"items": F.array_append("items", F.col("last")), "rest": suffix}
        ).drop("place")

    def prune_extensions(itemsets: DataFrame) -> DataFrame:
        joined_df = skew_safe_join(
            itemsets.where(F.size("rest") > 0), partners, ["last"], "inner"
        )
        return joined_df.select(
            "items", F.array_intersect("rest", "partners").alias("rest"), "copies"
        )

    state = IterationState(baskets.sparkSession, "held-sets")
    grouped_baskets = encoded_df.where(F.size("basket") > 2).groupBy(
        F.sort_array("basket").alias("rest")
    )
    itemsets = state.save(
        grouped_baskets.agg(
            F.count("*").alias("copies"), F.array().cast("array<int>").alias("items")
        )
    )
    frequent = extend_itemsets(prune_extensions(extend_itemsets(itemsets)))
    levels = [pairs.select(F.array("first", "second").alias("items"), "baskets")]
    while not levels[-1].isEmpty():
        candidates = extend_itemsets(
            state.save(prune_extensions(frequent).where(F.size("rest") > 0))
        )
        counts = candidates.groupBy("items").agg(F.sum("copies").alias("baskets"))
        levels.append(
            materialise(counts.where(F.col("baskets") >= min_baskets), "frequent-sets")
        )
        frequent = skew_safe_join(
            candidates, levels[-1].select("items"), ["items"], "left_semi"
        )
    item_names = F.from_json(F.lit(json.dumps(vocabulary.to_pylist())), "array<string>")
    return union_by_name(levels).withColumn(
        "items", F.transform("items", lambda code: F.get(item_names, code))
    )


def _encode_items(baskets: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Replace each item with its index in `vocabulary`, dropping items that are not in it."""

    @F.arrow_udf("array<int>")
    def encode(item_lists: pa.Array) -> pa.Array:
        codes = pc.index_in(item_lists.flatten(), vocabulary)
        cumulative_valid = np.append(0, np.cumsum(codes.is_valid()))
        offsets = cumulative_valid[np.append(0, np.cumsum(item_lists.value_lengths()))]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), codes.drop_null())

    return baskets.select(encode("basket").alias("basket"))
