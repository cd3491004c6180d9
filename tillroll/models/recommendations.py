"""Recommend new brands to customers using item-based collaborative filtering."""

import math
from datetime import date
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.analytics.brands import brand_baskets, count_brand_customers
from tillroll.models.outlook import HORIZON
from tillroll.operators.baskets import count_pairs
from tillroll.operators.frames import explode_rows, union_by_name
from tillroll.operators.ranking import top_rows
from tillroll.rules import CUSTOMER, CUTOFF
from tillroll.sources.folders import materialise
from tillroll.sources.tables import Source, open_sources

# By default the last 90 days are held out for evaluating the recommendations.
HISTORY_CUTOFF = CUTOFF - HORIZON

# Approximate number of customers and brand-pair scores per task. These bound a task's memory use.
CUSTOMERS_PER_BLOCK = 200_000
VOTES_PER_TILE = 4_000_000


def brand_recommendations(
    spark: SparkSession, source: Source, cutoff: date = HISTORY_CUTOFF, depth: int = 5
) -> DataFrame:
    """Rank the top `depth` untried brands for each customer, based on accepted scans through `cutoff`.

    Each tried brand adds to a candidate's score the fraction of its customers who also shop at the candidate.
    Ties, including zero scores, are broken by popularity, so a list is short only when too few untried brands exist.

    Scoring multiplies a customer-by-brand matrix by a brand-by-brand matrix. The product is partitioned
    into customer blocks and brand tiles, and each task returns only the top candidates in its tile.
    """
    baskets = brand_baskets(open_sources(spark, source), cutoff)
    brands = materialise(count_brand_customers(baskets), "brands")
    num_blocks = max(
        math.ceil(baskets.count() / CUSTOMERS_PER_BLOCK),
        spark.sparkContext.defaultParallelism,
    )
    num_tiles = max(math.ceil(brands.count() ** 2 / VOTES_PER_TILE), 1)
    customers = baskets.withColumns(
        {
            "block": _hash_bucket(num_blocks, CUSTOMER),
            "tile": _explode_buckets(num_tiles),
        }
    )
    brand_scores = (
        _compute_brand_scores(baskets, brands)
        .groupBy("candidate")
        .agg(
            F.max("customers").alias("customers"),
            F.collect_list(F.struct("brand", "vote")).alias("votes"),
        )
        .withColumns(
            {
                "block": _explode_buckets(num_blocks),
                "tile": _hash_bucket(num_tiles, "candidate"),
            }
        )
    )
    order_by = [F.desc("score"), F.desc("customers"), "brand"]
    ranked_df = top_rows(
        _top_candidates_per_tile(customers, brand_scores, depth),
        [CUSTOMER],
        order_by,
        depth,
    )
    return ranked_df.select(CUSTOMER, F.col("rank").alias("recRank"), "brand")


def _hash_bucket(num_buckets: int, column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _compute_brand_scores(baskets: DataFrame, brands: DataFrame) -> DataFrame:
    """Compute the score (`vote`) per `brand` and `candidate`, in whole millionths so sums are order-independent.

    A brand's score for itself is negative infinity, which excludes it for customers who have already tried it.
    Only that row carries the candidate's `customers` count.
    """
    first, second = F.col("first"), F.col("second")
    pair_scores = (
        count_pairs(baskets, min_baskets=1)
        .select(
            "baskets",
            explode_rows(
                {"brand": first, "candidate": second},
                {"brand": second, "candidate": first},
            ),
        )
        .join(brands, "brand")
        .select(
            "brand",
            "candidate",
            F.rint(F.col("baskets") / F.col("customers") * 1e6).alias("vote"),
        )
    )
    return union_by_name(
        [
            pair_scores,
            brands.withColumns({"candidate": F.col("brand"), "vote": F.lit(-math.inf)}),
        ]
    )


def _top_candidates_per_tile(
    customers: DataFrame, brand_scores: DataFrame, depth: int
) -> DataFrame:
    """Return the `depth` untried candidates with the highest total score for each customer and tile."""
    scores_per_chunk = VOTES_PER_TILE

    def top_k_indices(totals: np.ndarray) -> np.ndarray:
        """Return each row's top indices. Scores are whole numbers, so a fractional index offset only breaks ties."""
        sort_keys = np.arange(totals.shape[1]) / totals.shape[1] - totals
        top_k = np.argpartition(sort_keys, min(depth, totals.shape[1]) - 1, axis=1)[
            :, :depth
        ]
        return np.take_along_axis(
            top_k, np.take_along_axis(sort_keys, top_k, axis=1).argsort(axis=1), axis=1
        )

    def score_block(block: pa.Table, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("customers", "descending"), ("candidate", "ascending")])
        baskets = block["basket"].combine_chunks()
        score_lists = tile["votes"].combine_chunks()
        source_brands, weights = score_lists.flatten().flatten()
        vocabulary = pc.unique(pa.concat_arrays([source_brands, baskets.flatten()]))
        matrix = np.zeros((len(vocabulary), tile.num_rows))
        matrix[
            pc.index_in(source_brands, vocabulary).to_numpy(),
            pc.list_parent_indices(score_lists).to_numpy(),
        ] = weights.to_numpy()
        brand_ids = pc.index_in(baskets.flatten(), vocabulary).to_numpy()
        offsets = np.append(0, np.cumsum(baskets.value_lengths().to_numpy()))
        top_indices = np.zeros((block.num_rows, min(depth, tile.num_rows)), int)
        scores = np.zeros(top_indices.shape)
        chunk_starts = np.unique(
            offsets[:-1] * tile.num_rows // scores_per_chunk, return_index=True
        )[1]
        for start, end in pairwise(
            [*chunk_starts, block.num_rows] if tile.num_rows else []
        ):
            totals = np.add.reduceat(
                matrix[brand_ids[offsets[start] : offsets[end]]],
                offsets[start:end] - offsets[start],
            )
            top_indices[start:end] = top_k_indices(totals)
            scores[start:end] = np.take_along_axis(
                totals, top_indices[start:end], axis=1
            )
        is_untried = scores >= 0
        return pa.table(
            {
                CUSTOMER: block[CUSTOMER].take(np.nonzero(is_untried)[0]),
                "brand": tile["candidate"].take(top_indices[is_untried]),
                "customers": tile["customers"].take(top_indices[is_untried]),
                "score": scores[is_untried],
            }
        )

    cogrouped = customers.groupBy("block", "tile").cogroup(
        brand_scores.groupBy("block", "tile")
    )
    return cogrouped.applyInArrow(
        score_block, f"{CUSTOMER} bigint, brand string, customers bigint, score double"
    )
