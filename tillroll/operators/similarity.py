"""Approximate nearest-neighbour search over sets, by Jaccard similarity."""

import logging
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.frames import union_by_name
from tillroll.operators.ranking import number_rows, top_rows
from tillroll.sources.folders import IterationState, materialise

PROBES = 1000

_SIGNATURE_LENGTH = 4
_ORDERINGS_PER_PASS = 8
_ITEMS_PER_TILE = 4096
_MAX_BLOCK = 2048
_MATCH_SCHEMA = "id bigint, other bigint, similarity double"

logger = logging.getLogger(__name__)

Matcher = Callable[[pa.Table, pa.Table], pa.Table]


def find_similar_sets(
    sets_df: DataFrame,
    neighbours: int,
    min_similarity: float,
    min_recall: float = 0.95,
    block: int = 256,
) -> DataFrame:
    """Return up to `neighbours` matches (`other`, `similarity`) for each `id`.

    `items` must be a non-empty array of distinct integers. Sorting by MinHash signature places similar sets close
    together. The sorted rows are split into blocks, and each set keeps its top matches within its block. Unlike hash
    buckets, blocks have a fixed size regardless of popular items or near-duplicate sets, so each pass scales linearly.

    Similarities are exact, but neighbours can be missed. To estimate recall, `PROBES` sets are sampled by id hash
    and compared with all sets by brute force. Passes repeat with new orderings and larger blocks until the probes'
    total similarity reaches `min_recall` times that baseline. The result is deterministic.
    """
    matcher = _make_matcher(neighbours, min_similarity)

    def select_top_matches(matches_df: DataFrame) -> DataFrame:
        return top_rows(
            matches_df, ["id"], [F.desc("similarity"), "other"], neighbours
        ).drop("rank")

    def sum_similarity(matches_df: DataFrame) -> float:
        return matches_df.agg(F.zeroifnull(F.round(F.sum("similarity"), 6))).first()[0]

    probes_df = materialise(
        sets_df.select("id", "items").orderBy(F.xxhash64("id"), "id").limit(PROBES),
        "probes",
    )
    baseline_similarity = sum_similarity(
        select_top_matches(_brute_force_match(probes_df.toArrow(), sets_df, matcher))
    )
    state = IterationState(sets_df.sparkSession, "similar-sets")
    num_sets = max(sets_df.count(), 1)
    previous_matches = []
    for first_ordering in count(0, _ORDERINGS_PER_PASS):
        sorted_df = _number_by_signature(
            sets_df, range(first_ordering, first_ordering + _ORDERINGS_PER_PASS)
        )
        blocks_df = sorted_df.select(
            "id",
            "items",
            "ordering",
            F.expr(f"position % {num_sets} div {block}").alias("block"),
        )
        matches_df = blocks_df.groupBy("ordering", "block").applyInArrow(
            lambda group: matcher(group, group), _MATCH_SCHEMA
        )
        top_matches_df = state.save(
            select_top_matches(
                union_by_name([matches_df, *previous_matches]).distinct()
            )
        )
        found_similarity = sum_similarity(
            top_matches_df.join(F.broadcast(probes_df), "id", "left_semi")
        )
        logger.info(
            "the probes have %.1f of their attainable similarity of %.1f",
            found_similarity,
            baseline_similarity,
        )
        if found_similarity >= min_recall * baseline_similarity:
            return top_matches_df
        previous_matches = [top_matches_df]
        block = min(2 * block, _MAX_BLOCK)


def _number_by_signature(sets_df: DataFrame, orderings: range) -> DataFrame:
    """Replicate the sets per `ordering`, sort each replica by its own MinHash signature and add a global `position`."""

    def min_hash(hash_index: int) -> Column:
        return F.array_min(
            F.transform(
                "items", lambda item: F.hash("ordering", F.lit(hash_index), item)
            )
        )

    signature = {
        f"hash{hash_index}": min_hash(hash_index)
        for hash_index in range(_SIGNATURE_LENGTH)
    }
    signature["tieBreak"] = F.hash("ordering", "id")
    hashed_df = sets_df.select(
        "id", "items", F.explode(F.lit(list(orderings))).alias("ordering")
    ).withColumns(signature)
    return number_rows(hashed_df, ["ordering", *signature, "id"])


def _brute_force_match(
    probes: pa.Table, sets_df: DataFrame, matcher: Matcher
) -> DataFrame:
    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _MAX_BLOCK):
                yield from matcher(
                    probes, pa.table(batch.slice(start, _MAX_BLOCK))
                ).to_batches()

    return sets_df.select("id", "items").mapInArrow(match_batches, _MATCH_SCHEMA)


def _make_matcher(neighbours: int, min_similarity: float) -> Matcher:
    """Return a function that finds each query set's top matches among the candidates by matrix multiplication."""

    def build_incidence_matrix(items: pa.ListArray, tile: np.ndarray) -> np.ndarray:
        values = items.flatten().to_numpy()
        in_tile = np.isin(values, tile)
        matrix = np.zeros((len(items), len(tile)), np.float32)
        matrix[
            items.value_parent_indices().to_numpy()[in_tile],
            np.searchsorted(tile, values[in_tile]),
        ] = 1
        return matrix

    def compute_jaccard(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
        common_items = np.intersect1d(left.flatten(), right.flatten())
        overlap = np.zeros((len(left), len(right)))
        for start in range(0, len(common_items), _ITEMS_PER_TILE):
            tile = common_items[start : start + _ITEMS_PER_TILE]
            overlap += (
                build_incidence_matrix(left, tile)
                @ build_incidence_matrix(right, tile).T
            )
        return overlap / (
            left.value_lengths().to_numpy()[:, None]
            + right.value_lengths().to_numpy()
            - overlap
        )

    def find_matches(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("id")
        query_ids = queries["id"].to_numpy()
        candidate_ids = candidates["id"].to_numpy()
        similarity = compute_jaccard(
            queries["items"].combine_chunks(), candidates["items"].combine_chunks()
        )
        similarity[query_ids[:, None] == candidate_ids] = -1
        top_indices = np.argsort(-similarity, axis=1, kind="stable")[:, :neighbours]
        scores = np.take_along_axis(similarity, top_indices, axis=1)
        rows, ranks = np.nonzero(scores >= min_similarity)
        columns = [
            query_ids[rows],
            candidate_ids[top_indices[rows, ranks]],
            scores[rows, ranks],
        ]
        return pa.table(columns, names=["id", "other", "similarity"])

    return find_matches
