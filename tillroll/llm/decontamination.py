"""Benchmark decontamination using size-partitioned MinHash containment search.

A benchmark item is *contained* in a document if at least a given fraction of its distinct shingles occur there. Jaccard
similarity is unsuitable because a long document always scores low against a short item. Instead, only the items are
sketched, each by its smallest hashes, and the search counts how many of those occur in a document.

Items are partitioned by size. A partition's sketch length exceeds the number of shingles that its largest item is
allowed to miss, so candidate generation has no false negatives, regardless of document length. Every candidate is then
verified against the item's full shingle set.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import TextWorker, map_texts
from tillroll.llm.shingles import SHINGLE_WORDS, Hashes, WordHasher, shingle_hashes
from tillroll.sources.folders import IterationState

MIN_CONTAINMENT = 0.8
BLOCK_BYTES = 64 << 20

_ITEM_OVERHEAD_BYTES = 256
_EXTRA_PREFIX_HASHES = 2
_MATCHES_SCHEMA = "array<struct<item_id: bigint, containment: double>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])
)


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    width: int
    shingles: np.ndarray


def match_benchmark(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    threshold: float = MIN_CONTAINMENT,
    width: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a `matches` column with the `item_id` and exact `containment` of each contained item, sorted by id.

    `benchmark_df` must have an integer `item_id` and `text`. An item with fewer than `width` words must occur as a
    whole phrase, and an item with no words never matches. Duplicate items are listed once, and null ids are preserved
    in both inputs.

    The corpus is never shuffled. The benchmark is sent to the tasks in blocks of about `block_bytes`, and each block
    requires one pass over the corpus.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    state = IterationState(documents_df.sparkSession, "benchmark-matches")
    matched_df = documents_df.withColumn("matches", F.array().cast(_MATCHES_SCHEMA))
    for block_index, items in enumerate(
        _iter_item_blocks(benchmark_df, width, block_bytes)
    ):
        merged_matches = F.array_union(
            "matches",
            _find_matches(F.col("text"), _partition_by_size(items, threshold)),
        )
        matched_df = (state.save(matched_df) if block_index else matched_df).withColumn(
            "matches", F.sort_array(merged_matches)
        )
    return matched_df


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, threshold: float = MIN_CONTAINMENT
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, leaving the remaining rows unchanged.

    Rows with null or empty text are kept. Each row is checked independently, regardless of its id.
    """
    matched_df = match_benchmark(
        documents_df.select(F.struct("*").alias("row"), "text"), benchmark_df, threshold
    )
    return matched_df.where(F.size("matches") == 0).select("row.*")


def _iter_item_blocks(
    benchmark_df: DataFrame, width: int, block_bytes: int
) -> Iterator[list[_BenchmarkItem]]:
    def create_worker() -> TextWorker:
        hash_words = WordHasher()

        def compute_shingles(texts: pa.Array) -> pa.Array:
            word_hashes = hash_words(texts)
            columns = [
                np.minimum(np.diff(word_hashes.bounds), width),
                shingle_hashes(word_hashes, width).as_sets(),
            ]
            return pa.StructArray.from_arrays(columns, ["width", "shingles"])

        return compute_shingles

    shingles_col = map_texts(
        F.col("text"), create_worker, "struct<width: bigint, shingles: array<bigint>>"
    )
    block, size_bytes = [], 0
    for item_id, (item_width, shingles) in benchmark_df.select(
        "item_id", shingles_col
    ).toLocalIterator():
        if shingles:
            block.append(
                _BenchmarkItem(
                    item_id, item_width, np.array(shingles, np.int64).view(np.uint64)
                )
            )
            size_bytes += _ITEM_OVERHEAD_BYTES + 8 * len(shingles)
        if size_bytes >= block_bytes:
            yield block
            block, size_bytes = [], 0
    if block:
        yield block


class _SizePartition:
    """Items with the same shingle width and sizes within a factor of two, indexed by their smallest hashes."""

    def __init__(self, items: Sequence[_BenchmarkItem], threshold: float):
        sizes = np.array([len(item.shingles) for item in items])
        self.width = items[0].width
        self._items = items
        self._needed = np.maximum(np.ceil(sizes * threshold - 1e-9), 1).astype(int)
        max_missing = sizes - self._needed
        sketch_lengths = np.minimum(sizes, max_missing.max() + _EXTRA_PREFIX_HASHES)
        self._needed_hits = sketch_lengths - max_missing
        sketches = np.concatenate(
            [item.shingles[:length] for item, length in zip(items, sketch_lengths)]
        )
        order = np.argsort(sketches)
        self._hashes = sketches[order]
        self._owners = np.repeat(np.arange(len(items)), sketch_lengths)[order]

    def matches(self, shingles: Hashes) -> Iterator[tuple[int, int | None, float]]:
        """Yield (text index, item id, containment) for each item contained in a text."""
        in_range = shingles.where(shingles.values <= self._hashes[-1])
        hits = in_range.where(
            self._hashes[np.searchsorted(self._hashes, in_range.values)]
            == in_range.values
        )
        for text_index in np.flatnonzero(np.diff(hits.bounds)):
            text_hashes = np.sort(shingles.of(text_index))
            for candidate in self._candidates(np.unique(hits.of(text_index))):
                item = self._items[candidate]
                overlap = np.count_nonzero(
                    text_hashes.take(
                        np.searchsorted(text_hashes, item.shingles), mode="clip"
                    )
                    == item.shingles
                )
                if overlap >= self._needed[candidate]:
                    yield text_index, item.item_id, overlap / len(item.shingles)

    def _candidates(self, hits: np.ndarray) -> np.ndarray:
        ranges = zip(
            np.searchsorted(self._hashes, hits, "left"),
            np.searchsorted(self._hashes, hits, "right"),
        )
        item_indices = np.concatenate(
            [self._owners[start:end] for start, end in ranges]
        )
        item_indices, hit_counts = np.unique(item_indices, return_counts=True)
        return item_indices[hit_counts >= self._needed_hits[item_indices]]


def _partition_by_size(
    items: Sequence[_BenchmarkItem], threshold: float
) -> list[_SizePartition]:
    buckets = defaultdict(list)
    for item in items:
        buckets[item.width, len(item.shingles).bit_length()].append(item)
    return [
        _SizePartition(bucket_items, threshold) for bucket_items in buckets.values()
    ]


def _find_matches(text: Column, partitions: Sequence[_SizePartition]) -> Column:
    widths = {partition.width for partition in partitions}

    def create_worker() -> TextWorker:
        hash_words = WordHasher()

        def match_batch(texts: pa.Array) -> pa.Array:
            word_hashes = hash_words(texts)
            shingles_by_width = {
                width: shingle_hashes(word_hashes, width) for width in widths
            }
            matches = [[] for _ in range(len(texts))]
            for partition in partitions:
                for text_index, item_id, containment in partition.matches(
                    shingles_by_width[partition.width]
                ):
                    matches[text_index].append((item_id, containment))
            return pa.array(matches, _MATCHES_ARROW_TYPE)

        return match_batch

    return map_texts(text, create_worker, _MATCHES_SCHEMA)
