"""Near-duplicate detection by SimHash (Charikar, 2002), with exact Hamming search in vantage-point trees.

The top of each tree is built from a sample and partitions the distinct fingerprints into shards that overlap at their
boundaries. Each task builds the rest of the tree for one shard and returns a spanning forest of its close pairs. The
forests are merged into connected components. The sample only balances the shards: the result does not depend on it.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.batches import map_texts
from tillroll.llm.vantage import (
    BITS,
    VantageTree,
    build_forest_bands,
    find_spanning_edges,
)
from tillroll.operators.graphs import connected_components
from tillroll.operators.skew import skew_safe_join, with_group_totals
from tillroll.sources.folders import materialise

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
MAX_SAMPLE = 250_000

_SAMPLES_PER_SHARD = 48
_SHARD_POINTS = (4096, 2_000_000)
_SHINGLES_PER_CHUNK = 2**16 - 1
_BATCHES_PER_CHUNK = 25
_PARTS_PER_TILE = 2


def simhash(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint: a bit is set if it is set in over half the XXH64 hashes of its shingles.

    Words are split on ASCII whitespace, and A to Z are lowercased. Repeated shingles count every time. A text of fewer
    than `width` words is a single shingle; a null text or one without words has the fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text, width)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(text, lambda: fingerprint_batch, "bigint")


def _compute_fingerprint(text: bytes, width: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(width, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def near_duplicates(
    documents: DataFrame, width: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (the `simhash`) and `component_id` for each document; see `group_fingerprints`.

    Texts without words share the fingerprint 0 and are grouped like any others.
    """
    fingerprints = documents.select(
        "doc_id", simhash(F.col("text"), width).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, max_distance)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int | None = None,
) -> DataFrame:
    """Add `component_id`: the smallest `doc_id` reachable through edges of Hamming distance at most `max_distance`.

    Each row is grouped by its own `fingerprint`, even if its id is null or duplicated. `component_id` is null if the
    fingerprint is null or all ids in the component are. Fingerprints are deduplicated before the search.

    `shard_size` is the number of fingerprints per task; by default it is derived from the shuffle partition count.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be at least 0 and below {BITS}")
    materialised = materialise(
        fingerprints.select("doc_id", "fingerprint"), "fingerprints"
    )
    counts = materialised.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    points = materialise(
        counts.where(F.col("fingerprint").isNotNull()), "distinct-fingerprints"
    )
    edges = _build_edges(points.select("fingerprint"), max_distance, shard_size)
    duplicates = (
        points.join(
            connected_components(edges).withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        .where(F.col("component").isNotNull() | (F.col("copies") > 1))
        .select(
            "fingerprint",
            "doc_id",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    min_ids = with_group_totals(
        materialise(duplicates, "shared-fingerprints"),
        ["component"],
        {"first": F.min("doc_id")},
    )
    labelled = skew_safe_join(
        materialised, min_ids.select("fingerprint", "first"), ["fingerprint"]
    )
    singleton_id = F.when(F.col("fingerprint").isNotNull(), F.col("doc_id"))
    return labelled.select(
        "doc_id", "fingerprint", F.coalesce("first", singleton_id).alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the row with the smallest id from each group of near duplicates, unchanged.

    Identical rows are deduplicated. Null ids sort last, and rows that share an id are compared by their own texts.
    """
    row_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    )
    # Fields are read back from Parquet as nullable, and a join key of any other type would cause a second shuffle.
    row_key = row_key.cast(documents.select(row_key).schema.toNullable()[0].dataType)
    keyed = documents.select(
        F.struct("*").alias("row"), row_key.alias("doc_id"), "text"
    )
    representatives = near_duplicates(keyed, width, max_distance).where(
        F.col("doc_id") == F.col("component_id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    deduplicated = keyed.select("row", "doc_id", row_number.alias("copy")).where(
        F.col("copy") == 1
    )
    return deduplicated.join(
        representatives.select("doc_id").distinct(), "doc_id"
    ).select("row.*")


def _build_edges(points: DataFrame, radius: int, shard_size: int | None) -> DataFrame:
    """Return edges (`high` > `low`) with the same connected components as all fingerprint pairs within `radius`."""
    num_points = points.count()
    bands = build_forest_bands(radius)
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_size = shard_size or int(np.clip(num_points / num_partitions, *_SHARD_POINTS))
    points = points.withColumn("draw", F.pmod(F.xxhash64("fingerprint"), F.lit(2**40)))

    sample_fraction = min(
        _SAMPLES_PER_SHARD / max(shard_size, _SAMPLES_PER_SHARD),
        MAX_SAMPLE / max(num_points, 1),
    )
    sample = _to_uint64(
        points.where(F.col("draw") < sample_fraction * 2**40).toArrow()["fingerprint"]
    )
    trees = [
        VantageTree(
            np.sort(sample), tree_bands, math.ceil(shard_size * sample_fraction)
        )
        for tree_bands in bands
    ]

    # A dense cluster may have no useful split. Divide its shard into parts and compare each pair of parts in one task.
    skewed = (
        _shard_fingerprints(points, trees, {})
        .groupBy("tree", "leaf")
        .count()
        .where(F.col("count") > 4 * shard_size)
    )
    parts_by_leaf = {
        (tree, leaf): math.ceil(size / (2 * shard_size))
        for tree, leaf, size in skewed.collect()
    }

    def find_edges(shard: pa.Table) -> pa.Table:
        endpoints = find_spanning_edges(
            _to_uint64(shard["fingerprint"]), bands[shard["tree"][0].as_py()], radius
        )
        low, high = np.sort(np.stack(endpoints).view(np.int64), axis=0)
        return pa.table({"high": high, "low": low})

    return (
        _shard_fingerprints(points, trees, parts_by_leaf)
        .groupBy("tree", "leaf", "tile")
        .applyInArrow(find_edges, "high bigint, low bigint")
    )


def _shard_fingerprints(
    points: DataFrame,
    trees: Sequence[VantageTree],
    parts_by_leaf: Mapping[tuple[int, int], int],
) -> DataFrame:
    """Replicate each fingerprint to every `tree` and `leaf` it is routed to, and to every `tile` containing its part.

    A tile is a pair of parts. A leaf missing from `parts_by_leaf` gets just enough parts for a single tile.
    """

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            fingerprints = _to_uint64(pa.Table.from_batches(chunk)["fingerprint"])
            for tree_id, tree in enumerate(trees):
                leaves, members = zip(*tree.route(fingerprints))
                part_counts = [
                    parts_by_leaf.get((tree_id, leaf), _PARTS_PER_TILE)
                    for leaf in leaves
                ]
                columns = [
                    [tree_id] * len(leaves),
                    leaves,
                    part_counts,
                    [values.view(np.int64) for values in members],
                ]
                yield pa.record_batch(
                    list(map(pa.array, columns)),
                    names=["tree", "leaf", "parts", "members"],
                )

    routed = points.select("fingerprint").mapInArrow(
        route_batches, "tree long, leaf long, parts long, members array<long>"
    )
    num_parts = F.col("parts")
    part = F.pmod(F.xxhash64("fingerprint"), num_parts)
    other_part = (part + F.col("step")) % num_parts
    return (
        routed.select(
            "tree", "leaf", "parts", F.explode("members").alias("fingerprint")
        )
        .withColumn("step", F.explode(F.sequence(F.lit(1), num_parts - 1)))
        .select(
            "tree",
            "leaf",
            (
                F.least(part, other_part) * num_parts + F.greatest(part, other_part)
            ).alias("tile"),
            "fingerprint",
        )
    )


def _to_uint64(fingerprints: pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)
