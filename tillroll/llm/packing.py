"""Pack document pieces into as few training sequences as possible.

The whole corpus is treated as a single bin packing problem. The plan is computed from the length histogram alone (see
`packing_plan`). Spark then numbers the pieces of each length, and that number selects one of the slots planned for the
length.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.packing_plan import (
    NUM_SIZE_GROUPS,
    SMALL_PIECE_RATIO,
    Layout,
    plan_layouts,
)
from tillroll.operators.frames import create_integer_df
from tillroll.sources.folders import materialise

_BUCKETS_PER_TASK = 4


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    groups: int = NUM_SIZE_GROUPS,
    small_share: float = SMALL_PIECE_RATIO,
) -> DataFrame:
    """Assign each piece a 0-based `sequence_id` and an `offset` in that sequence, with no gaps between pieces.

    `pieces_df` must have `doc_id`, `piece` and `length`, as returned by `tokenize_into_pieces`. Ids may be null or
    duplicated, and every row gets its own slot. Raises `ValueError` if a length is null or not between 1 and
    `capacity`.

    With unique ids, the assignment does not depend on input order or partitioning. The amount of data collected and
    broadcast is bounded by the capacity, `groups` and the number of shuffle partitions.
    """
    hashed_df = pieces_df.select(
        F.struct("*").alias("row"),
        "length",
        F.xxhash64("doc_id", "piece").alias("draw"),
    )
    materialised_df = materialise(hashed_df, "pieces")
    histogram = dict(
        materialised_df.groupBy("length").count().limit(capacity + 1).collect()
    )
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length between 1 and {capacity}")
    ranges_df = create_integer_df(
        pieces_df.sparkSession,
        list(
            _iter_placement_ranges(
                plan_layouts(histogram, capacity, groups, small_share)
            )
        ),
        [
            "length",
            "first_number",
            "places",
            "copies",
            "first_sequence",
            "first_offset",
        ],
    )
    slot_index = F.col("step")
    assigned_df = (
        _number_within_length(materialised_df, histogram)
        .join(F.broadcast(ranges_df), "length")
        .withColumn("step", F.col("number") - F.col("first_number"))
        .where((slot_index >= 0) & (slot_index < F.col("places")))
    )
    sequence_id = F.col("first_sequence") + F.expr("step div copies")
    offset = F.col("first_offset") + slot_index % F.col("copies") * F.col("length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned_df.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with `sequence_id`, token `ids`, and its pieces' `offsets` and `doc_ids` for masking.

    The number of pieces collected per sequence is bounded by its token count.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select("sequence_id", token_ids, "parts.offset", "parts.doc_id")
        .toDF("sequence_id", "ids", "offsets", "doc_ids")
    )


def _iter_placement_ranges(layouts: Sequence[Layout]) -> Iterator[tuple[int, ...]]:
    """For each length in each layout, yield its range of piece numbers and their starting sequence id and offset."""
    assigned_counts, sequence_id = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.contents:
            yield length, assigned_counts[
                length
            ], copies * layout.count, copies, sequence_id, offset
            assigned_counts[length] += copies * layout.count
            offset += copies * length
        sequence_id += layout.count


def _number_within_length(
    pieces_df: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Add `number`, a 0-based row number within each length.

    To avoid skew, each length is split into buckets in proportion to its piece count, by a hash of the piece's ids.
    Only hot keys, whose duplicate rows alone would overflow a bucket, are salted with their row index in the
    materialised files.
    """
    spark = pieces_df.sparkSession
    rows_per_bucket = sum(histogram.values()) / (
        int(spark.conf.get("spark.sql.shuffle.partitions")) * _BUCKETS_PER_TASK
    )
    bucket_counts = [
        (length, math.ceil(count / rows_per_bucket))
        for length, count in histogram.items()
    ]
    hot_keys = (
        pieces_df.groupBy("draw")
        .count()
        .where(F.col("count") > max(rows_per_bucket, 1))
        .collect()
    )
    salt = F.when(
        F.col("draw").isin([row.draw for row in hot_keys]), F.col("row_index")
    )
    bucketed_df = (
        pieces_df.select("*", "_metadata.file_name", "_metadata.row_index")
        .join(
            F.broadcast(create_integer_df(spark, bucket_counts, ["length", "lanes"])),
            "length",
        )
        .withColumn("lane", F.pmod(F.xxhash64("draw", salt), F.col("lanes")))
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy("length", "lane")
        .count()
        .select("length", "lane", bucket_offset.alias("ahead"))
    )
    index_in_bucket = (
        F.row_number().over(
            Window.partitionBy("length", "lane").orderBy(
                "draw", "file_name", "row_index"
            )
        )
        - 1
    )
    joined_df = bucketed_df.join(F.broadcast(offsets_df), ["length", "lane"])
    return joined_df.select(
        "row", "length", (F.col("ahead") + index_in_bucket).alias("number")
    )
