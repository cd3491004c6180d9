"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range.

Unlike a fixed-length MinHash, such a sketch (FracMinHash; Irber et al., 2022) grows with its text, and two
sketches always sample the same shingles. Texts of very different lengths can therefore be compared, and the sketch of
a collection is the union of its members' sketches. Only sketches of equal `scale` and `width` are comparable.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import TextWorker, map_texts
from tillroll.llm.shingles import SHINGLE_WORDS, WordHasher, shingle_hashes
from tillroll.operators.skew import skew_safe_join

SCALE = 8


def scaled_sketch(
    text: Column, scale: int = SCALE, width: int = SHINGLE_WORDS
) -> Column:
    """Return the sorted, distinct hashes of the text's `width`-word shingles in the lowest 1/`scale` of the range.

    Equal texts have equal sketches. A null or empty text has an empty sketch, and a short text may have one too.
    Requires no shuffle.
    """
    if scale < 1 or width < 1:
        raise ValueError("scale and width must be at least 1")
    max_hash = np.uint64((2**64 - 1) // scale)

    def create_worker() -> TextWorker:
        hash_words = WordHasher()

        def sketch_batch(texts: pa.Array) -> pa.Array:
            shingles = shingle_hashes(hash_words(texts), width)
            return shingles.where(shingles.values <= max_hash).as_sets()

        return sketch_batch

    return map_texts(text, create_worker, "array<bigint>")


def estimate_containment(sketch: Column, other: Column) -> Column:
    """Estimate the fraction, from 0 to 1, of the shingles in `sketch`'s text that also occur in `other`'s text.

    An empty sketch gives 1 against another empty sketch, since the two are indistinguishable, and 0 otherwise.
    """
    intersection_size = F.size(F.array_intersect(sketch, other))
    return F.when(F.size(sketch) > 0, intersection_size / F.size(sketch)).otherwise(
        (F.size(other) == 0).cast("double")
    )


def merge_sketches(
    df: DataFrame, keys: Sequence[str], sketch_col: str = "sketch"
) -> DataFrame:
    """Union the sketches in each group, returning one row of `keys` and `sketch_col` per distinct hash.

    A group's sketch grows with the group, so it is not collected into an array. Null keys form their own group.
    """
    return df.select(*keys, F.explode(sketch_col).alias(sketch_col)).distinct()


def estimate_merged_containment(
    merged: DataFrame,
    reference: DataFrame,
    keys: Sequence[str],
    sketch_col: str = "sketch",
) -> DataFrame:
    """For each group in `merged`, estimate the `containment` of its shingles in the `reference` collection.

    Both inputs come from `merge_sketches`, `reference` without keys. Groups with an empty sketch are omitted.
    """
    hashes = merged.select(
        F.struct(*keys).alias("group"), F.col(sketch_col).alias("hash")
    )
    joined = skew_safe_join(
        hashes,
        reference.select(F.col(sketch_col).alias("hash"), F.lit(True).alias("shared")),
        ["hash"],
    )
    containment = (F.count("shared") / F.count("*")).alias("containment")
    return joined.groupBy("group").agg(containment).select("group.*", "containment")


def serialise_sketch(
    sketch: Column, scale: int = SCALE, width: int = SHINGLE_WORDS
) -> Column:
    """Serialise as a `<width>/<scale>:` prefix, which identifies comparable sketches, and 16 hex digits per hash."""
    hex_digits = F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )
    return F.concat(F.lit(f"{width}/{scale}:"), F.lower(hex_digits))
