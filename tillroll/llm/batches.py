"""Arrow UDF helpers for processing a text column in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MAX_SLICE_BYTES = 1 << 18
GROUP_SLICES, GROUP_SLICE_BYTES = 48, 1 << 20

# Limit memory use: Spark's default 64 MB batches would be buffered several times, both off-heap and in Python.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

TextWorker = Callable[[pa.Array], pa.Array]
GroupWorker = Callable[[Iterable[pa.Array]], Iterable[pa.Array]]


def map_texts(
    text: Column, worker_factory: Callable[[], TextWorker], return_type: str
) -> Column:
    """Apply a worker to `text` as an Arrow UDF, calling `worker_factory` once per non-empty task to create it.

    The worker never receives nulls, and gets at most `MAX_SLICE_BYTES` per call unless a single text is larger.
    """
    return map_text_groups(
        text, lambda: partial(map, worker_factory()), return_type, 1, MAX_SLICE_BYTES
    )


def map_text_groups(
    text: Column,
    worker_factory: Callable[[], GroupWorker],
    return_type: str,
    slices_per_group: int = GROUP_SLICES,
    slice_bytes: int = GROUP_SLICE_BYTES,
) -> Column:
    """Like `map_texts`, but the worker processes a group of slices together and returns one result per slice.

    Sets a small Arrow batch size on the active session if none is configured.
    """
    conf = SparkSession.active().conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, None) or _BATCH_BYTES)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker = None
        pending_slices = (
            text_slice
            for batch in batches
            for text_slice in slice_texts(batch, slice_bytes)
        )
        for first_slice in pending_slices:
            worker = worker or worker_factory()
            yield from worker(
                chain([first_slice], islice(pending_slices, slices_per_group - 1))
            )
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)(
        F.coalesce(text.cast("string"), F.lit(""))
    )


def slice_texts(texts: pa.Array, max_bytes: int) -> Iterator[pa.LargeStringArray]:
    """Yield consecutive slices of at most `max_bytes` bytes. A text over the limit is yielded as its own slice."""
    texts = texts.cast(pa.large_string())
    offsets, start = get_utf8_buffers(texts)[1], 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield texts[start:end]
        start = end


def get_utf8_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes, and each text's start offset followed by the final end offset."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class EncodedSegments(NamedTuple):
    """The dictionary-encoded segments of a slice of texts. Text `i` has codes `codes[bounds[i]:bounds[i + 1]]`."""

    codes: np.ndarray
    bounds: np.ndarray


def segment_texts(
    slices: Iterable[pa.Array], find_boundaries: Callable[[pa.Array], np.ndarray]
) -> tuple[pa.Array, list[EncodedSegments]]:
    """Split texts before each byte flagged by `find_boundaries`. Returns the distinct segments and encoded slices."""
    vocabularies, encoded_slices = [], []
    for texts in slices:
        data, text_offsets = get_utf8_buffers(texts)
        boundary_mask = np.append(find_boundaries(texts), True)
        boundary_mask[text_offsets] = True
        offsets = np.flatnonzero(boundary_mask)
        segments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        local_encoding = segments.dictionary_encode()
        vocabularies.append(local_encoding.dictionary)
        encoded_slices.append(
            EncodedSegments(
                np.array(local_encoding.indices), np.searchsorted(offsets, text_offsets)
            )
        )
    global_encoding = pa.concat_arrays(vocabularies).dictionary_encode()
    code_mappings = np.split(
        global_encoding.indices.to_numpy(), np.cumsum(list(map(len, vocabularies)))
    )
    for (codes, _), local_to_global in zip(encoded_slices, code_mappings):
        codes[:] = local_to_global[codes]
    return global_encoding.dictionary, encoded_slices
