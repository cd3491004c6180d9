"""Token counts for a SentencePiece byte-pair encoding (BPE) model, computed without producing the tokens.

Symbols are stored in a linked list, and adjacent pairs that form a vocabulary piece are kept in a heap. The
lowest-ranked pair, leftmost on ties, is merged until none is left. Every merge removes one token, so the count is the
number of initial symbols minus the number of merges.
"""

import os
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    MAX_SLICE_BYTES,
    GroupWorker,
    segment_texts,
    map_text_groups,
    slice_texts,
    get_utf8_buffers,
)

_SPACE_MARK = "▁"


class MergeTable(NamedTuple):
    """A model's pieces, with plain spaces. `separates[a, b]` means that no piece has byte `b` right after byte `a`."""

    alphabet: frozenset[str]
    ranks: dict[str, int]
    separates: np.ndarray


def count_tokens(documents: DataFrame, model_file: str | os.PathLike) -> DataFrame:
    """Add `n_tokens`, the text's SentencePiece token count excluding BOS and EOS. Null and empty texts give 0.

    `model_file` is a BPE model with byte fallback and is only needed on the driver. Strings such as `<s>` inside a
    text are treated as ordinary characters. Requires no shuffle.

    No merge can span two characters that are never adjacent in a piece. Texts are split at those boundaries, and
    each distinct segment in a group of texts is processed only once.
    """
    model_proto = Path(model_file).read_bytes()
    table = read_merge_table(model_proto)

    def find_boundaries(texts: pa.Array) -> np.ndarray:
        data = get_utf8_buffers(texts)[0]
        return table.separates.take(np.roll(data, 1).astype(np.uint16) << 8 | data)

    def count_per_segment(segments: pa.Array) -> Iterator[int]:
        for chunk in slice_texts(segments, MAX_SLICE_BYTES):
            yield from (
                count_segment_tokens(segment, table)
                for segment in chunk.to_numpy(zero_copy_only=False)
            )

    def create_worker() -> GroupWorker:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)

        def normalise(texts: pa.Array) -> pa.Array:
            normalised = [
                processor.normalize(text).replace(_SPACE_MARK, " ")
                for text in texts.to_pylist()
            ]
            return pa.array(normalised, pa.large_string())

        def count_per_text(slices: Iterable[pa.Array]) -> Iterator[pa.Array]:
            distinct_segments, encoded_slices = segment_texts(
                map(normalise, slices), find_boundaries
            )
            counts = np.fromiter(count_per_segment(distinct_segments), np.int64)
            return (
                pa.array(np.diff(np.append(0, counts[codes].cumsum())[offsets]))
                for codes, offsets in encoded_slices
            )

        return count_per_text

    return documents.withColumn(
        "n_tokens", map_text_groups(F.col("text"), create_worker, "bigint")
    )


def read_merge_table(model_proto: bytes) -> MergeTable:
    """Read the pieces that merges can form, ranked by descending score. Pieces with equal scores share a rank."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    piece_ids = range(processor.get_piece_size())
    scores = {
        processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): processor.get_score(
            piece_id
        )
        for piece_id in piece_ids
        if not (
            processor.is_control(piece_id)
            or processor.is_unknown(piece_id)
            or processor.is_byte(piece_id)
        )
    }
    alphabet = frozenset(piece for piece in scores if len(piece) == 1)
    if not any(map(processor.is_byte, piece_ids)) or not alphabet.issuperset(
        "".join(scores)
    ):
        raise ValueError(
            "the model must have byte fallback, and a piece for every character of its other pieces"
        )
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    byte_pairs = {
        pair for piece in scores for pair in zip(piece.encode(), piece.encode()[1:])
    }
    is_boundary = np.ones((256, 256), bool)
    is_boundary[tuple(zip(*byte_pairs))] = False
    # Never split before a UTF-8 continuation byte.
    is_boundary[:, 0x80:0xC0] = False
    return MergeTable(
        alphabet,
        {piece: rank_by_score[score] for piece, score in scores.items()},
        is_boundary,
    )


def count_segment_tokens(segment: str, table: MergeTable) -> int:
    """Count the tokens in normalised text. A character outside the alphabet falls back to one symbol per byte."""
    num_symbols = len(segment)
    if not table.alphabet.issuperset(segment):
        num_symbols += sum(
            len(character.encode()) - 1
            for character in segment
            if character not in table.alphabet
        )
    return num_symbols - _count_bpe_tokens(segment, table.ranks)


def _count_bpe_tokens(segment: str, ranks: dict[str, int]) -> int:
    """Return the number of BPE merges. Symbols are indexed by start offset; heap entries are (rank, start, middle, end)."""
    length, get_rank = len(segment), ranks.get
    next_start = list(range(1, length + 1))
    prev_start = list(range(-1, length))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(length - 1)
        if (rank := get_rank(segment[start : start + 2])) is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        _, start, middle, end = heappop(heap)
        if next_start[start] != middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, -1, start
        num_merges += 1
        if start and (rank := get_rank(segment[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], start, end))
        if (
            end < length
            and (rank := get_rank(segment[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, end, next_start[end]))
    return num_merges
