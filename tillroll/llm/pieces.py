"""Tokenise documents and split them into pieces that fit in a training sequence."""

import os
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    GroupWorker,
    segment_texts,
    map_text_groups,
    slice_texts,
    get_utf8_buffers,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_BYTES_PER_CALL = 4096
# Words of Latin and Cyrillic letters, which the byte-level pre-tokenizer regex never splits.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-žА-я]+$"
# Byte-level BPE maps printable bytes to the same code point, and unprintable bytes to code points starting at 256.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.array(
    [
        256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
        for byte in range(256)
    ],
    "<u2",
)
# This byte never occurs in valid UTF-8, so no learned BPE merge spans it.
_SEPARATOR_BYTE = 0xFF
_PIECES_SCHEMA = "array<struct<start: bigint, ids: binary>>"
_PIECES_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("ids", pa.binary())]))


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | os.PathLike,
    max_length: int,
    eos_token_id: int,
) -> DataFrame:
    """Return one row per piece: `doc_id`, 0-based `piece`, `start`, `length` and `ids` (little-endian 32-bit integers).

    `eos_token_id` is appended to every document, so null or empty text yields a single one-token piece. Only documents
    longer than `max_length` are split: the first piece holds the remainder and the rest are full length. Rows with
    null or duplicate ids are processed like any other, and all other columns are dropped.

    `tokenizer_path` points to a `tokenizers` JSON file, which only needs to exist on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    eos_bytes = np.array([eos_token_id], TOKEN_ID_DTYPE).tobytes()
    bytes_per_token = TOKEN_ID_DTYPE.itemsize

    def split_ids(ids: bytes) -> list[tuple[int, bytes]]:
        num_tokens = len(ids) // bytes_per_token
        boundaries = [
            0,
            *range((num_tokens - 1) % max_length + 1, num_tokens + 1, max_length),
        ]
        return [
            (start, ids[start * bytes_per_token : end * bytes_per_token])
            for start, end in pairwise(boundaries)
        ]

    def to_pieces_array(encoded: list[bytes]) -> pa.Array:
        return pa.array(
            [split_ids(ids + eos_bytes) for ids in encoded], _PIECES_ARROW_TYPE
        )

    def create_worker() -> GroupWorker:
        encoder = DeduplicatingEncoder(tokenizer_json)
        return lambda slices: map(to_pieces_array, encoder(slices))

    pieces = map_text_groups(F.col("text"), create_worker, _PIECES_SCHEMA)
    return documents.select(
        "doc_id", F.posexplode(pieces).alias("piece", "cut")
    ).select(
        "doc_id",
        "piece",
        "cut.start",
        (F.length("cut.ids") / bytes_per_token).cast("bigint").alias("length"),
        "cut.ids",
    )


class DeduplicatingEncoder:
    """Tokenizer wrapper that produces identical ids but encodes each distinct word only once per group of texts.

    A byte-level tokenizer pre-tokenises text with a fixed regex and passes each segment to its model. This class only
    splits where that regex is guaranteed to split. Other tokenizer types receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._bare_model = tokenizers.Tokenizer(tokenizer.model)
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_words = _is_plain_byte_level(tokenizer) and not any(
            token.strip().isalpha() for token in self._added
        )

    def __call__(self, slices: Iterable[pa.Array]) -> Iterator[list[bytes]]:
        """Yield the token ids of the texts in each slice."""
        unique_segments, indexed_slices = segment_texts(slices, self._find_cuts)
        is_plain_word = (
            np.asarray(pc.match_substring_regex(unique_segments, _PLAIN_WORD_PATTERN))
            & self._by_words
        )
        encoded = [
            *map(
                self._encode_texts,
                slice_texts(unique_segments.filter(~is_plain_word), _BYTES_PER_CALL),
            ),
            *map(
                self._encode_words,
                slice_texts(unique_segments.filter(is_plain_word), _BYTES_PER_CALL),
            ),
        ]
        inverse_order = np.argsort(np.argsort(is_plain_word, kind="stable"))
        ids = (
            pa.chunked_array(encoded, pa.large_binary())
            .combine_chunks()
            .take(inverse_order)
        )
        for segment_indices, offsets in indexed_slices:
            ids_by_text = pa.LargeListArray.from_arrays(
                offsets, ids.take(segment_indices)
            )
            yield pc.binary_join(
                ids_by_text, pa.scalar(b"", pa.large_binary())
            ).to_pylist()

    def _find_cuts(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of split points over the UTF-8 bytes. Texts that contain an added token are not split."""
        data, offsets = get_utf8_buffers(texts)
        split_mask = _find_safe_splits(data, offsets) & self._by_words
        raw_bytes = data.tobytes()
        for token in (token for token in self._added if token.encode() in raw_bytes):
            for text_index in np.flatnonzero(pc.match_substring(texts, token)):
                split_mask[offsets[text_index] : offsets[text_index + 1]] = False
        return split_mask

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ],
            pa.large_binary(),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode plain words in one model call, delimited by separator bytes. They need no pre-tokenisation."""
        data, word_offsets = get_utf8_buffers(words)
        byte_level_text = (
            _BYTE_TO_UNICODE[np.insert(data, word_offsets[1:], _SEPARATOR_BYTE)]
            .tobytes()
            .decode("utf-16-le")
        )
        ids = np.array(
            self._bare_model.encode_batch_fast([byte_level_text])[0].ids, TOKEN_ID_DTYPE
        )
        separator_indices = np.flatnonzero(
            ids == self._tokenizer.token_to_id(chr(_SEPARATOR_BYTE))
        )
        id_offsets = (
            np.append(0, separator_indices - np.arange(len(words)))
            * TOKEN_ID_DTYPE.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(id_offsets),
            pa.py_buffer(np.delete(ids, separator_indices)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)


def _is_plain_byte_level(tokenizer: tokenizers.Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(tokenizer.model, tokenizers.models.BPE)
        and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not (pre_tokenizer.add_prefix_space or tokenizer.model.ignore_merges)
        and tokenizer.token_to_id(chr(_SEPARATOR_BYTE)) is not None
    )


def _find_safe_splits(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag spaces before a visible character, ASCII non-letters after an ASCII letter, and letters starting a line."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # In UTF-8, non-ASCII whitespace always starts with byte C2, E1, E2 or E3.
    is_visible = (data > ord(" ")) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    is_ascii = data < 0x80
    is_word_start = (data == ord(" ")) & np.roll(is_visible, -1)
    is_word_start[offsets[offsets > 0] - 1] = False
    is_line_start = (
        is_letter & np.roll(data == ord("\n"), 1) & np.roll(is_visible & is_ascii, 2)
    )
    return (
        is_word_start | is_line_start | (np.roll(is_letter, 1) & ~is_letter & is_ascii)
    )
