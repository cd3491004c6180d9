"""Test chunking and sequence packing: every token is packed exactly once, with little unused capacity."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_strings,
    generate_text,
    strings,
    with_extra_columns,
)
from tests.support import assert_scalable_plan, create_df, collect_sorted_rows
from tests.test_lost_tasks import fail_first_task_attempt
from tillroll.llm.packing import assemble_sequences, pack_pieces
from tillroll.llm.packing_plan import plan_layouts
from tillroll.llm.pieces import DeduplicatingEncoder, tokenize_into_pieces
from tillroll.llm.queries import (
    PACKING_TOKENIZER,
    tokenize_documents,
    packed_documents,
    read_table,
    get_tokenizer_path,
)

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def reference_token_ids(texts, tokenizer_name=PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_contiguous_packing(packed_df, capacity):
    """Assert that each sequence is contiguous and within `capacity`, and return the number of sequences."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_deduplicating_encoder_matches_reference_tokenizer(name):
    encoder = DeduplicatingEncoder(get_tokenizer_path(name).read_text(encoding="utf-8"))
    batches = [
        EDGE_CASE_TEXTS,
        generate_random_strings(1, 6000),
        [""],
        [generate_text(1, 5000), "x" * 5000],
        generate_random_strings(2, 100),
    ]
    for texts, encoded in zip(
        batches, encoder(list(map(strings, batches))), strict=True
    ):
        assert [
            np.frombuffer(ids, "<u4").tolist() for ids in encoded
        ] == reference_token_ids(texts, name)
    assert list(encoder([strings(["", ""])])) == [[b"", b""]]


@pytest.mark.parametrize("seed", range(30))
def test_plan_allocates_one_slot_per_piece(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 7, 64, 300])
    histogram = {
        rng.randint(1, capacity): rng.choice([1, 2, 50, 10**10])
        for _ in range(rng.randint(1, 80))
    }
    slot_counts = Counter()
    for layout in plan_layouts(
        histogram, capacity, rng.choice([1, 3, 40]), rng.choice([0, 0.1, 0.3, 1])
    ):
        assert (
            0
            < sum(length * copies for length, copies in layout.contents)
            == capacity - layout.room
            <= capacity
        )
        for length, copies in layout.contents:
            slot_counts[length] += copies * layout.count
    assert slot_counts == histogram


def test_configuration_packing_beats_best_fit_on_adversarial_input():
    histogram = {510: 6000, 270: 6000, 260: 6000, 230: 12000}
    assert (
        sum(layout.count for layout in plan_layouts(histogram, 1000, small_share=1))
        == 11000
    )
    assert (
        sum(
            layout.count
            for layout in plan_layouts(histogram, 1000, groups=5, small_share=0.2)
        )
        == 9000
    )


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "a " * 14 + "a", "a " * 15 + "a", generate_text(1, 3000)]
        ),
        (4, "one"),
        (None, "no id"),
    ]
    docs_df = with_extra_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), ["piece", "length", "cut"]
    )
    pieces_df = with_extra_columns(
        tokenize_into_pieces(docs_df, get_tokenizer_path(PACKING_TOKENIZER), 16, 2),
        ["row", "lane", "offset"],
    )
    packed_df = pack_pieces(pieces_df, 16)
    assert_scalable_plan(packed_df)
    assert_contiguous_packing(packed_df, 16)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_df.where("row = 'row' AND lane = 'lane'").collect()
    )
    expected = Counter()
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        for end in range(len(ids) + 1, 0, -16):
            expected[doc_id, max(end - 16, 0), *[*ids, 2][max(end - 16, 0) : end]] += 1
    assert actual == expected


def test_duplicate_rows_get_distinct_slots(spark):
    packed_df = pack_pieces(
        create_df(spark, [(1, 0, 6)] * 3000 + [(None, None, 4)] * 3000, PIECE_SCHEMA),
        10,
    )
    assert assert_contiguous_packing(packed_df, 10) == 3000


def test_packing_is_deterministic_across_partitioning_and_task_retries(spark):
    pieces_df = create_df(
        spark, [(doc_id, 0, doc_id % 60 + 1) for doc_id in range(5000)], PIECE_SCHEMA
    )
    assert collect_sorted_rows(
        pack_pieces(fail_first_task_attempt(pieces_df.orderBy("length")), 64)
    ) == collect_sorted_rows(pack_pieces(pieces_df, 64))


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(create_df(spark, [(1, 0, length)], PIECE_SCHEMA), 10)


def test_handles_empty_input(spark):
    assert (
        pack_pieces(tokenize_documents(create_documents_df(spark, [])), 1024).collect()
        == []
    )


def test_packs_sample_corpus_losslessly_and_efficiently(spark, sample):
    packed_df = packed_documents(spark, sample)
    pieces_by_doc = defaultdict(list)
    for doc_id, *piece in collect_sorted_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32")
    ):
        pieces_by_doc[doc_id].append(piece)
    doc_ids, texts = zip(
        *collect_sorted_rows(
            read_table(spark, sample, "documents").select("doc_id", "text")
        )
    )
    token_arrays = [np.array([*ids, 2], "<u4") for ids in reference_token_ids(texts)]
    for doc_id, doc_tokens in zip(doc_ids, token_arrays):
        assert sum(length for _, _, length, _ in pieces_by_doc[doc_id]) == len(
            doc_tokens
        )
        for index, (piece, start, length, checksum) in enumerate(pieces_by_doc[doc_id]):
            assert (piece, checksum) == (
                index,
                zlib.crc32(doc_tokens[start : start + length]),
            )
            assert length == 1024 or piece == 0
    assert assert_contiguous_packing(packed_df, 1024) <= math.ceil(
        sum(map(len, token_arrays)) / 1024 * 1.003
    )
