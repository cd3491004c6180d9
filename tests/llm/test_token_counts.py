"""Test token counts against the SentencePiece library."""

import pytest
import sentencepiece

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_strings,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows
from tillroll.llm.queries import (
    TOKEN_COUNT_MODEL,
    document_token_counts,
    read_table,
    get_tokenizer_path,
)
from tillroll.llm.token_counts import (
    count_segment_tokens,
    count_tokens,
    read_merge_table,
)


@pytest.fixture(scope="module")
def model():
    return get_tokenizer_path(TOKEN_COUNT_MODEL)


@pytest.fixture(scope="module")
def library_count(model):
    processor = sentencepiece.SentencePieceProcessor(model_file=str(model))
    return lambda text: len(processor.encode(text or ""))


def test_token_counts_match_sentencepiece(spark, model, library_count):
    merge_tie_texts = [f"a{' ' * num_spaces}b" for num_spaces in range(70)] + [
        char * 1001 for char in "a= "
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_strings(1, 5000),
        *merge_tie_texts,
        generate_text(1, 300_000),
    ]
    actual = collect_sorted_rows(
        count_tokens(create_documents_df(spark, texts), model).select(
            "doc_id", "n_tokens"
        )
    )
    assert actual == list(enumerate(map(library_count, texts)))


def test_unsegmented_text_count_matches_sentencepiece(model, library_count):
    merge_table = read_merge_table(model.read_bytes())
    for text in filter(
        None, [*generate_random_strings(2, 1000), generate_text(1, 2000)]
    ):
        assert count_segment_tokens(
            " " + text.replace("▁", " "), merge_table
        ) == library_count(text)


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    df = with_extra_columns(
        create_df(spark, [(1, "one"), (1, "one"), (None, None)], DOCUMENT_SCHEMA),
        ["n_tokens", "a.b"],
    )
    assert collect_sorted_rows(count_tokens(df, model)) == [
        (None, None, 0, "a.b"),
        *[(1, "one", 1, "a.b")] * 2,
    ]
    assert count_tokens(create_documents_df(spark, []), model).collect() == []


def test_document_token_counts_on_sample_corpus(spark, sample, library_count):
    rows = collect_sorted_rows(
        read_table(spark, sample, "documents").select("doc_id", "text")
    )
    counts_df = document_token_counts(spark, sample)
    assert "Exchange" not in get_physical_plan(counts_df)
    expected = [
        (doc_id, len(text.encode()), library_count(text), library_count(text) > 4096)
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(counts_df) == expected
