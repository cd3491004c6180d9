"""Test the containment search against a brute-force comparison of every benchmark item with every document."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    shingles,
    with_extra_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows
from tillroll.llm.decontamination import drop_contaminated, match_benchmark
from tillroll.llm.queries import benchmark_contamination, read_table

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_matches(doc_rows, items, threshold):
    shingled_items = [(item_id, shingles(text)) for item_id, text in items]
    shingled_docs = ((doc_id, shingles(text)) for doc_id, text in doc_rows)
    containment_scores = (
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in shingled_docs
        for item_id, item_shingles in shingled_items
    )
    return [row for row in containment_scores if row[2] >= threshold]


def matches(matched_df):
    return collect_sorted_rows(matched_df.select("doc_id", F.inline("matches")))


@pytest.mark.parametrize(
    ("threshold", "block_bytes"),
    [(0.8, 1 << 20), (0.8, 12_000), (0.3, 1 << 20), (1, 1 << 20)],
)
def test_has_no_false_negatives_or_false_positives(spark, threshold, block_bytes):
    rng = random.Random(1)
    items = [
        (item_id, generate_text(item_id, rng.choice([5, 6, 9, 14, 30, 70, 200])))
        for item_id in range(60)
    ]
    texts = [*EDGE_CASE_TEXTS, f"{generate_text(100, 150_000)} {items[3][1]}"]
    for i in range(500):
        words = rng.choice(items)[1].split()
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            words[rng.randrange(len(words))] = generate_text(
                rng.random(), rng.choice([1, 300])
            )
        texts.append(
            f"{generate_text(1000 + i, 40)}. {' '.join(words).title()}, {generate_text(2000 + i, 40)}"
        )
    matched_df = match_benchmark(
        create_documents_df(spark, texts),
        create_df(spark, items, BENCHMARK_SCHEMA),
        threshold,
        block_bytes=block_bytes,
    )
    assert (
        matches(matched_df)
        == brute_force_matches(enumerate(texts), items, threshold)
        != []
    )


def test_threshold_is_inclusive(spark):
    benchmark_df = create_df(spark, [(1, "a b c d e f g h i")], BENCHMARK_SCHEMA)
    assert matches(
        match_benchmark(
            create_documents_df(spark, ["a b c d e f g h", "a b c d e f g"]),
            benchmark_df,
        )
    ) == [(0, 1, 0.8)]


def test_handles_short_duplicate_and_null_benchmark_items(spark):
    benchmark_df = create_df(
        spark,
        [(1, "Two words"), (1, "two words"), (2, None), (3, "?"), (None, "one")],
        BENCHMARK_SCHEMA,
    )
    texts = ["first two, WORDS and then more of them", "two other words", "one", None]
    assert matches(
        match_benchmark(create_documents_df(spark, texts), benchmark_df)
    ) == [(0, 1, 1), (2, None, 1)]


def test_drops_rows_by_text_regardless_of_doc_id(spark):
    leaked_text = generate_text(1, 30)
    rows = [
        (1, leaked_text),
        (1, "clean"),
        (2, None),
        (2, None),
        (None, f"x {leaked_text} y"),
        (None, ""),
    ]
    docs_df = with_extra_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), ["matches", "row", "item_id"]
    )
    clean_df = drop_contaminated(
        docs_df,
        with_extra_columns(
            create_df(spark, [(1, leaked_text)], BENCHMARK_SCHEMA), ["doc_id"]
        ),
    )
    assert collect_sorted_rows(clean_df) == [
        (*row, "matches", "row", "item_id") for row in [rows[5], *rows[1:4]]
    ]


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, ["a b"]), create_df(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, []),
            create_df(spark, [(1, "a b")], BENCHMARK_SCHEMA),
        ).count()
        == 0
    )


def test_sample_corpus_matches_brute_force_without_shuffle(spark, sample):
    rows = collect_sorted_rows(
        read_table(spark, sample, "documents").select("doc_id", "text")
    )
    report_df = benchmark_contamination(spark, sample)
    assert "Exchange" not in get_physical_plan(report_df) and report_df.count() == len(
        rows
    )
    assert (
        matches(report_df)
        == brute_force_matches(
            rows, collect_sorted_rows(read_table(spark, sample, "benchmark")), 0.8
        )
        != []
    )
