"""Test threshold-scaled sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_strings,
    generate_text,
    shingles,
)
from tests.support import create_df, collect_sorted_rows
from tillroll.llm.sketches import (
    estimate_containment,
    merge_sketches,
    estimate_merged_containment,
    scaled_sketch,
    serialise_sketch,
)


def compute_sketches(spark, texts, scale):
    return [
        row[1]
        for row in collect_sorted_rows(
            create_documents_df(spark, texts).select(
                "doc_id", scaled_sketch(F.col("text"), scale)
            )
        )
    ]


def estimate_similarities(spark, pairs, scale=8):
    df = create_df(
        spark,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "id int, part string, whole string",
    )
    containment = estimate_containment(
        scaled_sketch(F.col("part"), scale), scaled_sketch(F.col("whole"), scale)
    )
    return [row[1] for row in collect_sorted_rows(df.select("id", containment))]


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_strings(1, 300),
        "echo " * 50,
        generate_text(1, 100_000),
    ]
    full_sketches = compute_sketches(spark, texts, 1)
    assert list(map(len, full_sketches)) == [len(shingles(text)) for text in texts]
    scaled_sketches = compute_sketches(spark, texts, 8)
    assert scaled_sketches == [
        sorted(value for value in hashes if 0 <= value < 2**61)
        for hashes in full_sketches
    ]
    assert len(scaled_sketches[-1]) == pytest.approx(100_000 / 8, rel=0.03)


def test_sketch_is_independent_of_adjacent_rows_case_and_punctuation(spark):
    text = generate_text(1, 200)
    original, _, _, duplicate, reformatted = compute_sketches(
        spark, [text, None, "a b", text, text.upper().replace(" ", ",\n")], 8
    )
    assert original == duplicate == reformatted != []


def test_containment_between_texts_of_very_different_lengths(spark):
    passage = generate_text(1, 800)
    book = generate_text(2, 100_000)
    half_passage = " ".join(passage.split()[:400])
    book_with_passage = f"{book} {passage}"
    pairs = [
        (passage, book_with_passage),
        (passage, f"{half_passage} {book}"),
        (passage, book),
        (book_with_passage, passage),
    ]
    assert estimate_similarities(spark, pairs) == [
        1,
        pytest.approx(0.5, abs=0.15),
        0,
        pytest.approx(0.008, abs=0.004),
    ]


def test_empty_sketches(spark):
    assert estimate_similarities(
        spark, [(None, ""), (None, "word"), ("word", "?!"), ("word", "Word")], scale=1
    ) == [1, 0, 0, 1]
    assert compute_sketches(spark, [], 8) == []


def test_merged_sketches_equal_sketch_of_full_text(spark):
    words = generate_text(1, 1000).split()
    chunks = [
        (None, " ".join(words[:504])),
        (None, " ".join(words[500:])),
        (None, " ".join(words[500:])),
        (None, None),
    ]
    df = create_df(spark, chunks, "source string, text string").withColumn(
        "sketch", scaled_sketch(F.col("text"))
    )
    assert [
        row[1] for row in collect_sorted_rows(merge_sketches(df, ["source"]))
    ] == compute_sketches(spark, [" ".join(words)], 8)[0]


def test_containment_of_sources_in_a_collection(spark):
    def create_sketch_df(rows):
        return create_df(spark, rows, "source string, text string").withColumn(
            "sketch", scaled_sketch(F.col("text"))
        )

    crawl_df = merge_sketches(
        create_sketch_df([("crawl", generate_text(seed, 1000)) for seed in range(50)]),
        [],
    )
    seeds_by_source = {"mirror": (1, 2, 2), None: (3, 103), "fresh": (104,)}
    sources_df = create_sketch_df(
        [
            (source, generate_text(seed, 1000))
            for source, seeds in seeds_by_source.items()
            for seed in seeds
        ]
    )
    actual = collect_sorted_rows(
        estimate_merged_containment(
            merge_sketches(sources_df, ["source"]), crawl_df, ["source"]
        )
    )
    assert actual == [(None, pytest.approx(0.5, abs=0.1)), ("fresh", 0), ("mirror", 1)]


def test_serialise_sketch(spark):
    serialised = (
        spark.range(1)
        .select(serialise_sketch(F.lit([10, 2**60]).cast("array<bigint>")))
        .first()[0]
    )
    assert serialised == "5/8:000000000000000a1000000000000000"
