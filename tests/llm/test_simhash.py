"""Test SimHash fingerprints and near-duplicate grouping against brute-force references."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    brute_force_components,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df, collect_sorted_rows
from tillroll.llm.queries import near_duplicate_documents, read_table
from tillroll.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicates,
    simhash,
)
from tillroll.llm.vantage import VantageTree, build_forest_bands

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def flip_random_bits(rng, value, num_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def within_hamming_distance(radius):
    return lambda left, right: (left ^ right).bit_count() <= radius


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d e",
        "echo " * 70_000,
        generate_text(1, 3000),
    ]
    actual = collect_sorted_rows(
        create_documents_df(spark, texts).select("doc_id", simhash(F.col("text")))
    )
    assert actual == [
        (doc_id, to_signed_int64(reference_simhash(text)))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("radius", "shard_points"), [(4, None), (4, 50), (0, 50), (3, 200)]
)
def test_groups_match_brute_force_components(spark, radius, shard_points):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(600)]
    fingerprints += [
        flip_random_bits(rng, value, rng.randrange(7)) for value in fingerprints[:400]
    ]
    fingerprints += [
        flip_random_bits(rng, fingerprints[0], rng.randrange(6)) for _ in range(900)
    ]
    for _ in range(30):
        fingerprints.append(flip_random_bits(rng, fingerprints[-1], radius))
    rng.shuffle(fingerprints)
    df = create_df(
        spark,
        [(doc_id, to_signed_int64(value)) for doc_id, value in enumerate(fingerprints)],
        FINGERPRINT_SCHEMA,
    )
    grouped = collect_sorted_rows(group_fingerprints(df, radius, shard_points))
    assert [row[2] for row in grouped] == brute_force_components(
        fingerprints, within_hamming_distance(radius)
    )


@pytest.mark.parametrize("radius", range(8))
def test_out_of_sample_pairs_within_radius_share_a_leaf(radius):
    rng = random.Random(radius)
    sample = np.array([rng.getrandbits(64) for _ in range(1000)], np.uint64)
    trees = [VantageTree(sample, bands, 30) for bands in build_forest_bands(radius)]

    def get_leaves(value):
        return {
            (id(tree), leaf)
            for tree in trees
            for leaf, _ in tree.route(np.array([value], np.uint64))
        }

    for value in (rng.getrandbits(64) for _ in range(200)):
        assert get_leaves(value) & get_leaves(flip_random_bits(rng, value, radius))


def test_trees_prune_most_candidate_pairs():
    points = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    leaves = (
        leaf
        for bands in build_forest_bands(4)
        for _, leaf in VantageTree(points, bands, 320).route(points)
    )
    assert sum(len(leaf) ** 2 for leaf in leaves) < 0.08 * len(points) ** 2


def test_handles_edge_case_rows(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (7, text.upper().replace("É", "é")),
        (7, other_text),
        (8, None),
        (9, " "),
    ]
    df = with_extra_columns(
        create_df(spark, [*rows, (None, generate_text(3, 50))], DOCUMENT_SCHEMA),
        ["fingerprint", "row", "copy", "a.b"],
    )
    grouped = collect_sorted_rows(near_duplicates(df).select("doc_id", "component_id"))
    assert grouped == [
        (None, None),
        (None, 5),
        (5, 5),
        (5, 5),
        (7, 5),
        (7, 7),
        (8, 8),
        (9, 8),
    ]
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert [row[:2] for row in collect_sorted_rows(deduplicated_df)] == [
        (None, generate_text(3, 50)),
        (5, text),
        (7, other_text),
        (8, None),
    ]


def test_handles_empty_input(spark):
    assert near_duplicates(create_documents_df(spark, [])).collect() == []


def test_near_duplicate_documents_on_sample_corpus(spark, small_sample):
    ids, texts = zip(
        *collect_sorted_rows(
            read_table(spark, small_sample, "documents").select("doc_id", "text")
        )
    )
    fingerprints = [reference_simhash(text) for text in texts]
    expected = [
        (doc_id, f"{value:016x}", ids[root_index])
        for doc_id, value, root_index in zip(
            ids,
            fingerprints,
            brute_force_components(fingerprints, within_hamming_distance(4)),
        )
    ]
    assert (
        collect_sorted_rows(near_duplicate_documents(spark, small_sample)) == expected
    )
