"""Synthetic text generators and DataFrame helpers for the corpus tests."""

import random
import re

import pyarrow as pa

from tests.support import create_df, get_physical_plan

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Synthetic texts that are null, blank, or edge cases for tokenization, case folding or encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "trailing spaces   ",
    "   leading\n\n\nbreaks \n and\ttabs",
    "non breaking   em　wide \u0085 next \x1c sep",
    "ÉCOLE école İstanbul STRASSE straße ΣΟΦΟΣ",
    "😀 👩‍👩‍👧 日本語のテキスト 𝔘𝔫𝔦 � ﻿ é",
    "ÿ þ × ÷ Žluťoučký кошка Ёж soft\u00adhyphen \uffff",
    "nul\0byte and ▁marks▁▁ <s> </s> <unk> <0x41> <|endoftext|> end",
    "it's they're I'll 'tis don't 12,345.67 a1b2",
]


def generate_text(seed, num_words, vocab_size=5000):
    """Generate a random sequence of synthetic words."""
    rng = random.Random(seed)
    return " ".join(make_word(rng.randrange(vocab_size)) for _ in range(num_words))


def make_word(word_id):
    syllables = ["ka", "lo", "mi", "ne", "pu", "ra", "se", "ti", "vo", "zé"]
    return "".join(syllables[int(digit)] for digit in str(word_id))


def generate_random_strings(seed, count, max_fragments=40):
    """Generate random strings from characters and substrings that tokenizers treat specially."""
    rng = random.Random(seed)
    fragments = [
        *"abeht AZ   \n\r\t'.,!19é日😀▁  　\u0085\x1c",
        "'s",
        "'ll",
        "the",
        "ing",
        "<|endoftext|>",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def create_documents_df(spark, texts):
    """Create a documents DataFrame from `texts`, with `doc_id` starting at 0."""
    return create_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def with_extra_columns(df, column_names):
    """Add a literal column for each of `column_names`, with the column name as its value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in column_names))


def strings(texts):
    return pa.array([text or "" for text in texts], pa.large_string())


def shingles(text, shingle_size=5):
    """Return the set of word shingles in `text` (brute-force reference implementation)."""
    words = re.findall(r"[^\W_]+", "".join(char.casefold()[0] for char in text or ""))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_components(values, has_edge):
    """Label each value with the smallest index in its connected component, using pairwise comparison."""
    labels = list(range(len(values)))
    for right in range(len(values)):
        for left in range(right):
            if labels[left] != labels[right] and has_edge(values[left], values[right]):
                low, high = sorted((labels[left], labels[right]))
                labels = [low if label == high else label for label in labels]
    return labels


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))
