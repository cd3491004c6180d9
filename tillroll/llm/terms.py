"""Term extraction and feature selection for text classification.

A term is a lowercase word, or a stem such as `idio*`, which matches every longer word with that prefix.
"""

import math
import re
from collections import Counter
from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import TextWorker, map_texts
from tillroll.llm.shingles import SHINGLE_WORDS, WordHasher, shingle_hashes
from tillroll.operators.ranking import top_rows
from tillroll.sources.folders import materialise

SHORTEST_STEM, LONGEST_STEM = 4, 8
MAX_TERMS = 2000
MIN_DOC_FREQUENCY = 4

_DEDUP_HASHES = 4
_MAX_DOMINANT_TERM_SHARE = 2 / 3
_WORD = re.compile(r"[^\W_]+")


def extract_terms(text: str) -> Counter[str]:
    """Return each term in the text with the number of distinct words it matches."""
    return Counter(_with_stems(set(_WORD.findall(text.lower()))))


def _with_stems(words: set[str]) -> list[str]:
    lengths = range(SHORTEST_STEM, LONGEST_STEM + 1)
    return [
        *words,
        *[
            word[:length] + "*"
            for length in lengths
            for word in words
            if len(word) > length
        ],
    ]


class TermMatcher:
    """Callable that returns the indices of the `terms` that occur in a text."""

    def __init__(self, terms: Sequence[str]):
        self._positions = {term: position for position, term in enumerate(terms)}
        self._heads = {term[:SHORTEST_STEM] for term in terms}

    def __call__(self, text: str) -> list[int]:
        prefixes, positions = self._heads, self._positions
        words = {
            word
            for word in _WORD.findall(text.lower())
            if word[:SHORTEST_STEM] in prefixes
        }
        return sorted(
            {positions[term] for term in _with_stems(words) if term in positions}
        )


class TermFeatures(NamedTuple):
    """Predictive `terms`, strongest first; the example indices per term (`holders`); and each example's target."""

    terms: list[str]
    holders: list[np.ndarray]
    targets: np.ndarray


def build_term_features(
    documents: DataFrame, targets: DataFrame, max_examples: int
) -> TermFeatures:
    """Find the terms that predict a high `target`, a probability keyed by `doc_id`, in a sample of the documents.

    Documents are sampled by a hash of the id, then deduplicated so that the words of one heavily duplicated text do
    not look predictive. Collected and broadcast data is bounded by `max_examples` and `MAX_TERMS`.
    """
    examples = _deduplicate_examples(
        materialise(_sample_examples(documents, targets, max_examples), "examples")
    )
    terms = _select_predictive_terms(examples)
    matcher = TermMatcher(terms)

    def match_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(matcher, texts.to_pylist()), pa.list_(pa.int32()))

    matched = examples.select(
        "doc_id",
        "target",
        map_texts(F.col("text"), lambda: match_batch, "array<int>").alias("held"),
    )
    table = matched.toArrow().sort_by("doc_id")
    term_lists = table["held"].combine_chunks()
    term_indices = term_lists.flatten().to_numpy()
    example_indices = term_lists.value_parent_indices().to_numpy()
    offsets = np.bincount(term_indices, minlength=len(terms)).cumsum()
    postings = np.split(
        example_indices[np.argsort(term_indices, kind="stable")], offsets
    )[:-1]
    return TermFeatures(terms, postings, table["target"].to_numpy())


def _sample_examples(
    documents: DataFrame, targets: DataFrame, max_examples: int
) -> DataFrame:
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**40))
    # Prefilter so that each partition does not send a full sample to the task that applies the final limit.
    candidates = targets.where(
        sample_key < 2**40 * (2 * max_examples + 100) / max(targets.count(), 1)
    )
    sampled = F.broadcast(
        candidates.orderBy(sample_key, "doc_id", "target").limit(max_examples)
    )
    examples = documents.select("doc_id", "text").join(sampled, "doc_id")
    return top_rows(examples, ["doc_id"], [F.desc("target"), F.desc("text")], 1).drop(
        "rank"
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near duplicates: examples that share one of their smallest shingle hashes with an example of lower id."""

    def create_worker() -> TextWorker:
        hash_words = WordHasher()
        return lambda texts: pc.list_slice(
            shingle_hashes(hash_words(texts), SHINGLE_WORDS).as_sets(), 0, _DEDUP_HASHES
        )

    hashes = examples.select(
        "doc_id",
        F.explode(map_texts(F.col("text"), create_worker, "array<bigint>")).alias(
            "hash"
        ),
    )
    duplicates = hashes.withColumn(
        "first", F.min("doc_id").over(Window.partitionBy("hash"))
    ).where("first < doc_id")
    return examples.join(
        F.broadcast(materialise(duplicates.select("doc_id"), "copies")),
        "doc_id",
        "left_anti",
    )


def _select_predictive_terms(examples: DataFrame) -> list[str]:
    """Select statistically significant terms whose mean target is at least halfway from the base rate to 1."""
    num_examples, base_rate = examples.agg(F.count("*"), F.avg("target")).first()
    if not num_examples or not 0 < base_rate < 1:
        return []

    def extract_batch(texts: pa.Array) -> pa.Array:
        counters = [extract_terms(text) for text in texts.to_pylist()]
        terms = pa.array(list(chain.from_iterable(counters)), pa.string())
        word_counts = np.fromiter(
            chain.from_iterable(counter.values() for counter in counters), np.int32
        )
        return pa.MapArray.from_arrays(
            np.cumsum([0, *map(len, counters)], dtype=np.int32), terms, word_counts
        )

    rate, evidence = F.col("rate"), F.col("evidence")
    kl_divergence = rate * F.log(rate / base_rate) + F.coalesce(
        (1 - rate) * F.log((1 - rate) / (1 - base_rate)), F.lit(0)
    )
    term_counts = F.explode(
        map_texts(F.col("text"), lambda: extract_batch, "map<string, int>")
    ).alias("term", "words")
    predictive_terms = (
        examples.select("target", term_counts)
        .groupBy("term")
        .agg(
            F.count("*").alias("holders"),
            F.sum("words").alias("words"),
            F.avg("target").alias("rate"),
        )
        .withColumn("evidence", F.round(F.col("words") * kl_divergence, 6))
        .where(
            (F.col("holders") >= MIN_DOC_FREQUENCY)
            & (rate >= (1 + base_rate) / 2)
            & (evidence >= math.log(10 * num_examples))
        )
    )
    top_terms = predictive_terms.orderBy(evidence.desc(), "term").limit(MAX_TERMS)
    return _drop_redundant_stems(dict(top_terms.select("term", "words").collect()))


def _drop_redundant_stems(term_counts: dict[str, int]) -> list[str]:
    """Drop stems whose matches mostly come from one longer term, so `trash` does not make `travel` look predictive."""
    redundant_stems = {
        stem
        for term, count in term_counts.items()
        for stem in _with_stems({term.rstrip("*")})[1:]
        if count > _MAX_DOMINANT_TERM_SHARE * term_counts.get(stem, 0)
    }
    return [term for term in term_counts if term not in redundant_stems]
