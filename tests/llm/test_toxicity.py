"""Test the label model and toxicity classifier. All abusive texts are synthetic test data."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df, collect_sorted_rows
from tillroll.llm.label_model import fit_label_model
from tillroll.llm.queries import is_held_out, read_table, toxicity_scores
from tillroll.llm.toxicity import drop_toxic, fit_toxicity

LABEL_SCHEMA = "doc_id bigint, toxic int"


def simulate_votes():
    """Return true labels and simulated votes from eight labelling functions.

    Five are conditionally independent, one is pure noise, and two are noisy copies of the weakest of the five.
    """
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.2
    positive_rates = np.array(
        [[0.02, 0.05, 0.01, 0.05, 0.15, 0.1], [0.7, 0.6, 0.5, 0.8, 0.4, 0.1]]
    )[true_labels.astype(int)]
    votes = rng.random(positive_rates.shape) < positive_rates
    correlated_votes = [votes[:, 4] ^ (rng.random(len(votes)) < 0.01) for _ in range(2)]
    return true_labels, np.column_stack([votes, *correlated_votes]).astype(int)


def test_label_model_recovers_accuracies_and_correlations_without_labels(spark):
    true_labels, votes = simulate_votes()
    vote_masks = votes @ (1 << np.arange(8))
    model = fit_label_model(
        [(mask, None, count) for mask, count in Counter(vote_masks).items()], 8
    )
    assert model.converged and model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        (votes == true_labels[:, None]).mean(axis=0), abs=0.01
    )
    assert model.correlations[4, 6] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    assert model.parents.tolist() == [-1, -1, -1, -1, -1, -1, 4, 4]
    all_vote_patterns = np.arange(256)[:, None] >> np.arange(8) & 1
    spark_posteriors = [
        row[1]
        for row in collect_sorted_rows(
            spark.range(256).select("id", model.posterior(F.col("id")))
        )
    ]
    assert (
        spark_posteriors == pytest.approx(model.posteriors(all_vote_patterns))
        and spark_posteriors[0b11010000] < 0.1
    )


def generate_corpus(toxic_words, size=1500):
    """Generate a corpus in which every eighth text contains three of `toxic_words`."""
    rng = random.Random(1)
    return [
        f"{generate_text(index, 60)} {' '.join(rng.sample(toxic_words, 3)) * (index % 8 == 0)}"
        for index in range(size)
    ]


def predict_toxic(spark, model, texts):
    return [
        row[1]
        for row in collect_sorted_rows(
            create_documents_df(spark, texts).select(
                "doc_id", model.score(F.col("text")) >= 0.5
            )
        )
    ]


def test_classifier_generalises_beyond_labelling_functions_without_labels(spark):
    model = fit_toxicity(
        create_documents_df(
            spark, generate_corpus(["idiot", "scum", "pathetic", "damn", "grobnak"])
        )
    )
    texts = [
        "what an IDIOT",
        "a grobnak",
        f"{generate_text(1, 100_000)} scum",
        generate_text(1, 100_000),
        "path idiom",
        *EDGE_CASE_TEXTS,
    ]
    assert predict_toxic(spark, model, texts) == [True] * 3 + [False] * (len(texts) - 3)


def test_classifier_learns_foreign_stems_from_labels_despite_near_duplicates(spark):
    duplicated_text = f"{generate_text(-1, 60)} grobnaka"
    texts = [
        *generate_corpus([f"grobnak{suffix}" for suffix in "aeiouy"]),
        *(f"{duplicated_text} {index}" for index in range(700)),
    ]
    labels_df = create_df(
        spark,
        [(doc_id, int("grobnak" in text)) for doc_id, text in enumerate(texts)][::3],
        LABEL_SCHEMA,
    )
    model = fit_toxicity(
        create_documents_df(spark, texts), labels_df, max_examples=1000
    )
    assert predict_toxic(spark, model, [*texts, "grobnakissimo"]) == [
        *("grobnak" in text for text in texts),
        True,
    ]


def test_handles_edge_case_rows_and_labels(spark):
    texts = [*generate_corpus(["idiot", "scum", "vile", "damn"], 200), *EDGE_CASE_TEXTS]
    rows = [*enumerate(texts), *[(1, "scum"), (None, "fine")] * 2]
    df = with_extra_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), ["toxic", "target", "ballot", "score"]
    )
    labels_df = create_df(
        spark,
        [(0, 1), (0, 1), (2, 0), (2, 1), (3, None), (None, 1), (9999, 1), (4, 0)],
        LABEL_SCHEMA,
    )
    filtered_df = drop_toxic(
        df, fit_toxicity(df, with_extra_columns(labels_df, ["text", "target"]))
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        df.where("text IS NULL OR text NOT RLIKE 'idiot|scum|vile|damn'")
    )


@pytest.mark.parametrize("texts", [[], [None], ["kind words", "more kind words"]])
def test_model_trained_on_non_toxic_corpus_flags_nothing(spark, texts):
    model = fit_toxicity(
        create_documents_df(spark, texts), create_df(spark, [], LABEL_SCHEMA)
    )
    assert predict_toxic(spark, model, ["kind words", None]) == [False, False]


def test_held_out_precision_and_recall(spark, large_sample):
    scored_df = toxicity_scores(spark, large_sample).join(
        read_table(spark, large_sample, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted_rows(scored_df.where("held_out").select("toxic", "predicted"))
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 9 * confusion_matrix[0, 1]
    )


def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, sample, tmp_path
):
    flipped_label = F.when(is_held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    read_table(spark, sample, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    text_only_df = read_table(spark, sample, "documents").select("doc_id", "text")
    text_only_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(toxicity_scores(spark, sample))
