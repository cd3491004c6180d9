"""A toxicity classifier trained by weak supervision.

1. Lexicon and regex labelling functions vote on every document. If labels are given, extra lexicons are mined from them.
2. A label model estimates the accuracies and correlations of the labelling functions from the vote pattern counts.
3. A linear classifier on words and stems is trained on the label model's posteriors, so it also learns terms that
   no labelling function covers. Scoring needs only the text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_texts
from tillroll.llm.label_model import LabelModel, fit_label_model, sigmoid
from tillroll.llm.terms import TermFeatures, TermMatcher, build_term_features
from tillroll.llm.voters import LEXICONS, PATTERNS, LabellingFunctions, mine_lexicons
from tillroll.sources.folders import materialise

MAX_EXAMPLES = 20_000
THRESHOLD = 0.5

_PRIOR_STRENGTH = 0.5
_COORDINATE_DESCENT_PASSES = 25


class ToxicityModel(NamedTuple):
    """The classifier's per-term `weights` and `bias`, with the labelling functions and label model used to train it."""

    weights: dict[str, float]
    bias: float
    voters: LabellingFunctions
    label_model: LabelModel

    def score(self, text: Column) -> Column:
        """Return the probability that the text is toxic. Null, empty and texts with no known term get the lowest score.

        Weights are non-negative, so abuse cannot be hidden by padding it with harmless text.
        """
        matcher = TermMatcher(list(self.weights))
        weights = np.array(list(self.weights.values()))
        bias = self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    np.array(
                        [
                            bias + weights[matcher(text)].sum()
                            for text in texts.to_pylist()
                        ]
                    )
                )
            )

        return map_texts(text, lambda: score_batch, "double")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    labelling_functions: LabellingFunctions = LabellingFunctions(LEXICONS, PATTERNS),
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train on `documents` and the optional `labels`, which have the columns `doc_id` and `toxic` (0 or 1).

    The label model is fitted on the votes for all documents. Lexicon mining and classifier training each use at most
    `max_examples` labelled documents. Documents with a null id are used only by the label model. Labels that are
    null, conflict or match no document are ignored. An empty corpus gives a model that flags nothing.
    """
    known_labels = _get_known_labels(documents, labels)
    mined_lexicons = mine_lexicons(
        build_term_features(documents, known_labels, max_examples)
    )
    labelling_functions = labelling_functions._replace(
        lexicons={**labelling_functions.lexicons, **mined_lexicons}
    )

    votes = materialise(
        documents.select(
            "doc_id", labelling_functions.ballot(F.col("text")).alias("ballot")
        ),
        "ballots",
    )
    label_model = fit_label_model(
        _count_vote_patterns(votes, known_labels), len(labelling_functions.names)
    )

    posterior = label_model.posterior(F.col("ballot"))
    targets = (
        votes.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(posterior).alias("target"))
    )
    features = build_term_features(documents, targets, max_examples)
    weights, bias = _fit_logistic(features)
    positive_weights = {
        term: weight
        for term, weight in zip(features.terms, weights.tolist())
        if weight > 0
    }
    return ToxicityModel(positive_weights, bias, labelling_functions, label_model)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose text scores below `threshold`, unchanged."""
    return documents.where(model.score(F.col("text")) < threshold)


def _get_known_labels(documents: DataFrame, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        labels = documents.select("doc_id", F.lit(0).alias("toxic")).limit(0)
    toxic = F.col("toxic").cast("boolean").cast("double")
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(F.avg(toxic).alias("target"))
        .where(F.col("target").isin(0, 1))
    )
    return materialise(
        consistent_labels.join(documents.select("doc_id").distinct(), "doc_id"),
        "labels",
    )


def _count_vote_patterns(
    votes: DataFrame, known_labels: DataFrame
) -> list[tuple[int, int | None, int]]:
    counts_by_id = (
        votes.groupBy("doc_id", "ballot").count().join(known_labels, "doc_id", "left")
    )
    return (
        counts_by_id.groupBy("ballot", F.col("target").cast("int"))
        .agg(F.sum("count"))
        .collect()
    )


def _fit_logistic(features: TermFeatures) -> tuple[np.ndarray, float]:
    """Fit a non-negative logistic regression on soft targets by coordinate descent with damped Newton steps.

    The bias is the log odds of the examples without any term. Each weight is regularised towards its term's marginal
    log odds ratio: abusive words co-occur, and a plain fit would spread the weight until no single term is enough.
    """
    targets = features.targets
    postings = features.holders
    has_no_terms = np.ones(len(targets), bool)
    for rows in postings:
        has_no_terms[rows] = False
    bias = np.log(
        (targets[has_no_terms].sum() + 0.5) / ((1 - targets[has_no_terms]).sum() + 5)
    )
    odds = [
        (targets[rows].sum() + 0.5) / ((1 - targets[rows]).sum() + 0.5)
        for rows in postings
    ]
    prior_means = np.log(odds) - bias

    weights = np.zeros(len(postings))
    logits = np.full(len(targets), bias)
    for _ in range(_COORDINATE_DESCENT_PASSES):
        for index, rows in enumerate(postings):
            predicted = sigmoid(logits[rows])
            gradient = (predicted - targets[rows]).sum() + _PRIOR_STRENGTH * (
                weights[index] - prior_means[index]
            )
            step = -gradient / (predicted @ (1 - predicted) + _PRIOR_STRENGTH)
            step = max(min(step, 1), -1, -weights[index])
            weights[index] += step
            logits[rows] += step
    return weights, float(bias)
