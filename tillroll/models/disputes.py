"""Predict which disputed bills will be rejected."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.features.retailers import with_category
from tillroll.features.scans import read_kept_scans
from tillroll.functions.numbers import log_scale
from tillroll.models.outlook import HORIZON
from tillroll.models.regression import fit_logistic_regression
from tillroll.operators.frames import alias_columns
from tillroll.operators.skew import skew_safe_join
from tillroll.rules import (
    CUSTOMER,
    CUTOFF,
    DISPUTE_LOST,
    DISPUTE_WON,
    DISPUTED,
    MISSING_RETAILER,
    REJECTED_DIRECTLY,
)
from tillroll.sources.folders import IterationState, materialise
from tillroll.sources.tables import Source, open_sources

# The entities whose dispute history is used as features. Each value is a pseudo-count added to both
# losses and wins, so that a short history carries little weight.
_PRIOR_DISPUTES = {CUSTOMER: 2, "retailerId": 5, "category": 20}


def _compute_dispute_history(scans: DataFrame, entity_col: str) -> DataFrame:
    """Compute scan volume, rejection and dispute rates, and loss log odds for each entity and day with a dispute.

    The same day's dispute outcomes are excluded to prevent target leakage.
    """
    counts = {
        "scans": F.count("*"),
        "rejected": F.count_if(F.col("response") == REJECTED_DIRECTLY),
        "disputes": F.count_if(F.col("response").isin(*DISPUTED)),
        "losses": F.count_if(F.col("knownLost") == 1),
        "wins": F.count_if(F.col("knownLost") == 0),
    }

    def entity_total(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy(entity_col))

    def smoothed_total_excluding_day(name: str) -> Column:
        return entity_total(name) - F.col(name) + _PRIOR_DISPUTES[entity_col]

    history_features = {
        f"{entity_col}Volume": F.log(entity_total("scans")),
        f"{entity_col}Rejected": entity_total("rejected") / (entity_total("scans") + 1),
        f"{entity_col}Disputed": entity_total("disputes")
        / (entity_total("scans") + _PRIOR_DISPUTES[entity_col]),
        f"{entity_col}LossOdds": F.log(
            smoothed_total_excluding_day("losses")
            / smoothed_total_excluding_day("wins")
        ),
    }
    daily_counts = scans.groupBy(entity_col, "visitDate").agg(*alias_columns(counts))
    return (
        daily_counts.withColumns(history_features)
        .where(F.col("disputes") > 0)
        .drop(*counts)
    )


def dispute_outcome_scores(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability of losing for every open dispute and for those settled in the last 90 days.

    Only older outcomes are used for training and for features, so the recent ones serve as a holdout set.
    """
    tables = open_sources(spark, source)
    response = F.col("response")
    amount = F.col("amount")
    scans = materialise(
        with_category(read_kept_scans(tables, cutoff), tables["categories"])
        .withColumn(
            "lost", F.when(response == DISPUTE_LOST, 1).when(response == DISPUTE_WON, 0)
        )
        .withColumn(
            "knownLost", F.when(F.col("visitDate") <= cutoff - HORIZON, F.col("lost"))
        )
        .withColumn("category", F.coalesce("retailerCategory", F.lit("")))
        .select(
            "id", *_PRIOR_DISPUTES, "visitDate", response, amount, "lost", "knownLost"
        ),
        "dispute-scans",
    )
    disputes, state = scans.where(response.isin(*DISPUTED)), IterationState(
        spark, "disputes"
    )
    for entity_col in _PRIOR_DISPUTES:
        disputes = state.save(
            skew_safe_join(
                disputes,
                _compute_dispute_history(scans, entity_col),
                [entity_col, "visitDate"],
                "inner",
            )
        )
    features = [
        log_scale(amount),
        log_scale(amount) == 0,
        F.col("retailerId") == MISSING_RETAILER,
        *(F.col(name) for name in disputes.columns if name not in scans.columns),
    ]
    is_labelled = F.col("knownLost").isNotNull()
    score = fit_logistic_regression(
        disputes.where(is_labelled), features, F.col("knownLost") == 1
    )
    return disputes.where(~is_labelled).select(
        "id", CUSTOMER, "lost", score.alias("lossScore")
    )
