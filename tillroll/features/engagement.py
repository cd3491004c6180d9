"""Game, contest, app, gem and referral feature families.

The cutoff applies only to scratch cards and wheel spins. The other counters cover all history, including
rows with null timestamps; use `point_in_time_features` to exclude all events after the cutoff.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.features.counters import CounterSpec, compute_increments, sum_increments
from tillroll.functions.dates import is_on_or_before
from tillroll.rules import CUTOFF, DEBIT, REFERRAL_CREDIT, UNCOUNTED_GEM_DEBIT
from tillroll.sources.tables import Source, open_sources

ENGAGEMENT_FEATURES = (
    "scardUsed",
    "swheelUsed",
    "scanwinParticipation",
    "scanwinCompletion",
    "notificationClicked",
    "delightTransfer",
    "newsFeedInteraction",
    "gemsUsed",
    "usersReferred",
)


def is_referral_credit() -> Column:
    """Return a predicate matching ledger entries that reward a customer for a referral."""
    return (F.col("ledger") == "points") & (F.col("credit_type") == REFERRAL_CREDIT)


def _has_id() -> Column:
    return F.col("id").isNotNull()


def _game_counters(cutoff: date) -> list[CounterSpec]:
    within_cutoff = is_on_or_before(F.col("created_at"), cutoff)
    return [
        CounterSpec(
            "scardUsed", within_cutoff & (F.col("game") == "scratch_card"), _has_id()
        ),
        CounterSpec(
            "swheelUsed", within_cutoff & (F.col("game") == "spin_wheel"), _has_id()
        ),
    ]


def _contest_counters() -> list[CounterSpec]:
    is_contest_entry = F.col("game") == "scan_win"
    return [
        CounterSpec("scanwinParticipation", is_contest_entry),
        CounterSpec("scanwinCompletion", is_contest_entry, F.col("is_awarded")),
    ]


def _app_counters() -> list[CounterSpec]:
    return [
        CounterSpec("notificationClicked", F.col("kind") == "notification_click"),
        CounterSpec("delightTransfer", F.col("kind") == "transfer", _has_id()),
        CounterSpec("newsFeedInteraction", F.col("kind") == "news_feed", _has_id()),
    ]


def _gem_counters() -> list[CounterSpec]:
    is_gem_spend = (
        (F.col("ledger") == "gems")
        & (F.col("entry_type") == DEBIT)
        & (F.col("debit_type") != UNCOUNTED_GEM_DEBIT)
    )
    return [CounterSpec("gemsUsed", is_gem_spend, F.col("entry_value"))]


def _referral_counters() -> list[CounterSpec]:
    return [CounterSpec("usersReferred", is_referral_credit(), _has_id())]


def compute_engagement_increments(
    plays: DataFrame, activity: DataFrame, ledger: DataFrame, cutoff: date
) -> list[DataFrame]:
    """Compute increments for all nine counters, reading each table or stream once."""
    return [
        compute_increments(
            plays, "customer_id", _game_counters(cutoff) + _contest_counters()
        ),
        compute_increments(activity, "user_id", _app_counters()),
        compute_increments(
            ledger, "customer_id", _gem_counters() + _referral_counters()
        ),
    ]


def game_features(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Count each customer's scratch cards and wheel spins. The count is null for a game they never played."""
    plays = open_sources(spark, source)["game_plays"]
    return sum_increments(
        [compute_increments(plays, "customer_id", _game_counters(cutoff))]
    )


def contest_features(spark: SparkSession, source: Source) -> DataFrame:
    """Count each customer's contest entries and awards over all history."""
    plays = open_sources(spark, source)["game_plays"]
    return sum_increments(
        [compute_increments(plays, "customer_id", _contest_counters())]
    )


def engagement_features(spark: SparkSession, source: Source) -> DataFrame:
    """Count each customer's notification clicks, transfers and news-feed interactions over all history."""
    activity = open_sources(spark, source)["app_activity"]
    return sum_increments([compute_increments(activity, "user_id", _app_counters())])


def gem_features(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the gems spent by each customer over all history."""
    ledger = open_sources(spark, source)["ledger_entries"]
    return sum_increments([compute_increments(ledger, "customer_id", _gem_counters())])


def referral_features(spark: SparkSession, source: Source) -> DataFrame:
    """Count each customer's referral credits over all history. A referral credited twice counts twice."""
    ledger = open_sources(spark, source)["ledger_entries"]
    return sum_increments(
        [compute_increments(ledger, "customer_id", _referral_counters())]
    )
