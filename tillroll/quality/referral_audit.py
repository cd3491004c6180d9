"""Audit referral credits, which the activity table counts without validation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.features.engagement import is_referral_credit
from tillroll.features.scans import read_accepted_scans
from tillroll.functions.dates import is_on_or_before
from tillroll.functions.numbers import money_sum
from tillroll.operators.skew import skew_safe_join
from tillroll.rules import CUSTOMER, CUTOFF
from tillroll.sources.folders import materialise
from tillroll.sources.tables import Source, Sources, open_sources


def _aggregate_referral_claims(tables: Sources, cutoff: date) -> DataFrame:
    """Return the credit count (`claimed`), total `points` and `earliest` credit per customer and referred person."""
    entry_value = F.col("entry_value")
    sort_key = F.struct(
        "created_at",
        "customer_id",
        "id",
        entry_value.isNull().alias("unvalued"),
        entry_value,
    )
    return (
        tables["ledger_entries"]
        .where(is_referral_credit() & is_on_or_before(F.col("created_at"), cutoff))
        .dropna(subset=["customer_id", "id"])
        .groupBy(
            F.col("customer_id").alias(CUSTOMER), F.col("referred_id").alias("referred")
        )
        .agg(
            F.count("*").alias("claimed"),
            F.zeroifnull(F.sum(entry_value)).alias("points"),
            F.min(sort_key).alias("earliest"),
        )
    )


def referral_credit_audit(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each customer's referral credit counts by category, overpaid points and referred spend.

    A credit is *unnamed* if `referred_id` is null and *self* if it is the customer's own id. Of the remaining credits
    for a referred person, only the earliest is valid. A later one is a *repeat* if it went to the same customer and a
    *rival* otherwise. A valid credit is *sound* if the referred person has an accepted scan, and *idle* otherwise.

    `excessPoints` is the total paid for self, repeat and rival credits. `referredSpend` is the accepted spend of the
    people referred through sound credits.
    """
    tables = open_sources(spark, source)
    claims_df = materialise(
        _aggregate_referral_claims(tables, cutoff), "referral-claims"
    )
    customer_id = F.col(CUSTOMER)
    referred_id = F.col("referred")
    claim_count = F.col("claimed")
    spend_df = (
        read_accepted_scans(tables, cutoff)
        .groupBy(customer_id.alias("referred"))
        .agg(money_sum(F.col("amount")).alias("spend"))
    )
    valid_credits_df = (
        claims_df.where(referred_id != customer_id)
        .groupBy("referred")
        .agg(F.min("earliest").alias("due"))
    )
    is_first_referrer = F.col("due.customer_id") == customer_id
    has_accepted_scan = F.col("spend").isNotNull()

    def sum_where(condition: Column, amount: Column | int) -> Column:
        return F.sum(F.when(condition, amount).otherwise(0))

    valid_points = sum_where(is_first_referrer, F.zeroifnull("due.entry_value"))
    return (
        skew_safe_join(
            claims_df, valid_credits_df.join(spend_df, "referred", "left"), ["referred"]
        )
        .groupBy(CUSTOMER)
        .agg(
            F.sum(claim_count).alias("credits"),
            sum_where(referred_id.isNull(), claim_count).alias("unnamedCredits"),
            sum_where(referred_id == customer_id, claim_count).alias("selfCredits"),
            sum_where(is_first_referrer, claim_count - 1).alias("repeatCredits"),
            sum_where(
                (referred_id != customer_id) & ~is_first_referrer, claim_count
            ).alias("rivalCredits"),
            sum_where(is_first_referrer & ~has_accepted_scan, 1).alias("idleCredits"),
            sum_where(is_first_referrer & has_accepted_scan, 1).alias("soundCredits"),
            (sum_where(referred_id.isNotNull(), F.col("points")) - valid_points).alias(
                "excessPoints"
            ),
            money_sum(F.when(is_first_referrer, F.col("spend"))).alias("referredSpend"),
        )
    )
