"""Balances, unspent credit and referral chains, from the gem and points ledgers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.features.engagement import is_referral_credit
from tillroll.functions.dates import to_day, month_start, is_on_or_before
from tillroll.operators.graphs import find_roots
from tillroll.operators.skew import with_group_totals
from tillroll.rules import CREDIT, CUSTOMER, CUTOFF, DEBIT
from tillroll.sources.tables import Source, open_sources

_ACCOUNT_KEYS = ("ledger", CUSTOMER)


def _aggregate_movements(entries: DataFrame, cutoff: date, period: Column) -> DataFrame:
    """Sum credits and debits per account and period, which limits each account to one row per period."""

    def sum_entry_values(entry_type: int) -> Column:
        return F.sum(
            F.when(F.col("entry_type") == entry_type, F.col("entry_value")).otherwise(0)
        )

    return (
        entries.where(
            F.col("customer_id").isNotNull() & F.col("entry_value").isNotNull()
        )
        .where(
            F.col("entry_type").isin(CREDIT, DEBIT)
            & is_on_or_before(F.col("created_at"), cutoff)
        )
        .withColumnRenamed("customer_id", CUSTOMER)
        .groupBy(*_ACCOUNT_KEYS, period)
        .agg(
            sum_entry_values(CREDIT).alias("credited"),
            sum_entry_values(DEBIT).alias("debited"),
        )
    )


def ledger_daily_balances(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each customer's closing gem and point balances for every day with an entry, flagging overdrafts."""
    entries = open_sources(spark, source)["ledger_entries"]
    balance = F.sum(F.col("credited") - F.col("debited")).over(
        Window.partitionBy(*_ACCOUNT_KEYS).orderBy("entryDate")
    )
    return (
        _aggregate_movements(
            entries, cutoff, to_day(F.col("created_at")).alias("entryDate")
        )
        .withColumn("balance", balance)
        .withColumn("overdrawn", F.col("balance") < 0)
    )


def unspent_credit_ageing(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each customer's unspent gems and points by month earned, assuming the oldest are spent first (FIFO)."""
    entries = open_sources(spark, source)["ledger_entries"].where(
        F.col("entry_value") > 0
    )
    account_window = Window.partitionBy(*_ACCOUNT_KEYS)
    cumulative_unspent = F.sum("credited").over(
        account_window.orderBy("earnedMonth")
    ) - F.sum("debited").over(account_window)
    return (
        _aggregate_movements(
            entries, cutoff, month_start(F.col("created_at")).alias("earnedMonth")
        )
        .withColumn("unspent", F.least(F.col("credited"), cumulative_unspent))
        .where(F.col("unspent") > 0)
        .drop("debited")
    )


def referral_trees(spark: SparkSession, source: Source) -> DataFrame:
    """Return every referred customer with the root of their referral tree. Circular referrals have no root.

    If several members claim the same customer, the earliest claim is used; null timestamps sort last.
    """
    claim_order = F.struct(F.col("created_at").isNull(), "created_at", "customer_id")
    parents = (
        open_sources(spark, source)["ledger_entries"]
        .where(is_referral_credit() & (F.col("customer_id") != F.col("referred_id")))
        .groupBy(F.col("referred_id").alias("node"))
        .agg(F.min(claim_order)["customer_id"].alias("parent"))
    )
    members = find_roots(parents).withColumn("depth", F.col("depth").cast("int"))
    members = members.withColumnsRenamed(
        {"node": CUSTOMER, "parent": "parentId", "root": "rootId"}
    )
    return with_group_totals(members, ["rootId"], {"treeSize": F.count("*")})
