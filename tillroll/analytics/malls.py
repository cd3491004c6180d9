"""Sales by mall and store, and how shoppers move between stores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.features.retailers import build_store_lookup, with_category
from tillroll.features.scans import (
    filter_real_store_scans,
    filter_mall_scans,
    read_accepted_scans,
)
from tillroll.functions.dates import month_start
from tillroll.functions.numbers import money_sum
from tillroll.operators.frames import explode_rows
from tillroll.operators.graphs import page_rank
from tillroll.operators.timeline import consecutive_pairs
from tillroll.rules import CUSTOMER, CUTOFF
from tillroll.sources.folders import materialise
from tillroll.sources.tables import Source, open_sources


def mall_category_rollup(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Roll up accepted bills, distinct customers and spend by mall, month and category, with subtotals.

    `groupLevel` is the number of grouping columns for a row, which distinguishes a subtotal from a null key.

    A distinct count per level would shuffle every customer once per level. Instead, each customer's first row
    within a group is flagged, and the flags are summed like any other additive count.
    """
    tables = open_sources(spark, source)
    levels = ("mallId", "scanMonth", "retailerCategory")
    group_keys = {
        f"customers{depth}": F.struct(CUSTOMER, *levels[:depth])
        for depth in range(len(levels) + 1)
    }
    customer_window = Window.partitionBy(CUSTOMER).orderBy(*levels)
    first_row_flags = {
        name: (~key.eqNullSafe(F.lag(key).over(customer_window))).cast("int")
        for name, key in group_keys.items()
    }
    amount = money_sum(F.col("amount")).alias("amount")
    sums = [
        amount,
        *(
            F.sum(name).alias(name)
            for name in ("scans", "pricedScans", *first_row_flags)
        ),
    ]
    return (
        with_category(read_accepted_scans(tables, cutoff), tables["categories"])
        .withColumn("scanMonth", month_start(F.col("visitDate")))
        .groupBy(*levels, CUSTOMER)
        .agg(
            F.count("*").alias("scans"), F.count("amount").alias("pricedScans"), amount
        )
        .withColumns(first_row_flags)
        .groupBy(*levels)
        .agg(*sums)
        .rollup(*levels)
        .agg((len(levels) - F.bit_count(F.grouping_id())).alias("groupLevel"), *sums)
        .select(
            "groupLevel",
            *levels,
            "scans",
            F.get(F.array(*first_row_flags), "groupLevel").alias("customers"),
            F.col("amount").alias("totalAmount"),
            F.zeroifnull(F.try_divide("amount", "pricedScans")).alias("meanAmount"),
        )
    )


def retailer_leaderboard(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF, depth: int = 10
) -> DataFrame:
    """Return the top `depth` stores by sales per mall and month, with their sales share and previous month's rank."""
    tables = open_sources(spark, source)
    amount = F.col("amount")
    month = F.col("scanMonth")
    mall_month_window = Window.partitionBy("mallId", month)
    store_window = Window.partitionBy("mallId", "retailerId").orderBy(month)
    sold_last_month = F.lag(month).over(store_window) == F.add_months(month, -1)
    return (
        filter_mall_scans(filter_real_store_scans(read_accepted_scans(tables, cutoff)))
        .groupBy(
            "mallId", month_start(F.col("visitDate")).alias("scanMonth"), "retailerId"
        )
        .agg(F.round(money_sum(amount), 2).alias("amount"))
        .withColumn(
            "salesRank",
            F.row_number().over(mall_month_window.orderBy(amount.desc(), "retailerId")),
        )
        .withColumn(
            "mallShare", F.try_divide(amount, money_sum(amount, over=mall_month_window))
        )
        .withColumn(
            "previousRank",
            F.when(sold_last_month, F.lag("salesRank").over(store_window)),
        )
        .where(F.col("salesRank") <= depth)
        .join(build_store_lookup(tables["retailers"]), "retailerId")
        .select(
            "mallId",
            month,
            "salesRank",
            "retailerId",
            "retailerName",
            amount,
            "mallShare",
            "previousRank",
        )
    )


def _get_transitions(scans: DataFrame, state_col: str) -> DataFrame:
    """Return the origin and destination `state_col` values for each pair of a customer's consecutive same-day scans."""
    return consecutive_pairs(
        scans, [CUSTOMER, "visitDate"], "createdAt", "id", state_col
    )


def category_transitions(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute counts and probabilities of same-day transitions between retailer categories."""
    tables = open_sources(spark, source)
    scans = with_category(read_accepted_scans(tables, cutoff), tables["categories"])
    return (
        _get_transitions(
            scans.where(F.col("retailerCategory").isNotNull()), "retailerCategory"
        )
        .groupBy(
            F.col("origin").alias("fromCategory"),
            F.col("destination").alias("toCategory"),
        )
        .agg(F.count("*").alias("moves"), F.count_distinct(CUSTOMER).alias("customers"))
        .withColumn(
            "probability",
            F.col("moves") / F.sum("moves").over(Window.partitionBy("fromCategory")),
        )
    )


def retailer_flow_rank(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute each store's PageRank in the graph of same-day store-to-store transitions, to identify anchor stores."""
    origin = F.col("origin")
    destination = F.col("destination")
    weight = F.col("weight")
    edges = materialise(
        _get_transitions(
            filter_real_store_scans(
                read_accepted_scans(open_sources(spark, source), cutoff)
            ),
            "retailerId",
        )
        .where(origin != destination)
        .groupBy(origin, destination)
        .agg(F.count("*").alias("weight")),
        "store-flows",
    )
    endpoints = explode_rows(
        {"node": destination, "came": weight, "left": 0},
        {"node": origin, "came": 0, "left": weight},
    )
    return (
        edges.select(endpoints)
        .groupBy("node")
        .agg(F.sum("came").alias("movesIn"), F.sum("left").alias("movesOut"))
        .join(page_rank(edges), "node")
        .withColumnRenamed("node", "retailerId")
    )
