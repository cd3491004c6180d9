"""Market basket analysis of brands, and lookalike customers based on shared stores.

A brand is identified by retailer name, so all branches of a chain count as one brand.
"""

import math
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.features.scans import filter_real_store_scans, read_accepted_scans
from tillroll.operators.baskets import count_pairs, find_frequent_itemsets
from tillroll.operators.similarity import find_similar_sets
from tillroll.rules import CUSTOMER, CUTOFF
from tillroll.sources.folders import materialise
from tillroll.sources.tables import Source, Sources, open_sources

# Minimum support: pairs and bundles need this many shared customers. Bundles also need this fraction of all customers.
MIN_SHARED_CUSTOMERS = 5
MIN_BUNDLE_SUPPORT = Fraction(1, 100)

# Maximum lookalikes per customer, minimum Jaccard similarity, and minimum distinct stores for a customer to be eligible.
MAX_LOOKALIKES = 5
MIN_SIMILARITY = 0.25
MIN_STORES = 3


def _build_baskets(tables: Sources, cutoff: date, item_col: str) -> DataFrame:
    """Collect each customer's distinct `item_col` values. Basket size is bounded by the store catalogue, not scan volume."""
    purchases_df = filter_real_store_scans(read_accepted_scans(tables, cutoff)).where(
        F.col(item_col).isNotNull()
    )
    return purchases_df.groupBy(CUSTOMER).agg(F.collect_set(item_col).alias("basket"))


def brand_baskets(tables: Sources, cutoff: date) -> DataFrame:
    """Materialise each customer's `basket`: the set of brands at which they have an accepted scan."""
    return materialise(_build_baskets(tables, cutoff, "retailerName"), "brand-baskets")


def count_brand_customers(baskets_df: DataFrame) -> DataFrame:
    """Count the `customers` of each `brand`."""
    return (
        baskets_df.select(F.explode("basket").alias("brand"))
        .groupBy("brand")
        .agg(F.count("*").alias("customers"))
    )


def brand_affinity(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Find brand pairs that share customers, for joint promotions. A `lift` above 1 means more overlap than expected by chance."""
    baskets_df = brand_baskets(open_sources(spark, source), cutoff)
    brand_counts_df = count_brand_customers(baskets_df)
    lift = (
        F.col("sharedCustomers")
        / F.col("customersA")
        / F.col("customersB")
        * baskets_df.agg(F.count("*")).scalar()
    )
    return (
        count_pairs(baskets_df, MIN_SHARED_CUSTOMERS)
        .toDF("brandA", "brandB", "sharedCustomers")
        .join(brand_counts_df.toDF("brandA", "customersA"), "brandA")
        .join(brand_counts_df.toDF("brandB", "customersB"), "brandB")
        .select(
            "brandA",
            "brandB",
            "customersA",
            "customersB",
            "sharedCustomers",
            lift.alias("lift"),
        )
    )


def frequent_brand_sets(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Find all frequent itemsets of two or more brands, for bundled offers."""
    baskets_df = brand_baskets(open_sources(spark, source), cutoff)
    min_support_count = max(
        MIN_SHARED_CUSTOMERS, math.ceil(baskets_df.count() * MIN_BUNDLE_SUPPORT)
    )
    return find_frequent_itemsets(baskets_df, min_support_count).select(
        F.array_join("items", "|").alias("brands"),
        F.size("items").alias("setSize"),
        F.col("baskets").alias("customers"),
    )


def lookalike_customers(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Find up to five customers with the most similar store sets for each customer, to expand campaign audiences.

    `similarity` is the exact Jaccard similarity of the two store sets. The search is approximate and may miss
    a few neighbours, but it measures its recall and is deterministic across runs.
    """
    baskets_df = _build_baskets(
        open_sources(spark, source), cutoff, "retailerId"
    ).where(F.size("basket") >= MIN_STORES)
    store_sets_df = materialise(baskets_df.toDF("id", "items"), "store-sets")
    return find_similar_sets(store_sets_df, MAX_LOOKALIKES, MIN_SIMILARITY).toDF(
        CUSTOMER, "lookalikeId", "similarity"
    )
