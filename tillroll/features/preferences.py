"""Shopping breadth (distinct counts) and top preferences per customer, computed from accepted scans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.features.retailers import build_store_lookup, with_category
from tillroll.features.scans import read_accepted_scans
from tillroll.functions.arrays import array_count_distinct, sort_labels_by_weight
from tillroll.functions.dates import weekday_name
from tillroll.operators.frames import explode_rows
from tillroll.operators.ranking import count_labels, rank_labels
from tillroll.operators.skew import join_dimension
from tillroll.rules import CUSTOMER, CUTOFF, PREFERENCE_DEPTH
from tillroll.sources.tables import Source, open_sources

# Maps each distinct-count feature to its input column. Categories are counted by their raw list string.
_STORE_BREADTH_COLUMNS = {
    "totalCategories": "retailerCategoryId",
    "totalRetailers": "retailerId",
}
BREADTH_COLUMNS = {"numberMalls": "mallId", **_STORE_BREADTH_COLUMNS}

# Maps each ranked column to its output column prefix. The inconsistent casing matches the published schema.
PREFERENCE_PREFIXES = {
    "retailerCategory": "preferredCategory",
    "retailerName": "preferredretailer",
}
PREFERENCE_COLUMNS = {
    f"{prefix}{rank}": (column, rank)
    for column, prefix in PREFERENCE_PREFIXES.items()
    for rank in range(1, PREFERENCE_DEPTH + 1)
}

_STORE_VISIT_KEYS = (CUSTOMER, "retailerId", "mallId")


def tally_store_visits(kept: DataFrame, *also_by: str) -> DataFrame:
    """Count accepted scans per customer, store and mall. Output size depends on stores visited, not scan volume."""
    return (
        kept.where("accepted")
        .groupBy(*_STORE_VISIT_KEYS, *also_by)
        .agg(F.count("*").alias("scans"))
    )


def merge_store_visits(visits: DataFrame) -> DataFrame:
    """Merge partial store visit counts computed from disjoint sets of scans."""
    return visits.groupBy(*_STORE_VISIT_KEYS).agg(F.sum("scans").alias("scans"))


def summarise_stores(
    visits: DataFrame, retailers: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute each customer's breadth and preference features from their store visit counts.

    The counts are collected into one array per customer, which is cheaper than counting and ranking each label column
    in a separate pass. The array has at most one entry per store in the retailer dimension. Mall ids come from the
    scans and have unbounded cardinality, so they are counted rather than collected.
    """
    ranked_columns = list(PREFERENCE_PREFIXES)
    store_counts = F.col("tallies")
    store = F.struct(*_STORE_BREADTH_COLUMNS.values(), *ranked_columns)
    store_or_mall = explode_rows(
        {"store": store, "mallId": None}, {"store": None, "mallId": F.col("mallId")}
    )
    return (
        with_category(
            join_dimension(
                visits, build_store_lookup(retailers), "retailerId", spread_by=CUSTOMER
            ),
            categories,
        )
        .repartition(CUSTOMER)
        .select(CUSTOMER, "scans", store_or_mall)
        .groupBy(CUSTOMER, "store", "mallId")
        .agg(F.sum("scans").alias("scans"))
        .groupBy(CUSTOMER)
        .agg(
            F.count("mallId").alias("numberMalls"),
            F.collect_list(F.col("store").withField("scans", F.col("scans"))).alias(
                "tallies"
            ),
        )
        .select(
            CUSTOMER,
            "numberMalls",
            *(
                array_count_distinct(store_counts[column]).alias(name)
                for name, column in _STORE_BREADTH_COLUMNS.items()
            ),
            *(
                sort_labels_by_weight(
                    store_counts[column], store_counts["scans"]
                ).alias(column)
                for column in ranked_columns
            ),
        )
        .withColumns(
            {
                name: F.get(column, rank - 1)
                for name, (column, rank) in PREFERENCE_COLUMNS.items()
            }
        )
        .drop(*ranked_columns)
    )


def ranked_preferences(
    spark: SparkSession,
    source: Source,
    cutoff: date = CUTOFF,
    depth: int = PREFERENCE_DEPTH,
) -> DataFrame:
    """Return each customer's top `depth` categories, retailers, malls and weekdays, with their scan counts."""
    tables = open_sources(spark, source)
    accepted_scans = with_category(
        read_accepted_scans(tables, cutoff), tables["categories"]
    )
    levels = {
        "category": F.col("retailerCategory"),
        "retailer": F.col("retailerName"),
        "mall": F.col("mallId"),
        "weekday": weekday_name(F.col("visitDate")),
    }
    return (
        rank_labels(
            count_labels(accepted_scans, [CUSTOMER], levels, F.lit(1)), [CUSTOMER]
        )
        .where(F.col("rank") <= depth)
        .withColumnsRenamed(
            {"level": "prefLevel", "rank": "prefRank", "weight": "scans"}
        )
        .select(CUSTOMER, "prefLevel", "prefRank", "label", "scans")
    )
