"""Retailer dimension and category lookups.

Scans are joined to the stores and then to the categories, never to a pre-joined dimension. Spark
has size statistics for each stored table but not for their join, so separate joins let it check the
sizes and broadcast both tables without first shuffling the scans.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_id_list
from tillroll.operators.frames import create_literal_df, union_by_name
from tillroll.rules import NO_CATEGORY, PLACEHOLDER_RETAILERS
from tillroll.sources.strict import stop_on_faults
from tillroll.sources.tables import Source, open_sources


def is_placeholder(retailer_id: Column) -> Column:
    """Return whether the id is a placeholder used for bills without a real store."""
    return retailer_id.isin(*PLACEHOLDER_RETAILERS)


def build_store_lookup(retailers: DataFrame) -> DataFrame:
    """Build a lookup of all stores and both placeholders, including the two columns `with_category` requires."""
    real_stores = _parse_retailers(retailers.where(~is_placeholder(F.col("id"))))
    placeholders = (
        {"retailerId": retailer_id, "retailerName": label, "fixedCategory": label}
        for retailer_id, label in PLACEHOLDER_RETAILERS.items()
    )
    return union_by_name(
        [real_stores, create_literal_df(retailers.sparkSession, placeholders)]
    )


def _parse_retailers(retailers: DataFrame) -> DataFrame:
    category_ids = parse_id_list(F.col("retailer_category_id"))
    return retailers.select(
        F.col("id").alias("retailerId"),
        F.col("retailer_name").alias("retailerName"),
        F.col("mall_id").alias("retailerMallId"),
        F.col("retailer_category_id").alias("retailerCategoryId"),
        F.get(category_ids, 0).alias("categoryId"),
        F.when(F.size(category_ids) == 0, NO_CATEGORY).alias("fixedCategory"),
    )


def with_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add `retailerCategory`, the primary category name, to a DataFrame with the `build_store_lookup` columns."""
    return (
        df.join(_select_category_names(categories), "categoryId", "left")
        .withColumn("retailerCategory", F.coalesce("fixedCategory", "categoryName"))
        .drop("categoryId", "fixedCategory", "categoryName")
    )


def _select_category_names(categories: DataFrame) -> DataFrame:
    return categories.select(
        F.col("id").alias("categoryId"), F.col("category_name").alias("categoryName")
    )


def find_invalid_retailers(retailers: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the stores whose primary category name cannot be resolved, each with the first matching reason."""
    failure_reason = (
        F.when(F.col("retailerCategoryId").isNull(), "null_list")
        .when(F.col("categoryId").isNull(), "bad_token")
        .when(F.col("known").isNull(), "unknown_category")
        .otherwise("unnamed_category")
    )
    return (
        _parse_retailers(retailers)
        .join(
            _select_category_names(categories).withColumn("known", F.lit(True)),
            "categoryId",
            "left",
        )
        .where(F.col("fixedCategory").isNull() & F.col("categoryName").isNull())
        .select(
            F.lit("retailers").alias("sourceTable"),
            F.col("retailerId").alias("id"),
            failure_reason.alias("fault"),
            F.col("retailerCategoryId").alias("rawValue"),
        )
    )


def retailer_dimension(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Return every store with its primary category, plus the two placeholder retailers.

    A store whose category cannot be resolved gets a null category, or fails the run if `strict` is set.
    """
    tables = open_sources(spark, source)
    if strict:
        stop_on_faults(
            find_invalid_retailers(tables["retailers"], tables["categories"])
        )
    return with_category(build_store_lookup(tables["retailers"]), tables["categories"])


def retailer_category_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each store's category list into one row per entry, skipping lists that cannot be parsed."""
    tables = open_sources(spark, source)
    exploded_categories = F.posexplode(
        parse_id_list(F.col("retailer_category_id"))
    ).alias("offset", "categoryId")
    return (
        tables["retailers"]
        .select(F.col("id").alias("retailerId"), exploded_categories)
        .join(_select_category_names(tables["categories"]), "categoryId", "left")
        .select(
            "retailerId",
            (F.col("offset") + 1).alias("listPosition"),
            "categoryId",
            "categoryName",
        )
    )
