"""Read a live table from any Spark session, as of its last committed batch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.features.scans import BILL_KEYS
from tillroll.rules import CUSTOMER
from tillroll.streaming.engagement import read_coupon_funnel
from tillroll.streaming.live_table import open_keyed_table
from tillroll.streaming.scans import MALL_HOUR_KEYS, read_shopping_trips

# Key columns of the tables that need no transformation on read.
_KEYS_BY_TABLE = {
    "scan_activity": [CUSTOMER],
    "mall_hours": MALL_HOUR_KEYS,
    "first_claims": BILL_KEYS,
    "engagement_counters": [CUSTOMER],
    "click_conversions": ["scanId"],
}


def read_live_table(
    spark: SparkSession, name: str, target: str, today: date | None = None
) -> DataFrame:
    """Read the output columns of the table that `live_<name>` writes to `target`.

    Coupon expiry is evaluated as of `today`, which defaults to the current date.
    """
    match name:
        case "kept_scans":
            return spark.read.parquet(f"{target}/table")
        case "shopping_trips":
            return read_shopping_trips(spark, target)
        case "coupon_funnel":
            return read_coupon_funnel(spark, target, today)
        case _ if name in _KEYS_BY_TABLE:
            return open_keyed_table(spark, target, _KEYS_BY_TABLE[name]).read()
    raise ValueError(f"no live table is called {name}")
