"""Load scans from a CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_day_first_time, parse_integer
from tillroll.rules import CUSTOMER
from tillroll.sources.folders import materialise
from tillroll.sources.sinks import Target, open_sink

SCANS_TABLE = "scans"
QUARANTINE_TABLE = "scanQuarantine"

# Maps the CSV columns, in file order, to their names in the typed table.
EXPORT_COLUMNS = {
    "id": "id",
    "customer_id": CUSTOMER,
    "created_at": "createdAt",
    "response": "response",
    "bill_total": "billTotal",
    "retailer_id": "retailerId",
    "mall_id": "mallId",
}

# RFC 4180: a header row, quotes escaped by doubling, multiline quoted values, and significant whitespace.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def load_scan_export(
    spark: SparkSession, export: str, target: Target = None
) -> DataFrame:
    """Load the CSV files at `export` into a typed table and return it as read back from the sink.

    Timestamps are parsed day first, so 03/04/2022 is 3 April. Rows with the wrong number of fields, a
    missing id, or an unparseable number or timestamp go to a quarantine table with their raw values,
    source file and rejection reason. A header that does not match the expected columns fails the load.

    Values may contain line breaks, so files are not splittable: deliver a large export as multiple files.
    In files with CRLF line endings, Spark converts CRLF inside a value to LF.
    """
    schema = ", ".join(
        f"{column} string" for column in (*EXPORT_COLUMNS, "malformed_row")
    )
    reader = spark.read.options(
        **CSV_DIALECT, enforceSchema=False, columnNameOfCorruptRecord="malformed_row"
    )
    raw_df = reader.csv(export, schema).withColumn("file", F.col("_metadata.file_path"))
    parsed_df = materialise(_parse_and_validate(raw_df), "scan-export")
    sink = open_sink(spark, target)
    sink.replace(
        QUARANTINE_TABLE,
        parsed_df.where(F.col("reason").isNotNull()).select("raw.*", "reason"),
    )
    return sink.replace(
        SCANS_TABLE,
        parsed_df.where(F.col("reason").isNull()).select(*EXPORT_COLUMNS.values()),
    )


def _parse_and_validate(raw_df: DataFrame) -> DataFrame:
    """Parse each row into typed columns. Invalid rows also get a rejection `reason` and their `raw` values."""
    parsed_cols = {
        "id": parse_integer(raw_df["id"]),
        "customer_id": parse_integer(raw_df["customer_id"]),
        "created_at": parse_day_first_time(raw_df["created_at"]),
        "response": parse_integer(raw_df["response"]).try_cast("int"),
        "mall_id": parse_integer(raw_df["mall_id"]),
    }
    raw_record = F.col("raw")
    reason = F.coalesce(
        F.when(raw_record["malformed_row"].isNotNull(), "malformed_row"),
        F.when(raw_record["id"].isNull(), "missing_id"),
        *(
            F.when(
                raw_record[name].isNotNull() & F.col(EXPORT_COLUMNS[name]).isNull(),
                f"bad_{name}",
            )
            for name in parsed_cols
        ),
    )
    output_cols = (
        parsed_cols.get(csv_name, raw_df[csv_name]).alias(output_name)
        for csv_name, output_name in EXPORT_COLUMNS.items()
    )
    return (
        raw_df.select(*output_cols, F.struct(*raw_df.columns).alias("raw"))
        .withColumn("reason", reason)
        .withColumn("raw", F.when(F.col("reason").isNotNull(), raw_record))
    )
