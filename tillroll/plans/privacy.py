"""Privacy jobs: a pseudonymised partner extract, and table copies with closed accounts purged."""

import hmac
import logging
import os
from datetime import date, timedelta
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.features.activity import FEATURES, activity_features
from tillroll.functions.dates import is_on_or_before
from tillroll.operators.frames import alias_columns, union_by_name
from tillroll.operators.skew import skew_safe_join
from tillroll.quality.source_audits import LINKS
from tillroll.rules import CUSTOMER, CUTOFF, TODAY
from tillroll.sources.folders import IterationState, materialise, is_same_folder
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.sinks import FolderSink, Target, open_sink
from tillroll.sources.tables import CATALOG_PREFIX, Source, Sources, open_sources

EXTRACT_TABLE = "partnerExtract"
EXTRACT_SUMMARY_TABLE = "partnerExtractSummary"
PURGE_REPORT_TABLE = "purgeReport"

# Attributes that could re-identify a customer, in suppression order, and the minimum group size.
QUASI_IDENTIFIERS = ("preferredMallId", "birthDecade", "gender")
K_ANONYMITY = 10

# By default, a closed account is purged after a year without activity.
RETAIN_FROM = TODAY.replace(year=TODAY.year - 1)

_TRIAL_SECRET = "public secret for trial runs"
_SHARED_FEATURES = [name for name in FEATURES if name not in ("firstScan", "lastScan")]

# Every column that holds a customer id. Rows in the personal tables are deleted; elsewhere the id is set to null.
_CUSTOMER_COLUMNS = [
    ("customer_users", "id"),
    *(link[:2] for link in LINKS if link[2] == "customer_users"),
]
_PERSONAL_TABLES = ("customer_users", "customer_fcm")

logger = logging.getLogger(__name__)


def pseudonymised_partner_extract(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    cutoff: date = CUTOFF,
    today: date = TODAY,
    secret: str | None = None,
) -> DataFrame:
    """Overwrite partnerExtract with pseudonymised features, excluding ids, names, contact details and timestamps.

    To enforce k-anonymity, `QUASI_IDENTIFIERS` are suppressed one at a time until a customer's group has at least
    `K_ANONYMITY` members; `hiddenTraits` is the number suppressed. Customers who never reach such a group are
    withheld, and counted in the partnerExtractSummary table.

    The pseudonym is the HMAC-SHA256 of the id keyed with `secret`, which is optional only for a trial run (no target).
    Returns the written extract.
    """
    if not secret and target is not None:
        raise ValueError("an extract that is published needs a secret")
    customers_df = activity_features(spark, source, cutoff, today).select(
        _pseudonymise(F.col(CUSTOMER), secret or _TRIAL_SECRET).alias("pseudonym"),
        F.struct(
            QUASI_IDENTIFIERS[0],
            (F.floor(F.year("dob") / 10) * 10).cast("int").alias(QUASI_IDENTIFIERS[1]),
            QUASI_IDENTIFIERS[2],
        ).alias("traits"),
        *_SHARED_FEATURES,
    )
    customers_df = materialise(customers_df, "partner-customers")
    groups_df = _suppress_rare_groups(
        customers_df.groupBy("traits").agg(F.count("*").alias("customers"))
    )
    suppression_level = F.col("hiddenTraits")
    released_df = skew_safe_join(
        customers_df,
        groups_df.where(suppression_level.isNotNull()),
        ["traits"],
        "inner",
    )
    masked_df = released_df.select(
        "pseudonym",
        suppression_level,
        *_mask_quasi_identifiers(suppression_level),
        *_SHARED_FEATURES,
    )

    sink = open_sink(spark, target)
    # Repartition and sort by pseudonym: the incoming row order depends on the ids and must not leak into the files.
    extract_df = sink.replace(
        EXTRACT_TABLE,
        masked_df.repartition("pseudonym").sortWithinPartitions("pseudonym"),
    )
    status_conditions = {
        "released": suppression_level.isNotNull(),
        "withheld": suppression_level.isNull(),
    }
    totals = {
        status: F.zeroifnull(F.sum(F.when(condition, F.col("customers"))))
        for status, condition in status_conditions.items()
    }
    summary = sink.replace(
        EXTRACT_SUMMARY_TABLE, groups_df.agg(*alias_columns(totals))
    ).first()
    logger.info("%d customers are released and %d withheld", *summary)
    return extract_df


def _pseudonymise(customer_id: Column, secret: str) -> Column:
    """Compute the id's HMAC in a Python UDF, because a literal would expose the secret in query plans and event logs."""
    key = secret.encode()

    @F.arrow_udf("string")
    def hmac_sha256(ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                hmac.digest(key, b"%d" % id_value, "sha256").hex()
                for id_value in ids.to_pylist()
            ],
            pa.string(),
        )

    return hmac_sha256(customer_id)


def _mask_quasi_identifiers(suppression_level: Column) -> list[Column]:
    return [
        F.when(suppression_level <= index, F.col("traits")[name]).alias(name)
        for index, name in enumerate(QUASI_IDENTIFIERS)
    ]


def _suppress_rare_groups(groups_df: DataFrame) -> DataFrame:
    """Add the suppression level, `hiddenTraits`, to the customer counts per `traits`; null if none is k-anonymous."""
    state = IterationState(groups_df.sparkSession, "crowds")
    suppression_level = F.col("hiddenTraits")
    groups_df = state.save(
        groups_df.withColumn("hiddenTraits", F.lit(None).cast("int"))
    )
    for level in range(len(QUASI_IDENTIFIERS) + 1):
        masked_df = groups_df.withColumn(
            "shown", F.struct(*_mask_quasi_identifiers(F.lit(level)))
        )
        group_sizes_df = (
            masked_df.where(suppression_level.isNull())
            .groupBy("shown")
            .agg(F.sum("customers").alias("crowd"))
        )
        updated_level = F.coalesce(
            suppression_level, F.when(F.col("crowd") >= K_ANONYMITY, level)
        ).alias("hiddenTraits")
        groups_df = state.save(
            skew_safe_join(masked_df, group_sizes_df, ["shown"]).select(
                "traits", "customers", updated_level
            )
        )
    return groups_df


def purge_closed_accounts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    retain_from: date = RETAIN_FROM,
) -> DataFrame:
    """Copy the customer tables to `target` with expired accounts purged, and report what was erased.

    An account has expired if it is inactive and has no sign-up, login, transaction or redemption on or after
    `retain_from`. Its profile and push tokens are dropped; its other rows are kept with a null id. The sources are
    not modified.

    Returns the purgeReport table: for each customer id column, the rows and accounts erased, and the row, null and
    customer counts read back from the copy. The run fails if a copy still references an expired account.
    """
    if _is_same_location(spark, source, target):
        raise ValueError("the purged copies must not replace the sources")
    tables = open_sources(spark, source)
    sink = open_sink(spark, target)
    expired_df = materialise(
        _find_accounts_to_purge(tables, retain_from), "due-accounts"
    )
    report_parts = []
    for table in dict(_CUSTOMER_COLUMNS):
        original_df, id_cols = tables.whole(table), [
            column for table_name, column in _CUSTOMER_COLUMNS if table_name == table
        ]
        output_name = f"{table}.parquet" if isinstance(sink, FolderSink) else table
        purged_df = sink.replace(
            output_name,
            _purge_rows(
                original_df, id_cols, expired_df, whole_rows=table in _PERSONAL_TABLES
            ),
        )
        report_parts += [
            _build_purge_report_row(table, column, original_df, purged_df, expired_df)
            for column in id_cols
        ]
    report_df = materialise(union_by_name(report_parts), "purge-report")
    if violation := report_df.where(F.col("remaining") > 0).first():
        raise RuntimeError(
            f"the copy of {violation.sourceTable} still names a due account in {violation.sourceColumn}"
        )
    return sink.replace(PURGE_REPORT_TABLE, report_df.drop("remaining"))


def _is_same_location(spark: SparkSession, source: Source, target: Target) -> bool:
    if not all(
        isinstance(location, str | os.PathLike) for location in (source, target)
    ):
        return False
    paths = os.fspath(source), os.fspath(target)
    if any(path.startswith(CATALOG_PREFIX) for path in paths):
        return paths[0].lower() == paths[1].lower()
    return is_same_folder(spark, *paths)


def _find_accounts_to_purge(tables: Sources, retain_from: date) -> DataFrame:
    """Return each closed `account` with no activity of its own on or after `retain_from`, flagged as `due`."""

    def find_recent_activity(table: str, column: str) -> DataFrame:
        timestamp_cols = [
            name
            for name, dtype in SCHEMAS[table].items()
            if dtype == "timestamp_ntz" and name != "received_at"
        ]
        is_recent = reduce(
            or_,
            (
                ~is_on_or_before(F.col(name), retain_from - timedelta(1))
                for name in timestamp_cols
            ),
        )
        return (
            tables[table]
            .where(is_recent)
            .select(F.col(column).alias("account"), F.lit(False).alias("due"))
        )

    closed_df = (
        tables["customer_users"]
        .where(F.col("is_active") == 0)
        .select("id", F.lit(True))
        .toDF("account", "due")
    )
    flags_df = union_by_name(
        [
            closed_df,
            *(
                find_recent_activity(table, column)
                for table, column in _CUSTOMER_COLUMNS
                if column != "referred_id"
            ),
        ]
    )
    return flags_df.groupBy("account").agg(F.bool_and("due").alias("due")).where("due")


def _purge_rows(
    df: DataFrame, id_cols: list[str], expired_df: DataFrame, whole_rows: bool
) -> DataFrame:
    purged_df = df
    for column in id_cols:
        flagged_df = skew_safe_join(
            purged_df, expired_df.toDF(column, "_due"), [column]
        )
        is_retained = F.col("_due").isNull()
        flagged_df = (
            flagged_df.where(is_retained)
            if whole_rows
            else flagged_df.withColumn(column, F.when(is_retained, F.col(column)))
        )
        purged_df = flagged_df.drop("_due")
    return purged_df.select(*(f"`{name}`" for name in df.columns))


def _build_purge_report_row(
    table: str,
    column: str,
    original_df: DataFrame,
    purged_df: DataFrame,
    expired_df: DataFrame,
) -> DataFrame:
    """Build the report row for one column. Rows are counted per account before the join to avoid skew."""
    account = F.col(column).alias("account")
    combined_df = union_by_name(
        [
            original_df.select(account, F.lit(1).alias("before")),
            purged_df.select(account, F.lit(1).alias("after")),
        ]
    )
    counts_df = combined_df.groupBy("account").agg(
        F.count("before").alias("before"), F.count("after").alias("after")
    )

    def count_rows_where(condition: Column, count_col: str) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(count_col))))

    is_expired = F.col("due")
    has_account = F.col("account").isNotNull()
    return counts_df.join(expired_df, "account", "left").agg(
        *alias_columns({"sourceTable": table, "sourceColumn": column}),
        count_rows_where(is_expired, "before").alias("erasedRows"),
        F.count_if(is_expired).alias("erasedAccounts"),
        count_rows_where(F.lit(True), "after").alias("rowsAfter"),
        count_rows_where(~has_account, "after").alias("nullsAfter"),
        F.count_if(has_account & (F.col("after") > 0)).alias("customersAfter"),
        count_rows_where(is_expired, "after").alias("remaining"),
    )
