"""Build an ordered per-customer timeline of all events that feed the activity table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.features.devices import read_tokens
from tillroll.features.offers import read_unlocks
from tillroll.features.scans import read_kept_scans
from tillroll.functions.dates import is_on_or_before
from tillroll.operators.frames import explode_rows, union_by_name
from tillroll.operators.timeline import number_events
from tillroll.rules import CREDIT, CUSTOMER, CUTOFF, DEBIT
from tillroll.sources.sinks import Target, open_sink
from tillroll.sources.tables import Source, Sources, open_sources

TIMELINE_TABLE = "customerTimeline"


def read_events(tables: Sources, cutoff: date) -> DataFrame:
    """Union all customer events up to `cutoff` into a common schema.

    Includes retained scans, eligible unlocks and their redemptions, token records, game plays, app actions, and ledger
    credits and debits.
    """

    def select_events(
        df: DataFrame,
        customer_col: str,
        time_col: str,
        event_type: Column,
        source_id=None,
        value=None,
    ) -> DataFrame:
        selected_df = df.select(
            customer_col,
            time_col,
            event_type,
            F.lit(source_id).cast("bigint"),
            F.lit(value).cast("double"),
        )
        return selected_df.toDF(
            CUSTOMER, "eventAt", "eventType", "sourceId", "eventValue"
        )

    record_id = F.col("id")
    entry_type = F.col("entry_type")
    scan_event_type = F.when(F.col("accepted"), "scan_accepted").otherwise(
        "scan_not_accepted"
    )
    # Adding zero normalises a bill total of '-0' to 0.0.
    amount = F.col("amount") + 0.0
    offer_steps = explode_rows(
        {"step": "_unlock", "time": F.col("unlockedAt")},
        {"step": "_redeem", "time": F.col("redeemedAt")},
    )
    offer_steps_df = read_unlocks(tables, cutoff).select("*", offer_steps)
    token_event_type = F.when(F.col("uninstalled"), "uninstall").otherwise("token")
    ledger_event_type = F.concat(
        "ledger",
        F.when(entry_type == CREDIT, "_credit").when(entry_type == DEBIT, "_debit"),
    )
    events_df = union_by_name(
        [
            select_events(
                read_kept_scans(tables, cutoff),
                CUSTOMER,
                "createdAt",
                scan_event_type,
                record_id,
                amount,
            ),
            select_events(
                offer_steps_df,
                CUSTOMER,
                "time",
                F.concat("offerKind", "step"),
                F.col("unlockId"),
            ),
            select_events(
                read_tokens(tables, cutoff), CUSTOMER, "createdAt", token_event_type
            ),
            select_events(
                tables["game_plays"],
                "customer_id",
                "created_at",
                F.col("game"),
                record_id,
            ),
            select_events(
                tables["app_activity"],
                "user_id",
                "created_at",
                F.col("kind"),
                record_id,
            ),
            select_events(
                tables["ledger_entries"],
                "customer_id",
                "created_at",
                ledger_event_type,
                record_id,
                F.col("entry_value"),
            ),
        ]
    )
    return events_df.dropna(subset=[CUSTOMER, "eventType"]).where(
        is_on_or_before(F.col("eventAt"), cutoff)
    )


def publish_customer_timeline(
    spark: SparkSession, source: Source, target: Target = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Overwrite the customerTimeline table, partitioned by `eventMonth`, for support staff and journey analysis.

    `eventNo` numbers each customer's events, ordered by time, type, source id and value. `previousAt` is the timestamp
    of the previous event. Returns the table as read back from the sink.
    """
    detail_cols = ["eventType", "sourceId", "eventValue"]
    numbered_df = number_events(
        read_events(open_sources(spark, source), cutoff),
        CUSTOMER,
        "eventAt",
        detail_cols,
    )
    renamed_df = numbered_df.withColumnsRenamed(
        {"number": "eventNo", "month": "eventMonth"}
    )
    timeline_df = renamed_df.select(
        CUSTOMER, "eventNo", "eventAt", *detail_cols, "previousAt", "eventMonth"
    )
    return (
        open_sink(spark, target)
        .replace(TIMELINE_TABLE, timeline_df, "eventMonth")
        .drop("eventMonth")
    )
