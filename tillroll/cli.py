"""Command-line interface. Run `python -m tillroll --help` for usage."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillroll.catalogue import REPORTS
from tillroll.plans import history, incremental, privacy, publish, timeline
from tillroll.quality.source_audits import source_faults
from tillroll.session import build_session
from tillroll.sources.databases import read_database_config
from tillroll.sources.folders import releasing_working_folders
from tillroll.sources.schemas import SchemaError, schema_ddl
from tillroll.sources.sinks import open_sink
from tillroll.sources.strict import SourceFaultError
from tillroll.sources.tables import open_sources, read_stream
from tillroll.sources.text_export import load_scan_export
from tillroll.streaming import engagement, scans

# Maps each live table to its job and input streams. Each stream is read from the inbox subfolder of the same name.
LIVE_TABLES = {
    "kept_scans": (scans.live_kept_scans, ["customer_scans"]),
    "scan_activity": (scans.live_scan_activity, ["customer_scans"]),
    "mall_hours": (scans.live_mall_hours, ["customer_scans"]),
    "first_claims": (scans.live_first_claims, ["customer_scans"]),
    "shopping_trips": (scans.live_shopping_trips, ["customer_scans"]),
    "engagement_counters": (
        engagement.live_engagement_counters,
        ["game_plays", "app_activity", "ledger_entries"],
    ),
    "coupon_funnel": (engagement.live_coupon_funnel, ["coupon_events"]),
    "click_conversions": (
        engagement.live_click_conversions,
        ["customer_scans", "app_activity"],
    ),
}

_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# Keyword arguments for `add_argument`, keyed by the command function's parameter name.
_OPTIONS = {
    "source": {
        "required": True,
        "help": "folder of <table>.parquet files, or catalog:<namespace>",
    },
    "target": {
        "required": True,
        "help": "folder to write to; for tables replaced whole, also catalog:<namespace>",
    },
    "config": {
        "required": True,
        "help": "JSON file with the JDBC options of the source and target database",
    },
    "export": {"required": True, "help": "CSV file, or folder of them"},
    "inbox": {
        "required": True,
        "help": "folder with one subfolder of arriving Parquet files per stream",
    },
    "cutoff": {
        "required": True,
        "help": "last day whose activity counts",
        **_DATE_ARG_KWARGS,
    },
    "today": {
        "help": "day that decides expiry and lifetime (default: the current date)",
        **_DATE_ARG_KWARGS,
    },
    "since": {"help": "day of the earlier run", **_DATE_ARG_KWARGS},
    "first": {
        "required": True,
        "help": "start of the range of month ends",
        **_DATE_ARG_KWARGS,
    },
    "last": {
        "required": True,
        "help": "end of the range of month ends",
        **_DATE_ARG_KWARGS,
    },
    "strict": {
        "action": "store_true",
        "help": "stop if any source value is unreadable",
    },
    "full": {
        "action": "store_true",
        "help": "publish the wide table, not only the scan features",
    },
    "redo": {
        "action": "store_true",
        "help": "replace finished partitions in the range too",
    },
    "every": {
        "help": "keep running, with a batch this often, such as '1 minute' (default: catch up and stop)"
    },
    "buckets": {
        "type": int,
        "help": "partitions of a table that is divided by key; fixed by its first run",
    },
    "retain_from": {
        "required": True,
        "help": "erase closed accounts with no activity on or after this day",
        **_DATE_ARG_KWARGS,
    },
    "secret_file": {
        "required": True,
        "help": "file that holds the secret behind the pseudonyms",
    },
    "files_per_batch": {
        "type": int,
        "help": "take at most this many files into one batch",
    },
}

logger = logging.getLogger(__name__)


def publish_database(
    spark: SparkSession,
    config: str,
    cutoff: date,
    today: date,
    strict: bool,
    full: bool,
) -> DataFrame:
    """Read the operational database and overwrite the activity table in the target database."""
    return publish.publish_from_database(
        spark, *read_database_config(config), cutoff, today, strict, full
    )


def publish_partner_extract(
    spark: SparkSession,
    source: str,
    target: str,
    cutoff: date,
    today: date,
    secret_file: str,
) -> DataFrame:
    """Overwrite the pseudonymised extract for external analysts, with rare attribute values suppressed."""
    secret = Path(secret_file).read_text(encoding="utf-8").strip()
    return privacy.pseudonymised_partner_extract(
        spark, source, target, cutoff, today, secret
    )


def run_report(
    spark: SparkSession,
    name: str,
    source: str,
    target: str,
    cutoff: date,
    today: date,
    since: date | None = None,
) -> DataFrame:
    """Compute one report and write it to <target>/<name>."""
    report_df = _call_with_supported_options(
        REPORTS[name],
        spark,
        source,
        target=target,
        cutoff=cutoff,
        today=today,
        since=since,
    )
    return open_sink(spark, target).replace(name, report_df)


def run_stream(
    spark: SparkSession,
    name: str,
    source: str,
    inbox: str,
    target: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    buckets: int | None = None,
) -> None:
    """Run the streaming job that updates one live table from files arriving in the inbox."""
    job, feeds = LIVE_TABLES[name]
    schemas = {
        feed: (
            engagement.COUPON_EVENT_SCHEMA
            if feed == "coupon_events"
            else schema_ddl(feed)
        )
        for feed in feeds
    }
    streams = [
        read_stream(spark, schema, f"{inbox}/{feed}", files_per_batch)
        for feed, schema in schemas.items()
    ]
    live_table = _call_with_supported_options(
        job,
        *streams,
        tables=open_sources(spark, source),
        target=target,
        buckets=buckets,
    )
    if every is None:
        live_table.catch_up()
    else:
        live_table.start(every)
        spark.streams.awaitAnyTermination()


COMMANDS = {
    "publish": publish.publish_scan_activity,
    "publish-full": publish.publish_full_activity,
    "publish-database": publish_database,
    "merge": incremental.upsert_scan_activity,
    "restate": incremental.restate_daily_mall_totals,
    "backfill": history.backfill_monthly_snapshots,
    "timeline": timeline.publish_customer_timeline,
    "partner-extract": publish_partner_extract,
    "purge": privacy.purge_closed_accounts,
    "faults": source_faults,
    "load-export": load_scan_export,
    "report": run_report,
    "stream": run_stream,
}


def _call_with_supported_options(function: Callable, *args, **options):
    """Call `function`, passing only the options that are in its signature and are not None."""
    parameters = inspect.signature(function).parameters
    return function(
        *args,
        **{name: options[name] for name in parameters if options.get(name) is not None},
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Customer analytics for a mall loyalty programme."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, function in COMMANDS.items():
        summary = inspect.getdoc(function).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for parameter in inspect.signature(function).parameters:
            if parameter in _OPTIONS:
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}", **_OPTIONS[parameter]
                )
        subparser.set_defaults(today=date.today())
    for name, choices in (("report", REPORTS), ("stream", LIVE_TABLES)):
        subparsers.choices[name].add_argument(
            "name", choices=choices, metavar="name", help=", ".join(choices)
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 1 if source validation fails, otherwise 0."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = build_session(f"tillroll {options['command']}")
    try:
        with releasing_working_folders(spark):
            _call_with_supported_options(COMMANDS[options["command"]], spark, **options)
    except (SchemaError, SourceFaultError) as error:
        logger.error("%s", error)
        return 1
    return 0
