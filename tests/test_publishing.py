"""Tests for the batch jobs: output, idempotency and recovery from interrupted runs."""

import json
import re
import uuid
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql_definition,
    assert_tables_equal,
    parse_timestamp,
    get_parquet_mtimes,
    every_step_distributed,
    get_physical_plan,
    collect_sorted_rows,
    make_scan,
    make_store,
    unreadable,
)
from tillroll.cli import main
from tillroll.features.scan_activity import scan_features
from tillroll.plans.history import backfill_monthly_snapshots, month_ends
from tillroll.plans.incremental import restate_daily_mall_totals, upsert_scan_activity
from tillroll.plans.privacy import purge_closed_accounts
from tillroll.plans.timeline import publish_customer_timeline
from tillroll.sources.tables import Sources, open_sources

CATEGORIES = [{"id": 1, "category_name": "Books"}]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (upsert_scan_activity, "upsert_scan_activity"),
        (restate_daily_mall_totals, "restate_daily_mall_totals"),
        (backfill_monthly_snapshots, "backfill_monthly_snapshots"),
        (publish_customer_timeline, "customer_timeline"),
        (purge_closed_accounts, "purge_closed_accounts"),
    ],
)
def test_job_output_matches_sql_definition(spark, any_source, job, name):
    with every_step_distributed():
        assert_matches_sql_definition(job(spark, any_source), name, any_source)


def simulate_interrupted_write(output_dir):
    """Delete a directory's marker files to simulate a run that failed just before committing."""
    for marker in output_dir.glob("_*"):
        marker.unlink()


def test_timeline_is_partitioned_by_month_and_fully_overwritten(
    spark, awkward, tmp_path
):
    publish_customer_timeline(spark, awkward, tmp_path)
    assert (tmp_path / "customerTimeline" / "eventMonth=2022-08").is_dir()
    publish_customer_timeline(spark, awkward, tmp_path, date(2020, 12, 31))
    assert [path.name for path in tmp_path.glob("customerTimeline/event*")] == [
        "eventMonth=2020-12"
    ]


def make_received_scan(scan_id, customer_id, created_at, received_at, **overrides):
    return make_scan(
        scan_id,
        customer_id,
        created_at,
        received_at=received_at and parse_timestamp(received_at),
        **overrides,
    )


RECEIVED_SCANS = [
    make_received_scan(1, 1, "2022-07-01", "2022-07-01"),
    make_received_scan(2, 2, "2022-07-10", "2022-07-10"),
    make_received_scan(3, 2, "2022-07-01", "2022-08-05"),
    make_received_scan(4, 3, "2022-07-02", None),
    make_received_scan(5, 4, "2022-07-03", "2022-07-03"),
    make_received_scan(6, 4, "2022-08-10", "2022-08-10", response=6),
    make_received_scan(7, 4, "2022-08-20", "2022-08-20"),
    make_received_scan(8, 5, "2022-07-05", "2022-08-06", mall=2),
]


def test_upsert_writes_only_changed_customers_and_is_idempotent(
    spark, tables, tmp_path
):
    source = tables(retailers=[make_store(1)], customer_scans=RECEIVED_SCANS)
    target = str(tmp_path)

    def run_upsert(**kwargs):
        result_df = upsert_scan_activity(spark, source, target, **kwargs)
        return collect_sorted_rows(
            result_df.select("customerId", "scanCount", "changeType")
        )

    expected = [
        (1, 1, "unchanged"),
        (2, 2, "updated"),
        (3, 1, "inserted"),
        (4, 1, "unchanged"),
        (5, 1, "inserted"),
    ]
    assert run_upsert() == expected
    base_dir, increment_dir = sorted((tmp_path / "table").iterdir())
    assert sorted(pq.read_table(increment_dir)["customerId"].to_pylist()) == [2, 3, 5]
    base_mtimes = get_parquet_mtimes(base_dir)
    assert run_upsert() == expected
    for dataset in ("store_visits", "visit_days", "table"):
        for run_dir in (tmp_path / dataset).glob("*20220817-*"):
            simulate_interrupted_write(run_dir)
        with pytest.raises(ValueError, match="stopped midway"):
            run_upsert(cutoff=date(2022, 8, 31))
        assert run_upsert() == expected
    next_run_rows = run_upsert(cutoff=date(2022, 8, 31))
    assert [row for row in next_run_rows if row[2] != "unchanged"] == [
        (4, 2, "updated")
    ] and len(next_run_rows) == 5
    assert get_parquet_mtimes(base_dir) == base_mtimes
    with pytest.raises(ValueError, match="cannot go back"):
        run_upsert()


def test_restatement_writes_only_days_with_late_scans_and_is_idempotent(
    spark, tables, tmp_path
):
    source = tables(retailers=[make_store(1)], customer_scans=RECEIVED_SCANS)
    restated_rows = collect_sorted_rows(
        restate_daily_mall_totals(spark, source, str(tmp_path))
    )
    _, increment_dir = sorted((tmp_path / "table").iterdir())
    changed_rows = collect_sorted_rows(
        pq.read_table(
            increment_dir, columns=["scanDate", "mallId", "scans", "lateScans"]
        )
    )
    assert changed_rows == [(date(2022, 7, 1), 1, 2, 1), (date(2022, 7, 5), 2, 1, 1)]
    assert (
        collect_sorted_rows(restate_daily_mall_totals(spark, source, str(tmp_path)))
        == restated_rows
    )
    next_run_rows = collect_sorted_rows(
        restate_daily_mall_totals(spark, source, str(tmp_path), date(2022, 8, 31))
    )
    assert next_run_rows == [*restated_rows, (date(2022, 8, 20), 1, 1, 0, 10, 0)]


@pytest.mark.parametrize("job", [upsert_scan_activity, restate_daily_mall_totals])
def test_incremental_run_prunes_old_partitions_and_matches_full_rebuild(
    spark, awkward, tmp_path, job
):
    source = tmp_path / "source"
    target = str(tmp_path / "target")
    scans_df = spark.read.parquet(f"{awkward}/customer_scans.parquet").withColumn(
        "received_on", F.to_date("received_at")
    )
    scans_df.write.partitionBy("received_on").parquet(str(source))
    base_tables = open_sources(spark, awkward)
    partitioned_df = spark.read.parquet(str(source))
    tables = Sources(
        lambda table: (
            partitioned_df if table == "customer_scans" else base_tables[table]
        )
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*received_on",
        get_physical_plan(tables.scans_received_after(date(2022, 7, 31))),
    )

    initial_load_kwargs = (
        {"since": date(2022, 3, 12)} if job is upsert_scan_activity else {}
    )
    job(spark, tables, target, date(2022, 7, 17), **initial_load_kwargs)
    for previous_cutoff, cutoff in pairwise(
        [date(2022, 7, 17), date(2022, 7, 30), date(2022, 8, 17)]
    ):
        with unreadable(
            path
            for path in get_parquet_mtimes(source)
            if path.parent.name <= f"received_on={previous_cutoff}"
        ):
            merged_df = job(spark, tables, target, cutoff).drop("changeType")
    assert_matches_sql_definition(
        merged_df,
        "scan_features" if job is upsert_scan_activity else job.__name__,
        awkward,
    )


def test_month_ends():
    actual = month_ends(date(2023, 12, 31), date(2024, 3, 30))
    assert actual == [date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 29)]


def test_backfill_resumes_and_recomputes_individual_cutoffs(spark, awkward, tmp_path):
    march, april, may = month_ends(date(2022, 3, 1), date(2022, 5, 31))

    def run_backfill(start_date, end_date, **options):
        rows = collect_sorted_rows(
            backfill_monthly_snapshots(
                spark, awkward, str(tmp_path), start_date, end_date, **options
            )
        )
        return rows, [
            get_parquet_mtimes(tmp_path / f"cutoff={cutoff}")
            for cutoff in (march, april, may)
        ]

    initial_rows, initial_mtimes = run_backfill(march, may)
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / f"cutoff={april}")),
        scan_features(spark, awkward, april),
    )
    simulate_interrupted_write(tmp_path / f"cutoff={april}")
    resumed_rows, resumed_mtimes = run_backfill(march, may)
    assert resumed_rows == initial_rows and [
        old == new for old, new in zip(initial_mtimes, resumed_mtimes)
    ] == [True, False, True]
    recomputed_rows, recomputed_mtimes = run_backfill(may, may, redo=True)
    assert recomputed_rows == initial_rows and [
        old == new for old, new in zip(resumed_mtimes, recomputed_mtimes)
    ] == [True, True, False]
