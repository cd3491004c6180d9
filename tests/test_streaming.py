"""Tests that live tables match their SQL definitions despite restarts, replays and out-of-order data."""

import random
import uuid
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    NO_BROADCAST_CONF,
    make_arrow_table,
    assert_matches_sql_definition,
    parse_timestamp,
    get_parquet_mtimes,
    collect_sorted_rows,
    run_sql,
    make_scan,
    settings,
    make_store,
    unreadable,
)
from tillroll.definitions import with_dependencies
from tillroll.rules import CUTOFF, TODAY
from tillroll.sources.schemas import schema_ddl
from tillroll.sources.tables import open_sources, read_stream
from tillroll.streaming import engagement, scans
from tillroll.streaming.readers import read_live_table

UNLOCK_EVENT = {
    "event": "unlock",
    "id": 5,
    "customer_id": 9,
    "coupon_id": 1,
    "created_at": parse_timestamp("2022-07-01"),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class FileStreamSource:
    """A landing directory for Parquet files and the streaming DataFrame that reads it."""

    def __init__(self, spark, input_dir, schema):
        self.folder = input_dir
        input_dir.mkdir()
        self.stream = read_stream(spark, schema, str(input_dir), files_per_batch=1)

    def deliver(self, arrow_table):
        staging_path = self.folder / ".incoming"
        pq.write_table(arrow_table, staging_path)
        staging_path.rename(self.folder / f"{uuid.uuid4()}.parquet")


def split_into_random_thirds(arrow_table):
    shuffled_indices = random.Random(1).sample(
        range(arrow_table.num_rows), arrow_table.num_rows
    )
    return [arrow_table.take(shuffled_indices[start::3]) for start in range(3)]


def delete_last_commit(target_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in target_dir.glob("checkpoint/**/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_restart(live_table, target_dir, batches_by_source):
    """Process two batches, delete the commit for the second, then restart with a third batch."""
    for file_source, batches in batches_by_source.items():
        file_source.deliver(batches[0])
        file_source.deliver(batches[1])
    live_table.catch_up()
    delete_last_commit(target_dir)
    for file_source, batches in batches_by_source.items():
        file_source.deliver(batches[2])
    live_table.catch_up()


@pytest.mark.parametrize(
    ("job", "feeds", "name"),
    [
        (scans.live_kept_scans, ["customer_scans"], "monthly_kept_scans"),
        (scans.live_scan_activity, ["customer_scans"], "scan_features"),
        (scans.live_mall_hours, ["customer_scans"], "mall_hours"),
        (scans.live_first_claims, ["customer_scans"], "first_claims"),
        (scans.live_shopping_trips, ["customer_scans"], "shopping_trips"),
        (
            engagement.live_click_conversions,
            ["customer_scans", "app_activity"],
            "click_conversions",
        ),
        (
            engagement.live_engagement_counters,
            ["game_plays", "app_activity", "ledger_entries"],
            "engagement_counters",
        ),
    ],
)
def test_final_table_matches_sql_definition(spark, awkward, tmp_path, job, feeds, name):
    batches_by_source = {
        FileStreamSource(
            spark, tmp_path / table, schema_ddl(table)
        ): split_into_random_thirds(pq.read_table(f"{awkward}/{table}.parquet"))
        for table in feeds
    }
    static_sources = [open_sources(spark, awkward)] if "customer_scans" in feeds else []
    live_table = job(
        *(file_source.stream for file_source in batches_by_source),
        *static_sources,
        str(tmp_path / "target"),
        CUTOFF,
    )
    with settings(spark, NO_BROADCAST_CONF):
        run_with_restart(live_table, tmp_path / "target", batches_by_source)
    assert_matches_sql_definition(live_table.read(), name, awkward)
    published_df = read_live_table(
        spark, job.__name__.removeprefix("live_"), str(tmp_path / "target")
    )
    assert_matches_sql_definition(published_df, name, awkward)


def test_dropped_scans_are_quarantined_exactly_once_with_reason(
    spark, awkward, tmp_path
):
    file_source = FileStreamSource(
        spark, tmp_path / "inbox", schema_ddl("customer_scans")
    )
    target_dir = tmp_path / "target"
    live_table = scans.live_kept_scans(
        file_source.stream, open_sources(spark, awkward), str(target_dir), CUTOFF
    )
    run_with_restart(
        live_table,
        target_dir,
        {
            file_source: split_into_random_thirds(
                pq.read_table(f"{awkward}/customer_scans.parquet")
            )
        },
    )
    dropped_scans_sql = "-- uses: scan_fates\nSELECT id, bill_total, fate FROM scan_fates WHERE fate NOT LIKE '%accepted'"
    quarantine_df = spark.read.parquet(str(target_dir / "quarantine")).select(
        "id", "bill_total", "fate"
    )
    assert collect_sorted_rows(quarantine_df) == collect_sorted_rows(
        run_sql(with_dependencies(dropped_scans_sql), awkward)
    )
    assert (target_dir / "table" / "scanMonth=2022-03").is_dir()


def test_running_query_ingests_new_files(spark, awkward, tmp_path):
    file_source = FileStreamSource(
        spark, tmp_path / "inbox", schema_ddl("customer_scans")
    )
    live_table = scans.live_first_claims(
        file_source.stream,
        open_sources(spark, awkward),
        str(tmp_path / "target"),
        CUTOFF,
    )
    (query,) = live_table.start(every="100 milliseconds")
    try:
        for batch in split_into_random_thirds(
            pq.read_table(f"{awkward}/customer_scans.parquet")
        ):
            file_source.deliver(batch)
            query.processAllAvailable()
        # Wait again: the call above can return early if a trigger listed the directory just before the last file arrived.
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql_definition(live_table.read(), "first_claims", awkward)


def coupon_events(*events):
    field_types = {
        "event": pa.string(),
        **dict.fromkeys(["id", "customer_id", "coupon_id"], pa.int64()),
    }
    return pa.Table.from_pylist(
        list(events), pa.schema({**field_types, "created_at": pa.timestamp("us")})
    )


def test_coupon_funnel_counts_duplicate_and_out_of_order_events_once(
    spark, awkward, tmp_path
):
    events = []
    for row in pq.read_table(f"{awkward}/coupon_transactions.parquet").to_pylist():
        events.append({**row, "event": "unlock"})
        if row["coupon_redeem_date_time"]:
            events.append(
                {
                    "event": "redemption",
                    "id": row["id"],
                    "created_at": row["coupon_redeem_date_time"],
                }
            )
    file_source = FileStreamSource(
        spark, tmp_path / "inbox", engagement.COUPON_EVENT_SCHEMA
    )
    target_dir = tmp_path / "target"
    live_table = engagement.live_coupon_funnel(
        file_source.stream, open_sources(spark, awkward), str(target_dir), CUTOFF
    )
    run_with_restart(
        live_table,
        target_dir,
        {file_source: split_into_random_thirds(coupon_events(*events, *events[::3]))},
    )
    assert_matches_sql_definition(
        read_live_table(spark, "coupon_funnel", str(target_dir), TODAY),
        "coupon_features",
        awkward,
    )


def test_redemption_removes_unlock_from_expired_count(spark, tables, tmp_path):
    source = open_sources(
        spark,
        tables(coupons=[{"id": 1, "categorization": 1, "end_date": date(2022, 8, 1)}]),
    )
    file_source = FileStreamSource(
        spark, tmp_path / "inbox", engagement.COUPON_EVENT_SCHEMA
    )
    live_table = engagement.live_coupon_funnel(
        file_source.stream, source, str(tmp_path / "target")
    )
    for event, expected_row in [
        (UNLOCK_EVENT, (9, 1, None, 1)),
        ({"event": "redemption", "id": 5}, (9, 1, 1, None)),
    ]:
        file_source.deliver(coupon_events(event))
        live_table.catch_up()
        assert collect_sorted_rows(live_table.read()) == [expected_row]


def test_coupon_expires_without_new_events(spark, tables, tmp_path):
    source = open_sources(
        spark,
        tables(coupons=[{"id": 1, "categorization": 1, "end_date": date(2022, 9, 2)}]),
    )
    file_source = FileStreamSource(
        spark, tmp_path / "inbox", engagement.COUPON_EVENT_SCHEMA
    )
    file_source.deliver(coupon_events(UNLOCK_EVENT))
    engagement.live_coupon_funnel(
        file_source.stream, source, str(tmp_path / "target")
    ).catch_up()
    for today, expired_count in [
        (date(2022, 9, 1), None),
        (date(2022, 9, 2), 1),
        (None, 1),
    ]:
        funnel_df = read_live_table(
            spark, "coupon_funnel", str(tmp_path / "target"), today
        )
        assert collect_sorted_rows(funnel_df) == [(9, 1, None, expired_count)]


@pytest.fixture
def feed_scans(spark, tables, tmp_path):
    """Return a factory that takes a streaming job and builds a function to process one batch of scans and read the result."""

    def make_batch_processor(job):
        file_source = FileStreamSource(
            spark, tmp_path / "inbox", schema_ddl("customer_scans")
        )
        source = open_sources(spark, tables(retailers=[make_store(1)]))

        def process_batch(*rows):
            file_source.deliver(make_arrow_table("customer_scans", list(rows)))
            live_table = job(file_source.stream, source, str(tmp_path / "target"))
            live_table.catch_up()
            return live_table.read()

        return process_batch

    return make_batch_processor


def test_late_scan_merges_two_trips(feed_scans):
    process_batch = feed_scans(scans.live_shopping_trips)
    assert (
        process_batch(
            make_scan(1, 1, "2022-08-01 22:00"), make_scan(2, 1, "2022-08-02 02:00")
        ).count()
        == 2
    )
    merged_trip = (
        1,
        parse_timestamp("2022-08-01 22:00"),
        parse_timestamp("2022-08-02 02:00"),
        3,
        30,
    )
    assert collect_sorted_rows(process_batch(make_scan(3, 1, "2022-08-02 00:00"))) == [
        merged_trip
    ]
    assert collect_sorted_rows(
        process_batch(make_scan(4, 1, "2022-08-02 00:00", response=6))
    ) == [merged_trip]
    extended_trip = (
        1,
        parse_timestamp("2022-08-01 20:00"),
        parse_timestamp("2022-08-02 04:00"),
        5,
        50,
    )
    assert collect_sorted_rows(
        process_batch(
            make_scan(5, 1, "2022-08-01 20:00"), make_scan(6, 1, "2022-08-02 04:00")
        )
    ) == [extended_trip]


def test_late_scans_update_first_scan_and_clear_risk_flag(feed_scans):
    process_batch = feed_scans(scans.live_scan_activity)
    columns = ["customerId", "firstScan", "isRisky"]
    result_df = process_batch(
        make_scan(1, 1, "2022-08-10", response=4), make_scan(2, 2, "2022-08-11")
    )
    assert collect_sorted_rows(result_df.select(columns)) == [
        (1, parse_timestamp("2022-08-10"), 1),
        (2, parse_timestamp("2022-08-11"), 0),
    ]
    result_df = process_batch(
        *(make_scan(10 + day, 1, f"2022-07-0{day}") for day in (1, 2, 3))
    )
    assert collect_sorted_rows(result_df.select(columns)) == [
        (1, parse_timestamp("2022-07-01"), 0),
        (2, parse_timestamp("2022-08-11"), 0),
    ]


def test_job_with_default_arguments_counts_scan_from_today(feed_scans):
    assert (
        feed_scans(scans.live_mall_hours)(make_scan(1, 1, date.today().isoformat()))
        .first()
        .scans
        == 1
    )


def test_repeated_batches_do_not_read_other_customers_files(feed_scans, tmp_path):
    process_batch = feed_scans(scans.live_scan_activity)
    process_batch(make_scan(0, 2, "2022-07-01"))
    with unreadable(get_parquet_mtimes(tmp_path / "target")):
        for day in range(1, 18):
            process_batch(make_scan(day, 1, f"2022-07-{day:02}"))
    result_df = process_batch(make_scan(99, 2, "2022-07-02"))
    assert collect_sorted_rows(
        result_df.select("customerId", "userVisitCount", "totalScanAmount")
    ) == [(1, 17, 170), (2, 2, 20)]


def test_late_scan_does_not_read_later_weekly_partitions(feed_scans, tmp_path):
    process_batch = feed_scans(scans.live_shopping_trips)
    process_batch(make_scan(1, 1, "2022-07-18"))
    with unreadable(get_parquet_mtimes(tmp_path / "target")):
        process_batch(
            make_scan(2, 1, "2022-06-15 23:00"), make_scan(3, 1, "2022-08-15")
        )
    # Weekly partitions start on Thursdays, so this scan extends the trip across a partition boundary.
    trips_df = process_batch(make_scan(4, 1, "2022-06-16 01:00")).select(
        "tripStart", "scans"
    )
    assert collect_sorted_rows(trips_df) == [
        (parse_timestamp("2022-06-15 23:00"), 2),
        (parse_timestamp("2022-07-18"), 1),
        (parse_timestamp("2022-08-15"), 1),
    ]
