"""Tests for CSV export loading, batch tables and temporary directories."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    parse_timestamp,
    get_parquet_mtimes,
    create_df,
    collect_sorted_rows,
    unreadable,
)
from tillroll.sources.batch_tables import (
    BatchLog,
    KeyedTable,
    Partitioning,
    list_superseded_folders,
)
from tillroll.sources.folders import (
    IterationState,
    materialise,
    new_temp_path,
    releasing_working_folders,
)
from tillroll.sources.text_export import QUARANTINE_TABLE, load_scan_export

CSV_HEADER = "id,customer_id,created_at,response,bill_total,retailer_id,mall_id"


@pytest.mark.parametrize(("line_end", "quoted_crlf"), [("\n", "\r\n"), ("\r\n", "\n")])
def test_csv_export_loads_valid_rows_and_quarantines_invalid_rows(
    spark, tmp_path, line_end, quoted_crlf
):
    # All rows, including the malformed ones, are synthetic test data.
    lines = [
        CSV_HEADER,
        '1,7,03/04/2022 10:00:00,1,"1,250", 12 ,3',
        '2,,2022-03-13 02:30:00.75,,"say ""hi""\nand \\ go\r\nnow\r","",',
        "3,7,,1,,,",
        "4,7,31/02/2022 10:00:00,1,5,1,1",
        "5,seven,03/04/2022 10:00:00,1,5,1,1",
        "6,7,03/04/2022 10:00:00,99999999999,5,1,1",
        "7,7",
        ",7,03/04/2022 10:00:00,1,5,1,1",
    ]
    (tmp_path / "scans.csv").write_bytes(line_end.join(lines).encode())
    loaded_df = load_scan_export(
        spark, str(tmp_path / "scans.csv"), str(tmp_path / "out")
    )
    assert collect_sorted_rows(loaded_df) == [
        (1, 7, parse_timestamp("2022-04-03 10:00"), 1, "1,250", " 12 ", 3),
        (
            2,
            None,
            parse_timestamp("2022-03-13 02:30"),
            None,
            f'say "hi"\nand \\ go{quoted_crlf}now\r',
            None,
            None,
        ),
        (3, 7, None, 1, None, None, None),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / QUARANTINE_TABLE))
    assert collect_sorted_rows(
        quarantine_df.select("id", "reason", "created_at", "malformed_row")
    ) == [
        (None, "missing_id", "03/04/2022 10:00:00", None),
        ("4", "bad_created_at", "31/02/2022 10:00:00", None),
        ("5", "bad_customer_id", "03/04/2022 10:00:00", None),
        ("6", "bad_response", "03/04/2022 10:00:00", None),
        ("7", "malformed_row", None, "7,7"),
    ]


def test_csv_export_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "scans.csv").write_text(
        CSV_HEADER.replace("id,customer_id", "customer_id,id") + "\n1,7,,1,,,"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        load_scan_export(spark, str(tmp_path / "scans.csv"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), ["key"], Partitioning()), {}
    for batch_id, changes in enumerate(
        [{1: 10, 2: 20}, {2: 21, 3: 30}, {1: None}, {}, {1: 12, 3: None}, {2: None}]
    ):
        previous_rows = sorted(expected.items())
        changes_df = create_df(
            spark, list(changes.items()), "key int, value int"
        ).withColumn("gone", F.col("value").isNull())
        table.upsert(changes_df, batch_id, removed="gone")
        table.upsert(changes_df, batch_id, removed="gone")
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert (
            batch_id == 0
            or collect_sorted_rows(table.read(before=batch_id)) == previous_rows
        )
    assert list(tmp_path.glob("*/merged"))
    assert collect_sorted_rows(KeyedTable(spark, str(tmp_path), ["key"]).read()) == [
        (1, 12)
    ]
    superseded_dirs = list_superseded_folders(spark, str(tmp_path))
    assert superseded_dirs == [str(path) for path in sorted(tmp_path.iterdir())[:8]]
    with unreadable(
        path for directory in superseded_dirs for path in get_parquet_mtimes(directory)
    ):
        assert collect_sorted_rows(table.read()) == [(1, 12)] and collect_sorted_rows(
            table.read(before=5)
        ) == [(1, 12), (2, 21)]


def test_upserts_do_not_read_or_rewrite_other_partitions_or_large_old_batch(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"], Partitioning("id % 4"))
    table.upsert(spark.range(100_000).withColumn("value", F.xxhash64("id")), 0)
    initial_files = get_parquet_mtimes(tmp_path)
    with unreadable(initial_files):
        for batch_id in range(1, 21):
            table.upsert(
                create_df(spark, [(4 * batch_id, batch_id)], "id bigint, value bigint"),
                batch_id,
            )
    new_files = get_parquet_mtimes(tmp_path).keys() - initial_files
    assert {path.parent.name for path in new_files} == {"partition=0"}
    assert sum(pq.read_metadata(path).num_rows for path in new_files) < 100
    assert len(table.read(partitions=[0]).inputFiles()) <= 5
    assert (
        table.read().count() == 100_000
        and table.read().where("id / 4 = value").count() == 20
    )
    with pytest.raises(ValueError, match="is partitioned by"):
        KeyedTable(spark, str(tmp_path), ["id"]).upsert(table.read(), 21)


def test_failed_batch_is_not_visible_to_readers(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        log.read()
    log.append(spark.range(2), 0)
    failing_df = spark.range(2, 9, numPartitions=4).where(
        F.assert_true(F.col("id") < 8, "stopped midway").isNull()
    )
    with pytest.raises(Exception, match="stopped midway"):
        log.append(failing_df, 1)
    assert log.last_batch() == 0 and collect_sorted_rows(log.read()) == [(0,), (1,)]


def test_batch_log_compaction_preserves_totals(spark, tmp_path):
    log = BatchLog(
        spark, str(tmp_path), fold=lambda df: df.agg(F.sum("id").alias("id"))
    )
    for batch_id in range(5):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_rows(log.read()) == [(4,), (6,)]


def test_iteration_state_retains_only_latest_checkpoint(spark):
    state = IterationState(spark, "loop")
    latest_df = state.save(state.save(spark.range(3)).where("id > 0"))
    checkpoint_dir = Path(urlparse(latest_df.inputFiles()[0]).path).parent
    assert latest_df.count() == 2 and list(checkpoint_dir.parent.iterdir()) == [
        checkpoint_dir
    ]


def test_cleanup_deletes_only_temp_tables_created_inside_context(spark):
    existing_df = materialise(spark.range(3), "earlier")
    with releasing_working_folders(spark):
        temp_dir = Path(
            urlparse(materialise(existing_df, "later").inputFiles()[0]).path
        ).parent
        assert temp_dir.is_dir()
    assert not temp_dir.exists() and existing_df.count() == 3


def test_iteration_state_recovers_after_failed_save(spark):
    state = IterationState(spark, "loop")
    saved_df = state.save(spark.range(3))
    with pytest.raises(Exception, match="stopped midway"):
        state.save(
            saved_df.where(F.assert_true(F.col("id") < 2, "stopped midway").isNull())
        )
    assert state.save(saved_df).count() == 3


def test_batches_commit_when_success_markers_are_disabled(spark, tmp_path):
    no_marker_session = spark.newSession()
    no_marker_session.conf.set(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    log = BatchLog(no_marker_session, str(tmp_path))
    log.append(no_marker_session.range(2), 7)
    assert log.last_batch() == 7


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_temp_path_uses_configured_checkpoint_dir():
    assert new_temp_path(
        make_fake_session("yarn", "hdfs:///shared/"), "job"
    ).startswith("hdfs:///shared/job-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_temp_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(make_fake_session(master, None), "job")
