"""Tests for physical plan properties that affect performance on a large cluster."""

import re
from unittest.mock import Mock

from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST_CONF,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from tillroll.features.activity import activity_features
from tillroll.features.scan_activity import scan_features
from tillroll.features.scans import keep_scans, kept_scans, with_fate
from tillroll.features.visits import visit_day_gaps
from tillroll.plans.timeline import publish_customer_timeline
from tillroll.rules import CUTOFF
from tillroll.sources.tables import open_sources


def test_activity_features_use_no_python_udfs(spark, sample):
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(activity_features(spark, sample))
    )


def test_file_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    (file_scan,) = re.findall(
        r"FileScan.*customer_scans.*", get_physical_plan(visit_day_gaps(spark, sample))
    )
    assert (
        "LessThanOrEqual(created_at,2022-08-17T23:59:59.999999)" in file_scan
        and "Not(EqualTo(response,6))" in file_scan
    )
    assert file_scan.endswith(
        "struct<customer_id:bigint,created_at:timestamp_ntz,response:int,retailer_id:string>"
    )


def test_small_lookup_tables_are_joined_without_shuffling_scans(spark, sample):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        kept_scans(spark, sample)
    )


def test_activity_features_do_not_force_broadcast_joins(spark, sample):
    with settings(spark, NO_BROADCAST_CONF):
        assert "Broadcast" not in get_physical_plan(activity_features(spark, sample))


def test_scans_are_preaggregated_before_shuffling_by_customer(spark, sample):
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)",
        get_physical_plan(scan_features(spark, sample)),
    )
    assert [re.sub(r"#\d+L?", "", keys) for keys in shuffles] == [
        "customerId",
        "customerId, visitDate",
        "customerId",
        "customerId, retailerId, mallId",
    ]


def test_timeline_events_are_numbered_and_partitioned_by_month_in_one_shuffle(
    spark, sample
):
    sink = Mock(spec=["replace"])
    publish_customer_timeline(spark, sample, sink)
    plan = re.sub(
        r"#\d+L?| ASC NULLS FIRST",
        "",
        get_physical_plan(sink.replace.call_args.args[1]),
    )
    event_shuffle, *aggregate_shuffles = re.findall(
        r"Exchange \w+partitioning\((.*), \d+\)", plan
    )
    assert event_shuffle == "month, customerId, _slice"
    assert aggregate_shuffles == ["customerId", "month, customerId, _slice"]


def test_unused_features_are_not_computed(spark, sample):
    assert (
        get_physical_plan(
            scan_features(spark, sample).select("customerId", "isRisky")
        ).count("customer_scans")
        == 1
    )


def test_hot_retailer_key_is_salted_when_retailers_cannot_be_broadcast(spark, sample):
    tables = open_sources(spark, sample)
    scans_df = tables["customer_scans"].withColumn(
        "retailer_id", F.when(F.col("id") % 2 == 0, F.col("retailer_id"))
    )
    for transform in (keep_scans, with_fate):
        broadcast_rows = collect_sorted_rows(
            transform(scans_df, tables["retailers"], CUTOFF)
        )
        with settings(
            spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
        ):
            shuffled_df = transform(scans_df, tables["retailers"], CUTOFF)
            assert (
                "Exchange hashpartitioning(retailerId" in get_physical_plan(shuffled_df)
                and collect_sorted_rows(shuffled_df) == broadcast_rows
            )
            partition_sizes = [
                size
                for _, size in shuffled_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
        assert (
            len(partition_sizes) == 8
            and max(partition_sizes) < sum(partition_sizes) / 4
        )


def test_stream_static_join_matches_batch_when_retailers_cannot_be_broadcast(
    spark, sample, tmp_path
):
    tables = open_sources(spark, sample)
    scans_df, (input_path, output_path, checkpoint_path) = tables["customer_scans"], (
        str(tmp_path / name) for name in ("in", "out", "log")
    )
    scans_df.write.parquet(input_path)
    with settings(spark, NO_BROADCAST_CONF):
        stream_df = keep_scans(
            spark.readStream.schema(scans_df.schema).parquet(input_path),
            tables["retailers"],
            CUTOFF,
        )
        stream_df.writeStream.trigger(availableNow=True).start(
            output_path, checkpointLocation=checkpoint_path
        ).awaitTermination()
    assert collect_sorted_rows(spark.read.parquet(output_path)) == collect_sorted_rows(
        keep_scans(scans_df, tables["retailers"], CUTOFF)
    )
