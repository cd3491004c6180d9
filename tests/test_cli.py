"""Test the command-line interface."""

import shutil

import pytest

from tests.support import assert_matches_sql_definition
from tillroll.cli import COMMANDS, main
from tillroll.streaming.readers import read_live_table

CUTOFF_ARGS = ["--cutoff", "2022-08-17"]


@pytest.mark.parametrize("command", [[], *([name] for name in COMMANDS)])
def test_help_prints_usage(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "--help"])
    assert exc_info.value.code == 0 and "usage: tillroll" in capsys.readouterr().out


def test_publish(spark, awkward, tmp_path):
    assert (
        main(["publish", "--source", awkward, "--target", str(tmp_path), *CUTOFF_ARGS])
        == 0
    )
    assert_matches_sql_definition(
        spark.read.parquet(str(tmp_path / "customerActivity")), "scan_features", awkward
    )


def test_strict_validation_failure_logs_error_and_exits_nonzero(
    spark, awkward, tmp_path, caplog
):
    assert (
        main(
            [
                "publish",
                "--source",
                awkward,
                "--target",
                str(tmp_path),
                "--strict",
                *CUTOFF_ARGS,
            ]
        )
        == 1
    )
    assert "customer_scans row" in caplog.text


@pytest.mark.parametrize("name", ["coupon_features", "gem_features"])
def test_report_receives_supported_date_arguments(spark, awkward, tmp_path, name):
    assert (
        main(
            [
                "report",
                name,
                "--source",
                awkward,
                "--target",
                str(tmp_path),
                "--today",
                "2022-09-01",
                *CUTOFF_ARGS,
            ]
        )
        == 0
    )
    assert_matches_sql_definition(
        spark.read.parquet(str(tmp_path / name)), name, awkward
    )


def test_stream(spark, awkward, tmp_path):
    inbox = tmp_path / "inbox"
    target = str(tmp_path / "target")
    (inbox / "customer_scans").mkdir(parents=True)
    shutil.copy(f"{awkward}/customer_scans.parquet", inbox / "customer_scans")
    assert (
        main(
            [
                "stream",
                "mall_hours",
                "--source",
                awkward,
                "--inbox",
                str(inbox),
                "--target",
                target,
            ]
        )
        == 0
    )
    mall_hours_df = read_live_table(spark, "mall_hours", target)
    assert_matches_sql_definition(
        mall_hours_df.where("hourStart < '2022-08-18'"), "mall_hours", awkward
    )
