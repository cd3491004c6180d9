"""Test every report that has an exact result against its SQL definition."""

import pytest

from tests.support import (
    assert_scalable_plan,
    assert_matches_sql_definition,
    every_step_distributed,
    settings,
)
from tillroll.catalogue import ANALYSES, AUDITS, ESTIMATES, FEATURE_REPORTS, MODELS
from tillroll.features.activity import activity_features


@pytest.mark.parametrize("report", [*FEATURE_REPORTS, *AUDITS, *ANALYSES])
def test_report_has_scalable_plan_and_matches_sql_definition(spark, any_source, report):
    with every_step_distributed():
        result_df = report(spark, any_source)
    assert_scalable_plan(result_df)
    assert_matches_sql_definition(result_df, report.__name__, any_source)


@pytest.mark.parametrize("report", [*ESTIMATES, *MODELS])
def test_estimates_and_models_have_scalable_plans_and_handle_empty_input(
    spark, empty, report
):
    with every_step_distributed():
        result_df = report(spark, empty)
    assert_scalable_plan(result_df)
    assert result_df.collect() == []


def test_results_do_not_depend_on_session_settings(spark, awkward):
    conf_overrides = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.parquet.inferTimestampNTZ.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, conf_overrides):
        assert_matches_sql_definition(
            activity_features(spark, awkward), "activity_features", awkward
        )
