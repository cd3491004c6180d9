"""Test that results stay correct when tasks fail midway and are retried, as happens on executor loss."""

import pytest
from pyspark import TaskContext

from tests.support import assert_matches_sql_definition
from tillroll.analytics.abuse import linked_account_rings
from tillroll.analytics.offers import redemption_scan_attribution
from tillroll.plans.incremental import upsert_scan_activity
from tillroll.sources.tables import Sources, open_sources


def fail_first_task_attempt(df):
    """Return the same rows, but make each reading task's first attempt fail after emitting one batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("this task was made to fail by the test")

    return df.mapInArrow(inject_failure, df.schema)


@pytest.mark.parametrize(
    "job", [upsert_scan_activity, redemption_scan_attribution, linked_account_rings]
)
def test_task_retries_do_not_drop_or_duplicate_rows(spark, awkward, job):
    sources = open_sources(spark, awkward)
    flaky_sources = Sources(
        lambda table_name: (
            fail_first_task_attempt(sources[table_name])
            if table_name == "customer_scans"
            else sources[table_name]
        )
    )
    assert_matches_sql_definition(job(spark, flaky_sources), job.__name__, awkward)
