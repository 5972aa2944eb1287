"""Test that jobs that number or range-partition rows stay correct when shuffle output is lost."""

import contextlib
import threading

import pytest

from starloom.crosscheck import load_crosscheck_sql
from starloom.jobs import JOBS
from tests.support import assert_matches_sql, settings

# Disable partition coalescing so that shuffle output can be lost between tasks of the same stage.
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 24,
}


@contextlib.contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering all shuffle output once per job."""
    tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()
    affected_jobs = set()

    def drop_shuffle_output() -> None:
        while not stop_event.wait(0.02):
            if new_jobs := set(tracker.getActiveJobsIds()) - affected_jobs:
                affected_jobs.update(new_jobs)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        with settings(spark, MANY_PARTITIONS_CONF):
            yield
    finally:
        stop_event.set()
        fault_injector.join()
    stages = (
        tracker.getStageInfo(n)
        for job in affected_jobs
        for n in tracker.getJobInfo(job).stageIds
    )
    assert any(
        stage and stage.currentAttemptId > 0 for stage in stages
    ), "no stage was retried"


@pytest.mark.parametrize("name", ["season_pivot", "article_abc_classes"])
def test_report_is_correct_after_shuffle_output_loss(
    spark, messy_shop, no_broadcast, name
):
    with losing_shuffle_output(spark):
        assert_matches_sql(
            JOBS[name](spark, messy_shop), messy_shop, load_crosscheck_sql()[name]
        )


def test_fact_ids_are_contiguous_after_shuffle_output_loss(
    spark, messy_shop, no_broadcast
):
    with losing_shuffle_output(spark):
        fact_df = JOBS["load_fact_sales"](spark, messy_shop)
    assert_matches_sql(
        fact_df.drop("fact_id"), messy_shop, load_crosscheck_sql()["stream_fact_load"]
    )
    assert sorted(row.fact_id for row in fact_df.collect()) == list(
        range(1, fact_df.count() + 1)
    )
