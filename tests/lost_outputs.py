"""Simulate executor loss by unregistering the shuffle outputs of a running job."""

import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

_MAX_ATTEMPTS = 3


@contextmanager
def _inject_shuffle_output_loss(spark):
    """Unregister all shuffle outputs while a job is reading them, at most once per job.

    Yields a list that is populated on exit with the IDs of the stages Spark retried.
    """
    tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()
    targeted_stage_ids = set()
    retried_stage_ids = []

    def inject_faults():
        while not stop_event.wait(0.002):
            jobs = filter(None, map(tracker.getJobInfo, tracker.getActiveJobsIds()))
            # Each loss affects all running jobs, and Spark aborts a stage after four failures.
            reader_stage_ids = {
                max(job.stageIds) for job in jobs if len(job.stageIds) > 1
            }
            stages = filter(None, map(tracker.getStageInfo, reader_stage_ids))
            if targeted_stage_ids.isdisjoint(reader_stage_ids) and any(
                stage.numActiveTasks for stage in stages
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                targeted_stage_ids.update(reader_stage_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield retried_stage_ids
        finally:
            stop_event.set()
        future.result()
    stages = filter(None, map(tracker.getStageInfo, targeted_stage_ids))
    retried_stage_ids.extend(
        stage.stageId for stage in stages if stage.currentAttemptId
    )


def assert_recovers_from_shuffle_loss(spark, query, data_dir):
    """Assert that a query returns the same rows when its stages fail midway and are retried."""
    session = spark.newSession()
    # With more tasks than cores, some have read their input when it is lost and some have not.
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism + 3
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)

    def collect_row_counts():
        return Counter(map(repr, query(session, data_dir).collect()))

    expected = collect_row_counts()
    assert expected
    for _ in range(_MAX_ATTEMPTS):
        with _inject_shuffle_output_loss(session) as retried_stage_ids:
            assert collect_row_counts() == expected
        if retried_stage_ids:
            return
    pytest.skip("every stage ended before its input could be taken away")
