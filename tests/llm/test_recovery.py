"""Tests that results are unchanged after shuffle output is lost, as on executor failure."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from larder.llm import jobs
from tests.support import to_multiset


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister all shuffle output once per job that runs alone; yield the affected job ids."""
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.002):
            active_job_ids = set(status_tracker.getActiveJobsIds())
            if len(active_job_ids) == 1 and active_job_ids - affected_job_ids:
                map_output_tracker.removeOutputsOnExecutor("driver")
                affected_job_ids.update(active_job_ids)

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize("job", [jobs.repeated_passages, corpus_pipeline.run])
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_tables, job):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    expected = to_multiset(job(session, sample_tables))
    with losing_shuffle_output(session) as affected_job_ids:
        actual = to_multiset(job(session, sample_tables))
    assert affected_job_ids and expected
    assert actual == expected
