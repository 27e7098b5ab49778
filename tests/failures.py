"""Fault injection helpers that simulate job crashes, task failures and lost shuffle output."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tallydock.sinks import Store


@contextmanager
def dying(store: Store, *, after_commit: bool = False) -> Iterator[None]:
    """Inject a failure just before or after written rows are committed, and expect it to raise."""
    transaction_type = type(store.transaction())
    original_commit = transaction_type._commit

    def failing_commit(transaction):
        if after_commit:
            original_commit(transaction)
        raise OSError("the job died")

    with patch.object(transaction_type, "_commit", failing_commit), pytest.raises(
        Exception, match="job died"
    ):
        yield


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits all of its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output partway through each job."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event, affected_stages = Event(), set()

    def drop_shuffle_output():
        while not stop_event.wait(0.005):
            for job in filter(
                None, map(status_tracker.getJobInfo, status_tracker.getActiveJobsIds())
            ):
                stage = status_tracker.getStageInfo(max(job.stageIds, default=-1))
                if stage and stage.stageId not in affected_stages:
                    affected_stages.add(stage.stageId)
                    map_output_tracker.removeOutputsOnExecutor(
                        spark.conf.get("spark.executor.id")
                    )

    injector_thread = Thread(target=drop_shuffle_output)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
    assert any(
        status_tracker.getStageInfo(stage_id).currentAttemptId
        for stage_id in affected_stages
    ), "nothing was lost"
