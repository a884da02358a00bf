"""Simulate executor loss by removing shuffle output from running jobs."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

_POLL_SECONDS = 0.01
_COOLDOWN_SECONDS = 1.0


@contextmanager
def losing_shuffles(spark):
    """Repeatedly remove all shuffle output and assert that at least one stage was retried."""
    finished = Event()
    with ThreadPoolExecutor(1) as pool:
        retry_count_future = pool.submit(
            _inject_failures_until, spark.sparkContext, finished
        )
        try:
            yield
        finally:
            finished.set()
    assert retry_count_future.result() > 0


def _inject_failures_until(context, finished):
    """Remove shuffle output until `finished` is set and return how many removals caused a retry.

    Each job is affected at most once, so no stage exhausts its attempts, even on a slow machine.
    """
    status = context.statusTracker()
    output_tracker = context._jsc.sc().env().mapOutputTracker()
    retry_count = 0
    while not finished.wait(_POLL_SECONDS):
        if not status.getActiveJobsIds():
            continue
        output_tracker.removeOutputsOnExecutor(
            context.getConf().get("spark.executor.id")
        )
        affected_job_ids = set(status.getActiveJobsIds())
        while affected_job_ids & set(status.getActiveJobsIds()) and not finished.wait(
            _POLL_SECONDS
        ):
            pass
        jobs = filter(None, map(status.getJobInfo, affected_job_ids))
        stages = filter(
            None, (status.getStageInfo(i) for job in jobs for i in job.stageIds)
        )
        if any(stage.currentAttemptId for stage in stages):
            retry_count += 1
            finished.wait(_COOLDOWN_SECONDS)
    return retry_count
