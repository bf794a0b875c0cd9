from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import corpus_pipeline
from tests.compare import assert_rows, collect_sorted_rows


@contextmanager
def losing_shuffle_output(spark, jobs_between_losses):
    """Simulate executor loss by unregistering all shuffle output, skipping `jobs_between_losses` jobs after each loss."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = Event()

    def inject_shuffle_losses():
        skip_through_job_id = -1
        while not stop_event.wait(0.01):
            active_job_ids = status_tracker.getActiveJobsIds()
            if active_job_ids and min(active_job_ids) > skip_through_job_id:
                map_output_tracker.removeOutputsOnHost(
                    spark._jsc.env().blockManager().blockManagerId().host()
                )
                skip_through_job_id = max(active_job_ids) + jobs_between_losses

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_losses)
        try:
            yield
        finally:
            stop_event.set()
    future.result()


def count_failed_tasks(spark, job_group):
    status_tracker = spark.sparkContext.statusTracker()
    status_store = spark._jsc.sc().statusStore()
    return sum(
        status_store.job(job_id).numFailedTasks()
        for job_id in status_tracker.getJobIdsForGroup(job_group)
    )


def test_pipeline_produces_same_shards_after_shuffle_output_loss(spark, small_portal):
    expected = collect_sorted_rows(corpus_pipeline.run(spark, small_portal))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "disturbed")
    try:
        with losing_shuffle_output(spark, jobs_between_losses=1):
            recovered = corpus_pipeline.run(spark, small_portal)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert count_failed_tasks(spark, "disturbed") > 0
    assert_rows(recovered, expected)
