"""Helpers for collecting Spark stage and shuffle metrics."""

import uuid


def run_with_stage_metrics(spark, action):
    """Call `action` and return its result along with the metrics of each stage it ran."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    return result, [
        status_store.lastStageAttempt(i)
        for i in {i for job in jobs for i in job.stageIds}
    ]


def measure_shuffle_records(spark, action):
    result, stages = run_with_stage_metrics(spark, action)
    return result, sum(stage.shuffleWriteRecords() for stage in stages)
