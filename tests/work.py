"""Test helpers for tracking Spark jobs and counting file scans in query plans."""

from contextlib import contextmanager
from uuid import uuid4


@contextmanager
def jobs_run(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    context = spark.sparkContext
    group_id = uuid4().hex
    job_ids = []
    context.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += context.statusTracker().getJobIdsForGroup(group_id)


def count_file_scans(df):
    """Count the file scans in the DataFrame's optimized plan, excluding reads of cached data."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        leaves.apply(i).nodeName() == "LogicalRelation" for i in range(leaves.size())
    )
