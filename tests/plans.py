"""Test helpers for inspecting query plans and counting Spark jobs."""

import contextlib
import io
import uuid


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def count_spark_jobs(spark, action):
    """Run `action` and return the number of Spark jobs it triggers across all of its threads."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))
