"""What running on a cluster relies on: shared storage, self-contained tasks and plans that spread work."""

import gc
import os
import re
import subprocess
import sys
import time
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException

from riskframe.operators.sampling import geometry
from riskframe.plans import cleaning, evaluation, features
from riskframe.runtime import (
    cached,
    compilable_code,
    map_concurrently,
    materialize,
    generate_shared_path,
    shared_root,
    register_pickle_by_value,
)
from tests.plans import get_query_plan


def test_a_cluster_without_a_shared_folder_is_refused():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_folders_are_new_and_shared(spark):
    first = generate_shared_path(spark, "trial")
    second = generate_shared_path(spark, "trial")
    assert first != second
    assert first.startswith(shared_root(spark))


def test_workers_of_the_test_session_cannot_import_the_library(spark):
    def needs_library(batches):
        yield from batches if shared_root else []

    with pytest.raises(PythonException, match="riskframe"):
        spark.range(1, numPartitions=1).mapInArrow(needs_library, "id bigint").collect()


def test_task_code_runs_without_the_library_only_because_it_is_shipped(tmp_path):
    def run_elsewhere():
        task = cloudpickle.dumps(
            (geometry.nearest, np.zeros((1, 1)), np.ones(1), np.ones((1, 1)), 1)
        )
        script = "import pickle, sys; find, *given = pickle.load(sys.stdin.buffer); find(*given)"
        return subprocess.run(
            [sys.executable, "-I", "-c", script],
            input=task,
            cwd=tmp_path,
            capture_output=True,
        )

    assert run_elsewhere().returncode == 0
    cloudpickle.unregister_pickle_by_value(geometry)
    try:
        assert b"No module named 'riskframe'" in run_elsewhere().stderr
    finally:
        register_pickle_by_value(geometry.__name__)


def test_a_checkpoint_is_released_with_its_table(spark):
    shared_root(spark)
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(os.listdir(folder))
    table = materialize(spark.range(5))
    (stored,) = set(os.listdir(folder)) - before
    del table
    deadline = time.monotonic() + 60
    while (folder / stored).exists() and time.monotonic() < deadline:
        spark.range(1).count()
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)
    assert not (folder / stored).exists()


def test_caching_leaves_the_callers_own_cache_alone(spark):
    table = spark.range(7)
    with cached(table):
        with cached(table):
            pass
        assert table.storageLevel.useMemory
    assert not table.storageLevel.useMemory


def test_concurrent_jobs_keep_their_order(spark):
    assert map_concurrently(
        spark, lambda rows: spark.range(rows).count(), [3, 1, 2]
    ) == [3, 1, 2]


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize(
    "job", [features.single_series_lags, features.payment_lags, evaluation.roc_curve]
)
def test_windows_over_rows_run_in_slices(spark, data_dir, job):
    plan = get_query_plan(job(spark, data_dir))
    windows = [line for line in plan.splitlines() if " Window [" in line]
    assert windows and all("_slice" in line for line in windows)
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|EvalPython", plan)


def test_a_fitted_step_is_a_projection_of_the_columns_it_needs(spark, data_dir):
    plan = get_query_plan(cleaning.scale_robust(spark, data_dir).select("days_credit"))
    assert "Exchange" not in plan
    assert "ReadSchema: struct<days_credit:double>" in plan


def test_a_two_level_rollup_shuffles_only_partial_aggregates(spark, data_dir):
    lines = get_query_plan(features.pos_client_features(spark, data_dir)).splitlines()
    feeding = [
        lines[index + 1] for index, line in enumerate(lines) if "Exchange" in line
    ]
    assert len(feeding) == 2 and all("partial_" in line for line in feeding)


def test_the_limit_on_generated_methods_is_only_lent_to_a_session_without_one(spark):
    session = spark.newSession()
    limit = "spark.sql.codegen.hugeMethodLimit"
    session.conf.unset(limit)
    with compilable_code(session):
        assert session.conf.get(limit) == "8000"
    assert session.conf.get(limit) == "65535"
    session.conf.set(limit, 20_000)
    with compilable_code(session):
        assert session.conf.get(limit) == "20000"
    assert session.conf.get(limit) == "20000"
