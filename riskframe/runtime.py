"""Spark session utilities for shared scratch space, checkpointing and concurrency."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
MIN_REPARTITION_ROWS = 5000
MAX_REPARTITION_ROWS = 2_000_000

_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

# These do not affect results. They clean up unused checkpoints and speed up wide tables and tree ensembles.
RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
    _HUGE_METHOD_LIMIT_KEY: 8000,  # The JVM does not JIT-compile larger methods.
    "spark.sql.codegen.cache.maxEntries": 1000,
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
}


def create_local_session(
    cores: int = 8, memory: str = "8g", **settings: object
) -> SparkSession:
    """Start a local SparkSession for development and tests. On a cluster, supply your own session."""
    defaults = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("riskframe")
    return builder.config(map=RECOMMENDED_SETTINGS | defaults | settings).getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which all executors can reach.

    A local session without that setting gets a temporary folder. A cluster session without it is
    refused, because a folder on one machine would be lost with that machine.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder shared by the whole cluster"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskframe-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def generate_unique_name(prefix: str) -> str:
    """Append a UTC timestamp and random suffix to ``prefix``, for outputs that are versioned, not overwritten."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def generate_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_root(spark)}/riskframe/{generate_unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss.

    With ``RECOMMENDED_SETTINGS``, Spark deletes the files once the result is no longer referenced.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the ``with`` block. An already persisted DataFrame is left as is."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def compilable_code(spark: SparkSession) -> Iterator[None]:
    """Limit codegen method size within the ``with`` block so the JVM can JIT-compile code for wide rows.

    A limit already set on the session is left unchanged.
    """
    if spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None) is not None:
        yield
        return
    spark.conf.set(_HUGE_METHOD_LIMIT_KEY, RECOMMENDED_SETTINGS[_HUGE_METHOD_LIMIT_KEY])
    try:
        yield
    finally:
        spark.conf.unset(_HUGE_METHOD_LIMIT_KEY)


def get_parallelism(spark: SparkSession) -> int:
    """Return the session's default parallelism."""
    return spark.sparkContext.defaultParallelism


def spread(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition a DataFrame of known size across the cores, ahead of work that costs far more than a shuffle.

    Skips tiny DataFrames, which do not benefit, and huge ones, which already have more partitions than cores.
    """
    num_partitions = min(
        get_parallelism(df.sparkSession), row_count // MIN_REPARTITION_ROWS
    )
    return (
        df.repartition(num_partitions)
        if 1 < num_partitions and row_count < num_partitions * MAX_REPARTITION_ROWS
        else df
    )


def map_concurrently(
    spark: SparkSession, function: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``function`` to independent items in a thread pool so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(function), item)
            for item in items
        ]
        return [future.result() for future in futures]


def map_concurrently_to_dict(
    spark: SparkSession, function: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Like :func:`map_concurrently`, but return the results keyed by item."""
    return dict(zip(items, map_concurrently(spark, function, items), strict=True))


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small collection of driver-side rows, such as per-column statistics."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
