"""Readers for Parquet tables in a data directory, each a file or directory named ``{table}.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.examples import Examples
from riskframe.runtime import map_concurrently_to_dict, get_parallelism
from riskframe.sources import filesystem

FEATURE_PREFIX = "x_"

# Bytes per partition. Smaller inputs do not justify a task; larger ones have enough row groups for Spark to split.
MIN_SPREAD_BYTES, MAX_SPREAD_BYTES = 2**19, 2**27


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and repartition it if it has only a few small files, for work that costs far more than a shuffle."""
    df = read_table(spark, data_dir, name)
    parallelism = get_parallelism(spark)
    files = df.inputFiles()
    if len(files) >= parallelism:
        return df
    total_bytes = sum(filesystem.size(spark, path) for path in files)
    num_partitions = min(parallelism, total_bytes // MIN_SPREAD_BYTES)
    return (
        df.repartition(num_partitions)
        if len(files) < num_partitions and total_bytes < parallelism * MAX_SPREAD_BYTES
        else df
    )


def read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read several tables concurrently and return them keyed by name."""
    return map_concurrently_to_dict(
        spark, lambda name: read_table(spark, data_dir, name), names
    )


def read_feature_matrix(spark: SparkSession, data_dir: str) -> Examples:
    """Read the complete rows of ``feature_matrix``, using its ``x_`` columns as features."""
    df = read_table(spark, data_dir, "feature_matrix")
    return Examples.complete(
        df, [name for name in df.columns if name.startswith(FEATURE_PREFIX)]
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str, batch_bytes: int = 2**38
) -> DataFrame:
    """Read a table's existing and new files as a stream, limiting each micro-batch to ``batch_bytes``."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # Use a glob pattern so that the path can match either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
