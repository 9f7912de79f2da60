"""Writers for tables and dataset splits.

Each output is a directory of part files. Writers overwrite previous Spark output, but raise
``FileExistsError`` if the path contains anything else.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from riskframe.functions.arguments import require_choice
from riskframe.functions.columns import (
    CLIENT_ID,
    LABEL,
    has_columns,
    keep,
    nullify_non_finite,
)
from riskframe.functions.expressions import column
from riskframe.operators.splits import SPLIT, SPLIT_NAMES
from riskframe.runtime import (
    map_concurrently_to_dict,
    map_concurrently,
    generate_shared_path,
)
from riskframe.sources import filesystem
from riskframe.sources.csv_files import CSV_DIALECT

log = logging.getLogger(__name__)

FILE_FORMATS = ("csv", "parquet")

# With hundreds of columns, Parquet dictionary encoding doubles the write time and saves little space.
MAX_DICTIONARY_COLUMNS = 100

# Name prefixes of the files that Spark writers create in an output directory.
_OUTPUT_PREFIXES = ("part-", ".part-", "_SUCCESS", "._SUCCESS", "_temporary")

# Path suffixes for the split tables, in the order they are passed to save_splits.
SPLIT_SUFFIXES = (
    "_train",
    "_val",
    "_test",
    "_train_target",
    "_val_target",
    "_test_target",
)


def save_table(df: DataFrame, base_path: str, file_format: str = "csv") -> str:
    """Write ``{base_path}.csv`` or the type-preserving ``{base_path}.parquet`` and return the path.

    CSV output has a header and is lossless, except that nulls, non-finite numbers and empty strings
    all become empty fields.
    """
    require_choice(file_format, FILE_FORMATS, "file format")
    path = f"{base_path}.{file_format}"
    _check_safe_to_overwrite(df.sparkSession, path)
    if file_format == "csv":
        # In single-column output, an unquoted empty field is a blank line, which would be skipped on read.
        empty_value = '""' if len(df.columns) == 1 else ""
        writer = nullify_non_finite(df).write.options(
            **CSV_DIALECT, emptyValue=empty_value, nullValue=empty_value
        )
        writer.csv(path, mode="overwrite")
    else:
        _create_parquet_writer(df).parquet(path, mode="overwrite")
    log.info("Wrote %s", path)
    return path


def _create_parquet_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.option(
        "parquet.enable.dictionary", len(df.columns) <= MAX_DICTIONARY_COLUMNS
    )


def _check_safe_to_overwrite(
    spark: SparkSession, path: str, *subdir_prefixes: str
) -> None:
    for name in filesystem.list_names(spark, path):
        if not name.startswith((*_OUTPUT_PREFIXES, *subdir_prefixes)):
            raise FileExistsError(
                f"{path} holds {name}, so it is no earlier output and will not be replaced"
            )


def load_saved_table(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table written by :func:`save_table`."""
    reader = spark.read.schema(schema)
    if path.endswith(".csv"):
        return reader.options(
            **CSV_DIALECT, multiLine=True, lineSep="\n", mode="FAILFAST"
        ).csv(path)
    return reader.parquet(path)


def save_and_reload(df: DataFrame, base_path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
    return load_saved_table(
        df.sparkSession, save_table(df, base_path, "parquet"), df.schema
    )


def save_and_reload_partitioned(
    df: DataFrame, base_path: str, partition_column: str
) -> DataFrame:
    """Like :func:`save_and_reload`, but partitioned by ``partition_column``; each partition is readable on its own."""
    path = f"{base_path}.parquet"
    _check_safe_to_overwrite(df.sparkSession, path, f"{partition_column}=")
    _create_parquet_writer(df).partitionBy(partition_column).parquet(
        path, mode="overwrite"
    )
    log.info("Wrote %s", path)
    return load_saved_table(df.sparkSession, path, df.schema)


def save_and_reload_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Run :func:`save_and_reload` on several tables concurrently, writing each under its name in ``output_dir``."""
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently_to_dict(
        spark,
        lambda name: save_and_reload(tables[name], f"{output_dir}/{name}"),
        tables,
    )


def write_output(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Save and reload ``df`` in ``output_dir``, which defaults to a new path under the shared directory."""
    return save_and_reload(
        df, f"{output_dir or generate_shared_path(df.sparkSession, name)}/{name}"
    )


def save_splits(
    splits: Sequence[DataFrame | None], base_path: str, file_format: str = "csv"
) -> list[str]:
    """Write each split with the suffix for its position, skipping ``None``, and return the paths."""
    suffixes = [
        *SPLIT_SUFFIXES,
        *(f"_part{index}" for index in range(len(SPLIT_SUFFIXES), len(splits))),
    ]
    outputs = [
        (split_df, base_path + suffix)
        for split_df, suffix in zip(splits, suffixes)
        if split_df is not None
    ]
    if not outputs:
        return []
    spark = outputs[0][0].sparkSession
    return map_concurrently(
        spark, lambda output: save_table(*output, file_format), outputs
    )


def separate_splits(
    df: DataFrame, row_id: str = CLIENT_ID, label: str = LABEL
) -> list[DataFrame]:
    """Separate a table by its ``split`` column into three feature and three target tables.

    Target tables include the ID because files do not preserve row order. They are omitted if ``df`` has no label.
    """
    splits = [df.where(column(SPLIT) == name).drop(SPLIT) for name in SPLIT_NAMES]
    if not has_columns(df, label):
        return splits
    return [split_df.drop(label) for split_df in splits] + [
        keep(split_df, [row_id, label]) for split_df in splits
    ]
