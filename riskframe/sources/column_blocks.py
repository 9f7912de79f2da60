"""Vertically partitioned storage for tables too wide for a single Spark plan or Parquet file.

The table directory contains an index, ``columns.parquet``, that maps each column ``name`` to its ``block``. Each
block is a regular table, such as ``block-00000.parquet``, with the same key columns and one row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskframe.functions.columns import keep
from riskframe.operators.joins import null_safe_join
from riskframe.runtime import map_concurrently
from riskframe.sources import filesystem
from riskframe.sources.sinks import save_and_reload


@dataclass(frozen=True)
class ColumnBlocks:
    """A table stored as ``block_count`` column blocks, each containing the ``keys`` columns for all rows."""

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    block_count: int

    @classmethod
    def write(
        cls,
        folder: str,
        keys: Sequence[str],
        index_df: DataFrame,
        build_block: Callable[[int, list[Row]], DataFrame],
    ) -> ColumnBlocks:
        """Write the column index and each block, which ``build_block`` creates from the block ID and its index rows.

        The index has a ``name``, ``block`` and ``place`` (position) per column, and is collected one block at a time.
        Any existing table in ``folder`` is overwritten; its surplus blocks stay on disk but are no longer referenced.
        """
        index_df = save_and_reload(index_df, f"{folder}/columns")
        table = cls(
            index_df.sparkSession,
            folder,
            list(keys),
            (index_df.agg(F.max("block")).first()[0] or 0) + 1,
        )

        def write_block(block_id: int) -> None:
            index_rows = sorted(
                index_df.where(f"block = {block_id}").collect(),
                key=lambda row: row.place,
            )
            save_and_reload(
                build_block(block_id, index_rows), table._base_path(block_id)
            )

        map_concurrently(table.spark, write_block, range(table.block_count))
        filesystem.write_json(
            table.spark,
            f"{folder}/table.json",
            {"keys": keys, "block_count": table.block_count},
        )
        return table

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> ColumnBlocks:
        """Open a saved table; raise ``FileNotFoundError`` if no write to ``folder`` has completed."""
        return cls(spark, folder, **filesystem.read_json(spark, f"{folder}/table.json"))

    @property
    def columns(self) -> DataFrame:
        """The column index, with one row per non-key column."""
        return self.spark.read.parquet(f"{self.folder}/columns.parquet")

    def block(self, block_id: int) -> DataFrame:
        """Read one column block, including the key columns."""
        if not 0 <= block_id < self.block_count:
            raise ValueError(
                f"{self.folder} has the blocks 0 to {self.block_count - 1}, not {block_id}"
            )
        return self.spark.read.parquet(f"{self._base_path(block_id)}.parquet")

    def select(self, names: Sequence[str]) -> DataFrame:
        """Select the keys and the given columns by exact name, reading and joining only the required blocks."""
        block_by_column = dict(
            map(
                tuple,
                self.columns.where(col("name").isin(list(names)))
                .select("name", "block")
                .collect(),
            )
        )
        if missing := [name for name in names if name not in block_by_column]:
            raise ValueError(f"{self.folder} lacks the columns {missing}")
        block_dfs = (
            keep(
                self.block(block_id),
                [
                    *self.keys,
                    *(
                        name
                        for name, column_block in block_by_column.items()
                        if column_block == block_id
                    ),
                ],
            )
            for block_id in sorted(set(block_by_column.values())) or [0]
        )
        joined_df = reduce(
            lambda left, right: null_safe_join(left, right, self.keys, "inner"),
            block_dfs,
        )
        return keep(joined_df, [*self.keys, *names])

    def _base_path(self, block_id: int) -> str:
        return f"{self.folder}/block-{block_id:05}"
