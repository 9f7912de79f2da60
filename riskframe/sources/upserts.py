"""A keyed Parquet table that supports named, idempotent upserts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from riskframe.functions.expressions import column
from riskframe.operators.joins import skew_safe_join
from riskframe.runtime import generate_unique_name
from riskframe.sources import filesystem

_VERSION_COLUMN = "_version"
_BUCKET_COLUMN = "key_bucket"


class _Commit(NamedTuple):
    folder: str
    has_snapshot: bool
    name: str


class UpsertTable:
    """A merge-on-read table that supports one writer at a time.

    Each upsert writes only its own rows to a new folder, then writes a commit marker to make them
    visible. Readers resolve the latest row per key. A write that fails before the marker leaves the
    table unchanged. Every ``snapshot_every``-th upsert also writes a full snapshot, after which
    older data folders are no longer read and may be deleted by the owner's retention policy.

    If ``buckets`` is set, rows are partitioned by a hash of the first key column, and key lookups
    scan only the matching buckets. The bucket count must never change for an existing table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 20,
        buckets: int | None = None,
    ):
        self.path = path
        self._spark = spark
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._buckets = buckets
        self._schema: StructType | None = None

    def upsert_names(self) -> list[str]:
        """Return the names of committed upserts, oldest first."""
        return [commit.name for commit in self._commits()]

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to the full or partial keys in ``only``."""
        active_folders = self._live(self._commits())
        if not active_folders:
            raise FileNotFoundError(f"Nothing has been stored in {self.path}")
        if only is None:
            df = self._rows_in(active_folders)
        else:
            candidates_df = self._rows_in(active_folders, self._buckets_of(only))
            df = skew_safe_join(
                candidates_df, only.distinct(), only.columns, "inner", unique_right=True
            )
        return (self._newest(df) if len(active_folders) > 1 else df).drop(
            _VERSION_COLUMN
        )

    def written_by(self, name: str) -> DataFrame:
        """Return the rows written by the named upsert."""
        return self._rows_in(
            [commit.folder for commit in self._commits() if commit.name == name]
        ).drop(_VERSION_COLUMN)

    def upsert(self, df: DataFrame, name: str) -> bool:
        """Insert or replace rows by key. Return False without writing if ``name`` is already committed."""
        commits = self._commits()
        if any(commit.name == name for commit in commits):
            return False
        active_folders = self._live(commits)
        folder = generate_unique_name("changes")
        df = df.withColumn(_VERSION_COLUMN, lit(len(commits)))
        self._schema = df.schema
        self._write(df, folder)
        if snapshot_due := len(active_folders) >= self._snapshot_every:
            self._write(
                self._newest(self._rows_in([*active_folders, folder])),
                f"{folder}-snapshot",
            )
        marker_path = f"{self.path}/commits/{len(commits):010d}.{folder}.{snapshot_due:d}.{quote(name, safe='')}"
        filesystem.write_json(self._spark, marker_path, {"name": name})
        return True

    def _commits(self) -> list[_Commit]:
        markers = filesystem.list_names(self._spark, f"{self.path}/commits")
        fields = (marker.split(".", 3) for marker in markers if marker[0].isdigit())
        return [
            _Commit(folder, snapshot == "1", unquote(name))
            for _, folder, snapshot, name in fields
        ]

    @staticmethod
    def _live(commits: Sequence[_Commit]) -> list[str]:
        """Return the active data folders: the latest snapshot, if any, and all later changes."""
        folders = []
        for commit in commits:
            folders = (
                [f"{commit.folder}-snapshot"]
                if commit.has_snapshot
                else [*folders, commit.folder]
            )
        return folders

    @property
    def _bucket(self) -> Column:
        return pmod(xxhash64(column(self._keys[0]).cast("string")), lit(self._buckets))

    def _buckets_of(self, only: DataFrame) -> set[str] | None:
        if not self._buckets or self._keys[0] not in only.columns:
            return None
        return {
            f"{_BUCKET_COLUMN}={row[0]}"
            for row in only.select(self._bucket).distinct().collect()
        }

    def _write(self, df: DataFrame, folder: str) -> None:
        path = f"{self.path}/data/{folder}"
        writer = df.write
        if self._buckets:
            writer = (
                df.withColumn(_BUCKET_COLUMN, self._bucket)
                .hint("rebalance", _BUCKET_COLUMN)
                .write.partitionBy(_BUCKET_COLUMN)
            )
        writer.parquet(path)
        # Store the schema separately: an empty partitioned write leaves no file to infer it from.
        filesystem.write_json(
            self._spark, f"{path}/_schema.json", df.schema.jsonValue()
        )

    def _rows_in(
        self, folders: Sequence[str], buckets: set[str] | None = None
    ) -> DataFrame:
        paths = [f"{self.path}/data/{folder}" for folder in folders]
        if self._schema is None:
            self._schema = StructType.fromJson(
                filesystem.read_json(self._spark, f"{paths[-1]}/_schema.json")
            )
        if buckets is not None and len(buckets) < self._buckets:
            entries = (
                (path, name)
                for path in paths
                for name in filesystem.list_names(self._spark, path)
            )
            paths = [f"{path}/{name}" for path, name in entries if name in buckets]
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*map(column, self._keys)).orderBy(
            desc(_VERSION_COLUMN)
        )
        return (
            df.withColumn("_age", row_number().over(version_window))
            .where("_age = 1")
            .drop("_age")
        )
