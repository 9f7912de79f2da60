"""Null-safe equi-joins that handle data skew by salting keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from riskframe.functions.arguments import require_choice
from riskframe.functions.columns import has_columns, existing_columns, require_columns
from riskframe.functions.expressions import as_json, column, quoted, struct_array
from riskframe.runtime import materialize, get_parallelism

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_BROADCAST_KEYS = 500_000
MAX_LOOKUP_ROWS = 10_000

KEY_SAMPLE_FRACTION = 0.002
ROWS_PER_LANE = 20_000
STREAM_SALT_BUCKETS = 16

JoinKey = str | list[str] | tuple[str, str]


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on shared key columns using null-safe equality, keeping only the left side's key columns."""
    aliases = {key: f"_right_key{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    left_keys: DataFrame | None = None,
    unique_right: bool = False,
) -> DataFrame:
    """Run a :func:`null_safe_join`, salting skewed keys on either side to spread them across tasks.

    Rows with a skewed key are distributed across salt buckets, and matching rows on the other side
    are replicated to every bucket. Other keys are not salted. ``left_keys`` is a cheaper DataFrame
    to sample for left-side skew, and ``unique_right`` declares that the right side has no skew. Streams
    cannot be sampled, so without ``left_keys`` every key of a stream gets ``STREAM_SALT_BUCKETS`` buckets.
    """
    require_choice(how, ("left", "inner"), "join type")
    left_keys = left if left_keys is None else left_keys
    if left_keys.isStreaming:
        salted = left.withColumn(
            "_lane", pmod(_row_hash(left), lit(STREAM_SALT_BUCKETS))
        )
        replicated = right.withColumn(
            "_lane", explode(lit(list(range(STREAM_SALT_BUCKETS))))
        )
        return null_safe_join(salted, replicated, [*keys, "_lane"], how).drop("_lane")
    key = struct(*(column(name).alias(f"k{index}") for index, name in enumerate(keys)))
    key = key.cast(left_keys.select(key).union(right.select(key)).schema[0].dataType)
    sides = {True: left_keys} | ({} if unique_right else {False: right})
    salt_buckets = _SaltBuckets(_find_skewed_keys(sides, key), key)
    if salt_buckets.is_empty:
        return null_safe_join(left, right, keys, how)
    right = salt_buckets.deal(right, is_left=False).withColumnRenamed(
        "_copied", "_matched"
    )
    joined = null_safe_join(
        salt_buckets.deal(left, is_left=True), right, [*keys, "_lane"], how
    )
    # A replicated left row always matches in at least one bucket, so drop its unmatched replicas.
    return joined.where("_matched IS NOT NULL OR NOT _copied").drop(
        "_lane", "_copied", "_matched"
    )


def _find_skewed_keys(sides: dict[bool, DataFrame], key: Column) -> DataFrame:
    """Find each skewed ``_key`` by sampling, with its larger side (``_on_left``) and bucket count (``_lanes``)."""
    samples = (
        side.select(key.alias("_key"), lit(is_left).alias("on_left")).sample(
            KEY_SAMPLE_FRACTION, seed=0
        )
        for is_left, side in sides.items()
    )
    num_buckets_expr = (
        f"INT(ceil(greatest(lefts, rights) / {ROWS_PER_LANE * KEY_SAMPLE_FRACTION}D))"
    )
    return (
        reduce(DataFrame.union, samples)
        .groupBy("_key")
        .agg(
            expr("count_if(on_left) AS lefts"), expr("count_if(NOT on_left) AS rights")
        )
        .selectExpr(
            "_key", "lefts >= rights AS _on_left", f"{num_buckets_expr} AS _lanes"
        )
        .where("_lanes > 1")
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash row values and the partition ID. Both are stable across task retries; the ID spreads duplicate rows."""
    hashable_columns = [
        name for name, data_type in df.dtypes if "map<" not in data_type
    ]
    return F.hash(spark_partition_id(), *map(column, hashable_columns))


def _collect_if_broadcastable(
    df: DataFrame, max_rows: int
) -> tuple[DataFrame | None, int]:
    """Return a collected copy of ``df`` (``None`` if too large to broadcast) and the number of rows fetched."""
    head = df.limit(max_rows + 1).toArrow()
    is_small = head.num_rows <= max_rows and head.nbytes <= MAX_BROADCAST_BYTES
    return (
        df.sparkSession.createDataFrame(head, df.schema) if is_small else None
    ), head.num_rows


class _SaltBuckets:
    """Salt bucket counts for a join's skewed keys, broadcast if small enough and otherwise materialized and joined."""

    def __init__(self, skewed_keys: DataFrame, key: Column):
        self.small, num_fetched = _collect_if_broadcastable(
            skewed_keys, MAX_BROADCAST_KEYS
        )
        self.stored = materialize(skewed_keys) if self.small is None else None
        self.is_empty, self.key = num_fetched == 0, key

    def deal(self, df: DataFrame, is_left: bool) -> DataFrame:
        """Add the salt column ``_lane`` and a ``_copied`` flag for rows replicated to every bucket of their key."""
        buckets = expr("coalesce(_lanes, 1)")
        is_replica = expr(f"_on_left <=> {not is_left}")
        salts = when(is_replica, sequence(lit(0), buckets - 1)).otherwise(
            array(pmod("_draw", buckets))
        )
        with_counts = self._with_counts(df.withColumn("_draw", _row_hash(df)))
        return with_counts.select(
            *map(column, df.columns),
            is_replica.alias("_copied"),
            explode(salts).alias("_lane"),
        )

    def _with_counts(self, df: DataFrame) -> DataFrame:
        keys_match = self.key == column("_key")
        if self.stored is None:
            return df.join(broadcast(self.small), keys_match, "left")
        # Salt this lookup too, replicating the bucket counts so a skewed key is not shuffled to a single task.
        num_replicas = get_parallelism(df.sparkSession)
        replicated = self.stored.withColumn(
            "_place", explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return df.join(
            replicated,
            keys_match & (pmod("_draw", lit(num_replicas)) == column("_place")),
            "left",
        )


class LookupTable:
    """A lookup table for inner joins with one row per key, such as totals per model or per class.

    Uses a broadcast join if the table is small enough and a skew-safe join otherwise. With no
    join keys, its single row is added as literal columns.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        collected, _ = _collect_if_broadcastable(table, MAX_LOOKUP_ROWS)
        self.is_small = collected is not None
        self.table = collected if self.is_small else table
        self.keys = list(keys)

    def join(self, df: DataFrame) -> DataFrame:
        """Add the lookup columns to a batch or streaming DataFrame, dropping rows with no matching key."""
        if not self.keys:
            struct_df = self.table.select(struct("*").alias("row"))
            json_rows = [
                row[0] for row in struct_df.select(as_json(column("row"))).head(1)
            ]
            return df.select(
                "*", inline(struct_array(json_rows, struct_df.schema[0].dataType))
            )
        if self.is_small:
            return null_safe_join(df, broadcast(self.table), self.keys, "inner")
        return skew_safe_join(df, self.table, self.keys, "inner", unique_right=True)


def expand_grid(
    rows: DataFrame, options: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Cross join ``rows`` and ``options`` within each key, for reports that must include empty cells.

    Rows are salted and options are replicated to every bucket to balance the output across tasks.
    """
    num_buckets = get_parallelism(rows.sparkSession)
    salted = rows.withColumn(
        "_lane", pmod(F.hash(*map(column, rows.columns)), lit(num_buckets))
    )
    replicated = options.withColumn(
        "_lane", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return (
        salted.repartition(num_buckets, *keys, "_lane")
        .join(replicated, [*keys, "_lane"])
        .drop("_lane")
    )


def merge_tables(
    main: DataFrame,
    others: Sequence[DataFrame],
    keys: Sequence[JoinKey],
    suffixes: tuple[str, str] = ("_main", "_secondary"),
) -> DataFrame:
    """Left-join each of ``others`` onto ``main`` in order, using the corresponding join key in ``keys``.

    A join key is a column name, a list of names, or a ``(main name, other name)`` tuple, in which case
    the output uses the main name. Joins are null-safe, duplicate keys multiply rows, and non-key
    columns present on both sides are renamed with ``suffixes``.
    """
    merged = main
    for other, key in zip(others, keys, strict=True):
        if isinstance(key, tuple):
            key, other_key = key
            require_columns(other, [other_key], "The table to merge")
            other = other.withColumnRenamed(other_key, key)
        on = [key] if isinstance(key, str) else key
        require_columns(merged, on, "The main table")
        require_columns(other, on, "The table to merge")
        overlap = [
            name
            for name in existing_columns(merged, other.columns)
            if name not in existing_columns(merged, on)
        ]
        left, right = (
            side.withColumnsRenamed({name: name + suffix for name in overlap})
            for side, suffix in zip((merged, other), suffixes, strict=True)
        )
        merged = skew_safe_join(
            left, right, on, left_keys=main if has_columns(main, *on) else None
        )
    return merged
