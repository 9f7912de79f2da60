"""Pairwise comparison within buckets of any size, using tiles of bounded size.

A bucket within capacity is a single tile. Larger buckets are hash-partitioned into blocks, and each pair of blocks
is a tile. Members of the same *clique* need no comparison, so the blocks of a bucket's largest clique are never
paired with each other: a bucket dominated by one huge group of near-duplicates takes linear work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.llm.frames import attach
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

TILE_KEYS = ("low_block", "high_block")

Group = dict[str, np.ndarray]


def deal_into_tiles(
    members: DataFrame, bucket: Sequence[str], capacity: int, weight: str = "1"
) -> DataFrame:
    """Replicate each row to the tiles it belongs to. Rows need the ``bucket`` columns, ``node`` and ``clique``.

    Adds the ``TILE_KEYS`` columns and ``block``. The SQL expression ``weight`` sums to about ``capacity`` per block.
    """
    oversized_buckets_df = (
        members.groupBy(*bucket, "clique")
        .agg(expr(f"sum({weight}) AS load"))
        .groupBy(*bucket)
        .agg(
            expr("sum(load) AS total"),
            expr("max(load) AS inside"),
            expr("max_by(clique, load) AS largest"),
        )
        .where(f"total > {capacity}")
        .selectExpr(
            *bucket,
            "largest",
            f"ceil((total - inside) / {capacity}) AS outer_blocks",
            f"ceil(inside / {capacity}) AS inner_blocks",
        )
    )
    inner_block = "outer_blocks + pmod(hash(node), inner_blocks)"
    outer_block = "pmod(hash(node), outer_blocks)"
    partner_count = "IF(clique = largest, outer_blocks, outer_blocks + inner_blocks)"
    return (
        attach(members, oversized_buckets_df, bucket)
        .where("outer_blocks IS DISTINCT FROM 0")
        .selectExpr(
            *members.columns,
            f"coalesce(IF(clique = largest, {inner_block}, {outer_block}), 0) AS block",
            f"explode(sequence(0, BIGINT(coalesce({partner_count}, 1)) - 1)) AS partner",
        )
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("partner")
    )


def tile_pairs(tile: Group) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a mask that selects each cross-clique pair once."""
    low = tile["low_block"][0]
    high = tile["high_block"][0]
    left = np.flatnonzero(tile["block"] == low)
    right = np.flatnonzero(tile["block"] == high)
    pair_mask = tile["clique"][left, None] != tile["clique"][right]
    return (
        left,
        right,
        pair_mask & (left[:, None] < right) if low == high else pair_mask,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[Group], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each group of at least two rows, passed as NumPy columns, and return the resulting rows.

    Keys must be numeric and group sizes bounded. Each Arrow batch holds many groups, which is far
    cheaper than ``applyInArrow`` when groups are small.
    """
    map_partition = partial(
        _apply_to_groups,
        list(keys),
        kernel,
        to_arrow_schema(StructType.fromDDL(schema)),
    )
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(map_partition, schema)
    )


def _apply_to_groups(
    keys: list[str],
    kernel: Callable[[Group], Iterable[tuple]],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def apply_kernel(
        columns: Group, offsets: Sequence[int]
    ) -> Iterator[pa.RecordBatch]:
        spans = (
            slice(start, end) for start, end in pairwise(offsets) if end - start > 1
        )
        rows = [
            row
            for span in spans
            for row in kernel({name: values[span] for name, values in columns.items()})
        ]
        if rows:
            yield pa.record_batch(
                [
                    pa.array(*values_and_type)
                    for values_and_type in zip(zip(*rows), schema.types)
                ],
                schema=schema,
            )

    pending_group: Group = {}
    for batch in batches:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.column_names
        }
        columns |= {
            name: np.concatenate([values, columns[name]])
            for name, values in pending_group.items()
        }
        key_changed = np.any(
            [columns[key][1:] != columns[key][:-1] for key in keys], axis=0
        )
        group_starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        yield from apply_kernel(columns, group_starts)
        pending_group = {
            name: values[group_starts[-1] :].copy() for name, values in columns.items()
        }
    if pending_group:
        yield from apply_kernel(pending_group, [0, len(pending_group[keys[0]])])
