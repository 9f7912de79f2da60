"""Split an ordered table into consecutive segments of exact sizes without shuffling it.

Splits, folds and undersampling all need "the first k rows in some order". Only the sort keys at the
boundaries are collected; comparing each row with them is a projection that adds no shuffle to later steps.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, row_number, when

from riskframe.functions.expressions import as_json, column
from riskframe.operators.ordering import RANGE_PARTITION_ID, PartitionedOrdering


def deal(
    df: DataFrame,
    order_by: Sequence[str],
    segments: Sequence[tuple[object, int]],
    output_column: str,
) -> DataFrame:
    """Label consecutive segments of rows, given as ``(label, size)`` pairs, in ``output_column``.

    The ``order_by`` SQL expressions must sort the rows without ties, and the sizes must sum to the row count.
    """
    segments = [segment for segment in segments if segment[1] > 0] or segments[:1]
    *split_positions, row_count = accumulate(size for _, size in segments)
    labels = [lit(label) for label, _ in segments]
    if not split_positions:
        return df.withColumn(output_column, labels[0])
    ordering = PartitionedOrdering.sample(df, order_by, rows=row_count)
    bounds = (
        ordering.key_array([key])[0]
        for key in _keys_at(ordering, df, split_positions, row_count)
    )
    cases = (
        when(expr(ordering.sort_key) < bound, label)
        for bound, label in zip(bounds, labels, strict=False)
    )
    return df.withColumn(output_column, coalesce(*cases, labels[-1]))


def _keys_at(
    ordering: PartitionedOrdering,
    df: DataFrame,
    positions: Sequence[int],
    row_count: int,
) -> list[str]:
    """Fetch the serialized sort keys at 0-based positions, sorting only the range partitions that contain them."""
    partitioned_df = ordering.slice(df)
    sizes = (
        sorted(partitioned_df.groupBy(RANGE_PARTITION_ID).count().collect())
        if ordering.boundaries
        else [(0, row_count)]
    )
    offsets = [0, *accumulate(size for _, size in sizes)]
    locations = []
    for position in positions:
        index = bisect_right(offsets, position) - 1
        locations.append((sizes[index][0], position - offsets[index] + 1))
    keys_df = (
        partitioned_df.where(
            column(RANGE_PARTITION_ID).isin(
                [partition_id for partition_id, _ in locations]
            )
        )
        .select(
            RANGE_PARTITION_ID,
            row_number().over(ordering.within_slice).alias("rank"),
            expr(ordering.sort_key).alias("key"),
        )
        .where(column("rank").isin([rank for _, rank in locations]))
        .withColumn("key", as_json(column("key")))
    )
    keys = {(partition_id, rank): key for partition_id, rank, key in keys_df.collect()}
    return [keys[location] for location in locations]
