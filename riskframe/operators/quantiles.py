"""Exact quantiles without collecting a column or group onto a single node.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory, and
``percentile_approx`` is inexact and does not interpolate. These functions interpolate linearly at
position p * (n - 1) among the n sorted finite values.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from riskframe.functions.arguments import as_fraction
from riskframe.functions.columns import stack_cells, nullify_non_finite
from riskframe.functions.expressions import (
    array_of,
    column,
    finite_number,
    aliased_columns,
    quoted,
)
from riskframe.operators.ordering import PartitionedOrdering, compute_cumulative_counts
from riskframe.runtime import create_local_dataframe

BUCKETS_PER_PASS = 1024

# Monotonic in the value and needs no column statistics. Buckets are about 3% wide and cover both signs.
_LOGARITHMIC_BUCKET = (
    "IF(value = 0, 0D, signum(value) * floor(32 * (ln(abs(value)) + 750)))"
)
_LINEAR_BUCKET = f"IF(size <= {BUCKETS_PER_PASS}, value, floor((value - low) / (high - low) * {BUCKETS_PER_PASS}))"


class _ValueRange(NamedTuple):
    """A column's range from ``low`` to ``high``, containing ``size`` values and preceded by ``below`` smaller ones."""

    column_index: int
    low: float
    high: float
    size: int
    below: int


class Quantiles(NamedTuple):
    """A column's finite value count and its quantiles, in the requested order."""

    count: int
    values: list[float]


class OrderStatistics(NamedTuple):
    """A column's finite value ``count``, total number of ``rows``, and selected ``values`` by zero-based rank."""

    count: int
    rows: int
    values: Mapping[int, float]

    def knows(self, probabilities: Sequence[float]) -> bool:
        """Return whether all ranks required for these quantiles are available."""
        return (
            not self.count
            or get_bounding_ranks(probabilities, self.count) <= self.values.keys()
        )

    def quantiles(self, probabilities: Sequence[float]) -> list[float]:
        """Compute each quantile by linear interpolation between the values at its bounding ranks."""
        positions = [
            p * (self.count - 1) for p in _validate_probabilities(probabilities)
        ]
        bounds = (
            (self.values[math.floor(position)], self.values[math.ceil(position)])
            for position in positions
        )
        return [
            low + float(position % 1) * (high - low)
            for position, (low, high) in zip(positions, bounds)
        ]


def get_bounding_ranks(probabilities: Sequence[float], count: int) -> set[int]:
    """Return the floor and ceiling ranks of each quantile among ``count`` values."""
    return {
        round_fn(p * (count - 1))
        for p in _validate_probabilities(probabilities)
        for round_fn in (math.floor, math.ceil)
    }


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, Quantiles]:
    """Compute quantiles of all columns via :func:`compute_order_statistics`, omitting those with no finite values."""
    fractions = _validate_probabilities(probabilities)
    column_stats = compute_order_statistics(
        df, columns, lambda count, _: get_bounding_ranks(fractions, count), rank_error
    )
    return {
        name: Quantiles(stats.count, stats.quantiles(fractions))
        for name, stats in column_stats.items()
        if stats.count
    }


def compute_order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    get_ranks: Callable[[int, int], Iterable[int]],
    rank_error: float = 0.0,
) -> dict[str, OrderStatistics]:
    """Compute each column's minimum, maximum and values at ``get_ranks(finite_count, row_count)``.

    The data is never sorted. The first scan builds a coarse histogram, and each later scan refines
    the buckets containing a requested rank about 1000x, until each holds one distinct value. This
    takes two scans for small tables and about four for a trillion rows. With ``rank_error``,
    refinement stops once a bucket holds at most that fraction of the column's finite values.
    """
    if not columns:
        return {}
    values_df = nullify_non_finite(stack_cells(df, columns), ["value"])
    row_count, counts, ranges, values_by_rank = (
        0,
        [0] * len(columns),
        {},
        [{} for _ in columns],
    )
    for index, buckets in _collect_histograms(
        values_df, "column_index", _LOGARITHMIC_BUCKET
    ).items():
        histogram = buckets.dropna()
        row_count, counts[index] = int(buckets["size"].sum()), int(
            histogram["size"].sum()
        )
        if counts[index]:
            values_by_rank[index] = {
                0: float(histogram["low"].min()),
                counts[index] - 1: float(histogram["high"].max()),
            }
        for rank in get_ranks(counts[index], row_count):
            if 0 < rank < counts[index] - 1:
                ranges[index, rank] = _find_range_for_rank(
                    rank, histogram, index, below=0
                )

    def needs_refinement(value_range: _ValueRange) -> bool:
        return (
            value_range.low < value_range.high
            and value_range.size > rank_error * counts[value_range.column_index]
        )

    while pending_ranges := sorted(set(filter(needs_refinement, ranges.values()))):
        refined_histograms = _refine_ranges(df, columns, pending_ranges)
        for (index, rank), value_range in ranges.items():
            if value_range in refined_histograms:
                ranges[index, rank] = _find_range_for_rank(
                    rank, refined_histograms[value_range], index, value_range.below
                )

    for (index, rank), value_range in ranges.items():
        values_by_rank[index][rank] = value_range.low
    return {
        name: OrderStatistics(counts[index], row_count, values_by_rank[index])
        for index, name in enumerate(columns)
    }


def _refine_ranges(
    df: DataFrame, columns: Sequence[str], ranges: Sequence[_ValueRange]
) -> dict[_ValueRange, pd.DataFrame]:
    """Build a finer histogram for each range (at most two ranges per quantile), reading only the required columns."""
    positions = {
        index: position
        for position, index in enumerate(dict.fromkeys(r.column_index for r in ranges))
    }
    values_df = stack_cells(df, [columns[index] for index in positions])
    ranges_df = create_local_dataframe(
        df.sparkSession,
        [
            (range_id, positions[value_range.column_index], *value_range[1:4])
            for range_id, value_range in enumerate(ranges)
        ],
        "range int, column_index int, low double, high double, size bigint",
    )
    in_range_df = values_df.join(broadcast(ranges_df), "column_index").where(
        "value BETWEEN low AND high"
    )
    histograms = _collect_histograms(in_range_df, "range", _LINEAR_BUCKET)
    return {
        value_range: histograms[range_id] for range_id, value_range in enumerate(ranges)
    }


def _collect_histograms(
    values: DataFrame, group_column: str, bucket_expr: str
) -> dict[int, pd.DataFrame]:
    histogram_df = values.groupBy(group_column, expr(bucket_expr).alias("bucket")).agg(
        *aliased_columns(
            {"low": "min(value)", "high": "max(value)", "size": "count(1)"}
        )
    )
    buckets = histogram_df.drop("bucket").toArrow().to_pandas().sort_values("low")
    return {
        int(group_id): histogram
        for group_id, histogram in buckets.groupby(group_column)
    }


def _find_range_for_rank(
    rank: int, histogram: pd.DataFrame, column_index: int, below: int
) -> _ValueRange:
    cumulative_counts = below + histogram["size"].to_numpy().cumsum()
    bucket_index = int(cumulative_counts.searchsorted(rank, side="right"))
    low, high, size = (
        histogram[field].iat[bucket_index].item() for field in ("low", "high", "size")
    )
    return _ValueRange(
        column_index, low, high, size, int(cumulative_counts[bucket_index]) - size
    )


def grouped_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probabilities: Sequence[float | Fraction],
) -> DataFrame:
    """Return ``value_count`` and a ``quantiles`` array for each group that has finite values.

    Scales to any number and size of groups, since large groups are range-partitioned for ranking.
    """
    values_df = df.selectExpr(*map(quoted, groups), f"{finite_number(value)} AS _value")
    values_df = values_df.where("_value IS NOT NULL")
    ordering = PartitionedOrdering.sample(values_df, ["_value"], groups)
    counts_df = compute_cumulative_counts(
        ordering, values_df, "_value", {"_rows": "true"}
    )

    def build_quantile_expr(p: Fraction) -> str:
        rank = f"(_rows_total - 1) * {p.numerator} DIV {p.denominator}"
        low, high = (
            f"min(IF(_rows_running > {rank} + {offset}, _value, NULL))"
            for offset in (0, 1)
        )
        remainder = f"(max(_rows_total) - 1) * {p.numerator} % {p.denominator}"
        return f"IF({remainder} = 0, {low}, {low} + {remainder} / {p.denominator} * ({high} - {low}))"

    quantiles = array_of(
        map(build_quantile_expr, _validate_probabilities(probabilities))
    )
    summary_df = counts_df.groupBy(*map(column, groups)).agg(
        *aliased_columns({"value_count": "sum(_rows)", "quantiles": quantiles})
    )
    return summary_df.where("value_count > 0")


def _validate_probabilities(
    probabilities: Sequence[float | Fraction],
) -> list[Fraction]:
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError(
            f"Quantile probabilities must lie between 0 and 1: {list(probabilities)}"
        )
    return [as_fraction(probability) for probability in probabilities]
