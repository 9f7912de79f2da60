"""Cached column statistics, propagated between cleaning steps to avoid rescanning the table.

Clipping and scaling are monotonic, and imputation adds copies of a single value. Every quantile that a later step
needs can therefore be derived from a few order statistics of the original column. The first step that requests
quantiles computes all of them from shared histograms, and later steps derive their exact quantiles arithmetically.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from riskframe.operators.quantiles import (
    OrderStatistics,
    compute_order_statistics,
    get_bounding_ranks,
)
from riskframe.operators.vocabulary import list_categories


@dataclass(eq=False)
class KnownTable:
    """A DataFrame with cached order statistics and the complete vocabularies of some string columns.

    ``foreseen`` holds the quantile probabilities that later steps will request.
    """

    df: DataFrame
    foreseen: Sequence[float] = ()
    ranked: dict[str, OrderStatistics] = field(default_factory=dict)
    vocabularies: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def of(cls, table: Table) -> KnownTable:
        """Wrap a DataFrame with no cached statistics, or return an existing ``KnownTable`` unchanged."""
        return table if isinstance(table, KnownTable) else cls(table)

    def count(self) -> int:
        """Return the row count, using cached statistics when available."""
        return next(iter(self.ranked.values())).rows if self.ranked else self.df.count()

    def quantiles(
        self, columns: Sequence[str], probabilities: Sequence[float]
    ) -> dict[str, list[float]]:
        """Return the exact quantiles of each non-empty column."""

        def get_required_ranks(value_count: int, row_count: int) -> set[int]:
            imputed_ranks = get_bounding_ranks(self.foreseen, row_count)
            shifted_ranks = {rank - (row_count - value_count) for rank in imputed_ranks}
            return (
                get_bounding_ranks([*probabilities, *self.foreseen], value_count)
                | imputed_ranks
                | shifted_ranks
            )

        uncached = [
            name
            for name in columns
            if name not in self.ranked or not self.ranked[name].knows(probabilities)
        ]
        self.ranked |= compute_order_statistics(self.df, uncached, get_required_ranks)
        return {
            name: self.ranked[name].quantiles(probabilities)
            for name in columns
            if self.ranked[name].count
        }

    def medians(self, columns: Sequence[str]) -> dict[str, float]:
        """Return the exact median of each non-empty column."""
        return {
            name: median for name, (median,) in self.quantiles(columns, [0.5]).items()
        }

    def categories(
        self, columns: Sequence[str], max_columns: int
    ) -> dict[str, list[str]]:
        """Return each column's categories from the cache, falling back to ``list_categories``."""
        cached = {
            name: self.vocabularies[name]
            for name in columns
            if name in self.vocabularies
        }
        if (
            len(cached) == len(columns)
            and sum(map(len, cached.values())) <= max_columns
        ):
            return cached
        return list_categories(self.df, columns, max_columns)

    def after_filling(
        self, df: DataFrame, fill_values: Mapping[str, float | None]
    ) -> KnownTable:
        """Propagate the order statistics to ``df``, the result of imputing this table with ``fill_values``."""
        order_stats = {
            name: _filled(stats, fill_values.get(name), self.foreseen)
            for name, stats in self.ranked.items()
        }
        return KnownTable(df, self.foreseen, order_stats)

    def after_mapping(
        self, df: DataFrame, transforms: Mapping[str, Callable[[float], float]]
    ) -> KnownTable:
        """Propagate the order statistics to ``df``, the result of applying order-preserving ``transforms``."""
        order_stats = dict(self.ranked)
        for name in transforms.keys() & order_stats.keys():
            values = {
                rank: transforms[name](value)
                for rank, value in order_stats.pop(name).values.items()
            }
            # The cached values always include the minimum and maximum, so this detects any overflow in the column.
            if all(map(math.isfinite, values.values())):
                order_stats[name] = self.ranked[name]._replace(values=values)
        return KnownTable(df, self.foreseen, order_stats)


Table = DataFrame | KnownTable


def _filled(
    stats: OrderStatistics, fill_value: float | None, probabilities: Sequence[float]
) -> OrderStatistics:
    """Derive imputed statistics by clamping ``fill_value`` between the values at ``rank - null_count`` and ``rank``."""
    if fill_value is None or not math.isfinite(fill_value) or not stats.rows:
        return stats

    def get_original_value(rank: int) -> float | None:
        return (
            -math.inf
            if rank < 0
            else math.inf if rank >= stats.count else stats.values.get(rank)
        )

    null_count = stats.rows - stats.count
    ranks = get_bounding_ranks([0, *probabilities, 1], stats.rows)
    rank_bounds = {
        rank: (get_original_value(rank - null_count), get_original_value(rank))
        for rank in ranks
    }
    values = {
        rank: min(max(fill_value, bounds[0]), bounds[1])
        for rank, bounds in rank_bounds.items()
        if None not in bounds
    }
    return OrderStatistics(stats.rows, stats.rows, values)
