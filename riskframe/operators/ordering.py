"""Row positions, running totals and lag/lead over groups of any size.

A standard window shuffles an entire group, or an entire table, to one task. This module first
range-partitions the sort order into slices of similar size, using sampled boundaries. Windows run
within each slice, and a small per-slice summary propagates totals and edge rows across boundaries.
The sample only affects load balancing; results are exact for any boundaries. If the row count or
the sample shows that no group exceeds one slice, partitioning is skipped and standard windows are used.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import DataType

from riskframe.functions.columns import project
from riskframe.functions.expressions import (
    as_json,
    column,
    aliased_columns,
    quoted,
    struct_array,
)
from riskframe.operators.joins import null_safe_join
from riskframe.runtime import materialize, get_parallelism

RANGE_PARTITION_ID = "_slice"

MIN_ROWS_PER_SLICE = 25_000
MAX_ROWS_PER_PARTITION = 1_000_000
PARTITIONS_PER_CORE = 8
MAX_SLICES = 20_000
SAMPLES_PER_PARTITION = 20


def with_bucket_index(
    df: DataFrame,
    value: str,
    boundaries: Sequence[str],
    to_array: Callable[[Sequence[str]], Column],
    output: str,
) -> DataFrame:
    """Add the number of ``boundaries`` less than or equal to ``value`` as the ``output`` column.

    The boundaries must be sorted ascending; ``to_array`` converts them to an array column.
    The binary search is unrolled into one projection per step, so it stays within codegen. Each
    step embeds only the boundaries it can probe, so each boundary appears in the plan once.
    """
    bucketed_df = df.withColumns({"_needle": expr(value), output: lit(0)})
    search_key = column("_needle")
    rank = column(output)
    for bit in reversed(range(len(boundaries).bit_length())):
        probe = get(to_array(boundaries[2**bit - 1 :: 2 ** (bit + 1)]), rank)
        bucketed_df = bucketed_df.withColumn(
            output, 2 * rank + when(probe <= search_key, 1).otherwise(0)
        )
    # The explode blocks predicate pushdown, which would otherwise inline every step into the next.
    return bucketed_df.drop("_needle").withColumn(output, explode(array(rank)))


@dataclass(frozen=True, eq=False)
class PartitionedOrdering:
    """A range-partitioned ordering by ``groups`` (columns), then ``keys`` (SQL, ascending, nulls last)."""

    groups: tuple[str, ...]
    keys: tuple[str, ...]
    key_type: DataType
    boundaries: tuple[str, ...]

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        groups: Sequence[str] = (),
        rows: int | None = None,
    ) -> PartitionedOrdering:
        """Choose slice boundaries from a bounded sample. Pass the row count as ``rows`` to skip a count job."""
        sort_keys_df = df.selectExpr(f"{_sort_key(groups, keys)} AS key")
        rows = df.count() if rows is None else rows
        target_parallelism = min(
            PARTITIONS_PER_CORE * get_parallelism(df.sparkSession),
            rows // MIN_ROWS_PER_SLICE,
        )
        num_slices = min(
            MAX_SLICES,
            max(target_parallelism, math.ceil(rows / MAX_ROWS_PER_PARTITION)),
        )
        boundaries = (
            _sample_partition_boundaries(sort_keys_df, rows, num_slices)
            if num_slices > 1
            else ()
        )
        boundary_groups = [json.loads(boundary)["group"] for boundary in boundaries]
        if groups and all(
            first != second for first, second in pairwise(boundary_groups)
        ):
            boundaries = ()
        return cls(
            tuple(groups), tuple(keys), sort_keys_df.schema["key"].dataType, boundaries
        )

    @property
    def sort_key(self) -> str:
        """SQL expression for the composite sort key, as a struct."""
        return _sort_key(self.groups, self.keys)

    @property
    def has_heavy_ties(self) -> bool:
        """Whether rows with identical groups and keys exceed the size of one slice."""
        return len(set(self.boundaries)) < len(self.boundaries)

    def key_array(self, keys: Sequence[str]) -> Column:
        """Build a literal array column from serialized sort keys."""
        return struct_array(keys, self.key_type)

    @property
    def _slice_columns(self) -> list[str]:
        return [*self.groups, RANGE_PARTITION_ID]

    @cached_property
    def whole_slice(self) -> WindowSpec:
        """Unordered window partitioned by group and slice."""
        return Window.partitionBy(*map(column, self._slice_columns))

    @cached_property
    def within_slice(self) -> WindowSpec:
        """Window partitioned by group and slice, ordered by the sort keys."""
        return self.whole_slice.orderBy(
            *(expr(key).asc_nulls_last() for key in self.keys)
        )

    @cached_property
    def across_slices(self) -> WindowSpec:
        """Window over each group's slice summaries, with at most one row per slice."""
        always_true = column(RANGE_PARTITION_ID) >= 0
        return Window.partitionBy(*map(column, self.groups), always_true).orderBy(
            RANGE_PARTITION_ID
        )

    def slice(self, df: DataFrame) -> DataFrame:
        """Add each row's slice (range partition) ID."""
        return with_bucket_index(
            df, self.sort_key, self.boundaries, self.key_array, RANGE_PARTITION_ID
        )

    def summarize(
        self, sliced_df: DataFrame, aggregates: Mapping[str, str]
    ) -> DataFrame:
        """Aggregate by group and slice, only for groups on a slice boundary (at most two per slice)."""
        group_key = expr(_group_key(self.groups))
        boundary_groups = self.key_array(self.boundaries)["group"]
        lower, upper = (
            get(boundary_groups, column(RANGE_PARTITION_ID) - offset)
            for offset in (1, 0)
        )
        boundary_df = (
            sliced_df.where((lower == group_key) | (upper == group_key))
            if self.groups
            else sliced_df
        )
        return boundary_df.groupBy(*map(column, self._slice_columns)).agg(
            *aliased_columns(aggregates)
        )

    def attach(self, sliced_df: DataFrame, summary_df: DataFrame) -> DataFrame:
        """Broadcast-join slice summaries back to their rows. ``MAX_SLICES`` bounds the number of summaries."""
        return null_safe_join(
            sliced_df, broadcast(summary_df), self._slice_columns, "left"
        )

    def running_totals(
        self, sliced_df: DataFrame, value_columns: Sequence[str]
    ) -> DataFrame:
        """For each column, add the inclusive running sum ``{name}_running`` and the group sum ``{name}_total``."""
        preceding_slices = self.across_slices.rowsBetween(Window.unboundedPreceding, -1)
        all_slices = self.across_slices.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_window = self.within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        offset_exprs = {}
        local_exprs = {}
        combined_exprs = {}
        for index, name in enumerate(value_columns):
            sum_expr = F.sum(column(name))
            running_name = f"{name}_running"
            total_name = f"{name}_total"
            offset_exprs |= {
                f"_earlier{index}": sum_expr.over(preceding_slices),
                f"_all{index}": sum_expr.over(all_slices),
            }
            local_exprs |= {
                running_name: sum_expr.over(running_window),
                total_name: sum_expr.over(self.whole_slice),
            }
            combined_exprs[running_name] = (
                f"{quoted(running_name)} + coalesce(_earlier{index}, 0)"
            )
            combined_exprs[total_name] = f"coalesce(_all{index}, {quoted(total_name)})"
        if not self.boundaries:
            return sliced_df.withColumns(local_exprs)
        sums_df = self.summarize(
            sliced_df, {name: f"sum({quoted(name)})" for name in value_columns}
        )
        offsets_df = sums_df.withColumns(offset_exprs).drop(*value_columns)
        return project(
            self.attach(sliced_df.withColumns(local_exprs), offsets_df),
            combined_exprs,
            drop=offset_exprs,
        )


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    groups: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``."""
    ordering = PartitionedOrdering.sample(df, keys, groups, rows)
    counts_df = ordering.running_totals(
        ordering.slice(df).withColumn("_row", lit(1)), ["_row"]
    )
    return project(
        counts_df,
        {"position": "_row_running - 1", "group_size": "_row_total"},
        drop=[RANGE_PARTITION_ID, "_row", "_row_running", "_row_total"],
    )


def with_unique_row_ids(df: DataFrame, output: str) -> DataFrame:
    """Add a unique ID to every row, including duplicates. IDs are materialized to stay stable across task retries."""
    return materialize(df.withColumn(output, monotonically_increasing_id()))


def compute_cumulative_counts(
    ordering: PartitionedOrdering, df: DataFrame, value: str, counts: Mapping[str, str]
) -> DataFrame:
    """Count the rows matching each condition per group and distinct value, with running totals.

    Equal values are pre-aggregated before the shuffle, so a dominant value does not cause skew.
    """
    count_exprs = {name: f"count_if({condition})" for name, condition in counts.items()}
    value_counts_df = df.groupBy(*map(column, [*ordering.groups, value])).agg(
        *aliased_columns(count_exprs)
    )
    return ordering.running_totals(ordering.slice(value_counts_df), list(counts))


def _sample_partition_boundaries(
    sort_keys_df: DataFrame, rows: int, num_slices: int
) -> tuple[str, ...]:
    sample_size = num_slices * SAMPLES_PER_PARTITION
    sample_df = (
        sort_keys_df.sample(min(1.0, sample_size / rows), seed=0)
        .orderBy("key")
        .limit(2 * sample_size)
    )
    sorted_keys = sample_df.select(as_json(column("key"))).collect()
    return tuple(
        row[0] for row in sorted_keys[SAMPLES_PER_PARTITION::SAMPLES_PER_PARTITION]
    )


def _group_key(groups: Sequence[str]) -> str:
    fields = ", ".join(
        f"'g{index}', {quoted(name)}" for index, name in enumerate(groups)
    )
    return f"named_struct({fields})" if groups else "0"


def _sort_key(groups: Sequence[str], keys: Sequence[str]) -> str:
    fields = [
        f"'null{index}', isnull({key}), 'k{index}', {key}"
        for index, key in enumerate(keys)
    ]
    return f"named_struct('group', {_group_key(groups)}, {', '.join(fields)})"
