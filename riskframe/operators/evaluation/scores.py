"""Scored rows and the per-score counts from which all ranking metrics are computed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from riskframe.functions.columns import LABEL, require_columns
from riskframe.functions.expressions import column, aliased_columns, quoted
from riskframe.operators.ordering import PartitionedOrdering, compute_cumulative_counts
from riskframe.runtime import materialize

# Columns of ``Scores.levels``: cumulative counts at or above each score, and class totals per group.
_COUNT_COLUMN_ALIASES = {
    "positives_running": "tp",
    "negatives_running": "fp",
    "positives_total": "all_positives",
    "negatives_total": "all_negatives",
}


@dataclass(frozen=True, eq=False)
class Scores:
    """Rows with the ``groups`` columns, a 0/1 ``label``, a ``score`` and an optional ``tiebreak`` for tied scores.

    If ``store_levels`` is set, :attr:`levels` is materialized once for reuse across several tables.
    """

    rows: DataFrame
    groups: tuple[str, ...]
    store_levels: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        label: str = LABEL,
        score: str = "score",
        groups: Sequence[str] = (),
        row_id: str | None = None,
        probabilities: bool = True,
    ) -> Scores:
        """Create an instance from the rows with a 0/1 label and a score between 0 and 1.

        If ``probabilities`` is false, any finite score is accepted, e.g. to rank by a raw feature.
        ``row_id`` is required only for lift, where it breaks ties between equal scores.
        """
        require_columns(df, [label, score, *groups])
        scored_df = df.selectExpr(
            *map(quoted, groups),
            f"CASE DOUBLE({quoted(label)}) WHEN 0 THEN 0 WHEN 1 THEN 1 END AS label",
            f"DOUBLE({quoted(score)}) AS score",
            *([f"{quoted(row_id)} AS tiebreak"] if row_id else []),
        )
        is_valid_score = (
            "score BETWEEN 0 AND 1" if probabilities else "abs(score) < DOUBLE('inf')"
        )
        return cls(
            scored_df.where(f"label IS NOT NULL AND {is_valid_score}"), tuple(groups)
        )

    @cached_property
    def size(self) -> int:
        """The number of rows."""
        return self.rows.count()

    @cached_property
    def ordering(self) -> PartitionedOrdering:
        """The ordering by descending score within each group."""
        return PartitionedOrdering.sample(self.rows, ["-score"], self.groups, self.size)

    @cached_property
    def levels(self) -> DataFrame:
        """One row per group and distinct ``score``.

        ``positives`` and ``negatives`` count the rows at that score, ``tp`` and ``fp`` count the rows
        at or above it, and ``all_positives`` and ``all_negatives`` are the group totals.
        """
        class_filters = {"positives": "label = 1", "negatives": "label = 0"}
        levels_df = compute_cumulative_counts(
            self.ordering, self.rows, "score", class_filters
        ).withColumnsRenamed(_COUNT_COLUMN_ALIASES)
        return materialize(levels_df) if self.store_levels else levels_df

    def select(self, df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
        """Select the group columns and ``expressions`` from a derived DataFrame."""
        return df.select(*map(column, self.groups), *aliased_columns(expressions))

    def aggregate(
        self, df: DataFrame, aggregates: Mapping[str, str], by: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate a derived DataFrame by the group columns and any additional ``by`` columns."""
        return df.groupBy(*map(column, [*self.groups, *by])).agg(
            *aliased_columns(aggregates)
        )
