"""Population stability index (PSI) of a stream against a frozen baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.expressions import number
from riskframe.operators.evaluation.drift import (
    SIGNIFICANT_PSI,
    Baseline,
    stability_index,
)
from riskframe.sources.upserts import UpsertTable


def frozen_baseline(
    path: str,
    reference_df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    bins: int = 10,
) -> Baseline:
    """Fit a baseline and save it at ``path``. Later calls load the saved baseline without refitting."""
    baseline_table = UpsertTable(reference_df.sparkSession, path, group_cols)
    if not baseline_table.upsert_names():
        baseline_table.upsert(
            Baseline.learn(reference_df, value_col, group_cols, bins).table, "baseline"
        )
    return Baseline(baseline_table.read(), tuple(group_cols), bins)


def stream_drift(
    stream: DataFrame, baseline: Baseline, value_col: str, period_col: str
) -> DataFrame:
    """Compute the running ``psi`` per group and period, with an ``alert`` flag for significant drift.

    The state is one row of bin counts per group and period.
    """
    psi_df = stability_index(
        baseline.count(stream, value_col, by=[period_col]),
        [*baseline.groups, period_col],
    )
    return psi_df.selectExpr("*", f"psi >= {number(SIGNIFICANT_PSI)} AS alert")
