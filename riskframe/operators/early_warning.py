"""Predict each account's risk of an adverse event in the following month from its monthly statements."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskframe.functions.arguments import as_fraction, require_choice
from riskframe.functions.columns import LABEL, LOAN_ID, keep, project, require_columns
from riskframe.functions.expressions import (
    finite_or_null,
    finite_number,
    number,
    quoted,
    safe_divide,
)
from riskframe.operators.chains import PipelineConfig
from riskframe.operators.dealing import deal
from riskframe.operators.evaluation import EvaluationReport, Scores, evaluate
from riskframe.operators.examples import Examples
from riskframe.operators.features.aggregates import drop_null_keys
from riskframe.operators.features.rollups import summarize
from riskframe.operators.models import TrainingRun
from riskframe.operators.ordering import PartitionedOrdering
from riskframe.operators.shifting import shifted_column_name, with_shifted_columns
from riskframe.operators.splits import SPLIT
from riskframe.runtime import materialize

_ROW_ID = "account_month"


@dataclass(frozen=True)
class Panel:
    """Configuration for aggregating statements into one labelled row per ``account`` and ``month``.

    Each of the ``measures`` is a column or a numerator/denominator pair, averaged over the month's statements. The
    features are the measures and their lagged values, with ``lags`` counted in recorded months. The label indicates
    whether the target measure named by ``trouble`` is positive in the next calendar month, and is null if unknown.
    """

    measures: Mapping[str, str | Sequence[str]]
    trouble: str
    lags: Sequence[int] = (1, 2, 3)
    account: str = LOAN_ID
    month: str = "months_balance"

    def __post_init__(self):
        require_choice(self.trouble, self.measures, "measure of trouble")
        if any(lag < 1 for lag in self.lags):
            raise ValueError(
                f"Lags must look back by at least one month: {list(self.lags)}"
            )

    @property
    def features(self) -> list[str]:
        """The names of the feature columns."""
        return [*self.measures, *self._lagged]

    @property
    def _lagged(self) -> dict[str, str]:
        return {
            f"{name}_lag_{lag}": quoted(shifted_column_name(name, lag))
            for lag in self.lags
            for name in self.measures
        }

    def build(self, statements: DataFrame) -> DataFrame:
        """Return the label and features per account and month. Non-finite values and zero denominators yield null."""
        keys, avg_exprs = [self.account, self.month], {}
        for name, measure in self.measures.items():
            columns = [measure] if isinstance(measure, str) else measure
            require_columns(statements, columns, "The statements")
            values = list(map(finite_number, columns))
            avg_exprs[name] = finite_or_null(
                f"avg({values[0] if len(values) == 1 else safe_divide(*values)})"
            )
        monthly_df = materialize(
            summarize(
                drop_null_keys(statements, keys, "The statements"), keys, avg_exprs
            )
        )
        ordering = PartitionedOrdering.sample(
            monthly_df, [quoted(self.month)], [self.account]
        )
        shifted_df = with_shifted_columns(
            ordering,
            ordering.slice(monthly_df),
            [*self.measures, self.month],
            [*self.lags, -1],
        )
        next_month, next_target = (
            quoted(shifted_column_name(name, -1)) for name in (self.month, self.trouble)
        )
        label = (
            f"IF({next_month} - 1 = {quoted(self.month)}, INT({next_target} > 0), NULL)"
        )
        return keep(
            project(shifted_df, {LABEL: label, **self._lagged}),
            [*keys, LABEL, *self.features],
        )


@dataclass(frozen=True, eq=False)
class EarlyWarningResult:
    """A panel's training run, with unlabelled months assigned to the ``new`` split."""

    panel: Panel
    run: TrainingRun

    def scores(self) -> DataFrame:
        """Return each account and month with its ``split``, label, ``score`` and the split's ``roc_auc``."""
        auc_cases = " ".join(
            f"WHEN '{split}' THEN {number(metrics['roc_auc'])}"
            for split, metrics in self.run.metrics.items()
        )
        return self.run.scored.selectExpr(
            f"{_ROW_ID}.*",
            SPLIT,
            LABEL,
            "score",
            f"CASE {SPLIT} {auc_cases} END AS roc_auc",
        )

    def latest_scores(self) -> DataFrame:
        """Return the latest month and its ``score`` for each account."""
        agg_exprs = {
            "month": f"max({quoted(self.panel.month)})",
            "score": f"max_by(score, {quoted(self.panel.month)})",
        }
        return summarize(
            self.scores(), [self.panel.account], agg_exprs
        ).withColumnRenamed("month", self.panel.month)

    def report(self) -> EvaluationReport:
        """Return the full evaluation report for the validation split."""
        return evaluate(
            Scores.of(self.run.scored.where(f"{SPLIT} = 'val'"), row_id=_ROW_ID)
        )


def train_early_warning(
    statements: DataFrame, panel: Panel, pipeline: PipelineConfig, val_size: float = 0.2
) -> EarlyWarningResult:
    """Fit a pipeline on the earlier labelled rows, validate on the latest ``val_size`` fraction, and score all rows.

    The training split must contain both classes.
    """
    if not 0 <= val_size < 1:
        raise ValueError(
            f"The validation share must be at least 0 and leave rows to train on, not {val_size}"
        )
    panel_df = materialize(panel.build(statements))
    labelled_count, total_count = panel_df.selectExpr(
        f"count({LABEL})", "count(*)"
    ).first()
    train_count = math.floor((1 - as_fraction(val_size)) * labelled_count)
    split_sizes = [
        ("train", train_count),
        ("val", labelled_count - train_count),
        ("new", total_count - labelled_count),
    ]
    account = quoted(panel.account)
    month = quoted(panel.month)
    split_df = deal(panel_df, [f"isnull({LABEL})", month, account], split_sizes, SPLIT)
    dataset = Examples(
        project(split_df, {_ROW_ID: f"struct({account}, {month})"}),
        panel.features,
        row_id=_ROW_ID,
    )
    train_dataset = dataset.where(f"{SPLIT} = 'train'")
    train_dataset.require_trainable()
    return EarlyWarningResult(
        panel, TrainingRun.of(pipeline.fit(train_dataset), dataset)
    )
