"""Training runs: a model with its training and validation metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.arguments import rank_by_score
from riskframe.functions.columns import keep
from riskframe.operators.evaluation import Scores, measure
from riskframe.operators.evaluation.classification import DEFAULT_THRESHOLD
from riskframe.operators.examples import Examples
from riskframe.operators.models.learner import Learner
from riskframe.operators.models.risk_model import RiskModel, read_metadata
from riskframe.operators.splits import SPLIT
from riskframe.runtime import create_local_dataframe, materialize, spread

_COUNT_COLUMNS = ("row_count", "positives")
RUN_METRICS = ("accuracy", "precision", "recall", "f1_score", "roc_auc")

# Metadata key for each split's metrics.
_METADATA_KEYS = {
    "train": "training_metrics",
    "val": "validation_metrics",
    "test": "test_metrics",
}


@dataclass(frozen=True, eq=False)
class TrainingRun:
    """A model, the ``scored`` rows of all splits, and each split's ``metrics``."""

    model: RiskModel
    scored: DataFrame
    metrics: Mapping[str, Mapping[str, float | None]]

    @classmethod
    def of(cls, model: RiskModel, dataset: Examples) -> TrainingRun:
        """Score the dataset once and evaluate the model for each value of its ``split`` column."""
        scored_df = materialize(score_splits(model, dataset))
        split_metrics = _compute_group_metrics(
            scored_df, dataset.label, [SPLIT], model.threshold
        )
        return cls(
            model,
            scored_df,
            {split: metrics for (split,), metrics in split_metrics.items()},
        )

    @classmethod
    def of_many(
        cls, models: Sequence[RiskModel], scored_df: DataFrame, label_col: str
    ) -> list[TrainingRun]:
        """Jointly evaluate models that share a threshold, from materialized scores with ``subset`` as the model index."""
        metrics_by_model = [{} for _ in models]
        for (index, split), metrics in _compute_group_metrics(
            scored_df, label_col, ["subset", SPLIT], models[0].threshold
        ).items():
            metrics_by_model[index][split] = metrics
        scores_by_model = (
            scored_df.where(f"subset = {index}").drop("subset")
            for index in range(len(models))
        )
        return list(map(cls, models, scores_by_model, metrics_by_model))

    def save(self, base_path: str, **extra_metadata: object) -> dict[str, str]:
        """Save the model with its metrics and any ``extra_metadata``, and return the paths."""
        metrics_metadata = {
            key: self.metrics[split]
            for split, key in _METADATA_KEYS.items()
            if split in self.metrics
        }
        return self.model.save(
            self.scored.sparkSession, base_path, **metrics_metadata, **extra_metadata
        )


def _compute_group_metrics(
    scored_df: DataFrame, label_col: str, group_cols: Sequence[str], threshold: float
) -> dict[tuple, dict]:
    metric_names = [
        *_COUNT_COLUMNS,
        *(name.removesuffix("_score") for name in RUN_METRICS),
    ]
    return {
        row[: len(group_cols)]: dict(
            zip([*_COUNT_COLUMNS, *RUN_METRICS], row[len(group_cols) :], strict=True),
            threshold=threshold,
        )
        for row in measure(
            Scores.of(scored_df, label_col, groups=group_cols), metric_names, threshold
        ).collect()
    }


def fit_on_training_split(dataset: Examples, learner: Learner) -> RiskModel:
    """Fit on the rows whose ``split`` is "train"; other rows do not affect the model."""
    return learner.fit(dataset.where(f"{SPLIT} = 'train'"))


def score_splits(model: RiskModel, dataset: Examples) -> DataFrame:
    """Score the dataset and return each row's ID, ``split``, label, ``score`` and ``predicted``."""
    df = dataset.rows if model.coefficients else spread(dataset.rows, dataset.size)
    return keep(
        model.score(df), [dataset.row_id, SPLIT, dataset.label, "score", "predicted"]
    )


def train_and_measure(
    dataset: Examples, learner: Learner, threshold: float = DEFAULT_THRESHOLD
) -> TrainingRun:
    """Fit on the training split and evaluate the model on every split."""
    return TrainingRun.of(
        replace(fit_on_training_split(dataset, learner), threshold=threshold), dataset
    )


def run_table(spark: SparkSession, base_paths: Sequence[str]) -> DataFrame:
    """Compare saved runs using their metadata, returning one row per model and split.

    ``is_best`` marks the highest validation AUC. Ties are broken alphabetically by model type.
    """
    runs = {path: read_metadata(spark, path) for path in base_paths}
    sorted_paths = sorted(runs, key=lambda path: runs[path]["model_type"])
    best_paths = rank_by_score(
        {
            path: runs[path].get(_METADATA_KEYS["val"], {}).get("roc_auc")
            for path in sorted_paths
        }
    )[:1]
    rows = [
        (
            run["model_type"],
            split,
            *(run[key][name] for name in (*_COUNT_COLUMNS, *RUN_METRICS)),
            path in best_paths,
        )
        for path, run in runs.items()
        for split, key in _METADATA_KEYS.items()
        if key in run
    ]
    fields = [
        *(f"{name} bigint" for name in _COUNT_COLUMNS),
        *(f"{name} double" for name in RUN_METRICS),
    ]
    return create_local_dataframe(
        spark,
        rows,
        f"model_type string, split string, {', '.join(fields)}, is_best boolean",
    )
