"""Supported model types, their default parameters and training logic."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, fields, replace
from typing import Any

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, when

from riskframe.functions.arguments import require_choice, require_options
from riskframe.functions.draws import DEFAULT_SEED, random_key
from riskframe.functions.expressions import column, quoted
from riskframe.operators.examples import Examples, feature_array_sql, get_shared_source
from riskframe.operators.models.boosting import BoostedTrees, Boosting
from riskframe.operators.models.forest import MIN_TREES_PER_WAVE, Bagging, RandomForest
from riskframe.operators.models.logistic import (
    LogisticModel,
    LogisticProblem,
    fit_logistic,
)
from riskframe.operators.models.risk_model import CLASSIFIER_COLUMNS, RiskModel
from riskframe.operators.sampling.weights import (
    compute_balanced_weights,
    lookup_class_weight,
)
from riskframe.operators.splits import stratified_sample
from riskframe.runtime import cached, map_concurrently, materialize

MIN_VALUES_PER_TASK = 250_000
MAX_VALUES_PER_TASK = 4_000_000

_SHARED_PARAMETERS = ("class_weight", "max_rows", "tasks")
# Maps each ensemble type to its trainer class and the number of trees per scan.
_ENSEMBLES = {BoostedTrees: (Boosting, 1), RandomForest: (Bagging, MIN_TREES_PER_WAVE)}


@dataclass(frozen=True, eq=False)
class Learner:
    """``LogisticModel``, ``BoostedTrees``, ``RandomForest`` or a probabilistic Spark ML classifier, with parameters.

    Three parameters are accepted in addition to the classifier's own. ``class_weight`` is ``"balanced"`` for equal
    class totals, ``"odds"`` to weight positives by the negative-to-positive ratio, or a weight per class.
    ``max_rows`` downsamples larger datasets to a stratified sample of about that size, and ``tasks`` is
    the number of Spark tasks. Spark ML's random sampling depends on the task count, so the default is
    derived only from the table size and is independent of the cluster.
    """

    model_type: str
    classifier: (
        type[ProbabilisticClassifier]
        | type[LogisticModel]
        | type[BoostedTrees]
        | type[RandomForest]
    )
    parameters: Mapping[str, Any] = field(default_factory=dict)

    @staticmethod
    def of(model_type: str, **overrides: Any) -> Learner:
        """Create a learner from a :data:`MODEL_TYPES` preset, applying any parameter overrides."""
        require_choice(model_type, MODEL_TYPES, "model type")
        preset = MODEL_TYPES[model_type]
        return replace(preset, parameters={**preset.parameters, **overrides})

    def fit(self, dataset: Examples, similar: RiskModel | None = None) -> RiskModel:
        """Train on rows labeled 0 and 1. The result is independent of row order and partitioning.

        A logistic fit warm-started from a ``similar`` model needs only a few scans, so it skips caching.
        """
        dataset.require_trainable()
        seed = self.parameters.get("seed", DEFAULT_SEED)
        dataset = stratified_sample(dataset, self.parameters.get("max_rows"), seed)
        if self.classifier is LogisticModel:
            return self._fit_logistic(
                [dataset.subset("true", dataset.class_counts)], [similar]
            )[0]
        fit = (
            self._fit_ensemble
            if self.classifier in _ENSEMBLES
            else self._fit_with_spark_ml
        )
        return RiskModel(
            fit(dataset), list(dataset.features), self.model_type, self.parameters
        )

    def fit_many(
        self, subsets: Sequence[Examples], similar: Sequence[RiskModel] | None = None
    ) -> list[RiskModel]:
        """Fit one model per subset concurrently, as in :meth:`fit`.

        Logistic models on subsets of the same table share scans, so they need only as many as the slowest to converge.
        """
        similar = similar or [None] * len(subsets)
        if (
            self.classifier is LogisticModel
            and get_shared_source(subsets)
            and not self.parameters.get("max_rows")
        ):
            return self._fit_logistic(subsets, similar)
        return subsets and map_concurrently(
            subsets[0].spark, lambda pair: self.fit(*pair), zip(subsets, similar)
        )

    def fit_base_rate(self, dataset: Examples) -> RiskModel:
        """Fit an intercept-only model that predicts the weighted positive rate, for data with no usable features."""
        intercept_only = _initialize_logistic_model(
            dataset.with_features([]), self._weights(dataset), None
        )
        return RiskModel(intercept_only, [], self.model_type, self.parameters)

    @property
    def _settings(self) -> dict[str, Any]:
        """The classifier-specific parameters."""
        return {
            name: value
            for name, value in self.parameters.items()
            if name not in _SHARED_PARAMETERS
        }

    def _weights(self, dataset: Examples) -> Mapping[int, float]:
        return _resolve_class_weights(
            self.parameters.get("class_weight"), dataset.class_counts
        )

    def _tasks(self, dataset: Examples, models_per_scan: int) -> int:
        return self.parameters.get("tasks") or _choose_task_count(
            dataset, models_per_scan
        )

    def _fit_logistic(
        self, subsets: Sequence[Examples], similar: Sequence[RiskModel | None]
    ) -> list[RiskModel]:
        require_options(fit_logistic, self._settings, self.model_type)
        features = list(
            dict.fromkeys(name for subset in subsets for name in subset.features)
        )
        feature_indices = {name: index for index, name in enumerate(features)}
        weight_cols = []
        problems = []
        for subset, model in zip(subsets, similar, strict=True):
            subset.require_trainable()
            class_weights = self._weights(subset)
            weight_cols.append(
                when(
                    expr(subset.origin.condition), _row_weight(subset, class_weights)
                ).otherwise(0.0)
            )
            initial_model = _initialize_logistic_model(subset, class_weights, model)
            problems.append(
                LogisticProblem(
                    initial_model, [feature_indices[name] for name in subset.features]
                )
            )
        num_tasks = max(self._tasks(subset, len(subsets)) for subset in subsets)
        train_df = get_shared_source(subsets).where(
            " OR ".join(f"({subset.origin.condition})" for subset in subsets)
        )
        train_df = train_df.coalesce(num_tasks).select(
            column(subsets[0].label).cast("double").alias("_label"),
            array(*weight_cols).alias("_weights"),
            expr(feature_array_sql(features)).alias("_features"),
        )
        with nullcontext() if all(similar) else cached(train_df):
            fitted_models = fit_logistic(
                train_df, num_tasks, problems, **self._settings
            )
        return [
            RiskModel(model, list(subset.features), self.model_type, self.parameters)
            for model, subset in zip(fitted_models, subsets, strict=True)
        ]

    def _fit_ensemble(self, dataset: Examples) -> BoostedTrees | RandomForest:
        trainer_cls, trees_per_scan = _ENSEMBLES[self.classifier]
        for name in self._settings:
            require_choice(
                name,
                [param.name for param in fields(trainer_cls)],
                f"option of {self.model_type}",
            )
        trainer = trainer_cls(**self._settings)
        class_weights = self._weights(dataset)
        sampling_key = expr(
            random_key(
                trainer.seed, trainer_cls.__name__.lower(), quoted(dataset.row_id)
            )
        ).alias("_draw")
        train_df = _prepare_training_rows(
            dataset, dataset.table, class_weights, sampling_key
        )
        intercept = _initialize_logistic_model(dataset, class_weights, None).intercept
        num_tasks = self._tasks(dataset, trees_per_scan)
        return trainer.fit(
            train_df, dataset.size, len(dataset.features), num_tasks, intercept
        )

    def _fit_with_spark_ml(self, dataset: Examples) -> ProbabilisticClassificationModel:
        settings = self._settings
        class_weights = self._weights(dataset)
        num_tasks = self._tasks(dataset, settings.get("numTrees", 1))
        estimator = self.classifier()
        weight_params = (
            {"weightCol": "_weight"} if class_weights or dataset.weight else {}
        )
        for name, value in {**settings, **CLASSIFIER_COLUMNS, **weight_params}.items():
            require_choice(
                name,
                [param.name for param in estimator.params],
                f"option of {self.model_type}",
            )
            estimator.set(estimator.getParam(name), value)
        # Seeded sampling depends on partitioning and row order, so repartition and sort by ID for determinism.
        row_id = column(dataset.row_id)
        train_df = _prepare_training_rows(
            dataset,
            dataset.table.repartition(num_tasks, row_id).sortWithinPartitions(row_id),
            class_weights,
        )
        # Truncate the lineage first, since it is shipped with each of the hundreds of tasks in a fit.
        return estimator.fit(
            materialize(train_df.withColumn("_features", array_to_vector("_features")))
        )


def _resolve_class_weights(
    class_weight: str | Mapping[int, float] | None, counts: Mapping[object, int]
) -> Mapping[int, float]:
    if class_weight is None or isinstance(class_weight, Mapping):
        return class_weight or {}
    require_choice(class_weight, ("balanced", "odds"), "class weight")
    return (
        compute_balanced_weights(counts)
        if class_weight == "balanced"
        else {1: counts[0] / counts[1]}
    )


def _initialize_logistic_model(
    dataset: Examples, class_weights: Mapping[int, float], similar: RiskModel | None
) -> LogisticModel:
    if similar is not None:
        coefficients = similar.coefficients
        return LogisticModel(
            [coefficients.get(name, 0.0) for name in dataset.features],
            similar.classifier.intercept,
        )
    negative_weight, positive_weight = (
        dataset.class_counts[label] * class_weights.get(label, 1) for label in (0, 1)
    )
    return LogisticModel(
        [0.0] * len(dataset.features), math.log(positive_weight / negative_weight)
    )


def _choose_task_count(dataset: Examples, models_per_scan: int) -> int:
    """Scale the task count with table size. Small tables get few tasks because scheduling dominates their scans."""
    num_values = dataset.size * len(dataset.features)
    preferred_tasks = math.isqrt(num_values * models_per_scan // MIN_VALUES_PER_TASK)
    return max(2, preferred_tasks, math.ceil(num_values / MAX_VALUES_PER_TASK))


def _row_weight(dataset: Examples, class_weights: Mapping[int, float]) -> Column:
    return lookup_class_weight(dataset.label, class_weights) * (
        column(dataset.weight) if dataset.weight else 1
    )


def _prepare_training_rows(
    dataset: Examples,
    df: DataFrame,
    class_weights: Mapping[int, float],
    *extra_cols: Column,
) -> DataFrame:
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": 2}
    }  # Saves Spark ML a scan to count the classes.
    return df.withColumn("_label", column(dataset.label).cast("double")).select(
        col("_label").alias("_label", metadata=label_metadata),
        _row_weight(dataset, class_weights).alias("_weight"),
        expr(feature_array_sql(dataset.features)).alias("_features"),
        *extra_cols,
    )


_DEEP_TREE_DEFAULTS = {
    "minInstancesPerNode": 5,
    "class_weight": "balanced",
    "seed": DEFAULT_SEED,
}
_BOOSTING_DEFAULTS = {
    "maxIter": 100,
    "stepSize": 0.1,
    "subsamplingRate": 0.8,
    "seed": DEFAULT_SEED,
}
_COLUMN_SAMPLED_BOOSTING_DEFAULTS = {"columnSamplingRate": 0.8, **_BOOSTING_DEFAULTS}
_DEPTHWISE_DEFAULTS = {"maxLeaves": None, "minInstancesPerNode": 1, "minCurvature": 1.0}

# Each model type with its default parameters.
MODEL_TYPES = {
    learner.model_type: learner
    for learner in (
        Learner(
            "logistic",
            LogisticModel,
            {"C": 1.0, "class_weight": "balanced", "maxIter": 1000},
        ),
        Learner(
            "decision_tree",
            DecisionTreeClassifier,
            {"maxDepth": 10, **_DEEP_TREE_DEFAULTS},
        ),
        Learner(
            "random_forest",
            RandomForest,
            {
                "numTrees": 100,
                "maxDepth": 15,
                "featureSubsetStrategy": "sqrt",
                **_DEEP_TREE_DEFAULTS,
            },
        ),
        Learner(
            "boosted_depthwise",
            BoostedTrees,
            {
                "maxDepth": 6,
                "regParam": 1.0,
                "class_weight": "odds",
                **_DEPTHWISE_DEFAULTS,
                **_COLUMN_SAMPLED_BOOSTING_DEFAULTS,
            },
        ),
        Learner(
            "boosted_leafwise",
            BoostedTrees,
            {
                "maxDepth": None,
                "maxLeaves": 31,
                "class_weight": "balanced",
                **_COLUMN_SAMPLED_BOOSTING_DEFAULTS,
            },
        ),
        Learner(
            "boosted_plain",
            BoostedTrees,
            {"maxDepth": 5, **_DEPTHWISE_DEFAULTS, **_BOOSTING_DEFAULTS},
        ),
    )
}
