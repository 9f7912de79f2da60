"""A fitted classifier bundled with everything needed to score a table."""

from __future__ import annotations

import json
import logging
import posixpath
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import cached_property, reduce
from typing import Any

from pyspark.ml import classification
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get
from pyspark.sql.types import DataType

from riskframe.functions.arguments import rank_by_score
from riskframe.functions.columns import keep, project
from riskframe.functions.expressions import array_of, number, quoted, struct_array
from riskframe.operators.cleaning import CleanerModel
from riskframe.operators.cleaning.subsets import (
    add_cleaned_columns,
    cleaned_column_names,
    is_numeric_chain,
)
from riskframe.operators.evaluation.classification import DEFAULT_THRESHOLD
from riskframe.operators.examples import (
    Examples,
    feature_array_sql,
    feature_value,
    get_shared_source,
)
from riskframe.operators.models.boosting import BoostedTrees
from riskframe.operators.models.forest import RandomForest
from riskframe.operators.models.logistic import LogisticModel
from riskframe.runtime import generate_unique_name
from riskframe.sources import filesystem

log = logging.getLogger(__name__)

# Input and output column names for classifiers.
CLASSIFIER_COLUMNS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "probabilityCol": "_probability",
    "rawPredictionCol": "_margin",
    "predictionCol": "_class",
}

_LOGISTIC_MODEL_SCHEMA = (
    "coefficients array<double>, intercept double, places array<int>, threshold double"
)


@dataclass(frozen=True, eq=False)
class RiskModel:
    """A fitted classifier with its feature names, preprocessing and decision threshold."""

    classifier: (
        classification.ProbabilisticClassificationModel
        | LogisticModel
        | BoostedTrees
        | RandomForest
    )
    features: Sequence[str]
    model_type: str
    parameters: Mapping[str, Any]
    cleaner: CleanerModel | None = None
    threshold: float = DEFAULT_THRESHOLD

    def score(self, df: DataFrame) -> DataFrame:
        """Clean a table or stream and add ``score`` (the positive-class probability) and the ``predicted`` label."""
        scored_df = self.with_probability(
            df if self.cleaner is None else self.cleaner.transform(df), "score"
        )
        return project(
            scored_df, {"predicted": f"INT(score >= {number(self.threshold)})"}
        )

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability to an already cleaned DataFrame."""
        if isinstance(self.classifier, LogisticModel):
            return project(
                df,
                {
                    output_col: self.classifier.probability(
                        list(map(feature_value, self.features))
                    )
                },
            )
        if isinstance(self.classifier, BoostedTrees | RandomForest):
            return df.withColumn(
                output_col,
                self.classifier.probability(expr(feature_array_sql(self.features))),
            )
        features_df = df.withColumn(
            "_features", array_to_vector(expr(feature_array_sql(self.features)))
        )
        predictions_df = self.classifier.transform(features_df)
        probability = vector_to_array(col("_probability"))[1]
        return predictions_df.withColumn(output_col, probability).drop(
            *CLASSIFIER_COLUMNS.values()
        )

    @cached_property
    def coefficients(self) -> dict[str, float] | None:
        """A linear model's coefficient for each feature."""
        return self._per_feature(getattr(self.classifier, "coefficients", None))

    @cached_property
    def importances(self) -> dict[str, float] | None:
        """Normalized impurity-based feature importances, pooled across trees for boosting and averaged for forests."""
        return self._per_feature(getattr(self.classifier, "featureImportances", None))

    def _per_feature(self, values: Iterable[float] | None) -> dict[str, float] | None:
        return (
            None
            if values is None
            else dict(zip(self.features, map(float, values), strict=True))
        )

    def save(
        self, spark: SparkSession, base_path: str, **extra_metadata: Any
    ) -> dict[str, str]:
        """Save the model and ``{base_path}_metadata.json``, including ``extra_metadata``, and return both paths.

        The model is written to a new directory, and the metadata pointing to it is written last. Saving
        a new version therefore never affects a job that is scoring with the previous one.
        """
        model_dir = generate_unique_name(base_path)
        if isinstance(self.classifier, LogisticModel):
            filesystem.write_json(
                spark, f"{model_dir}/classifier", asdict(self.classifier)
            )
        elif isinstance(self.classifier, BoostedTrees):
            filesystem.write_json(
                spark, f"{model_dir}/classifier", self.classifier.to_json(), indent=None
            )
        elif isinstance(self.classifier, RandomForest):
            self.classifier.save(spark, f"{model_dir}/classifier")
        else:
            self.classifier.save(f"{model_dir}/classifier")
        if self.cleaner is not None:
            self.cleaner.save(f"{model_dir}/cleaner")
        metadata = {
            "model_type": self.model_type,
            "timestamp": datetime.now(UTC).isoformat(timespec="seconds"),
            "model_parameters": dict(self.parameters),
            "threshold": self.threshold,
            "feature_count": len(self.features),
            "feature_names": list(self.features),
            "model_folder": posixpath.basename(model_dir),
            "classifier_class": type(self.classifier).__name__,
            "has_cleaner": self.cleaner is not None,
            **extra_metadata,
        }
        if self.importances is not None:
            metadata["feature_importance"] = [
                {"feature": name, "importance": self.importances[name]}
                for name in rank_by_score(self.importances)
            ]
        filesystem.write_json(spark, _metadata_path(base_path), metadata)
        log.info("Saved the %s model as %s", self.model_type, base_path)
        return {"model_path": model_dir, "metadata_path": _metadata_path(base_path)}

    @staticmethod
    def is_saved(spark: SparkSession, base_path: str) -> bool:
        """Return whether a model has been saved at ``base_path``."""
        return filesystem.exists(spark, _metadata_path(base_path))

    @classmethod
    def load(cls, spark: SparkSession, base_path: str) -> RiskModel:
        """Load the latest model saved at ``base_path``; raise ``FileNotFoundError`` if there is none."""
        metadata = read_metadata(spark, base_path)
        model_dir = posixpath.join(
            posixpath.dirname(base_path), metadata["model_folder"]
        )
        if metadata["classifier_class"] == LogisticModel.__name__:
            classifier = LogisticModel(
                **filesystem.read_json(spark, f"{model_dir}/classifier")
            )
        elif metadata["classifier_class"] == BoostedTrees.__name__:
            classifier = BoostedTrees.from_json(
                filesystem.read_json(spark, f"{model_dir}/classifier")
            )
        elif metadata["classifier_class"] == RandomForest.__name__:
            classifier = RandomForest.load(spark, f"{model_dir}/classifier")
        else:
            classifier = getattr(classification, metadata["classifier_class"]).load(
                f"{model_dir}/classifier"
            )
        return cls(
            classifier=classifier,
            features=metadata["feature_names"],
            model_type=metadata["model_type"],
            parameters=metadata["model_parameters"],
            cleaner=(
                CleanerModel.load(f"{model_dir}/cleaner")
                if metadata["has_cleaner"]
                else None
            ),
            threshold=metadata["threshold"],
        )


def read_metadata(spark: SparkSession, base_path: str) -> dict[str, Any]:
    """Read a saved model's metadata."""
    if not RiskModel.is_saved(spark, base_path):
        raise FileNotFoundError(f"No model has been saved as {base_path}")
    return filesystem.read_json(spark, _metadata_path(base_path))


def score_table(model_path: str, df: DataFrame) -> DataFrame:
    """Score a table or stream with a saved model."""
    return RiskModel.load(df.sparkSession, model_path).score(df)


def score_subsets(
    models: Sequence[RiskModel],
    subsets: Sequence[Examples],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Score each subset with its corresponding model.

    Returns ``passthrough_cols``, the zero-based ``subset`` index, ``score`` and ``predicted``. Logistic models on
    subsets of the same table share a single scan. Other models use one scan each, since inference dominates their cost.
    """
    source_df = get_shared_source(subsets)
    cleaners = [model.cleaner or CleanerModel([]) for model in models]
    is_linear = all(isinstance(model.classifier, LogisticModel) for model in models)
    if not (source_df and is_linear and all(map(is_numeric_chain, cleaners))):
        scored_dfs = (
            keep(
                project(model.score(subset.rows), {"subset": str(index)}),
                [*passthrough_cols, "subset", "score", "predicted"],
            )
            for index, (model, subset) in enumerate(zip(models, subsets, strict=True))
        )
        return reduce(DataFrame.union, scored_dfs)
    conditions = [subset.origin.condition for subset in subsets]
    cleaned_df = add_cleaned_columns(
        source_df.where(
            " OR ".join(f"({predicate})" for predicate in dict.fromkeys(conditions))
        ),
        cleaners,
    )
    feature_indices, serialized_models = {}, []
    for subset, model in enumerate(models):
        indices = [
            feature_indices.setdefault(name, len(feature_indices))
            for name in cleaned_column_names(cleaned_df, subset, model.features)
        ]
        serialized_models.append(
            json.dumps(
                asdict(model.classifier)
                | {"places": indices, "threshold": model.threshold}
            )
        )
    # Pass the models as data, since generated code for many models would exceed the JVM's compilation limits.
    subset_ids_sql = array_of(
        f"IF({condition}, {subset}, NULL)"
        for subset, condition in enumerate(conditions)
    )
    terms = "zip_with(_model.coefficients, _model.places, (coefficient, place) -> coefficient * _features[place])"
    passthrough_cols = list(map(quoted, passthrough_cols))
    return (
        cleaned_df.selectExpr(
            *passthrough_cols,
            f"CAST({feature_array_sql(feature_indices)} AS array<double>) _features",
            f"{subset_ids_sql} _members",
        )
        .selectExpr(
            *passthrough_cols,
            "_features",
            "explode_outer(array_compact(_members)) AS subset",
        )
        .withColumn(
            "_model",
            get(
                struct_array(
                    serialized_models, DataType.fromDDL(_LOGISTIC_MODEL_SCHEMA)
                ),
                "subset",
            ),
        )
        .withColumn(
            "_score",
            expr(
                f"1 / (1 + exp(-aggregate({terms}, _model.intercept, (a, b) -> a + b)))"
            ),
        )
        .selectExpr(
            *passthrough_cols,
            "subset",
            "_score AS score",
            "INT(_score >= _model.threshold) AS predicted",
        )
    )


def _metadata_path(base_path: str) -> str:
    return f"{base_path}_metadata.json"
