"""Jobs that handle class imbalance by resampling the feature matrix or computing class weights.

Each resampling job returns the sampling outcome for every row, logs the class counts before and after,
and writes the rebalanced rows to the ``training_set`` table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.columns import CLIENT_ID, LABEL, keep, existing_columns
from riskframe.operators.examples import Examples
from riskframe.operators.joins import LookupTable
from riskframe.operators.sampling import (
    class_weight_table,
    rebalance,
    with_sample_weights,
)
from riskframe.operators.sampling.oversampling import bootstrap_classes
from riskframe.operators.sampling.resampled import Resampled, compute_sizes_at_ratio
from riskframe.sources.sinks import write_output
from riskframe.sources.tables import read_feature_matrix, read_table

SMOTE_THEN_EQUAL_CLASSES = {
    "method": "combined",
    "combined_method": "manual",
    "over_strategy": 0.5,
    "under_strategy": 1.0,
}

# Per-row diagnostic columns that a rebalancing method may produce.
_OUTCOME_COLUMNS = (
    "mean_distance",
    "nearest_id",
    "kept",
    "copies",
    "weight",
    "borderline",
    "base_id",
    "neighbour_id",
    "gap",
)


def rebalance_by_config(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Mapping[str, Any] = SMOTE_THEN_EQUAL_CLASSES,
) -> DataFrame:
    """Rebalance using ``config`` and save the result. Defaults to SMOTE, then undersampling to equal class sizes."""
    return _rebalance(spark, data_dir, output_dir, **config)


def undersample_random(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Randomly undersample the majority class to twice the minority class size."""
    return _rebalance(
        spark, data_dir, output_dir, "undersample", undersample_method="random"
    )


def undersample_nearmiss(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Undersample the majority class to a 2:1 ratio with NearMiss, keeping the rows closest to the minority class."""
    return _rebalance(
        spark, data_dir, output_dir, "undersample", undersample_method="nearmiss"
    )


def undersample_tomek(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove majority class rows in Tomek links (mutual nearest neighbours from different classes)."""
    return _rebalance(
        spark, data_dir, output_dir, "undersample", undersample_method="tomek"
    )


def approx_undersample_tomek(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like :func:`undersample_tomek`, but with approximate nearest neighbours for very large training sets."""
    return _rebalance(
        spark,
        data_dir,
        output_dir,
        "undersample",
        undersample_method="tomek",
        exact=False,
    )


def oversample_random(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resample the minority class with replacement to half the majority class size, regardless of its original size."""
    dataset = read_feature_matrix(spark, data_dir)
    return _save_and_report_outcome(
        dataset,
        bootstrap_classes(dataset, compute_sizes_at_ratio(dataset, 0.5)).reported(),
        output_dir,
    )


def oversample_smote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample the minority class to half the majority class size with SMOTE."""
    return _rebalance(
        spark, data_dir, output_dir, "oversample", oversample_method="smote"
    )


def approx_oversample_smote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like :func:`oversample_smote`, but with approximate nearest neighbours for very large training sets."""
    return _rebalance(
        spark,
        data_dir,
        output_dir,
        "oversample",
        oversample_method="smote",
        exact=False,
    )


def oversample_adasyn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample with ADASYN, generating more synthetic minority rows where majority class neighbours dominate."""
    return _rebalance(
        spark, data_dir, output_dir, "oversample", oversample_method="adasyn"
    )


def oversample_borderline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample with Borderline-SMOTE, generating synthetic rows only from minority rows near the class boundary."""
    return _rebalance(
        spark, data_dir, output_dir, "oversample", oversample_method="borderline_smote"
    )


def smote_tomek(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample with SMOTE, then remove both rows of each Tomek link."""
    return _rebalance(
        spark, data_dir, output_dir, "combined", combined_method="smote_tomek"
    )


def smote_enn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply SMOTE, then edited nearest neighbours (ENN) to keep rows whose three nearest neighbours share their class."""
    return _rebalance(
        spark, data_dir, output_dir, "combined", combined_method="smote_enn"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for the labelled applications."""
    return class_weight_table(read_table(spark, data_dir, "application_train"))


def sample_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each labelled application a balanced class weight and a custom weight that upweights bad loans 5x."""
    labels_df = read_table(spark, data_dir, "application_train").select(
        CLIENT_ID, LABEL
    )
    weights_df = write_output(
        class_weight_table(labels_df), output_dir, "class_weights"
    )
    return with_sample_weights(
        LookupTable(weights_df, [LABEL]).join(labels_df), {1: 5}, output="custom_weight"
    )


def _rebalance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    method: str,
    **options: Any,
) -> DataFrame:
    dataset = read_feature_matrix(spark, data_dir)
    return _save_and_report_outcome(
        dataset, rebalance(dataset, method, **options), output_dir
    )


def _save_and_report_outcome(
    dataset: Examples, result: Resampled, output_dir: str | None
) -> DataFrame:
    write_output(result.examples.rows, output_dir, "training_set")
    outcome_columns = existing_columns(result.outcome, _OUTCOME_COLUMNS)
    feature_columns: Sequence[str] = (
        dataset.features if "gap" in outcome_columns else []
    )
    return keep(
        result.outcome,
        [dataset.row_id, dataset.label, *outcome_columns, *feature_columns],
    )
