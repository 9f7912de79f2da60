"""End-to-end jobs that build the client feature table from raw tables, train a model and score applicants."""

from __future__ import annotations

import logging
import operator
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.columns import (
    CLIENT_ID,
    LABEL,
    feature_columns,
    project,
    union_tables,
)
from riskframe.operators.cleaning import Cleaner, CleanerModel
from riskframe.operators.evaluation import Baseline, Scores, evaluate, stability_index
from riskframe.operators.evaluation.classification import DEFAULT_THRESHOLD
from riskframe.operators.examples import Examples
from riskframe.operators.features import build_client_table
from riskframe.operators.features.client_table import SOURCE_TABLE
from riskframe.operators.models import Learner, TrainingRun, score_table
from riskframe.operators.sampling import rebalance
from riskframe.operators.selection import SelectionReport, select_features
from riskframe.operators.splits import SPLIT, split_at_random
from riskframe.plans.features import AS_OF
from riskframe.plans.selection import FILTER_STAGES
from riskframe.runtime import compilable_code, map_concurrently, generate_shared_path
from riskframe.sources.schemas import APPLICATION_TABLES, HISTORY_TABLES
from riskframe.sources.sinks import save_and_reload, save_and_reload_partitioned
from riskframe.sources.tables import read_tables

log = logging.getLogger(__name__)

WIDE_CLEANING = {
    "missing_values": {"strategy": "median"},
    "rare_categories": {"threshold": 0.01},
    "categorical_encoding": {"method": "one-hot"},
}
# Tree models need no scaling, so the variance threshold is low enough to keep naturally small ratios.
WIDE_SELECTION = FILTER_STAGES | {
    "variance_threshold": {"threshold": 1e-4},
    "feature_importance": {"method": "tree_based", "n_features": 50},
}
NEW_APPLICANT_SPLIT = "new"


@dataclass(frozen=True)
class ModellingConfig:
    """Per-stage arguments passed to ``split_at_random``, ``Cleaner``, ``select_features``,
    ``rebalance`` and ``Learner.of``. The default random forest applies its own class weights.
    """

    as_of: datetime = AS_OF
    split: Mapping[str, Any] = field(default_factory=dict)
    cleaning: Mapping[str, Mapping[str, Any]] = field(
        default_factory=WIDE_CLEANING.copy
    )
    selection: Mapping[str, Mapping[str, Any]] = field(
        default_factory=WIDE_SELECTION.copy
    )
    rebalancing: Mapping[str, Any] = field(default_factory=lambda: {"method": "none"})
    model: Mapping[str, Any] = field(
        default_factory=lambda: {"model_type": "random_forest"}
    )
    threshold: float = DEFAULT_THRESHOLD


def raw_tables_to_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ModellingConfig = ModellingConfig(),
) -> DataFrame:
    """Train a risk model from the raw tables and return every applicant's split and score.

    All stages are fitted on the training split only. The output directory contains the client table
    partitioned by split, the feature selection audit, the model, its evaluation on the validation
    and test splits, the new applicants' scores, and their stability index against the test scores.
    """
    folder = output_dir or generate_shared_path(spark, "modelling")
    learner = Learner.of(**config.model)
    with compilable_code(spark):
        clients_df = save_and_reload_partitioned(
            _split_client_table(spark, data_dir, config),
            f"{folder}/client_features",
            SPLIT,
        )
        train_df = clients_df.where(f"{SPLIT} = 'train'").drop(SOURCE_TABLE, SPLIT)
        cleaner, selection = _clean_and_select(train_df, config)
        fitted_model = learner.fit(
            rebalance(selection.examples, **config.rebalancing).examples
        )
        model = replace(
            fitted_model, cleaner=cleaner.without_trimming(), threshold=config.threshold
        )
        run = TrainingRun.of(
            model,
            selection.examples.with_rows(
                clients_df.where(f"{SPLIT} <> '{NEW_APPLICANT_SPLIT}'")
            ),
        )

    def write_reports() -> None:
        save_and_reload(selection.audit(), f"{folder}/feature_selection")
        held_out_scores = Scores.of(
            run.scored.where(f"{SPLIT} <> 'train'"), groups=[SPLIT], row_id=CLIENT_ID
        )
        evaluate(held_out_scores, config.threshold).save(f"{folder}/evaluation")

    save_and_score = partial(
        _save_model_and_score,
        run,
        clients_df.where(f"{SPLIT} = '{NEW_APPLICANT_SPLIT}'"),
        folder,
    )
    _, new_scores_df = map_concurrently(
        spark, operator.call, [write_reports, save_and_score]
    )
    return union_tables(
        dict(zip(APPLICATION_TABLES, (run.scored, new_scores_df), strict=True)),
        SOURCE_TABLE,
    )


def _split_client_table(
    spark: SparkSession, data_dir: str, config: ModellingConfig
) -> DataFrame:
    """Build the client table, assigning ``split`` before feature columns widen the application tables."""
    tables = read_tables(spark, data_dir, [*APPLICATION_TABLES, *HISTORY_TABLES])
    labelled_df, new_df = (tables[name] for name in APPLICATION_TABLES)
    split_dfs = split_at_random(
        labelled_df.where(f"{LABEL} IN (0, 1)"), **config.split
    ), project(new_df, {SPLIT: f"'{NEW_APPLICANT_SPLIT}'"})
    return build_client_table(
        tables | dict(zip(APPLICATION_TABLES, split_dfs, strict=True)), config.as_of
    )


def _save_model_and_score(
    run: TrainingRun, new_applicants: DataFrame, folder: str
) -> DataFrame:
    """Save the model, reload it to score the new applicants, and check their scores for drift."""
    run.save(f"{folder}/model")
    scores_df = save_and_reload(
        score_table(f"{folder}/model", new_applicants).select(*run.scored.columns),
        f"{folder}/new_scores",
    )
    baseline = Baseline.learn(run.scored.where(f"{SPLIT} = 'test'"), "score")
    stability_df = save_and_reload(
        stability_index(baseline.count(scores_df, "score")), f"{folder}/score_stability"
    )
    log.info("Stability of the new applicants' scores: %s", stability_df.first())
    return scores_df


def select_wide_client_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ModellingConfig = ModellingConfig(),
) -> DataFrame:
    """Select and save at most 50 of the labelled applicants' 500+ features, and return the selection audit."""
    tables = read_tables(spark, data_dir, ["application_train", *HISTORY_TABLES])
    clients_df = (
        build_client_table(tables, config.as_of)
        .where(f"{LABEL} IN (0, 1)")
        .drop(SOURCE_TABLE)
    )
    folder = output_dir or generate_shared_path(spark, "selection")
    with compilable_code(spark):
        _, selection = _clean_and_select(
            save_and_reload(clients_df, f"{folder}/labelled_client_features"), config
        )
        save_and_reload(selection.examples.table, f"{folder}/selected_features")
    return selection.audit().withColumnsRenamed(
        {"score": "importance", "score_rank": "importance_rank"}
    )


def _clean_and_select(
    train_df: DataFrame, config: ModellingConfig
) -> tuple[CleanerModel, SelectionReport]:
    cleaner = Cleaner(config.cleaning).fit(train_df)
    cleaned_df = cleaner.transform(train_df)
    examples = Examples(cleaned_df, feature_columns(cleaned_df), row_id=CLIENT_ID)
    return cleaner, select_features(examples, config.selection)
