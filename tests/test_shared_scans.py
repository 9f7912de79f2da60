"""Tests that models fitted on multiple subsets in shared scans match models fitted individually."""

import numpy as np
import pytest

from riskframe.operators import chains
from riskframe.operators.chains import PipelineConfig, backtest, tune
from riskframe.operators.models import Learner, validate_across_folds
from riskframe.operators.models.risk_model import score_subsets
from riskframe.operators.selection import eliminate_with_validation
from riskframe.operators.splits import make_stratified_folds
from riskframe.plans.models import SCORECARD_CONFIG, TUNING_CONFIGURATIONS
from tests.builders import NAN, make_examples, make_classification_data
from tests.plans import count_spark_jobs, get_query_plan

POINTS, LABELS = make_classification_data(1200)

CHAINS = {
    "every numeric step": PipelineConfig(
        cleaning={
            "missing_values": {"strategy": "mean"},
            "outliers": {"columns": ["F0", "f1"]},
            "normalization": {"method": "robust"},
            "binary_features": {"columns": ["f0", "f2"], "thresholds": {"f2": 0.3}},
        },
        selection={
            "correlation_removal": {"threshold": 0.7},
            "feature_importance": {"method": "f_classif"},
        },
    ),
    "trees": PipelineConfig(
        {"missing_values": {}}, model={"model_type": "boosted_plain", "maxIter": 2}
    ),
    "trimming": PipelineConfig({"missing_values": {}, "outliers": {"method": "trim"}}),
}


@pytest.fixture(scope="module")
def examples(spark):
    return make_examples(spark, POINTS, LABELS)


@pytest.mark.parametrize("name", CHAINS)
def test_pipeline_fit_many_matches_individual_fit(spark, monkeypatch, name):
    monkeypatch.setattr(chains, "MAX_SHARED_COLUMNS", 12)
    points_with_nans = np.where(
        np.random.default_rng(0).random(POINTS.shape) < 0.1, NAN, POINTS
    )
    training, held_out = zip(
        *make_stratified_folds(make_examples(spark, points_with_nans, LABELS), 3)
    )
    models = CHAINS[name].fit_many(training)
    scores = dict(
        score_subsets(models, held_out, ["row_id"])
        .where("subset = 1")
        .select("row_id", "score")
        .collect()
    )
    reference_model = CHAINS[name].fit(training[1])
    assert models[1].features == reference_model.features
    assert scores == pytest.approx(
        dict(
            reference_model.score(held_out[1].rows).select("row_id", "score").collect()
        )
    )


def test_overlapping_subsets_are_scored_in_one_scan(examples):
    subsets = [
        examples.subset(f"row_id < {end}").with_features(names)
        for end, names in [(300, ["f1"]), (900, ["f0"])]
    ]
    scored_df = score_subsets(
        Learner.of("logistic").fit_many(subsets), subsets, ["row_id"]
    )
    assert sorted(scored_df.groupBy("subset").count().collect()) == [(0, 300), (1, 900)]
    assert get_query_plan(scored_df).count("Scan") == 1


@pytest.mark.parametrize(
    "task", ["cross-validation", "elimination", "tuning", "backtest"]
)
def test_spark_job_count_does_not_grow_with_folds_or_periods(spark, examples, task):
    dated = examples.with_rows(
        examples.rows.selectExpr(
            "*", "add_months(DATE'2021-01-01', INT(row_id % 12)) AS day"
        )
    )
    run_task = {
        "cross-validation": lambda n_splits: validate_across_folds(
            examples, Learner.of("logistic"), n_splits
        ),
        "elimination": lambda n_splits: eliminate_with_validation(
            examples, 5, cv=n_splits
        ),
        "tuning": lambda n_splits: tune(
            examples,
            {"lean": PipelineConfig(**TUNING_CONFIGURATIONS["lean"])},
            n_splits,
        ),
        "backtest": lambda n_splits: backtest(
            dated, "day", PipelineConfig(**SCORECARD_CONFIG), months=12 // n_splits
        ),
    }[task]
    jobs_3_splits, jobs_12_splits = (
        count_spark_jobs(spark, lambda: run_task(n_splits)) for n_splits in (3, 12)
    )
    # With more models, the slowest to converge may need one or two extra Newton iterations.
    assert jobs_12_splits <= jobs_3_splits + 2
