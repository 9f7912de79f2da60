"""Feature selectors that score each feature by its relevance to the label."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier

from riskframe.functions.arguments import require_choice
from riskframe.functions.draws import DEFAULT_SEED
from riskframe.operators.examples import Examples
from riskframe.operators.models import Learner
from riskframe.operators.selection.forest import (
    SHARD_ROWS,
    grow_forest,
    compute_forest_importances,
)
from riskframe.operators.selection.mutual_information import mutual_information
from riskframe.operators.selection.ranking import Ranking, resolve_feature_count
from riskframe.operators.statistics import Moments

# A forest that is also used for prediction is grown to Spark ML's maximum depth. Its node count is proportional
# to its row count and it must fit in one process, so the number of training rows is capped.
MAX_TREE_DEPTH = 30
MAX_FOREST_ROWS = 100_000


def select_by_anova(examples: Examples, n_features: int | None = None) -> Ranking:
    """Select features by the one-way ANOVA F statistic, reported as ``None`` if undefined or infinite."""
    scores = {
        name: _f_statistic(class_moments)
        for name, class_moments in examples.class_moments.items()
    }
    return Ranking.top(examples, scores, resolve_feature_count(examples, n_features))


def _f_statistic(class_moments: Sequence[Moments]) -> float | None:
    n_rows = sum(moments.count for moments in class_moments)
    ss_within = math.fsum(moments.count * moments.variance for moments in class_moments)
    if len(class_moments) < 2 or not ss_within:
        return None
    grand_mean = (
        math.fsum(moments.count * moments.mean for moments in class_moments) / n_rows
    )
    ss_between = math.fsum(
        moments.count * (moments.mean - grand_mean) ** 2 for moments in class_moments
    )
    return (
        ss_between
        / (len(class_moments) - 1)
        / (ss_within / (n_rows - len(class_moments)))
    )


def select_by_mutual_information(
    examples: Examples, n_features: int | None = None, seed: int = DEFAULT_SEED
) -> Ranking:
    """Select features by mutual information with the label, which also captures nonlinear relationships."""
    return Ranking.top(
        examples,
        mutual_information(examples, seed=seed),
        resolve_feature_count(examples, n_features),
    )


def build_tree_learner(
    model_type: str = "rf",
    n_estimators: int = 100,
    seed: int = DEFAULT_SEED,
    max_depth: int | None = None,
    max_rows: int | None = MAX_FOREST_ROWS,
) -> Learner:
    """Build an unweighted random forest (``rf``) or gradient boosting (``gb``) learner for ranking and prediction.

    ``max_depth`` defaults to 30 for the forest and 3 for boosting. Above ``max_rows`` rows, the forest is fitted to
    a stratified sample of about that size; ``None`` disables sampling. Boosting always uses all rows.
    """
    require_choice(model_type, ("rf", "gb"), "tree model")
    if model_type == "gb":
        # Spark ML's gradient-boosted trees score splits by impurity decrease, as the forests do.
        params = {
            "maxIter": n_estimators,
            "maxDepth": max_depth or 3,
            "stepSize": 0.1,
            "seed": seed,
        }
        return Learner("boosted_ranking", GBTClassifier, params)
    params = {
        "numTrees": n_estimators,
        "maxDepth": max_depth or MAX_TREE_DEPTH,
        "minInstancesPerNode": 1,
    }
    return Learner.of(
        "random_forest", **params, max_rows=max_rows, class_weight=None, seed=seed
    )


def rank_by_tree_importance(
    examples: Examples,
    n_features: int | None = None,
    model_type: str = "rf",
    n_estimators: int = 100,
    seed: int = DEFAULT_SEED,
    max_depth: int | None = None,
    max_rows: int = SHARD_ROWS,
) -> Ranking:
    """Rank features by normalized impurity decrease in a random forest (``rf``) or boosted trees (``gb``).

    Both models train on every row, and all features are selected by default. The forest's trees are fully grown unless
    ``max_depth`` is set, each on a shard of up to about ``max_rows`` rows; see ``forest.grow_forest``.
    """
    n_selected = (
        len(examples.features)
        if n_features is None
        else resolve_feature_count(examples, n_features)
    )
    if model_type == "rf":
        importances = compute_forest_importances(
            examples, grow_forest(examples, n_estimators, max_depth, max_rows, seed)
        )
    else:
        importances = (
            build_tree_learner(model_type, n_estimators, seed, max_depth)
            .fit(examples)
            .importances
        )
    return Ranking.top(examples, importances, n_selected)


def select_by_forest(
    examples: Examples,
    n_features: int | None = None,
    seed: int = DEFAULT_SEED,
    max_depth: int | None = None,
    max_rows: int = SHARD_ROWS,
) -> Ranking:
    """Select up to ``n_features`` features with at least average importance in :func:`rank_by_tree_importance`."""
    max_features = resolve_feature_count(examples, n_features)
    importances = rank_by_tree_importance(
        examples, seed=seed, max_depth=max_depth, max_rows=max_rows
    ).scores
    n_above_average = sum(
        importance >= 1 / len(importances) for importance in importances.values()
    )
    return Ranking.top(examples, importances, min(max_features, n_above_average))
