"""Test the random forest classifier against a brute-force split search."""

import numpy as np
import pytest

from riskframe.operators.models import Learner, RiskModel, boosting, forest
from tests.builders import make_examples, make_classification_data, collect_column
from tests.plans import count_spark_jobs

POINTS, LABELS = make_classification_data(3000)
QUANTIZED_POINTS = (4 * POINTS).round().clip(-12, 12)


@pytest.fixture(scope="module")
def examples(spark):
    return make_examples(spark, QUANTIZED_POINTS, LABELS)


def collect_scores(model, examples):
    return collect_column(model.score(examples.rows), "score", "row_id")


def brute_force_scores(points, labels, weights, depth, min_leaf_rows):
    def impurity(mask):
        negative_weight, positive_weight = np.bincount(labels[mask], weights[mask], 2)
        return (
            negative_weight * positive_weight / (negative_weight + positive_weight)
            if mask.sum() >= min_leaf_rows
            else np.inf
        )

    scores = np.full(len(labels), np.average(labels, weights=weights))
    split_masks = (
        values <= threshold for values in points.T for threshold in np.unique(values)
    )
    best_split = min(split_masks, key=lambda mask: impurity(mask) + impurity(~mask))
    if depth and impurity(best_split) + impurity(~best_split) < impurity(
        best_split | ~best_split
    ):
        for mask in best_split, ~best_split:
            scores[mask] = brute_force_scores(
                points[mask], labels[mask], weights[mask], depth - 1, min_leaf_rows
            )
    return scores


@pytest.mark.parametrize(
    "room", [1, 400, 10_000], ids=["histograms", "histograms, then groups", "one group"]
)
def test_single_tree_matches_brute_force_split_search(examples, monkeypatch, room):
    monkeypatch.setattr(forest, "MAX_SUBTREE_ROWS", room)
    single_tree_params = {
        "numTrees": 1,
        "bootstrap": False,
        "featureSubsetStrategy": "all",
    }
    model = Learner.of(
        "random_forest", maxDepth=4, minInstancesPerNode=60, **single_tree_params
    ).fit(examples)
    expected = brute_force_scores(
        QUANTIZED_POINTS, LABELS, 1 / np.bincount(LABELS)[LABELS], 4, 60
    )
    np.testing.assert_allclose(collect_scores(model, examples), expected, atol=1e-6)


def test_forest_is_independent_of_batching_and_partitioning(examples, monkeypatch):
    model = Learner.of("random_forest", numTrees=4).fit(examples)
    assert len({tree.feature.tobytes() for tree in model.classifier.trees}) == 4
    assert max(tree.depth for tree in model.classifier.trees) == 15
    for name, value in {
        "MAX_SUBTREE_ROWS": 700,
        "VALUES_PER_WAVE": 1,
        "MIN_TREES_PER_WAVE": 2,
    }.items():
        monkeypatch.setattr(forest, name, value)
    monkeypatch.setattr(boosting, "BLOCK_VALUES", 1)
    refit_model = Learner.of("random_forest", numTrees=4, tasks=5).fit(
        examples.with_rows(examples.rows.repartition(3, "f4"))
    )
    assert collect_scores(refit_model, examples) == collect_scores(model, examples)
    assert refit_model.importances == pytest.approx(model.importances)


def test_small_nodes_avoid_per_level_table_scans(spark, examples):
    examples.require_trainable()
    learners = (
        Learner.of("random_forest", numTrees=5, maxDepth=depth) for depth in (2, 15)
    )
    shallow_jobs, deep_jobs = (
        count_spark_jobs(spark, lambda: learner.fit(examples)) for learner in learners
    )
    assert deep_jobs <= shallow_jobs + 1


def test_tree_batches_share_large_node_scans_within_histogram_limit(
    examples, monkeypatch
):
    sum_dense, scans = forest.sum_dense, []
    monkeypatch.setattr(
        forest, "sum_dense", lambda *args: scans.append(args) or sum_dense(*args)
    )
    for name in "MAX_SUBTREE_ROWS", "VALUES_PER_WAVE", "MIN_TREES_PER_WAVE":
        monkeypatch.setattr(forest, name, 1)
    learner = Learner.of("random_forest", numTrees=3, maxDepth=2)
    shared_scan_model = learner.fit(examples)
    assert len(scans) == 2
    monkeypatch.setattr(forest, "CELLS_PER_SCAN", 1)
    separate_scan_model = learner.fit(examples)
    assert len(scans) == 2 + 3 * 2 and collect_scores(
        separate_scan_model, examples
    ) == collect_scores(shared_scan_model, examples)


def test_fits_tiny_constant_table_and_rejects_invalid_params(spark, tmp_path):
    constant_examples = make_examples(spark, np.ones((2, 1)), [0, 1])
    Learner.of("random_forest").fit(constant_examples).save(spark, f"{tmp_path}/model")
    model = RiskModel.load(spark, f"{tmp_path}/model")
    assert collect_scores(model, constant_examples) == pytest.approx(
        [0.5, 0.5], abs=0.15
    ) and model.importances == {"f0": 0}
    for invalid_params in (
        {"numTrees": 0},
        {"maxBins": 300},
        {"featureSubsetStrategy": "some"},
        {"impurity": "variance"},
    ):
        with pytest.raises(ValueError):
            Learner.of("random_forest", **invalid_params).fit(constant_examples)
