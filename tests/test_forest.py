"""Test the sharded feature importance forest against a recursive reference tree."""

import numpy as np
import pytest

from riskframe.operators.selection import rank_by_tree_importance
from riskframe.operators.selection.forest import (
    balanced_bootstrap,
    grow_forest,
    compute_tree_gains,
)
from tests.builders import make_examples, make_classification_data


def impurity(labels, weights):
    positive_weight = weights @ labels
    return 2 * positive_weight * (1 - positive_weight / weights.sum())


def compute_reference_gains(features, labels, weights, depth):
    gains = np.zeros(features.shape[1])
    splits = [
        (feature, values <= value)
        for feature, values in enumerate(features.T)
        for value in np.unique(values)[:-1]
    ]
    if depth and splits and impurity(labels, weights):
        impurities = [
            sum(impurity(labels[mask], weights[mask]) for mask in (left, ~left))
            for _, left in splits
        ]
        feature, left = splits[np.argmin(impurities)]
        gains[feature] = impurity(labels, weights) - min(impurities)
        gains += sum(
            compute_reference_gains(
                features[mask], labels[mask], weights[mask], depth - 1
            )
            for mask in (left, ~left)
        )
    return gains


def grow(features, labels, weights, **options):
    ranks = np.array(
        [np.unique(values, return_inverse=True)[1] for values in features.T]
    )
    distinct_row_ids = np.unique(features, axis=0, return_inverse=True)[1].ravel()
    return compute_tree_gains(
        ranks, distinct_row_ids, labels, weights, np.random.default_rng(0), **options
    )


@pytest.mark.parametrize("seed", range(3))
def test_tree_without_feature_subsampling_matches_recursive_reference(seed):
    # Three equally informative features keep the nodes large enough to avoid tied splits.
    features = make_classification_data(2000, seed)[0]
    weights = np.random.default_rng(seed).integers(0, 9, 2000)
    labels = (
        np.random.default_rng(seed + 9).random(2000)
        < 0.1 + 0.8 * (features[:, :3] > 0).mean(axis=1)
    ).astype(int)
    gains, depth = grow(features, labels, weights, max_depth=3, tries=6)
    in_bag = weights > 0
    assert depth == 3 and gains == pytest.approx(
        compute_reference_gains(features[in_bag], labels[in_bag], weights[in_bag], 3)
    )


def test_full_tree_leaves_only_duplicate_row_impurity_despite_constant_features():
    features = np.zeros((300, 25))
    labels = np.random.default_rng(1).integers(0, 2, 300)
    features[:, 7], weights = np.arange(300).clip(min=9), np.ones(300, int)
    gains, _ = grow(features, labels, weights)
    assert (
        gains[7]
        == gains.sum()
        == pytest.approx(
            impurity(labels, weights) - impurity(labels[:10], weights[:10])
        )
    )


def test_balanced_bootstrap_samples_each_row_once_per_tree_on_average():
    counts = np.array(list(balanced_bootstrap(5000, 40, np.random.default_rng(0))))
    assert (counts.sum(axis=0) == 40).all() and (counts == 0).mean(
        axis=1
    ) == pytest.approx([0.363] * 40, abs=0.03)


def test_uses_all_rows_when_shards_outnumber_trees(spark):
    forest = grow_forest(
        make_examples(spark, *make_classification_data(3000)), trees=10, shard_rows=100
    ).collect()
    assert (
        len(forest) == 30
        and sum(tree.rows for tree in forest) == 3000
        and max(tree.rows for tree in forest) < 150
    )


def test_sharded_importances_approximate_single_shard_and_ignore_partitioning(spark):
    examples = make_examples(spark, *make_classification_data(4000))
    baseline, sharded = (
        rank_by_tree_importance(examples, max_rows=max_rows).scores
        for max_rows in (4000, 1000)
    )
    assert (
        sharded == pytest.approx(baseline, abs=0.03)
        and sharded != baseline
        and baseline["f0"] > baseline["f1"] > 1 / 6
    )
    assert (
        rank_by_tree_importance(
            examples.with_rows(examples.rows.repartition(3, "f2"))
        ).scores
        == baseline
    )


def test_constant_features_have_zero_importance_and_single_class_raises(spark):
    constant_examples = make_examples(spark, np.zeros((20, 2)), np.arange(20) % 2)
    assert rank_by_tree_importance(constant_examples, max_rows=1).scores == {
        "f0": 0,
        "f1": 0,
    }
    with pytest.raises(ValueError, match="both classes"):
        rank_by_tree_importance(constant_examples.of_classes(1))
