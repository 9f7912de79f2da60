"""Test distributed histogram-based gradient boosting against a brute-force split search."""

import numpy as np
import pytest

from riskframe.operators import batches
from riskframe.operators.models import Learner, boosting
from tests.builders import make_examples, make_classification_data, collect_column
from tests.plans import count_spark_jobs

POINTS, LABELS = make_classification_data(3000)
QUANTIZED_POINTS = POINTS.round(1).clip(-3, 3)


@pytest.fixture(scope="module")
def examples(spark):
    return make_examples(spark, QUANTIZED_POINTS, LABELS)


def brute_force_scores(features, labels, num_rounds, max_leaves, reg_param):
    margins = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    for _ in range(num_rounds):
        probabilities = 1 / (1 + np.exp(-margins))
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        leaves = [np.arange(len(labels))]

        def leaf_gain(rows):
            return (
                gradients[rows].sum() ** 2 / (hessians[rows].sum() + reg_param)
                if len(rows) >= 20
                else -np.inf
            )

        while len(leaves) < max_leaves:
            splits = [
                (
                    leaf_idx,
                    rows[values[rows] <= threshold],
                    rows[values[rows] > threshold],
                )
                for leaf_idx, rows in enumerate(leaves)
                for values in features.T
                for threshold in np.unique(values)
            ]
            leaf_idx, *children = max(
                splits,
                key=lambda split: leaf_gain(split[1])
                + leaf_gain(split[2])
                - leaf_gain(leaves[split[0]]),
            )
            leaves[leaf_idx : leaf_idx + 1] = children
        for rows in leaves:
            margins[rows] -= (
                0.1 * gradients[rows].sum() / (hessians[rows].sum() + reg_param)
            )
    return 1 / (1 + np.exp(-margins))


def test_leafwise_growth_matches_brute_force_regardless_of_leaf_guess_and_partitioning(
    examples, monkeypatch
):
    no_sampling_params = {
        "subsamplingRate": 1.0,
        "columnSamplingRate": 1.0,
        "class_weight": None,
    }
    params = {"maxIter": 4, "maxLeaves": 9, "regParam": 2.0, **no_sampling_params}
    model = Learner.of("boosted_leafwise", **params).fit(examples)
    actual = collect_column(model.score(examples.rows), "score", "row_id")
    np.testing.assert_allclose(
        actual, brute_force_scores(QUANTIZED_POINTS, LABELS, 4, 9, 2.0), atol=1e-5
    )

    monkeypatch.setattr(
        boosting, "_guess_leaves", lambda *_: [((5, 7, False),), ((5, 7, True),)]
    )
    for name, value in {
        "BLOCK_VALUES": 1,
        "MAX_REAPPLIED_TREES": 0,
        "CACHES_PER_CHECKPOINT": 2,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    monkeypatch.setattr(batches, "MAX_GATHERED_VALUES", 1)
    repartitioned = examples.with_rows(examples.rows.repartition(3, "f4"))
    assert (
        Learner.of("boosted_leafwise", tasks=5, **params).fit(repartitioned).classifier
        == model.classifier
    )


def test_fit_is_unaffected_by_cache_eviction(spark, examples, monkeypatch):
    learner = Learner.of("boosted_leafwise", maxIter=5)
    original_histograms = boosting._CachedBlocks.histograms
    monkeypatch.setattr(boosting, "MAX_REAPPLIED_TREES", 0)
    baseline = learner.fit(examples)
    monkeypatch.setattr(
        boosting._CachedBlocks,
        "histograms",
        lambda *args: spark.catalog.clearCache() or original_histograms(*args),
    )
    assert learner.fit(examples).classifier == baseline.classifier


def test_presets_respect_leaf_and_depth_limits_and_sample_columns_per_tree(examples):
    leafwise, depthwise = (
        Learner.of(f"boosted_{name}", maxIter=8).fit(examples).classifier.trees
        for name in ("leafwise", "depthwise")
    )
    assert {len(tree) for tree in leafwise} == {31} and max(
        len(path) for tree in leafwise for path in tree
    ) > 6
    assert max(map(len, depthwise)) > 31 and {
        max(map(len, tree)) for tree in depthwise
    } == {6}
    features_per_tree = [
        frozenset(split[0] for path in tree for split in path) for tree in leafwise
    ]
    assert max(map(len, features_per_tree)) == 5 and len(set(features_per_tree)) > 1


def test_correct_leaf_guess_needs_one_scan_per_tree(spark, examples):
    two_tree_jobs, six_tree_jobs = (
        count_spark_jobs(
            spark, lambda: Learner.of("boosted_leafwise", maxIter=n).fit(examples)
        )
        for n in (2, 6)
    )
    assert six_tree_jobs - two_tree_jobs <= 4


def test_binning_uses_bounded_sample_but_training_uses_all_rows(spark, monkeypatch):
    monkeypatch.setattr(boosting, "MAX_SAMPLE_ROWS", 100)
    examples = make_examples(spark, (POINTS[:, :1] > 0).astype(float), LABELS)
    model = Learner.of(
        "boosted_plain", maxIter=6, stepSize=1.0, subsamplingRate=1.0
    ).fit(examples)
    groups = model.score(examples.rows).groupBy("score").avg("target").collect()
    assert len(groups) == 2 and all(
        score == pytest.approx(bad_rate, abs=1e-4) for score, bad_rate in groups
    )


def test_constant_features_predict_base_rate_and_invalid_params_raise(spark):
    constant_examples = make_examples(spark, np.ones((40, 1)), np.arange(40) % 4 == 0)
    model = Learner.of("boosted_plain", maxIter=2, subsamplingRate=1.0).fit(
        constant_examples
    )
    assert model.score(constant_examples.rows).first().score == pytest.approx(
        0.25
    ) and model.importances == {"f0": 0}
    with pytest.raises(ValueError, match="limit on its trees"):
        Learner.of("boosted_leafwise", maxLeaves=None).fit(constant_examples)


def test_scan_collects_one_aggregated_row_regardless_of_task_count(
    examples, monkeypatch
):
    dataframe_cls = type(examples.rows)
    collected_row_counts = []

    def record_row_counts(action):
        def wrapper(df):
            result = action(df)
            if df.columns == ["total"]:
                collected_row_counts.append(len(result))
            return result

        return wrapper

    for name in "collect", "toArrow":
        monkeypatch.setattr(
            dataframe_cls, name, record_row_counts(getattr(dataframe_cls, name))
        )
    Learner.of("boosted_plain", maxIter=2, tasks=12).fit(examples)
    assert set(collected_row_counts) == {1}
