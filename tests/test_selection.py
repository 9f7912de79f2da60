import importlib
import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from riskframe.functions.distributions import correlation_p_value
from riskframe.operators import ordering
from riskframe.operators.selection import (
    correlate,
    drop_correlated,
    kendall,
    select_by_mutual_information,
    select_features,
)
from riskframe.operators.selection.importance import build_tree_learner
from riskframe.operators.splits import stratified_sample
from riskframe.plans import selection
from riskframe.sources.tables import read_table
from tests.builders import (
    make_examples,
    fit_reference_logistic_regression,
    make_classification_data,
    collect_column,
    write_feature_matrix,
)

pytestmark = pytest.mark.usefixtures("small_slices")

METHODS = ["pearson", "spearman", "kendall"]


def brute_force_correlation(x, y, method):
    both_finite = np.isfinite(x) & np.isfinite(y)
    x, y = x[both_finite], y[both_finite]
    if x.nunique() < 2 or y.nunique() < 2:
        return np.nan
    if method == "kendall":
        x, y = (
            np.sign(np.subtract.outer(series.to_numpy(), series.to_numpy())).ravel()
            for series in (x, y)
        )
        return x @ y / np.sqrt((x @ x) * (y @ y))
    return np.corrcoef(*((x.rank(), y.rank()) if method == "spearman" else (x, y)))[
        0, 1
    ]


@pytest.fixture(scope="module")
def awkward():
    rng = np.random.default_rng(6)
    base = rng.normal(size=600)
    is_early = np.arange(600) < 200
    return pd.DataFrame(
        {
            "plain": base,
            "mostly.zero": np.where(
                rng.random(600) < 0.6, rng.choice([0.0, -0.0], 600), base.round(1)
            ),
            "offset": 1e6 + base + rng.normal(size=600),
            "gappy": np.where(
                rng.random(600) < 0.4, rng.choice([np.nan, np.inf], 600), -np.exp(base)
            ),
            "early": np.where(is_early, rng.normal(size=600), np.nan),
            "constant_when_early": np.where(is_early, 0.1, base),
            "late": np.where(is_early, np.nan, base.round()),
            "constant": 0.1,
            "empty": np.nan,
        }
    )


def assert_correlations(spark, pdf, method):
    actual = correlate(spark.createDataFrame(pdf), method=method).table().toPandas()
    pairs = list(combinations(pdf.columns, 2))
    assert list(zip(actual["column_a"], actual["column_b"], strict=True)) == pairs
    assert actual["pair_rows"].tolist() == [
        np.isfinite(pdf[list(pair)]).all(axis=1).sum() for pair in pairs
    ]
    expected = [brute_force_correlation(pdf[a], pdf[b], method) for a, b in pairs]
    np.testing.assert_allclose(
        actual["correlation"].astype(float), expected, rtol=0, atol=1e-9
    )


@pytest.mark.parametrize("method", METHODS)
@pytest.mark.parametrize(
    "columns", [slice(None), slice(3)], ids=["with gaps", "complete"]
)
def test_correlations_match_brute_force(spark, awkward, method, columns):
    assert_correlations(spark, awkward.iloc[:, columns], method)


@pytest.mark.parametrize(
    "coarse_strips", [5000, 3], ids=["cut once", "cut again by tasks"]
)
def test_kendall_with_multilevel_partitioning(
    spark, awkward, monkeypatch, coarse_strips
):
    monkeypatch.setattr(kendall, "MAX_COARSE_STRIPS", coarse_strips)
    monkeypatch.setattr(kendall, "ROWS_PER_STRIP", 25)
    monkeypatch.setattr(kendall, "PAIRS_PER_PASS", 4)
    compare_strip = kendall._compare_strip

    def compare_with_row_limit(strip):
        if len(strip) > 4 * 25:
            raise MemoryError(f"A strip has {len(strip)} rows")
        return compare_strip(strip)

    monkeypatch.setattr(kendall, "_compare_strip", compare_with_row_limit)
    assert_correlations(spark, awkward.iloc[:, :4], "kendall")


@pytest.mark.parametrize("method", METHODS)
def test_empty_table_has_null_correlations(spark, method):
    empty_df = spark.createDataFrame([], "a double, b double")
    assert correlate(empty_df, method=method).table().collect() == [("a", "b", 0, None)]


def test_kendall_job_matches_brute_force(spark, small_data_dir):
    rows = selection.compute_kendall_correlations(spark, small_data_dir).collect()
    pdf = read_table(spark, small_data_dir, "application_train").toPandas()
    assert len(rows) == 21
    for a, b, _, correlation in rows:
        assert correlation == pytest.approx(
            brute_force_correlation(pdf[a], pdf[b], "kendall")
        )


def test_ranks_features_by_target_correlation(spark, awkward, tmp_path):
    pdf = awkward.assign(target=(awkward["offset"] > 1e6 + 1).astype(int))
    pdf.to_parquet(tmp_path / "application_train.parquet")
    actual = selection.rank_by_target_correlation(spark, str(tmp_path)).toPandas()
    imputed = pdf.replace(np.inf, 0).fillna(0)
    expected = [
        brute_force_correlation(imputed[row.feature], imputed["target"], row.method)
        for row in actual.itertuples()
    ]
    np.testing.assert_allclose(actual["correlation"], expected, rtol=0, atol=1e-9)
    for _, ranked in actual.sort_values("feature_rank").groupby("method"):
        assert ranked["abs_correlation"].dropna().is_monotonic_decreasing
        assert ranked["feature"].tolist()[-2:] == ["constant", "empty"]
    assert (
        actual["p_value"].notna()
        == (actual["method"] == "pearson") & actual["correlation"].notna()
    ).all()


def test_p_values_match_closed_form_for_small_n_and_normal_limit_for_large_n():
    for r in (0, 1e-9, 0.3, -0.9, 0.999999):
        assert correlation_p_value(r, 3) == pytest.approx(
            2 * math.acos(abs(r)) / math.pi, rel=1e-10
        )
        assert correlation_p_value(r, 4) == pytest.approx(1 - abs(r), rel=1e-10)
    for num_rows, z_score in (10**8, 0.1), (10**10, 2), (10**13, 9):
        r = z_score / math.sqrt(num_rows - 2.5)
        assert correlation_p_value(r, num_rows) == pytest.approx(
            math.erfc(z_score / math.sqrt(2)), rel=1e-8, abs=0
        )


def test_drops_feature_correlated_with_already_dropped_feature(spark):
    a, b = np.random.default_rng(0).normal(size=(2, 2000))
    points = np.column_stack([a, a + 0.35 * b, a + 0.8 * b, b])
    assert drop_correlated(make_examples(spark, points, np.zeros(2000))).selected == [
        "f0",
        "f3",
    ]


def brute_force_mutual_information(values, labels):
    def digamma(counts):
        return np.r_[0, np.cumsum(1 / np.arange(1, len(values)))][
            np.asarray(counts) - 1
        ]

    distances = np.abs(np.subtract.outer(values, values))
    same_label = np.equal.outer(labels, labels)
    neighbour_counts = (
        distances < np.sort(np.where(same_label, distances, np.inf))[:, [3]]
    ).sum(axis=1)
    return max(
        0,
        digamma(len(values))
        + digamma(3)
        - digamma(same_label.sum(axis=1)).mean()
        - digamma(neighbour_counts).mean(),
    )


@pytest.mark.parametrize("max_slices, budget", [(20_000, 10**6), (2, 40)])
def test_mutual_information_matches_brute_force(
    spark, tmp_path, monkeypatch, max_slices, budget
):
    module = importlib.import_module("riskframe.operators.selection.mutual_information")
    original_func = module._places

    def call_with_row_limit(points):
        if len(points) > budget + 6:
            raise MemoryError(f"A stretch has {len(points)} rows")
        return original_func(points)

    monkeypatch.setattr(ordering, "MAX_SLICES", max_slices)
    monkeypatch.setattr(module, "ROWS_PER_STRETCH", budget)
    monkeypatch.setattr(module, "_places", call_with_row_limit)
    rng = np.random.default_rng(9)
    points = rng.normal(size=(1200, 3))
    labels = (
        np.abs(points[:, 0]) + 0.5 * points[:, 1] + rng.normal(0, 0.3, 1200) > 1.8
    ).astype(int)
    ranking_df = selection.select_mutual_info(
        spark, write_feature_matrix(tmp_path, points, labels)
    )
    expected = [brute_force_mutual_information(values, labels) for values in points.T]
    assert collect_column(ranking_df, "mutual_info", "feature") == pytest.approx(
        expected, abs=1e-9
    )
    assert collect_column(ranking_df, "selected", "feature") == [True, False, False]


def test_mutual_information_of_tied_values(spark):
    labels = np.arange(3000) % 2
    scores = select_by_mutual_information(
        make_examples(spark, np.column_stack([labels, labels * 0]) / 10, labels)
    ).scores
    assert scores == pytest.approx({"f0": np.log(2), "f1": 0}, abs=0.025)
    assert (
        select_by_mutual_information(
            make_examples(spark, np.eye(6), labels[:6])
        ).scores["f0"]
        is None
    )


def fit_reference_rfe(points, labels, min_features):
    """Run recursive feature elimination, mapping each feature count to its remaining columns and fitted coefficients."""
    columns, fits = list(range(points.shape[1])), {}
    while len(columns) >= min_features:
        fits[len(columns)] = (
            columns,
            fit_reference_logistic_regression(points[:, columns], labels),
        )
        columns = np.delete(
            columns, np.abs(fits[len(columns)][1][1:]).round(7).argmin()
        ).tolist()
    return fits


def test_rfe_matches_brute_force_and_drops_constant_features_in_column_order(
    spark, tmp_path
):
    points, labels = make_classification_data(600)
    points[:, [2, 4]] = 3, 1
    ranking_df = selection.select_rfe(
        spark, write_feature_matrix(tmp_path, points, labels)
    )
    fits = fit_reference_rfe(points, labels, 3)
    ranks = collect_column(ranking_df, "ranking", "feature")
    assert ranks == [
        1 + sum(column not in remaining for remaining, _ in fits.values())
        for column in range(6)
    ]
    assert (ranks[2], ranks[4]) == (4, 3)
    assert collect_column(
        ranking_df.where("selected"), "coefficient", "feature"
    ) == pytest.approx(fits[3][1][1:], abs=1e-7)


def test_cross_validated_rfe_matches_brute_force(spark, tmp_path):
    points, labels = make_classification_data(300)
    rows = sorted(
        selection.select_rfe_cv(
            spark, write_feature_matrix(tmp_path, points, labels)
        ).collect()
    )
    by_class = pd.Series(labels).groupby(labels)
    folds = (5 * by_class.cumcount() // by_class.transform("size")).to_numpy()
    accuracies = dict.fromkeys([3, 4, 5, 6], 0)
    for test_mask in (folds == fold for fold in range(5)):
        for size, (columns, coefs) in fit_reference_rfe(
            points[~test_mask], labels[~test_mask], 3
        ).items():
            accuracies[size] += (
                (coefs[0] + points[test_mask][:, columns] @ coefs[1:] > 0)
                == labels[test_mask]
            ).mean() / 5
    assert {row.feature_count: row.mean_accuracy for row in rows} == pytest.approx(
        accuracies
    )
    assert [row for row in rows if row.chosen] == [
        max(rows, key=lambda row: row.mean_accuracy)
    ]
    assert rows[0].features == [
        f"x_{column}" for column in fit_reference_rfe(points, labels, 3)[3][0]
    ]


def test_tree_importance_selects_informative_features(spark, tmp_path):
    points, labels = make_classification_data(1500)
    points[:, 5] = 1
    ranking_df = selection.tree_importance(
        spark, write_feature_matrix(tmp_path, points, labels), str(tmp_path), top_n=2
    )
    for model_type in ("forest", "boosting"):
        importances = collect_column(
            ranking_df.where(f"model_type = '{model_type}'"), "importance", "feature"
        )
        assert (sum(importances), importances[5]) == pytest.approx((1, 0))
        assert read_table(spark, str(tmp_path), f"{model_type}_features").columns == [
            "row_id",
            "target",
            "x_0",
            "x_1",
        ]


def test_boosting_importance_is_normalized_total_gain(spark, tmp_path):
    model = build_tree_learner("gb", n_estimators=12).fit(
        make_examples(spark, *make_classification_data(800))
    )
    model.classifier.save(f"{tmp_path}/trees")
    splits = (
        spark.read.parquet(f"{tmp_path}/trees/data")
        .select("nodeData.*")
        .where("leftChild >= 0")
    )
    features, gains = zip(
        *splits.selectExpr("split.featureIndex", "gain * impurityStats[0]").collect()
    )
    assert list(model.importances.values()) == pytest.approx(
        np.bincount(features, gains, 6) / sum(gains)
    )


def test_most_correlated_feature_ranks_in_top_five_for_both_models(
    spark, large_data_dir
):
    loans = read_table(spark, large_data_dir, "feature_matrix").toPandas()
    non_constant = loans.filter(like="x_").loc[:, lambda pdf: pdf.std() > 0]
    most_correlated = non_constant.corrwith(loans["target"]).abs().idxmax()
    ranks = (
        selection.tree_importance(spark, large_data_dir)
        .where(f"feature = '{most_correlated}'")
        .collect()
    )
    assert [row.feature_rank <= 5 for row in ranks] == [True, True]


def test_importance_forest_is_fully_grown_unless_max_depth_is_set(spark):
    rng = np.random.default_rng(0)
    examples = make_examples(spark, rng.normal(size=(1500, 4)), rng.random(1500) < 0.5)
    full, shallow = (
        build_tree_learner(n_estimators=2, max_depth=depth).fit(examples).classifier
        for depth in (None, 4)
    )
    assert full.trees[0].depth > 10 and shallow.trees[0].depth <= 4


def test_stratified_sample_preserves_class_proportions_and_ignores_row_order(spark):
    examples = make_examples(spark, np.zeros((1000, 1)), np.arange(1000) % 10 == 0)
    sampled_rows = sorted(stratified_sample(examples, 200).rows.collect())
    assert np.bincount([row.target for row in sampled_rows]).tolist() == [180, 20]
    assert (
        sorted(
            stratified_sample(
                examples.with_rows(examples.rows.repartition(3)), 200
            ).rows.collect()
        )
        == sampled_rows
    )
    assert stratified_sample(examples, 1000) is examples


def test_forest_selects_only_features_with_at_least_mean_importance(spark, tmp_path):
    rows = selection.select_features_forest(
        spark, write_feature_matrix(tmp_path, *make_classification_data(800))
    ).collect()
    assert all(row.selected == (row.importance >= 1 / 6) for row in rows)
    assert {"x_0"} <= {row.feature for row in rows if row.selected} <= {"x_0", "x_1"}


def test_configured_selection_keeps_informative_features(spark):
    points, labels = make_classification_data(800)
    points[:, 2], points[:, 3] = 0.01 * points[:, 2], -points[:, 0]
    last_stage = {
        "method": "rfe",
        "estimator": "rf",
        "step": 0.7,
        "n_features": 2,
        "cv": None,
    }
    config = selection.FILTER_STAGES | {"feature_importance": last_stage}
    report = select_features(make_examples(spark, points, labels), config)
    assert report.removed == {
        "low_variance": ["f2"],
        "high_correlation": ["f3"],
        "low_score": ["f4", "f5"],
    }
    assert (report.shapes, report.reduction_percentage) == (((800, 6), (800, 2)), 66.67)


@pytest.mark.parametrize(
    ("config", "complaint"),
    [
        ({"variance_threshold": {"threshold": 100}}, "No feature"),
        ({"feature_importance": {"method": "luck"}}, "Unknown selection method"),
        ({"lasso": {}}, "Unknown selection stage"),
    ],
)
def test_select_features_rejects_invalid_config(spark, config, complaint):
    with pytest.raises(ValueError, match=complaint):
        select_features(make_examples(spark, *make_classification_data(50)), config)


def test_selection_job_writes_selected_features(spark, small_data_dir, tmp_path):
    audit = selection.select_features_audit(spark, small_data_dir, str(tmp_path)).where(
        "outcome = 'selected'"
    )
    selected = [row.feature for row in audit.orderBy("score_rank").collect()]
    assert read_table(spark, str(tmp_path), "selected_features").columns == [
        "row_id",
        "target",
        *selected,
    ]
