from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.classification import LogisticRegression

from riskframe.operators.models import (
    Learner,
    RiskModel,
    compare_rebalancing,
    read_metadata,
    score_table,
    train_and_measure,
)
from riskframe.operators.models.logistic import LogisticModel
from riskframe.operators.splits import hold_out_latest
from riskframe.plans import models
from riskframe.sources.tables import read_table
from tests.builders import (
    auc,
    make_examples,
    fit_reference_logistic_regression,
    make_classification_data,
    collect_column,
    write_feature_matrix,
)

POINTS, LABELS = make_classification_data(1500)
BALANCED_WEIGHTS = len(LABELS) / (2 * np.bincount(LABELS)[LABELS])


@pytest.fixture(scope="module")
def examples(spark):
    return make_examples(spark, POINTS, LABELS)


@pytest.fixture(scope="module")
def split(examples):
    return hold_out_latest(examples, "row_id")


@pytest.fixture(scope="module")
def loans(tmp_path_factory):
    return write_feature_matrix(tmp_path_factory.mktemp("loans"), POINTS, LABELS)


def get_intercept_and_coefficients(model):
    return [model.classifier.intercept, *model.coefficients.values()]


def test_logistic_coefficients_match_reference_and_spark_ml(spark, loans, examples):
    actual = collect_column(models.train_logistic(spark, loans), "coefficient", "term")
    assert actual == pytest.approx(
        fit_reference_logistic_regression(POINTS, LABELS, BALANCED_WEIGHTS), abs=1e-8
    )
    spark_ml_params = {
        "regParam": 1 / len(LABELS),
        "standardization": False,
        "class_weight": "balanced",
    }
    assert get_intercept_and_coefficients(
        Learner("lbfgs", LogisticRegression, spark_ml_params).fit(examples)
    ) == pytest.approx(actual, abs=1e-4)


def test_logistic_fit_converges_from_poor_warm_start_on_separable_unscaled_data(spark):
    features = np.column_stack([LABELS + POINTS[:, 2] / 10, 1e5 + 1e4 * POINTS[:, 3]])
    examples = make_examples(spark, features, LABELS)
    learner = Learner.of("logistic", class_weight=None)
    model = learner.fit(examples)
    residuals = (
        1
        / (
            1
            + np.exp(
                -model.classifier.intercept - features @ model.classifier.coefficients
            )
        )
        - LABELS
    )
    assert (residuals @ features + model.classifier.coefficients) / features.std(
        axis=0
    ) == pytest.approx([0, 0], abs=1e-6)
    poor_warm_start = replace(model, classifier=LogisticModel([-8.0, 0.0], 4.0))
    assert get_intercept_and_coefficients(
        learner.fit(examples, similar=poor_warm_start)
    ) == pytest.approx(get_intercept_and_coefficients(model), abs=1e-6)


def test_leaf_score_equals_weighted_positive_rate_of_training_rows(spark, loans):
    train = models.train_decision_tree(spark, loans).where("split = 'train'").toPandas()
    train["weight"] = 1 / train.groupby("target")["target"].transform("size")
    for score, leaf in train.groupby("score"):
        assert len(leaf) >= 5
        assert score == pytest.approx(
            np.average(leaf["target"], weights=leaf["weight"])
        )


@pytest.mark.parametrize(
    "learner",
    [
        Learner.of("logistic"),
        Learner.of("random_forest", numTrees=20),
        Learner.of("boosted_depthwise", maxIter=10, maxDepth=3),
    ],
    ids=lambda learner: learner.model_type,
)
def test_model_outperforms_single_features_and_scores_identically_after_reload(
    spark, split, learner, tmp_path
):
    run = train_and_measure(split, learner, threshold=0.4)
    scored = run.scored.toPandas().sort_values("row_id", ignore_index=True)
    assert scored["split"].tolist() == ["train"] * 1200 + ["val"] * 300
    assert (scored["predicted"] == (scored["score"] >= 0.4)).all()
    val = scored[1200:]
    assert run.metrics["val"]["roc_auc"] == pytest.approx(
        auc(val["target"], val["score"])
    )
    assert run.metrics["val"]["recall"] == pytest.approx(
        val.loc[val["target"] == 1, "predicted"].mean()
    )
    unseen = run.model.score(
        make_examples(spark, *make_classification_data(5000, seed=1)).rows
    ).toPandas()
    univariate_aucs = [
        abs(auc(unseen["target"], unseen[name]) - 0.5) + 0.5 for name in split.features
    ]
    assert auc(unseen["target"], unseen["score"]) > max(univariate_aucs)

    run.save(f"{tmp_path}/model")
    rescored = (
        score_table(f"{tmp_path}/model", split.rows)
        .toPandas()
        .sort_values("row_id", ignore_index=True)
    )
    assert rescored[["score", "predicted"]].equals(scored[["score", "predicted"]])
    metadata = read_metadata(spark, f"{tmp_path}/model")
    assert (metadata["feature_count"], metadata["validation_metrics"]) == (
        6,
        run.metrics["val"],
    )
    if learner.model_type != "logistic":
        assert [entry["feature"] for entry in metadata["feature_importance"][:2]] == [
            "f0",
            "f1",
        ]


def test_default_forest_is_saved_and_metrics_match_scores(spark, loans, tmp_path):
    for _, rows in (
        models.train_and_validate(spark, loans, str(tmp_path))
        .toPandas()
        .groupby("split")
    ):
        assert rows["roc_auc"].tolist() == pytest.approx(
            [auc(rows["target"], rows["score"])] * len(rows)
        )
        assert rows["accuracy"].iloc[0] == pytest.approx(
            (rows["target"] == rows["predicted"]).mean()
        )
        assert rows["roc_auc"].iloc[0] > 0.8
    assert (
        read_metadata(spark, f"{tmp_path}/random_forest")["model_parameters"][
            "numTrees"
        ]
        == 100
    )


def test_forest_is_saved_as_one_row_per_tree(spark, split, tmp_path):
    paths = train_and_measure(split, Learner.of("random_forest", numTrees=3)).save(
        f"{tmp_path}/model"
    )
    assert collect_column(
        spark.read.parquet(f"{paths['model_path']}/classifier/trees"),
        "number",
        "number",
    ) == [0, 1, 2]


def test_weighted_boosting_presets_have_higher_mean_score_than_plain_preset(
    spark, loans
):
    by_preset = (
        models.train_boosted(spark, loans)
        .where("split = 'val'")
        .toPandas()
        .groupby("preset")
    )
    assert by_preset["score"].mean().idxmin() == "plain"
    assert all(auc(rows["target"], rows["score"]) > 0.7 for _, rows in by_preset)


def test_scores_are_independent_of_row_order_and_validation_labels(split):
    def train_and_score(df):
        run = train_and_measure(
            split.with_rows(df), Learner.of("random_forest", numTrees=5)
        )
        return sorted(run.scored.select("row_id", "score").collect())

    flipped_df = split.rows.selectExpr(
        "row_id",
        "split",
        "IF(split = 'val', 1 - target, target) target",
        *split.features,
    )
    assert train_and_score(flipped_df.repartition(7, "f3")) == train_and_score(
        split.rows
    )


def test_model_comparison_flags_best_model(spark, loans):
    comparison_df = models.compare_model_types(
        spark, loans, model_types=["decision_tree", "logistic"]
    )
    assert sorted(
        comparison_df.where("is_best")
        .select("model_type", "split", "row_count")
        .collect()
    ) == [
        ("logistic", "train", 1200),
        ("logistic", "val", 300),
    ]


def test_compares_all_five_model_types_with_default_parameters(spark, loans):
    val_rows = models.compare_model_types(spark, loans).where("split = 'val'").collect()
    assert {row.model_type for row in val_rows if row.roc_auc > 0.7} == set(
        models.COMPARED_MODEL_TYPES
    )
    assert [row for row in val_rows if row.is_best] == [
        max(val_rows, key=lambda row: row.roc_auc)
    ]


def test_task_count_is_configurable_and_does_not_affect_coefficients(examples):
    single_task, multi_task = (
        Learner.of("logistic", tasks=tasks).fit(examples) for tasks in (1, 8)
    )
    assert (
        single_task.coefficients == pytest.approx(multi_task.coefficients)
        and multi_task.parameters["tasks"] == 8
    )


def test_rejects_invalid_inputs(spark, examples, tmp_path):
    with pytest.raises(ValueError, match="Unknown model type"):
        Learner.of("guesswork")
    for model_type in ("logistic", "boosted_plain"):
        with pytest.raises(ValueError, match="Unknown option"):
            Learner.of(model_type, depth=3).fit(examples)
    with pytest.raises(ValueError, match="both classes"):
        Learner.of("logistic").fit(examples.of_classes(0))
    with pytest.raises(FileNotFoundError, match="No model"):
        RiskModel.load(spark, f"{tmp_path}/absent")
    model = RiskModel(LogisticModel([1.0], 0.0), ["f0"], "logistic", {})
    with pytest.raises(SparkRuntimeException, match="f0 has missing values"):
        model.score(spark.sql("SELECT DOUBLE(NULL) f0")).collect()


def test_out_of_fold_scores_use_model_trained_on_other_folds(spark, loans):
    scored = (
        models.cross_validate(spark, loans)
        .toPandas()
        .sort_values("row_id", ignore_index=True)
    )
    fold_aucs = scored.groupby("fold")["fold_auc"].first()
    for fold, fold_auc in fold_aucs.items():
        in_fold = (scored["fold"] == fold).to_numpy()
        weights = (~in_fold).sum() / (
            2 * np.bincount(LABELS[~in_fold])[LABELS[~in_fold]]
        )
        coefs = fit_reference_logistic_regression(
            POINTS[~in_fold], LABELS[~in_fold], weights
        )
        np.testing.assert_allclose(
            scored["score"][in_fold],
            1 / (1 + np.exp(-coefs[0] - POINTS[in_fold] @ coefs[1:])),
            atol=1e-7,
        )
        assert fold_auc == pytest.approx(auc(LABELS[in_fold], scored["score"][in_fold]))
    assert scored["std_auc"][0] == pytest.approx(np.std(fold_aucs))


def test_rebalancing_methods_are_compared_without_resampling_test_folds(spark, loans):
    comparison = models.compare_sampling(spark, loans).toPandas()
    assert (
        len(comparison[["fold", "test_rows", "test_positives"]].drop_duplicates()) == 5
    )
    for row in comparison.itertuples():
        n_pos = LABELS.sum() - row.test_positives
        n_neg = len(LABELS) - row.test_rows - n_pos
        expected_counts = {
            "undersample": 3 * n_pos,
            "oversample": n_neg + n_neg // 2,
            "smote": n_neg + n_neg // 2,
        }
        assert row.train_rows == expected_counts.get(row.method, n_neg + n_pos)
    reference_auc = auc(
        LABELS, POINTS @ fit_reference_logistic_regression(POINTS, LABELS)[1:]
    )
    assert comparison["mean_auc"].to_numpy() == pytest.approx(reference_auc, abs=0.02)


@pytest.mark.parametrize(
    ("metric", "best"), [("recall", "weights"), ("log_loss", "none")]
)
def test_methods_are_ranked_by_the_chosen_metric(examples, metric, best):
    learner = Learner.of("logistic", class_weight=None)
    comparison_df = compare_rebalancing(
        examples, learner, {"weights": {"method": "weights"}}, 2, metric
    )
    assert comparison_df.where("method_rank = 1").first().method == best


def test_saved_scorecard_matches_reference_implementation(spark, data_dir):
    train, test = (
        read_table(spark, data_dir, f"application_{name}").toPandas()
        for name in ("train", "test")
    )
    features = train.select_dtypes("float64")
    features = features.loc[:, features.nunique() > 1]
    imputed = features.fillna(features.median())
    labels = train["target"].to_numpy()
    train_scaled, test_scaled = (
        (
            (pdf[features.columns].fillna(features.median()) - imputed.mean())
            / imputed.std(ddof=0)
        ).to_numpy()
        for pdf in (train, test)
    )
    coefs = fit_reference_logistic_regression(
        train_scaled, labels, len(labels) / (2 * np.bincount(labels)[labels])
    )
    scores = (
        models.score_with_saved_model(spark, data_dir)
        .toPandas()
        .set_index("sk_id_curr")["score"]
    )
    np.testing.assert_allclose(
        scores[test["sk_id_curr"]],
        1 / (1 + np.exp(-coefs[0] - test_scaled @ coefs[1:])),
        atol=1e-7,
    )
