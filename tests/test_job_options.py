"""Test that jobs apply their arguments and write their output tables even when run with defaults."""

import json
from pathlib import Path

import pytest

from riskframe.__main__ import main
from riskframe.operators.sampling import rebalance
from riskframe.plans import cleaning, features, find_jobs, models, sampling, selection
from riskframe.runtime import shared_root
from riskframe.sources.tables import read_feature_matrix, read_table
from tests.builders import make_classification_data, write_feature_matrix

RESAMPLERS = """undersample_random undersample_nearmiss undersample_tomek approx_undersample_tomek oversample_random
smote_tomek smote_enn""".split()
EXPECTED_OUTPUT_TABLES = {
    "bureau_client_features": ["bureau_features"],
    "previous_client_features": ["previous_features"],
    "card_client_features": ["card_features"],
    "pairwise_interactions": ["application_interactions"],
    "polynomial_features": ["application_polynomials"],
    "encode_one_hot": ["previous_application_flags"],
    "encode_binary": ["application_bits"],
    "sample_weights": ["class_weights"],
    **dict.fromkeys(
        ["select_mutual_info", "select_rfe", "select_rfe_cv"], ["selected_features"]
    ),
    **dict.fromkeys(RESAMPLERS, ["training_set"]),
}


@pytest.fixture(scope="module")
def loans(tmp_path_factory):
    return write_feature_matrix(
        tmp_path_factory.mktemp("loans"), *make_classification_data(400)
    )


@pytest.mark.parametrize("job", EXPECTED_OUTPUT_TABLES)
def test_jobs_write_to_shared_root_without_output_dir(
    spark, small_data_dir, loans, job
):
    shared_dir = Path(shared_root(spark).removeprefix("file:"))
    existing_paths = set(shared_dir.glob("riskframe/*/*.parquet"))
    find_jobs()[job](
        spark,
        loans if job in RESAMPLERS or job.startswith("select") else small_data_dir,
    )
    written_paths = set(shared_dir.glob("riskframe/*/*.parquet")) - existing_paths
    assert sorted(path.stem for path in written_paths) == EXPECTED_OUTPUT_TABLES[job]
    assert all(spark.read.parquet(str(path)).head() for path in written_paths)


def test_selection_jobs(spark, loans):
    anova_config = {"feature_importance": {"method": "f_classif", "n_features": 1}}
    assert (
        selection.select_features_audit(spark, loans, config=anova_config)
        .where("outcome = 'selected'")
        .count()
        == 1
    )
    forest_config = {
        "feature_importance": {"n_features": 1, "max_depth": 2, "max_rows": 300}
    }
    assert (
        selection.select_features_forest(spark, loans, config=forest_config)
        .where("selected")
        .first()
        .feature
        == "x_0"
    )
    ranks = [
        row.ranking
        for row in selection.select_rfe(spark, loans, n_features=2, step=4).collect()
    ]
    assert ranks == [1, 1, 2, 2, 2, 2]


def test_validation_jobs(spark, loans):
    row = models.cross_validate(spark, loans, folds=2, metric="recall").first()
    assert row.min_recall <= row.fold_recall <= row.max_recall
    comparison_df = models.compare_sampling(
        spark, loans, {"weights": {"method": "weights"}}, folds=2, metric="recall"
    )
    assert {
        row.method
        for row in comparison_df.where("method_rank = 1 AND mean_recall > 0").collect()
    } == {"weights"}


def test_feature_jobs(spark, small_data_dir):
    terms_df = features.polynomial_features(
        spark, small_data_dir, factors=["car_age", "cnt_children"], degree=2
    )
    assert {row.term for row in terms_df.collect()} == {
        "car_age^2",
        "car_age cnt_children",
        "cnt_children^2",
    }
    grouped_df = features.group_aggregates(
        spark, small_data_dir, "bureau", "credit_type", {"days_credit": ["max"]}
    )
    assert grouped_df.columns == ["credit_type", "days_credit_max"]
    scaled_df = cleaning.preprocess_applications(
        spark, small_data_dir, config={"normalization": {"method": "minmax"}}
    )
    assert scaled_df.selectExpr("min(feature_value)", "max(feature_value)").first() == (
        0,
        1,
    )


def test_cli_passes_arguments_to_jobs(spark, small_data_dir, tmp_path):
    settings = [
        "table=bureau",
        "by=credit_active",
        f"columns={json.dumps({'days_credit': ['min']})}",
    ]
    main(
        [
            "group_aggregates",
            small_data_dir,
            str(tmp_path),
            *(f"--set={setting}" for setting in settings),
        ]
    )
    assert read_table(spark, str(tmp_path), "group_aggregates_result").columns == [
        "credit_active",
        "days_credit_min",
    ]
    main(["time_features", small_data_dir, str(tmp_path), "--set", "as_of=2000-01-01"])
    assert (
        read_table(spark, str(tmp_path), "time_features_result")
        .where("app_date_days_since > 0")
        .isEmpty()
    )
    with pytest.raises(SystemExit):
        main(["time_features", small_data_dir, str(tmp_path), "--set", "unknown=1"])


@pytest.mark.parametrize(
    "method, variant, ratio",
    [
        *(
            ("oversample", name, "sampling_strategy")
            for name in ("random", "smote", "adasyn", "borderline_smote")
        ),
        *(
            ("undersample", name, "sampling_strategy")
            for name in ("random", "nearmiss")
        ),
        *(
            ("combined", name, "over_strategy")
            for name in ("smote_tomek", "smote_enn", "manual")
        ),
    ],
)
def test_resamplers_reject_target_ratio_below_current_ratio(
    spark, loans, method, variant, ratio
):
    with pytest.raises(ValueError, match="cannot be (enlarged|reduced)"):
        rebalance(
            read_feature_matrix(spark, loans),
            method,
            **{f"{method}_method": variant, ratio: 0.05},
        )


def test_random_oversampling_job_always_samples_half_the_majority_count(
    spark, tmp_path
):
    input_dir = write_feature_matrix(
        tmp_path, make_classification_data(19)[0], [0] * 11 + [1] * 8
    )
    assert sampling.oversample_random(spark, input_dir).where("target = 1").selectExpr(
        "sum(copies)"
    ).first() == (5,)
