"""Tests that run jobs on small tables and compare the results with hand-calculated values."""

import math
from datetime import date, datetime

import numpy as np
import pytest

from riskframe.operators.evaluation import cross_labels
from riskframe.operators.selection import select_by_anova
from riskframe.plans import cleaning, evaluation, features
from riskframe.sources.sinks import save_and_reload_tables
from tests.builders import INF, NAN, make_examples

JANUARY = datetime(2024, 1, 31, 23, 59)
FEBRUARY = datetime(2024, 2, 1)

TABLES = {
    "application_train": (
        "sk_id_curr long, target int, amt_credit double, amt_income_total double, note string, app_date timestamp_ntz",
        [
            (1, 1, 4.0, 1.0, "", JANUARY),
            (2, 0, 4.0, 1.0, " ", None),
            (3, 0, 1.0, 1.0, None, None),
            (4, 1, NAN, 0.0, "x", None),
        ],
    ),
    "application_test": (
        "sk_id_curr long, amt_credit double, amt_income_total double",
        [(5, 4.0, INF), (6, 9.0, None)],
    ),
    "bureau": (
        "sk_id_bureau long, sk_id_curr long, days_credit double, amt_credit_sum_debt double",
        [
            (0, 1, -17.0, 5.0),
            (1, 1, 0.0, 5.0),
            (2, 2, 0.0, None),
            *((key, None, 0.0, 5.0) for key in range(3, 17)),
        ],
    ),
    "bureau_balance": (
        "sk_id_bureau long, months_balance long, status string",
        [
            (0, -1, "C"),
            (0, -2, "0"),
            (0, -2, "0"),
            (0, None, "5"),
            (1, -1, "X"),
            (2, -1, "0"),
            (2, -1, ""),
        ],
    ),
    "previous_application": (
        "sk_id_prev long, sk_id_curr long, name_contract_status string, amt_credit double, extra_fee double",
        [
            (10, 1, "Approved", -1.0, 7.0),
            (11, 1, "approved", 2.0, 7.0),
            (12, 2, "Approved", 3.0, 7.0),
            (13, 3, None, 4.0, 7.0),
            (14, None, "Refused", 99999.0, 8.0),
        ],
    ),
    "installments_payments": (
        "sk_id_prev long, days_instalment double, days_entry_payment double, amt_instalment double, amt_payment double",
        [
            (10, -9.0, -5.0, 10.0, 5.0),
            (10, -3.0, -5.0, 0.0, 5.0),
            (11, -9.0, -2.0, 10.0, 10.0),
            (12, -9.0, None, 10.0, None),
        ],
    ),
    "pos_cash_balance": (
        "sk_id_prev long, sk_id_curr long, sk_dpd double",
        [(10, 1, 3.0), (12, 2, 3.0), (None, 3, 9.0)],
    ),
    "credit_card_balance": (
        "sk_id_prev long, sk_id_curr long, amt_balance double, amt_credit_limit_actual double,"
        " amt_payment_current double, amt_total_receivable double",
        [
            (20, 1, 1.0, 4.0, 1.0, 2.0),
            (20, 1, 3.0, 4.0, 1.0, 0.0),
            (21, 1, 4.0, 4.0, 3.0, 2.0),
            (22, 2, 1.0, 0.0, 0.0, 0.0),
        ],
    ),
    "score_log": (
        "score_id long, model_name string, scored_at timestamp_ntz, y_true int, y_pred int, y_score double",
        [
            (0, "a", JANUARY, 1, 1, 1.0),
            (1, "a", JANUARY, 1, 0, 0.505),
            (2, "a", JANUARY, 0, 0, 0.505),
            (3, "a", FEBRUARY, 0, 0, 0.205),
            (4, "a", FEBRUARY, None, 1, 0.9),
            (5, "a", FEBRUARY, 1, None, NAN),
            (6, "b", None, 0, 0, 0.305),
        ],
    ),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("worked"))
    save_and_reload_tables(
        {
            name: spark.createDataFrame(rows, schema)
            for name, (schema, rows) in TABLES.items()
        },
        data_dir,
    )
    return lambda job: job(spark, data_dir)


def assert_rows(df, columns, expected):
    actual = sorted(map(tuple, df.select(columns.split()).collect()), key=repr)
    assert actual == [pytest.approx(row) for row in sorted(expected, key=repr)]


def test_column_and_missing_value_profiles(run):
    predicate = "table_name = 'application_train'"
    roles = ["id", "label", "numerical", "numerical", "categorical", "other"]
    assert_rows(
        run(cleaning.profile_columns).where(predicate),
        "role non_null_count",
        zip(roles, [4, 4, 3, 4, 3, 1]),
    )
    missing_stats = [
        ("app_date", 3, 75, 1),
        ("amt_credit", 1, 25, 2),
        ("note", 1, 25, 3),
    ]
    columns = "column_name missing_count missing_percentage missing_rank"
    assert_rows(run(cleaning.profile_missing).where(predicate), columns, missing_stats)


def test_iqr_bounds_are_inclusive_and_zero_iqr_flags_any_deviation(run):
    expected = [(14, "amt_credit", 99999, -1, 7), (14, "extra_fee", 8, 7, 7)]
    assert_rows(
        run(cleaning.anomalies_iqr),
        "sk_id_prev column_name found_value lower_bound upper_bound",
        expected,
    )


def test_zscore_flags_single_outlier_among_identical_values(run):
    expected = [(0, "days_credit", -17, -4)]
    assert_rows(
        run(cleaning.anomalies_zscore),
        "sk_id_bureau column_name found_value z_score",
        expected,
    )


def test_confusion_matrix_and_metrics_handle_empty_cells_and_zero_denominators(run):
    cells = [("a", 0, 0, 2, 1, 2 / 3, 0.5), ("a", 0, 1, 0, 0, 0, 0)]
    cells += [("a", 1, 0, 1, 0.5, 1 / 3, 0.25), ("a", 1, 1, 1, 0.5, 1, 0.25)]
    cells += [
        ("b", 0, 0, 1, 1, 1, 1),
        ("b", 0, 1, 0, 0, 0, 0),
        ("b", 1, 0, 0, 0, 0, 0),
        ("b", 1, 1, 0, 0, 0, 0),
    ]
    share_columns = "share_of_actual share_of_predicted share_of_all"
    assert_rows(
        run(evaluation.confusion_matrix),
        f"model_name actual predicted row_count {share_columns}",
        cells,
    )
    metrics = [("a", 0.75, 1, 0.5, 1, 2 / 3), ("b", 1, 0, 0, 1, 0)]
    assert_rows(
        run(evaluation.classification_metrics),
        "model_name accuracy precision recall specificity f1",
        metrics,
    )


def test_best_threshold_breaks_ties_by_lowest_threshold(run):
    expected = [("accuracy", 0.21, 0.75), ("f1", 0.21, 0.8)]
    expected += [("precision", 0.51, 1), ("recall", 0.01, 1), ("specificity", 0.51, 1)]
    assert_rows(
        run(evaluation.best_threshold).where("model_name = 'a'"),
        "metric threshold best_value",
        expected,
    )


def test_pr_curve_handles_ties_score_of_one_and_no_positives(run):
    points = [
        ("a", False, 1.0, 1, 0.5, 0.5),
        ("a", False, 0.505, 2 / 3, 1, 0.5),
        ("a", False, 0.205, 0.5, 1, 0.5),
    ]
    points += [
        ("a", True, 1, 1, 0, 0.5),
        ("b", False, 0.305, 0, None, 0),
        ("b", True, 1, 1, 0, 0),
    ]
    assert_rows(
        run(evaluation.pr_curve),
        "model_name end_point threshold precision recall no_skill",
        points,
    )


def test_monthly_performance_handles_tied_scores_and_single_class(run):
    expected = [
        (date(2024, 1, 1), 3, 2, 0.67, (0.495**2 + 0.505**2) / 3, 0.75, 0.5, 0.5),
        (date(2024, 2, 1), 1, 0, 0.205, 0.205**2, None, None, None),
    ]
    columns = (
        "month_start row_count positives mean_score brier_score roc_auc gini ks_abs"
    )
    assert_rows(run(evaluation.monthly_model_performance), columns, expected)


def test_feature_drift_handles_empty_bins_and_out_of_range_values(run):
    # Training values 1, 4, 4 give bin edges 1, 1.6, 2.2, 2.8, 3.4, 4. Test value 4 is in the last bin; 9 is out of range.
    psi = (0.0001 - 1 / 3) * math.log(0.0003) + (1 / 2 - 2 / 3) * math.log(3 / 4)
    columns = "feature expected_rows actual_rows bin_count out_of_range psi"
    assert_rows(
        run(evaluation.feature_drift), columns, [("amt_credit", 3, 2, 5, 1, psi)]
    )


def test_deciles_handle_ties_null_debt_and_missing_bureau_records(run):
    bins = [(1, 1, 1, 3, 4, 10), (5, 1, 0, 0, 4, 0), (10, 1, 0, 0, 1, None)]
    assert_rows(
        run(evaluation.debt_income_deciles),
        "bin applicants bad_rate lift max_ratio mean_bureau_debt",
        bins,
    )


def test_history_features_are_ranked_by_absolute_gini(run):
    ranking = [
        ("bureau_days_credit_mean", 2, 1, -1, 1),
        ("pos_sk_dpd_max_max", 2, 1, 0, 2),
        ("prev_approval_rate", 3, 1, 0, 3),
        ("cc_credit_utilization_max_max", 1, 1, None, 4),
        ("inst_days_late_max_max", 1, 1, None, 5),
    ]
    assert_rows(
        run(evaluation.history_feature_ranking),
        "feature applicants positives gini feature_rank",
        ranking,
    )


@pytest.mark.parametrize(
    "job, expected",
    [
        (
            features.previous_client_features,
            {
                "inst_days_late_mean_mean": (4, None),
                "inst_payment_ratio_mean_mean": (0.75, None),
                "inst_amt_payment_sum_sum": (20, 0),
            },
        ),
        (
            features.card_client_features,
            {
                "cc_credit_utilization_mean_mean": (0.75, None),
                "cc_credit_utilization_max_sum": (1.75, 0),
                "cc_payment_ratio_min_mean": (1, None),
            },
        ),
    ],
)
def test_client_features_weight_loans_equally_and_skip_zero_denominators(
    run, job, expected
):
    actual = {
        (row.sk_id_curr, row.feature): row.feature_value for row in run(job).collect()
    }
    assert {name: (actual[1, name], actual[2, name]) for name in expected} == expected


def test_anova_f_scores(spark):
    # Class means 2 and 6, grand mean 4: sums of squares are 16 between classes (df = 1) and 4 within classes (df = 2).
    examples = make_examples(
        spark, np.array([[1.0, 5, 1], [3, 5, 2], [5, 5, 2], [7, 5, 1]]), [0, 0, 1, 1]
    )
    assert select_by_anova(examples).scores == {"f0": 8, "f1": None, "f2": 0}


def test_transition_matrix_counts_self_transitions_and_skips_single_row_histories(run):
    matrix_df = run(evaluation.status_transition_matrix)
    cells = [("0", "", 1, 0.5, 1), ("0", "0", 1, 0.5, 0.5), ("C", "0", 1, 1, 0.5)]
    assert_rows(
        matrix_df.where("row_count > 0"),
        "actual predicted row_count share_of_actual share_of_predicted",
        cells,
    )
    assert matrix_df.count() == 9


def test_cross_labels_supports_integer_labels(spark):
    labels_df = spark.createDataFrame(
        [(2, 7), (2, 7), (2, 2), (None, 3)], "grade int, guess long"
    )
    cells = [(2, 2, 1, 1 / 3), (2, 7, 2, 2 / 3), (7, 2, 0, 0), (7, 7, 0, 0)]
    assert_rows(
        cross_labels(labels_df, "grade", "guess"),
        "actual predicted row_count share_of_all",
        cells,
    )
    assert cross_labels(labels_df.limit(0), "grade", "guess").collect() == []
