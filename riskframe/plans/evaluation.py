"""Jobs that evaluate the models in the score log and monitor score and feature drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.columns import BUREAU_ID, CLIENT_ID, LABEL, LOAN_ID, project
from riskframe.functions.expressions import aliased_columns, share
from riskframe.operators.evaluation import (
    Baseline,
    Scores,
    best_thresholds,
    calibration_table,
    column_drift,
    confusion_table,
    estimate_ranking_measures,
    evaluate,
    ks_table,
    lift_table,
    measure,
    precision_recall_table,
    rank_by_gini,
    roc_table,
    stability_bins,
    threshold_table,
    transition_matrix,
    verdict_measures,
    with_rank_bins,
)
from riskframe.operators.evaluation.bins import bin_window_sql
from riskframe.operators.evaluation.classification import DEFAULT_THRESHOLD
from riskframe.operators.features import (
    add_financial_ratios,
    bureau_features,
    card_features,
    pos_features,
    previous_features,
)
from riskframe.runtime import generate_shared_path
from riskframe.sources.schemas import APPLICATION_TABLES
from riskframe.sources.tables import read_table, read_tables

# Scores logged before this timestamp form the baseline for drift monitoring.
MONITORING_START = "TIMESTAMP_NTZ'2024-01-01 00:00:00'"
SCORING_MONTH = "trunc(DATE(scored_at), 'month')"


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    bins: int = 10,
) -> DataFrame:
    """Save each model's summary and six curve tables, and return the summary."""
    report = evaluate(_read_logged_scores(spark, data_dir), threshold, bins)
    return report.save(output_dir or generate_shared_path(spark, "evaluation")).summary


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics from each model's logged predictions, after thresholds and overrides."""
    return verdict_measures(
        read_table(spark, data_dir, "score_log"), "y_true", "y_pred", ["model_name"]
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix from its logged predictions, as counts and proportions."""
    return confusion_table(
        read_table(spark, data_dir, "score_log"), "y_true", "y_pred", ["model_name"]
    )


def status_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly status transition matrix for bureau credits to show how delinquency progresses."""
    return transition_matrix(
        read_table(spark, data_dir, "bureau_balance"),
        BUREAU_ID,
        ["months_balance"],
        "status",
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve (true-positive rate against false-positive rate)."""
    return roc_table(_read_logged_scores(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision-recall curve."""
    return precision_recall_table(_read_logged_scores(spark, data_dir))


def lift_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's lift and gain (bad loans captured) by score decile."""
    return lift_table(_read_logged_scores(spark, data_dir))


def ks_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Kolmogorov-Smirnov (KS) curve and test for bad versus good loans."""
    return ks_table(_read_logged_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and metrics at thresholds from 0.1 to 0.9."""
    return threshold_table(_read_logged_scores(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best threshold from 0.01 to 0.99 for each model and metric."""
    return best_thresholds(_read_logged_scores(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed bad rates in ten bins."""
    return calibration_table(_read_logged_scores(spark, data_dir))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC, Gini and KS from a single scan of the score log."""
    return estimate_ranking_measures(_read_logged_scores(spark, data_dir))


def monthly_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly metrics for each model to detect performance degradation."""
    score_log = read_table(spark, data_dir, "score_log").where("scored_at IS NOT NULL")
    with_month_df = project(score_log, {"month_start": SCORING_MONTH})
    scores = Scores.of(
        with_month_df, "y_true", "y_score", ["model_name", "month_start"]
    )
    return measure(
        scores,
        [
            "row_count",
            "positives",
            "mean_score",
            "brier_score",
            "roc_auc",
            "gini",
            "ks_abs",
        ],
    )


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's recent score distribution with its baseline by bin, and classify its stability."""
    score_log = read_table(spark, data_dir, "score_log")
    baseline = Baseline.learn(
        score_log.where(f"scored_at < {MONITORING_START}"), "y_score", ["model_name"]
    )
    recent_counts = baseline.count(
        score_log.where(f"scored_at >= {MONITORING_START}"), "y_score"
    )
    return stability_bins(recent_counts, baseline.groups)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in numeric features between the labelled and the new applications."""
    return column_drift(*read_tables(spark, data_dir, APPLICATION_TABLES).values())


def debt_income_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bad rate, lift and mean bureau debt for each debt-to-income decile."""
    applications, bureau = read_tables(
        spark, data_dir, ["application_train", "bureau"]
    ).values()
    ratios_df = add_financial_ratios(
        applications.select(CLIENT_ID, LABEL, "amt_credit", "amt_income_total")
    )
    valid_df = ratios_df.where(f"{LABEL} IN (0, 1) AND ratio_debt_income IS NOT NULL")
    debt_df = bureau_features(bureau.select(CLIENT_ID, "amt_credit_sum_debt"))
    binned_df = with_rank_bins(valid_df, "ratio_debt_income", CLIENT_ID).join(
        debt_df, CLIENT_ID, "left"
    )
    overall_rate_sql = (
        f"sum(sum({LABEL})) {bin_window_sql([])} / sum(count(1)) {bin_window_sql([])}"
    )
    agg_exprs = {
        "applicants": "count(1)",
        "positives": f"sum({LABEL})",
        "bad_rate": f"avg({LABEL})",
        "lift": share(f"avg({LABEL})", overall_rate_sql),
        "min_ratio": "min(ratio_debt_income)",
        "max_ratio": "max(ratio_debt_income)",
        "mean_bureau_debt": "avg(bureau_amt_credit_sum_debt_sum)",
    }
    return binned_df.groupBy("bin").agg(*aliased_columns(agg_exprs))


def history_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank one aggregate feature from each account history table by Gini coefficient."""
    required_columns = {
        "application_train": [CLIENT_ID, LABEL],
        "bureau": [CLIENT_ID, "days_credit"],
        "previous_application": [CLIENT_ID, LOAN_ID, "name_contract_status"],
        "installments_payments": [LOAN_ID, "days_instalment", "days_entry_payment"],
        "pos_cash_balance": [CLIENT_ID, LOAN_ID, "sk_dpd"],
        "credit_card_balance": [
            CLIENT_ID,
            LOAN_ID,
            "amt_balance",
            "amt_credit_limit_actual",
        ],
    }
    applicants, bureau, loans, payments, pos_balances, statements = (
        df.select(*required_columns[name])
        for name, df in read_tables(spark, data_dir, list(required_columns)).items()
    )
    feature_dfs = [
        bureau_features(bureau).select(CLIENT_ID, "bureau_days_credit_mean"),
        previous_features(loans, payments, count_categories=False).select(
            CLIENT_ID, "prev_approval_rate", "inst_days_late_max_max"
        ),
        pos_features(pos_balances).select(CLIENT_ID, "pos_sk_dpd_max_max"),
        card_features(statements).select(CLIENT_ID, "cc_credit_utilization_max_max"),
    ]
    joined_df = reduce(
        lambda acc, df: acc.join(df, CLIENT_ID, "left"), feature_dfs, applicants
    )
    return rank_by_gini(joined_df).withColumnRenamed("row_count", "applicants")


def _read_logged_scores(spark: SparkSession, data_dir: str) -> Scores:
    return Scores.of(
        read_table(spark, data_dir, "score_log"),
        "y_true",
        "y_score",
        ["model_name"],
        "score_id",
    )
