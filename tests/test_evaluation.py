import math

import numpy as np
import pandas as pd
import pytest

from riskframe.functions.distributions import correlation_p_value
from riskframe.operators.evaluation import (
    Baseline,
    Scores,
    calibration_table,
    evaluate,
    ks_table,
    lift_table,
    measure,
    roc_table,
    stability_bins,
    stability_index,
    threshold_table,
)
from riskframe.plans.evaluation import approx_ranking_metrics
from tests.builders import INF, NAN, numbers, collect_column


def make_scores(spark, labels, scores):
    rows = [
        (index, label, float(score))
        for index, (label, score) in enumerate(zip(labels, scores, strict=True))
    ]
    return Scores.of(
        spark.createDataFrame(rows, "id int, target int, score double"), row_id="id"
    )


def test_summary_metrics_use_only_valid_rows(spark):
    scores = make_scores(
        spark, [0, 0, 1, 1, None, 1, 0], [0.1, 0.4, 0.35, 0.8, 0.5, NAN, 1.5]
    )
    metrics = [
        "brier_score",
        "roc_auc",
        "avg_precision",
        "gini",
        "ks_statistic",
        "ks_threshold",
        "recall",
    ]
    assert measure(scores, metrics).first() == pytest.approx(
        (0.158125, 0.75, 5 / 6, 0.5, 0.5, 0.8, 0.5)
    )
    assert measure(scores, ["recall"], threshold=0.35).first() == (1,)


def test_single_class_has_counts_but_null_ranking_metrics(spark):
    scores = make_scores(spark, [0, 0], [0.2, 1])
    actual = measure(
        scores,
        ["fp", "precision", "log_loss", "roc_auc", "avg_precision", "ks_statistic"],
    ).first()
    assert actual == pytest.approx(
        (1, 0, (52 * math.log(2) - math.log(0.8)) / 2, None, None, None)
    )
    assert ks_table(scores).isEmpty()
    assert sorted(roc_table(scores).collect()) == [
        (0.2, 1, None),
        (1, 0.5, None),
        (INF, 0, None),
    ]


def test_ks_statistic_is_zero_for_tied_scores(spark):
    assert ks_table(make_scores(spark, [1, 0], [0.5, 0.5])).select(
        "ks", "is_peak", "p_value"
    ).collect() == [(0, True, 1)]


def test_lift_table_orders_by_score_and_keeps_empty_bins(spark):
    assert collect_column(
        lift_table(make_scores(spark, [0, 0, 1, 1], [0.1, 0.2, 0.8, 0.9]), 2),
        "lift",
        "bin",
    ) == [2, 0]
    assert collect_column(
        lift_table(make_scores(spark, [1], [0.3]), 3), "row_count", "bin"
    ) == [1, 0, 0]


def test_bin_edges_are_not_rounded(spark):
    scores = make_scores(spark, [0, 1, 0, 1], [0, 0.3, 0.5, 1])
    assert collect_column(calibration_table(scores), "bin_idx", "bin_idx") == [
        0,
        2,
        5,
        9,
    ]
    assert collect_column(threshold_table(scores), "tp", "step") == [2, 2] + [1] * 7
    assert collect_column(threshold_table(scores, [1, 0]), "fp", "step") == [2, 0]


def test_ungrouped_report_saves_all_tables(spark, tmp_path):
    report = evaluate(
        make_scores(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8]), bins=2
    ).save(str(tmp_path))
    row_counts = {name: df.count() for name, df in vars(report).items()}
    assert row_counts == dict(
        summary=1, roc=5, precision_recall=5, lift=2, ks=4, thresholds=9, calibration=2
    )


def test_approx_metrics_match_exact_for_ties_narrow_ranges_and_small_groups(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    labels = (rng.random(120_000) < 0.1).astype(int)
    risk = 1 / (1 + np.exp(-labels - rng.normal(size=len(labels))))
    cases = {
        "tied": risk.round(1),
        "crowded": 0.5 + risk * 1e-9,
        "tiny": risk[:37],
        "one class": risk[:2],
    }
    parts = [
        pd.DataFrame({"model_name": name, "y_true": labels[: len(s)], "y_score": s})
        for name, s in cases.items()
    ]
    score_log_df = spark.createDataFrame(
        pd.concat(parts, ignore_index=True).reset_index(names="score_id")
    )
    score_log_df.write.parquet(f"{tmp_path}/score_log.parquet")
    scores = Scores.of(score_log_df, "y_true", "y_score", ["model_name"])
    exact = sorted(
        measure(scores, ["positives", "negatives", "roc_auc", "ks_abs"]).collect()
    )
    estimates = sorted(
        approx_ranking_metrics(spark, str(tmp_path)).drop("gini").collect()
    )
    for estimated, expected in zip(estimates, exact, strict=True):
        assert tuple(estimated) == pytest.approx(tuple(expected), abs=0.001)


def test_values_outside_baseline_range_count_only_toward_total(spark):
    bin_counts = Baseline.learn(numbers(spark, 1, 2, 3, 4), "x", bins=2).count(
        numbers(spark, 1, 1, 4, 9, NAN), "x"
    )
    bins_df = stability_bins(bin_counts).select(
        "min_value", "max_value", "actual_pct", "out_of_range"
    )
    assert sorted(bins_df.collect()) == [(1, 2.5, 0.5, 1), (2.5, 4, 0.25, 1)]
    stability = stability_index(bin_counts).first()
    assert stability.psi == pytest.approx(0.25 * math.log(2))
    assert stability.interpretation.startswith("Moderate")


def test_psi_is_zero_for_constant_column_against_itself(spark):
    df = numbers(spark, 5, 5, 5)
    stability = stability_index(Baseline.learn(df, "x").count(df, "x")).first()
    assert (stability.bin_count, stability.out_of_range, stability.psi) == (10, 0, 0)


@pytest.mark.parametrize(
    ("correlation", "rows"),
    [(0.5, 3), (0.1, 12), (-0.9, 7), (0.05, 1500), (0.004, 250_000)],
)
def test_correlation_p_value_matches_numerical_integration(correlation, rows):
    def integrate_tail(start):
        angles = np.linspace(start, math.pi / 2, 2_000_001)
        return np.trapezoid(np.cos(angles) ** (rows - 3), angles)

    expected = integrate_tail(math.asin(abs(correlation))) / integrate_tail(0)
    assert correlation_p_value(correlation, rows) == pytest.approx(expected, abs=1e-8)
