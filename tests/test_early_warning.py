"""Test the card arrears early warning model against a pandas reference implementation."""

import numpy as np
import pandas as pd
import pytest

from riskframe.operators.chains import PipelineConfig
from riskframe.operators.early_warning import Panel, train_early_warning
from riskframe.operators.models import read_metadata, score_table
from riskframe.plans import models
from riskframe.sources.tables import read_table
from tests.builders import INF, NAN, auc, fit_reference_logistic_regression

KEYS = ["months_balance", "sk_id_prev"]


def compute_reference_monthly_examples(statements):
    statements = statements.dropna(subset=KEYS).replace([INF, -INF], NAN)
    statements["use"] = (
        statements.amt_balance / statements.amt_credit_limit_actual.replace(0, NAN)
    )
    statements["paid"] = (
        statements.amt_payment_current / statements.amt_total_receivable.replace(0, NAN)
    )
    monthly = statements.groupby(KEYS)[["sk_dpd", "use", "paid"]].mean()
    features = pd.concat(
        [
            monthly.groupby("sk_id_prev").shift(lag).add_suffix(str(lag))
            for lag in range(4)
        ],
        axis=1,
    )
    next_month_dpd = monthly.sk_dpd.reindex(
        [(month + 1, card) for month, card in monthly.index]
    ).to_numpy()
    return features, np.where(np.isnan(next_month_dpd), NAN, next_month_dpd > 0)


def test_job_matches_pandas_and_saves_reloadable_model(spark, data_dir, tmp_path):
    actual = (
        models.arrears_early_warning(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values(KEYS)
    )
    features, labels = compute_reference_monthly_examples(
        pd.read_parquet(f"{data_dir}/credit_card_balance.parquet")
    )
    is_labeled = ~np.isnan(labels)
    splits = np.where(
        is_labeled,
        np.where(is_labeled.cumsum() <= 4 * is_labeled.sum() // 5, "train", "val"),
        "new",
    )
    np.testing.assert_array_equal(actual.target, labels)
    assert actual.split.tolist() == splits.tolist()

    is_train = splits == "train"
    y_train = labels[splits == "train"].astype(int)
    imputed = features.fillna(features[is_train].median())
    scaled = (
        (imputed - imputed[is_train].mean()) / imputed[is_train].std(ddof=0)
    ).to_numpy()
    coefs = fit_reference_logistic_regression(
        scaled[is_train], y_train, len(y_train) / (2 * np.bincount(y_train)[y_train])
    )
    np.testing.assert_allclose(
        actual.score, 1 / (1 + np.exp(-coefs[0] - scaled @ coefs[1:])), atol=1e-5
    )
    val = actual[actual.split == "val"]
    summary = read_table(spark, f"{tmp_path}/validation_report", "summary").first()
    assert [summary.roc_auc, *set(val.roc_auc)] == pytest.approx(
        [auc(val.target, val.score)] * 2
    )
    assert actual.roc_auc[actual.split == "new"].isna().all()

    latest = actual.groupby("sk_id_prev").tail(1)[
        ["sk_id_prev", "months_balance", "score"]
    ]
    assert set(read_table(spark, str(tmp_path), "latest_scores").collect()) == set(
        latest.itertuples(index=False)
    )
    panel = Panel(**read_metadata(spark, f"{tmp_path}/model")["panel"])
    rescored_df = score_table(
        f"{tmp_path}/model",
        panel.build(read_table(spark, data_dir, "credit_card_balance")),
    )
    np.testing.assert_allclose(
        rescored_df.toPandas().sort_values(KEYS).score, actual.score
    )


@pytest.mark.usefixtures("small_slices")
def test_lags_skip_missing_months_but_labels_require_next_month(spark):
    rows = [
        (1, -6, 0.0, 2.0),
        (1, -5, 4.0, 2.0),
        (1, -5, 2.0, INF),
        (1, -3, 1.0, 0.0),
        (1, -2, NAN, 1.0),
    ]
    rows += [(None, -5, 9.0, 1.0), (1, None, 9.0, 1.0)]
    statements_df = spark.createDataFrame(
        rows, "sk_id_prev long, months_balance long, late double, cap double"
    )
    panel = Panel({"due": "late", "share": ("late", "cap")}, "due", lags=[1])
    assert sorted(panel.build(statements_df).collect()) == [
        (1, -6, 1, 0.0, 0.0, None, None),
        (1, -5, None, 3.0, 2.0, 0.0, 0.0),
        (1, -3, None, 1.0, None, 3.0, 2.0),
        (1, -2, None, None, None, 1.0, None),
    ]
    with pytest.raises(ValueError, match="both classes"):
        train_early_warning(statements_df, panel, PipelineConfig(), val_size=0)
    with pytest.raises(ValueError, match="look back"):
        Panel({"due": "late"}, "due", lags=[-1])
