"""Test end-to-end pipeline tuning and backtesting against a NumPy reference implementation."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from riskframe.operators.models import read_metadata, score_table
from riskframe.plans import models
from riskframe.sources.tables import read_table
from tests.builders import (
    INF,
    NAN,
    auc,
    fit_reference_logistic_regression,
    make_classification_data,
)


@pytest.fixture(scope="module")
def applications():
    features, labels = make_classification_data(400)
    noise = np.random.default_rng(1).normal(size=(400, 3))
    pdf = (
        pd.DataFrame(np.hstack([features, noise]))
        .add_prefix("x")
        .assign(constant=0.1, empty=NAN)
    )
    pdf.loc[::7, "x0"], pdf.loc[::11, "x1"] = NAN, INF
    dates = pd.Series(
        pd.Timestamp("2021-02-01") + pd.to_timedelta(pdf.index * 0.8, "D")
    ).dt.floor("min")
    dates = dates.mask(pdf.index % 50 == 9)
    return pdf.assign(
        sk_id_curr=pdf.index, target=labels.astype("int32"), app_date=dates
    )


def write_applications(applications, data_dir):
    applications.to_parquet(
        data_dir / "application_train.parquet", coerce_timestamps="us"
    )
    return str(data_dir)


def compute_reference_scores(
    train, test, imputation="median", scaling="standard", max_features=99, C=1.0
):
    x_train, x_test = (
        rows.select_dtypes("float").replace(INF, NAN).drop(columns="empty")
        for rows in (train, test)
    )
    fill_values = 0 if imputation == "constant" else x_train.agg(imputation)
    x_train = x_train.fillna(fill_values)
    x_test = x_test.fillna(fill_values)
    labels = train["target"].to_numpy()
    x_train = x_train.loc[:, x_train.nunique() > 1]
    # For a binary target, the ANOVA F-statistic increases with squared correlation, so both give the same ranking.
    x_train = x_train[
        x_train.corrwith(train["target"]).abs().nlargest(max_features).index
    ]
    offset, scale = (
        (x_train.mean(), x_train.std(ddof=0))
        if scaling == "standard"
        else (x_train.min(), np.ptp(x_train, axis=0))
    )
    weights = C * len(labels) / (2 * np.bincount(labels)[labels])
    intercept, *coefficients = fit_reference_logistic_regression(
        ((x_train - offset) / scale).to_numpy(), labels, weights
    )
    return 1 / (
        1
        + np.exp(
            -intercept
            - ((x_test[x_train.columns] - offset) / scale).to_numpy() @ coefficients
        )
    )


def test_backtest_scores_each_quarter_with_model_trained_on_prior_quarters(
    spark, applications, tmp_path
):
    actual = models.backtest_retraining(
        spark, write_applications(applications, tmp_path), f"{tmp_path}/out"
    ).toPandas()
    quarter_starts = applications["app_date"].dt.to_period("Q").dt.start_time
    assert set(actual["quarter_start"]) == {
        date(2021, month, 1) for month in (4, 7, 10)
    }
    for start, rows in actual.sort_values("sk_id_curr").groupby("quarter_start"):
        train = applications[quarter_starts < pd.Timestamp(start)]
        test = applications[quarter_starts == pd.Timestamp(start)]
        assert rows["sk_id_curr"].tolist() == test["sk_id_curr"].tolist() and set(
            rows["train_rows"]
        ) == {len(train)}
        np.testing.assert_allclose(
            rows["score"], compute_reference_scores(train, test), atol=1e-6
        )
        np.testing.assert_allclose(rows["roc_auc"], auc(rows["target"], rows["score"]))
        assert read_metadata(spark, f"{tmp_path}/out/models/{start}")["test_metrics"][
            "row_count"
        ] == len(rows)
    assert read_table(spark, f"{tmp_path}/out", "period_measures").count() == 6


def test_backtest_handles_single_class_history_and_no_usable_features(
    spark, applications, tmp_path
):
    dates = pd.to_datetime(["2021-01-31 23:59", "2021-02-01 00:00", "2021-03-15 00:00"])
    constant_pdf = applications.loc[:2, ["sk_id_curr", "constant"]].assign(
        target=np.int32([0, 1, 0]), app_date=dates
    )
    data_dir = write_applications(constant_pdf, tmp_path)
    assert models.backtest_retraining(spark, data_dir, months=1).collect() == [
        (2, 0, date(2021, 3, 1), 2, 0.5, None)
    ]
    assert models.backtest_retraining(spark, data_dir).collect() == []


def test_tuning_fits_every_step_without_held_out_fold(spark, applications, tmp_path):
    data_dir = write_applications(applications, tmp_path)
    actual = (
        models.tune_configuration(spark, data_dir, f"{tmp_path}/out")
        .toPandas()
        .sort_values("sk_id_curr")
    )
    configs = {
        "lean": ("median", "standard", 7),
        "full": ("mean", "minmax", 14),
        "shrunk": ("constant", "standard", 10, 0.01),
    }
    assert (
        len(actual) == 3 * len(applications)
        and actual.groupby("sk_id_curr")["fold"].nunique().max() == 1
    )
    for name, rows in actual.groupby("configuration"):
        for _, held_out in rows.groupby("fold"):
            train = applications.drop(held_out["sk_id_curr"])
            test = applications.loc[held_out["sk_id_curr"]]
            np.testing.assert_allclose(
                held_out["score"],
                compute_reference_scores(train, test, *configs[name]),
                atol=1e-6,
            )
        fold_aucs = [
            auc(held_out["target"], held_out["score"])
            for _, held_out in rows.groupby("fold")
        ]
        np.testing.assert_allclose(rows["mean_auc"], np.mean(fold_aucs))
    assert (actual["is_best"] == (actual["mean_auc"] == actual["mean_auc"].max())).all()
    best_name = read_metadata(spark, f"{tmp_path}/out/best_model")["configuration"][
        "name"
    ]
    predictions = score_table(
        f"{tmp_path}/out/best_model", read_table(spark, data_dir, "application_train")
    ).toPandas()
    np.testing.assert_allclose(
        predictions["score"],
        compute_reference_scores(applications, applications, *configs[best_name]),
        atol=1e-6,
    )
    assert read_table(spark, f"{tmp_path}/out", "fold_measures").count() == 15


def test_tuning_rejects_invalid_inputs(spark, applications, tmp_path):
    data_dir = write_applications(applications, tmp_path)
    with pytest.raises(ValueError, match="Unknown metric"):
        models.tune_configuration(spark, data_dir, metric="luck")
    with pytest.raises(ValueError, match="Unknown"):
        invalid_config = {"cleaning": {"normalization": {"method": "luck"}}}
        models.tune_configuration(
            spark, data_dir, configurations={"odd": invalid_config}
        )
    with pytest.raises(ValueError, match="Both classes need"):
        models.tune_configuration(
            spark, write_applications(applications.groupby("target").head(4), tmp_path)
        )
