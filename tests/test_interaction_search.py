"""Test the pairwise interaction search against a brute-force computation of every product."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from riskframe.operators.selection import search_interactions
from riskframe.plans import selection
from tests.builders import INF, NAN, make_examples


def brute_force_correlations(pdf, labels):
    columns = {name: pdf[name].to_numpy(float) for name in sorted(pdf)}
    centred_labels = labels - labels.mean()
    candidates = columns | {
        f"{a}_x_{b}": columns[a] * columns[b] for a, b in combinations(columns, 2)
    }
    return {
        name: (
            np.mean((values - values.mean()) * centred_labels)
            / (values.std() * labels.std())
            if np.ptp(values)
            else None
        )
        for name, values in candidates.items()
    }


def test_pure_interaction_ranks_first_and_constant_products_have_null_correlation(
    spark,
):
    rng = np.random.default_rng(0)
    x0 = rng.normal(size=500)
    x1 = rng.normal(size=500)
    flag = rng.integers(0, 2, 500)
    constant_product_factors = [flag, 1 - flag, 2.0**flag, 0.1 / 2.0**flag]
    features = np.column_stack(
        [x0, x1, *constant_product_factors, 1e9 + x0, np.full(500, 0.3)]
    )
    labels = (x0 * x1 > 0.3).astype(int)
    examples = make_examples(spark, features, labels)
    search = search_interactions(examples, n_features=99)
    expected = brute_force_correlations(pd.DataFrame(features).add_prefix("f"), labels)
    assert search.correlations == pytest.approx(expected, abs=1e-7)
    assert search.ranked[0] == "f0_x_f1" and search.ranked[len(search.selected) :] == [
        "f2_x_f3",
        "f4_x_f5",
        "f7",
    ]
    for degenerate_examples in examples.of_classes(1), examples.where("false"):
        assert search_interactions(degenerate_examples).selected == []


def test_job_ranking_and_saved_features_match_pandas(spark, small_data_dir, tmp_path):
    def read_float_columns(name):
        pdf = pd.read_parquet(
            f"{small_data_dir}/{name}.parquet", dtype_backend="numpy_nullable"
        )
        return (
            pdf.set_index("sk_id_curr")
            .select_dtypes("Float64")
            .astype(float)
            .replace([INF, -INF], NAN)
        )

    pdf = read_float_columns("application_train")
    for name in selection.CLIENT_HISTORIES:
        summary = (
            read_float_columns(name)
            .groupby("sk_id_curr")
            .agg(["mean", "min", "max", "sum", "count"])
        )
        pdf = pdf.join(
            summary.set_axis(
                [f"{name}_{column}_{agg}" for column, agg in summary], axis=1
            )
        )
    pdf, labels = (
        pdf.fillna(0),
        pd.read_parquet(
            f"{small_data_dir}/application_train.parquet"
        ).target.to_numpy(),
    )

    ranking = selection.search_interaction_features(
        spark, small_data_dir, str(tmp_path)
    ).collect()
    ranking.sort(key=lambda row: row.feature_rank)
    assert len(ranking) == 289 + 41_616 and [row.selected for row in ranking[:51]] == [
        True
    ] * 50 + [False]
    assert dict(row[:2] for row in ranking) == pytest.approx(
        brute_force_correlations(pdf, labels), abs=1e-7
    )
    sort_keys = [
        (row.correlation is None, -abs(row.correlation or 0), row.feature)
        for row in ranking
    ]
    assert sort_keys == sorted(sort_keys)
    stored = pd.read_parquet(tmp_path / "interaction_features.parquet").set_index(
        "sk_id_curr"
    )
    assert len(stored) == len(pdf)
    assert stored.corrwith(stored.pop("target")).to_dict() == pytest.approx(
        dict(row[:2] for row in ranking[:50])
    )
