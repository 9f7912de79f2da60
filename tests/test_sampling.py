import logging
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from riskframe.operators.sampling import oversampling, rebalance, with_sample_weights
from riskframe.plans import sampling
from riskframe.sources.tables import read_table
from tests.builders import (
    make_examples,
    brute_force_nearest_neighbours,
    make_classification_data,
    write_feature_matrix,
)

POINTS, LABELS = make_classification_data(400)
POINTS[:12] = POINTS[12]
EVERYONE = np.arange(400)
MINORITY = np.flatnonzero(LABELS == 1)
MAJORITY = np.flatnonzero(LABELS == 0)
FEATURES = [f"x_{axis}" for axis in range(6)]
EXPECTED_SYNTHETIC_COUNT = len(MAJORITY) // 2 - len(MINORITY)


@pytest.fixture(scope="module")
def examples(spark):
    return make_examples(spark, POINTS, LABELS)


@pytest.fixture
def outcome_of(spark, tmp_path, caplog):
    """Run a job, check its logged class counts against the written table, and return its result sorted by row id."""

    def run(job, points=POINTS, labels=LABELS):
        with caplog.at_level(logging.INFO, "riskframe"):
            outcome = job(
                spark, write_feature_matrix(tmp_path, points, labels), str(tmp_path)
            )
        written = read_table(spark, str(tmp_path), "training_set").toPandas()
        before, after = (
            pd.Series(targets).value_counts().sort_index().to_dict()
            for targets in (labels, written["target"])
        )
        assert f"from {before} to {after}" in caplog.text
        assert written.get("sample_id", written["row_id"]).map(str).is_unique
        return outcome.toPandas().sort_values("row_id", ignore_index=True)

    return run


def strangers(num_neighbours):
    return (
        LABELS[
            brute_force_nearest_neighbours(POINTS, MINORITY, EVERYONE, num_neighbours)
        ]
        == 0
    ).sum(axis=1)


def validate_synthetic_rows(outcome):
    original = outcome[outcome["row_id"].notna()]
    synthetic = outcome[outcome["row_id"].isna()]
    assert (original[FEATURES].to_numpy() == POINTS).all()
    assert original[["base_id", "neighbour_id", "gap"]].isna().all(axis=None)
    nearest = dict(
        zip(
            MINORITY,
            brute_force_nearest_neighbours(POINTS, MINORITY, MINORITY, 5),
            strict=True,
        )
    )
    base_ids, neighbour_ids = (
        synthetic[name].to_numpy(int) for name in ("base_id", "neighbour_id")
    )
    assert all(
        neighbour_id in nearest[base_id]
        for base_id, neighbour_id in zip(base_ids, neighbour_ids, strict=True)
    )
    assert (
        len(
            {
                nearest[base_id].index(neighbour_id)
                for base_id, neighbour_id in zip(base_ids, neighbour_ids, strict=True)
            }
        )
        == 5
    )
    interpolated = POINTS[base_ids] + synthetic[["gap"]].to_numpy() * (
        POINTS[neighbour_ids] - POINTS[base_ids]
    )
    np.testing.assert_allclose(synthetic[FEATURES], interpolated, atol=1e-12)
    assert (
        synthetic["gap"].between(0, 1).all()
        and synthetic["gap"].is_unique
        and (synthetic["target"] == 1).all()
    )
    return synthetic


def test_random_undersampling(outcome_of):
    keep_mask = outcome_of(sampling.undersample_random)["kept"]
    assert (keep_mask[MINORITY].sum(), keep_mask[MAJORITY].sum()) == (
        len(MINORITY),
        2 * len(MINORITY),
    )


@pytest.mark.usefixtures("small_slices")
def test_near_miss(outcome_of):
    outcome = outcome_of(sampling.undersample_nearmiss)
    nearest = POINTS[brute_force_nearest_neighbours(POINTS, MAJORITY, MINORITY, 3)]
    distances = np.linalg.norm(nearest - POINTS[MAJORITY, None], axis=2).mean(axis=1)
    np.testing.assert_allclose(outcome["mean_distance"][MAJORITY], distances)
    closest_ids = MAJORITY[np.argsort(distances, kind="stable")[: 2 * len(MINORITY)]]
    assert set(np.flatnonzero(outcome["kept"])) == {*MINORITY, *closest_ids}


def test_tomek_links(outcome_of):
    outcome = outcome_of(sampling.undersample_tomek)
    nearest = np.ravel(brute_force_nearest_neighbours(POINTS, EVERYONE, EVERYONE, 1))
    in_tomek_link = (nearest[nearest] == EVERYONE) & (LABELS[nearest] != LABELS)
    assert in_tomek_link.any()
    assert (outcome["nearest_id"] == nearest).all()
    assert (outcome["kept"] == ~(in_tomek_link & (LABELS == 0))).all()


def test_approximate_tomek_links(outcome_of):
    points, labels = make_classification_data(3000)
    outcome = outcome_of(sampling.approx_undersample_tomek, points, labels)
    nearest = outcome["nearest_id"].to_numpy()
    all_ids = outcome.index
    assert (
        nearest == np.ravel(brute_force_nearest_neighbours(points, all_ids, all_ids, 1))
    ).mean() >= 0.9
    assert (
        outcome["kept"] == ~((nearest[nearest] == all_ids) & (labels[nearest] > labels))
    ).all()


def test_single_row_has_no_nearest_neighbour(outcome_of):
    outcome = outcome_of(sampling.undersample_tomek, POINTS[:1], [0])
    assert outcome["nearest_id"].isna().all() and outcome["kept"].all()


def test_random_oversampling_variance_matches_independent_draws(outcome_of):
    copies = outcome_of(sampling.oversample_random)["copies"]
    assert (copies[MAJORITY] == 1).all()
    assert copies[MINORITY].sum() == len(MAJORITY) // 2
    assert copies[MINORITY].var() == pytest.approx(copies[MINORITY].mean(), rel=0.5)


@pytest.mark.usefixtures("small_slices")
def test_smote(outcome_of, monkeypatch):
    monkeypatch.setattr(oversampling, "COPIES_PER_BATCH", 2)
    assert (
        len(validate_synthetic_rows(outcome_of(sampling.oversample_smote)))
        == EXPECTED_SYNTHETIC_COUNT
    )


def test_approximate_smote(outcome_of):
    points, labels = make_classification_data(8000)
    synthetic = outcome_of(sampling.approx_oversample_smote, points, labels).dropna(
        subset="gap"
    )
    exact_neighbours = brute_force_nearest_neighbours(
        points, synthetic["base_id"].astype(int), np.flatnonzero(labels), 5
    )
    assert len(synthetic) == (labels == 0).sum() // 2 - labels.sum()
    assert (synthetic[["neighbour_id"]].to_numpy() == exact_neighbours).any(
        axis=1
    ).mean() >= 0.9


def test_smote_depends_on_seed_but_not_row_order(examples):
    def collect_oversampled_rows(df, seed):
        return set(
            rebalance(examples.with_rows(df), "oversample", seed).outcome.collect()
        )

    assert (
        collect_oversampled_rows(examples.rows, 42)
        == collect_oversampled_rows(examples.rows.repartition(3, "f2"), 42)
        != collect_oversampled_rows(examples.rows, 7)
    )


def test_adasyn(outcome_of):
    synthetic = validate_synthetic_rows(outcome_of(sampling.oversample_adasyn))
    expected_counts = [
        round(Fraction(int(count) * EXPECTED_SYNTHETIC_COUNT, int(strangers(5).sum())))
        for count in strangers(5)
    ]
    assert Counter(synthetic["base_id"]) == Counter(
        dict(zip(MINORITY, expected_counts, strict=True))
    )


def test_borderline_smote(outcome_of):
    outcome = outcome_of(sampling.oversample_borderline)
    synthetic = validate_synthetic_rows(outcome)
    borderline = set(MINORITY[(strangers(10) >= 5) & (strangers(10) <= 9)])
    assert outcome["borderline"].tolist() == [
        row_id in borderline for row_id in outcome["row_id"]
    ]
    assert (
        len(synthetic) == EXPECTED_SYNTHETIC_COUNT
        and set(synthetic["base_id"]) <= borderline
    )


def test_borderline_smote_is_noop_and_adasyn_raises_on_separated_classes(outcome_of):
    separated_points = POINTS + 100 * LABELS[:, None]
    assert len(outcome_of(sampling.oversample_borderline, separated_points)) == len(
        POINTS
    )
    with pytest.raises(ValueError, match="another class"):
        outcome_of(sampling.oversample_adasyn, separated_points)


@pytest.mark.parametrize("job", [sampling.smote_tomek, sampling.smote_enn])
def test_cleaning_after_smote(outcome_of, job):
    outcome = outcome_of(job, *make_classification_data(400, seed=8))
    points = outcome[FEATURES].to_numpy()
    labels = outcome["target"].to_numpy()
    all_ids = outcome.index
    nearest = np.array(brute_force_nearest_neighbours(points, all_ids, all_ids, 3))
    same_label = labels[nearest] == labels[:, None]
    no_tomek_link = same_label[:, 0] | (nearest[nearest[:, 0], 0] != all_ids)
    assert not outcome["kept"].all()
    assert (
        outcome["kept"]
        == (no_tomek_link if job is sampling.smote_tomek else same_label.all(axis=1))
    ).all()


def test_per_class_sampling_strategy_supports_string_labels_and_ids(spark):
    multiclass = make_examples(spark, POINTS, np.minimum(EVERYONE % 10, 2))
    string_exprs = ("'r' || row_id AS row_id", "'c' || target AS target")
    string_examples = multiclass.with_rows(
        multiclass.rows.selectExpr(*string_exprs, *multiclass.features)
    )
    for method, variant, sizes in [
        ("oversample", "smote", {"c0": 50, "c1": 70}),
        ("oversample", "random", {"c1": 90}),
        ("undersample", "random", {"c0": 0, "c2": 10}),
    ]:
        result = rebalance(
            string_examples,
            method,
            **{f"{method}_method": variant},
            sampling_strategy=sizes,
        )
        assert Counter(
            row.target for row in result.examples.table.collect()
        ) == Counter(string_examples.class_counts | sizes)


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({"method": "shuffle"}, "Unknown rebalancing method"),
        ({"method": "oversample", "oversample_method": "mirror"}, "Unknown variant"),
        ({"method": "oversample", "neighbours": 3}, "Unknown option"),
        ({"method": "oversample", "sampling_strategy": 0.05}, "already has"),
        ({"method": "oversample", "k_neighbors": 400}, "too few"),
        ({"method": "undersample", "sampling_strategy": 0.05}, "has only"),
        ({"method": "undersample", "sampling_strategy": 1.5}, "at most 1"),
    ],
)
def test_rebalance_rejects_invalid_options(examples, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        rebalance(examples, **options)


def test_sample_weights(spark):
    df = spark.range(100).selectExpr("INT(id < 10) AS target")
    assert set(with_sample_weights(df).collect()) == {(0, 5 / 9), (1, 5)}
    assert set(with_sample_weights(df, {1: 3}).collect()) == {(0, 1), (1, 3)}


def test_rebalance_by_config_produces_equal_class_counts(outcome_of):
    outcome = outcome_of(sampling.rebalance_by_config)
    assert validate_synthetic_rows(outcome)["kept"].all()
    assert Counter(outcome.loc[outcome["kept"], "target"]) == dict.fromkeys(
        [0, 1], len(MAJORITY) // 2
    )
