"""Test data builders and NumPy reference implementations to compare the library against."""

import numpy as np
import pandas as pd

from riskframe.operators.examples import Examples

NAN, INF = float("nan"), float("inf")


def numbers(spark, *values):
    """Create a DataFrame with a zero-based ``sk_id_curr`` and a double column ``x``."""
    rows = [
        (index, None if value is None else float(value))
        for index, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, "sk_id_curr bigint, x double")


def words(spark, *values):
    """Create a DataFrame with a zero-based ``sk_id_curr`` and a string column ``x``."""
    return spark.createDataFrame(list(enumerate(values)), "sk_id_curr bigint, x string")


def collect_column(df, name="x", order_by="sk_id_curr"):
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def make_examples(spark, points, labels):
    """Create a labeled dataset with features ``f0``, ``f1``, etc., using row indices as ids."""
    features = [f"f{axis}" for axis in range(points.shape[1])]
    pdf = pd.DataFrame(points, columns=features).assign(
        target=np.asarray(labels, "int32")
    )
    return Examples(spark.createDataFrame(pdf.reset_index(names="row_id")), features)


def write_feature_matrix(output_dir, points, labels):
    """Write a shuffled feature matrix plus three invalid rows. Booking dates follow id order; the last is null."""
    pdf = (
        pd.DataFrame(points).add_prefix("x_").assign(target=np.asarray(labels, "int32"))
    )
    pdf["booked_on"] = [
        *(pd.Timestamp("2020-01-01") + pd.to_timedelta(pdf.index[:-1] // 7, "D")).date,
        None,
    ]
    invalid_rows = [
        pdf[:1].assign(x_0=NAN),
        pdf[:1].assign(x_1=INF),
        pdf[:1].assign(target=np.int32(2)),
    ]
    rows = pd.concat([pdf, *invalid_rows], ignore_index=True).reset_index(
        names="row_id"
    )
    rows.sample(frac=1, random_state=0).to_parquet(
        output_dir / "feature_matrix.parquet", index=False
    )
    return str(output_dir)


def make_classification_data(num_rows, seed=0):
    """Generate imbalanced binary classification data: two informative features, then four noise features."""
    rng = np.random.default_rng(seed)
    points = np.round(rng.normal(size=(num_rows, 6)) * 64) / 64
    probabilities = 1 / (1 + np.exp(2.6 - 1.8 * points[:, 0] + 1.2 * points[:, 1]))
    return points, (rng.random(num_rows) < probabilities).astype(int)


def brute_force_nearest_neighbours(points, queries, candidates, k):
    """Return the indices of each query's ``k`` nearest candidates, excluding itself. Lower indices win ties."""
    candidates = np.asarray(candidates)
    neighbours = []
    for query in queries:
        others = candidates[candidates != query]
        distances = ((points[others] - points[query]) ** 2).sum(axis=1)
        neighbours.append(others[np.lexsort((others, distances))[:k]].tolist())
    return neighbours


def auc(labels, scores):
    labels = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def fit_reference_logistic_regression(points, labels, weights=1.0):
    """Return the intercept and coefficients minimizing total log loss plus half the coefficients' squared L2 norm."""
    design = np.column_stack([np.ones(len(points)), points])
    penalty = np.diag([0.0] + [1.0] * points.shape[1])
    params = np.zeros(design.shape[1])
    hessian_bound = (design.T * weights) @ design / 4 + penalty
    for _ in range(3000):
        gradient = (
            weights * (1 / (1 + np.exp(-design @ params)) - labels)
        ) @ design + penalty @ params
        params -= np.linalg.solve(hessian_bound, gradient)
    return params
