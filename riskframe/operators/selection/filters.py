"""Unsupervised filters that drop low-variance and highly correlated features."""

from __future__ import annotations

import numpy as np

from riskframe.operators.examples import Examples
from riskframe.operators.selection.correlation import correlate
from riskframe.operators.selection.ranking import Ranking


def drop_low_variance(examples: Examples, threshold: float = 0.01) -> Ranking:
    """Score features by population variance and keep those above ``threshold``."""
    moments = examples.moments
    selected_features = [
        name for name, stats in moments.items() if stats.variance > threshold
    ]
    if not selected_features:
        raise ValueError(f"No feature has a variance above {threshold}")
    variances = {
        name: moments[name].variance if name in moments else None
        for name in examples.features
    }
    return Ranking(examples.with_features(selected_features), variances)


def drop_correlated(
    examples: Examples, threshold: float = 0.9, method: str = "pearson"
) -> Ranking:
    """Drop features whose absolute correlation with any earlier feature, even a dropped one, exceeds ``threshold``.

    A feature's score is its largest absolute correlation with an earlier feature.
    """
    correlations = correlate(examples.rows, examples.features, method, examples.moments)
    abs_correlations = np.nan_to_num(np.abs(correlations.values))
    scores = dict(
        zip(
            examples.features,
            np.triu(abs_correlations, 1).max(axis=0, initial=0).tolist(),
            strict=True,
        )
    )
    return Ranking(
        examples.with_features(
            [name for name, score in scores.items() if score <= threshold]
        ),
        scores,
    )
