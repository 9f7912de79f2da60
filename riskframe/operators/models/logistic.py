"""L2-regularized logistic regression using Newton's method, with one Spark aggregation per iteration.

Credit features are strongly correlated, so Spark ML's L-BFGS takes about forty scans and stalls
before small coefficients are precise enough to rank. Newton's method converges in about six
scans, or three with a warm start. For thousands of features or an L1 penalty, pass Spark ML's
``LogisticRegression`` to ``Learner`` instead.

Models on the same table, such as one per fold, are optimized together: each scan aggregates the
derivatives of every model that has not yet converged.
"""

from __future__ import annotations

import logging
from collections.abc import Generator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.functions.expressions import number
from riskframe.operators.batches import as_matrix, sum_dense
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogisticModel:
    """A model whose log-odds of class 1 are the intercept plus the dot product of coefficients and features."""

    coefficients: Sequence[float]
    intercept: float

    def probability(self, feature_exprs: Sequence[str]) -> str:
        """Build a SQL expression for the positive-class probability from one SQL expression per feature."""
        terms = [
            f"{number(coef)} * {expr}"
            for coef, expr in zip(self.coefficients, feature_exprs, strict=True)
        ]
        return f"1 / (1 + exp(-{_balanced_sum([number(self.intercept), *terms])}))"


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a sum as a balanced expression tree, since chaining hundreds of additions overflows the planner's stack."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )


class LogisticProblem(NamedTuple):
    """One model to fit: its initial parameters and the indices of its features in the shared feature array."""

    start: LogisticModel
    columns: Sequence[int]


def fit_logistic(
    rows: DataFrame,
    partitions: int,
    problems: Sequence[LogisticProblem],
    C: float = 1.0,
    maxIter: int = 1000,
    tol: float = 1e-11,
) -> list[LogisticModel]:
    """Minimize the weighted log loss plus ``||coefficients||^2 / (2C)`` per problem. The intercept is not penalized.

    ``rows`` contains ``_label`` and the arrays ``_features`` and ``_weights`` (one per problem; 0 excludes the row).
    A solver stops after the first step whose expected relative decrease in the objective is below ``tol``.
    """
    if C <= 0 or maxIter < 1:
        raise ValueError(f"C and maxIter must be positive, not {C} and {maxIter}")
    solvers = [_newton_search(problem.start, C, maxIter, tol) for problem in problems]
    candidates = dict(enumerate(map(next, solvers)))
    models = {}
    while candidates:
        active_problems = [
            (index, problems[index].columns, candidate)
            for index, candidate in candidates.items()
        ]
        end_offsets = np.cumsum(
            [(len(candidate) + 2) * len(candidate) for candidate in candidates.values()]
        )
        sums = sum_dense(
            rows,
            partial(_compute_batch_derivatives, active_problems),
            (int(end_offsets[-1]),),
            partitions,
        )
        for (index, _, candidate), derivatives in zip(
            active_problems, np.split(sums, end_offsets[:-1]), strict=True
        ):
            try:
                candidates[index] = solvers[index].send(
                    derivatives.reshape(-1, len(candidate))
                )
            except StopIteration as stop:
                models[index] = stop.value
                del candidates[index]
    return [models[index] for index in range(len(problems))]


def _newton_search(
    initial_model: LogisticModel, C: float, maxIter: int, tol: float
) -> Generator[np.ndarray, np.ndarray, LogisticModel]:
    """Yield candidate parameters and receive the aggregated :func:`_compute_derivatives` output for each."""
    current = np.array([initial_model.intercept, *initial_model.coefficients])
    penalty = np.r_[0, np.full(len(initial_model.coefficients), 1 / C)]
    best_objective = np.inf
    step = np.zeros_like(current)
    for _ in range(maxIter):
        candidate = current + step
        sums = yield candidate
        objective = sums[0, 0] + penalty @ candidate**2 / 2
        if objective > best_objective * (1 + tol):
            step /= 2
            continue
        gradient = sums[1] + penalty * candidate
        hessian = sums[2:] + np.diag(penalty)
        scale = np.sqrt(hessian.diagonal().clip(min=np.finfo(float).tiny))
        step = (
            -np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0]
            / scale
        )
        current, best_objective = candidate, objective
        if -gradient @ step <= tol * objective:
            current = current + step
            break
    else:
        log.warning("Logistic regression did not converge in %d iterations", maxIter)
    return LogisticModel(current[1:].tolist(), float(current[0]))


def _compute_batch_derivatives(
    asked: Sequence[tuple[int, Sequence[int], np.ndarray]], batch: pa.RecordBatch
) -> np.ndarray:
    """Compute and concatenate the derivatives of each problem in ``asked``, using its rows and columns of the batch."""
    features, weights = (
        as_matrix(batch[name], len(batch[name][0]))
        for name in ("_features", "_weights")
    )
    labels = batch["_label"].to_numpy()
    derivatives = []
    for index, columns, parameters in asked:
        row_idx = np.flatnonzero(weights[:, index])
        derivatives.append(
            _compute_derivatives(
                parameters,
                features[:, columns][row_idx],
                labels[row_idx],
                weights[row_idx, index],
            ).ravel()
        )
    return np.concatenate(derivatives)


def _compute_derivatives(
    parameters: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute the weighted loss, gradient and Hessian, stacked vertically in one matrix."""
    features = np.column_stack([np.ones(len(labels)), features])
    signs = 1 - 2 * labels
    losses = np.logaddexp(0, signs * (features @ parameters))
    error_probs = -np.expm1(-losses)
    hessian_weights = weights * error_probs * np.exp(-losses)
    gradient = (weights * signs * error_probs) @ features
    hessian = (features.T * hessian_weights) @ features
    return np.vstack([np.full(len(parameters), weights @ losses), gradient, hessian])
