"""Pearson's correlation for all column pairs, using pairwise-complete rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.functions.expressions import double_array, aliased_columns
from riskframe.operators.batches import as_matrix, sum_over_batches
from riskframe.operators.selection.pairs import PairMatrices, explode_column_pairs
from riskframe.operators.statistics import Moments, column_moments
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# A centered sum of squares below this fraction of the uncentered sum is unreliable due to catastrophic cancellation.
_CANCELLATION_LIMIT = 1e-4


def pearson(
    df: DataFrame, columns: Sequence[str], moments: Mapping[str, Moments] | None = None
) -> PairMatrices:
    """Correlate hundreds of columns in two scans: one for standardization and one for matrix products.

    Sums of products are numerically unstable when a column is constant or near-constant on the
    rows it shares with another column, so those pairs are recomputed individually.
    """
    moments = moments or column_moments(df, columns)
    means = np.array(
        [moments[name].mean if name in moments else 0.0 for name in columns]
    )
    stddevs = np.array(
        [moments[name].deviation if name in moments else 0.0 for name in columns]
    )
    has_variance = stddevs > 0
    vectors_df = df.selectExpr(f"{double_array(columns)} AS vector")
    compute_batch_sums = partial(_pair_sums, means, np.where(has_variance, stddevs, 1))
    row_counts, totals, sum_squares, cross_products = sum_over_batches(
        vectors_df, compute_batch_sums, (4, len(columns), len(columns))
    )
    with np.errstate(invalid="ignore", divide="ignore"):
        centered_sum_squares = sum_squares - totals * totals / row_counts
        correlations = (cross_products - totals * totals.T / row_counts) / np.sqrt(
            centered_sum_squares * centered_sum_squares.T
        )
    is_defined = (row_counts > 1) & np.outer(has_variance, has_variance)
    result = PairMatrices(
        row_counts.astype(np.int64), np.where(is_defined, correlations, np.nan)
    )
    is_unstable = centered_sum_squares <= _CANCELLATION_LIMIT * sum_squares
    unstable_pairs = np.argwhere(np.triu(is_defined & (is_unstable | is_unstable.T), 1))
    if not len(unstable_pairs):
        return result
    points_df = explode_column_pairs(vectors_df, unstable_pairs).selectExpr(
        "a", "b", "vector[a] AS x", "vector[b] AS y"
    )
    return result.filled_from(correlate_points(points_df))


def correlate_points(points_df: DataFrame) -> DataFrame:
    """Correlate the finite ``x`` and ``y`` values of each pair ``a, b`` using Spark's online moment aggregates."""
    correlation_sql = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    aggregations = {
        "rows": "count(1)",
        "correlation": f"IF(min(x) < max(x) AND min(y) < max(y), {correlation_sql}, NULL)",
    }
    return (
        points_df.where("abs(x) < DOUBLE('inf') AND abs(y) < DOUBLE('inf')")
        .groupBy("a", "b")
        .agg(*aliased_columns(aggregations))
    )


def _pair_sums(
    origins: np.ndarray, units: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Return four matrices with the sums of 1, a, a * a and a * b over rows where columns a and b are both finite."""
    values = (as_matrix(batch["vector"], len(origins)) - origins) / units
    is_finite = np.isfinite(values)
    values[~is_finite] = 0
    pair_mask = (
        np.ones((len(values), 1)) if is_finite.all() else is_finite.astype(float)
    )
    sums = (
        is_finite.T @ pair_mask,
        values.T @ pair_mask,
        (values * values).T @ pair_mask,
        values.T @ values,
    )
    return np.stack(np.broadcast_arrays(*sums))
