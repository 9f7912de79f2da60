"""Search all pairwise feature products for correlation with the label, without materializing them.

A few hundred features have tens of thousands of products, far more than a table can hold as columns. The sums needed
for their correlations are the entries of three matrix products, which can be accumulated in one scan.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.functions.expressions import quoted
from riskframe.operators.batches import as_matrix, sum_over_batches
from riskframe.operators.examples import Examples, feature_array_sql
from riskframe.operators.features.interactions import pairwise_terms
from riskframe.runtime import create_local_dataframe, register_pickle_by_value

register_pickle_by_value(__name__)

MAX_FEATURES = 1500
PRODUCTS_PER_CHUNK = 256

# A centered sum of squares below this fraction of the uncentered sum is unreliable due to catastrophic cancellation.
_CANCELLATION_LIMIT = 1e-4


@dataclass(frozen=True, eq=False)
class InteractionSearch:
    """Each candidate's ``factors`` and correlation with the label (None if the candidate or label is constant)."""

    examples: Examples
    factors: Mapping[str, Sequence[str]]
    correlations: Mapping[str, float | None]
    count: int

    @cached_property
    def ranked(self) -> list[str]:
        """Candidates sorted by descending absolute correlation, with nulls last and ties broken by name."""
        abs_correlations = {
            name: -1 if value is None else abs(value)
            for name, value in self.correlations.items()
        }
        return sorted(
            abs_correlations, key=lambda name: (-abs_correlations[name], name)
        )

    @cached_property
    def selected(self) -> list[str]:
        """The top ``count`` candidates with a defined correlation."""
        return [
            name
            for name in self.ranked[: self.count]
            if self.correlations[name] is not None
        ]

    def ranking(self) -> DataFrame:
        """Return one row per candidate with ``feature``, ``correlation``, ``feature_rank`` and a ``selected`` flag."""
        rows = (
            (name, self.correlations[name], rank, rank <= len(self.selected))
            for rank, name in enumerate(self.ranked, start=1)
        )
        schema = (
            "feature string, correlation double, feature_rank int, selected boolean"
        )
        return create_local_dataframe(self.examples.spark, rows, schema)

    def transform(self, df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
        """Return ``passthrough_columns`` and the selected candidates from any DataFrame containing their factors."""
        products = {
            name: " * ".join(["1D", *map(quoted, self.factors[name])])
            for name in self.selected
        }
        return df.selectExpr(
            *map(quoted, passthrough_columns),
            *(f"{sql} AS {quoted(name)}" for name, sql in products.items()),
        )


def search_interactions(examples: Examples, n_features: int = 50) -> InteractionSearch:
    """Correlate the label with every feature and every pairwise product ``{a}_x_{b}``, with a and b in name order.

    Constant or near-constant candidates require a second scan. At most ``MAX_FEATURES`` features are accepted.
    """
    names = sorted(examples.features)
    if n_features < 1 or not 0 < len(names) <= MAX_FEATURES:
        raise ValueError(
            f"Cannot select {n_features} candidates from {len(names)} features; 1 to {MAX_FEATURES} work"
        )
    factors = {name: (name,) for name in names} | pairwise_terms(names)
    # Prepending a column of ones lets each original feature be treated as a product too.
    left, right = np.triu_indices(len(names) + 1, 1)
    if len(factors) < len(left):
        raise ValueError(
            "Two candidates would get the same name; rename the features that hold '_x_'"
        )
    vectors_df = examples.rows.selectExpr(
        f"DOUBLE({quoted(examples.label)}) AS label",
        f"{feature_array_sql(names)} AS vector",
    )
    sums = sum_over_batches(
        vectors_df,
        partial(_product_sums, len(names)),
        (3, len(names) + 2, len(names) + 2),
    )
    n_rows, (label_total, label_sum_squares, _) = sums[0, 0, 0], sums[:, 0, -1]
    totals, sum_squares, cross_products = candidate_sums = sums[:, left, right]
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        unstable_indices = np.flatnonzero(
            (sum_squares > 0)
            & (
                sum_squares - totals * totals / n_rows
                <= _CANCELLATION_LIMIT * sum_squares
            )
        )
        if len(unstable_indices):
            compute_shifted_sums = partial(
                _shifted_sums,
                np.array([left, right])[:, unstable_indices],
                np.r_[1, vectors_df.first().vector],
            )
            candidate_sums[:, unstable_indices] = sum_over_batches(
                vectors_df, compute_shifted_sums, (3, len(unstable_indices))
            )
        denominators = np.sqrt(sum_squares - totals * totals / n_rows) * np.sqrt(
            label_sum_squares - label_total**2 / n_rows
        )
        values = np.where(
            (denominators > 0) & np.isfinite(denominators),
            (cross_products - totals * label_total / n_rows) / denominators,
            np.nan,
        )
    correlations = (
        None if math.isnan(value) else value for value in values.clip(-1, 1).tolist()
    )
    return InteractionSearch(
        examples, factors, dict(zip(factors, correlations, strict=True)), n_features
    )


def _batch_to_matrix(width: int, batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(batch)),
            as_matrix(batch["vector"], width),
            batch["label"].to_numpy(),
        ]
    )


def _product_sums(width: int, batch: pa.RecordBatch) -> np.ndarray:
    """Return the sums of p, p * p and p * label for the product p of each column pair."""
    values = _batch_to_matrix(width, batch)
    squared = values * values
    return np.stack(
        [values.T @ values, squared.T @ squared, (values * values[:, -1:]).T @ values]
    )


def _shifted_sums(
    pairs: np.ndarray, origin: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Return the same sums as :func:`_product_sums` for ``pairs``, using shifted products.

    Subtracting each product's value in the reference row ``origin`` makes a constant product exactly 0.
    """
    values = _batch_to_matrix(len(origin) - 1, batch)
    sums = []
    for left, right in np.array_split(
        pairs, math.ceil(pairs.shape[1] / PRODUCTS_PER_CHUNK), axis=1
    ):
        shifted = values[:, left] * values[:, right] - origin[left] * origin[right]
        sums.append(
            [
                shifted.sum(axis=0),
                (shifted * shifted).sum(axis=0),
                values[:, -1] @ shifted,
            ]
        )
    return np.hstack(sums)
