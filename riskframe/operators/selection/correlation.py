"""Pairwise correlation matrix of a DataFrame's columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.arguments import require_choice
from riskframe.functions.columns import numeric_columns, require_columns
from riskframe.operators.selection.kendall import kendall
from riskframe.operators.selection.pairs import PairMatrices
from riskframe.operators.selection.pearson import pearson
from riskframe.operators.selection.spearman import spearman
from riskframe.operators.statistics import Moments


@dataclass(frozen=True, eq=False)
class Correlations:
    """Pairwise-complete row counts (``rows``) and correlations (``values``) for each pair of distinct ``columns``.

    A correlation is NaN if the pair has fewer than two complete rows, or if either column is constant on them.
    """

    spark: SparkSession
    columns: Sequence[str]
    rows: np.ndarray
    values: np.ndarray

    def table(self) -> DataFrame:
        """Return one row per pair, in column order: ``column_a, column_b, pair_rows, correlation``."""
        a, b = np.triu_indices(len(self.columns), 1)
        names = pa.array(self.columns, pa.string())
        pairs = {
            "column_a": names.take(a),
            "column_b": names.take(b),
            "pair_rows": self.rows[a, b],
            "correlation": pa.array(self.values[a, b], from_pandas=True),
        }
        return self.spark.createDataFrame(pa.table(pairs))


def correlate(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    method: str = "pearson",
    moments: Mapping[str, Moments] | None = None,
) -> Correlations:
    """Compute pairwise correlations of numeric or boolean columns, using the rows where both values are finite.

    Passing precomputed ``moments`` saves a scan with the Pearson method.
    """
    methods = {
        "pearson": partial(pearson, moments=moments),
        "spearman": spearman,
        "kendall": kendall,
    }
    require_choice(method, methods, "correlation method")
    columns = numeric_columns(df) if columns is None else list(columns)
    require_columns(df, columns)
    row_counts, coefficients = (
        methods[method](df, columns)
        if len(columns) > 1
        else PairMatrices.empty(len(columns))
    )
    return Correlations(df.sparkSession, columns, row_counts, coefficients.clip(-1, 1))
