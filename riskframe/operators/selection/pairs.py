"""Shared helpers for the three correlation methods: expanding column pairs and collecting their results."""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from pyspark.sql.types import StructType

from riskframe.functions.expressions import struct_array


class PairMatrices(NamedTuple):
    """Pairwise-complete row counts and correlations (NaN if undefined) for all column pairs."""

    rows: np.ndarray
    values: np.ndarray

    @classmethod
    def empty(cls, n_columns: int) -> PairMatrices:
        """Create matrices with zero row counts and NaN correlations."""
        return cls(
            np.zeros((n_columns, n_columns), np.int64),
            np.full((n_columns, n_columns), np.nan),
        )

    def filled_from(self, results_df: DataFrame) -> PairMatrices:
        """Fill the matrices in place with the ``rows`` and ``correlation`` of each column index pair ``a, b``."""
        table = results_df.select("a", "b", "rows", "correlation").toArrow()
        a, b, row_counts, correlations = (column.to_numpy() for column in table.columns)
        self.rows[a, b] = self.rows[b, a] = row_counts
        self.values[a, b] = self.values[b, a] = correlations
        return self


def explode_column_pairs(df: DataFrame, pairs: Iterable[tuple[int, int]]) -> DataFrame:
    """Repeat each row once per pair of column indices, adding the indices as columns ``a`` and ``b``."""
    serialized = (json.dumps({"a": int(a), "b": int(b)}) for a, b in pairs)
    return df.select(
        "*",
        inline(
            struct_array(
                serialized, StructType().add("a", "integer").add("b", "integer")
            )
        ),
    )
