"""Summary statistics for multiple columns, computed in a single pass."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskframe.functions.columns import stack_cells, nullify_non_finite
from riskframe.functions.expressions import column, aliased_columns

# Special-case constant columns: floating-point error could shift the mean or leave a tiny variance to divide by.
_MOMENT_EXPRESSIONS = {
    "count": "count(value)",
    "mean": "IF(min(value) = max(value), min(value), avg(value))",
    "variance": "IF(min(value) = max(value), 0D, var_pop(value))",
    "minimum": "min(value)",
    "maximum": "max(value)",
}


@dataclass(frozen=True)
class Moments:
    """Summary statistics for a column's finite values; ``variance`` is the population variance."""

    count: int
    mean: float
    variance: float
    minimum: float
    maximum: float

    @property
    def deviation(self) -> float:
        """The population standard deviation."""
        return math.sqrt(self.variance)


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute each column's moments in the order given, omitting columns with no finite values."""
    return {name: moments for name, (moments,) in moments_by_group(df, columns).items()}


def moments_by_group(
    df: DataFrame, columns: Sequence[str], group_columns: Sequence[str] = ()
) -> dict[str, list[Moments]]:
    """Compute :func:`column_moments` per group, for low-cardinality keys such as the class label."""
    if not columns:
        return {}
    values_df = nullify_non_finite(stack_cells(df, columns, group_columns), ["value"])
    stats_df = values_df.groupBy("column_index", *map(column, group_columns)).agg(
        *aliased_columns(_MOMENT_EXPRESSIONS)
    )
    moments_by_column = defaultdict(list)
    for index, *fields in sorted(
        row
        for row in stats_df.select("column_index", *_MOMENT_EXPRESSIONS).collect()
        if row["count"]
    ):
        moments_by_column[columns[index]].append(Moments(*fields))
    return dict(moments_by_column)
