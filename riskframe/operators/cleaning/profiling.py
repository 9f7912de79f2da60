"""Column profiles and missing-value summaries, each computed in a single table scan."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskframe.functions.columns import role, nullify_non_finite
from riskframe.functions.expressions import array_of, quoted, text


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its ``column_name``, ``role`` and ``non_null_count``."""
    entries = array_of(
        f"struct({text(field.name)} AS column_name, {text(role(field))} AS role,"
        f" count({quoted(field.name)}) AS non_null_count)"
        for field in df.schema
    )
    return (
        nullify_non_finite(df)
        .selectExpr(f"{entries} AS entries")
        .selectExpr("inline(entries)")
    )


def missing_value_summary(df: DataFrame) -> DataFrame:
    """Return the missing-value count, percentage and rank of each column that has missing values."""
    entries = array_of(
        f"struct(count({quoted(name)}) AS filled, {text(name)} AS name)"
        for name in df.columns
    )
    counts_df = nullify_non_finite(df).selectExpr(
        "count(1) AS total", f"sort_array({entries}) AS entries"
    )
    return (
        counts_df.selectExpr("total", "posexplode(entries) AS (place, entry)")
        .where("entry.filled < total")
        .selectExpr(
            "entry.name AS column_name",
            "total - entry.filled AS missing_count",
            "100D * (total - entry.filled) / total AS missing_percentage",
            "place + 1 AS missing_rank",
        )
    )
