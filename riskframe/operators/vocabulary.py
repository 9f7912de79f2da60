"""Vocabularies (distinct values) of string columns, computed for all columns in a single pass.

Strings are compared exactly and sorted by code point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from riskframe.functions.expressions import array_of, choose_by_index, quoted, text
from riskframe.operators.ordering import with_position
from riskframe.runtime import materialize

MAX_GENERATED_COLUMNS = 10_000
MAX_SMALL_VOCABULARY_SIZE = 100

# Placeholders for missing categories (after imputation or encoding) and for grouped rare categories.
UNKNOWN = "Unknown"
OTHER = "Other"


def stack_categories(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot string columns into rows of ``id_columns, column_index, category``, including nulls."""
    values_expr = f"CAST({array_of(map(quoted, columns))} AS array<string>)"
    return df.selectExpr(
        *map(quoted, id_columns),
        f"posexplode({values_expr}) AS (column_index, category)",
    )


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows by ``column_index`` and ``category``, including nulls."""
    return stack_categories(df, columns).groupBy("column_index", "category").count()


def list_categories(
    df: DataFrame, columns: Sequence[str], max_columns: int = MAX_GENERATED_COLUMNS
) -> dict[str, list[str]]:
    """List each column's sorted non-null categories, for operators that generate up to ``max_columns`` columns."""
    if not columns:
        return {}
    rows = _distinct_categories(df, columns).limit(max_columns + 1).collect()
    if len(rows) > max_columns:
        raise ValueError(
            f"{list(columns)} hold over {max_columns} categories, too many to make a column of each; "
            "raise max_columns, group rare categories first, or use label or binary encoding"
        )
    return _group_categories_by_column(rows, columns)


def list_small_vocabularies(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Like :func:`list_categories`, but omit high-cardinality columns."""
    if not columns:
        return {}
    # Spark applies the rank limit before the shuffle, so no task receives a large vocabulary.
    rank = row_number().over(Window.partitionBy("column_index").orderBy("category"))
    limited_df = (
        _distinct_categories(df, columns)
        .withColumn("rank", rank)
        .where(f"rank <= {MAX_SMALL_VOCABULARY_SIZE + 1}")
    )
    vocabularies = _group_categories_by_column(
        limited_df.drop("rank").collect(), columns
    )
    return {
        name: values
        for name, values in vocabularies.items()
        if len(values) <= MAX_SMALL_VOCABULARY_SIZE
    }


def index_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a materialized lookup table of ``column_name, category, code`` for vocabularies of any size."""
    indexed_df = with_position(
        materialize(_distinct_categories(df, columns)), ["category"], ["column_index"]
    )
    return materialize(
        indexed_df.selectExpr(
            f"{choose_by_index(map(text, columns))} AS column_name",
            "category",
            "position AS code",
        )
    )


def _distinct_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return stack_categories(df, columns).where("category IS NOT NULL").distinct()


def _group_categories_by_column(
    rows: Sequence[tuple[int, str]], columns: Sequence[str]
) -> dict[str, list[str]]:
    categories: dict[str, list[str]] = {name: [] for name in columns}
    for index, category in sorted(rows):
        categories[columns[index]].append(category)
    return categories
