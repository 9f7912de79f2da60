"""Helpers for column roles, column names and DataFrame projections. Name matching is case-insensitive."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from riskframe.functions.expressions import (
    double_array,
    finite_or_null,
    finite_number,
    choose_by_index,
    quoted,
    text,
)

ID_PREFIX = "sk_id_"
CLIENT_ID = "sk_id_curr"
LOAN_ID = "sk_id_prev"
BUREAU_ID = "sk_id_bureau"
LABEL = "target"


def role(field: StructField) -> str:
    """Classify a column by name and type: id, label, numerical, categorical or other."""
    name = field.name.lower()
    if name.startswith(ID_PREFIX):
        return "id"
    if name == LABEL:
        return "label"
    if isinstance(field.dataType, NumericType):
        return "numerical"
    return "categorical" if isinstance(field.dataType, StringType) else "other"


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that exist in ``df``, using the casing from its schema."""
    columns_by_lowercase = {name.lower(): name for name in df.columns}
    return [
        columns_by_lowercase[name.lower()]
        for name in names
        if name.lower() in columns_by_lowercase
    ]


def has_columns(df: DataFrame, *names: str) -> bool:
    """Return whether ``df`` has all the named columns."""
    return len(existing_columns(df, names)) == len(names)


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise ``ValueError`` unless ``df`` has all the named columns."""
    missing = [name for name in names if not has_columns(df, name)]
    if missing:
        raise ValueError(f"{table_name} lacks the required columns {missing}")


def numeric_columns(df: DataFrame, columns: Iterable[str] | None = None) -> list[str]:
    """Return the numeric columns in ``columns``, which defaults to all columns except the ids and label."""
    return _columns_of_type(df, columns, NumericType, "numerical")


def categorical_columns(
    df: DataFrame, columns: Iterable[str] | None = None
) -> list[str]:
    """Return the string columns in ``columns``, which defaults to all columns except the ids and label."""
    return _columns_of_type(df, columns, StringType, "categorical")


def _columns_of_type(
    df: DataFrame, columns: Iterable[str] | None, data_type: type, default_role: str
) -> list[str]:
    fields = df.schema.fields
    if columns is None:
        return [field.name for field in fields if role(field) == default_role]
    matching = {field.name for field in fields if isinstance(field.dataType, data_type)}
    return [name for name in existing_columns(df, columns) if name in matching]


def feature_columns(df: DataFrame) -> list[str]:
    """Return the model features: numeric columns (excluding ids and the label), followed by boolean columns."""
    return [
        *numeric_columns(df),
        *(name for name, data_type in df.dtypes if data_type == "boolean"),
    ]


def floating_columns(df: DataFrame) -> list[str]:
    """Return the floating-point columns, the only ones that can contain NaN or infinity."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]


def deduplicate_names(
    candidates: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Sanitize data-derived column names, suffixing case-insensitive collisions with ``__2``, ``__3``, etc."""
    used = {name.casefold() for name in reserved}
    names = []
    for base in candidates:
        name = base = base.replace(
            "${", "$("
        )  # Spark would expand ${...} as a variable.
        suffix = 1
        while name.casefold() in used:
            suffix += 1
            name = f"{base}__{suffix}"
        used.add(name.casefold())
        names.append(name)
    return names


def project(
    df: DataFrame, expressions: Mapping[str, str], drop: Iterable[str] = ()
) -> DataFrame:
    """Replace, append and drop columns in a single projection. Replaced columns keep their position."""
    dropped = {name.lower() for name in drop}
    selected = {
        name.lower(): quoted(name) for name in df.columns if name.lower() not in dropped
    }
    for name, expression in expressions.items():
        selected[name.lower()] = f"{expression} AS {quoted(name)}"
    return df.selectExpr(*selected.values())


def keep(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their literal names."""
    return df.selectExpr(*map(quoted, names))


def where_all(df: DataFrame, conditions: Iterable[str]) -> DataFrame:
    """Filter to rows that satisfy all the given single-column predicates.

    The predicates must remain separate conjuncts. Spark's constraint propagation rewrites a predicate on n columns
    for every subset of them that a projection aliases, so planning would never finish on a wide table.
    """
    return df.where(
        " AND ".join(f"({condition})" for condition in conditions) or "true"
    )


def nullify_non_finite(
    df: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Replace NaN and infinite values with null in ``columns``, which defaults to all columns."""
    selected = set(df.columns if columns is None else existing_columns(df, columns))
    return project(
        df,
        {
            name: finite_or_null(quoted(name))
            for name in floating_columns(df)
            if name in selected
        },
    )


def union_tables(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union tables by column name, adding the source table's name as the first column."""
    tagged_dfs = (
        df.selectExpr(f"{text(name)} AS {quoted(name_column)}", "*")
        for name, df in tables.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def stack_cells(
    df: DataFrame, columns: Collection[str], ids: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of ``ids, column_index, value``, keeping missing values."""
    # Pack into an array first to keep the generator in whole-stage codegen, which Spark disables for wide inputs.
    # posexplode_outer stops Spark from inferring a filter on the array; see ``where_all`` for the planning cost.
    generator = "posexplode_outer" if columns else "posexplode"
    packed_df = df.selectExpr(*map(quoted, ids), f"{double_array(columns)} AS _packed")
    return packed_df.selectExpr(
        *map(quoted, ids), f"{generator}(_packed) AS (column_index, value)"
    )


def stack_finite_values(
    df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()
) -> DataFrame:
    """Unpivot like :func:`stack_cells`, keeping only finite values."""
    return stack_cells(df, columns, ids).where("abs(value) < DOUBLE('inf')")


def melt(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str] | Mapping[str, str] | None = None,
    name_column: str = "feature",
    value_column: str = "feature_value",
) -> DataFrame:
    """Unpivot from wide to long format: one row per id and column, with a double or null value.

    ``columns`` defaults to all columns except ``ids``. Pass a mapping to set each column's output label.
    """
    if columns is None:
        columns = [name for name in df.columns if name not in existing_columns(df, ids)]
    labels = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    return stack_cells(df, labels, ids).selectExpr(
        *map(quoted, ids),
        f"STRING({choose_by_index(map(text, labels.values()))}) AS {quoted(name_column)}",
        f"{finite_number('value')} AS {quoted(value_column)}",
    )
