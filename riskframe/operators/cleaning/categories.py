"""Rare category grouping and one-hot, label and binary encoding."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskframe.functions.arguments import as_fraction, require_choice
from riskframe.functions.columns import categorical_columns, deduplicate_names, project
from riskframe.functions.expressions import array_of, quoted, text
from riskframe.operators.cleaning.known_values import KnownTable, Table
from riskframe.operators.joins import skew_safe_join
from riskframe.operators.vocabulary import (
    MAX_GENERATED_COLUMNS,
    OTHER,
    UNKNOWN,
    category_counts,
    index_categories,
    list_small_vocabularies,
)

ENCODINGS = ("one-hot", "label", "binary")
MIN_RARE_THRESHOLD = 1e-5


@dataclass(frozen=True)
class RareGrouping:
    """The frequent values, possibly including null, for each column that also had rare values."""

    frequent: Mapping[str, Sequence[str | None]]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace rare and unseen values in the fitted columns with "Other"."""
        exprs = {}
        for name, values in self.frequent.items():
            literals = ", ".join(
                "NULL" if value is None else text(value) for value in values
            )
            null_clause = f" OR {quoted(name)} IS NULL" if None in values else ""
            exprs[name] = (
                f"IF({quoted(name)} IN ({literals}){null_clause}, {quoted(name)}, {text(OTHER)})"
            )
        return project(df, exprs)


def fit_rare_grouping(
    table: Table, columns: Sequence[str] | None = None, threshold: float = 0.01
) -> RareGrouping:
    """Find the values with a relative frequency of at least ``threshold``; null counts as a value.

    Columns with only rare values are left unchanged. Only frequent values are collected, at most
    1 / ``threshold`` per column, so high-cardinality columns such as free text do not overload the driver.
    """
    if threshold and not MIN_RARE_THRESHOLD <= threshold <= 1:
        raise ValueError(
            f"The threshold must be 0 or lie between {MIN_RARE_THRESHOLD} and 1: {threshold}"
        )
    table = KnownTable.of(table)
    columns = categorical_columns(table.df, columns)
    if not columns or not threshold:
        return RareGrouping({})
    row_count = table.count()
    frequent_counts = (
        category_counts(table.df, columns)
        .where(f"count >= {math.ceil(as_fraction(threshold) * row_count)}")
        .collect()
    )
    frequent = defaultdict(list)
    covered_rows = Counter()
    for index, category, count in frequent_counts:
        frequent[columns[index]].append(category)
        covered_rows[columns[index]] += count
    table.vocabularies |= {
        name: sorted(set(frequent[name]) - {None})
        for name in columns
        if covered_rows[name] == row_count
    }
    return RareGrouping(
        {
            name: sorted(frequent[name], key=repr)
            for name in columns
            if 0 < covered_rows[name] < row_count
        }
    )


@dataclass(frozen=True)
class OneHotEncoding:
    """A mapping from category to indicator column name for each input column."""

    flags: Mapping[str, Mapping[str, str]]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the columns with boolean indicators, which are all false for null and unseen values."""
        indicator_exprs = {
            indicator: f"{quoted(name)} <=> {text(category)}"
            for name, indicators in self.flags.items()
            for category, indicator in indicators.items()
        }
        return project(df, indicator_exprs, drop=self.flags)

    @property
    def titles(self) -> dict[str, str]:
        """Map each indicator column to its ``{column}_{value}`` name before name collisions were resolved."""
        return {
            indicator: f"{name}_{category}"
            for name, indicators in self.flags.items()
            for category, indicator in indicators.items()
        }


@dataclass(frozen=True)
class CodeEncoding:
    """The cardinality and category codes of each column.

    Small vocabularies are stored in ``listed`` in code order. Large ones stay distributed in ``table``.
    """

    sizes: Mapping[str, int]
    listed: Mapping[str, Sequence[str]]
    table: DataFrame | None
    as_bits: bool

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their label or binary encoding; unseen values become null."""
        filled_df = _fill_unknown(df, list(self.sizes))
        encoded_df = project(
            filled_df,
            {name: _position_in(values, name) for name, values in self.listed.items()},
        )
        for name in self.sizes:
            if name not in self.listed:
                lookup_df = self.table.where(f"column_name = {text(name)}")
                lookup_df = lookup_df.selectExpr(
                    f"category AS {quoted(name)}", "code AS _code"
                )
                joined_df = skew_safe_join(
                    encoded_df,
                    lookup_df,
                    [name],
                    left_keys=filled_df,
                    unique_right=True,
                )
                encoded_df = project(joined_df, {name: "_code"}, drop=["_code"])
        if not self.as_bits:
            return encoded_df
        bit_widths = {
            name: (size - 1).bit_length()
            for name, size in self.sizes.items()
            if size > 1
        }
        bit_exprs = {
            f"{name}_bit{bit}": f"INT(bit_get({quoted(name)}, {bit}))"
            for name, width in bit_widths.items()
            for bit in range(width)
        }
        return project(encoded_df, bit_exprs, drop=bit_widths)


def fit_encoding(
    table: Table,
    method: str = "one-hot",
    columns: Sequence[str] | None = None,
    drop_first: bool = True,
    max_columns: int = MAX_GENERATED_COLUMNS,
) -> OneHotEncoding | CodeEncoding:
    """Fit a categorical encoder, with categories sorted in code-point order.

    ``one-hot`` creates a ``{column}_{value}`` indicator per category, except the first if ``drop_first``,
    and raises an error for more than ``max_columns`` categories.
    ``label`` assigns codes from 0, treating null as "Unknown". ``binary`` expands that code into
    ``{column}_bit0`` and up; a column with a single value keeps its name and is encoded as 0.
    """
    require_choice(method, ENCODINGS, "encoding")
    table = KnownTable.of(table)
    columns = categorical_columns(table.df, columns)
    if method == "one-hot":
        return _fit_one_hot(
            table.df, table.categories(columns, max_columns), drop_first
        )
    filled_df = _fill_unknown(table.df, columns)
    small_vocabularies = list_small_vocabularies(filled_df, columns)
    cardinalities = {name: len(values) for name, values in small_vocabularies.items()}
    lookup_df = None
    if high_cardinality_cols := [
        name for name in columns if name not in small_vocabularies
    ]:
        lookup_df = index_categories(filled_df, high_cardinality_cols)
        cardinalities.update(
            map(tuple, lookup_df.groupBy("column_name").count().collect())
        )
    return CodeEncoding(
        {name: cardinalities[name] for name in columns},
        small_vocabularies,
        lookup_df,
        method == "binary",
    )


def _fit_one_hot(
    df: DataFrame, categories: Mapping[str, Sequence[str]], drop_first: bool
) -> OneHotEncoding:
    indicators, used_names = {}, list(df.columns)
    for name, values in categories.items():
        values_to_encode = values[1:] if drop_first else values
        indicator_names = deduplicate_names(
            (f"{name}_{value}" for value in values_to_encode), used_names
        )
        indicators[name] = dict(zip(values_to_encode, indicator_names, strict=True))
        used_names += indicator_names
    return OneHotEncoding(indicators)


def _fill_unknown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return project(
        df, {name: f"coalesce({quoted(name)}, {text(UNKNOWN)})" for name in columns}
    )


def _position_in(values: Sequence[str], name: str) -> str:
    return f"nullif(array_position(CAST({array_of(map(text, values))} AS array<string>), {quoted(name)}), 0) - 1"
