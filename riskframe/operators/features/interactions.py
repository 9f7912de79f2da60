"""Interaction and polynomial features, by default over all numeric columns except the IDs and the label."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame

from riskframe.functions.columns import numeric_columns, project
from riskframe.functions.expressions import finite_number


def pairwise_terms(columns: Sequence[str]) -> dict[str, tuple[str, ...]]:
    """Map the name ``{a}_x_{b}`` of each pair to its factors."""
    return {"_x_".join(pair): pair for pair in combinations(columns, 2)}


def polynomial_terms(
    columns: Sequence[str], degree: int, interaction_only: bool
) -> dict[str, tuple[str, ...]]:
    """Map each monomial's name (e.g. ``a b^2``) to its factors, for degrees 2 through ``degree``."""
    combinations_fn = (
        combinations if interaction_only else combinations_with_replacement
    )
    return {
        " ".join(
            name if power == 1 else f"{name}^{power}"
            for name, power in Counter(term).items()
        ): term
        for term_degree in range(2, degree + 1)
        for term in combinations_fn(columns, term_degree)
    }


def add_pairwise_products(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add the product of each pair of columns; the result is null if either value is missing."""
    columns = numeric_columns(df, columns)
    return _add_products(
        df, {name: finite_number(name) for name in columns}, pairwise_terms(columns)
    )


def add_polynomial_terms(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    degree: int = 2,
    interaction_only: bool = False,
) -> DataFrame:
    """Add all monomials up to ``degree``, optionally only interaction terms; missing values are treated as 0."""
    columns = numeric_columns(df, columns)
    factors = {name: f"coalesce({finite_number(name)}, 0D)" for name in columns}
    return _add_products(
        df, factors, polynomial_terms(columns, degree, interaction_only)
    )


def _add_products(
    df: DataFrame, factors: dict[str, str], terms: dict[str, tuple[str, ...]]
) -> DataFrame:
    aliases = {name: f"_factor{index}" for index, name in enumerate(factors)}
    factors_df = project(
        df, {aliases[name]: expression for name, expression in factors.items()}
    )
    products = {
        term: " * ".join(aliases[name] for name in names)
        for term, names in terms.items()
    }
    return project(factors_df, products, drop=aliases.values())
