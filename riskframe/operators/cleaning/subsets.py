"""Fit and apply cleaning steps for several subsets of a table, such as its folds, using shared scans.

Each subset gets its own copy of the columns, set to null for rows outside the subset. Numeric steps fit each column
independently and ignore nulls, so a single fit over all copies is equivalent to fitting each subset separately.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from riskframe.functions.columns import numeric_columns, project
from riskframe.functions.expressions import quoted
from riskframe.operators.cleaning.chain import SECTIONS, Cleaner, CleanerModel, Step
from riskframe.operators.cleaning.imputation import Imputation
from riskframe.operators.cleaning.outliers import OutlierTreatment
from riskframe.operators.cleaning.scaling import Binarization, Scaling

_NUMERIC_SECTIONS = ("missing_values", "outliers", "normalization", "binary_features")


@dataclass(frozen=True, eq=False)
class SubsetCopies:
    """A DataFrame with a cleaned copy of selected columns for each subset defined by the SQL ``conditions``."""

    rows: DataFrame
    conditions: Sequence[str]

    @property
    def names(self) -> list[dict[str, str]]:
        """For each subset, a mapping from cleaned column names to the names of its copies."""
        columns = self.rows.columns
        return [
            {
                name.removeprefix(prefix): name
                for name in columns
                if name.startswith(prefix)
            }
            for prefix in map(_subset_prefix, range(len(self.conditions)))
        ]

    @property
    def masked(self) -> DataFrame:
        """The DataFrame with each column copy set to null for rows outside its subset."""
        subsets = zip(self.conditions, self.names, strict=True)
        mask_exprs = {
            name: f"IF({cond}, {quoted(name)}, NULL)"
            for cond, names in subsets
            for name in names.values()
        }
        return project(self.rows, mask_exprs)


def can_fit_subsets(
    config: Mapping[str, Mapping[str, Any]], df: DataFrame, columns: Sequence[str]
) -> bool:
    """Return whether all columns are numeric features and the config neither encodes columns nor drops rows."""
    drops_rows = config.get("outliers", {}).get("method") == "trim"
    return (
        set(columns) <= set(numeric_columns(df))
        and set(config) <= set(_NUMERIC_SECTIONS)
        and not drops_rows
    )


def fit_subsets(
    cleaner: Cleaner, df: DataFrame, columns: Sequence[str], conditions: Sequence[str]
) -> tuple[list[CleanerModel], SubsetCopies]:
    """Fit ``cleaner`` on ``columns`` for the rows matching each condition, using as many scans as a single fit."""
    prefixes = list(map(_subset_prefix, range(len(conditions))))
    copies = SubsetCopies(
        project(
            df, {prefix + name: quoted(name) for prefix in prefixes for name in columns}
        ),
        conditions,
    )
    steps = []
    for section in filter(cleaner.config.__contains__, _NUMERIC_SECTIONS):
        options = dict(cleaner.config[section])
        selected_columns = (
            columns if options.get("columns") is None else options["columns"]
        )
        options["columns"] = [
            prefix + name for prefix in prefixes for name in selected_columns
        ]
        if thresholds := options.get("thresholds"):
            options["thresholds"] = {
                prefix + name: value
                for prefix in prefixes
                for name, value in thresholds.items()
            }
        steps.append(SECTIONS[section](copies.masked, **options))
        copies = SubsetCopies(steps[-1].transform(copies.rows), conditions)
    original_names = (
        {copy: name for name, copy in names.items()} for names in copies.names
    )
    return [
        CleanerModel([_rename_step_columns(step, names.get) for step in steps])
        for names in original_names
    ], copies


def is_numeric_chain(cleaner: CleanerModel) -> bool:
    """Return whether a model transforms columns independently and keeps all rows, as ``fit_subsets`` models do."""
    is_columnwise = all(
        isinstance(step, Imputation | OutlierTreatment | Scaling | Binarization)
        for step in cleaner.steps
    )
    return is_columnwise and len(cleaner.without_trimming().steps) == len(cleaner.steps)


def add_cleaned_columns(df: DataFrame, cleaners: Sequence[CleanerModel]) -> DataFrame:
    """Add a cleaned copy of the columns that each numeric cleaner transforms; see :func:`cleaned_column_names`."""
    copy_exprs, merged_steps = {}, {}
    for subset_index, cleaner in enumerate(cleaners):
        for step_index, step in enumerate(cleaner.steps):
            copy_exprs |= {
                _subset_prefix(subset_index) + name: quoted(name)
                for params in _fitted_params(step).values()
                for name in params
            }
            # Merge matching steps across cleaners to keep the query plan shallow.
            step, key = _rename_step_columns(
                step, _subset_prefix(subset_index).__add__
            ), (step_index, repr(_rename_step_columns(step, lambda _: None)))
            existing = _fitted_params(merged_steps.get(key, step))
            merged_steps[key] = replace(
                step,
                **{
                    field: existing[field] | params
                    for field, params in _fitted_params(step).items()
                },
            )
    return CleanerModel([merged_steps[key] for key in sorted(merged_steps)]).transform(
        project(df, copy_exprs)
    )


def cleaned_column_names(
    cleaned_df: DataFrame, place: int, columns: Sequence[str]
) -> list[str]:
    """Resolve ``columns`` to their names in the :func:`add_cleaned_columns` output for the cleaner at index ``place``."""
    available = set(cleaned_df.columns)
    return [
        (
            _subset_prefix(place) + name
            if _subset_prefix(place) + name in available
            else name
        )
        for name in columns
    ]


def _subset_prefix(place: int) -> str:
    return f"_subset{place}_"


def _fitted_params(step: Step) -> dict[str, Mapping[str, Any]]:
    return {
        field: value
        for field, value in vars(step).items()
        if isinstance(value, Mapping)
    }


def _rename_step_columns(step: Step, rename: Callable[[str], str | None]) -> Step:
    """Return a copy of the step with its columns renamed, omitting those that get no new name."""
    renamed = {
        field: {rename(name): value for name, value in params.items() if rename(name)}
        for field, params in _fitted_params(step).items()
    }
    return replace(step, **renamed)
