"""The labeled dataset used as input to feature selection, rebalancing and training."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from riskframe.functions.columns import LABEL, keep, require_columns, where_all
from riskframe.functions.expressions import array_of, column, quoted, text
from riskframe.operators.statistics import Moments, column_moments, moments_by_group

MAX_CLASSES = 1000


def count_classes(df: DataFrame, label: str) -> dict[object, int]:
    """Count the rows of each class, in ascending label order with null last."""
    counts_df = df.groupBy(column(label).alias("label")).count()
    rows = (
        counts_df.orderBy(column("label").asc_nulls_last())
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(rows) > MAX_CLASSES:
        raise ValueError(
            f"{label!r} has over {MAX_CLASSES} values and cannot be a class label"
        )
    return dict(map(tuple, rows))


def feature_value(name: str) -> str:
    """Return SQL that casts a feature to double; a null or non-finite value fails the job."""
    value = f"DOUBLE({quoted(name)})"
    error_message = text(f"Feature {name} has missing values; impute them first")
    return f"IF(abs({value}) < DOUBLE('inf'), {value}, raise_error({error_message}))"


def feature_array_sql(features: Sequence[str]) -> str:
    """Return SQL that assembles the features into an array of doubles."""
    return array_of(map(feature_value, features))


class SubsetSource(NamedTuple):
    """The source DataFrame of a subset and the SQL filter condition that selects it."""

    rows: DataFrame
    condition: str


def get_shared_source(subsets: Sequence[Examples]) -> DataFrame | None:
    """Return the source DataFrame shared by all subsets, if any, so they can be processed in a single scan."""
    source_dfs = [subset.origin and subset.origin.rows for subset in subsets]
    return (
        source_dfs[0]
        if source_dfs and all(source_df is source_dfs[0] for source_df in source_dfs)
        else None
    )


@dataclass(frozen=True, eq=False)
class Examples:
    """Rows with numeric ``features``, a class ``label`` and a unique ``row_id`` of any type.

    ``weight`` optionally names a sample weight column. Class counts and feature moments are computed
    lazily, cached in the ``known_`` fields and propagated while still valid. To avoid stale values,
    change the rows only through :meth:`with_rows`, :meth:`where` or :meth:`subset`.
    """

    rows: DataFrame
    features: Sequence[str]
    label: str = LABEL
    row_id: str = "row_id"
    weight: str | None = None
    known_counts: dict[object, int] = field(default_factory=dict, repr=False)
    known_moments: dict[str, Moments] = field(default_factory=dict, repr=False)
    known_class_moments: dict[str, list[Moments]] = field(
        default_factory=dict, repr=False
    )
    origin: SubsetSource | None = field(default=None, repr=False)

    @classmethod
    def complete(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str = LABEL,
        row_id: str = "row_id",
    ) -> Examples:
        """Create a dataset from the rows valid for training: labeled 0 or 1, with all features finite."""
        require_columns(df, [row_id, label, *features])
        finite_conditions = (
            f"abs(DOUBLE({quoted(name)})) < DOUBLE('inf')" for name in features
        )
        return cls(
            where_all(df, [f"{quoted(label)} IN (0, 1)", *finite_conditions]),
            list(features),
            label,
            row_id,
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.rows.sparkSession

    @property
    def class_counts(self) -> dict[object, int]:
        """The row count of each class, in ascending label order."""
        if not self.known_counts:
            self.known_counts.update(count_classes(self.rows, self.label))
        return {label: count for label, count in self.known_counts.items() if count}

    @property
    def moments(self) -> dict[str, Moments]:
        """The moments of each feature, omitting features with no values."""
        uncached_features = [
            name for name in self.features if name not in self.known_moments
        ]
        self.known_moments.update(column_moments(self.rows, uncached_features))
        return {
            name: self.known_moments[name]
            for name in self.features
            if name in self.known_moments
        }

    @property
    def class_moments(self) -> dict[str, list[Moments]]:
        """The per-class moments of each feature, omitting classes in which it has no values."""
        uncached_features = [
            name for name in self.features if name not in self.known_class_moments
        ]
        self.known_class_moments.update(
            moments_by_group(self.rows, uncached_features, [self.label])
        )
        return {name: self.known_class_moments.get(name, []) for name in self.features}

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(self.class_counts.values())

    @property
    def table(self) -> DataFrame:
        """The DataFrame with only the row ID, label, feature and optional weight columns."""
        return keep(
            self.rows,
            [self.row_id, self.label, *self.features, *filter(None, [self.weight])],
        )

    def require_trainable(self) -> None:
        """Raise ``ValueError`` unless the classes are exactly 0 and 1 and there is at least one feature."""
        if set(self.class_counts) != {0, 1}:
            raise ValueError(
                f"Training needs rows of both classes 0 and 1, but got {self.class_counts}"
            )
        if not self.features:
            raise ValueError("Training needs at least one feature")

    def with_rows(
        self, df: DataFrame, class_counts: Mapping[object, int] | None = None
    ) -> Examples:
        """Return a dataset over ``df`` with the same column settings and optional precomputed class counts."""
        return Examples(
            df,
            self.features,
            self.label,
            self.row_id,
            self.weight,
            dict(class_counts or {}),
        )

    def with_features(self, features: Sequence[str]) -> Examples:
        """Return a dataset with the same rows and the given feature columns."""
        return replace(self, features=list(features))

    def where(self, condition: Column | str) -> Examples:
        """Return a dataset filtered by ``condition``."""
        return self.with_rows(self.rows.where(condition))

    def subset(
        self, condition: str, class_counts: Mapping[object, int] | None = None
    ) -> Examples:
        """Filter like :meth:`where`, but record the ``origin`` so models can be fit on several subsets together."""
        return replace(
            self.with_rows(self.rows.where(condition), class_counts),
            origin=SubsetSource(self.rows, condition),
        )

    def of_classes(self, *labels: object) -> Examples:
        """Return a dataset filtered to the given classes."""
        class_counts = {
            label: count
            for label, count in self.class_counts.items()
            if label in labels
        }
        return self.with_rows(
            self.rows.where(column(self.label).isin(list(labels))), class_counts
        )
