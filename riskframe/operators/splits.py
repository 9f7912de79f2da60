"""Training, validation and test sets, and cross-validation folds, all of exact sizes.

Assignments depend on the seed and on each row's unique id, never on row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskframe.functions.arguments import as_fraction
from riskframe.functions.columns import CLIENT_ID, LABEL, has_columns, require_columns
from riskframe.functions.draws import DEFAULT_SEED, random_key
from riskframe.functions.expressions import quoted
from riskframe.operators.dealing import deal
from riskframe.operators.examples import Examples, count_classes
from riskframe.runtime import materialize

SPLIT = "split"
FOLD = "fold"
SPLIT_NAMES = ("train", "val", "test")


def split_at_random(
    df: DataFrame,
    row_id: str = CLIENT_ID,
    label: str | None = LABEL,
    test_size: float = 0.2,
    val_size: float = 0.25,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a random ``split`` column: ``test_size`` of all rows for test, ``val_size`` of the rest for validation.

    Both row counts are rounded up. If the ``label`` column is present, the split is stratified using
    the largest remainder method, so all three sets have the same class distribution.
    """
    require_columns(df, [row_id])
    _validate_holdout_fractions(test_size, val_size)
    stratified = label is not None and has_columns(df, label)
    sizes = list(count_classes(df, label).values()) if stratified else [df.count()]
    test_counts = _allocate_proportionally(
        math.ceil(as_fraction(test_size) * sum(sizes)), sizes
    )
    remaining_counts = [
        size - allocated for size, allocated in zip(sizes, test_counts, strict=True)
    ]
    val_counts = _allocate_proportionally(
        math.ceil(as_fraction(val_size) * sum(remaining_counts)), remaining_counts
    )
    allocations = [("train", 0)]
    for remaining_count, val_count, test_count in zip(
        remaining_counts, val_counts, test_counts, strict=True
    ):
        allocations += zip(
            SPLIT_NAMES,
            (remaining_count - val_count, val_count, test_count),
            strict=True,
        )
    strata = [quoted(label)] if stratified else []
    return deal(
        df, [*strata, *random_sort_keys(row_id, seed, SPLIT)], allocations, SPLIT
    )


def split_out_of_time(
    df: DataFrame,
    time_column: str,
    row_id: str = CLIENT_ID,
    test_size: float = 0.2,
    val_size: float = 0.25,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column with the latest ``test_size`` of rows as the test set; null times sort last.

    The validation set is sampled at random from the earlier rows. Here ``val_size`` is a fraction of
    the whole table, so the defaults give a 55/25/20 split.
    """
    _validate_holdout_fractions(test_size, val_size, test_size + val_size)
    row_count = df.count()
    train_val_fraction = 1 - as_fraction(test_size)
    train_val_count = math.floor(train_val_fraction * row_count)
    val_count = math.ceil(train_val_count * as_fraction(val_size) / train_val_fraction)
    flagged_df = deal(
        df,
        _time_sort_keys(df, time_column, row_id),
        [(False, train_val_count), (True, row_count - train_val_count)],
        "_late",
    )
    allocations = list(
        zip(
            SPLIT_NAMES,
            (train_val_count - val_count, val_count, row_count - train_val_count),
            strict=True,
        )
    )
    return deal(
        flagged_df,
        ["_late", *random_sort_keys(row_id, seed, SPLIT)],
        allocations,
        SPLIT,
    ).drop("_late")


def hold_out_latest(
    examples: Examples, time_column: str, val_size: float = 0.2
) -> Examples:
    """Add a ``split`` column with the latest ``val_size`` of rows as the validation set; null times sort last."""
    _validate_holdout_fractions(val_size)
    train_count = math.floor((1 - as_fraction(val_size)) * examples.size)
    sort_keys = _time_sort_keys(examples.rows, time_column, examples.row_id)
    allocations = [("train", train_count), ("val", examples.size - train_count)]
    return examples.with_rows(
        deal(examples.rows, sort_keys, allocations, SPLIT), examples.class_counts
    )


class Fold(NamedTuple):
    """The training and held-out datasets for one cross-validation fold."""

    train: Examples
    held_out: Examples


def make_stratified_folds(
    examples: Examples, num_folds: int = 5, seed: int | None = DEFAULT_SEED
) -> list[Fold]:
    """Assign rows to folds, numbered in the ``fold`` column, whose per-class sizes differ by at most one.

    With a seed, rows are assigned at random and the total fold sizes also differ by at most one. With
    ``None``, each class is split into contiguous ranges in id order.
    """
    if num_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    sizes, offset = {}, 0
    for label, size in examples.class_counts.items():
        if seed is None:
            boundaries = [
                math.ceil(Fraction(fold * size, num_folds))
                for fold in range(num_folds + 1)
            ]
            sizes[label] = [end - start for start, end in pairwise(boundaries)]
        else:
            sizes[label] = [
                len(range((fold - offset) % num_folds, size, num_folds))
                for fold in range(num_folds)
            ]
        offset += size
    allocations = [
        (0, 0),
        *(
            allocation
            for per_fold in sizes.values()
            for allocation in enumerate(per_fold)
        ),
    ]
    sort_keys = (
        [quoted(examples.row_id)]
        if seed is None
        else random_sort_keys(examples.row_id, seed, FOLD)
    )
    assigned = examples.with_rows(
        materialize(
            deal(
                examples.table, [quoted(examples.label), *sort_keys], allocations, FOLD
            )
        )
    )

    def build_fold(fold: int) -> Fold:
        val_counts = {label: per_fold[fold] for label, per_fold in sizes.items()}
        train_counts = {
            label: sum(per_fold) - per_fold[fold] for label, per_fold in sizes.items()
        }
        return Fold(
            assigned.subset(f"{FOLD} <> {fold}", train_counts),
            assigned.subset(f"{FOLD} = {fold}", val_counts),
        )

    return list(map(build_fold, range(num_folds)))


def stratified_sample(
    examples: Examples, max_rows: int | None, seed: int = DEFAULT_SEED
) -> Examples:
    """Downsample to about ``max_rows`` rows, preserving class proportions and rounding each class up."""
    if max_rows is None or examples.size <= max_rows:
        return examples
    counts = examples.class_counts
    sample_counts = {
        label: math.ceil(Fraction(size * max_rows, examples.size))
        for label, size in counts.items()
    }
    allocations = [
        pair
        for label, size in sample_counts.items()
        for pair in ((True, size), (False, counts[label] - size))
    ]
    sort_keys = [
        quoted(examples.label),
        *random_sort_keys(examples.row_id, seed, "sample"),
    ]
    return examples.with_rows(
        deal(examples.rows, sort_keys, allocations, "_drawn")
        .where("_drawn")
        .drop("_drawn"),
        sample_counts,
    )


def random_sort_keys(row_id: str, seed: int, salt: str) -> list[str]:
    """Return sort keys that give a reproducible random row order."""
    return [random_key(seed, salt, quoted(row_id)), quoted(row_id)]


def _time_sort_keys(df: DataFrame, time_column: str, row_id: str) -> list[str]:
    require_columns(df, [time_column, row_id])
    return [quoted(time_column), quoted(row_id)]


def _allocate_proportionally(count: int, sizes: Sequence[int]) -> list[int]:
    """Allocate ``count`` in proportion to ``sizes`` using the largest remainder method."""
    total = sum(sizes) or 1
    allocated = [count * size // total for size in sizes]
    by_remainder = sorted(
        range(len(sizes)), key=lambda index: -(count * sizes[index] % total)
    )
    for index in by_remainder[: count - sum(allocated)]:
        allocated[index] += 1
    return allocated


def _validate_holdout_fractions(*fractions: float) -> None:
    if not all(0 <= fraction < 1 for fraction in fractions):
        raise ValueError(
            "Held-out shares must be at least 0 and leave rows to train on"
        )
