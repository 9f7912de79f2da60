"""Undersampling methods: random, NearMiss, Tomek links and edited nearest neighbours.

Each method's ``outcome`` holds every input row with a boolean ``kept`` column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskframe.functions.columns import keep, project
from riskframe.functions.draws import DEFAULT_SEED
from riskframe.functions.expressions import column, quoted
from riskframe.operators.dealing import deal
from riskframe.operators.examples import Examples
from riskframe.operators.sampling.neighbours import find_neighbours
from riskframe.operators.sampling.resampled import (
    DEFAULT_RATIO,
    Resampled,
    SamplingStrategy,
    minority_class,
    compute_undersampled_sizes,
)
from riskframe.operators.splits import random_sort_keys
from riskframe.runtime import materialize


def undersample_at_random(
    examples: Examples,
    sampling_strategy: SamplingStrategy = DEFAULT_RATIO,
    seed: int = DEFAULT_SEED,
) -> Resampled:
    """Sample each class down to exactly its target size, without replacement."""
    target_sizes = compute_undersampled_sizes(examples, sampling_strategy)
    return _keep_top_n_per_class(
        examples,
        examples.rows,
        random_sort_keys(examples.row_id, seed, "undersample"),
        target_sizes,
    )


def near_miss(
    examples: Examples,
    sampling_strategy: SamplingStrategy = DEFAULT_RATIO,
    n_neighbors: int = 3,
    exact: bool = True,
) -> Resampled:
    """Apply NearMiss-1: keep the rows with the smallest ``mean_distance`` to their nearest minority neighbours."""
    target_sizes = compute_undersampled_sizes(examples, sampling_strategy)
    minority = examples.of_classes(minority_class(examples))
    if minority.size < n_neighbors:
        raise ValueError(
            f"NearMiss needs {n_neighbors} minority rows, but there are {minority.size}"
        )
    distances_df = find_neighbours(
        examples.of_classes(*target_sizes), minority, n_neighbors, exact
    ).selectExpr(
        quoted(examples.row_id),
        "aggregate(neighbours.squared_distance, 0D, (total, square) -> total + sqrt(square))"
        " / size(neighbours) AS mean_distance",
    )
    scored_df = materialize(examples.rows.join(distances_df, examples.row_id, "left"))
    return _keep_top_n_per_class(
        examples, scored_df, ["mean_distance", quoted(examples.row_id)], target_sizes
    )


def remove_tomek_links(
    examples: Examples, classes: Sequence[object] | None = None, exact: bool = True
) -> Resampled:
    """Remove Tomek links: pairs of mutual nearest neighbours (``nearest_id``) from different classes.

    Only rows in ``classes`` are removed, which defaults to all but the minority class.
    """
    if classes is None:
        counts = examples.class_counts
        classes = [
            label
            for label in counts
            if len(counts) > 1 and label != minority_class(examples)
        ]
    row_id = quoted(examples.row_id)
    label = quoted(examples.label)
    nearest_df = project(
        _with_neighbours(examples, 1, exact), {"nearest_id": "get(neighbours, 0).id"}
    )
    # Only the two rows of a pair can produce its key, so a window partition never exceeds two rows.
    is_mutual = f"count(1) OVER (PARTITION BY least({row_id}, nearest_id), greatest({row_id}, nearest_id)) = 2"
    is_tomek_link = expr(f"{is_mutual} AND get(neighbours, 0).label <> {label}")
    return _keep_flagged_rows(
        examples,
        nearest_df.withColumn(
            "kept", ~(is_tomek_link & column(examples.label).isin(list(classes)))
        ),
    )


def edit_by_neighbours(
    examples: Examples, n_neighbors: int = 3, exact: bool = True
) -> Resampled:
    """Apply edited nearest neighbours (ENN): keep rows whose nearest neighbours all share their class."""
    all_same_class = f"forall(neighbours.label, other -> other = {quoted(examples.label)}) IS NOT FALSE"
    return _keep_flagged_rows(
        examples,
        project(
            _with_neighbours(examples, n_neighbors, exact), {"kept": all_same_class}
        ),
    )


def _with_neighbours(examples: Examples, n_neighbors: int, exact: bool) -> DataFrame:
    return examples.rows.join(
        find_neighbours(examples, examples, n_neighbors, exact), examples.row_id, "left"
    )


def _keep_top_n_per_class(
    examples: Examples,
    df: DataFrame,
    sort_keys: Sequence[str],
    target_sizes: Mapping[object, int],
) -> Resampled:
    counts_before = examples.class_counts
    counts_after = counts_before | target_sizes
    runs = [
        run
        for label, size in counts_after.items()
        for run in ((True, size), (False, counts_before[label] - size))
    ]
    outcome_df = deal(df, [quoted(examples.label), *sort_keys], runs, "kept")
    return Resampled(
        examples.with_rows(_filter_kept_rows(examples, outcome_df), counts_after),
        counts_before,
        outcome_df,
    )


def _keep_flagged_rows(examples: Examples, flagged_df: DataFrame) -> Resampled:
    outcome_df = materialize(flagged_df.drop("neighbours"))
    return Resampled(
        examples.with_rows(_filter_kept_rows(examples, outcome_df)),
        examples.class_counts,
        outcome_df,
    )


def _filter_kept_rows(examples: Examples, outcome_df: DataFrame) -> DataFrame:
    return keep(outcome_df.where("kept"), examples.rows.columns)
