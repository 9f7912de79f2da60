"""Oversampling by duplicating rows or interpolating between neighbours of the same class.

Every method first computes how many rows to generate per base row, then explodes those counts. A
synthetic row is interpolated at fraction ``gap`` from ``base_id`` to ``neighbour_id`` and has a null
row id. Rows in the oversampled dataset are identified by the added ``sample_id`` column.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from riskframe.functions.columns import keep, project
from riskframe.functions.draws import DEFAULT_SEED, random_index, random_unit
from riskframe.functions.expressions import (
    column,
    aliased_columns,
    choose_by_index,
    quoted,
)
from riskframe.operators.examples import Examples
from riskframe.operators.ordering import with_position
from riskframe.operators.sampling.neighbours import find_neighbours
from riskframe.operators.sampling.resampled import (
    DEFAULT_RATIO,
    Resampled,
    SamplingStrategy,
    compute_oversampled_sizes,
)
from riskframe.runtime import materialize

SAMPLE_ID = "sample_id"
COPIES_PER_BATCH = 1000


def oversample_at_random(
    examples: Examples,
    sampling_strategy: SamplingStrategy = DEFAULT_RATIO,
    seed: int = DEFAULT_SEED,
) -> Resampled:
    """Randomly oversample classes using :func:`bootstrap_classes`."""
    return bootstrap_classes(
        examples, compute_oversampled_sizes(examples, sampling_strategy), seed
    )


def bootstrap_classes(
    examples: Examples, target_sizes: Mapping[object, int], seed: int = DEFAULT_SEED
) -> Resampled:
    """Resample each given class to its target size with replacement, which may omit some input rows.

    ``outcome`` holds every input row with its number of ``copies``.
    """
    parts = [
        project(
            examples.rows.where(~column(examples.label).isin(list(target_sizes))),
            {"copies": "1L"},
        )
    ]
    for label, size in target_sizes.items():
        members = examples.of_classes(label)
        sampled_df = members.rows.join(
            _sample_with_replacement(members, size, seed), examples.row_id, "left"
        )
        parts.append(sampled_df.fillna({"copies": 0}))
    expanded_dfs = [
        project(parts[0], {"_copy": "1L"}),
        *(_expand_copies(part, examples.row_id) for part in parts[1:]),
    ]
    combined_df = project(
        reduce(DataFrame.unionByName, expanded_dfs),
        _sample_id(examples),
        drop=["copies", "_copy"],
    )
    resampled = replace(
        examples.with_rows(combined_df, examples.class_counts | target_sizes),
        row_id=SAMPLE_ID,
    )
    return Resampled(
        resampled, examples.class_counts, reduce(DataFrame.unionByName, parts)
    )


def smote(
    examples: Examples,
    sampling_strategy: SamplingStrategy = DEFAULT_RATIO,
    seed: int = DEFAULT_SEED,
    k_neighbors: int = 5,
    exact: bool = True,
) -> Resampled:
    """Oversample with SMOTE, sampling the base of each synthetic row uniformly from its class."""
    samples_needed = _count_samples_needed(examples, sampling_strategy, k_neighbors)
    synthetic_dfs = []
    for label, n_samples in samples_needed.items():
        members = examples.of_classes(label)
        copy_counts_df = _sample_with_replacement(members, n_samples, seed)
        synthetic_dfs.append(
            _interpolate(members, members, copy_counts_df, seed, k_neighbors, exact)
        )
    return _append_synthetic_rows(examples, synthetic_dfs, samples_needed)


def adasyn(
    examples: Examples,
    sampling_strategy: SamplingStrategy = DEFAULT_RATIO,
    seed: int = DEFAULT_SEED,
    n_neighbors: int = 5,
    exact: bool = True,
) -> Resampled:
    """Oversample with ADASYN, weighting each base row by its number of neighbours from other classes.

    Per-row sample counts are rounded half to even, so the final class size only approximates the target.
    """
    synthetic_dfs, added_counts = [], {}
    for label, n_samples in _count_samples_needed(
        examples, sampling_strategy, n_neighbors
    ).items():
        members = examples.of_classes(label)
        neighbour_counts_df = _count_other_class_neighbours(
            members, examples, n_neighbors, exact
        )
        histogram = dict(
            map(tuple, neighbour_counts_df.groupBy("strangers").count().collect())
        )
        total = sum(n_other * n_rows for n_other, n_rows in histogram.items())
        if not total:
            raise ValueError(
                f"No row of class {label!r} has a neighbour of another class; use SMOTE"
            )
        samples_per_row = [
            round(Fraction(n_other * n_samples, total))
            for n_other in range(n_neighbors + 1)
        ]
        copies_expr = choose_by_index(
            (f"{count}L" for count in samples_per_row), "strangers"
        )
        copy_counts_df = neighbour_counts_df.selectExpr(
            quoted(examples.row_id), f"{copies_expr} AS copies"
        )
        synthetic_dfs.append(
            _interpolate(members, members, copy_counts_df, seed, n_neighbors, exact)
        )
        added_counts[label] = sum(
            samples_per_row[n_other] * n_rows for n_other, n_rows in histogram.items()
        )
    return _append_synthetic_rows(examples, synthetic_dfs, added_counts)


def borderline_smote(
    examples: Examples,
    sampling_strategy: SamplingStrategy = DEFAULT_RATIO,
    seed: int = DEFAULT_SEED,
    k_neighbors: int = 5,
    m_neighbors: int = 10,
    exact: bool = True,
) -> Resampled:
    """Apply SMOTE with only ``borderline`` rows as bases, skipping classes that have none.

    A row is borderline if at least half, but not all, of its ``m_neighbors`` belong to other classes.
    """
    synthetic_dfs = []
    added_counts = {}
    borderline_id_dfs = [keep(examples.rows, [examples.row_id]).limit(0)]
    for label, n_samples in _count_samples_needed(
        examples, sampling_strategy, k_neighbors
    ).items():
        members = examples.of_classes(label)
        candidates = members.with_rows(
            _count_other_class_neighbours(members, examples, m_neighbors, exact)
        )
        bases = candidates.where(
            f"2 * strangers >= {m_neighbors} AND strangers < {m_neighbors}"
        )
        if bases.size:
            copy_counts_df = _sample_with_replacement(bases, n_samples, seed)
            synthetic_df = _interpolate(
                bases, members, copy_counts_df, seed, k_neighbors, exact
            )
            synthetic_dfs.append(project(synthetic_df, {"borderline": "false"}))
            borderline_id_dfs.append(keep(bases.rows, [examples.row_id]))
            added_counts[label] = n_samples
    borderline_df = project(
        reduce(DataFrame.union, borderline_id_dfs), {"borderline": "true"}
    )
    flagged_df = examples.rows.join(borderline_df, examples.row_id, "left").fillna(
        {"borderline": False}
    )
    return _append_synthetic_rows(
        examples.with_rows(flagged_df, examples.class_counts),
        synthetic_dfs,
        added_counts,
    )


def _count_samples_needed(
    examples: Examples, strategy: SamplingStrategy, neighbours: int
) -> dict[object, int]:
    counts = examples.class_counts
    target_sizes = compute_oversampled_sizes(examples, strategy)
    for label in target_sizes:
        if counts[label] <= neighbours:
            raise ValueError(
                f"Class {label!r} has {counts[label]} rows, too few for {neighbours} neighbours each"
            )
    return {label: size - counts[label] for label, size in target_sizes.items()}


def _count_other_class_neighbours(
    members: Examples, all_examples: Examples, neighbours: int, exact: bool
) -> DataFrame:
    """Return a materialized DataFrame of ``members`` with each row's count of neighbours from other classes."""
    neighbours_df = members.table.join(
        find_neighbours(members, all_examples, neighbours, exact), members.row_id
    )
    other_class_count = f"size(array_remove(neighbours.label, {quoted(members.label)}))"
    return materialize(
        project(neighbours_df, {"strangers": other_class_count}, drop=["neighbours"])
    )


def _sample_with_replacement(bases: Examples, draws: int, seed: int) -> DataFrame:
    """Sample rows with replacement and return the sampled ids with their number of ``copies``."""
    positions_df = with_position(
        keep(bases.rows, [bases.row_id]), [quoted(bases.row_id)], rows=bases.size
    )
    sampled_df = bases.spark.range(draws).selectExpr(
        f"{random_index(bases.size, seed, 'base', 'id')} AS position"
    )
    copy_counts_df = sampled_df.groupBy("position").agg(
        *aliased_columns({"copies": "count(1)"})
    )
    return keep(positions_df.join(copy_counts_df, "position"), [bases.row_id, "copies"])


def _expand_copies(df: DataFrame, row_id: str) -> DataFrame:
    """Repeat each row ``copies`` times, numbered by ``_copy``. Large counts are split across tasks to limit skew."""
    batches_df = df.where("copies > 0").selectExpr(
        "*", f"explode(sequence(1L, copies, {COPIES_PER_BATCH})) AS _copy"
    )
    copy_numbers = expr(
        f"sequence(_copy, least(_copy + {COPIES_PER_BATCH - 1}, copies))"
    )
    return batches_df.repartition(column(row_id), "_copy").withColumn(
        "_copy", explode(copy_numbers)
    )


def _interpolate(
    bases: Examples,
    members: Examples,
    copy_counts_df: DataFrame,
    seed: int,
    neighbours: int,
    exact: bool,
) -> DataFrame:
    """Generate ``copies`` synthetic rows per base row by interpolating towards its neighbours in ``members``."""
    row_id, (label,) = quoted(bases.row_id), members.class_counts
    neighbours_df = materialize(
        find_neighbours(bases, members, neighbours, exact, with_points=True).join(
            copy_counts_df, bases.row_id
        )
    )
    sampled_df = project(
        _expand_copies(neighbours_df, bases.row_id),
        {
            "_partner": f"neighbours[INT({random_index(neighbours, seed, 'neighbour', row_id, '_copy')})]",
            "gap": random_unit(seed, "gap", row_id, "_copy"),
        },
    )
    feature_exprs = {
        name: f"point[{axis}] + gap * (_partner.point[{axis}] - point[{axis}])"
        for axis, name in enumerate(bases.features)
    }
    lineage_exprs = {"base_id": row_id, "neighbour_id": "_partner.id", "gap": "gap"}
    label_col = lit(label).cast(members.table.schema[1].dataType).alias(bases.label)
    weight_exprs = {bases.weight: "1D"} if bases.weight else {}
    return sampled_df.select(
        label_col,
        *aliased_columns(
            feature_exprs | weight_exprs | _sample_id(bases) | lineage_exprs
        ),
    )


def _sample_id(examples: Examples, copy_expr: str = "_copy") -> dict[str, str]:
    return {
        SAMPLE_ID: f"struct({copy_expr} AS copy, {quoted(examples.row_id)} AS base)"
    }


def _append_synthetic_rows(
    examples: Examples,
    synthetic_dfs: list[DataFrame],
    added_counts: Mapping[object, int],
) -> Resampled:
    null_id = f"IF(false, {quoted(examples.row_id)}, NULL)"
    lineage_exprs = {"base_id": null_id, "neighbour_id": null_id, "gap": "DOUBLE(NULL)"}
    combined_df = project(examples.rows, _sample_id(examples, "0L") | lineage_exprs)
    for synthetic_df in synthetic_dfs:
        combined_df = combined_df.unionByName(synthetic_df, allowMissingColumns=True)
    counts_before = examples.class_counts
    counts_after = {
        label: size + added_counts.get(label, 0)
        for label, size in counts_before.items()
    }
    return Resampled(
        replace(examples.with_rows(combined_df, counts_after), row_id=SAMPLE_ID),
        counts_before,
        combined_df,
    )
