"""Exact Kendall's tau-b over all row pairs, without materializing the pairs.

Each column is range-partitioned into bounded-size buckets (the ``strip`` columns), and each boundary
value gets its own bucket. Rows in the same bucket are compared by the task that sorts it; a single-value
bucket contains only ties and is skipped regardless of size. All other rows are ordered by bucket id,
which reduces to the same problem on a much smaller, weighted grid of buckets.

The initial boundaries come from a fixed-size sample. If a table needs more buckets, tasks subdivide
each one, and the finer boundaries stay in a DataFrame that is joined to the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from riskframe.functions.columns import project
from riskframe.functions.expressions import (
    array_of,
    finite_number,
    aliased_columns,
    choose_by_index,
)
from riskframe.operators.joins import skew_safe_join
from riskframe.operators.selection.pairs import PairMatrices, explode_column_pairs
from riskframe.runtime import (
    materialize,
    get_parallelism,
    register_pickle_by_value,
    spread,
)

register_pickle_by_value(__name__)

ROWS_PER_STRIP = 500_000
SAMPLES_PER_BUCKET = 20
MAX_COARSE_STRIPS = 5000
# Each column pair shuffles up to two rows per input row, so limit the number of pairs processed at once.
PAIRS_PER_PASS = 24

# The column pair, bucket, grid level and axis are packed into one key, which Spark can radix-sort.
_LEVELS = 32


def kendall(df: DataFrame, columns: Sequence[str]) -> PairMatrices:
    """Compute Kendall's tau-b for all column pairs using pairwise-complete rows."""
    pairs = list(combinations(range(len(columns)), 2))
    n_rows = df.count()
    result = PairMatrices.empty(len(columns))
    for start in range(0, len(pairs), PAIRS_PER_PASS):
        result.filled_from(
            _correlate_pairs(df, columns, pairs[start : start + PAIRS_PER_PASS], n_rows)
        )
    return result


def _correlate_pairs(
    df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[int, int]], rows: int
) -> DataFrame:
    column_indices = sorted({index for pair in pairs for index in pair})
    target_buckets = math.ceil(
        max(4, 2 * get_parallelism(df.sparkSession) / len(pairs), rows / ROWS_PER_STRIP)
    )
    n_sub_buckets = math.ceil(target_buckets / MAX_COARSE_STRIPS)
    n_coarse_buckets = math.ceil(target_buckets / n_sub_buckets)
    grid_size = 2 * n_coarse_buckets * n_sub_buckets + 1
    keys_per_pair = grid_size * _LEVELS * 2
    bucketed_df = _with_buckets(
        df,
        [columns[index] for index in column_indices],
        rows,
        n_coarse_buckets,
        n_sub_buckets,
    )
    points_df = (
        explode_column_pairs(
            bucketed_df,
            [(column_indices.index(a), column_indices.index(b)) for a, b in pairs],
        )
        .selectExpr(
            f"BIGINT(a * {len(column_indices)} + b)",
            "vector[a]",
            "vector[b]",
            "strips[a]",
            "strips[b]",
            "1D",
        )
        .toDF("pair", "x", "y", "x_strip", "y_strip", "weight")
        .where("x IS NOT NULL AND y IS NOT NULL")
    )
    grids = [points_df]
    while grid_size > 1:
        merge_factor = max(4, ROWS_PER_STRIP // grid_size)
        grids.append(_coarsen_grid(grids[-1], merge_factor))
        grid_size = 2 * ((grid_size - 1) // merge_factor) + 1
    keyed_df = reduce(
        DataFrame.union,
        (
            _explode_by_axis(*level_and_grid, keys_per_pair)
            for level_and_grid in enumerate(reversed(grids))
        ),
    )
    bucket_stats_df = keyed_df.groupBy("key").applyInArrow(
        _compare_strip, "key bigint, balance double, untied double, weight double"
    )
    is_y_axis_sql = "key % 2 = 1"
    level_sql = f"key DIV 2 % {_LEVELS}"
    denominator_sql = f"sqrt(sum(IF({is_y_axis_sql}, untied, 0D))) * sqrt(sum(IF({is_y_axis_sql}, 0D, untied)))"
    aggregations = {
        "a": choose_by_index(
            map(str, column_indices), f"INT(pair DIV {len(column_indices)})"
        ),
        "b": choose_by_index(
            map(str, column_indices), f"INT(pair % {len(column_indices)})"
        ),
        "rows": f"BIGINT(sum(IF({is_y_axis_sql} AND {level_sql} = 0, weight, 0D)))",
        "correlation": f"try_divide(sum(balance), {denominator_sql})",
    }
    by_pair = bucket_stats_df.selectExpr(
        "*", f"key DIV {keys_per_pair} AS pair"
    ).groupBy("pair")
    return by_pair.agg(*aliased_columns(aggregations))


def _with_buckets(
    df: DataFrame,
    columns: Sequence[str],
    rows: int,
    n_coarse_buckets: int,
    n_sub_buckets: int,
) -> DataFrame:
    """Return each row's values (``vector``) and bucket ids (``strips``): odd on a boundary, even otherwise."""
    # Adding zero normalizes -0.0 to 0.0.
    values_df = df.selectExpr(
        *(
            f"{finite_number(name)} + 0D AS v{index}"
            for index, name in enumerate(columns)
        )
    )
    sample_fraction = n_coarse_buckets * SAMPLES_PER_BUCKET / max(rows, 1)
    sample = values_df.sample(min(1.0, sample_fraction), seed=0).toArrow()
    splits = []
    for sampled_values in sample.columns:
        sorted_values = (
            np.sort(sampled_values.drop_null().to_numpy())
            if sampled_values.null_count < len(sampled_values)
            else np.zeros(1)
        )
        boundaries = np.unique(
            sorted_values[
                np.arange(1, n_coarse_buckets) * len(sorted_values) // n_coarse_buckets
            ]
        )
        splits += [
            [-math.inf, *edges.tolist(), math.inf]
            for edges in (boundaries, np.nextafter(boundaries, math.inf))
        ]
    names = values_df.columns
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=[name for name in names for _ in range(2)],
        outputCols=[
            f"{name}_{suffix}" for name in names for suffix in ("reached", "passed")
        ],
    )
    bucket_exprs = {
        f"{name}_strip": f"INT({name}_reached + {name}_passed)" for name in names
    }
    bucketed_df = coarse_df = project(
        bucketizer.transform(spread(values_df, rows)), bucket_exprs
    ).select(*names, *bucket_exprs)
    if n_sub_buckets > 1:
        fine_sample_df = materialize(
            coarse_df.sample(min(1.0, n_sub_buckets * sample_fraction), seed=1)
        )
        for name in names:
            bucketed_df = _subdivide_buckets(
                bucketed_df, coarse_df, fine_sample_df, name, n_sub_buckets
            )
    return bucketed_df.selectExpr(
        f"{array_of(names)} AS vector", f"{array_of(bucket_exprs)} AS strips"
    )


def _subdivide_buckets(
    rows: DataFrame, coarse_df: DataFrame, sample_df: DataFrame, name: str, parts: int
) -> DataFrame:
    """Split each even-numbered bucket into ``parts`` at its own sample quantiles and renumber the column's buckets."""
    bucket_column = f"{name}_strip"
    by_bucket = sample_df.where(f"{bucket_column} % 2 = 0").groupBy(bucket_column)
    bucket_samples_df = by_bucket.agg(
        *aliased_columns({"drawn": f"sort_array(collect_list({name}))"})
    )
    quantiles_sql = f"transform(sequence(1L, {parts - 1}L), part -> drawn[INT(part * size(drawn) DIV {parts})])"
    boundaries_df = bucket_samples_df.selectExpr(
        bucket_column, f"array_distinct({quantiles_sql}) AS cuts"
    )
    sub_bucket_sql = f"coalesce(2 * size(filter(cuts, cut -> cut < {name})) + INT(array_contains(cuts, {name})), 0)"
    bucket_id_sql = f"INT({bucket_column} DIV 2 * {2 * parts} + IF({bucket_column} % 2 = 1, {2 * parts - 1}, {sub_bucket_sql}))"
    joined_df = skew_safe_join(
        rows, boundaries_df, [bucket_column], left_keys=coarse_df, unique_right=True
    )
    return project(joined_df, {bucket_column: bucket_id_sql}, drop=["cuts"])


def _explode_by_axis(level: int, points_df: DataFrame, keys_per_pair: int) -> DataFrame:
    """Emit each point for its x bucket and its y bucket. Within a y bucket, rows sharing an x bucket count as tied."""
    x_axis_sql = "struct(0 AS axis, x_strip AS strip, x AS along, y AS across)"
    y_axis_sql = (
        "struct(1 AS axis, y_strip AS strip, y AS along, DOUBLE(x_strip) AS across)"
    )
    exploded_df = points_df.selectExpr(
        "pair", "weight", f"inline(array({x_axis_sql}, {y_axis_sql}))"
    ).where("strip % 2 = 0")
    key_sql = f"pair * {keys_per_pair} + (strip * {_LEVELS} + {level}) * 2 + axis"
    return exploded_df.selectExpr(f"{key_sql} AS key", "along", "across", "weight")


def _coarsen_grid(points_df: DataFrame, merge_factor: int) -> DataFrame:
    """Aggregate each grid cell into one weighted point and merge every ``merge_factor`` buckets into one."""
    cells_df = points_df.groupBy("pair", "x_strip", "y_strip").agg(
        *aliased_columns({"weight": "sum(weight)"})
    )
    coordinate_exprs = (f"DOUBLE({axis}_strip) AS {axis}" for axis in "xy")
    bucket_exprs = (
        f"2 * INT({axis}_strip DIV {merge_factor}) AS {axis}_strip" for axis in "xy"
    )
    return cells_df.selectExpr("pair", *coordinate_exprs, *bucket_exprs, "weight")


def _compare_strip(strip: pa.Table) -> pa.Table:
    """Count concordant minus discordant pairs in one bucket, and the pairs not tied on the bucket's axis."""
    primary, secondary, weights = (
        strip[name].to_numpy() for name in ("along", "across", "weight")
    )
    primary, secondary = (
        np.unique(values, return_inverse=True)[1] for values in (primary, secondary)
    )
    n_secondary_ranks = secondary.max() + 1
    unique_points, point_ids = np.unique(
        primary * n_secondary_ranks + secondary, return_inverse=True
    )

    def count_untied_pairs(group_ids: np.ndarray) -> float:
        group_weights = np.bincount(group_ids, weights)
        return group_weights @ (group_weights.cumsum() - group_weights)

    untied_in_both = (
        count_untied_pairs(primary)
        + count_untied_pairs(secondary)
        - count_untied_pairs(point_ids)
    )
    net_concordant = untied_in_both - 2 * _count_weighted_inversions(
        unique_points % n_secondary_ranks, np.bincount(point_ids, weights)
    )
    totals = {
        "balance": [net_concordant],
        "untied": [count_untied_pairs(primary)],
        "weight": [weights.sum()],
    }
    return pa.table({"key": strip["key"][:1], **totals})


def _count_weighted_inversions(ranks: np.ndarray, weights: np.ndarray) -> float:
    """Return the total weight of inverted pairs, counting each at the highest bit in which its ranks differ."""
    total = 0.0
    for bit in reversed(range(int(ranks.max()).bit_length())):
        is_bit_set = (ranks >> bit) & 1 == 1
        starts = np.flatnonzero(np.diff(ranks >> (bit + 1), prepend=-1))
        high_weights = weights * is_bit_set
        low_weights = weights - high_weights
        high_prefix_sums = high_weights.cumsum() - high_weights
        total += (
            low_weights @ high_prefix_sums
            - np.add.reduceat(low_weights, starts) @ high_prefix_sums[starts]
        )
        order = np.argsort(is_bit_set, kind="stable")
        ranks, weights = ranks[order], weights[order]
    return total
