"""Nearest-neighbour estimate of the mutual information between each feature and the class (Ross 2014).

For every row, the estimator counts the rows that are closer in feature value than the row's k-th
neighbour of the same class. Ties are broken by infinitesimal noise: a row's coordinate is the pair
(value, random noise), stored as a NumPy complex number because those sort lexicographically.

Each feature is range-partitioned, sorted by Spark, and processed by tasks in bounded-size chunks. The
first scan resolves every row of a chunk except the first and last k of each class. The intervals of those
few boundary rows are computed from the rows at the chunk edges, and a second scan counts their neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, broadcast, expr, lit

from riskframe.functions.columns import project, stack_finite_values
from riskframe.functions.distributions import digamma
from riskframe.functions.draws import DEFAULT_SEED, random_unit
from riskframe.functions.expressions import column, aliased_columns, quoted
from riskframe.operators.examples import Examples
from riskframe.operators.ordering import RANGE_PARTITION_ID, PartitionedOrdering
from riskframe.runtime import materialize, register_pickle_by_value, spread

register_pickle_by_value(__name__)

ROWS_PER_STRETCH = 1_000_000
MAX_BROADCAST_INTERVALS = 500_000

_SCAN_RESULT_SCHEMA = "column_index int, label bigint, value double, noise double, open boolean, strangers bigint, rows bigint"
_INTERVAL_SCHEMA = "column_index int, own_label bigint, own_noise double, low double, low_noise double, high double, high_noise double"


def mutual_information(
    examples: Examples, neighbours: int = 3, seed: int = DEFAULT_SEED
) -> dict[str, float | None]:
    """Estimate each feature's mutual information in nats, or ``None`` if any class has too few rows."""
    class_counts = examples.class_counts
    features = examples.features
    if len(class_counts) < 2 or min(class_counts.values()) <= neighbours:
        return dict.fromkeys(features)
    prepared_df = spread(examples.table, examples.size).withColumns(
        {
            "_label": array_position(lit(list(class_counts)), column(examples.label)),
            "_noise": expr(random_unit(seed, "tiebreak", quoted(examples.row_id))),
        }
    )
    points_df = stack_finite_values(prepared_df, features, ["_label", "_noise"]).toDF(
        "label", "noise", "column_index", "value"
    )
    ordering = PartitionedOrdering.sample(
        points_df, ["value", "noise"], ["column_index"], examples.size * len(features)
    )
    max_chunks = len(ordering.boundaries) + len(features) * (
        1 + examples.size // ROWS_PER_STRETCH
    )
    max_intervals = 4 * neighbours * len(class_counts) * max_chunks
    neighbour_counts_df = _count_other_class_neighbours(
        ordering, points_df, neighbours, max_intervals <= MAX_BROADCAST_INTERVALS
    )

    class_term_sql = " + ".join(
        f"{size} * {digamma(f'{size}L')}" for size in class_counts.values()
    )
    constant_sql = f"{digamma(f'{examples.size}L')} + {digamma(str(neighbours))} - ({class_term_sql}) / {examples.size}"
    estimate_sql = f"greatest(0D, {constant_sql} - sum(rows * {digamma(f'(strangers + {neighbours})')}) / sum(rows))"
    scores = dict(
        map(
            tuple,
            neighbour_counts_df.groupBy("column_index")
            .agg(expr(estimate_sql))
            .collect(),
        )
    )
    return {name: scores.get(index) for index, name in enumerate(features)}


def _count_other_class_neighbours(
    ordering: PartitionedOrdering,
    points: DataFrame,
    neighbours: int,
    broadcast_intervals: bool,
) -> DataFrame:
    """Count ``rows`` by ``column_index`` and number of other-class rows in their k-NN interval (``strangers``)."""
    partitioned_df = ordering.slice(points)
    # Both ids are monotonic in sort order, so their sum identifies a feature's partition; a single key sorts fastest.
    keyed_df = project(
        partitioned_df, {RANGE_PARTITION_ID: f"column_index + {RANGE_PARTITION_ID}"}
    )
    scanned_df = materialize(
        _map_sorted_chunks(
            keyed_df,
            [RANGE_PARTITION_ID],
            partial(_scan_chunk, neighbours),
            _SCAN_RESULT_SCHEMA,
        )
    )
    intervals_df = _explode_intervals_by_partition(
        scanned_df.where("rows = 0"), ordering, neighbours
    )
    boundary_counts_df = (
        partitioned_df.join(
            broadcast(intervals_df) if broadcast_intervals else intervals_df,
            ["column_index", RANGE_PARTITION_ID],
        )
        .where("value BETWEEN low AND high AND (value > low OR noise > low_noise)")
        .where("value < high OR noise < high_noise")
        .groupBy("column_index", "own_noise")
        .agg(
            *aliased_columns(
                {"strangers": "count_if(label <> own_label)", "rows": "1L"}
            )
        )
    )
    return (
        scanned_df.where("rows > 0")
        .select("column_index", "strangers", "rows")
        .union(boundary_counts_df.drop("own_noise"))
    )


def _explode_intervals_by_partition(
    edges: DataFrame, ordering: PartitionedOrdering, neighbours: int
) -> DataFrame:
    """Return each unresolved row's k-NN interval, ``low`` to ``high``, once per range partition it overlaps."""
    compute_intervals = partial(_compute_boundary_intervals, neighbours)
    intervals_df = _map_sorted_chunks(
        edges,
        ["column_index", "label"],
        compute_intervals,
        _INTERVAL_SCHEMA,
        margin=neighbours,
    )
    for bound in ("low", "high"):
        partitioned_df = ordering.slice(
            project(intervals_df, {"value": bound, "noise": f"{bound}_noise"})
        )
        intervals_df = project(
            partitioned_df,
            {f"{bound}_slice": RANGE_PARTITION_ID},
            drop=["value", "noise", RANGE_PARTITION_ID],
        )
    return intervals_df.selectExpr(
        "*", f"explode(sequence(low_slice, high_slice)) AS {RANGE_PARTITION_ID}"
    )


def _map_sorted_chunks(
    points: DataFrame,
    groups: Sequence[str],
    process_chunk: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    margin: int = 0,
) -> DataFrame:
    """Apply ``process_chunk`` to consecutive chunks of each group's rows, sorted by value and noise.

    Each chunk includes up to ``margin`` overlapping rows on either side, with ``inside`` set to false.
    """
    chunk_size = ROWS_PER_STRETCH

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keyed_batches = (
            keyed_batch
            for batch in batches
            for keyed_batch in batch.groupby(list(groups), sort=False)
        )
        for _, group in groupby(keyed_batches, key=lambda keyed_batch: keyed_batch[0]):
            buffer, start = [], 0
            for _, rows in group:
                buffer.append(rows)
                while sum(map(len, buffer)) > start + chunk_size + margin:
                    rows = pd.concat(buffer)
                    yield process_chunk(
                        _flag_chunk_rows(
                            rows[: start + chunk_size + margin],
                            start,
                            start + chunk_size,
                        )
                    )
                    buffer = [rows[start + chunk_size - margin :]]
                    start = margin
            yield process_chunk(_flag_chunk_rows(pd.concat(buffer), start, math.inf))

    return (
        points.repartition(*groups)
        .sortWithinPartitions(*groups, "value", "noise")
        .mapInPandas(process_partition, schema)
    )


def _flag_chunk_rows(rows: pd.DataFrame, start: int, end: float) -> pd.DataFrame:
    positions = np.arange(len(rows))
    return rows.assign(inside=(start <= positions) & (positions < end))


def _scan_chunk(neighbours: int, points: pd.DataFrame) -> pd.DataFrame:
    """Count interior ``rows`` by number of other-class neighbours (``strangers``) and emit edge rows individually."""
    coordinates = _places(points)
    results = []
    for label in points["label"].unique():
        in_class = (points["label"] == label).to_numpy()
        edge_distance = np.minimum(
            np.arange(in_class.sum()), np.arange(in_class.sum())[::-1]
        )
        low, high = (
            bound[edge_distance >= neighbours]
            for bound in _compute_knn_intervals(coordinates[in_class], neighbours)
        )
        other_class_counts = np.searchsorted(
            coordinates[~in_class], high
        ) - np.searchsorted(coordinates[~in_class], low, side="right")
        unique_counts, frequencies = np.unique(other_class_counts, return_counts=True)
        results.append(
            points.iloc[[0] * len(frequencies)].assign(
                open=False, strangers=unique_counts, rows=frequencies
            )
        )
        is_edge = edge_distance < 2 * neighbours
        results.append(
            points[in_class][is_edge].assign(
                open=edge_distance[is_edge] < neighbours, strangers=0, rows=0
            )
        )
    return pd.concat(results).drop(columns=[RANGE_PARTITION_ID, "inside"])


def _compute_boundary_intervals(neighbours: int, edges: pd.DataFrame) -> pd.DataFrame:
    low, high = _compute_knn_intervals(_places(edges), neighbours)
    bounds = {
        "low": low.real,
        "low_noise": low.imag,
        "high": high.real,
        "high_noise": high.imag,
    }
    query_points = edges[["column_index", "label", "noise"]].rename(
        columns={"label": "own_label", "noise": "own_noise"}
    )
    return query_points.assign(**bounds)[(edges["open"] & edges["inside"]).to_numpy()]


def _places(points: pd.DataFrame) -> np.ndarray:
    return points["value"].to_numpy() + 1j * points["noise"].to_numpy()


def _compute_knn_intervals(
    places: np.ndarray, neighbours: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interval around each sorted coordinate in ``places`` that extends to its k-th nearest neighbour."""
    n_points = len(places)
    padded = np.pad(places, neighbours, constant_values=(-np.inf, np.inf))
    low = places.copy()
    high = places.copy()
    radius = np.full(n_points, np.inf, complex)
    for start in range(neighbours + 1):
        left = padded[start : start + n_points]
        right = padded[start + neighbours : start + neighbours + n_points]
        distance = np.maximum(places - left, right - places)
        is_closer = distance < radius
        low[is_closer] = np.where(distance == places - left, left, places - distance)[
            is_closer
        ]
        high[is_closer] = np.where(
            distance == right - places, right, places + distance
        )[is_closer]
        radius[is_closer] = distance[is_closer]
    return low, high
