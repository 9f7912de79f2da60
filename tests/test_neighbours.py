import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from riskframe.operators.sampling import find_neighbours, geometry, neighbours, pivots
from tests.builders import make_examples, brute_force_nearest_neighbours


def find_neighbour_ids(queries, candidates, count, **options):
    rows = find_neighbours(queries, candidates, count, **options).collect()
    return [
        [neighbour.id for neighbour in row.neighbours]
        for row in sorted(rows, key=lambda row: row.row_id)
    ]


@pytest.fixture(scope="module")
def crowded():
    """Return points on a coarse grid to force distance ties. A third are identical and one is an extreme outlier."""
    points = np.random.default_rng(2).integers(0, 9, (1500, 4)).astype(float)
    points[::3], points[7] = points[0], 1e6
    return points


@settings(deadline=None, max_examples=60)
@given(
    arrays(
        float,
        (40, 3),
        elements=st.sampled_from([0, 0.1, 0.3, 0.1 + 0.2, -7, 1e9, 1e9 + 1]),
    ),
    st.integers(1, 6),
)
def test_block_search_matches_brute_force(points, count):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(geometry, "POINTS_PER_PIVOT", 4)
        _, indices, _ = geometry.nearest(
            points[30:], np.full(10, np.inf), points[:30], count
        )
    assert indices.reshape(10, count).tolist() == brute_force_nearest_neighbours(
        points, range(30, 40), range(30), count
    )


def test_distant_query_resolves_last_bit_distance_differences():
    points = np.array([[0, -7, 0.1], [0, 0, 0.1]])
    _, indices, _ = geometry.nearest(
        np.array([[-7, 0, 1e9]]), np.full(1, np.inf), points, 1
    )
    assert indices.tolist() == [1]


def test_pivots_prune_more_comparisons_than_kd_tree_on_real_features(
    large_data_dir, monkeypatch
):
    points = (
        pd.read_parquet(f"{large_data_dir}/feature_matrix.parquet")
        .filter(like="x_")
        .to_numpy()
    )
    rough_distances = geometry._rough_distances
    comparison_counts = []
    query_ids = np.arange(0, len(points), 30)

    def spy_rough_distances(queries, query_indices, candidates):
        comparison_counts.append(len(query_indices) * len(candidates))
        return rough_distances(queries, query_indices, candidates)

    monkeypatch.setattr(geometry, "_rough_distances", spy_rough_distances)
    monkeypatch.setattr(pivots, "DISTANCES_AT_A_TIME", 10_000)
    _, indices, distances = geometry.nearest(
        points[query_ids], np.full(len(query_ids), np.inf), points[1::2], 5
    )
    expected = brute_force_nearest_neighbours(
        points, query_ids, np.arange(1, len(points), 2), 5
    )
    assert (2 * indices + 1).reshape(-1, 5).tolist() == expected
    tree = geometry.KDTree(points[1::2], geometry.POINTS_PER_PIVOT)
    box_sizes = {box: len(rows) for box, rows in tree.holding(points[1::2])}
    # Give the k-d tree the advantage of knowing each final search radius in advance.
    candidate_boxes = tree.near(points[query_ids], distances[4::5])
    assert sum(comparison_counts) < sum(
        box_sizes[box] * len(rows) for box, rows in candidate_boxes
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"VALUES_PER_CELL": 400}, {"VALUES_PER_CELL": 400, "MAX_SAMPLED_VALUES": 700}],
    ids=["one cell", "many cells", "sharded cells"],
)
def test_neighbours_match_brute_force(spark, crowded, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(neighbours, name, value)
    all_ids = np.arange(len(crowded))
    labels = np.arange(len(crowded)) % 4 == 0
    examples = make_examples(spark, crowded, labels)
    assert find_neighbour_ids(examples, examples, 5) == brute_force_nearest_neighbours(
        crowded, all_ids, all_ids, 5
    )
    cross_class_ids = find_neighbour_ids(
        examples.of_classes(0), examples.of_classes(1), 3
    )
    assert cross_class_ids == brute_force_nearest_neighbours(
        crowded, all_ids[~labels], all_ids[labels], 3
    )


def test_search_handles_distant_cells_and_identical_points(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VALUES_PER_CELL", 100)
    all_ids = np.arange(300)
    for values in (np.zeros(300), all_ids % 3 * 1e6 + all_ids, 1.1**all_ids):
        points = values.reshape(-1, 1)
        examples = make_examples(spark, points, np.zeros(300))
        assert find_neighbour_ids(
            examples, examples, 2
        ) == brute_force_nearest_neighbours(points, all_ids, all_ids, 2)


def test_returns_all_candidates_when_fewer_than_requested(spark):
    examples = make_examples(spark, np.array([[0.0], [1.0], [3.0]]), [0, 0, 1])
    assert find_neighbour_ids(examples, examples, 5) == [[1, 2], [0, 2], [1, 0]]


def test_approximate_search_has_high_recall_and_is_deterministic(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VALUES_PER_CELL", 6000)
    points = np.random.default_rng(4).normal(size=(4000, 12))
    points[:50] = points[50:100]
    examples = make_examples(spark, points, np.zeros(4000))
    all_ids = np.arange(4000)
    actual = np.ravel(find_neighbour_ids(examples, examples, 1, exact=False))
    expected = np.ravel(brute_force_nearest_neighbours(points, all_ids, all_ids, 1))
    assert (actual == expected).mean() >= 0.95
    assert (actual[:100] == expected[:100]).all()
    assert (
        np.linalg.norm(points[actual] - points, axis=1)
        <= 2 * np.linalg.norm(points[expected] - points, axis=1)
    ).all()
    shuffled = examples.with_rows(examples.rows.repartition(3, "f1"))
    assert (
        np.ravel(find_neighbour_ids(shuffled, shuffled, 1, exact=False)) == actual
    ).all()


@pytest.mark.parametrize("count", [1, 5])
def test_approximate_search_stays_within_error_bounds_on_real_features(
    spark, large_data_dir, monkeypatch, count
):
    monkeypatch.setattr(neighbours, "VALUES_PER_CELL", 32_000)
    monkeypatch.setattr(neighbours, "MAX_SAMPLED_VALUES", 2000 * count)
    points = (
        pd.read_parquet(f"{large_data_dir}/feature_matrix.parquet")
        .filter(like="x_")
        .to_numpy()
    )
    examples = make_examples(spark, points, np.zeros(len(points)))
    query_ids = np.arange(0, len(points), 30)
    actual = np.array(find_neighbour_ids(examples, examples, count, exact=False))[
        query_ids
    ]
    exact_kth_ids = np.array(
        brute_force_nearest_neighbours(points, query_ids, np.arange(len(points)), count)
    )[:, -1:]
    distances, radii = (
        np.linalg.norm(points[ids] - points[query_ids, None], axis=2)
        for ids in (actual, exact_kth_ids)
    )
    assert (
        points.shape[1] == 16
        and (distances <= radii).mean() >= 0.95
        and (distances <= 1.5 * radii).mean() >= 0.99
    )


def test_rotation_cost_per_row_is_independent_of_row_count(monkeypatch):
    rough_distances = geometry._rough_distances
    comparisons_per_row = []

    def spy_rough_distances(queries, query_indices, candidates):
        comparisons_per_row[-1] += len(query_indices) * len(candidates) / len(queries)
        return rough_distances(queries, query_indices, candidates)

    monkeypatch.setattr(geometry, "_rough_distances", spy_rough_distances)
    for num_rows in 2000, 64_000:
        points = np.random.default_rng(0).normal(size=(num_rows, 16))
        comparisons_per_row.append(0)
        geometry.nearest_in_own_boxes(points, np.full(num_rows, np.inf), points, 6, [0])
    assert comparisons_per_row[1] == pytest.approx(comparisons_per_row[0], rel=0.1)


def test_pivot_bounds_for_many_queries_have_low_memory_overhead():
    points = np.random.default_rng(0).normal(size=(10_000, 16))
    groups = pivots.PivotGroups(points, 40)
    tracemalloc.start()
    _, bounds = groups.bounds(points)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * bounds.nbytes


def make_block_rows(block, is_query, ids):
    """Build a batch of candidate or query rows for a block, using each id as its 1-D coordinate."""
    common_fields = {
        "block": block,
        "is_visitor": is_query,
        "label": 0,
        "radius": np.inf,
    }
    return pa.RecordBatch.from_pylist(
        [{"id": row_id, "point": [float(row_id)], **common_fields} for row_id in ids]
    )


def match_batches(batches):
    neighbour_type = pa.struct({"squared_distance": pa.float64(), "id": pa.int64()})
    return neighbours._NeighbourSearch(1, 1, ["id"]).match(
        pa.schema({"id": pa.int64(), "neighbours": pa.list_(neighbour_type)}), batches
    )


def test_task_streams_query_batches_and_indexes_cell_once(monkeypatch):
    index_builds = []
    monkeypatch.setattr(
        geometry,
        "PivotGroups",
        lambda *args: index_builds.append(args) or pivots.PivotGroups(*args),
    )
    batches = iter(
        [
            make_block_rows(0, False, [0, 10]),
            *(make_block_rows(0, True, [row_id]) for row_id in (1, 9, 2, 8)),
        ]
    )
    matches = match_batches(batches)
    assert [next(matches)["neighbours"][0][0]["id"].as_py() for _ in range(2)] == [
        0,
        10,
    ]
    assert (len(list(batches)), len(index_builds)) == (2, 1)


def test_multi_block_batch_is_matched_in_bounded_chunks(monkeypatch):
    monkeypatch.setattr(neighbours, "VISITORS_AT_A_TIME", 3)
    specs = [
        (0, False, range(4)),
        (0, True, range(10, 17)),
        (1, True, [20]),
        (2, False, [30]),
        (3, False, [50]),
    ]
    matches = list(
        match_batches(
            [
                pa.concat_batches(
                    [make_block_rows(*spec) for spec in [*specs, (3, True, [31])]]
                )
            ]
        )
    )
    actual = {
        row["id"]: row["neighbours"][0]["id"]
        for batch in matches
        for row in batch.to_pylist()
    }
    assert (
        actual == dict.fromkeys(range(10, 17), 3) | {31: 50}
        and max(map(len, matches)) == 3
    )


def test_neighbours_include_points_when_queries_are_chunked(
    spark, crowded, monkeypatch
):
    monkeypatch.setattr(neighbours, "VISITORS_AT_A_TIME", 100)
    examples = make_examples(spark, crowded, np.zeros(len(crowded)))
    all_ids = np.arange(len(crowded))
    rows = sorted(
        find_neighbours(examples, examples, 3, with_points=True).collect(),
        key=lambda row: row.row_id,
    )
    expected = crowded[brute_force_nearest_neighbours(crowded, all_ids, all_ids, 3)]
    assert [
        [neighbour.point for neighbour in row.neighbours] for row in rows
    ] == expected.tolist()


def test_queries_spanning_multiple_cells_are_materialized_once(spark, monkeypatch):
    materialize = neighbours.materialize
    materialized_dfs = []
    monkeypatch.setattr(
        neighbours,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    monkeypatch.setattr(neighbours, "VALUES_PER_CELL", 1200)
    monkeypatch.setattr(neighbours, "VISITS_AT_A_TIME", 5)
    points = np.random.default_rng(5).normal(size=(600, 12))
    all_ids = np.arange(600)
    examples = make_examples(spark, points, np.zeros(600))
    assert find_neighbour_ids(examples, examples, 10) == brute_force_nearest_neighbours(
        points, all_ids, all_ids, 10
    )
    assert max(df.count() for df in materialized_dfs) == len(points)


def test_batch_overlapping_every_box_is_split_into_bounded_chunks():
    points = np.arange(2000.0).reshape(-1, 1)
    tree = geometry.KDTree(points, 4)
    batch = pa.record_batch(
        {"point": points.tolist(), "reach": np.full(len(points), np.inf)}
    )
    schema = batch.schema.append(pa.field("reached", pa.list_(pa.int64())))
    chunks = list(neighbours._add_candidate_boxes(1, tree, schema, [batch]))
    pair_counts = [len(chunk["reached"].flatten()) for chunk in chunks]
    assert (
        max(pair_counts)
        <= neighbours.VISITS_AT_A_TIME
        < sum(pair_counts)
        == len(points) * len(tree)
    )
    assert pa.concat_batches(chunks)["point"] == batch["point"]


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("copies", [1000, 4000])
def test_search_over_many_near_duplicates_is_exact_with_bounded_memory(copies):
    points = np.random.default_rng(6).normal(3, size=(3 * copies, 16))
    points[:copies] *= 1e-30
    (_, indices, _), peak = measure_peak_memory(
        lambda: geometry.nearest(points[:300], np.full(300, np.inf), points, 2)
    )
    assert indices.reshape(-1, 2)[:, 1:].tolist() == brute_force_nearest_neighbours(
        points, range(300), range(len(points)), 1
    )
    assert peak < 50 * 2**20


def test_indexing_cell_uses_less_memory_than_copying_it():
    points = np.random.default_rng(7).normal(size=(60_000, 16))
    (_, members), peak = measure_peak_memory(geometry.PointIndex(points, 2).by_pivots)
    assert peak < points.nbytes and sum(map(len, members)) == len(points)
    points[:5], points[5, :-1] = points[0], points[0, :-1]
    _, members = geometry.PointIndex(points, 2).by_pivots()
    assert sorted(np.concatenate(members)) == [0, 1, *range(5, len(points))]
