from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import embeddings, jobs, projections
from riskframe.llm.embeddings import near_duplicate_vectors
from riskframe.llm.projections import (
    HashTables,
    collision_probability,
    unlinked_distance_quantiles,
)
from tests.builders import INF, NAN
from tests.llm.builders import (
    collect_by_id,
    find_connected_components,
    add_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def make_embeddings_df(spark, points, labels):
    return spark.createDataFrame(
        list(zip(range(len(points)), points.tolist(), labels.tolist())),
        EMBEDDING_SCHEMA,
    )


def assert_equals_brute_force(result, points, labels):
    adjacency = (
        (l2_normalize(points) @ l2_normalize(points).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(points), dtype=bool)
    )
    actual = collect_by_id(result, "vec_id")
    for vec_id, component in enumerate(
        find_connected_components(len(points), np.argwhere(adjacency).tolist())
    ):
        assert tuple(actual[vec_id]) == (
            vec_id,
            adjacency[vec_id].sum(),
            component,
            component == vec_id,
        )


@pytest.mark.usefixtures("no_broadcasts")
def test_links_are_counted_once_across_hash_tables_blocks_and_dense_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "VECTORS_PER_BLOCK", 60)
    rng = np.random.default_rng(0)
    centres = l2_normalize(rng.normal(size=(3, 32)))
    clusters = [
        centre + rng.normal(size=(200, 32)) * stddev
        for centre, stddev in zip(centres, (0.005, 0.033, 0.06))
    ]
    points = np.vstack(
        [*clusters, rng.normal(size=(200, 32)), clusters[1][:20], 3 * clusters[2][:20]]
    )
    labels = (np.arange(len(points)) % 10 == 0).astype(int)
    result = near_duplicate_vectors(
        make_embeddings_df(spark, points, labels), recall=1 - 1e-9, within="label"
    )
    assert_equals_brute_force(result, points, labels)


def test_links_pairs_just_above_threshold_but_not_just_below(spark, monkeypatch):
    monkeypatch.setattr(projections, "VECTORS_PER_BUCKET", 16)
    rng = np.random.default_rng(1)
    anchors = l2_normalize(rng.normal(size=(2000, 64)))
    orthogonal = rng.normal(size=(2000, 64))
    orthogonal = l2_normalize(
        orthogonal - anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(2000) % 2, 0.93 - 1e-9, 0.93 + 1e-9)[:, None]
    points = np.vstack(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    result = near_duplicate_vectors(
        make_embeddings_df(spark, points, np.zeros(4000, int))
    ).toPandas()
    assert result.n_links[result.vec_id % 2 == 0].mean() >= 0.99
    assert result.n_links[result.vec_id % 2 == 1].sum() == 0


@pytest.mark.parametrize("vectors", [0, 10**3, 10**6, 10**10])
def test_hash_tables_meet_target_recall_at_every_scale(vectors):
    tables = HashTables.plan(vectors, 0.93, 0.999, seed=0)
    p_near, p_far = (
        collision_probability(tables.width, distance) ** tables.projections
        for distance in (0.14**0.5, 2**0.5)
    )
    assert 1 - (1 - p_near) ** tables.tables >= 0.999
    assert vectors * p_far <= projections.VECTORS_PER_BUCKET


def test_hash_tables_separate_anisotropic_vectors_and_preserve_recall():
    rng, size = np.random.default_rng(4), 160_000
    points = l2_normalize(
        np.hstack(
            [
                np.full((size, 1), 0.7**0.5),
                0.3**0.5 * l2_normalize(rng.normal(size=(size, 63))),
            ]
        )
    )
    orthogonal = rng.normal(size=(2000, 64))
    orthogonal = l2_normalize(
        orthogonal
        - points[:2000] * (points[:2000] * orthogonal).sum(axis=1, keepdims=True)
    )
    points[2000:4000] = 0.93 * points[:2000] + (1 - 0.93**2) ** 0.5 * orthogonal
    tables = HashTables.plan(
        size, 0.93, 0.999, 0, unlinked_distance_quantiles(points[-256:], 0.93)
    )
    cells = (
        tables.locate(pa.array(list(points[:10_000])))
        .field("cells")
        .flatten()
        .to_numpy()
        .reshape(10_000, -1)
    )
    assert (cells[:2000] == cells[2000:4000]).any(axis=1).mean() >= 0.99
    bucket_sizes = np.concatenate(
        [np.unique(table, return_counts=True)[1] for table in cells[4000:].T]
    )
    assert bucket_sizes @ (bucket_sizes - 1) < 6000 * 5999 / 5


def test_shuffles_only_near_duplicate_vectors_once_each(spark, monkeypatch):
    map_groups_spy = Mock(wraps=embeddings.map_groups)
    monkeypatch.setattr(embeddings, "map_groups", map_groups_spy)
    rng = np.random.default_rng(2)
    unrelated = rng.normal(size=(500, 256))
    labels = np.zeros(600, int)
    points = np.vstack([unrelated, unrelated[:100] + rng.normal(size=(100, 256)) * 0.2])
    assert_equals_brute_force(
        near_duplicate_vectors(
            make_embeddings_df(spark, points, labels), recall=1 - 1e-9
        ),
        points,
        labels,
    )
    buckets_df, candidates_df = (call.args[0] for call in map_groups_spy.call_args_list)
    assert "vector" not in buckets_df.columns and candidates_df.count() == 200


def test_bucket_assignment_is_independent_of_batching():
    rng = np.random.default_rng(3)
    tables = HashTables.plan(10**6, 0.93, 0.999, seed=0)
    vectors = pa.array(
        [rng.normal(size=length) for length in [1, 64, 3, 64, 1500] * 10]
    )
    unbatched_cells = [
        tables.locate(vectors[i : i + 1]).field("cells")[0].as_py()
        for i in range(len(vectors))
    ]
    assert tables.locate(vectors).field("cells").to_pylist() == unbatched_cells


def test_handles_invalid_vectors_and_edge_cases(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [1.0, INF]] * 2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None)]
    rows += [(22, [1.0, 2.0], 1), (23, [1.0, 2.0, 0.0], 0)]
    duplicates = [
        (30, [1.0, 2.0], 0),
        (30, [1.0, 2.0], 0),
        (None, [1e300, 2e300], 0),
        (31, [1e-300, 2e-300], 0),
    ]
    df = add_conflicting_columns(
        spark.createDataFrame(rows + duplicates, EMBEDDING_SCHEMA)
    )
    expected = [(key, 0, key, True) for key, _, _ in rows] + [
        (key, 3, 30, key == 30) for key, _, _ in duplicates
    ]
    actual = near_duplicate_vectors(df, within="label").collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert (
        near_duplicate_vectors(spark.createDataFrame([], EMBEDDING_SCHEMA)).collect()
        == []
    )


def test_near_duplicate_report_matches_brute_force(spark, data_dir):
    rows = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
        .toPandas()
        .sort_values("vec_id")
    )
    points = np.stack(rows.embedding).astype(float)
    assert_equals_brute_force(
        jobs.near_duplicate_embeddings(spark, data_dir), points, rows.label.to_numpy()
    )
