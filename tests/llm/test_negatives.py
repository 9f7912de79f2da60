import math

import numpy as np
import pytest

from riskframe.llm import negatives
from riskframe.llm.anchor_tree import rescore_along_tree, spanning_tree
from riskframe.llm.negatives import mine_hard_negatives
from tests.builders import INF, NAN
from tests.llm.builders import add_conflicting_columns
from tests.plans import get_query_plan

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_clustered_embeddings(n_rows, seed=0, noise=0.05):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(12, 16))[
        rng.integers(12, size=n_rows)
    ] + noise * rng.normal(size=(n_rows, 16))


def brute_force_triplets(rows, anchor_ids):
    points = {
        key: ([math.floor(256 * x) for x in vector], label)
        for key, vector, label in rows
    }
    triplets = []
    for anchor in anchor_ids:
        scores = {
            key: sum(a * b for a, b in zip(points[anchor][0], point))
            for key, (point, _) in points.items()
        }
        ranked = sorted(points.keys() - {anchor}, key=lambda key: (-scores[key], key))
        negative_ids = [key for key in ranked if points[key][1] != points[anchor][1]]
        for positive in [key for key in ranked if points[key][1] == points[anchor][1]][
            :5
        ]:
            hard_ids = [
                key
                for key in negative_ids
                if 50 * scores[positive] <= 100 * scores[key] <= 95 * scores[positive]
            ]
            triplets += [
                (anchor, positive, rank, key, scores[positive], scores[key])
                for rank, key in enumerate(hard_ids[:3], 1)
            ]
    return sorted(triplets)


def test_spanning_tree_is_minimal_and_topologically_ordered():
    points = np.floor(100 * generate_clustered_embeddings(60, noise=0.5))
    tree = spanning_tree(points)
    assert (
        sorted(tree.order) == list(range(60)) and (tree.parents < np.arange(60)).all()
    )
    components, mst_weight = list(range(60)), 0
    for distance, u, v in sorted(
        (math.dist(points[a], points[b]), a, b) for a in range(60) for b in range(a)
    ):
        if components[u] != components[v]:
            components = [
                components[u] if component == components[v] else component
                for component in components
            ]
            mst_weight += distance
    assert tree.edges.sum() == pytest.approx(mst_weight)


def test_bounds_prune_most_candidates_for_clustered_anchors_with_full_recall():
    points = np.floor(256 * generate_clustered_embeddings(5000)).astype(np.int64)
    tree = spanning_tree(points[:500])
    anchors, n_rescored = points[tree.order], 0
    windows = np.outer((anchors * anchors).sum(axis=1), [0.5, 0.95])
    for anchor, (low, high), (indices, scores) in zip(
        anchors,
        windows,
        rescore_along_tree(anchors, tree.parents, tree.edges, windows, points),
        strict=True,
    ):
        exact = points @ anchor
        assert (scores == exact[indices]).all() and set(
            np.flatnonzero((exact >= low) & (exact <= high))
        ) <= set(indices)
        n_rescored += len(indices)
    assert n_rescored < 0.35 * 500 * 5000


@pytest.mark.parametrize(
    "spread",
    [0.002, 1, 100, 10**6],
    ids=["ties", "single", "double", "integer precision"],
)
def test_mining_across_many_tiles_matches_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(negatives, "MAX_BLOCK_VALUES", 16 * 150)
    points = spread * generate_clustered_embeddings(600, noise=0.4)
    points[::3] = points[0]
    rows = [(key, point.tolist(), min(key % 7, 3)) for key, point in enumerate(points)]
    df = spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    triplets_df = mine_hard_negatives(
        df.where("vec_id % 10 = 0"), df, anchors_per_block=25
    )
    expected = brute_force_triplets(rows, range(0, 600, 10))
    assert len(expected) > 500 and sorted(map(tuple, triplets_df.collect())) == expected
    assert "Cartesian" not in get_query_plan(
        triplets_df
    ) and "NestedLoop" not in get_query_plan(triplets_df)


def test_score_window_bounds_are_inclusive(spark):
    scores = [100, 96, 95, 50, 49, -100, -70]
    rows = [
        (key, [score / 256], "same" if abs(score) == 100 else "other")
        for key, score in enumerate(scores)
    ]
    schema = "vec_id int, embedding array<float>, label string"
    anchors_df = spark.createDataFrame(
        [(9, [1 / 256], "same"), (8, [1.0], "alone")], schema
    )
    triplets_df = mine_hard_negatives(anchors_df, spark.createDataFrame(rows, schema))
    assert sorted(triplets_df.collect()) == [
        (9, 0, 1, 2, 100, 95),
        (9, 0, 2, 3, 100, 50),
    ]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (key, point.tolist(), key % 2)
        for key, point in enumerate(generate_clustered_embeddings(40, noise=1))
    ]
    valid_rows += [
        (40, [0.0] * 16, 0),
        (41, [], 1),
        (42, [2.0, 1.0], 0),
        (43, [0.5] * 5000, 1),
    ]
    invalid_rows = [
        (50, None, 0),
        (51, [1.0, None], 0),
        (52, [NAN], 0),
        (53, [INF], 1),
        (54, [1e300], 1),
    ]
    invalid_rows += [(55, [1.0], None), (None, [1.0], 0)]
    df = add_conflicting_columns(
        spark.createDataFrame(
            [*valid_rows, *valid_rows, *invalid_rows], EMBEDDING_SCHEMA
        )
    )
    assert sorted(
        map(tuple, mine_hard_negatives(df, df).collect())
    ) == brute_force_triplets(valid_rows, range(44))
    for anchors_df, candidates_df in (df, df.limit(0)), (df.limit(0), df):
        assert mine_hard_negatives(anchors_df, candidates_df).collect() == []
    with pytest.raises(ValueError, match="window"):
        mine_hard_negatives(df, df, window=(0.9, 0.5))
