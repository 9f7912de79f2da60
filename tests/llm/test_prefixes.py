import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from riskframe.llm import prefixes

SHINGLE_SET_SCHEMA = "node bigint, clique bigint, shingles array<bigint>"


def generate_random_sets(count):
    """Generate variable-size shingle sets from a shared template and eight optional fields with three variants each."""
    rng = random.Random(1)

    def generate_hashes(size):
        return [rng.getrandbits(64) - 2**63 for _ in range(size)]

    template = generate_hashes(12)
    fields = [
        [[], *(generate_hashes(rng.randint(1, 5)) for _ in range(3))] for _ in range(8)
    ]
    return [
        {*template, *(value for variants in fields for value in rng.choice(variants))}
        for _ in range(count)
    ]


@pytest.mark.parametrize(("max_paths", "settles_all"), [(1000, True), (10, False)])
def test_short_posting_lists_cover_all_edges_between_resolved_cliques(
    spark, monkeypatch, max_paths, settles_all
):
    monkeypatch.setattr(prefixes, "SHORT_LIST", 16)
    monkeypatch.setattr(prefixes, "MAX_PATHS", max_paths)
    sets = generate_random_sets(400)
    df = spark.createDataFrame(
        [(node, node // 2, sorted(values)) for node, values in enumerate(sets)],
        SHINGLE_SET_SCHEMA,
    )
    postings, resolved = (
        result_df.collect() for result_df in prefixes.shortlist(df, (3, 4))
    )
    assert resolved and (len(resolved) == 200) == settles_all
    assert max(Counter(posting.value for posting in postings).values()) <= 16
    overlap_bounds, n_edges = defaultdict(dict), 0
    for value, node, max_overlap in postings:
        overlap_bounds[node][value] = max_overlap
    for u, v in combinations(
        [2 * row.clique + offset for row in resolved for offset in (0, 1)], 2
    ):
        overlap = len(sets[u] & sets[v])
        if u // 2 != v // 2 and 4 * overlap >= 3 * len(sets[u] | sets[v]):
            n_edges += 1
            assert any(
                min(bound, overlap_bounds[v].get(value, 0)) >= overlap
                for value, bound in overlap_bounds[u].items()
            )
    assert n_edges


@pytest.mark.parametrize("rows", [[], [(0, 0, [1, 2]), (1, 1, [3, 4]), (2, 1, [3, 4])]])
def test_disjoint_cliques_are_resolved_without_postings(spark, rows):
    postings_df, resolved_df = prefixes.shortlist(
        spark.createDataFrame(rows, SHINGLE_SET_SCHEMA), (3, 4)
    )
    assert postings_df.isEmpty()
    assert sorted(row.clique for row in resolved_df.collect()) == sorted(
        {clique for _, clique, _ in rows}
    )
