"""Test hash tables, tokenization, spans, tiling and connected components against reference implementations."""

import random
import re
from collections import Counter
from itertools import accumulate, combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from riskframe.llm import components, frames
from riskframe.llm.arrays import PairHashTable
from riskframe.llm.frames import attach, pack, unpack, url_host, url_section
from riskframe.llm.spans import merge_overlaps, replace_spans, running
from riskframe.llm.texts import NOT_ALPHANUMERIC, Words, portions
from riskframe.llm.tiles import TILE_KEYS, deal_into_tiles, map_groups, tile_pairs
from tests.llm.builders import find_connected_components

SMALL_NUMBERS = st.integers(0, 40) | st.integers(0, 2**31 - 1)
PAIRS = st.tuples(SMALL_NUMBERS, SMALL_NUMBERS)


@given(st.dictionaries(PAIRS, SMALL_NUMBERS), st.lists(PAIRS))
def test_pair_hash_table_matches_dict(entries, extra_keys):
    table = PairHashTable(
        *np.array([(*pair, value) for pair, value in entries.items()], int)
        .reshape(-1, 3)
        .T,
        missing=-1,
    )
    keys = [*entries, *extra_keys]
    assert table.get(*np.array(keys, int).reshape(-1, 2).T).tolist() == [
        entries.get(pair, -1) for pair in keys
    ]


@given(st.lists(st.none() | st.text("aZ9 é\n_😀"), min_size=2))
def test_tokenization_matches_regex_on_sliced_batch(texts):
    words = Words(pa.array(texts, pa.string())[1:], NOT_ALPHANUMERIC)
    expected = [
        re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        for text in texts[1:]
    ]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.vocabulary.take(words.ids).to_pylist() == sum(expected, [])


def test_batches_respect_byte_limit_except_for_oversized_rows():
    texts = pa.array(["x" * size for size in [10, 5000, *[100] * 50]])
    batches = list(portions(texts, 1000))
    assert pa.concat_arrays(batches) == texts
    assert all(batch.nbytes <= 1000 or len(batch) == 1 for batch in batches)


def test_running_totals_of_any_length(spark):
    rows = [
        (list(range(1, size + 1)),) for size in (0, 1, 2, 3, 4, 5, 8, 9, 64, 65, 1000)
    ]
    actual = (
        spark.createDataFrame(rows, "terms array<int>")
        .selectExpr("terms", running("terms", "{} + {}"))
        .collect()
    )
    assert all(totals == list(accumulate(terms)) for terms, totals in actual)


def test_overlapping_spans_are_replaced_once_by_code_point(spark):
    rows = [
        ("😀ab\ufeffcdé!", [(1, 3), (2, 3), (4, 6), (6, 7)]),
        ("same", []),
        (None, []),
        ("all", [(0, 3)]),
    ]
    df = spark.createDataFrame(
        rows, "text string, spans array<struct<start: int, end: int>>"
    )
    replaced_df = df.selectExpr(
        replace_spans("text", merge_overlaps("spans"), "'<' || span.start || '>'")
    )
    assert [row[0] for row in replaced_df.collect()] == [
        "😀<1>\ufeff<4><6>!",
        "same",
        None,
        "<0>",
    ]


def test_pack_round_trip_preserves_special_and_duplicate_column_names(spark):
    df = spark.sql("SELECT 1, 2, 3, 4, 5").toDF("row", "x.y", "x.y", "OUT", "c0")
    restored_df = unpack(pack(df, out=lit(9)), "out")
    assert restored_df.columns == ["row", "x.y", "x.y", "c0", "out"]
    assert tuple(restored_df.first()) == (1, 2, 3, 5, 9)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_sparse_lookup_matches_null_safe_join_and_shuffles_few_rows(
    spark, monkeypatch, how
):
    join_spy = Mock(wraps=frames.skew_safe_join)
    monkeypatch.setattr(frames, "skew_safe_join", join_spy)
    monkeypatch.setattr(frames, "FILTER_WORDS", 10)
    df = spark.range(10_000).selectExpr("id", "nullif(id % 5000, 0) AS key")
    lookup_df = spark.range(100).selectExpr(
        "nullif(id * 50, 0) AS key", "struct(id) AS found"
    )
    expected_df = df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), how).drop(
        lookup_df.key
    )
    assert Counter(
        attach(df, lookup_df, ["key"], how, sparse=True).collect()
    ) == Counter(expected_df.collect())
    assert 200 < join_spy.call_args.args[0].count() < 1500


def test_extracts_host_and_section_from_edge_case_urls(spark):
    expected = {
        "https://User@WWW.Example.org:8080/en/1?x=/y/": ("www.example.org", "en"),
        "//example.org/page.html": ("example.org", ""),
        "http://[::1]/a/b": ("[::1]", "a"),
        "no url": (None, ""),
        None: (None, None),
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    actual = urls_df.select(
        "url", url_host(col("url")), url_section(col("url"))
    ).collect()
    assert {url: (host, section) for url, host, section in actual} == expected


def test_tiles_are_bounded_and_cover_each_cross_clique_pair_once(spark):
    def list_pairs(tile):
        left, right, pair_mask = tile_pairs(tile)
        yield from (
            sorted(tile["node"][[left[i], right[j]]])
            for i, j in zip(*np.nonzero(pair_mask))
        )

    members = [(0, node, -1 if node < 600 else node // 2) for node in range(630)]
    members += [(1, node, node) for node in range(700, 705)] + [
        (2, node, -1) for node in range(800, 900)
    ]
    tiles_df = deal_into_tiles(
        spark.createDataFrame(members, "bucket long, node long, clique long"),
        ["bucket"],
        20,
    )
    actual = map_groups(
        tiles_df, ["bucket", *TILE_KEYS], list_pairs, "first long, second long"
    ).collect()
    expected = [
        (a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and a[2] != b[2]
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert (
        max(
            row["count"]
            for row in tiles_df.groupBy("bucket", *TILE_KEYS).count().collect()
        )
        < 70
    )
    assert tiles_df.count() < 4 * len(members)


def test_connected_components_of_chains_stars_and_random_edges_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 150)
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(400)] + [
        (900, leaf) for leaf in range(500, 900)
    ]
    edges += [
        (rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(260)
    ]
    actual = dict(
        components.connected_components(
            spark.createDataFrame(edges, "source long, target long")
        ).collect()
    )
    expected = find_connected_components(1500, edges)
    assert actual.keys() == {node for edge in edges for node in edge}
    assert all(
        expected[component] == expected[node] for node, component in actual.items()
    )
    assert len(set(actual.values())) == len({expected[node] for node in actual})
