import re
from itertools import combinations
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskframe.llm import jobs, minhash, prefixes
from riskframe.llm.minhash import drop_near_duplicates, near_duplicates
from riskframe.llm.shingles import SimilarityConfig
from tests.comparison import assert_same_table, run_sql
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    replace_random_words,
    generate_templated_texts,
    generate_text,
    find_connected_components,
    add_conflicting_columns,
)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def assert_equals_brute_force(spark, texts):
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    actual = collect_by_id(
        near_duplicates(add_conflicting_columns(documents(spark, texts)))
    )
    for doc_id, component in enumerate(find_connected_components(len(texts), edges)):
        assert tuple(actual[doc_id]) == (
            doc_id,
            len(shingle_sets[doc_id]),
            component,
            component == doc_id,
        )


@given(st.lists(st.none() | st.text("abA \n ", max_size=40), min_size=1))
def test_hashed_shingles_preserve_set_sizes_and_overlaps(texts):
    hashed = [
        set(values)
        for values in SimilarityConfig()
        .shingle_sets(pa.array(texts, pa.string()))
        .to_pylist()
    ]
    assert [len(hashes & hashed[0]) for hashes in hashed] == [
        len(shingles(text) & shingles(texts[0])) for text in texts
    ]
    assert list(map(len, hashed)) == [len(shingles(text)) for text in texts]


def test_edge_cases_chains_and_threshold_pairs_match_brute_force(spark):
    words = generate_text(1, 404).split()
    long_text = generate_text(2, 200_000)
    chain = [
        " ".join(generate_text(3, 400).split()[start : start + 200])
        for start in range(0, 200, 20)
    ]
    texts = [
        None,
        "",
        " \n",
        "",
        "one",
        "ONE ",
        "é",
        "É",
        "a b c d",
        "a b c d e",
        "x " * 50,
        "x " * 7,
        *chain,
    ]
    texts += [
        " ".join(words),
        " ".join(words[:304]),
        generate_text(4, 404),
        generate_text(4, 303),
        long_text,
        replace_random_words(long_text, 0, 99),
    ]
    assert_equals_brute_force(spark, texts)


@pytest.mark.usefixtures("no_broadcasts")
def test_long_posting_lists_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash, "LONG_LIST", 3)
    monkeypatch.setattr(minhash, "TEXTS_PER_BLOCK", 16)
    monkeypatch.setattr(minhash, "MAX_UNSPLIT_BLOCKS", 1)
    base = generate_text(5, 120)
    passage = generate_text(6, 80)
    texts = [replace_random_words(base, seed, 1 + seed % 5) for seed in range(150)]
    texts += [
        f"{passage} {generate_text(100 + seed // 2, 5 + seed)}" for seed in range(100)
    ]
    texts += [" ".join(base.split()[:size]) for size in range(30, 120, 9)]
    assert_equals_brute_force(spark, texts)


def test_candidate_count_is_linear_with_large_cluster_and_shared_passage(
    spark, monkeypatch
):
    candidate_counts = []
    original_join = minhash.skew_safe_join

    def count_candidates(left_df, *args, **kwargs):
        if "partners" in left_df.columns:
            candidate_counts.append(
                left_df.selectExpr("coalesce(sum(size(partners)), 0)").first()[0]
            )
        return original_join(left_df, *args, **kwargs)

    monkeypatch.setattr(minhash, "skew_safe_join", count_candidates)
    base = generate_text(7, 150)
    passage = generate_text(8, 100)
    texts = [replace_random_words(base, seed, 1) for seed in range(1500)]
    texts += [f"{generate_text(seed, 50)} {passage}" for seed in range(10, 3010)]
    result_df = near_duplicates(documents(spark, texts))
    assert result_df.where("component_id != IF(doc_id < 1500, 0, doc_id)").count() == 0
    assert sum(candidate_counts) < 2 * len(texts)


def test_shared_passage_does_not_trigger_cross_cluster_comparisons(spark, monkeypatch):
    compare_spy = Mock(wraps=minhash._compare)
    monkeypatch.setattr(minhash, "_compare", compare_spy)
    originals = [
        f"{generate_text(seed, 100)} {generate_text(-1 - seed % 2, 30 + 90 * (seed % 2))}"
        for seed in range(1000)
    ]
    result_df = near_duplicates(
        documents(spark, [*originals, *(f"{text} more" for text in originals)])
    )
    assert result_df.where("component_id != doc_id % 1000").count() == 0
    assert compare_spy.call_count == 2 and compare_spy.call_args.args[0].isEmpty()


@pytest.mark.parametrize("depth", [1, 5])
def test_split_posting_lists_of_templated_texts_match_brute_force(
    spark, monkeypatch, depth
):
    monkeypatch.setattr(minhash, "LONG_LIST", 1)
    monkeypatch.setattr(minhash, "TEXTS_PER_BLOCK", 64)
    monkeypatch.setattr(minhash, "MAX_UNSPLIT_BLOCKS", 1)
    monkeypatch.setattr(prefixes, "SHORT_LIST", 12)
    monkeypatch.setattr(prefixes, "MAX_DEPTH", depth)
    texts = [*generate_templated_texts(250, 4), *generate_templated_texts(250, 30)]
    variants = [
        replace_random_words(text, seed, 1 + seed % 7)
        for seed, text in enumerate(texts[::9])
    ]
    truncated = [
        " ".join(text.split()[: 148 + seed % 6])
        for seed, text in enumerate(texts[::23])
    ]
    assert_equals_brute_force(spark, texts + variants + truncated)


def test_templated_texts_are_pruned_to_near_duplicates_before_final_comparison(
    spark, monkeypatch
):
    tiling_spy = Mock(wraps=minhash.deal_into_tiles)
    monkeypatch.setattr(minhash, "deal_into_tiles", tiling_spy)
    texts = generate_templated_texts(4000, 25)
    result_df = near_duplicates(
        documents(spark, [*texts, *(f"{text} regards" for text in texts[:50])])
    )
    assert result_df.where("component_id != doc_id % 4000").count() == 0
    assert 0 < tiling_spy(*tiling_spy.call_args.args).count() < len(texts)


def test_posting_lists_with_few_blocks_are_not_split(spark, monkeypatch):
    shortlist_spy = Mock(wraps=minhash.shortlist)
    monkeypatch.setattr(minhash, "shortlist", shortlist_spy)
    monkeypatch.setattr(minhash, "TEXTS_PER_BLOCK", 64)
    texts = generate_templated_texts(200, 30)
    assert_equals_brute_force(
        spark, [*texts, *(replace_random_words(text, 0, 2) for text in texts[::9])]
    )
    shortlist_spy.assert_not_called()


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    first = generate_text(1, 100)
    second = generate_text(2, 100)
    third = generate_text(3, 100)
    rows = [
        (5, first),
        (5, first),
        (None, first),
        (9, replace_random_words(first, 0, 1)),
        (5, second),
        (None, third),
        (None, third),
    ]
    docs_df = add_conflicting_columns(
        spark.createDataFrame([*rows, (7, None), (7, None), (8, "")], DOCUMENT_SCHEMA)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(5, first), (5, second), (None, third), (7, None), (7, None), (8, "")]
    assert sorted(
        map(repr, (tuple(row[:2]) for row in deduplicated_df.collect()))
    ) == sorted(map(repr, expected))
    actual = map(
        tuple,
        near_duplicates(docs_df).where("n_shingles > 0").drop("n_shingles").collect(),
    )
    expected = (
        [(5, 5, True)] * 3
        + [(None, 5, False), (9, 5, False)]
        + [(None, None, True)] * 2
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.usefixtures("no_broadcasts")
def test_deduplicates_input_skewed_by_identical_rows(spark):
    expected = [(seed, generate_text(seed, 30)) for seed in range(200)]
    rows = [
        *expected,
        *[expected[0]] * 100,
        *[(300, expected[1][1])] * 2,
        (301, f"{expected[2][1]} more"),
    ]
    assert (
        sorted(
            map(
                tuple,
                drop_near_duplicates(
                    spark.createDataFrame(rows, DOCUMENT_SCHEMA)
                ).collect(),
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="sketch_size"):
        SimilarityConfig(threshold=0.2)


def test_report_matches_reference_sql(spark, data_dir):
    expected = run_sql(jobs.NEAR_DUPLICATES_SQL, data_dir)
    assert_same_table(
        jobs.near_duplicate_documents(spark, data_dir).toArrow(), expected
    )
