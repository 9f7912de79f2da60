import re
import time
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import jobs, suffix_automaton
from riskframe.llm.decontamination import Benchmark
from riskframe.llm.suffix_automaton import SuffixAutomaton, scan
from tests.comparison import assert_same_table, run_sql
from tests.llm.builders import (
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.plans import get_query_plan

WORDS = st.sampled_from(["a", "B", "b,", "é", "c"])
TEXTS = st.lists(st.none() | st.lists(WORDS, max_size=14).map(" ".join), max_size=6)
QUESTION = generate_text(1, 30)


def words_of(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def extract_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def brute_force_contamination(text, items, window):
    words = words_of(text)
    matched_positions = set()
    matched_item_ids = set()
    longest_match = 0
    for item_id, item in enumerate(map(words_of, items)):
        n = min(window, len(item))
        for start, ngram in enumerate(extract_ngrams(words, n) if item else []):
            if ngram in extract_ngrams(item, n):
                matched_positions.update(range(start, start + n))
                matched_item_ids.add(str(item_id))
        while set(extract_ngrams(words, longest_match + 1)) & set(
            extract_ngrams(item, longest_match + 1)
        ):
            longest_match += 1
    return len(words), matched_positions, matched_item_ids, longest_match


def benchmark(spark, rows, **options):
    return Benchmark(
        add_conflicting_columns(
            spark.createDataFrame(rows, "item_id bigint, text string")
        ),
        **options,
    )


@settings(max_examples=500, deadline=None)
@given(
    TEXTS, TEXTS.filter(len), st.integers(1, 5), st.integers(1, 4), st.integers(0, 6)
)
def test_automaton_matches_brute_force(
    items, texts, window, min_parallel_segments, split_index
):
    ids = pa.array(map(str, range(len(items))), pa.string())
    shards = slice(split_index), slice(split_index, None)
    automata = [
        SuffixAutomaton(ids[shard], pa.array(items[shard], pa.string()), window)
        for shard in shards
    ]
    with patch.object(
        suffix_automaton, "MIN_PARALLEL_STRETCHES", min_parallel_segments
    ):
        results = scan(automata, pa.array(texts, pa.string()))
    for text, result in zip(texts, results.to_pylist()):
        matched_positions = {
            index
            for span in result["word_spans"]
            for index in range(span["start"], span["end"])
        }
        expected = brute_force_contamination(text, items, window)
        assert (
            result["n_words"],
            matched_positions,
            set(result["item_ids"]),
            result["longest_match"],
        ) == expected
        assert sum(
            len(words_of(text[span["start"] : span["end"]])) for span in result["spans"]
        ) == len(matched_positions)


@pytest.mark.parametrize("automaton_bytes", [2**20, 150])
def test_find_handles_edge_cases_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    words = QUESTION.split()
    items = [
        (10, QUESTION),
        (10, QUESTION),
        (9, " ".join(words[5:20])),
        (None, "No id"),
        (3, None),
        (4, "?!"),
    ]
    texts = [
        None,
        "",
        " ".join(words[:9]),
        f"😀 {', '.join(words[:10])}.",
        "no ID",
        f"{generate_text(2, 300_000)} {QUESTION}",
    ]
    docs = add_conflicting_columns(documents(spark, texts))
    result = benchmark(spark, items, automaton_bytes=automaton_bytes).find(
        docs.union(docs)
    )
    rows = collect_by_id(result)
    assert result.count() == 2 * len(texts) and rows[0]["row"] == "mine"
    assert [
        (rows[i].n_words, rows[i].n_hit, rows[i].longest_match, rows[i].item_ids)
        for i in range(6)
    ] == [
        (0, 0, 0, []),
        (0, 0, 0, []),
        (9, 0, 9, []),
        (11, 10, 10, ["10"]),
        (2, 2, 2, []),
        (300_030, 30, 30, ["10", "9"]),
    ]
    assert list(map(tuple, rows[3].spans)) == [(2, len(texts[3]) - 1)]


@pytest.mark.parametrize("automaton_bytes", [2**20, 150])
def test_removes_matched_spans_and_drops_heavily_contaminated_documents(
    spark, automaton_bytes
):
    prefix = generate_text(3, 40)
    suffix = generate_text(4, 40)
    texts = [
        prefix,
        None,
        "",
        f"{prefix} ({QUESTION}) {suffix}",
        f"See {QUESTION}",
        f"{prefix} short short item item",
    ]
    docs = add_conflicting_columns(documents(spark, texts))
    cleaned = benchmark(
        spark, [(0, QUESTION), (1, "short item")], automaton_bytes=automaton_bytes
    ).remove(docs)
    assert cleaned.dtypes == docs.dtypes
    expected = {0: prefix, 1: None, 2: "", 3: f"{prefix} () {suffix}"}
    assert {key: row.text for key, row in collect_by_id(cleaned).items()} == expected


def test_scans_long_match_in_linear_time():
    automaton = SuffixAutomaton(pa.array(["zeros"]), pa.array(["0 0"]), 10)
    start_time = time.process_time()
    (result,) = scan([automaton], pa.array(["0 " * 200_000])).to_pylist()
    assert (
        result["word_spans"] == [{"start": 0, "end": 200_000}]
        and time.process_time() - start_time < 2
    )


def test_multiple_automata_share_one_corpus_scan(spark, data_dir):
    docs, items = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    cleaned = Benchmark(items, automaton_bytes=3000).remove(docs)
    assert re.findall(
        r"Scan \w+|Exchange|ArrowEvalPython", get_query_plan(cleaned)
    ) == ["ArrowEvalPython", "Scan parquet"]
    assert_same_table(cleaned.toArrow(), Benchmark(items).remove(docs).toArrow())


def test_empty_tables(spark):
    assert benchmark(spark, [(0, QUESTION)]).find(documents(spark, [])).collect() == []
    assert benchmark(spark, []).find(documents(spark, [QUESTION])).first().n_hit == 0


def test_contamination_report_matches_reference_sql(spark, data_dir):
    assert_same_table(
        jobs.contamination_report(spark, data_dir).toArrow(),
        run_sql(jobs.CONTAMINATION_SQL, data_dir),
    )
