import hashlib
import random
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import jobs
from riskframe.llm.periodic import RunSearch, find_runs
from riskframe.llm.squares import ColouredPaths, find_maximal_runs
from riskframe.llm.texts import WHITE_SPACE, Words
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.plans import get_query_plan

PERIODIC_TEXTS = st.lists(
    st.tuples(st.text("abA", min_size=1, max_size=5), st.integers(1, 7)), max_size=5
).map(lambda parts: "".join(unit * repeats for unit, repeats in parts))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_periodic_runs(words, min_words=6, min_periods=4):
    """Return (start, length, period) runs, trying periods in ascending order so each run gets its smallest."""
    periods = {}
    for period in range(1, len(words) // min_periods + 1):
        match_mask = bytes(
            first == second for first, second in zip(words, words[period:])
        )
        for match in re.finditer(b"\1+", match_mask):
            if len(match[0]) + period >= max(min_words, min_periods * period):
                periods.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(words, runs):
    dropped = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(word for index, word in enumerate(words) if index not in dropped)


def brute_force_report(words):
    runs = brute_force_periodic_runs(words)
    top_run = max(runs, key=lambda run: run[1] / run[2], default=None)
    texts = "".join("{},{},{}\n".format(*run) for run in runs), collapse_runs(
        words, runs
    )
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        len(runs),
        *top_run_fields,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def test_recolour_segments_match_naive_traversal():
    rng = random.Random(0)
    parents = [
        0,
        0,
        *(rng.randint(max(1, node - 4), node - 1) for node in range(2, 300)),
    ]
    paths, colours = ColouredPaths(parents), [0] * 300
    for colour in range(1, 2000):
        start = node = rng.randint(1, 299)
        deepest_by_colour = {}
        while node:
            deepest_by_colour.setdefault(colours[node], node)
            colours[node], node = colour, parents[node]
        segments = [
            (old_colour, node)
            for node, old_colour in paths.recolour(start, colour)
            if old_colour
        ]
        assert segments == [
            (old_colour, node)
            for old_colour, node in deepest_by_colour.items()
            if old_colour
        ]


@given(st.one_of(st.text("ab", max_size=60), PERIODIC_TEXTS))
def test_automaton_finds_all_runs_with_at_least_two_periods(letters):
    assert find_maximal_runs(letters.encode()) == brute_force_periodic_runs(
        letters, 2, 2
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(PERIODIC_TEXTS, min_size=1, max_size=4),
    st.integers(3, 8),
    st.integers(2, 5),
)
def test_splitting_at_rare_trigrams_preserves_all_runs(
    sequences, min_words, min_periods
):
    actual = RunSearch(min_words, min_periods).apply(
        pa.array([" ".join(letters) for letters in sequences])
    )
    for letters, row in zip(sequences, actual.to_pylist(), strict=True):
        runs = brute_force_periodic_runs(letters, min_words, min_periods)
        assert [tuple(run.values()) for run in row["runs"]] == runs
        assert row["collapsed"].decode() == collapse_runs(letters, runs)


def test_prefilter_skips_non_repetitive_text():
    words = Words(
        pa.array(
            [f"{generate_text(1, 5000)} {'on and on ' * 10}{generate_text(2, 5000)}"]
        ),
        WHITE_SPACE,
    )
    ((start, end),) = RunSearch(6, 4).repetitive_stretches(words)
    assert 4995 < start <= 5000 and 5030 <= end < 5035


def test_highly_repetitive_sequences_take_near_linear_time():
    previous, fibonacci = b"a", b"ab"
    while len(fibonacci) < 50_000:
        previous, fibonacci = fibonacci, fibonacci + previous
    start_time = time.process_time()
    assert find_maximal_runs(b"a" * 100_000 + b"b" + b"a" * 100_000) == [
        (0, 100_000, 1),
        (100_001, 100_000, 1),
    ]
    assert len(find_maximal_runs(fibonacci)) == 2 * (len(fibonacci) - len(previous)) - 3
    assert time.process_time() - start_time < 20


def test_handles_nested_runs_letter_case_and_whitespace(spark):
    texts = [
        "x " + ("a a a a a a b " * 4) + "y",
        "go Go go GO go Go",
        "é\té\né\vé\fé\ré\xa0é é",
        "ha " * 5,
    ]
    actual = collect_by_id(find_runs(documents(spark, texts)))
    assert actual[0].runs == [(1, 6, 1), (1, 28, 7), (8, 6, 1), (15, 6, 1), (22, 6, 1)]
    assert [actual[doc_id].collapsed for doc_id in range(4)] == [
        "x a b y",
        texts[1],
        "é é é é é é\xa0é é",
        "ha ha ha ha ha",
    ]


def test_handles_edge_case_rows(spark):
    passage = generate_text(3, 20_000)
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (None, "no " * 9),
        (4, f"start {f'{passage} ' * 5}end"),
    ]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows + rows, DOCUMENT_SCHEMA)
    ).selectExpr("*", "1 AS runs")
    result_df = find_runs(docs_df)
    assert "Exchange" not in get_query_plan(result_df)
    actual = [
        (row.doc_id, *row.runs, row.collapsed, row.found) for row in result_df.collect()
    ]
    assert len(actual) == 10 and set(actual) == {
        *((doc_id, "", "mine") for doc_id in range(3)),
        (None, (0, 9, 1), "no", "mine"),
        (4, (1, 100_000, 20_000), f"start {passage} end", "mine"),
    }
    assert find_runs(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="min_periods"):
        find_runs(docs_df, min_periods=1)


def test_report_matches_brute_force(spark, small_data_dir):
    texts = [
        row.text
        for row in spark.read.parquet(f"{small_data_dir}/documents.parquet").collect()
    ]
    texts += [None, "a b " * 6 + "c " * 6, "c " * 6 + "a b " * 6 + "a"]
    report = collect_by_id(jobs.periodic_run_report(documents(spark, texts)))
    assert [report[doc_id][1:] for doc_id in range(len(texts))] == [
        brute_force_report(split_words(text)) for text in texts
    ]
