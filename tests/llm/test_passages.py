from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskframe.llm import jobs
from riskframe.llm.chunking import Chunker, Chunks, gear_hashes
from riskframe.llm.passages import remove_repeated_passages
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)


def extract_chunks(*texts):
    chunks = Chunks(pa.array(texts, pa.string()), 10)
    chunk_texts = [
        chunks.data[start:end].tobytes().decode()
        for start, end in pairwise(chunks.cuts)
    ]
    return [
        list(zip(chunk_texts[start:end], chunks.words[start:end]))
        for start, end in pairwise(chunks.bounds)
    ]


def deduplicate_chunks_sequentially(texts):
    """Yield each text in order, removing runs of previously seen chunks of at least ``run_words`` words."""
    seen = set()
    for chunks in extract_chunks(*texts):
        deduplicated, run, run_words = "", "", 0
        for chunk, n_words in [*chunks, ("", 0)]:
            if chunk and chunk in seen:
                run, run_words = run + chunk, run_words + n_words
            else:
                deduplicated = (
                    deduplicated + run * int(run_words < Chunker().run_words) + chunk
                )
                run = ""
                run_words = 0
            seen.add(chunk)
        yield deduplicated


@given(st.binary(max_size=100))
def test_gear_hashes_match_sequential_rolling_hash(data):
    gear_values = [int(gear_hashes(np.uint8([byte]))[0]) for byte in data]
    rolling_hash = 0
    expected = []
    for value in gear_values:
        expected.append(rolling_hash := (2 * rolling_hash + value) % 2**16)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@given(st.lists(st.none() | st.text("ab é\n中", max_size=200), min_size=1))
def test_chunking_is_lossless_and_batch_independent(texts):
    batch_chunks = extract_chunks(*texts)
    assert batch_chunks == [extract_chunks(text)[0] for text in texts]
    assert ["".join(chunk for chunk, _ in chunks) for chunks in batch_chunks] == [
        text or "" for text in texts
    ]
    assert all(n_words <= 10 for chunks in batch_chunks for _, n_words in chunks)


def test_insertion_shifts_only_nearby_chunk_boundaries():
    text = generate_text(0, 2000)
    before, after = map(
        set, extract_chunks(text, f"new {text[:5000]}inserted {text[5000:]}")
    )
    assert len(before - after) <= 6 < 300 < len(before)


def test_removes_repeats_of_fifty_word_passages_and_keeps_short_ones(spark):
    passages = [generate_text(seed, 50 if seed % 2 else 21) for seed in range(400)]
    texts = [
        f"{generate_text(1000 + n, n % 37)} {passages[n % 400]} {generate_text(2000 + n, 30)}"
        for n in range(800)
    ]
    actual = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert [actual[n].n_removed > 0 for n in range(800)] == [
        n >= 400 and n % 2 == 1 for n in range(800)
    ]
    assert [actual[n].n_repeated > 0 for n in range(800)] == [
        n % 2 == 1 for n in range(800)
    ]
    for n in range(401, 800, 2):
        ((start, end),) = actual[n].removed_spans
        assert (
            actual[n].text == texts[n][:start] + texts[n][end:]
            and actual[n].n_removed == end - start
        )


def test_handles_edge_case_rows(spark):
    text = generate_text(1, 100)
    long_text = generate_text(2, 200_000)
    ideographs = "".join(map(chr, range(0x4E00, 0x4F00)))
    rows = [
        (3, text),
        (3, text),
        (None, text),
        (4, text),
        (5, None),
        (6, ""),
        (7, f"{long_text} {long_text}"),
    ]
    rows += [(8, ideographs), (9, ideographs), (10, "la " * 50_000)]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).selectExpr("*", "'mine' AS n_chunks")
    result = remove_repeated_passages(docs_df).collect()
    actual = {row.doc_id: row.text for row in result}
    assert len(result) == len(rows) and all(
        row["row"] == "mine" and row.n_chunks >= 0 for row in result
    )
    assert [actual[doc_id] for doc_id in (3, None, 4, 5, 6, 8, 9)] == [
        text,
        "",
        "",
        None,
        "",
        ideographs,
        "",
    ]
    assert (
        actual[7].startswith(long_text)
        and len(actual[7]) < len(long_text) + 200
        and len(actual[10]) < 100
    )
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_rejects_chunk_size_too_large_for_min_passage_length():
    with pytest.raises(ValueError, match="cannot find"):
        Chunker(min_words=20)


def test_report_matches_sequential_deduplication(spark, data_dir):
    texts = [
        row.text
        for _, row in sorted(
            collect_by_id(spark.read.parquet(f"{data_dir}/documents.parquet")).items()
        )
    ]
    report = collect_by_id(jobs.deduplicated_passages(spark, data_dir))
    assert [row.text for _, row in sorted(report.items())] == list(
        deduplicate_chunks_sequentially(texts)
    )


def test_report_removes_text_from_every_document_repeating_a_fifty_word_passage(
    spark, data_dir
):
    report, seen, ids_with_repeats = (
        collect_by_id(jobs.deduplicated_passages(spark, data_dir)),
        set(),
        [],
    )
    for doc_id, doc in sorted(
        collect_by_id(spark.read.parquet(f"{data_dir}/documents.parquet")).items()
    ):
        words = doc.text.split()
        passage_hashes = {
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        }
        ids_with_repeats += [doc_id] * (not passage_hashes.isdisjoint(seen))
        seen |= passage_hashes
    assert len(ids_with_repeats) > 50 and all(
        report[doc_id].n_removed > 0 for doc_id in ids_with_repeats
    )
