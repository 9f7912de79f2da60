import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from riskframe.llm import jobs
from riskframe.llm.bpe import Tokenizer
from tests.llm.builders import (
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)

WHITESPACE_CHARS = " \n\t\x1c\x85\xa0\u2028\u3000"
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"aA1'sdé中😀.", *WHITESPACE_CHARS, "'ll", "  ", "<|endoftext|>", " the"]
)
ASSIGNED_UNICODE_CHARS = st.characters(exclude_categories=["Cn", "Cs"])


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return make_reference_encoder(tokenizer)


def make_reference_encoder(tokenizer):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(EDGE_CASE_FRAGMENTS).map("".join)
        | st.text(ASSIGNED_UNICODE_CHARS),
        min_size=1,
    )
)
def test_encode_batch_matches_tiktoken_and_round_trips(tokenizer, expected_ids, texts):
    ids = tokenizer.encode_batch(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert tokenizer.decode_batch(ids).to_pylist() == [
        (text or "").encode() for text in texts
    ]


def test_encodes_varying_piece_lengths_with_tied_ranks(tokenizer, expected_ids):
    rng = random.Random(0)
    sizes = [*range(1, 70), 255, 256, 257, 1023, 1024, 1025, 5000]
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for size in sizes
        for alphabet in ("a", "ab", "etaoins", "=-", "01")
    ]
    assert tokenizer.encode_batch(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_supports_custom_vocabulary_and_pattern():
    custom_tokenizer = Tokenizer.load(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken",
        pattern=r"\S+\s*|\s+",
    )
    texts = [generate_text(0, 300), "Привет,  мир! こんにちは 世界\n"]
    assert custom_tokenizer.encode_batch(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(custom_tokenizer), texts)
    )


def test_udfs_handle_edge_cases_and_long_texts(spark, tokenizer, expected_ids):
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "\0",
        generate_text(1, 300_000),
        "x" * 100_000,
    ]
    docs = add_conflicting_columns(documents(spark, texts)).withColumn(
        "ids", tokenizer.encode(col("text"))
    )
    docs = docs.withColumns(
        {
            "decoded": tokenizer.decode(col("ids")),
            "both": tokenizer.round_trip(col("text")),
        }
    )
    for row in docs.collect():
        assert (
            (row.ids, row.decoded)
            == row.both
            == (expected_ids(row.text), (row.text or "").encode())
        )
    assert documents(spark, []).select(tokenizer.encode(col("text"))).collect() == []


def test_unknown_ids_decode_to_null(tokenizer):
    ids = pa.array(
        [[64], None, [], [64, 50_256], [-1], [None], [65]], pa.list_(pa.int32())
    )
    assert tokenizer.decode_batch(ids).to_pylist() == [
        b"a",
        b"",
        b"",
        None,
        None,
        None,
        b"b",
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        Tokenizer({b"a": 0})


def test_token_report_digests_match_tiktoken(spark, data_dir, expected_ids):
    report = collect_by_id(jobs.token_report(spark, data_dir))
    for doc_id, row in collect_by_id(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).items():
        ids = expected_ids(row.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row.text)
        )
        assert tuple(report[doc_id]) == (doc_id, len(ids), *digests)
