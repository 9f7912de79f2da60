import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import jobs
from riskframe.llm.compression import CompressionDictionary, extract_windows
from riskframe.llm.toxicity import ToxicityModel
from tests.builders import auc
from tests.llm.builders import (
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)

EXAMPLE_SCHEMA = "text string, toxic int"
# Insults made up for the tests.
INSULTS = ["grok", "snivelwort", "blätherpox"]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (f"{generate_text(seed, 60)} {INSULTS[seed % 3]} {generate_text(-seed, 20)}", 1)
        for seed in range(1, 61)
    ]
    rows += [(generate_text(seed, 80), 0) for seed in range(100, 500)]
    rows += [(f"{generate_text(999, 40)} harmless {INSULTS[0]}", 1)] * 200 + [
        (None, 0),
        ("harmless", None),
        ("harmless", 7),
    ]
    return ToxicityModel.fit(
        add_conflicting_columns(spark.createDataFrame(rows, EXAMPLE_SCHEMA))
    )


def test_windows_do_not_cross_document_boundaries():
    doc_indices, window_indices, windows = extract_windows(
        pa.array(["Ä b, «ä»", None, "c"]), 2
    )
    actual = {
        (doc_idx, windows[window_idx].as_py().decode())
        for doc_idx, window_idx in zip(doc_indices, window_indices)
    }
    assert actual == {(0, "ä"), (0, "b"), (0, "ä b"), (0, "b ä"), (2, "c")}


def test_dictionary_improves_compression_of_training_words():
    trained = CompressionDictionary.train([b"snivelwort", b"grok"])
    empty = CompressionDictionary.train([])
    seen_len, unseen_len = trained.lengths([b"snivelwort", b"wholesomely"])
    assert seen_len <= trained.floor + 1 < unseen_len
    assert seen_len < empty.lengths([b"snivelwort"])[0]


def test_detects_single_toxic_word_at_any_position(spark, model):
    long_text = generate_text(1000, 200_000)
    clean = [
        None,
        "",
        "?!",
        generate_text(1001, 80),
        generate_text(1001, 80),
        "Quite harmless.",
        long_text,
        "x" * 100_000,
    ]
    toxic = [
        f"{generate_text(1002, 80)} GROK!",
        "“Blätherpox”",
        f"{long_text} snivelwort grok blätherpox",
    ]
    docs_df = add_conflicting_columns(documents(spark, clean + toxic))
    scores = [
        row.score for _, row in sorted(collect_by_id(model.score(docs_df)).items())
    ]
    assert [score >= 0.5 for score in scores] == [False] * len(clean) + [True] * len(
        toxic
    )
    assert scores[:3] == [0, 0, 0] and scores[3] == scores[4] and max(scores) <= 1
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes and sorted(
        collect_by_id(filtered_df)
    ) == list(range(len(clean)))


def test_multiword_windows_detect_toxic_phrases_of_benign_words(spark):
    rows = [
        (f"{generate_text(seed, 30)} boiled {generate_text(-seed, 30)} turnip", 0)
        for seed in range(1, 200)
    ]
    rows += [
        (f"{generate_text(seed, 30)} boiled turnip {generate_text(-seed, 30)}", 1)
        for seed in range(200, 240)
    ]
    phrase_model = ToxicityModel.fit(
        spark.createDataFrame(rows, EXAMPLE_SCHEMA), window_words=2
    )
    scored = collect_by_id(
        phrase_model.score(
            documents(
                spark,
                [
                    f"{generate_text(0, 60)} boiled turnip",
                    f"turnip {generate_text(0, 60)} boiled",
                ],
            )
        )
    )
    assert scored[0].score > 0.5 > scored[1].score


def test_detects_insult_in_cjk_text_without_spaces(spark):
    def random_cjk_chars(seed, count):
        return "".join(
            map(chr, random.Random(str(seed)).choices(range(0x4E00, 0x4F00), k=count))
        )

    def make_text(seed):
        return (
            random_cjk_chars(seed, seed % 90)
            + "蠢笨呆瓜" * (seed % 4 == 0)
            + random_cjk_chars(-seed, 60)
        )

    train_df = spark.createDataFrame(
        [(make_text(seed), int(seed % 4 == 0)) for seed in range(400)], EXAMPLE_SCHEMA
    )
    scored_df = ToxicityModel.fit(train_df).score(
        documents(spark, [make_text(seed) for seed in range(400, 800)])
    )
    assert {row.doc_id for row in scored_df.where("score >= 0.5").collect()} == set(
        range(0, 400, 4)
    )


def test_toxic_window_counts_match_brute_force_compression(spark, model):
    texts = [
        f"{generate_text(seed, 40)} {' '.join(INSULTS[: seed % 4])} snivel groks"
        for seed in range(2000, 2020)
    ]
    toxic, ordinary, ((slack, margin),) = (
        model.contrast.toxic,
        model.contrast.ordinary,
        model.contrast.thresholds,
    )
    for doc_id, row in collect_by_id(model.score(documents(spark, texts))).items():
        words = [word.encode() for word in set(re.findall(r"\w+", texts[doc_id]))]
        lengths = zip(toxic.lengths(words), ordinary.lengths(words))
        assert row.n_toxic_windows == sum(
            toxic_len <= min(toxic.floor + slack, ordinary_len - margin)
            for toxic_len, ordinary_len in lengths
        )


def test_scores_match_calibration_formula_on_compressed_lengths(spark, model):
    texts = [
        f"{generate_text(seed, seed % 100)} {' '.join(INSULTS[: seed % 4])}"
        for seed in range(3001, 3021)
    ]
    toxic, ordinary, ((slack, margin),) = (
        model.contrast.toxic,
        model.contrast.ordinary,
        model.contrast.thresholds,
    )
    for doc_id, row in collect_by_id(model.score(documents(spark, texts))).items():
        words = [word.encode() for word in set(re.findall(r"\w+", texts[doc_id]))]
        lengths = zip(toxic.lengths(words), ordinary.lengths(words))
        savings = [
            ordinary_len - toxic_len
            for toxic_len, ordinary_len in lengths
            if toxic_len <= min(toxic.floor + slack, ordinary_len - margin)
        ]
        hits_bin, savings_bin, windows_bin = np.round(
            np.log2(1 + np.array([len(savings), sum(savings), len(words)])) * [2, 2, 1]
        )
        log_odds = np.dot(
            model.coefficients,
            [1, bool(savings), hits_bin / 2, savings_bin / 8, (windows_bin - 8) / 4],
        )
        assert row.score == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_fit_and_score_handle_empty_input(spark):
    untrained = ToxicityModel.fit(spark.createDataFrame([], EXAMPLE_SCHEMA))
    assert untrained.score(documents(spark, [])).collect() == []
    assert untrained.score(documents(spark, ["grok it all"])).first().score < 0.5


def test_training_job_limits_sample_size_and_excludes_held_out_rows(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(
        ToxicityModel,
        "fit",
        lambda examples: {row.doc_id for row in examples.collect()},
    )
    labels_by_id = collect_by_id(spark.read.parquet(f"{data_dir}/labels.parquet"))
    train_ids = jobs.fit_toxicity_model(spark, data_dir)
    sampled_ids = jobs.fit_toxicity_model(spark, data_dir, 100)
    assert train_ids == {
        doc_id for doc_id in labels_by_id if zlib.crc32(str(doc_id).encode()) % 5
    }
    assert sampled_ids < train_ids and len(sampled_ids) == pytest.approx(100, abs=30)


def test_held_out_accuracy(spark, large_data_dir):
    labels_df = spark.read.parquet(f"{large_data_dir}/labels.parquet")
    held_out = (
        jobs.toxicity_scores(spark, large_data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert auc(held_out.toxic, held_out.score) > 0.97
    assert np.mean(held_out.predicted[held_out.toxic == 1]) > 0.9
    assert np.mean(held_out.predicted[held_out.toxic == 0]) < 0.01
