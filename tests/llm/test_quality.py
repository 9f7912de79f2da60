import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from riskframe.llm import jobs
from riskframe.llm.quality import score_quality, url_levels
from riskframe.llm.trigrams import BUCKETS, UNSEEN_SHARE, TrigramEvidence
from tests.builders import auc
from tests.llm.builders import collect_by_id, generate_text, add_conflicting_columns

PAGES = "doc_id bigint, text string, url string"
LABELS = "doc_id bigint, quality int"


@pytest.mark.usefixtures("no_broadcasts")
def test_large_sites_keep_observed_rate_and_small_sites_shrink_to_prior(spark):
    rng = np.random.default_rng(0)
    sites = [
        (f"//host{n}/{path}/", 40, 0.15 + 0.7 * (n % 2))
        for n in range(10)
        for path in "ab"
    ]
    sites += [
        ("//mixed/good/", 200, 0.95),
        ("//mixed/bad/", 200, 0.05),
        ("//large/a/", 200, 0),
        ("//small/a/", 2, 0),
    ]
    labelled = [
        (url, int(rng.random() < rate))
        for url, n_pages, rate in sites
        for _ in range(n_pages)
    ]
    test_urls = [
        "//large/a/",
        "//small/a/",
        "//new/a/",
        "//large/new/",
        "//mixed/good/",
        "//mixed/bad/",
        None,
    ]
    # All texts are identical, so score differences come only from the site.
    rows = [
        (doc_id, "the same text", url)
        for doc_id, url in enumerate([*test_urls, *(url for url, _ in labelled)])
    ]
    labels = [
        (doc_id, label) for doc_id, (_, label) in enumerate(labelled, len(test_urls))
    ]
    docs_df = spark.createDataFrame(rows, PAGES)
    labels = spark.createDataFrame(labels, LABELS)
    actual = collect_by_id(score_quality(docs_df, labels, url_levels()))
    large, small, new_host, new_path, good, bad, no_url = (
        actual[doc_id].score for doc_id in range(len(test_urls))
    )
    assert large < 0.02 < small < new_host
    assert large < new_path < new_host and bad < 0.15 and good > 0.85
    assert (
        new_host
        == pytest.approx(no_url)
        == pytest.approx(np.mean([label for _, label in labelled]), abs=0.01)
    )


def test_scores_by_text_when_site_priors_are_equal_and_handles_edge_case_rows(spark):
    good = [generate_text(seed, 100) for seed in range(100)]
    # Deliberately corrupted texts.
    bad = [generate_text(seed, 100).replace(" ", "$$$ ") for seed in range(100, 200)]
    rows = [
        (doc_id, text, f"//host{doc_id % 5}/a/")
        for doc_id, text in enumerate(good + bad)
    ]
    rows += [
        (300, None, None),
        (301, "", ""),
        (None, good[0], "//host0/a/"),
        (302, generate_text(0, 200_000), "//x/"),
        rows[0],
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(10, 190)]
    labels += [(0, None), (1, 5), (None, 0), (2, 0), (2, 1), (10, 1)]
    docs_df, labels = (
        add_conflicting_columns(spark.createDataFrame(*args))
        for args in [(rows, PAGES), (labels, LABELS)]
    )
    actual = score_quality(docs_df, labels, url_levels()).collect()
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert all(
        (row.score > 0.5) == (row.doc_id < 100)
        for row in actual
        if row.doc_id in range(200)
    )
    assert np.ptp([row.site_prior for row in actual]) < 0.01
    assert len({row.score for row in actual if row.doc_id == 0}) == 1


def test_trigram_evidence_matches_reference_counts(spark):
    def extract_trigrams(text):
        return [
            text.encode()[start : start + 3] for start in range(len(text.encode()) - 2)
        ]

    def log_ratio(trigram, counts):
        return np.log(
            (1 - UNSEEN_SHARE) * BUCKETS * counts[trigram] / counts.total()
            + UNSEEN_SHARE
        )

    examples = [(1.0, "the thé"), (1.0, "then"), (0.0, "$$$$ the"), (0.0, None)]
    good = Counter(extract_trigrams("the thé") + extract_trigrams("then"))
    bad = Counter(extract_trigrams("$$$$ the"))
    model = TrigramEvidence.fit(
        spark.createDataFrame(examples, "label double, text string")
    )
    texts = ["the $$$", "", "ab", "thé new"]
    for text, good_score, log_likelihood_ratio in zip(
        texts, *model.weigh(pa.array(texts))
    ):
        means = np.mean(
            [
                [log_ratio(trigram, good), log_ratio(trigram, bad)]
                for trigram in extract_trigrams(text)
            ]
            or [[0, 0]],
            axis=0,
        )
        assert (good_score, log_likelihood_ratio) == pytest.approx(
            (means[0], means[0] - means[1]), abs=1e-5
        )


def test_rejects_scrambled_copies_of_high_quality_documents(spark, data_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    rng = random.Random(0)
    # Deliberately corrupted copies.
    scrambled_rows = [
        (
            -1 - row.doc_id,
            " ".join(
                "".join(rng.sample(word, len(word))) for word in row.text.split(" ")
            ),
        )
        for row in docs_df.join(labels_df.where("quality = 1"), "doc_id").collect()
    ]
    combined_df = docs_df.select("doc_id", "text").union(
        spark.createDataFrame(scrambled_rows)
    )
    is_rejected = (
        score_quality(combined_df, labels_df, [])
        .where("doc_id < 0")
        .selectExpr("score < 0.5")
        .collect()
    )
    assert len(is_rejected) > 200 and np.mean(is_rejected) > 0.98


def test_handles_empty_inputs(spark):
    empty_labels_df = spark.createDataFrame([], LABELS)
    assert (
        score_quality(
            spark.createDataFrame([], PAGES), empty_labels_df, url_levels()
        ).collect()
        == []
    )
    assert (
        score_quality(
            spark.createDataFrame([(0, "a", "b")], PAGES), empty_labels_df, [col("url")]
        )
        .first()
        .score
        == 0.5
    )


def test_held_out_accuracy(spark, large_data_dir):
    labels_df = spark.read.parquet(f"{large_data_dir}/labels.parquet")
    held_out = (
        jobs.quality_scores(spark, large_data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert auc(held_out.quality, held_out.score) > 0.99
    assert np.mean(held_out.predicted == held_out.quality) > 0.99
