"""Toxicity scoring by compression distance: compare a window's compressed size under two zstandard dictionaries.

A toxic text consists mostly of non-toxic words, so dictionaries trained on whole texts would be nearly
identical. The toxic dictionary is therefore trained on windows that are significantly more frequent in toxic
texts, and the non-toxic dictionary on the frequent windows most similar to those. The compressed-length
thresholds and the mapping from hits and saved bytes to a probability are then calibrated on all labelled texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, log, make_valid_utf8

from riskframe.functions.expressions import column, number
from riskframe.llm.compression import (
    MAX_BATCH_BYTES,
    CompressionScorer,
    CompressionDictionary,
    count_windows,
)
from riskframe.llm.frames import pack, unpack
from riskframe.llm.patterns import fit_weighted_logistic
from riskframe.llm.shingles import SimilarityConfig
from riskframe.llm.texts import make_batched_udf
from riskframe.runtime import materialize

THRESHOLDS = tuple(product((0, 1, 3), (1, 2, 3, 4, 5, 6)))
STEM_CHARACTERS = (4, 5, 6, 7, 8)
MIN_TOXIC_SHARE = 0.6
SIGNIFICANCE = 0.1
PENALTY = 0.1

# Logistic regression features. Rounding keeps the number of distinct rows small regardless of corpus size.
_FEATURES = (
    "1",
    "least(hits, 1)",
    "round(2 * log2(1 + hits)) / 2",
    "round(2 * log2(1 + saved)) / 8",
    "(round(log2(1 + windows)) - 8) / 4",
)


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries with calibrated thresholds, and the coefficients that map hits to log-odds."""

    contrast: CompressionScorer
    coefficients: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        label: str = "toxic",
        text: str = "text",
        window_words: int = 1,
        max_dictionary_windows: int = 12_000,
    ) -> ToxicityModel:
        """Fit on all rows labelled 0 or 1, after removing exact and near-duplicate texts.

        Windows are up to ``window_words`` long, and each dictionary holds at most ``max_dictionary_windows``.
        If the input is empty or has no toxic examples, the model scores every text below 0.5.
        """
        deduplicated_df = materialize(_deduplicate_examples(examples, label, text))
        window_counts = materialize(
            deduplicated_df.mapInArrow(
                partial(count_windows, window_words),
                "window binary, toxic bigint, ordinary bigint",
            )
            .where("length(window) > 0")
            .groupBy("window")
            .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
        )
        toxic_dict = _train(
            _select_toxic_windows(window_counts), col("toxic"), max_dictionary_windows
        )
        similarity = make_batched_udf(toxic_dict.savings, "int")("window") + log(
            "ordinary"
        )
        non_toxic_dict = _train(
            window_counts.where("ordinary >= toxic"), similarity, max_dictionary_windows
        )
        return cls._calibrate(
            CompressionScorer(toxic_dict, non_toxic_dict, window_words, THRESHOLDS),
            deduplicated_df,
        )

    @classmethod
    def _calibrate(
        cls, scorer: CompressionScorer, examples: DataFrame
    ) -> ToxicityModel:
        """Fit a logistic regression for each threshold pair and keep the pair with the lowest loss."""
        features = (expr(f"DOUBLE({term})") for term in _FEATURES)
        pattern_counts = (
            examples.select("label", _count_hits(scorer, col("text")).alias("counted"))
            .selectExpr(
                "label", "counted", "posexplode(counted.hits) AS (choice, hits)"
            )
            .selectExpr(
                "label",
                "choice",
                "hits",
                "counted.windows",
                "counted.leads[choice] AS saved",
            )
            .groupBy("choice", "label", *features)
            .count()
            .collect()
        )
        fits = []
        for index in range(len(scorer.thresholds)):
            non_toxic_prior = [index, 0, 1, *[0] * (len(_FEATURES) - 1), 1]
            matrix = np.array(
                [
                    *sorted(row for row in pattern_counts if row.choice == index),
                    non_toxic_prior,
                ],
                float,
            )
            fits.append(
                fit_weighted_logistic(
                    matrix[:, 2:-1], matrix[:, 1], matrix[:, -1], PENALTY
                )
            )
        best = min(range(len(fits)), key=lambda index: round(fits[index][1], 6))
        return cls(
            replace(scorer, thresholds=scorer.thresholds[best : best + 1]),
            tuple(fits[best][0].tolist()),
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or overwrite the ``score`` (toxicity probability) and ``n_toxic_windows`` columns.

        Every window of the full text is evaluated. Null and empty texts have no windows and score 0.
        Rows, including duplicates, are scored independently, so empty input produces empty output.
        """
        return unpack(self._judge(docs, text), "score", "n_toxic_windows")

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return unpack(self._judge(docs, text).where(col("score") < threshold))

    def _judge(self, docs: DataFrame, text: str) -> DataFrame:
        log_odds = " + ".join(
            f"{number(weight)} * ({term})"
            for weight, term in zip(self.coefficients, _FEATURES)
        )
        return (
            pack(docs, counted=_count_hits(self.contrast, column(text)))
            .selectExpr(
                "row",
                "counted.windows",
                "counted.hits[0] AS hits",
                "counted.leads[0] AS saved",
            )
            .selectExpr(
                "row",
                f"IF(windows = 0, 0D, 1 / (1 + exp(-({log_odds})))) AS score",
                "hits AS n_toxic_windows",
            )
        )


def _count_hits(scorer: CompressionScorer, text: Column) -> Column:
    schema = "windows bigint, hits array<bigint>, leads array<bigint>"
    return make_batched_udf(scorer.count_hits, schema, MAX_BATCH_BYTES)(
        make_valid_utf8(text.cast("string"))
    )


def _deduplicate_examples(examples: DataFrame, label: str, text: str) -> DataFrame:
    """Keep one text per label and MinHash; otherwise a duplicated toxic text would make all its words look toxic."""
    min_hash_udf = make_batched_udf(
        SimilarityConfig(threshold=1, sketch_size=1).sketches,
        "size bigint, sketch array<bigint>",
    )
    return (
        examples.select(
            column(label).try_cast("double"),
            make_valid_utf8(column(text).cast("string")),
        )
        .toDF("label", "text")
        .where("label IN (0, 1)")
        .select(
            expr("INT(label) AS label"),
            "text",
            min_hash_udf("text")["sketch"].alias("min_hash"),
        )
        .groupBy("min_hash", "label")
        .agg(F.min("text").alias("text"))
        .drop("min_hash")
    )


def _select_toxic_windows(window_counts: DataFrame) -> DataFrame:
    """Select windows that occur mostly in toxic texts, if the window or one of its stems passes a significance test.

    Uses a likelihood-ratio test against the corpus-wide toxic rate, corrected for the number of stems tested.
    Grouping by stem pools the counts of related words that are too rare to be significant individually.
    """
    num_windows, toxic_count, non_toxic_count = window_counts.selectExpr(
        "count(*)", "sum(toxic)", "sum(ordinary)"
    ).first()
    if not toxic_count or not non_toxic_count:
        return window_counts.where("toxic > ordinary")
    base_rate = toxic_count / (toxic_count + non_toxic_count)
    prefixes = ", ".join(
        f"BINARY(left(make_valid_utf8(STRING(window)) || ' ', {length}))"
        for length in STEM_CHARACTERS
    )
    stemmed_df = window_counts.withColumn(
        "stem", expr(f"explode(array_distinct(array({prefixes}, window || X'20')))")
    )
    log_likelihood_ratio = f"toxic * ln(share / {number(base_rate)})"
    log_likelihood_ratio += (
        f" + coalesce(ordinary * ln((1 - share) / {number(1 - base_rate)}), 0)"
    )
    significant_stems = (
        stemmed_df.groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
        .withColumn("share", expr("toxic / (toxic + ordinary)"))
        .where(f"share >= {max(MIN_TOXIC_SHARE, (1 + base_rate) / 2)}")
        .where(
            f"{log_likelihood_ratio} > {math.log(num_windows * len(STEM_CHARACTERS) / SIGNIFICANCE)}"
        )
    )
    return (
        stemmed_df.where("toxic > ordinary")
        .join(significant_stems, "stem", "left_semi")
        .select("window", "toxic")
        .distinct()
    )


def _train(
    windows_df: DataFrame, importance: Column, max_windows: int
) -> CompressionDictionary:
    ranked_df = windows_df.select("window", importance.alias("importance")).orderBy(
        desc("importance"), "window"
    )
    return CompressionDictionary.train(
        [bytes(row.window) for row in ranked_df.limit(max_windows).collect()]
    )
