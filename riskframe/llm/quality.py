"""Score document quality from the text and its source site.

A logistic classifier scores each document from text statistics and from how typical its hashed byte trigrams are of
the positive and negative examples. Scrambled copies of the positives are added as synthetic negatives, so that
gibberish with a plausible character distribution does not score well. The text score is combined with a site prior:
the fraction of good documents under the document's path, shrunk toward the host's rate, which is in turn shrunk
toward the corpus rate. Each level's shrinkage strength is estimated from its between-group variance, as in empirical
Bayes, so small sites stay close to the parent rate and large sites are dominated by their own data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, expr, lit, when, xxhash64

from riskframe.functions.expressions import column, aliased_columns, number
from riskframe.llm.arrays import (
    distinct_pairs,
    to_list_array,
    offsets_to_parent_indices,
    to_struct_array,
)
from riskframe.llm.frames import attach, url_host, url_section
from riskframe.llm.texts import WHITE_SPACE, Words, make_batched_udf
from riskframe.llm.trigrams import TrigramEvidence, scramble_words
from riskframe.operators.models.logistic import (
    LogisticModel,
    LogisticProblem,
    fit_logistic,
)
from riskframe.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Byte classes whose relative frequencies are used as text features.
BYTE_CLASSES = {
    "capitals": bytes(range(65, 91)),
    "digits": b"0123456789",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+=@^~",
    "layout_marks": b"|<>[]{}\\/_",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    *BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "distinct_words",
    "echoed_words",
    "compressed_share",
)
FEATURES = (*STATISTICS, "trigram_familiarity", "trigram_contrast")
SCRAMBLED_WEIGHT = 0.25

ROWS_PER_FIT_TASK = 100_000
MAX_PRIOR_STRENGTH = 1e6


def url_levels(url: str = "url") -> tuple[Column, Column]:
    """Return the standard grouping levels for web pages: the host, then the first directory of the path."""
    return url_host(column(url)), url_section(column(url))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[Column],
    label: str = "quality",
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Estimate the probability that each document is good, training on ``labels`` (an id and a 0/1 label).

    ``levels`` define a document's nested groups, coarsest first. Returns one row per input row: the id, ``text_score``
    from the classifier alone, ``site_prior`` from the other documents in its groups, and the combined ``score``. Other
    columns are ignored. Null text is treated as empty, and a null group inherits the prior of its parent level. Labels
    that are null, neither 0 nor 1, conflicting or missing an id are ignored; with no valid labels, all scores are 0.5.
    Long texts are not truncated. Duplicate rows are counted separately and get the same scores. Empty input produces
    an empty result.
    """
    id_type = docs.select(column(doc_id)).schema[0].dataType
    valid_labels = (
        labels.select(
            column(doc_id).try_cast(id_type).alias("id"),
            column(label).try_cast("double").alias("label"),
        )
        .where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .where("label IN (0, 1)")
    )
    group_keys = [
        when(level.isNotNull(), xxhash64(*levels[: depth + 1])).alias(f"group{depth}")
        for depth, level in enumerate(levels)
    ]
    texts = docs.select(
        column(doc_id).alias("id"),
        *group_keys,
        column(text).cast("string").alias("text"),
    )
    id_bytes = "octet_length(STRING(id))"
    examples = attach(
        texts.select("id", "text"), valid_labels, ["id"], "inner", id_bytes, sparse=True
    )
    examples = materialize(examples.select("label", "text"))
    trigrams = TrigramEvidence.fit(examples)
    model, base_rate = _fit_classifier(examples, trigrams)
    features = make_batched_udf(partial(text_features, trigrams), "array<double>")(
        "text"
    )
    doc_features = materialize(texts.withColumn("features", features).drop("text"))
    features_with_labels = materialize(
        attach(doc_features, valid_labels, ["id"], extra_bytes=id_bytes)
    )
    probability = model.probability(
        [f"features[{index}]" for index in range(len(FEATURES))]
    )
    scored = features_with_labels.withColumn(
        "text_score", expr(probability)
    ).withColumn("good", coalesce("label", "text_score"))
    # The classifier's odds already include the base rate, so divide it out and apply the site prior instead.
    positive_term = f"text_score * prior / {number(base_rate)}"
    negative_term = f"(1 - text_score) * (1 - prior) / {number(1 - base_rate)}"
    return _with_site_priors(
        scored, [f"group{depth}" for depth in range(len(levels))]
    ).select(
        column("id").alias(doc_id),
        "text_score",
        column("prior").alias("site_prior"),
        expr(f"({positive_term}) / ({positive_term} + {negative_term}) AS score"),
    )


def text_features(trigrams: TrigramEvidence, texts: pa.Array) -> pa.ListArray:
    """Compute the ``FEATURES`` vector of each text, without truncation."""
    words = Words(texts, WHITE_SPACE)
    compress = zstandard.ZstdCompressor(level=1).compress
    bodies = [
        words.data[start:end] for start, end in pairwise(words.text_bounds.tolist())
    ]
    class_masks = np.array(
        [[byte in members for members in BYTE_CLASSES.values()] for byte in range(256)],
        float,
    )
    byte_counts = np.maximum(np.diff(words.text_bounds), 1)
    word_counts = np.maximum(words.counts, 1)
    doc_indices = offsets_to_parent_indices(words.bounds)
    repeat_doc_indices = doc_indices[1:][
        (words.ids[1:] == words.ids[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    ]
    feature_matrix = np.column_stack(
        [
            np.sqrt(
                np.array([np.bincount(body, minlength=256) for body in bodies])
                @ class_masks
                / byte_counts[:, None]
            ),
            np.log1p(words.counts) / 10,
            np.log(byte_counts / word_counts) / 2,
            np.bincount(distinct_pairs(doc_indices, words.ids)[0], minlength=len(texts))
            / word_counts,
            np.bincount(repeat_doc_indices, minlength=len(texts)) / word_counts,
            np.minimum([len(compress(body)) for body in bodies] / byte_counts, 1),
            *trigrams.weigh(texts),
        ]
    )
    return to_list_array(
        feature_matrix.ravel(), np.arange(len(texts) + 1) * len(FEATURES)
    )


def _original_and_scrambled_features(
    trigrams: TrigramEvidence, texts: pa.Array
) -> pa.StructArray:
    return to_struct_array(
        plain=text_features(trigrams, texts),
        scrambled=text_features(trigrams, scramble_words(texts)),
    )


def _fit_classifier(
    examples: DataFrame, trigrams: TrigramEvidence
) -> tuple[LogisticModel, float]:
    """Fit the classifier and return it with the smoothed positive rate of the labelled examples."""
    n_examples, n_positive = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    base_rate = (n_positive + 1) / (n_examples + 2)
    model = LogisticModel([0.0] * len(FEATURES), math.log(base_rate / (1 - base_rate)))
    if 0 < n_positive < n_examples:
        n_partitions = math.ceil(n_examples / ROWS_PER_FIT_TASK)
        features_schema = "plain array<double>, scrambled array<double>"
        features_udf = make_batched_udf(
            partial(_original_and_scrambled_features, trigrams), features_schema
        )
        train_df = examples.select(
            "label", features_udf("text").alias("seen")
        ).selectExpr(
            "posexplode(array(seen.plain, seen.scrambled)) AS (is_scrambled, _features)",
            "label",
        )
        weight = f"IF(is_scrambled = 1, label * {SCRAMBLED_WEIGHT}D, 1D)"
        train_df = train_df.selectExpr(
            "label * (1 - is_scrambled) AS _label",
            f"array({weight}) AS _weights",
            "_features",
        )
        problem = LogisticProblem(model, range(len(FEATURES)))
        (model,) = fit_logistic(
            materialize(train_df.repartition(n_partitions)),
            n_partitions,
            [problem],
            C=100,
            tol=1e-6,
        )
    return model, base_rate


def _with_site_priors(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add ``prior``, the leave-one-out posterior mean of ``good`` in each row's most specific group."""
    global_rate = lit(
        df.selectExpr("(coalesce(sum(good), 0) + 1) / (count(*) + 2)").first()[0]
    )
    df = df.withColumns({"prior": global_rate, "parent_rate": global_rate})
    for level in levels:
        sites = df.where(f"{level} IS NOT NULL").groupBy(level)
        sites = materialize(
            sites.agg(
                *aliased_columns(
                    {
                        "pages": "count(*)",
                        "goods": "sum(good)",
                        "mean": "avg(parent_rate)",
                    }
                )
            )
        )
        strength = number(_estimate_prior_strength(sites))
        rates = {
            "prior": expr(
                f"coalesce((goods - good + {strength} * prior) / (pages - 1 + {strength}), prior)"
            ),
            "parent_rate": expr(
                f"coalesce((goods + {strength} * parent_rate) / (pages + {strength}), parent_rate)"
            ),
        }
        df = (
            attach(df, sites.drop("mean"), [level])
            .withColumns(rates)
            .drop("pages", "goods")
        )
    return df.withColumn("prior", expr("least(greatest(prior, 1e-9), 1 - 1e-9)"))


def _estimate_prior_strength(sites: DataFrame) -> float:
    """Estimate the parent rate's pseudo-count, in documents, by the method of moments for a beta-binomial.

    Overdispersion of the sites around their parent rates gives the within-site correlation.
    """
    overdispersion = "sum(pow(goods - pages * mean, 2) / (pages * greatest(mean * (1 - mean), 1e-12)) - 1)"
    correlation = sites.selectExpr(
        f"coalesce(try_divide({overdispersion}, sum(pages - 1)), 0)"
    ).first()[0]
    return max(1 / max(correlation, 1 / MAX_PRIOR_STRENGTH) - 1, 1.0)
