"""PII detection and redaction using weak supervision, in pure Spark SQL.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on each. One aggregation counts
the vote patterns in the corpus, from which expectation-maximisation estimates each labeler's accuracy for each
PII kind, without labelled data. The posteriors are used to train a logistic span classifier, which is applied as
a SQL expression. Texts are never shuffled, and no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskframe.functions import expressions
from riskframe.functions.expressions import array_of, number, quoted
from riskframe.llm.frames import pack, unpack
from riskframe.llm.patterns import LabelModel, fit_weighted_logistic
from riskframe.llm.pii_kinds import BASE_KINDS, KINDS, LABELERS, SPAN_FEATURES, PiiKind
from riskframe.llm.spans import let, merge_overlaps, replace_spans, running

CONTEXT_CHARS = 40
VOTE_PENALTY = 0.02
# Scaling span features down regularises them more strongly, so they gain weight only if many candidates support them.
FEATURE_SCALE = 0.05


@dataclass(frozen=True)
class PiiModel:
    """Labeler accuracies and span classifier coefficients for each PII kind."""

    label_models: Mapping[str, LabelModel]
    coefficients: Mapping[str, np.ndarray]

    @classmethod
    def fit(cls, docs: DataFrame, text: str = "text") -> PiiModel:
        """Fit the model to the candidate spans in all texts. Kinds with no candidates keep the prior accuracies.

        At most ``len(KINDS) * 3 ** len(LABELERS) * 2 ** len(SPAN_FEATURES)`` counts are collected to the driver.
        """
        candidates = docs.selectExpr(f"inline_outer({_candidates_sql(text)})")
        pattern_counts = candidates.groupBy("kind", "votes", "traits").count().collect()
        label_models, coefficients = {}, {}
        for index, kind in enumerate(KINDS):
            observed = sorted(
                [*votes, *span_features, count]
                for kind_index, votes, span_features, count in pattern_counts
                if kind_index == index
            )
            # Include every possible vote pattern once so that the classifier generalises to other corpora.
            synthetic = [
                [*votes, *[0] * len(SPAN_FEATURES), 0]
                for votes in product((-1, 0, 1), repeat=len(LABELERS))
            ]
            votes, span_features, counts = np.hsplit(
                np.array(observed + synthetic, float), [len(LABELERS), -1]
            )
            model = label_models[kind.name] = LabelModel.fit(
                votes, counts[:, 0], list(LABELERS.values())
            )
            features = np.hstack(
                [
                    np.ones_like(counts),
                    votes > 0,
                    votes < 0,
                    FEATURE_SCALE * span_features,
                ]
            )
            weights = np.maximum(counts[:, 0], 1)
            coefficients[kind.name], _ = fit_weighted_logistic(
                features, model.posterior(votes), weights, VOTE_PENALTY
            )
        return cls(label_models, coefficients)

    def find(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``spans``: structs of ``kind``, ``start``, ``end`` and ``probability``, sorted by start and then kind.

        Includes all base-kind matches that pass their rule, plus other candidates that the classifier accepts and
        that are not contained in an earlier span. Offsets are 0-based code points, with an exclusive end.
        Null and empty texts have no spans, and very long ones are not truncated. Rows are processed independently,
        including duplicates. Empty input returns an empty result. An existing ``spans`` column is replaced.
        """
        return unpack(pack(docs, spans=expr(self._spans(text))), "spans")

    def redact(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans are merged and use the first tag.

        Null and empty texts, other columns and duplicate rows are preserved. Empty input returns an empty result.
        """
        merged_spans = merge_overlaps(self._spans(text), carried=("kind",))
        redacted = replace_spans(
            f"STRING({quoted(text)})", merged_spans, "'[' || upper(span.kind) || ']'"
        )
        return docs.withColumn(text, expr(redacted))

    def _spans(self, text: str) -> str:
        features = f"""array(1D) || transform(found.votes, vote -> DOUBLE(vote > 0))
            || transform(found.votes, vote -> DOUBLE(vote < 0))
            || transform(found.traits, trait -> {number(FEATURE_SCALE)} * DOUBLE(trait))"""
        weights = array_of(
            array_of(map(number, self.coefficients[kind.name])) for kind in KINDS
        )
        terms = f"zip_with({features}, {weights}[found.kind], (feature, weight) -> feature * weight)"
        span = f"""named_struct(
            'kind', {array_of(expressions.text(kind.name) for kind in KINDS)}[found.kind],
            'start', found.start, 'end', found.end, 'probability', probability)"""
        accepted_span = let(
            f"IF(coalesce(found.ruling, probability >= 0.5), {span}, NULL)",
            probability=f"1 / (1 + exp(-aggregate({terms}, 0D, (total, summand) -> total + summand)))",
        )
        base_kinds = ", ".join(map(expressions.text, BASE_KINDS))
        return let(
            f"filter(accepted, (span, nth) -> span.kind IN ({base_kinds}) OR nth = 0 OR span.end > covered[nth - 1])",
            accepted=f"array_compact(transform(sort_array({_candidates_sql(text)}), found -> {accepted_span}))",
            covered=running("accepted.end", "greatest({}, {})"),
        )


def _candidates_sql(text: str) -> str:
    """Build SQL for a text's candidates: ``start``, ``kind`` index, ``end``, ``votes``, ``traits`` and ``ruling``."""
    return let(
        f"concat({', '.join(_kind_candidates_sql(kind, index) for index, kind in enumerate(KINDS))})",
        body=f"coalesce(STRING({quoted(text)}), '')",
        has_digit="body RLIKE '[0-9]'",
    )


def _kind_candidates_sql(kind: PiiKind, index: int) -> str:
    """Build SQL for one kind's candidates. Spark gives no match offsets, so sum the match and gap lengths instead."""
    pattern = expressions.text(kind.pattern)
    candidate = let(
        f"""named_struct(
            'start', ends[number] - length(value), 'kind', {index}, 'end', ends[number],
            'votes', {array_of(getattr(kind, labeler) for labeler in LABELERS)},
            'traits', {array_of(SPAN_FEATURES.values())}, 'ruling', BOOLEAN({kind.rule or "NULL"}))""",
        before=f"lower(substring(gaps[number], -{CONTEXT_CHARS}))",
    )
    with_offsets = let(
        f"transform(matches, (value, number) -> {candidate})",
        gaps=f"split(body, {pattern})",
        ends=running(
            "transform(matches, (value, number) -> length(gaps[number]) + length(value))",
            "{} + {}",
        ),
    )
    matches = f"IF({kind.needs}, regexp_extract_all(body, {pattern}, 0), array())"
    return let(f"IF(size(matches) = 0, array(), {with_offsets})", matches=matches)
