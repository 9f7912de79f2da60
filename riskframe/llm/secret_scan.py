"""Detect secrets using formats learned from labelled credentials.

The base patterns match easily recognised credentials, such as the value in ``token = ...``. These matches, plus any
credentials the caller supplies, are used to train a probabilistic automaton for each kind. Every long token in the
corpus is then scored by the likelihood ratio between the best-fitting automaton and a background model of the
corpus's other tokens, so keys are detected even without identifying context. Training and scanning each read the
corpus once, and neither shuffles it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    row_number,
    xxhash64,
)

from riskframe.functions.columns import deduplicate_names
from riskframe.functions.expressions import column, quoted
from riskframe.llm.arrays import to_list_array, to_struct_array
from riskframe.llm.credentials import (
    BASE_PATTERNS,
    MIN_TOKEN_LENGTH,
    base_matches,
    candidate_spans,
)
from riskframe.llm.frames import pack, unpack
from riskframe.llm.grammars import ALPHABET, BackgroundModel, Grammar
from riskframe.llm.spans import merge_overlaps, replace_spans
from riskframe.llm.texts import (
    as_bytes,
    make_batched_udf,
    code_points_between,
    portions,
)
from riskframe.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

BASE_KINDS = tuple(BASE_PATTERNS)
INFERRED = "inferred"
MAX_KINDS = 200

_KINDS = (*BASE_KINDS, INFERRED)
_SPANS = (
    "array<struct<kind: string, start: int, end: int, format: string, score: double>>"
)
_EVIDENCE = pa.schema(
    {"kind": pa.string(), "value": pa.string(), "cell": pa.int64(), "count": pa.int64()}
)


@dataclass(frozen=True, eq=False)
class SecretScanner:
    """Secret detector with one grammar per credential kind, a background model and a score threshold.

    Scores are log-likelihood ratios (natural log). For tokens that follow the background model, the false positive
    rate of any single format is at most exp(-``min_score``).
    """

    grammars: Mapping[str, Grammar]
    background: BackgroundModel
    min_score: float = 8.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        known: DataFrame | None = None,
        text: str = "text",
        max_examples: int = 1000,
        max_example_length: int = 512,
    ) -> SecretScanner:
        """Learn formats from base pattern matches in a corpus and from ``known`` rows of ``kind`` and ``value``.

        Each kind is trained on at most ``max_examples`` distinct values, sampled by hash, of 16 to
        ``max_example_length`` token characters. Nulls are excluded, as are values without a digit, which are assumed
        to be words or names. Background tokens are counted over the full corpus. With no examples, as for an empty
        DataFrame, the scanner reports only base matches. Raises ``ValueError`` for more than ``MAX_KINDS`` kinds.
        """
        texts_df = docs.select(_utf8(text).alias("text"))
        evidence_df = materialize(
            texts_df.mapInArrow(
                _collect_evidence, "kind string, value string, cell long, count long"
            )
        )
        labelled_df = evidence_df.select("kind", "value")
        if known is not None:
            if known.select("kind").distinct().count() > MAX_KINDS:
                raise ValueError(
                    f"Formats can be learned for at most {MAX_KINDS} kinds of credentials"
                )
            labelled_df = labelled_df.union(
                known.selectExpr("STRING(kind)", "STRING(value)")
            )
        examples = _sample_examples(labelled_df, max_examples, max_example_length)
        counts = (
            evidence_df.where("cell IS NOT NULL").groupBy("cell").sum("count").toArrow()
        )
        return cls(
            {kind: Grammar.infer(examples[kind]) for kind in sorted(examples)},
            BackgroundModel.of_counts(
                *(values.to_numpy() for values in counts.columns)
            ),
        )

    def find(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``spans`` column with the secrets found in each text, replacing any existing column of that name.

        Each span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Every base match is reported.
        Tokens that score at least ``min_score`` and are not contained in another span are reported as ``inferred``.
        ``format`` and ``score`` give the best-fitting grammar and its score, or null if no grammar fits. Spans are
        sorted by start, with ties broken in ``BASE_KINDS`` order.

        Null and empty texts have no spans. Long texts are scanned in full, in linear time. Rows are processed
        independently, including duplicates. Other columns pass through unchanged, and empty input gives empty output.
        """
        return unpack(pack(docs, spans=self._spans(text)), "spans")

    def redact(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace spans from :meth:`find` with ``[SECRET]``, preserving other text, nulls and other columns."""
        (spans_col,) = deduplicate_names(["spans"], docs.columns)
        redacted_sql = replace_spans(
            f"make_valid_utf8(STRING({quoted(text)}))",
            merge_overlaps(spans_col),
            "'[SECRET]'",
        )
        return (
            docs.withColumn(spans_col, self._spans(text))
            .withColumn(text, expr(redacted_sql))
            .drop(spans_col)
        )

    def _spans(self, text_col: str) -> Column:
        return make_batched_udf(
            partial(_scan, self.grammars, self.background, self.min_score), _SPANS
        )(_utf8(text_col))


def _scan(
    grammars: Mapping[str, Grammar],
    background: BackgroundModel,
    min_score: float,
    texts: pa.Array,
) -> pa.ListArray:
    token_spans, tokens = [], []
    data, offsets = as_bytes(texts)
    for text_start, text in zip(offsets.tolist(), texts.to_pylist()):
        for start, end, kind_id, token in _tokens(text):
            token_spans.append(
                (text_start + start, text_start + end, kind_id, text_start)
            )
            tokens.append(token)
    no_format = np.full(len(tokens), -np.inf)
    log_likelihoods = np.array(
        [no_format, *(grammar.log_likelihoods(tokens) for grammar in grammars.values())]
    )
    scores = log_likelihoods.max(axis=0) - background.log_likelihoods(tokens)

    starts, ends, kind_ids, text_starts = (
        np.array(token_spans, np.int64).reshape(-1, 4).T
    )
    is_base = kind_ids < len(BASE_KINDS)
    selected = np.flatnonzero(is_base | (scores >= min_score))
    is_contained = (
        ends[selected] <= np.r_[0, np.maximum.accumulate(ends[selected])][:-1]
    )
    selected = selected[is_base[selected] | ~is_contained]
    selected = selected[np.lexsort((kind_ids[selected], starts[selected]))]
    spans = to_struct_array(
        kind=pa.array(_KINDS).take(kind_ids[selected]),
        start=code_points_between(data, text_starts[selected], starts[selected]),
        end=code_points_between(data, text_starts[selected], ends[selected]),
        format=pa.array([None, *grammars], pa.string()).take(
            log_likelihoods[:, selected].argmax(axis=0)
        ),
        score=pa.array(scores[selected], mask=np.isinf(scores[selected])),
    )
    return to_list_array(spans, np.searchsorted(starts[selected], offsets))


def _utf8(text_col: str) -> Column:
    return coalesce(make_valid_utf8(column(text_col).cast("string")), lit("")).cast(
        "binary"
    )


def _tokens(text: bytes) -> list[tuple[int, int, int, bytes]]:
    """Return (start, end, ``_KINDS`` index, token) for base matches and candidates, by start and then longest first."""
    matches = (
        (*match.span(), _KINDS.index(kind), match[1])
        for kind, match in base_matches(text)
    )
    candidates = (
        (start, end, len(BASE_KINDS), text[start:end])
        for start, end in candidate_spans(text)
    )
    return sorted(chain(matches, candidates), key=lambda span: (span[0], -span[1]))


def _collect_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (``kind``, ``value``) rows for base matches and (``cell``, ``count``) rows for background tokens."""
    counts = np.zeros(BackgroundModel.SHAPE, np.int64).ravel()
    for texts in (chunk for batch in batches for chunk in portions(batch["text"])):
        labelled, background_tokens = set(), []
        for text in texts.to_pylist():
            max_match_end = 0
            for _, end, kind_id, token in _tokens(text):
                if kind_id < len(BASE_KINDS):
                    labelled.add((_KINDS[kind_id], token))
                    max_match_end = max(max_match_end, end)
                elif end > max_match_end:
                    background_tokens.append(token)
        counts += np.bincount(
            BackgroundModel.cells(background_tokens)[1], minlength=len(counts)
        )
        yield pa.RecordBatch.from_pylist(
            [{"kind": kind, "value": value} for kind, value in labelled], _EVIDENCE
        )
    cells = np.flatnonzero(counts)
    yield pa.record_batch(
        [*[pa.nulls(len(cells), pa.string())] * 2, cells, counts[cells]], _EVIDENCE
    )


def _sample_examples(
    labelled_df: DataFrame, max_examples: int, max_length: int
) -> dict[str, list[bytes]]:
    pattern = (
        rf"\A(?=.*[0-9])[\Q{ALPHABET.decode()}\E]{{{MIN_TOKEN_LENGTH},{max_length}}}\z"
    )
    valid_df = labelled_df.where(
        col("kind").isNotNull() & col("value").rlike(pattern)
    ).distinct()
    sample_rank = row_number().over(
        Window.partitionBy("kind").orderBy(xxhash64("value"), "value")
    )
    examples = defaultdict(list)
    # Spark applies the rank limit before the shuffle, so no task receives all values of a kind.
    for kind, value, _ in (
        valid_df.withColumn("draw", sample_rank)
        .where(f"draw <= {max_examples}")
        .collect()
    ):
        examples[kind].append(value.encode())
    return examples
