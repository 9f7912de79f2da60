"""Text quality features based on hashed byte trigram frequencies in good and bad examples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.arrays import offsets_to_parent_indices, splitmix64_mix
from riskframe.llm.texts import WHITE_SPACE, as_bytes, to_binary_array, portions
from riskframe.operators.batches import sum_over_batches
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

BUCKETS = 2**16
# Smoothing: the fraction of each class's probability mass spread uniformly to cover unseen trigrams.
UNSEEN_SHARE = 0.01


@dataclass(frozen=True, eq=False)
class TrigramEvidence:
    """Bucket log-probabilities relative to uniform for bad and good texts, with a trailing sentinel bucket of 0."""

    log_shares: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame) -> TrigramEvidence:
        """Estimate trigram frequencies from rows with a ``text`` and a ``label`` of 0 or 1."""
        counts = sum_over_batches(examples, _count, (2, BUCKETS + 1))[:, :-1]
        ratios = (1 - UNSEEN_SHARE) * BUCKETS * counts / counts.sum(
            axis=1, keepdims=True
        ).clip(min=1) + UNSEEN_SHARE
        return cls(np.pad(np.log(ratios, dtype=np.float32), ((0, 0), (0, 1))))

    def weigh(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean trigram log-ratios, good vs. uniform and good vs. bad; 0 if it has no trigrams."""
        buckets, offsets = _buckets(texts)
        counts = np.diff(offsets) - 2
        sums = (
            np.add.reduceat(log_ratios[buckets], offsets[:-1], dtype=float)
            for log_ratios in self.log_shares
        )
        bad_mean, good_mean = (
            np.where(counts > 0, total / counts.clip(min=1), 0) for total in sums
        )
        return good_mean, good_mean - bad_mean


def scramble_words(texts: pa.Array) -> pa.Array:
    """Deterministically shuffle the bytes within each word, regardless of the text's position in the batch."""
    data, offsets = as_bytes(texts)
    is_space = np.isin(data, list(WHITE_SPACE))
    text_starts = offsets[offsets_to_parent_indices(offsets)]
    positions = np.arange(len(data)) - text_starts
    word_ids = np.cumsum(is_space | np.roll(is_space, 1) | (positions == 0)).astype(
        np.uint64
    )
    sort_keys = (
        word_ids << np.uint64(32)
        | splitmix64_mix(positions) >> np.uint64(40) << np.uint64(8)
        | data
    )
    return to_binary_array(np.sort(sort_keys).astype(np.uint8), offsets)


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram starting at each byte, and the text offsets.

    Positions where no trigram starts, including one past the last byte, hold the sentinel ``BUCKETS``.
    """
    data, offsets = as_bytes(texts)
    padded = np.pad(data, (0, 3)).astype(np.uint32)
    buckets = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]) * np.uint32(
        0x9E3779B1
    ) >> 16
    for shift in 1, 2:
        buckets[offsets[offsets >= shift] - shift] = BUCKETS
    buckets[-1] = BUCKETS
    return buckets, offsets


def _count(batch: pa.RecordBatch) -> np.ndarray:
    counts = np.zeros((2, BUCKETS + 1))
    for label in 0, 1:
        for texts in portions(batch["text"].filter(batch["label"].to_numpy() == label)):
            counts[label] += np.bincount(_buckets(texts)[0], minlength=BUCKETS + 1)
    return counts
