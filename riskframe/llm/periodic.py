"""Detect and collapse periodic runs: consecutively repeated words, as in spam and looping model output.

The automaton in the ``squares`` module finds runs of any period. It scans only segments that could contain one:
in a run of k periods and more than k words, every trigram occurs at least k - 1 times, so splitting the text at
rarer trigrams never drops or truncates a run. Texts are processed within their partitions, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskframe.functions.expressions import column
from riskframe.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_parent_indices,
    splitmix64_mix,
    to_struct_array,
)
from riskframe.llm.frames import pack, unpack
from riskframe.llm.squares import find_maximal_runs
from riskframe.llm.texts import WHITE_SPACE, Words, make_batched_udf
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_RESULT = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"


def find_runs(
    docs: DataFrame, text: str = "text", min_words: int = 6, min_periods: int = 4
) -> DataFrame:
    """Add each text's ``runs`` and its ``collapsed`` form, replacing existing columns with those names.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic segment of at least
    ``min_words`` words and at least ``min_periods`` times its smallest period. ``runs`` lists each run's 0-based
    ``start``, ``length`` and ``period`` in words, sorted by start and then period. ``collapsed`` drops the words
    after the first period of each run and joins the remaining words with single spaces.

    Null, empty and blank texts have no runs and collapse to an empty string. Very long texts are searched without
    truncation, in O(n log n) time and about 400 bytes per word of the longest repetitive segment. Rows are processed
    independently, including duplicates. Other columns pass through unchanged. Empty input returns an empty result.
    """
    if min_periods < 2 or min_words < 3:
        raise ValueError(
            f"Expected min_periods >= 2 and min_words >= 3, not {min_periods} and {min_words}"
        )
    search_udf = make_batched_udf(RunSearch(min_words, min_periods).apply, _RESULT)
    with_runs = pack(docs, found=search_udf(column(text).cast("string").cast("binary")))
    return unpack(
        with_runs.selectExpr(
            "row", "found.runs", "STRING(found.collapsed) AS collapsed"
        ),
        "runs",
        "collapsed",
    )


@dataclass(frozen=True)
class RunSearch:
    """Search a batch of texts for runs of at least ``min_words`` words and ``min_periods`` periods."""

    min_words: int
    min_periods: int

    def apply(self, texts: pa.Array) -> pa.StructArray:
        """Return the runs and the collapsed form of each text."""
        words = Words(texts, WHITE_SPACE, fold_case=False)
        matches = [
            (segment_start + start, length, period)
            for segment_start, segment_end in self.repetitive_stretches(words)
            for start, length, period in find_maximal_runs(
                words.ids[segment_start:segment_end].tolist()
            )
            if length >= max(self.min_words, self.min_periods * period)
        ]
        starts, lengths, periods = np.array(matches, np.int64).reshape(-1, 3).T
        offsets = np.searchsorted(starts, words.bounds)
        runs = to_struct_array(
            start=starts - words.bounds[offsets_to_parent_indices(offsets)],
            length=lengths,
            period=periods,
        )
        return to_struct_array(
            runs=to_list_array(runs, offsets),
            collapsed=_remove_word_ranges(words, starts + periods, starts + lengths),
        )

    def repetitive_stretches(self, words: Words) -> list[tuple[int, int]]:
        """Return the maximal word ranges in which every trigram is frequent enough in its text to be part of a run."""
        text_indices = offsets_to_parent_indices(words.bounds)
        trigram_hashes = splitmix64_mix(text_indices[2:] << 32 | words.ids[2:]).view(
            np.int64
        )
        trigram_hashes = splitmix64_mix(
            trigram_hashes + (words.ids[1:-1].astype(np.int64) << 32 | words.ids[:-2])
        )
        # Hash collisions only overcount trigrams, which costs time but never drops a run.
        buckets = (
            trigram_hashes >> np.uint64(62 - len(trigram_hashes).bit_length())
        ).view(np.int64)
        min_count = self.min_periods - (1 if self.min_words > self.min_periods else 2)
        is_frequent = (np.bincount(buckets)[buckets] >= min_count) & (
            text_indices[2:] == text_indices[:-2]
        )
        boundaries = np.flatnonzero(np.diff(is_frequent, prepend=False, append=False))
        starts = boundaries[::2]
        ends = boundaries[1::2] + 2
        long_enough = ends - starts >= self.min_words
        return list(zip(starts[long_enough].tolist(), ends[long_enough].tolist()))


def _remove_word_ranges(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Drop the words in the given ranges and join each text's remaining words with spaces."""
    size = len(words.ids) + 1
    keep_mask = (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )[:-1]
        == 0
    )
    remaining = to_list_array(
        words.vocabulary.cast(pa.binary()).take(words.ids[keep_mask]),
        lengths_to_offsets(keep_mask)[words.bounds],
    )
    return pc.binary_join(remaining, b" ")
