"""Content-defined chunking of text using a Gear rolling hash (Xia et al., 2014).

The hash is sampled at the end of every word, and a chunk boundary is placed at the minimum of each sliding window
of ``max_words`` samples. Boundaries therefore depend only on nearby words, so an insertion affects only the closest
ones, and no chunk is longer than ``max_words``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskframe.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_parent_indices,
    ranges,
    splitmix64_mix,
    to_struct_array,
)
from riskframe.llm.texts import (
    as_bytes,
    to_binary_array,
    code_points_between,
    hash_strings,
    portions,
)
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# A byte is shifted out of the hash after this many more bytes, so the hash spans at most half as many words.
HASH_BITS = 16

_GEAR = splitmix64_mix(np.arange(256)).astype(np.uint16)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte, doubling the window size on each pass."""
    hashes, window_size = _GEAR[data], 1
    while window_size < HASH_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


class Chunks:
    """Contiguous, non-overlapping chunks covering each text in a batch.

    ``cuts`` holds the chunks' byte offsets in ``data``, ``words`` their word counts, and ``bounds`` each text's chunk
    offsets. Words end at whitespace, and each character from U+3000 up, such as an ideograph, counts as a word.
    """

    def __init__(self, texts: pa.Array, max_words: int):
        self.data, self.text_bounds = data, text_offsets = as_bytes(texts)
        is_visible = data > 32
        is_word_end = np.zeros(len(data) + 1, bool)
        is_word_end[1:-1] = is_visible[:-1] & (~is_visible[1:] | (data[1:] >= 0xE3))
        is_word_end[text_offsets] = True
        word_ends = np.flatnonzero(is_word_end[1:]) + 1
        word_offsets = np.searchsorted(word_ends, text_offsets, side="right")
        text_ids = offsets_to_parent_indices(word_offsets)
        # Near the start of a text, the high bits depend on the previous text and must be masked out.
        valid_bits = np.minimum(word_ends - text_offsets[text_ids], HASH_BITS)
        minima = (
            gear_hashes(data)[word_ends - 1] & (1 << valid_bits) - 1
        ) << 32 | np.arange(len(word_ends))
        window_size = 1
        while window_size < max_words:
            step = min(window_size, max_words - window_size)
            minima = np.minimum(minima[:-step], minima[step:])
            window_size = window_size + step
        is_boundary = np.zeros(len(word_ends) + 1, bool)
        is_boundary[
            (minima[text_ids[: len(minima)] == text_ids[max_words - 1 :]] & 0xFFFFFFFF)
            + 1
        ] = True
        is_boundary[word_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        self.cuts = np.append(0, word_ends)[boundaries]
        self.words = np.diff(boundaries)
        self.bounds = np.searchsorted(boundaries, word_offsets)

    def runs(
        self, mask: np.ndarray, min_words: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and byte range of each run of selected chunks with at least ``min_words`` words."""
        selected = np.flatnonzero(mask)
        text_ids = offsets_to_parent_indices(self.bounds)
        word_offsets = lengths_to_offsets(self.words)
        is_run_boundary = (
            np.diff(selected + text_ids[selected], prepend=-2, append=-2) != 1
        )
        starts = selected[is_run_boundary[:-1]]
        ends = selected[is_run_boundary[1:]] + 1
        is_long = word_offsets[ends] - word_offsets[starts] >= min_words
        return (
            text_ids[starts[is_long]],
            self.cuts[starts[is_long]],
            self.cuts[ends[is_long]],
        )

    def all_but(self, excluded_indices: pa.ListArray) -> np.ndarray:
        """Return a mask of all chunks except those in each text's list of text-relative chunk indices."""
        mask = np.ones(len(self.words), bool)
        base_offsets = self.bounds[:-1].repeat(
            excluded_indices.value_lengths().fill_null(0).to_numpy()
        )
        mask[base_offsets + excluded_indices.flatten().to_numpy()] = False
        return mask


@dataclass(frozen=True)
class Chunker:
    """Splits text into chunks of up to ``max_words`` to detect every duplicate passage of at least ``min_words``."""

    min_words: int = 50
    max_words: int = 10

    def __post_init__(self):
        if self.max_words < 1 or self.run_words < 1:
            raise ValueError(
                f"Chunks of up to {self.max_words} words cannot find passages of {self.min_words}"
            )

    @property
    def run_words(self) -> int:
        """Minimum passage length in words, excluding the edges where chunk boundaries depend on surrounding text."""
        return self.min_words - 2 * self.max_words - HASH_BITS // 2

    def list_chunks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with ``digests``, the list of its chunk hashes."""
        for sub_batch in (
            sub_batch for batch in batches for sub_batch in portions(batch)
        ):
            chunks = Chunks(sub_batch["text"], self.max_words)
            digests = hash_strings(to_binary_array(chunks.data, chunks.cuts)).view(
                np.int64
            )
            yield sub_batch.drop_columns("text").append_column(
                "digests", to_list_array(digests, chunks.bounds)
            )

    def cut_repeats(self, rows: pa.StructArray) -> pa.StructArray:
        """Remove runs of duplicate chunks from ``text``, given the indices of ``first`` and ``only`` occurrences."""
        chunks = Chunks(rows.field("text"), self.max_words)
        num_rows = len(rows)
        repeat_text_ids, *repeats = chunks.runs(
            chunks.all_but(rows.field("only")), self.run_words
        )
        text_ids, starts, ends = chunks.runs(
            chunks.all_but(rows.field("first")), self.run_words
        )
        offsets = np.searchsorted(text_ids, np.arange(num_rows + 1))
        remaining = np.delete(chunks.data, ranges(starts, ends - starts))
        spans = code_points_between(
            chunks.data, chunks.text_bounds[text_ids], np.stack([starts, ends])
        )
        return to_struct_array(
            text=to_binary_array(
                remaining,
                chunks.text_bounds - lengths_to_offsets(ends - starts)[offsets],
            ).cast(pa.binary()),
            n_chunks=np.diff(chunks.bounds),
            n_repeated=np.bincount(
                repeat_text_ids, code_points_between(chunks.data, *repeats), num_rows
            ).astype(np.int64),
            n_removed=np.bincount(text_ids, spans[1] - spans[0], num_rows).astype(
                np.int64
            ),
            removed_spans=to_list_array(
                to_struct_array(start=spans[0], end=spans[1]), offsets
            ),
        )
