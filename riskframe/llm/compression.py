"""Extract word n-gram windows and score them by compressed size under a trained Zstandard dictionary."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from riskframe.llm.arrays import (
    lengths_to_offsets,
    distinct_pairs,
    to_list_array,
    offsets_to_parent_indices,
    ranges,
    to_struct_array,
)
from riskframe.llm.texts import NOT_ALPHANUMERIC, Words, as_bytes, portions
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_BATCH_BYTES = 4 * 2**20

# Longer words, and words in scripts written without spaces, are split into sliding byte windows of these sizes.
MAX_WORD_BYTES = 64
BYTE_WINDOW_SIZES = (6, 12)
UNSPACED_SCRIPTS = (
    "Han",
    "Hiragana",
    "Katakana",
    "Khmer",
    "Lao",
    "Myanmar",
    "Thai",
    "Tibetan",
)

_OTHER_PUNCTUATION = "¡«»¿–—‘’‚“”„…"
# Wide separators make even a short word worth encoding as a match; padding stops tiny inputs from being stored raw.
_GAP, _OPENER, _FILLER = b"  ", b"\x02", bytes(32)


def extract_windows(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Extract all sliding windows of 1 to ``width`` words, lowercased and stripped of punctuation.

    Unsegmented runs produce byte windows of ``BYTE_WINDOW_SIZES`` starting at each character. Returns the distinct
    (text index, window index) pairs as two arrays, followed by the windows.
    """
    words = Words(texts, NOT_ALPHANUMERIC)
    vocabulary = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary.cast(pa.string())), _OTHER_PUNCTUATION
    )
    word_text_ids = offsets_to_parent_indices(words.bounds)
    is_run = _is_unsegmented(vocabulary)
    run_text_ids, runs = distinct_pairs(
        word_text_ids[is_run[words.ids]], words.ids[is_run[words.ids]]
    )
    runs, vocabulary = vocabulary.take(runs), pc.if_else(is_run, "", vocabulary)
    text_ids = [word_text_ids]
    window_ids = [words.ids]
    windows = [vocabulary.cast(pa.binary())]
    for size in BYTE_WINDOW_SIZES:
        run_ids, byte_windows = _sliding_byte_windows(runs, size)
        text_ids.append(run_text_ids[run_ids])
        window_ids.append(sum(map(len, windows)) + np.arange(len(byte_windows)))
        windows.append(byte_windows)
    for extra_words in range(1, width):
        starts = np.flatnonzero(
            word_text_ids[extra_words:] == word_text_ids[:-extra_words]
        )
        text_ids.append(word_text_ids[starts])
        window_ids.append(sum(map(len, windows)) + np.arange(len(starts)))
        parts = (
            vocabulary.take(words.ids[starts + step]) for step in range(extra_words + 1)
        )
        windows.append(pc.binary_join_element_wise(*parts, " ").cast(pa.binary()))
    encoded = pa.concat_arrays(windows).dictionary_encode()
    pairs = distinct_pairs(
        np.concatenate(text_ids), encoded.indices.to_numpy()[np.concatenate(window_ids)]
    )
    return *pairs, encoded.dictionary


def _is_unsegmented(words: pa.Array) -> np.ndarray:
    sizes = pc.binary_length(words).to_numpy()
    is_unspaced = pc.match_substring_regex(
        words, "|".join(rf"\p{{{script}}}" for script in UNSPACED_SCRIPTS)
    )
    return (sizes > MAX_WORD_BYTES) | (
        sizes > min(BYTE_WINDOW_SIZES)
    ) & is_unspaced.to_numpy(zero_copy_only=False)


def _sliding_byte_windows(runs: pa.Array, size: int) -> tuple[np.ndarray, pa.Array]:
    """Return the run index and content of each ``size``-byte window that starts at a character and fits in its run."""
    data, offsets = as_bytes(runs)
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    starts = ranges(offsets[:-1], counts)
    is_char_start = data[starts] & 0xC0 != 0x80
    content = np.column_stack(
        [data[starts[is_char_start] + step] for step in range(size)]
    )
    windows = pa.Array.from_buffers(
        pa.binary(size), len(content), [None, pa.py_buffer(content.tobytes())]
    )
    return offsets_to_parent_indices(lengths_to_offsets(counts))[
        is_char_start
    ], windows.cast(pa.binary())


def count_windows(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and ordinary texts containing each window, per sub-batch of ``(text, label)`` rows."""
    for sub_batch in (
        sub_batch for batch in batches for sub_batch in portions(batch, MAX_BATCH_BYTES)
    ):
        text_ids, window_ids, windows = extract_windows(sub_batch["text"], width)
        is_toxic = sub_batch["label"].to_numpy()[text_ids] == 1
        counts = (
            np.bincount(window_ids[mask], minlength=len(windows))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch([windows, *counts], ["window", "toxic", "ordinary"])


@dataclass(frozen=True)
class CompressionDictionary:
    """A Zstandard dictionary and its ``floor``, the baseline compressed size of a window it fully contains."""

    content: bytes
    floor: int = 0

    @classmethod
    def train(cls, windows: Sequence[bytes]) -> CompressionDictionary:
        """Train a dictionary large enough to hold all ``windows``, given in descending order of importance."""
        sample = _FILLER + _GAP + _GAP.join(reversed(windows)) + _GAP + _OPENER * 16
        trained = zstandard.train_dictionary(
            len(sample) + 1024,
            [sample] * 8,
            k=len(sample),
            d=6,
            f=20,
            split_point=1.0,
            steps=1,
            level=3,
            dict_id=1,
        )
        uncalibrated = cls(trained.as_bytes())
        return cls(
            uncalibrated.content,
            int(np.median(uncalibrated.lengths(windows))) if windows else 0,
        )

    def lengths(self, windows: Iterable[bytes]) -> np.ndarray:
        """Compress each window independently and return the sizes in bytes."""
        parameters = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            strategy=zstandard.STRATEGY_LAZY2,
            window_log=20,
            hash_log=17,
            chain_log=18,
            search_log=8,
            min_match=6,
            write_content_size=False,
        )
        dictionary = zstandard.ZstdCompressionDict(self.content)
        dictionary.precompute_compress(compression_params=parameters)
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        ).compress
        prefix, suffix = _OPENER + _GAP, _GAP + _FILLER
        return np.array(
            [len(compress(prefix + window + suffix)) for window in windows], np.int32
        )

    def savings(self, windows: pa.Array) -> pa.Array:
        """Return the bytes saved by compressing each window, up to a constant offset."""
        return pc.subtract(
            pc.binary_length(windows),
            self.lengths(windows.to_numpy(zero_copy_only=False)),
        )


@dataclass(frozen=True)
class CompressionScorer:
    """Scores windows against two dictionaries for each ``(slack, margin)`` pair in ``thresholds``.

    A window is a hit if its compressed size under the toxic dictionary is at most ``slack`` bytes above that
    dictionary's ``floor`` and at least ``margin`` bytes below its size under the ordinary dictionary.
    """

    toxic: CompressionDictionary
    ordinary: CompressionDictionary
    width: int
    thresholds: tuple[tuple[int, int], ...]

    def count_hits(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's number of distinct ``windows``, with its ``hits`` and ``leads`` per threshold.

        A lead is the number of bytes the toxic dictionary saves over the ordinary one, summed across all hits.
        """
        text_ids, window_ids, windows = extract_windows(texts, self.width)
        windows = windows.to_numpy(zero_copy_only=False)
        toxic_lengths = self.toxic.lengths(windows)
        excess = toxic_lengths - self.toxic.floor
        lead = np.zeros_like(toxic_lengths)
        is_candidate = excess <= max(slack for slack, _ in self.thresholds)
        lead[is_candidate] = (
            self.ordinary.lengths(windows[is_candidate]) - toxic_lengths[is_candidate]
        )
        candidate_text_ids = text_ids[is_candidate[window_ids]]
        candidates = window_ids[is_candidate[window_ids]]
        hits, leads = np.zeros((2, len(texts), len(self.thresholds)), np.int64)
        for i, (slack, margin) in enumerate(self.thresholds):
            is_hit = (excess[candidates] <= slack) & (lead[candidates] >= margin)
            hits[:, i] = np.bincount(candidate_text_ids[is_hit], minlength=len(texts))
            leads[:, i] = np.bincount(
                candidate_text_ids[is_hit], lead[candidates[is_hit]], len(texts)
            )
        offsets = np.arange(len(texts) + 1) * len(self.thresholds)
        return to_struct_array(
            windows=np.bincount(text_ids, minlength=len(texts)),
            hits=to_list_array(hits.ravel(), offsets),
            leads=to_list_array(leads.ravel(), offsets),
        )
