"""Represent text batches as flat byte arrays, so tasks avoid creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from riskframe.llm.arrays import lengths_to_offsets
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_BATCH_BYTES = 2 * 2**20

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def make_batched_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Wrap an Arrow array function in a UDF that calls it on chunks of bounded size."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, portions(batch, max_batch_bytes))
        # The Python worker is reused, so release this task's memory to make it available to the executor.
        pa.default_memory_pool().release_unused()

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for each filter on its result.
    return arrow_udf(evaluate, return_type).asNondeterministic()


def portions(
    batch: pa.Array | pa.RecordBatch, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator:
    """Recursively halve a batch until each chunk fits in ``max_bytes`` or is a single row."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from portions(batch[: len(batch) // 2], max_bytes)
        yield from portions(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from bytes and offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash byte strings to 64 bits."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def code_points_between(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the code points between each pair of start and end byte offsets."""
    continuation_offsets = (
        np.flatnonzero(data & 0xC0 == 0x80) if ends.size else data[:0]
    )
    continuation_counts = np.searchsorted(continuation_offsets, ends) - np.searchsorted(
        continuation_offsets, starts
    )
    return (ends - starts - continuation_counts).astype(np.int32)


class Words:
    """A batch of texts split into words on ``separators``, with A-Z lowercased by default.

    ``starts`` and ``ends`` are the words' byte offsets in ``data``, and ``text_bounds`` are the texts' byte offsets.
    ``bounds`` are the texts' word offsets, and ``ids`` are the words' indices in the batch-local ``vocabulary``.
    """

    def __init__(self, texts: pa.Array, separators: bytes, fold_case: bool = True):
        self.data, self.text_bounds = as_bytes(texts)
        alphabet = bytes(range(256)).lower() if fold_case else bytes(range(256))
        translation_table = bytes(
            32 if byte in separators else byte for byte in alphabet
        )
        normalized = np.frombuffer(
            self.data.tobytes().translate(translation_table), np.uint8
        )
        in_word = normalized != 32
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        encoded = to_binary_array(
            normalized[in_word], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary
