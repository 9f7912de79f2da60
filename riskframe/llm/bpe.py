"""Vectorized byte-level BPE encoding and decoding that matches tiktoken's output.

The distinct pieces in a batch are bucketed by length into padded matrices. At each step, every row merges its
leftmost lowest-ranked pair and is compacted. Only the two affected pairs are looked up again.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from riskframe.llm.arrays import (
    PairHashTable,
    lengths_to_offsets,
    to_list_array,
    ranges,
    to_struct_array,
)
from riskframe.llm.texts import as_bytes, make_batched_udf, to_binary_array, portions
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Pre-tokenization regex for GPT-2 and related models. It splits text into pieces that are encoded separately.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

BUCKET_WIDTHS = (4, 6, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024)
MAX_BATCH_BYTES = 6 * 2**20

_NO_RANK = np.iinfo(np.int32).max


class Tokenizer:
    """A byte-level BPE tokenizer in which each token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = GPT2_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks, self.pattern = dict(ranks), pattern
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._merges = PairHashTable(
            *np.array(merges, np.int32).reshape(-1, 3).T, missing=_NO_RANK
        )
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 2)], pa.binary()
        )

    @classmethod
    def load(cls, path: str | None = None, pattern: str = GPT2_PATTERN) -> Tokenizer:
        """Load a tiktoken rank file. Defaults to the GPT-2 ranks in ``$TOKENIZER_DIR``."""
        entries = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
            .read_bytes()
            .split()
        )
        return cls(
            dict(
                zip(
                    map(base64.b64decode, entries[::2]),
                    map(int, entries[1::2]),
                    strict=True,
                )
            ),
            pattern,
        )

    def encode(self, text: Column) -> Column:
        """Encode text as token ids. Special tokens are treated as plain text; null or empty text produces no ids.

        Rows are encoded independently, with no truncation or deduplication. Empty input produces empty output.
        """
        return make_batched_udf(self.encode_batch, "array<int>", MAX_BATCH_BYTES)(
            text.cast("string")
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. The result is empty for a null or empty array, and null if any id is unknown."""
        return make_batched_udf(self.decode_batch, "binary", MAX_BATCH_BYTES)(ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` bytes, using one Python worker instead of two."""

        def round_trip_batch(texts: pa.Array) -> pa.StructArray:
            ids = self.encode_batch(texts)
            return to_struct_array(
                ids=ids,
                decoded=pa.concat_arrays(list(map(self.decode_batch, portions(ids)))),
            )

        return make_batched_udf(
            round_trip_batch, "ids array<int>, decoded binary", MAX_BATCH_BYTES
        )(text.cast("string"))

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow array of texts. See :meth:`encode`."""
        data, text_offsets = as_bytes(texts)
        chunk_offsets = self._safe_cuts(data, text_offsets)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        split = regex.compile(self.pattern).findall
        matches = [
            split(chunk.decode(errors="replace"))
            for chunk in chunks.dictionary.to_numpy(zero_copy_only=False)
        ]
        pieces = pa.array(
            list(chain.from_iterable(matches)), pa.string()
        ).dictionary_encode()
        piece_ids = self._encode_pieces(pieces.dictionary.cast(pa.binary()))
        chunk_ids = _concatenate(
            piece_ids.take(pieces.indices),
            lengths_to_offsets(np.fromiter(map(len, matches), int)),
        )
        return _concatenate(
            chunk_ids.take(chunks.indices), np.searchsorted(chunk_offsets, text_offsets)
        )

    def decode_batch(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode an Arrow array of token id lists. See :meth:`decode`."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        row_offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        data, token_offsets = as_bytes(tokens)
        null_indices = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        decodable_rows = pa.array(
            np.arange(len(ids)),
            mask=np.diff(np.searchsorted(null_indices, row_offsets)) > 0,
        )
        return (
            to_binary_array(data, token_offsets[row_offsets])
            .take(decodable_rows)
            .cast(pa.binary())
        )

    def _safe_cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return offsets where the pattern is guaranteed to split, so that it runs only once per distinct chunk.

        GPT-2's pattern always splits before a space that follows a visible character.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.pattern == GPT2_PATTERN:
            spaces = np.flatnonzero(data[2:] == 32) + 2
            last, lead = data[spaces - 1], data[spaces - 2]
            is_boundary[spaces] = (32 < last) & (last < 127) | (0xC3 <= lead) & (
                lead < 0xE0
            ) & (last >= 0x80)
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = as_bytes(pieces)
        piece_bytes = pieces.to_numpy(zero_copy_only=False)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        # Allocate one slot per byte. Each piece's ids are written starting at its byte offset.
        ids = np.full(len(data), _NO_RANK, np.int32)
        ids[starts] = [self.ranks.get(piece, _NO_RANK) for piece in piece_bytes]
        buckets = np.where(
            ids[starts] == _NO_RANK, np.searchsorted(BUCKET_WIDTHS, lengths), -1
        )
        for bucket, width in enumerate(BUCKET_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            valid_mask = np.arange(width) < lengths[rows, None]
            positions = ranges(starts[rows], lengths[rows])
            matrix = np.full(valid_mask.shape, _NO_RANK, np.int32)
            matrix[valid_mask] = self._byte_ids[data[positions]]
            ids[positions] = self._merge_rows(matrix)[valid_mask]
        for row in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            merged = self._merge_long_piece(piece_bytes[row])
            ids[starts[row] : starts[row] + len(merged)] = merged
        token_positions = np.flatnonzero(ids != _NO_RANK)
        return to_list_array(
            ids[token_positions], np.searchsorted(token_positions, offsets)
        )

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Apply BPE merges to all rows of a padded matrix at once, until no mergeable pairs remain."""
        result = np.full_like(matrix, _NO_RANK)
        pending = np.arange(len(matrix))
        tokens = np.pad(matrix, [(0, 0), (1, 1)], constant_values=_NO_RANK)
        ranks = self._merges.get(tokens[:, :-1], tokens[:, 1:])
        while len(pending):
            width = tokens.shape[1]
            cols = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(cols)), cols]
            active = merged != _NO_RANK
            result[pending[~active], : width - 2] = tokens[~active, 1:-1]
            keep_mask = (np.arange(width) != cols[:, None]) & active[:, None]
            pending = pending[active]
            cols = cols[active]
            merged = merged[active]
            rows = np.arange(active.sum())
            tokens = tokens[keep_mask].reshape(len(rows), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(rows), width - 2)
            tokens[rows, cols] = merged
            ranks[rows, cols - 1] = self._merges.get(tokens[rows, cols - 1], merged)
            ranks[rows, cols] = self._merges.get(merged, tokens[rows, cols + 1])
        return result

    def _merge_long_piece(self, piece: bytes) -> list[int]:
        """Apply the same merge sequence as :meth:`_merge_rows`, using a heap to avoid quadratic time on long pieces."""
        size, heap = len(piece), []
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))

        def get_pair_rank(start: int) -> int | None:
            is_pair = start >= 0 and start < ends[start] < size
            return self.ranks.get(piece[start : ends[ends[start]]]) if is_pair else None

        def push_pair(start: int) -> None:
            if (rank := get_pair_rank(start)) is not None:
                heapq.heappush(heap, rank * size + start)

        for start in range(size):
            push_pair(start)
        while heap:
            rank, start = divmod(heapq.heappop(heap), size)
            if get_pair_rank(start) == rank:
                next_start = ends[start]
                ends[start], ends[next_start] = ends[next_start], 0
                prev_starts[ends[start]] = start
                push_pair(prev_starts[start])
                push_pair(start)
        return [self.ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _concatenate(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])
