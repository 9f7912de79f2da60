"""Word shingling, bottom-k sketches and pairwise comparison for near-duplicate detection."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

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
from riskframe.llm.texts import WHITE_SPACE, Words, hash_strings
from riskframe.llm.tiles import TILE_KEYS, Group, tile_pairs
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_PADDING = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if their shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``words`` consecutive words, split on ASCII whitespace with A-Z lowercased; a shorter text forms a
    single shingle. Each shingle is represented by a 64-bit hash, and a text's sketch is its ``sketch_size`` smallest
    hashes. Each sketch-based step misses a pair exactly at the threshold with probability at most ``risk``.
    """

    words: int = 5
    threshold: float = 0.75
    sketch_size: int = 64
    risk: float = 1e-9

    def __post_init__(self):
        if not (self.words >= 1 and 0 < self.threshold <= 1 and 0 < self.risk < 1):
            raise ValueError(
                f"Expected words >= 1, 0 < threshold <= 1 and 0 < risk < 1, not {self}"
            )
        if self.indexed_values > self.sketch_size:
            raise ValueError(
                f"This threshold and risk need a sketch_size of at least {self.indexed_values}"
            )

    @property
    def fraction(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that a similarity exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def indexed_values(self) -> int:
        """Sketch prefix length needed to include the first hash shared by two near-duplicates, subject to ``risk``."""
        return (
            math.ceil(math.log(self.risk) / math.log1p(-self.threshold))
            if self.threshold < 1
            else 1
        )

    @property
    def least_overlap(self) -> int:
        """Minimum number of hashes two near-duplicates share in the full sketch of their union, subject to ``risk``."""
        n, p = self.sketch_size, self.threshold
        probabilities = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(tail <= self.risk for tail in accumulate(probabilities))

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the sorted, distinct shingle hashes of each text."""
        return to_list_array(*self._sets(texts))

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return the shingle set ``size`` and bottom-k ``sketch`` of each text."""
        hashes, offsets = self._sets(texts)
        sizes = np.diff(offsets)
        sketch_sizes = np.minimum(sizes, self.sketch_size)
        return to_struct_array(
            size=sizes,
            sketch=to_list_array(
                hashes[ranges(offsets[:-1], sketch_sizes)],
                lengths_to_offsets(sketch_sizes),
            ),
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts, WHITE_SPACE)
        padding = self.words - 1
        # Zero-pad the end of each text so that a short text still produces one full shingle.
        padded = np.zeros(len(words.ids) + padding * (len(texts) + 1), np.uint64)
        padded[
            np.arange(len(words.ids))
            + padding * offsets_to_parent_indices(words.bounds)
        ] = hash_strings(words.vocabulary)[words.ids]
        factors = splitmix64_mix(np.arange(self.words)) | np.uint64(1)
        sums = sum(
            padded[i : len(padded) - padding + i] * factor
            for i, factor in enumerate(factors)
        )
        counts = np.minimum(words.counts, np.maximum(words.counts - padding, 1))
        hashes = splitmix64_mix(
            sums[ranges(words.bounds[:-1] + padding * np.arange(len(texts)), counts)]
        ).view(np.int64)
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_duplicate = np.zeros(len(hashes) + 1, bool)
        np.equal(hashes[1:], hashes[:-1], out=is_duplicate[1:-1])
        is_duplicate[offsets] = False
        return hashes[~is_duplicate[:-1]], offsets - np.searchsorted(
            np.flatnonzero(is_duplicate), offsets
        )


class TileComparator:
    """Generate and verify candidate pairs within one tile of an inverted list."""

    def __init__(self, config: SimilarityConfig):
        self.sketch_size = config.sketch_size
        self.least_overlap = config.least_overlap
        self.numerator, self.denominator = config.fraction

    def propose(self, tile: Group) -> Iterator[tuple]:
        """Find candidate pairs from sketches. Yield the tile key, node and partners for each node in a pair."""
        left, right, pair_mask = tile_pairs(tile)
        sizes = tile["size"]
        shareable = tile["shareable"]
        bucket_hash = tile["value"][0]
        pair_mask &= self._is_enough(
            np.minimum(shareable[left, None], shareable[right]),
            sizes[left, None] + sizes[right],
        )
        # Assign each pair to the first inverted list containing both nodes, usually the first list of each.
        first_hashes = np.array(
            [earlier[0] if len(earlier) else bucket_hash for earlier in tile["earlier"]]
        )
        pair_mask &= (first_hashes[left, None] != first_hashes[right]) | (
            first_hashes[right] == bucket_hash
        )
        if not pair_mask.any():
            return
        sketches = np.full((len(sizes), self.sketch_size), _PADDING)
        for row, sketch in zip(sketches, tile["sketch"]):
            row[: len(sketch)] = sketch
        partners = {}
        is_paired = np.zeros(len(sizes), bool)
        for i in np.flatnonzero(pair_mask.any(axis=1)):
            member, candidates = left[i], right[pair_mask[i]]
            in_earlier_list, overlap = self._union_overlap(
                tile["sketch"][member], tile["earlier"][member], sketches[candidates]
            )
            meets_threshold = overlap * self.denominator >= self.numerator * np.maximum(
                sizes[member], sizes[candidates]
            )
            candidates = candidates[
                ~in_earlier_list & ((overlap >= self.least_overlap) | meets_threshold)
            ]
            if len(candidates):
                partners[member] = tile["node"][candidates]
                is_paired[member] = is_paired[candidates] = True
        for member in np.flatnonzero(is_paired):
            yield bucket_hash, *(tile[name][0] for name in TILE_KEYS), tile["node"][
                member
            ], partners.get(member, ())

    def confirm(self, tile: Group) -> Iterator[tuple]:
        """Verify candidate pairs on their full shingle sets. Yield the edges of a spanning forest of the matches."""
        order = np.argsort(tile["node"])
        nodes = tile["node"][order]
        shingle_sets = tile["shingles"][order]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = lengths_to_offsets(sizes)
        encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
        shingle_ids = encoded.indices.to_numpy()
        last_seen_in = np.full(len(encoded.dictionary), -1, np.int32)
        components = np.arange(len(nodes))
        for member, partners in enumerate(tile["partners"][order]):
            candidates = np.searchsorted(nodes, partners)
            candidates = candidates[components[candidates] != components[member]]
            if not len(candidates):
                continue
            last_seen_in[shingle_ids[offsets[member] : offsets[member + 1]]] = member
            is_shared = (
                last_seen_in[
                    shingle_ids[ranges(offsets[candidates], sizes[candidates])]
                ]
                == member
            )
            overlap = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                self._is_enough(overlap, sizes[member] + sizes[candidates])
            ]
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[member]
            yield from (
                (nodes[member], other) for other in nodes[matches[first_indices]]
            )

    def _is_enough(self, overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        return overlap * self.denominator >= self.numerator * (summed_sizes - overlap)

    def _union_overlap(
        self, sketch: np.ndarray, earlier: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each candidate shares an ``earlier`` hash, and its shared hash count in the union sketch."""
        ranks = np.searchsorted(sketch, candidates)
        is_earlier = np.zeros(len(sketch) + 1, bool)
        is_earlier[np.searchsorted(sketch, earlier)] = True
        is_shared = sketch[np.minimum(ranks, len(sketch) - 1)] == candidates
        rank_in_union = (
            ranks + np.arange(self.sketch_size) - (is_shared.cumsum(axis=1) - 1)
        )
        return (is_shared & is_earlier[ranks]).any(axis=1), (
            is_shared & (rank_in_union < self.sketch_size)
        ).sum(axis=1)
