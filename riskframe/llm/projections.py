"""Euclidean locality-sensitive hashing with 2-stable projections (Datar et al., 2004) of normalised vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa

from riskframe.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    splitmix64_mix,
    to_struct_array,
)
from riskframe.llm.components import min_reachable_nodes
from riskframe.llm.tiles import Group, tile_pairs
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

WIDTH_PER_DISTANCE = 4
# Comparing a pair is hundreds of times cheaper than shuffling a vector, so prefer fewer tables with larger buckets.
VECTORS_PER_BUCKET = 256
# An extra projection requires more tables, so add one only if it saves at least this fraction of all comparisons.
MIN_SAVING = 0.1
# Number of projection sign bits per signature, and the false negative probability for a pair exactly at the threshold.
SIGNATURE_BITS, SIGNATURE_RISK = 256, 1e-9
CELLS_PER_BATCH = 2**20

SHORTLIST_KEYS = ("first_node", "members_hash", "high_block")
SHORTLIST_COLUMNS = (*SHORTLIST_KEYS, "node", "clique", "block", "table")


def collision_probability(width: float, distance: float) -> float:
    """Return the probability that two points ``distance`` apart collide under one quantised projection."""
    ratio = width / distance
    return (
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
    )


def unlinked_distance_quantiles(sample: np.ndarray, threshold: float) -> list[float]:
    """Return 100 distance quantiles for pairs of normalised sample vectors with cosine below ``threshold``."""
    unit_vectors = _l2_normalize(sample)
    cosines = (unit_vectors @ unit_vectors.T)[np.triu_indices(len(unit_vectors), 1)]
    unlinked_cosines = (
        cosines[cosines < threshold] if (cosines < threshold).any() else [0.0]
    )
    return np.sqrt(
        2 - 2 * np.quantile(unlinked_cosines, np.arange(0.005, 1, 0.01))
    ).tolist()


def max_hamming_distance(threshold: float) -> int:
    """Return the Hamming distance that a pair at ``threshold`` exceeds with probability at most ``SIGNATURE_RISK``."""
    bits = SIGNATURE_BITS
    flip_prob = math.acos(threshold) / math.pi
    pmf = (
        math.comb(bits, count) * flip_prob**count * (1 - flip_prob) ** (bits - count)
        for count in range(bits, 0, -1)
    )
    return sum(tail > SIGNATURE_RISK for tail in accumulate(pmf))


@dataclass(frozen=True)
class HashTables:
    """A set of LSH ``tables``, each bucketing vectors by ``projections`` values of ``floor((a·v + b) / width)``."""

    threshold: float
    width: float
    projections: int
    tables: int
    differing_signs: int
    seed: int
    _drawn: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def plan(
        cls,
        n_vectors: int,
        threshold: float,
        recall: float,
        seed: int,
        unlinked_distances: Sequence[float] = (math.sqrt(2),),
    ) -> HashTables:
        """Choose enough projections to separate dissimilar vectors and enough tables for ``recall`` at the threshold.

        ``unlinked_distances`` are equally likely distances between dissimilar vectors. The default assumes they are
        orthogonal.
        """
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError(
                f"threshold and recall must lie between 0 and 1, not {threshold} and {recall}"
            )
        distance = math.sqrt(2 - 2 * threshold)
        width = WIDTH_PER_DISTANCE * distance
        p_near = collision_probability(width, distance)
        p_far = np.array([collision_probability(width, d) for d in unlinked_distances])
        projections = 1
        while (
            n_vectors * (collision_rate := np.mean(p_far**projections))
            > VECTORS_PER_BUCKET
        ):
            if (
                np.mean(p_far ** (projections + 1))
                > (1 - MIN_SAVING) * p_near * collision_rate
            ):
                break
            projections += 1
        tables = math.ceil(math.log1p(-recall) / math.log1p(-(p_near**projections)))
        return cls(
            threshold, width, projections, tables, max_hamming_distance(threshold), seed
        )

    def locate(self, vectors: pa.ListArray) -> pa.StructArray:
        """Compute the ``cells`` (one bucket per table) and ``signature`` of each non-zero vector."""
        lengths = vectors.value_lengths().to_numpy()
        values = vectors.flatten().to_numpy()
        offsets = lengths_to_offsets(lengths)
        cells = np.empty((len(vectors), self.tables), np.int64)
        signs = np.empty((len(vectors), SIGNATURE_BITS), bool)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            unit_vectors = _l2_normalize(
                values[offsets[rows, None] + np.arange(length)]
            )
            *_, hyperplanes = self._draw(length)
            cells[rows], signs[rows] = (
                self._cells(unit_vectors, self.tables),
                unit_vectors @ hyperplanes > 0,
            )
        signatures = pa.array(map(bytes, np.packbits(signs, axis=1)), pa.binary())
        return to_struct_array(
            cells=to_list_array(
                cells.ravel(), np.arange(len(vectors) + 1) * self.tables
            ),
            signature=signatures,
        )

    def shortlist(self, tile: Group) -> Iterator[list]:
        """Group a tile's members into connected components by signature distance, yielding ``SHORTLIST_COLUMNS`` rows.

        A shortlist's key is derived from its members and their sides, so it is the same in every table that finds it.
        """
        left, right, pair_mask = tile_pairs(tile)
        nodes = tile["node"]
        hamming_distances = np.zeros(pair_mask.shape, np.uint16)
        for words in (
            np.frombuffer(b"".join(tile["signature"]), np.uint64)
            .reshape(len(nodes), -1)
            .T
        ):
            hamming_distances += np.bitwise_count(words[left, None] ^ words[right])
        candidate_pairs = np.nonzero(
            pair_mask & (hamming_distances <= self.differing_signs)
        )
        roots = min_reachable_nodes(
            len(nodes), left[candidate_pairs[0]], right[candidate_pairs[1]]
        )
        is_cross_block, sides = (
            tile[name] != tile["low_block"] for name in ("high_block", "block")
        )
        min_nodes = nodes.copy()
        hashes = np.zeros(len(nodes), np.int64)
        np.minimum.at(min_nodes, roots, nodes)
        np.add.at(hashes, roots, splitmix64_mix(2 * nodes + sides).view(np.int64))
        rows = np.column_stack(
            [
                min_nodes[roots],
                hashes[roots],
                is_cross_block,
                nodes,
                tile["clique"],
                sides,
                tile["table"],
            ]
        )
        yield from rows[np.bincount(roots)[roots] > 1].tolist()

    def compare(self, shortlist: Group) -> Iterator[tuple]:
        """Verify a shortlist's pairs by exact cosine. Yield each matched node, its matching row count and local root.

        A pair is counted only if the first table in which it collides is among the ``tables`` of the shortlist.
        """
        left, right, pair_mask = tile_pairs(shortlist)
        unit_vectors = _l2_normalize(np.stack(shortlist["vector"]))
        is_match = pair_mask & (
            unit_vectors[left] @ unit_vectors[right].T >= self.threshold
        )
        if not is_match.any():
            return
        sources, targets = (
            side[indices] for side, indices in zip((left, right), np.nonzero(is_match))
        )
        table_mask = np.bincount(shortlist["tables"][0]) > 0
        is_first_collision = table_mask[
            _first_collisions(
                self._cells(unit_vectors, len(table_mask)), sources, targets
            )
        ]
        sources = sources[is_first_collision]
        targets = targets[is_first_collision]
        size = len(unit_vectors)
        nodes = shortlist["node"]
        copies = shortlist["copies"]
        match_counts = np.bincount(sources, copies[targets], size) + np.bincount(
            targets, copies[sources], size
        )
        roots = nodes[min_reachable_nodes(size, sources, targets)]
        matched_indices = np.flatnonzero(match_counts)
        yield from zip(
            nodes[matched_indices],
            match_counts[matched_indices].astype(np.int64),
            roots[matched_indices],
        )

    def _cells(self, unit_vectors: np.ndarray, tables: int) -> np.ndarray:
        """Hash unit vectors to buckets in the first ``tables`` tables. The result is deterministic across tasks."""
        (directions, offsets, _), n_hashes = (
            self._draw(unit_vectors.shape[1]),
            tables * self.projections,
        )
        bins = np.floor(
            _quantize(unit_vectors) @ directions[:, :n_hashes] / self.width
            + offsets[:n_hashes]
        )
        hashes = splitmix64_mix(
            bins.astype(np.int64) * len(offsets) + np.arange(n_hashes)
        )
        return hashes.reshape(len(unit_vectors), tables, -1).sum(axis=2).view(np.int64)

    def _draw(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all tables' directions and offsets, and the signature hyperplanes, for dimension ``length``."""
        if length not in self._drawn:
            rng = np.random.default_rng(self.seed)
            n_hashes = self.tables * self.projections
            directions = _quantize(rng.normal(size=(length, n_hashes)))
            offsets = rng.random(n_hashes)
            self._drawn.clear()
            self._drawn[length] = (
                directions,
                offsets,
                rng.normal(size=(length, SIGNATURE_BITS)),
            )
        return self._drawn[length]


def _first_collisions(
    cells: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    batch_size = max(1, CELLS_PER_BATCH // cells.shape[1])
    batches = (
        slice(start, start + batch_size) for start in range(0, len(sources), batch_size)
    )
    return np.concatenate(
        [
            (cells[sources[batch]] == cells[targets[batch]]).argmax(axis=1)
            for batch in batches
        ]
    )


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to 20 fractional bits so that projections are exact regardless of summation order."""
    return np.rint(values * 2**20) / 2**20


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision, dividing by the largest magnitude first to avoid overflow."""
    scaled = vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
