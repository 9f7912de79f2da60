"""Probabilistic automata that model token formats, inferred by merging the states of a prefix tree.

Inference uses ALERGIA (Carrasco and Oncina, 1994). The tree branches on character classes, since otherwise every
random token would get its own branch, while each state counts the exact characters it emits. A fixed prefix
therefore becomes a chain of high-probability transitions, and a random body becomes a loop over its alphabet.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from riskframe.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Character classes allowed in tokens. Hexadecimal letters are in separate classes from the other letters.
CLASSES = (
    string.digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
    *"+/_.=-",
)
ALPHABET = "".join(CLASSES).encode()
END = len(CLASSES)

_SIZES = np.array([*map(len, CLASSES), 1])
_CLASS_OF_LETTER = np.repeat(np.arange(END), _SIZES[:END])
_TO_LETTERS = bytes.maketrans(ALPHABET, bytes(range(len(ALPHABET))))
_TO_CLASSES = bytes.maketrans(
    ALPHABET + b"\n", bytes([*_CLASS_OF_LETTER.tolist(), END])
)


class _State:
    """An automaton state with its visit count, outgoing counts per symbol (character class or END), and children."""

    __slots__ = ("visits", "exits", "children")

    def __init__(self):
        self.visits, self.exits, self.children = 0, {}, {}

    def resembles(self, other: _State, bound_scale: float) -> bool:
        """Return whether two states and their corresponding descendants pass the Hoeffding compatibility test."""
        pairs = [(self, other)]
        while pairs:
            first, second = pairs.pop()
            tolerance = bound_scale * (first.visits**-0.5 + second.visits**-0.5)
            if tolerance < 1:
                if first.distance(second) > tolerance:
                    return False
                shared_symbols = first.children.keys() & second.children.keys()
                pairs += (
                    (first.children[symbol], second.children[symbol])
                    for symbol in shared_symbols
                )
        return True

    def distance(self, other: _State) -> float:
        """Return the maximum absolute difference between the two states' outgoing symbol probabilities."""
        return max(
            abs(
                self.exits.get(symbol, 0) / self.visits
                - other.exits.get(symbol, 0) / other.visits
            )
            for symbol in self.exits.keys() | other.exits.keys()
        )

    def log_likelihood(self, subtree: _State) -> float:
        """Return the log-likelihood of a subtree's tokens under the automaton starting at this state."""
        pairs, total = [(self, subtree)], 0.0
        while pairs:
            model, sample = pairs.pop()
            if not sample.exits.keys() <= model.exits.keys():
                return -math.inf
            total += sum(
                count * math.log(model.exits[symbol] / model.visits)
                for symbol, count in sample.exits.items()
            )
            pairs += (
                (model.children[symbol], child)
                for symbol, child in sample.children.items()
            )
        return total

    def absorb(self, subtree: _State) -> None:
        """Merge a subtree's counts into this state and its descendants."""
        pairs = [(self, subtree)]
        while pairs:
            target, source = pairs.pop()
            target.visits += source.visits
            for symbol, count in source.exits.items():
                target.exits[symbol] = target.exits.get(symbol, 0) + count
            for symbol, child in source.children.items():
                if target.children.setdefault(symbol, child) is not child:
                    pairs.append((target.children[symbol], child))


def _build_prefix_tree(tokens: Sequence[bytes]) -> _State:
    root = _State()
    for symbols, count in Counter(
        (token + b"\n").translate(_TO_CLASSES) for token in sorted(tokens)
    ).items():
        state = root
        for symbol in symbols:
            state.visits += count
            state.exits[symbol] = state.exits.get(symbol, 0) + count
            if symbol != END:
                state = state.children.get(symbol) or state.children.setdefault(
                    symbol, _State()
                )
    return root


def _merge_states(root: _State, significance: float, min_support: int) -> np.ndarray:
    """Merge each branch, most frequent first, into the closest compatible state and return the transition table.

    A branch below ``min_support`` is merged into the state that maximizes its likelihood. If no state accepts it, or
    if it branches directly from the root, it leads to a rejecting sink state. Nothing is merged into the start state.
    """
    bound_scale = math.sqrt(math.log(2 / significance) / 2)
    state_ids = {root: 0}
    rejected = set()
    while branches := [
        (parent, symbol, child)
        for parent in state_ids
        for symbol, child in parent.children.items()
        if child not in state_ids and child not in rejected
    ]:
        parent, symbol, child = max(branches, key=lambda branch: branch[2].visits)
        candidates = list(state_ids)[1:]
        if child.visits >= min_support:
            target = next(
                (
                    s
                    for s in sorted(candidates, key=child.distance)
                    if s.resembles(child, bound_scale)
                ),
                None,
            )
        else:
            scores = {None: -math.inf} | {
                s: s.log_likelihood(child) for s in candidates if parent is not root
            }
            target = max(scores, key=scores.get)
        if target is not None:
            parent.children[symbol] = target
            target.absorb(child)
        elif child.visits >= min_support:
            state_ids[child] = len(state_ids)
        else:
            rejected.add(child)
    sink_id = len(state_ids)
    by_class = [
        [state_ids.get(state.children.get(symbol), sink_id) for symbol in range(END)]
        for state in state_ids
    ]
    return np.array([*by_class, [sink_id] * END])[:, _CLASS_OF_LETTER]


@dataclass(frozen=True, eq=False)
class Grammar:
    """A deterministic automaton with per-state log-probabilities: ``steps`` by character and ``stops`` by length.

    Loops do not constrain token length, so a state only accepts within the range of lengths observed to end there.
    """

    transitions: np.ndarray
    steps: np.ndarray
    stops: np.ndarray

    @classmethod
    def infer(
        cls, tokens: Sequence[bytes], significance: float = 0.01, min_support: int = 20
    ) -> Grammar:
        """Infer a grammar from tokens over ``ALPHABET``, excluding formats with insufficient support."""
        transitions = _merge_states(
            _build_prefix_tree(tokens), significance, min_support
        )
        states, char_ids, offsets, final_states = _walk(transitions, tokens)
        lengths = np.diff(offsets)
        accepted = final_states < len(transitions) - 1
        counts = np.zeros(transitions.shape)
        ends = np.zeros((len(transitions), lengths.max(initial=0) + 1))
        np.add.at(
            counts, (states, char_ids), accepted[offsets_to_parent_indices(offsets)]
        )
        np.add.at(ends, (final_states, lengths), accepted)
        visits = np.maximum(counts.sum(axis=1) + ends.sum(axis=1), 1)[:, None]
        in_range = (ends.cumsum(axis=1) > 0) & (
            ends[:, ::-1].cumsum(axis=1)[:, ::-1] > 0
        )
        steps = _smooth_within_classes(counts) / visits
        stops = in_range * ends.sum(axis=1, keepdims=True) / visits
        with np.errstate(divide="ignore"):
            return cls(
                transitions,
                np.log(steps),
                np.log(stops / (_total(transitions, steps, stops) or 1)),
            )

    def log_likelihoods(self, tokens: Sequence[bytes]) -> np.ndarray:
        """Return the log-probability of each token, or ``-inf`` if it does not match the format."""
        valid_indices = [
            i for i, token in enumerate(tokens) if len(token) < self.stops.shape[1]
        ]
        states, char_ids, offsets, final_states = _walk(
            self.transitions, [tokens[i] for i in valid_indices]
        )
        scores = np.full(len(tokens), -np.inf)
        scores[valid_indices] = self.stops[final_states, np.diff(offsets)]
        scores[valid_indices] += np.bincount(
            offsets_to_parent_indices(offsets),
            self.steps[states, char_ids],
            len(valid_indices),
        )
        return scores


def _walk(transitions: np.ndarray, tokens: Sequence[bytes]) -> tuple[np.ndarray, ...]:
    """Run the automaton over all tokens at once.

    Return the state before each character, the character ids, the token offsets, and each token's final state.
    """
    char_ids = np.frombuffer(b"".join(tokens).translate(_TO_LETTERS), np.uint8)
    offsets = lengths_to_offsets(np.fromiter(map(len, tokens), int))
    states = np.zeros(len(char_ids), int)
    final_states = np.zeros(len(tokens), int)
    active = np.arange(len(tokens))
    positions = offsets[:-1]
    while (unfinished := positions < offsets[active + 1]).any():
        active = active[unfinished]
        positions = positions[unfinished]
        states[positions] = final_states[active]
        final_states[active] = transitions[final_states[active], char_ids[positions]]
        positions = positions + 1
    return states, char_ids, offsets, final_states


def _smooth_within_classes(counts: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell smoothing within each class; the more distinct characters seen, the stronger the smoothing."""
    same_class = (_CLASS_OF_LETTER[:, None] == _CLASS_OF_LETTER).astype(float)
    totals = counts @ same_class
    n_distinct = (counts > 0) @ same_class
    return (
        totals
        * (counts + n_distinct / _SIZES[_CLASS_OF_LETTER])
        / np.maximum(totals + n_distinct, 1)
    )


def _total(transitions: np.ndarray, steps: np.ndarray, stops: np.ndarray) -> float:
    """Return the total probability mass of all tokens that the automaton accepts."""
    state_probs = np.eye(1, len(transitions))[0]
    total = 0.0
    for stop_probs in stops.T:
        total += state_probs @ stop_probs
        state_probs = np.bincount(
            transitions.ravel(),
            (state_probs[:, None] * steps).ravel(),
            len(transitions),
        )
    return total


@dataclass(frozen=True, eq=False)
class BackgroundModel:
    """An automaton for ordinary tokens, with fixed states so that a corpus of any size aggregates to one count table.

    A state encodes the position, the alphanumeric classes seen so far, and whether the last character was punctuation.
    """

    SHAPE = (64, 2**5, 2, END + 1)

    log_probabilities: np.ndarray

    @classmethod
    def cells(cls, tokens: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token index and the flat (state, class) cell index of each character and end marker."""
        symbols = np.frombuffer(
            b"".join(token + b"\n" for token in tokens).translate(_TO_CLASSES), np.uint8
        )
        offsets = np.r_[0, np.flatnonzero(symbols == END) + 1]
        token_idx = offsets_to_parent_indices(offsets)
        seen = np.zeros(len(symbols), int)
        for symbol in range(5):
            prefix_counts = lengths_to_offsets(symbols == symbol)
            seen += (prefix_counts[:-1] > prefix_counts[offsets[token_idx]]) << symbol
        positions = np.minimum(
            np.arange(len(symbols)) - offsets[token_idx], cls.SHAPE[0] - 1
        )
        return token_idx, np.ravel_multi_index(
            (positions, seen, _SIZES[np.roll(symbols, 1)] == 1, symbols), cls.SHAPE
        )

    @classmethod
    def of_counts(cls, cells: np.ndarray, counts: np.ndarray) -> BackgroundModel:
        """Estimate probabilities from cell counts with add-one (Laplace) smoothing."""
        table = np.bincount(cells, counts, math.prod(cls.SHAPE)).reshape(cls.SHAPE) + 1
        return cls(
            np.log(
                table / table.sum(axis=-1, keepdims=True) / _SIZES, dtype=np.float32
            ).ravel()
        )

    def log_likelihoods(self, tokens: Sequence[bytes]) -> np.ndarray:
        """Return the log-probability of each token."""
        token_idx, cells = self.cells(tokens)
        return np.bincount(token_idx, self.log_probabilities[cells], len(tokens))
