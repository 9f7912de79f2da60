"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1987).

At each position in a text, the automaton finds the longest word sequence ending there that occurs in any
item. States that represent item windows (word n-grams) are marked, so matches can be traced to their items.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from riskframe.llm.arrays import (
    PairHashTable,
    lengths_to_offsets,
    distinct_pairs,
    to_list_array,
    offsets_to_parent_indices,
    ranges,
    to_struct_array,
)
from riskframe.llm.texts import NOT_ALPHANUMERIC, Words, code_points_between
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

ROOT, NONE = 0, -1
# Below this many segments, a scalar loop is faster than vectorised traversal.
MIN_PARALLEL_STRETCHES = 32


class _AutomatonBuilder:
    """Incremental builder that stores each state's transitions (``moves``), suffix link and maximum length."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [NONE], [0]

    def extend(self, last: int, word: int) -> int:
        """Append a word to the item prefix represented by state ``last``; return the state of the extended prefix."""
        if word in self.moves[last]:
            return self._solid_move(last, word)
        new_state = self._add({}, ROOT, self.lengths[last] + 1)
        while last != NONE and word not in self.moves[last]:
            self.moves[last][word] = new_state
            last = self.links[last]
        if last != NONE:
            self.links[new_state] = self._solid_move(last, word)
        return new_state

    def _solid_move(self, state: int, word: int) -> int:
        """Follow a transition, first cloning the target state if it also represents longer sequences."""
        target = self.moves[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state != NONE and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1


class SuffixAutomaton:
    """Match item windows in texts. A window is ``window`` consecutive words of an item, or an entire shorter item."""

    def __init__(self, item_ids: pa.Array, item_texts: pa.Array, window: int):
        words = Words(item_texts, NOT_ALPHANUMERIC)
        builder = _AutomatonBuilder()
        prefix_states = []
        for start, end in pairwise(words.bounds):
            state = ROOT
            for word in words.ids[start:end].tolist():
                state = builder.extend(state, word)
                prefix_states.append(state)
        self.item_ids = item_ids
        self.word_ids = {
            word: index for index, word in enumerate(words.vocabulary.to_pylist())
        }
        self.links = np.array(builder.links, np.int32)
        self.lengths = np.array(builder.lengths, np.int32)
        sources = offsets_to_parent_indices(
            lengths_to_offsets(np.fromiter(map(len, builder.moves), int))
        )
        labels = np.fromiter(chain.from_iterable(builder.moves), np.int32)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, builder.moves)), np.int32
        )
        self.moves = PairHashTable(sources, labels, targets, NONE)
        self._mark_windows(np.array(prefix_states, np.int32), words, window)

    def _mark_windows(
        self, prefix_states: np.ndarray, words: Words, window: int
    ) -> None:
        """Record the width and items of each window state, and every state's nearest window state by suffix link."""
        item_indices = offsets_to_parent_indices(words.bounds)
        is_window_end = (
            self.lengths[prefix_states]
            >= np.minimum(words.counts, window)[item_indices]
        )
        truncated_states = self._nearest_suffix(
            (self.lengths[self.links] < window) | (self.links == NONE)
        )
        window_states, self.marked_items = distinct_pairs(
            truncated_states[prefix_states[is_window_end]], item_indices[is_window_end]
        )
        self.item_bounds = lengths_to_offsets(
            np.bincount(window_states, minlength=len(self.links))
        )
        self.widths = np.minimum(self.lengths, window)
        self.nearest_marked = self._nearest_suffix(
            (np.diff(self.item_bounds) > 0) | (self.links == NONE)
        )

    def _nearest_suffix(self, is_target: np.ndarray) -> np.ndarray:
        nearest = np.where(
            is_target, np.arange(len(is_target), dtype=np.int32), self.links
        )
        while not np.array_equal(ancestors := nearest[nearest], nearest):
            nearest = ancestors
        return nearest

    def match(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Return a per-word hit mask and match lengths, followed by the text indices and item ids of matching pairs."""
        states, match_lengths = self._walk(words)
        word_to_text = offsets_to_parent_indices(words.bounds)
        coverage_deltas = np.zeros(len(states) + 1, np.int32)
        text_indices = [word_to_text[:0]]
        matched_states = [states[:0]]
        for ends, window_states in self._windows(states, match_lengths):
            np.add.at(coverage_deltas, ends + 1 - self.widths[window_states], 1)
            coverage_deltas[ends + 1] -= 1
            text_indices.append(word_to_text[ends])
            matched_states.append(window_states)
        text_indices, matched_states = distinct_pairs(
            np.concatenate(text_indices), np.concatenate(matched_states)
        )
        counts = self.item_bounds[matched_states + 1] - self.item_bounds[matched_states]
        item_indices = self.marked_items[
            ranges(self.item_bounds[matched_states], counts)
        ]
        text_indices, item_indices = distinct_pairs(
            text_indices.repeat(counts), item_indices
        )
        return (
            coverage_deltas.cumsum()[:-1] > 0,
            match_lengths,
            text_indices,
            self.item_ids.take(item_indices),
        )

    def _walk(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and match length after each word.

        A bigram that occurs in no item resets the match, regardless of the preceding words. These
        positions split the texts into short, independent segments that are traversed in parallel.
        """
        unknown_id = len(self.word_ids)
        vocab_ids = np.array(
            [
                self.word_ids.get(word, unknown_id)
                for word in words.vocabulary.to_pylist()
            ],
            np.int32,
        )
        labels = vocab_ids[words.ids]
        states = np.maximum(self.moves.get(np.zeros_like(vocab_ids), vocab_ids), ROOT)[
            words.ids
        ]
        match_lengths = (states != ROOT).astype(np.int32)
        is_continuation = np.zeros(len(states) + 1, bool)
        bigram_ends = np.flatnonzero(match_lengths[:-1] & match_lengths[1:]) + 1
        is_continuation[bigram_ends] = (
            self.moves.get(states[bigram_ends - 1], labels[bigram_ends]) != NONE
        )
        is_continuation[words.bounds] = False
        positions = np.flatnonzero(is_continuation[1:] & ~is_continuation[:-1]) + 1
        while len(positions) >= MIN_PARALLEL_STRETCHES:
            state = states[positions - 1]
            length = match_lengths[positions - 1]
            label = labels[positions]
            target = self.moves.get(state, label)
            while len(unmatched := np.flatnonzero(target == NONE)):
                state[unmatched] = self.links[state[unmatched]]
                length[unmatched] = self.lengths[state[unmatched]]
                target[unmatched] = self.moves.get(state[unmatched], label[unmatched])
            states[positions], match_lengths[positions] = target, length + 1
            positions = positions[is_continuation[positions + 1]] + 1
        segment_ends = np.flatnonzero(~is_continuation)
        for start, end in zip(
            positions, segment_ends[np.searchsorted(segment_ends, positions)]
        ):
            steps = self._walk_alone(
                int(states[start - 1]),
                int(match_lengths[start - 1]),
                labels[start:end].tolist(),
            )
            states[start:end], match_lengths[start:end] = zip(*steps)
        return states, match_lengths

    def _walk_alone(
        self, state: int, length: int, labels: Sequence[int]
    ) -> Iterator[tuple[int, int]]:
        get_transition = lru_cache(maxsize=4096)(self.moves.get_one)
        for label in labels:
            while (target := get_transition(state, label)) == NONE:
                state = self.links.item(state)
                length = self.lengths.item(state)
            state, length = target, length + 1
            yield state, length

    def _windows(
        self, states: np.ndarray, match_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and states of matched windows, longest first at each position."""
        ends = np.flatnonzero(self.nearest_marked[states])
        window_states = self.nearest_marked[states[ends]]
        while len(ends):
            is_full_match = match_lengths[ends] >= self.widths[window_states]
            yield ends[is_full_match], window_states[is_full_match]
            window_states = self.nearest_marked[self.links[window_states]]
            ends = ends[window_states != ROOT]
            window_states = window_states[window_states != ROOT]


def scan(automata: Iterable[SuffixAutomaton], texts: pa.Array) -> pa.StructArray:
    """Return each text's word count, longest match, matched item ids, and matched spans in words and code points.

    ``matches_again`` is true if removing those spans would create a new match from the remaining words.
    """
    matches = _find_matches(automata, texts)
    cleaned_texts = [None] * len(texts)
    for i in np.flatnonzero(matches["spans"].value_lengths()):
        text = texts[i].cast(pa.binary()).as_py().decode(errors="replace")
        offsets = [
            0,
            *(
                offset
                for span in matches["spans"][i].as_py()
                for offset in span.values()
            ),
            len(text),
        ]
        cleaned_texts[i] = "".join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
    rematch_counts = _find_matches(automata, pa.array(cleaned_texts, pa.string()))[
        "spans"
    ].value_lengths()
    return to_struct_array(**matches, matches_again=rematch_counts.to_numpy() > 0)


def _find_matches(
    automata: Iterable[SuffixAutomaton], texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    words = Words(texts, NOT_ALPHANUMERIC)
    hit_mask = False
    match_lengths = 0
    item_matches = []
    for automaton in automata:
        automaton_hits, automaton_lengths, *text_item_pairs = automaton.match(words)
        hit_mask = hit_mask | automaton_hits
        match_lengths = np.maximum(match_lengths, automaton_lengths)
        item_matches.append(text_item_pairs)
    text_indices, item_ids = (
        concat(parts)
        for concat, parts in zip((np.concatenate, pa.concat_arrays), zip(*item_matches))
    )
    longest_match = np.maximum.reduceat(
        np.append(match_lengths, 0), words.bounds[:-1]
    ) * (words.counts > 0)
    return dict(
        n_words=words.counts,
        longest_match=longest_match.astype(np.int64),
        item_ids=to_list_array(
            item_ids.take(np.argsort(text_indices)),
            lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
        ),
        **_spans(
            words, offsets_to_parent_indices(words.bounds), np.flatnonzero(hit_mask)
        ),
    )


def _spans(
    words: Words, word_to_text: np.ndarray, hit_indices: np.ndarray
) -> dict[str, pa.Array]:
    """Merge consecutive matched words within each text into spans."""
    is_boundary = (
        np.diff(hit_indices + word_to_text[hit_indices], prepend=-2, append=-2) != 1
    )
    first = hit_indices[is_boundary[:-1]]
    last = hit_indices[is_boundary[1:]]
    text_indices = word_to_text[first]
    offsets = np.searchsorted(first, words.bounds)
    word_spans = (np.stack([first, last + 1]) - words.bounds[text_indices]).astype(
        np.int32
    )
    byte_spans = np.stack([words.starts[first], words.ends[last]])
    char_spans = code_points_between(
        words.data, words.text_bounds[text_indices], byte_spans
    )
    return {
        name: to_list_array(to_struct_array(start=starts, end=ends), offsets)
        for name, (starts, ends) in {
            "word_spans": word_spans,
            "spans": char_spans,
        }.items()
    }
