"""Find squares (tandem repeats) and runs of words using a suffix automaton and a link-cut tree over its suffix links.

The states on the path from a prefix to the root represent all suffixes of that prefix. Colouring each state with the
end position of its last occurrence splits the path into single-colour segments. Appending a word recolours that
path, which is the access operation of a link-cut tree (Sleator and Tarjan, 1983), so n words visit O(n log n)
segments. If the distance between a segment's old and new colours is at most its longest suffix length, the two
occurrences are adjacent or overlap: a square ends at the new word, and that distance is its smallest period.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# State 0 is the null sentinel, and colour 0 means "never seen".
_ROOT = 1


def build_suffix_link_tree(
    words: Sequence[int],
) -> tuple[list[int], list[int], list[int]]:
    """Build the suffix automaton; return each state's suffix link and maximum length, and the state of each prefix."""
    transitions = [{}, {}]
    links = [0, 0]
    lengths = [-1, 0]
    prefix_states = [_ROOT]
    for word in words:
        state, new_state = prefix_states[-1], len(links)
        prefix_states.append(new_state)
        transitions.append({})
        links.append(_ROOT)
        lengths.append(lengths[state] + 1)
        while (
            state
            and (target := transitions[state].setdefault(word, new_state)) == new_state
        ):
            state = links[state]
        if not state:
            continue
        if lengths[target] == lengths[state] + 1:
            links[new_state] = target
            continue
        clone = len(links)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        links[target] = links[new_state] = clone
        while transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = links[state]
    return links, lengths, prefix_states[1:]


class ColouredPaths:
    """A link-cut tree with one colour per path. Each path is a splay tree whose root stores the colour."""

    def __init__(self, parents: Sequence[int]):
        self._up = list(parents)
        self._left, self._right, self._colours = ([0] * len(parents) for _ in range(3))

    def recolour(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Recolour the path from a node to the root; return the deepest node and previous colour of each segment."""
        parents = self._up
        right = self._right
        colours = self._colours
        segments, child = [], 0
        while node:
            self._splay(node)
            segments.append((node, colours[node]))
            colours[right[node]] = colours[node]
            right[node] = child
            child, node = node, parents[node]
        colours[child] = colour
        return segments

    def _splay(self, node: int) -> None:
        parents = self._up
        left = self._left
        right = self._right
        while left[parent := parents[node]] == node or right[parent] == node:
            grandparent = parents[parent]
            if left[grandparent] == parent or right[grandparent] == parent:
                self._rotate(
                    parent
                    if (left[grandparent] == parent) == (left[parent] == node)
                    else node
                )
            self._rotate(node)

    def _rotate(self, node: int) -> None:
        parents = self._up
        left = self._left
        right = self._right
        parent = parents[node]
        grandparent = parents[parent]
        if left[grandparent] == parent:
            left[grandparent] = node
        elif right[grandparent] == parent:
            right[grandparent] = node
        same_side, opposite_side = (
            (left, right) if left[parent] == node else (right, left)
        )
        inner_child = same_side[parent] = opposite_side[node]
        opposite_side[node] = parents[inner_child] = parent
        parents[parent], parents[node] = node, grandparent
        self._colours[node] = self._colours[parent]


def find_primitive_squares(words: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield (start of the enclosing run, end, period) for every square that has no smaller period."""
    links, lengths, prefix_states = build_suffix_link_tree(words)
    last_ends = ColouredPaths(links)
    for end, prefix_state in enumerate(prefix_states, start=1):
        for state, previous_end in last_ends.recolour(prefix_state, end):
            if previous_end and end - previous_end <= lengths[state]:
                yield previous_end - lengths[state], end, end - previous_end


def find_maximal_runs(words: Sequence[int]) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for each run of at least two periods, sorted by start and period."""
    run_ends = {
        (start, period): end for start, end, period in find_primitive_squares(words)
    }
    return [
        (start, end - start, period)
        for (start, period), end in sorted(run_ends.items())
    ]
