"""Generalised suffix automaton that recognises every substring of a set of sequences."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence

ROOT_STATE = 0

# A window size and the names of the sequences that contain that window.
Window = tuple[int, frozenset]


class SuffixAutomaton:
    """Find all occurrences of the named sequences' windows (n-grams) in one pass over a stream.

    Each entry is a ``(name, sequence, window_size)`` tuple. A state represents the substrings that
    share the same end positions; ``length`` is the length of the longest, and ``link`` is the suffix
    link to the state of the next shorter suffix. There are at most two states per input symbol.
    """

    def __init__(self, entries: Sequence[tuple[Hashable, Sequence[int], int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link: list[int | None] = [None]
        self.length = [0]
        for _, sequence, _ in entries:
            state = ROOT_STATE
            for symbol in sequence:
                state = self._extend(state, symbol)
        self.windows = self._windows_by_state(entries)

    def longest_matches(self, stream: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the length and state of the longest matching substring ending at each symbol.

        The windows ending there are the entries of ``windows[state]`` no longer than the match.
        """
        transitions = self.moves
        link = self.link
        length = self.length
        state, match_length = ROOT_STATE, 0
        for symbol in stream:
            while (
                next_state := transitions[state].get(symbol)
            ) is None and state != ROOT_STATE:
                state = link[state]
                match_length = length[state]
            if next_state is not None:
                state, match_length = next_state, match_length + 1
            yield match_length, state

    def _extend(self, last_state: int, symbol: int) -> int:
        if symbol in self.moves[last_state]:
            return self._exact_successor(last_state, symbol)
        new_state = self._add_state(self.length[last_state] + 1, ROOT_STATE, {})
        suffix_state = last_state
        while suffix_state is not None and symbol not in self.moves[suffix_state]:
            self.moves[suffix_state][symbol] = new_state
            suffix_state = self.link[suffix_state]
        if suffix_state is not None:
            self.link[new_state] = self._exact_successor(suffix_state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the successor on ``symbol`` with length ``length[state] + 1``, cloning if needed."""
        target = self.moves[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            self.length[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state is not None and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _windows_by_state(self, entries: Sequence) -> list[tuple[Window, ...]]:
        names_by_state = defaultdict(lambda: defaultdict(set))
        for name, sequence, window_size in entries:
            state = ROOT_STATE
            for prefix_length, symbol in enumerate(sequence, 1):
                state = self.moves[state][symbol]
                while self.length[self.link[state]] >= window_size:
                    state = self.link[state]
                if prefix_length >= window_size:
                    names_by_state[state][window_size].add(name)
        windows = [()] * len(self.moves)
        for state in sorted(range(1, len(windows)), key=self.length.__getitem__):
            state_windows = [
                (window_size, frozenset(names))
                for window_size, names in names_by_state.pop(state, {}).items()
            ]
            windows[state] = (*state_windows, *windows[self.link[state]])
        return windows
