"""A generalised suffix automaton: a compact index of every substring of a set of sequences."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Finds n-grams of the indexed items in a stream of word ids.

    Item `i` contributes all its n-grams (windows) of `ngram_sizes[i]` words. A state represents
    substrings with the same end positions in the items. They are suffixes of the longest such
    substring, and the state's suffix link points to the next shorter suffixes.
    """

    def __init__(
        self, items: Sequence[Sequence[int]], ngram_sizes: Sequence[int]
    ) -> None:
        self._edges: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for item in items:
            state = ROOT
            for word in item:
                state = self._extend(state, word)
        self.narrowest = min((size for size in ngram_sizes if size), default=1)
        self._windows = self._place_windows(items, ngram_sizes)
        self._nearest_window = self._link_windows()

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield (end, length, state) for the longest match ending at each word.

        Matches shorter than the smallest n-gram size are skipped.
        """
        edges = self._edges
        link = self._link
        longest = self._longest
        min_size = self.narrowest
        state, length = ROOT, 0
        for end, word in enumerate(words, 1):
            while state != ROOT and word not in edges[state]:
                state = link[state]
                length = longest[state]
            state = edges[state].get(word, ROOT)
            length = length + 1 if state != ROOT else 0
            if length >= min_size:
                yield end, length, state

    def occurrences(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield (end, size, state) for every n-gram occurrence, ordered by end position."""
        for end, length, state in self.matches(words):
            state = self._nearest_window[state]
            while state != ROOT:
                ngram_sizes = self._windows[state]
                yield from (
                    (end, size, state) for size in ngram_sizes if size <= length
                )
                state = self._nearest_window[self._link[state]]

    def items_with(self, size: int, state: int) -> set[int]:
        """Return the indices of the items containing the n-gram identified by `size` and `state`."""
        return self._windows[state][size]

    def _extend(self, last: int, word: int) -> int:
        if word in self._edges[last]:
            return self._exact_successor(last, word)
        state = self._add_state(self._longest[last] + 1, ROOT, {})
        while last >= 0 and word not in self._edges[last]:
            self._edges[last][word] = state
            last = self._link[last]
        if last >= 0:
            self._link[state] = self._exact_successor(last, word)
        return state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the next state for `word`, cloning it if it also represents longer substrings."""
        target = self._edges[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(length, self._link[target], dict(self._edges[target]))
        self._link[target] = clone
        while state >= 0 and self._edges[state].get(word) == target:
            self._edges[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, max_length: int, suffix_link: int, edges: dict[int, int]
    ) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._edges.append(edges)
        return len(self._edges) - 1

    def _place_windows(
        self, items: Sequence[Sequence[int]], ngram_sizes: Sequence[int]
    ) -> dict[int, dict[int, set[int]]]:
        """Index items by state and n-gram size. Identical n-grams across items share one entry."""
        windows = defaultdict(dict)
        for item_index, (item, size) in enumerate(zip(items, ngram_sizes)):
            state = ROOT
            for end, word in enumerate(item, 1):
                state = self._edges[state][word]
                while self._longest[self._link[state]] >= size:
                    state = self._link[state]
                if end >= size:
                    windows[state].setdefault(size, set()).add(item_index)
        return dict(windows)

    def _link_windows(self) -> list[int]:
        """Map each state to the first state on its suffix link path with an n-gram, or the root."""
        nearest = [ROOT] * len(self._link)
        for state in sorted(range(1, len(nearest)), key=self._longest.__getitem__):
            nearest[state] = (
                state if state in self._windows else nearest[self._link[state]]
            )
        return nearest
