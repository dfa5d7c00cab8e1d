"""A generalized suffix automaton over the words of benchmark items (Blumer et al., 1985 and 1987).

It accepts every word n-gram of any item, using at most two states per word. While scanning a text, it tracks
the longest match ending at the current word in amortized constant time per word.
"""

import sys
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

_ROOT = 0


class BenchmarkItem(NamedTuple):
    """A benchmark item. ``window`` is the number of consecutive matching words that counts as contamination."""

    item_id: str | None
    words: Sequence[Hashable]
    window: int


class SuffixAutomaton:
    """Finds benchmark n-grams in texts, where n is each item's ``window``.

    A state represents word sequences that are suffixes of one another, up to ``_longest`` words long. Its suffix
    link (``_link``) points to the state of the next shorter suffix.
    """

    def __init__(self, items: Sequence[BenchmarkItem]):
        self._next: list[dict[Hashable, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for item in items:
            state = _ROOT
            for word in item.words:
                state = self._extend(state, word)

        # Each state stores its own n-grams plus those inherited through suffix links, longest first.
        ngrams_by_state = self._windows_by_state(items)
        self._windows: list[tuple[tuple[int, frozenset], ...]] = [()] * len(self._next)
        for state in sorted(range(1, len(self._next)), key=self._longest.__getitem__):
            state_ngrams = tuple(
                (size, frozenset(ids))
                for size, ids in sorted(
                    ngrams_by_state.get(state, {}).items(), reverse=True
                )
            )
            self._windows[state] = state_ngrams + self._windows[self._link[state]]
        self._shortest = [
            ngrams[-1][0] if ngrams else sys.maxsize for ngrams in self._windows
        ]

    def occurrences(
        self, words: Iterable[Hashable]
    ) -> Iterator[tuple[int, int, frozenset]]:
        """Yield the start, exclusive end and item ids of every matching n-gram in a text, ordered by end offset."""
        transitions = self._next
        suffix_links = self._link
        longest = self._longest
        shortest = self._shortest
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = longest[state]
            if state := transitions[state].get(word, _ROOT):
                match_length += 1
                if match_length >= shortest[state]:
                    yield from (
                        (end - size, end, ids)
                        for size, ids in self._windows[state]
                        if size <= match_length
                    )

    def _new_state(
        self, transitions: dict[Hashable, int], suffix_link: int, longest: int
    ) -> int:
        self._next.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(longest)
        return len(self._next) - 1

    def _extend(self, last: int, word: Hashable) -> int:
        """Append a word to the item prefix ending at state ``last`` and return the resulting state."""
        if word in self._next[last]:
            return self._exactly_after(last, word)
        new_state = self._new_state({}, _ROOT, self._longest[last] + 1)
        while last >= _ROOT and word not in self._next[last]:
            self._next[last][word] = new_state
            last = self._link[last]
        if last >= _ROOT:
            self._link[new_state] = self._exactly_after(last, word)
        return new_state

    def _exactly_after(self, state: int, word: Hashable) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self._next[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._new_state(
            self._next[target].copy(), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= _ROOT and self._next[state][word] == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def _windows_by_state(
        self, items: Sequence[BenchmarkItem]
    ) -> dict[int, dict[int, set]]:
        """Return the ids of the items containing each n-gram, keyed by state and then by n-gram size."""
        ngrams_by_state: dict[int, dict[int, set]] = defaultdict(
            lambda: defaultdict(set)
        )
        for item in items:
            state = _ROOT
            for end, word in enumerate(item.words, 1):
                state = self._next[state][word]
                while self._longest[self._link[state]] >= item.window:
                    state = self._link[state]
                if end >= item.window:
                    ngrams_by_state[state][item.window].add(item.item_id)
        return ngrams_by_state
