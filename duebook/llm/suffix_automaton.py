"""Suffix automaton for linear-time substring matching, even on repetitive input (Blumer et al., 1985)."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Automaton that accepts every substring of a token sequence.

    A state represents the substrings that share the same set of end positions. Each state stores
    its transitions, the length of its longest substring, the end of that substring's first
    occurrence, and its suffix link (the state of the longest suffix that also ends elsewhere).
    """

    def __init__(self, tokens: Iterable[int]):
        self._moves: list[dict[int, int]] = []
        self._longest: list[int] = []
        self._first_end: list[int] = []
        self._fallback: list[int | None] = []
        last_state = self._add_state({}, longest=0, first_end=0, fallback=None)
        for token in tokens:
            last_state = self._append(last_state, token)

    def maximal_matches(self, text: Sequence[int]) -> Iterator[tuple[int, int, int]]:
        """Yield each substring match in ``text`` that is not contained in a longer match.

        A match is a tuple of (start in ``text``, length, first start in the indexed sequence).
        """
        state = length = 0
        for end, token in enumerate([*text, None]):
            if length and token not in self._moves[state]:
                yield end - length, length, self._first_end[state] - length
            while state and token not in self._moves[state]:
                state = self._fallback[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1

    def _add_state(
        self, transitions: dict, longest: int, first_end: int, fallback: int | None
    ) -> int:
        self._moves.append(transitions)
        self._longest.append(longest)
        self._first_end.append(first_end)
        self._fallback.append(fallback)
        return len(self._moves) - 1

    def _append(self, last_state: int, token: int) -> int:
        """Extend the automaton by one token and return the state of the full sequence."""
        transitions = self._moves
        max_lengths = self._longest
        suffix_links = self._fallback
        new_length = max_lengths[last_state] + 1
        new_state = self._add_state({}, new_length, new_length, fallback=0)
        state = last_state
        while state is not None and token not in transitions[state]:
            transitions[state][token] = new_state
            state = suffix_links[state]
        if state is None:
            return new_state

        suffix_links[new_state] = target = transitions[state][token]
        if max_lengths[target] > max_lengths[state] + 1:
            # Only the target's shorter substrings also end here, so split them off into a clone.
            suffix_links[new_state] = suffix_links[target] = clone = self._add_state(
                dict(transitions[target]),
                max_lengths[state] + 1,
                self._first_end[target],
                suffix_links[target],
            )
            while state is not None and transitions[state][token] == target:
                transitions[state][token] = clone
                state = suffix_links[state]
        return new_state
