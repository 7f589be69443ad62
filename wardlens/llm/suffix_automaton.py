"""A generalized suffix automaton (Blumer et al., 1987) over multiple token sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT_STATE = 0


class SuffixAutomaton:
    """Recognizes every substring of the templates, using space linear in their total length."""

    def __init__(self, templates: Sequence[Sequence[Hashable]]):
        self._moves: list[dict] = [{}]
        self._link, self._longest = [-1], [0]
        self._ends: list[list[tuple[int, int]]] = [[]]
        for template_idx, template in enumerate(templates):
            state = _ROOT_STATE
            for end, token in enumerate(template, 1):
                state = self._extend(state, token)
                self._ends[state].append((template_idx, end))
        self._linked_from: list[list[int]] = [[] for _ in self._link]
        for state, link in enumerate(self._link[1:], 1):
            self._linked_from[link].append(state)

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        state = length = 0
        for token in tokens:
            while state != _ROOT_STATE and token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (template, end, length) wherever a match or its ``min_length`` suffix occurs."""
        visited = None
        while length >= min_length:
            queue = [state]
            for node in queue:
                queue += (
                    child for child in self._linked_from[node] if child != visited
                )
                yield from (
                    (template_idx, end, length)
                    for template_idx, end in self._ends[node]
                )
            visited, state = state, self._link[state]
            length = self._longest[state]

    def _extend(self, state: int, token: Hashable) -> int:
        if token in self._moves[state]:
            return self._exact_target(state, token)
        new_state = self._add_state(self._longest[state] + 1, _ROOT_STATE, {})
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: Hashable) -> int:
        """Return the state after ``token``, cloning it if it also represents longer strings."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        transitions = dict(self._moves[target])
        clone = self._add_state(
            self._longest[state] + 1, self._link[target], transitions
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(self, max_length: int, suffix_link: int, transitions: dict) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._moves.append(transitions)
        self._ends.append([])
        return len(self._link) - 1
