"""Word-level suffix automaton (Blumer et al., 1985) with matching statistics."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

Word = Hashable


class SuffixAutomaton:
    """Accepts every contiguous word sequence within any one passage. Built in linear time and space."""

    def __init__(self, passages: Iterable[Sequence[Word]]):
        # Per state: its transitions, its suffix link, and the length of the longest substring that reaches it.
        transitions, links, max_lengths = [{}], [-1], [0]
        last = 0
        for passage_id, passage in enumerate(passages):
            # Terminate each passage with a unique sentinel so that matches cannot cross passage boundaries.
            for word in (*passage, (passage_id,)):
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                max_lengths.append(max_lengths[state] + 1)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if max_lengths[target] == max_lengths[state] + 1:
                    links[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                links.append(links[target])
                max_lengths.append(max_lengths[state] + 1)
                links[target] = links[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = links[state]
        self._moves = transitions
        self._links = links
        self._longest = max_lengths
        # A state's substrings occur more than once if and only if it is the target of a suffix link.
        self._repeated = frozenset(links)

    def matching_statistics(
        self, words: Iterable[Word], *, twice: bool = False
    ) -> Iterator[int]:
        """Yield, for each word, the length of the longest substring ending there that occurs in the passages.

        With `twice`, the substring must occur at least twice, which prevents an indexed passage from matching itself.
        """
        transitions = self._moves
        links = self._links
        max_lengths = self._longest
        repeated_states = self._repeated
        state = length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                length = max_lengths[state]
            state = transitions[state].get(word, 0)
            length += state > 0
            yield (
                max_lengths[links[state]]
                if twice and state and state not in repeated_states
                else length
            )

    def maximal_spans(
        self, words: Iterable[Word], min_length: int, *, twice: bool = False
    ) -> list[list[int]]:
        """Return the merged `[start, stop)` spans of `words` covered by matches of at least `min_length` words."""
        spans: list[list[int]] = []
        for stop, length in enumerate(self.matching_statistics(words, twice=twice), 1):
            if length < min_length:
                continue
            if spans and spans[-1][1] >= stop - length:
                spans[-1][1] = stop
            else:
                spans.append([stop - length, stop])
        return spans
