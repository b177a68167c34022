"""A word-level suffix automaton for finding repeated sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

_PASSAGE_SEPARATOR = None


class SuffixAutomaton:
    """An automaton that accepts every contiguous word sequence in the input passages.

    Passages are (words, occurrence count) pairs. Construction takes linear time and follows Blumer
    et al. (1985): a state represents the sequences with the same set of end positions, `_length` is
    the length of the longest, and `_link` is the suffix link to the state of their longest suffix
    that also ends at other positions.
    """

    def __init__(self, passages: Iterable[tuple[Sequence[Hashable], int]]):
        transitions = [{}]
        link = [-1]
        length = [0]
        duplicate_passage_states = []
        last = 0
        for words, copies in passages:
            for word in (*words, _PASSAGE_SEPARATOR):
                state, last = last, len(transitions)
                transitions.append({})
                link.append(0)
                length.append(length[state] + 1)
                if copies > 1:
                    duplicate_passage_states.append(last)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = link[state]
                if state < 0:
                    continue
                if length[target] == length[state] + 1:
                    link[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                link.append(link[target])
                length.append(length[state] + 1)
                link[target] = link[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = link[state]

        self._moves = transitions
        self._link = link
        self._length = length
        # A suffix link's target has more end positions than its source, so it occurs at least twice.
        self._repeated = bytearray(len(transitions))
        for state in (*link[1:], *duplicate_passage_states):
            self._repeated[state] = True

    def matching_statistics(self, words: Iterable[Hashable]) -> Iterator[int]:
        """Yield the length of the longest repeated sequence ending at each word."""
        transitions = self._moves
        link = self._link
        length = self._length
        repeated = self._repeated
        state = match_length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = link[state]
                match_length = length[state]
            state = transitions[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            yield match_length if repeated[state] or not state else length[link[state]]

    def repeated_spans(
        self, words: Iterable[Hashable], min_words: int
    ) -> list[list[int]]:
        """Return the maximal [start, end) spans covered by repeats of at least `min_words` words."""
        spans = []
        for end, match_length in enumerate(self.matching_statistics(words), start=1):
            if match_length < min_words:
                continue
            if spans and end - match_length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - match_length, end])
        return spans
