"""A word-level suffix automaton that tracks the first document containing each substring."""

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """Automaton accepting every word-level substring of the added passages (Blumer et al., 1985).

    Each state represents the substrings that share the same end positions. Per state, `moves` holds
    the transitions, `longest` the length of the longest substring, `suffix` the suffix link, and
    `source` the minimum id of a document containing the substrings. Time and memory are linear in
    the number of words added.
    """

    def __init__(self) -> None:
        self.moves: list[dict[Hashable, int]] = [{}]
        self.suffix = [-1]
        self.longest = [0]
        self.source = [0]
        self.last = 0

    def add(self, words: Iterable[Hashable], doc_id: int) -> None:
        """Add a passage. `doc_id` must be non-decreasing across calls."""
        transitions = self.moves
        suffix_links = self.suffix
        max_lengths = self.longest
        source_ids = self.source
        last = self.last
        # None is a sentinel that equals no word, so matches cannot cross passage boundaries.
        for word in (*words, None):
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            source_ids.append(doc_id)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = suffix_links[state]
            if state < 0:
                continue
            if max_lengths[target] == max_lengths[state] + 1:
                suffix_links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            source_ids.append(source_ids[target])
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = suffix_links[state]
        self.last = last

    def matching_statistics(
        self, words: Iterable[Hashable], doc_id: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among documents with a lower id."""
        transitions = self.moves
        suffix_links = self.suffix
        max_lengths = self.longest
        source_ids = self.source
        state = length = 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target is not None and source_ids[target] < doc_id:
                    state, length = target, length + 1
                    break
                if state == 0:
                    break
                state = suffix_links[state]
                length = max_lengths[state]
            yield length

    def repeated_spans(
        self, words: Iterable[Hashable], doc_id: int, min_words: int
    ) -> list[tuple[int, int]]:
        """Return the maximal half-open spans covered by matches of at least `min_words` words."""
        spans = []
        for end, length in enumerate(self.matching_statistics(words, doc_id), 1):
            if length >= min_words:
                extends_previous = spans and spans[-1][1] >= end - length
                spans.append(
                    (spans.pop()[0] if extends_previous else end - length, end)
                )
        return spans
