"""A word-level generalized suffix automaton that tracks the first document containing each phrase."""

from collections.abc import Iterable, Sequence

# Per state: transitions, suffix link, maximum length and the id of the first document it occurs
# in. Plain lists can be broadcast without requiring a custom class on the executors.
Automaton = tuple[list[dict[bytes, int]], list[int], list[int], list[int]]


def build_automaton(passages: Iterable[tuple[int, Sequence[bytes]]]) -> Automaton:
    """Build a suffix automaton from ``(doc_id, words)`` pairs, which must be sorted by id."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    first_doc_ids = [0]

    def add_state(
        state_transitions: dict[bytes, int], link: int, length: int, first_doc_id: int
    ) -> int:
        transitions.append(state_transitions)
        links.append(link)
        lengths.append(length)
        first_doc_ids.append(first_doc_id)
        return len(transitions) - 1

    def get_or_clone_target(state: int, word: bytes) -> int:
        """Return the state whose longest string is this state's plus ``word``, cloning if needed."""
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        links[target] = add_state(
            dict(transitions[target]),
            links[target],
            lengths[state] + 1,
            first_doc_ids[target],
        )
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = links[target]
            state = links[state]
        return links[target]

    for doc_id, words in passages:
        last = 0
        for word in words:
            if word in transitions[last]:
                last = get_or_clone_target(last, word)
                continue
            state, last = last, add_state({}, 0, lengths[last] + 1, doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = get_or_clone_target(state, word)
    return transitions, links, lengths, first_doc_ids


def matching_statistics(
    automaton: Automaton, words: Sequence[bytes], doc_id: int
) -> list[int]:
    """Return the longest match length ending at each word, against documents with a smaller id."""
    transitions, links, lengths, first_doc_ids = automaton
    state = length = 0
    match_lengths = []
    for word in words:
        while True:
            target = transitions[state].get(word)
            if target and first_doc_ids[target] < doc_id:
                state, length = target, length + 1
                break
            if not state:
                break
            state = links[state]
            length = lengths[state]
        match_lengths.append(length)
    return match_lengths
