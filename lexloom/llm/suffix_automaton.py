"""Suffix automaton for matching any substring of a sequence in one transition per symbol."""

from collections.abc import Hashable, Iterable, Sequence

# Transition table: for each state, a mapping from symbol to next state. State 0 is the initial state.
Automaton = list[dict[Hashable, int]]


def build_suffix_automaton(symbols: Iterable[Hashable]) -> Automaton:
    """Build the automaton in linear time. It has at most two states per input symbol."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


def find_match_end(
    automaton: Automaton, symbols: Sequence[Hashable], start: int, stop: int
) -> int:
    """Return the exclusive end index of the longest prefix of `symbols[start:stop]` that the automaton matches."""
    state = 0
    for end in range(start, stop):
        state = automaton[state].get(symbols[end])
        if state is None:
            return end
    return stop
