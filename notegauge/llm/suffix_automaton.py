"""Word-level suffix automaton: a minimal DFA that indexes every substring of a set of passages."""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

_END_OF_PASSAGE = -1


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored in flat arrays, using about 40 bytes per input word.

    The transitions of state ``s`` are at ``first_move[s]:first_move[s + 1]``, sorted by symbol.
    """

    symbol_of: dict[bytes, int]
    longest: array
    suffix_link: array
    first_move: array
    move_symbol: array
    move_target: array

    @classmethod
    def of(cls, passages: Iterable[Sequence[bytes]]) -> SuffixAutomaton:
        """Build the automaton in linear time. Matches cannot cross passage boundaries."""
        vocabulary: dict[bytes, int] = {}
        symbols = []
        for words in passages:
            symbols += [vocabulary.setdefault(word, len(vocabulary)) for word in words]
            symbols.append(_END_OF_PASSAGE)
        transitions, max_length, suffix_link = _build_automaton(symbols)

        counts = np.fromiter(map(len, transitions), np.int64)
        labels = np.fromiter(chain.from_iterable(transitions), np.int64)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int64
        )
        order = np.argsort(
            (np.repeat(np.arange(len(transitions)), counts) << 32) + labels,
            kind="stable",
        )
        fields = (
            max_length,
            suffix_link,
            np.append(0, counts.cumsum()),
            labels[order],
            targets[order],
        )
        return cls(
            vocabulary,
            *(array("i", np.asarray(field, np.intc).tobytes()) for field in fields),
        )

    def matching_statistics(self, words: Sequence[bytes]) -> list[int]:
        """Return the length of the longest passage substring that ends at each word."""
        vocabulary, max_length, suffix_link, offsets, labels, targets = self
        lengths, state, length = [], 0, 0
        for symbol in map(vocabulary.get, words):
            if symbol is None:
                state = length = 0
            else:
                # Always terminates: the initial state has a transition for every vocabulary word.
                while True:
                    end = offsets[state + 1]
                    index = bisect_left(labels, symbol, offsets[state], end)
                    if index < end and labels[index] == symbol:
                        break
                    state = suffix_link[state]
                    length = max_length[state]
                state, length = targets[index], length + 1
            lengths.append(length)
        return lengths


def _build_automaton(
    symbols: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Return each state's transitions, maximum length and suffix link (Blumer et al., 1985)."""
    transitions: list[dict[int, int]] = [{}]
    max_length, suffix_link, last_state = [0], [-1], 0
    for length, symbol in enumerate(symbols, 1):
        state, last_state = last_state, len(transitions)
        transitions.append({})
        max_length.append(length)
        suffix_link.append(0)
        while (
            state >= 0
            and (target := transitions[state].setdefault(symbol, last_state))
            == last_state
        ):
            state = suffix_link[state]
        if state < 0:
            continue
        if max_length[target] == max_length[state] + 1:
            suffix_link[last_state] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        max_length.append(max_length[state] + 1)
        suffix_link.append(suffix_link[target])
        suffix_link[target] = suffix_link[last_state] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = suffix_link[state]
    return transitions, max_length, suffix_link
