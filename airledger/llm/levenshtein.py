"""Fuzzy word matching using a Levenshtein automaton intersected with a lexicon trie."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airledger.llm.arrays import from_binary_array, lengths_to_offsets

_DEAD, _START = 0, 1


class LexiconAutomaton(NamedTuple):
    """DFA that accepts words within the allowed edit distance of any lexicon term.

    ``moves`` is the transition table, with one row per state, one column per ``alphabet`` character
    and a final column for all other characters. ``terms`` holds each state's nearest term index
    (-1 if none), and ``edits`` holds its edit distance.
    """

    alphabet: np.ndarray
    moves: np.ndarray
    terms: np.ndarray
    edits: np.ndarray

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest term index (-1 if none) and edit distance, vectorised over words."""
        text = from_binary_array(words)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
        column_lookup = np.full(self.alphabet.max(initial=0) + 2, len(self.alphabet))
        column_lookup[self.alphabet] = np.arange(len(self.alphabet))
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        states = np.full(len(words), _START)
        active, position = np.flatnonzero(lengths), 0
        while len(active):
            columns = column_lookup.take(
                code_points[offsets[active] + position], mode="clip"
            )
            states[active] = self.moves[states[active], columns]
            position += 1
            active = active[(states[active] != _DEAD) & (lengths[active] > position)]
        return self.terms[states], self.edits[states]


class _Trie:
    """Character trie that tracks the maximum edit distance allowed in each node's subtree."""

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]):
        self.children: list[dict[str, int]] = [{}]
        self.budgets = [max(max_edits, default=0)]
        self.term_at: dict[int, int] = {}
        for term_id, (term, budget) in enumerate(zip(terms, max_edits)):
            node = 0
            for char in term:
                node = self.children[node].setdefault(char, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.budgets.append(0)
                self.budgets[node] = max(self.budgets[node], budget)
            self.term_at.setdefault(node, term_id)

    def closure(self, frontier: list[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Return the epsilon closure under deletions, with the minimum edit count per node."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self.budgets[node] + 1):
                min_edits[node] = edits
                if edits < self.budgets[node]:
                    frontier += [
                        (child, edits + 1) for child in self.children[node].values()
                    ]
        return frozenset(min_edits.items())


def compile_lexicon(terms: Sequence[str], max_edits: Sequence[int]) -> LexiconAutomaton:
    """Compile a DFA with a per-term limit on insertions, deletions and substitutions.

    Each NFA state is a (trie node, edit count) pair. Subset construction converts the NFA to a DFA,
    so matching takes one transition per character regardless of lexicon size. Ties in edit distance
    resolve to the earliest term.
    """
    trie = _Trie(terms, max_edits)
    char_to_column = {
        char: column for column, char in enumerate(sorted(set("".join(terms))))
    }
    states = [frozenset(), trie.closure([(0, 0)])]
    state_ids = {state: state_id for state_id, state in enumerate(states)}

    def get_or_create_state_id(state: frozenset) -> int:
        if state not in state_ids:
            state_ids[state] = len(states)
            states.append(state)
        return state_ids[state]

    transitions, best_matches = [], []
    for state in states:
        edit_targets, match_targets = [], {}
        for node, edits in state:
            if edits < trie.budgets[node]:
                edit_targets += [
                    (target, edits + 1)
                    for target in (node, *trie.children[node].values())
                ]
            for char, child in trie.children[node].items():
                match_targets.setdefault(char, []).append((child, edits))
        default_state = trie.closure(edit_targets)
        row = np.full(
            len(char_to_column) + 1,
            get_or_create_state_id(default_state),
            dtype=np.int32,
        )
        for char, targets in match_targets.items():
            row[char_to_column[char]] = get_or_create_state_id(
                trie.closure([*default_state, *targets])
            )
        transitions.append(row)
        candidates = [
            (edits, trie.term_at[node]) for node, edits in state if node in trie.term_at
        ]
        best_matches.append(
            min(
                (match for match in candidates if match[0] <= max_edits[match[1]]),
                default=(0, -1),
            )
        )

    edits, term_ids = np.array(best_matches).T
    alphabet = np.array([ord(char) for char in char_to_column], dtype=np.int64)
    return LexiconAutomaton(alphabet, np.array(transitions), term_ids, edits)
