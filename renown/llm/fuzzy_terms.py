"""Fuzzy matching of words against a lexicon.

The Levenshtein automata of all terms are combined over the lexicon's trie, so terms with a common
prefix share states. A state is the set of trie nodes reachable from the input so far, each with
its minimum edit distance. States are built lazily and cached, so a typical non-matching word is
rejected after a few dictionary lookups, regardless of the lexicon's size.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

# Digits and symbols used in place of letters. These substitutions do not count as edits.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
MAX_STATES = 100_000


def max_edit_distance(term: str) -> int:
    """Return the maximum edit distance allowed for a term.

    Short terms must match exactly, since most of their near matches are ordinary words.
    """
    return 0 if len(term) < 5 else 1 if len(term) < 10 else 2


@dataclass(eq=False, slots=True)
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    term: str | None = None
    most_edits: int = 0


@dataclass(eq=False, slots=True)
class _AutomatonState:
    reached: frozenset[tuple[_TrieNode, int]]
    nearest: tuple[int, str] | None
    moves: dict[str, _AutomatonState] = field(default_factory=dict)


class FuzzyTermMatcher:
    """Matches words to ``terms`` within ``max_edit_distance`` insertions, deletions or substitutions."""

    def __init__(self, terms: Iterable[str]):
        self._root = _TrieNode()
        self._letters = set(HOMOGLYPHS)
        for term in terms:
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            for node in path:
                node.most_edits = max(node.most_edits, max_edit_distance(term))
            path[-1].term = term
            self._letters.update(term)
        self._forget_states()

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Return the closest match as ``(distance, term)``, or None. Ties break alphabetically."""
        if len(self._states) > MAX_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.reached:
                return None
        return state.nearest

    def _forget_states(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._start = self._state([(self._root, 0)])

    def _move(self, state: _AutomatonState, char: str) -> _AutomatonState:
        # Characters outside the lexicon's alphabet share a single transition.
        key = char if char in self._letters else ""
        if key not in state.moves:
            equivalent_chars = char + HOMOGLYPHS.get(char, "")
            insertions = [(node, edits + 1) for node, edits in state.reached]
            child_transitions = [
                (child, edits + (label not in equivalent_chars))
                for node, edits in state.reached
                for label, child in node.children.items()
            ]
            state.moves[key] = self._state(insertions + child_transitions)
        return state.moves[key]

    def _state(self, pending: list[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Get or create the state for these nodes and all nodes reachable from them by deletions."""
        min_edits: dict[_TrieNode, int] = {}
        while pending:
            node, edits = pending.pop()
            if edits < min_edits.get(node, node.most_edits + 1):
                min_edits[node] = edits
                if edits < node.most_edits:
                    pending.extend(
                        (child, edits + 1) for child in node.children.values()
                    )
        reached = frozenset(min_edits.items())
        if reached not in self._states:
            candidates = ((edits, node.term) for node, edits in reached if node.term)
            accepted = [
                (edits, term)
                for edits, term in candidates
                if edits <= max_edit_distance(term)
            ]
            self._states[reached] = _AutomatonState(
                reached, min(accepted, default=None)
            )
        return self._states[reached]
