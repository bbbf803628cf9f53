"""Fuzzy matching of words against a list of terms.

A Levenshtein automaton is intersected with a trie of the terms: a state is the set of reachable
trie nodes, each with its minimum edit distance. States are built lazily and cached, so matching
costs one lookup per character regardless of the number of terms (Schulz and Mihov, IJDAR 2002).
"""

from collections.abc import Iterable
from dataclasses import dataclass, field

# Minimum term lengths for allowing one and two edits, respectively.
EDIT_LENGTHS = (5, 8)
MAX_STATES = 200_000


def allowed_edits(term: str) -> int:
    return sum(len(term) >= min_length for min_length in EDIT_LENGTHS)


@dataclass(eq=False)
class TrieNode:
    """A node in the term trie.

    ``allowed`` is the edit limit of the term ending here, or -1 if there is none. ``most`` is the
    highest edit limit of any term in this subtree.
    """

    children: dict[str, "TrieNode"] = field(default_factory=dict)
    allowed: int = -1
    most: int = 0


@dataclass(eq=False)
class State:
    """An automaton state. ``edits`` is the distance to the nearest match, or None if rejecting."""

    reach: dict[TrieNode, int]
    edits: int | None
    moves: dict[str, "State"] = field(default_factory=dict)


class Matcher:
    """Matches words to terms within each term's edit limit. Edits may occur at any position."""

    def __init__(self, terms: Iterable[str]):
        self._root = TrieNode()
        for term in filter(None, terms):
            node = self._root
            node.most = max(node.most, allowed_edits(term))
            for char in term:
                node = node.children.setdefault(char, TrieNode())
                node.most = max(node.most, allowed_edits(term))
            node.allowed = allowed_edits(term)
        self._forget_states()

    def edits(self, word: str) -> int | None:
        """Return the edit distance to the nearest matching term, or None if no term matches."""
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.reach:
                break
        return state.edits

    def _forget_states(self) -> None:
        self._start = State({}, None)
        _add_deletion_closure(self._start.reach, self._root, 0)
        self._states: dict[frozenset, State] = {}

    def _move(self, state: State, char: str) -> State:
        reachable: dict[TrieNode, int] = {}
        for node, edits in state.reach.items():
            if char in node.children:
                _add_deletion_closure(reachable, node.children[char], edits)
            if edits < node.most:
                for next_node in (node, *node.children.values()):
                    _add_deletion_closure(reachable, next_node, edits + 1)

        if len(self._states) >= MAX_STATES:
            self._forget_states()
        match_distances = (
            edits for node, edits in reachable.items() if edits <= node.allowed
        )
        next_state = State(reachable, min(match_distances, default=None))
        state.moves[char] = self._states.setdefault(
            frozenset(reachable.items()), next_state
        )
        return state.moves[char]


def _add_deletion_closure(
    reachable: dict[TrieNode, int], node: TrieNode, edits: int
) -> None:
    """Add ``node`` to ``reachable``, plus descendants reached by deletions within the edit limit."""
    if edits < reachable.get(node, node.most + 1):
        reachable[node] = edits
        for child in node.children.values() if edits < node.most else ():
            _add_deletion_closure(reachable, child, edits + 1)
