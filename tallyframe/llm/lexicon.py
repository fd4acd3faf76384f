"""Fuzzy matching of words against a lexicon (Schulz and Mihov, IJDAR 2002)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

# Digits and symbols commonly substituted for similar-looking letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

_ROOT = 0
_MAX_STATES = 100_000

# (trie node, edit count so far, letter required next to complete a pending transposition)
_Position = tuple[int, int, str]


def get_max_edit_distance(entry: str) -> int:
    """Return an entry's edit distance limit. Short entries and stems get lower limits to avoid false positives."""
    if entry.endswith("*"):
        return int(len(entry) > 7)
    return (len(entry) >= 5) + (len(entry) >= 9)


class FuzzyLexicon:
    """A Levenshtein automaton intersected with a trie of lowercase entries; ``stem*`` matches any suffix.

    An edit is an insertion, deletion, substitution or adjacent transposition. Leetspeak characters are normalized
    to letters, and the first letter must match. Each automaton state is the set of trie positions still within
    their edit budget. States and transitions are built lazily and cached, so matching costs one lookup per
    character, and most words reach the dead state within a few characters.
    """

    def __init__(self, entries: Iterable[str]) -> None:
        self._children: list[dict[str, int]] = [{}]
        # Maximum edit distance allowed by any entry in each node's subtree.
        self._budgets = [0]
        # Maps a stem's last node to a wildcard node that accepts any character.
        self._any_ending: dict[int, int] = {}
        self._entries: dict[int, str] = {}
        for entry in entries:
            self._insert(entry)
        self._forget_states()

    def match(self, word: str) -> tuple[int, str] | None:
        """Return ``(edit distance, entry)`` for the closest entry within its edit limit, or None if there is none."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            next_state = state.moves.get(char)
            if next_state is None:
                next_state = state.moves[char] = self._state(
                    self._advance(state.positions, char)
                )
            if not next_state.positions:
                return None
            state = next_state
        return state.best

    def _insert(self, entry: str) -> None:
        node = _ROOT
        for char in entry.removesuffix("*"):
            node = self._descend(
                self._children[node], LEETSPEAK_MAP.get(char, char), entry
            )
        if entry.endswith("*"):
            node = self._descend(self._any_ending, node, entry)
        self._entries[node] = entry

    def _descend(self, edges: dict, label: str | int, entry: str) -> int:
        node = edges.setdefault(label, len(self._children))
        if node == len(self._children):
            self._children.append({})
            self._budgets.append(0)
        self._budgets[node] = max(self._budgets[node], get_max_edit_distance(entry))
        return node

    def _forget_states(self) -> None:
        self._states: dict[frozenset[_Position], _State] = {}
        self._start = self._state([(_ROOT, 0, "")])

    def _advance(
        self, positions: Iterable[_Position], char: str
    ) -> Iterator[_Position]:
        letter = LEETSPEAK_MAP.get(char, char)
        for node, edits, pending_letter in positions:
            if pending_letter:
                if letter == pending_letter:
                    yield node, edits, ""
            elif node == _ROOT:
                if letter in self._children[node]:
                    yield self._children[node][letter], 0, ""
            elif self._entries.get(node, "").endswith("*"):
                yield node, edits, ""
            else:
                yield node, edits + 1, ""
                for expected, child in self._children[node].items():
                    yield child, edits + (expected != letter), ""
                    if letter in self._children[child]:
                        yield self._children[child][letter], edits + 1, expected

    def _state(self, initial_positions: Iterable[_Position]) -> _State:
        """Get or create the state for the epsilon closure of the given positions."""
        positions, stack = set(), list(initial_positions)
        while stack:
            node, edits, pending_letter = position = stack.pop()
            if edits <= self._budgets[node] and position not in positions:
                positions.add(position)
                if node != _ROOT and not pending_letter:
                    stack += [
                        (child, edits + 1, "")
                        for child in self._children[node].values()
                    ]
                    if node in self._any_ending:
                        stack.append((self._any_ending[node], edits, ""))
        key = frozenset(positions)
        if key not in self._states:
            matches = [
                (edits, self._entries[node_id])
                for node_id, edits, pending_letter in key
                if node_id in self._entries and not pending_letter
            ]
            self._states[key] = _State(
                key,
                min(
                    (
                        match
                        for match in matches
                        if match[0] <= get_max_edit_distance(match[1])
                    ),
                    default=None,
                ),
            )
        return self._states[key]


class _State:
    def __init__(
        self, positions: frozenset[_Position], best: tuple[int, str] | None
    ) -> None:
        self.positions = positions
        self.best = best
        self.moves: dict[str, _State] = {}
