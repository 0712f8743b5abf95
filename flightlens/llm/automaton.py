"""Compile multiple regexes into one minimal deterministic finite automaton (DFA) over bytes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import IGNORECASE
from re import _parser as regex_syntax

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe text delimiter.
SEPARATOR = 0xFF
MAX_PATTERNS = 64
MAX_STATES = 50_000

_TEXT_BYTES = frozenset(range(SEPARATOR))
_LANE_BYTES = 256


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA whose start state is 0.

    ``moves[state, byte]`` is the next state, and bit ``n`` of ``accepts[state]`` is set if the
    state accepts pattern ``n``. ``dead`` is the state from which no match is reachable, or -1 if
    there is none.
    """

    moves: np.ndarray
    accepts: np.ndarray
    dead: int

    @classmethod
    def anchored(cls, pattern: str) -> Automaton:
        """Build a forward DFA, anchored at its start offset, that accepts at each match end."""
        return _minimise(
            *_determinise(_GlushkovNfa([pattern], backwards=False), restart=False)
        )

    @classmethod
    def start_finder(cls, patterns: Sequence[str]) -> Automaton:
        """Build an unanchored reverse DFA that accepts at the start of each non-empty match."""
        return _minimise(
            *_determinise(_GlushkovNfa(patterns, backwards=True), restart=True)
        )

    def longest_match(self, data: bytes, start: int) -> int | None:
        """Return the end offset of the longest match at ``start``, or None if there is no match."""
        transitions = memoryview(self.moves)
        accepts = memoryview(self.accepts)
        state, end = 0, start if accepts[0] else None
        for position in range(start, len(data)):
            state = transitions[state, data[position]]
            if state == self.dead:
                break
            if accepts[state]:
                end = position + 1
        return end

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that are scanned in one vectorised pass, each speculatively
        from the start state. Each lane is then rescanned from its actual entry state until the
        two runs converge, which usually takes one or two bytes.
        """
        lanes = (
            np.pad(data, (0, -len(data) % _LANE_BYTES))
            .reshape(-1, _LANE_BYTES)
            .T.copy()
        )
        visited = np.empty(lanes.shape, np.int32)
        flat_transitions = self.moves.ravel()
        lane_states = np.zeros(lanes.shape[1], np.int32)
        for step, step_bytes in enumerate(lanes):
            lane_states = visited[step] = flat_transitions.take(
                (lane_states << 8) + step_bytes
            )
        visited = visited.T.ravel()[: len(data)]

        transitions = memoryview(self.moves)
        states = memoryview(visited)
        content = data.tobytes()
        for position in range(_LANE_BYTES, len(content), _LANE_BYTES):
            while position < len(content):
                state = transitions[states[position - 1], content[position]]
                if state == states[position]:
                    break
                states[position] = state
                position += 1
        return visited


@dataclass(frozen=True)
class _Fragment:
    """A subpattern's first and last position sets, and whether it matches the empty string."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    optional: bool = True


class _GlushkovNfa:
    """A Glushkov NFA with one state for each byte class occurrence in the patterns.

    Supports ASCII literals and character classes, groups, ``(?i:...)``, alternation and greedy
    quantifiers. A negated class also matches each byte of a non-ASCII character.
    """

    def __init__(self, patterns: Sequence[str], backwards: bool):
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(f"At most {MAX_PATTERNS} patterns fit in one automaton")
        self._backwards = backwards
        self.matched: list[frozenset[int]] = []
        self.follow: list[set[int]] = []
        trees = [regex_syntax.parse(pattern.encode("ascii")) for pattern in patterns]
        fragments = [
            self._sequence(tree, bool(tree.state.flags & IGNORECASE)) for tree in trees
        ]
        self.first = _union(fragment.first for fragment in fragments)
        self.ends = {
            end: 1 << i for i, fragment in enumerate(fragments) for end in fragment.last
        }
        self.empty_matches = sum(
            fragment.optional << i for i, fragment in enumerate(fragments)
        )

    def _sequence(self, nodes: Iterable[tuple], ignore_case: bool) -> _Fragment:
        fragments = [self._node(str(op), arg, ignore_case) for op, arg in nodes]
        return self._chain(fragments[::-1] if self._backwards else fragments)

    def _chain(self, fragments: Iterable[_Fragment]) -> _Fragment:
        combined = _Fragment()
        for fragment in fragments:
            for position in combined.last:
                self.follow[position] |= fragment.first
            combined = _Fragment(
                (
                    combined.first | fragment.first
                    if combined.optional
                    else combined.first
                ),
                combined.last | fragment.last if fragment.optional else fragment.last,
                combined.optional and fragment.optional,
            )
        return combined

    def _node(self, op: str, arg: object, ignore_case: bool) -> _Fragment:
        if op == "SUBPATTERN":
            _, set_flags, cleared_flags, nodes = arg
            ignore_case = (
                ignore_case or set_flags & IGNORECASE
            ) and not cleared_flags & IGNORECASE
            return self._sequence(nodes, bool(ignore_case))
        if op == "BRANCH":
            branches = [self._sequence(nodes, ignore_case) for nodes in arg[1]]
            return _Fragment(
                _union(branch.first for branch in branches),
                _union(branch.last for branch in branches),
                any(branch.optional for branch in branches),
            )
        if op == "MAX_REPEAT":
            return self._repeat(*arg, ignore_case)
        self.matched.append(
            _byte_class(arg if op == "IN" else [(op, arg)], ignore_case)
        )
        self.follow.append(set())
        position = frozenset([len(self.matched) - 1])
        return _Fragment(position, position, optional=False)

    def _repeat(
        self, n_min: int, n_max: int, nodes: Iterable[tuple], ignore_case: bool
    ) -> _Fragment:
        unbounded = n_max == regex_syntax.MAXREPEAT
        copies = [
            self._sequence(nodes, ignore_case)
            for _ in range(max(n_min, 1) if unbounded else n_max)
        ]
        if unbounded:
            self._chain([copies[-1], copies[-1]])
        optional_tail = [
            _Fragment(copy.first, copy.last, optional=True) for copy in copies[n_min:]
        ]
        return self._chain(copies[:n_min] + optional_tail)


def _union(sets: Iterable[Iterable[int]]) -> frozenset[int]:
    return frozenset().union(*sets)


def _byte_class(items: Iterable[tuple], ignore_case: bool) -> frozenset[int]:
    members, negated = bytearray(), False
    for op, arg in ((str(op), arg) for op, arg in items):
        negated |= op in ("NEGATE", "NOT_LITERAL")
        if op in ("LITERAL", "NOT_LITERAL"):
            members.append(arg)
        elif op == "RANGE":
            members.extend(range(arg[0], arg[1] + 1))
        elif op != "NEGATE":
            raise ValueError(
                f"A pattern uses {op}, which the automaton does not support"
            )
    matched = frozenset(members + members.swapcase() if ignore_case else members)
    return _TEXT_BYTES - matched if negated else matched & _TEXT_BYTES


def _determinise(
    nfa: _GlushkovNfa, restart: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert an NFA to a DFA by subset construction.

    Return the transitions by byte equivalence class, each state's bitmask of accepted patterns,
    and each byte's class. A DFA state pairs the set of possible next positions with the patterns
    that have just matched. With ``restart``, a new match may begin at any byte.
    """
    positions_by_byte = [
        frozenset(
            position for position, members in enumerate(nfa.matched) if byte in members
        )
        for byte in range(256)
    ]
    classes = list(dict.fromkeys(positions_by_byte))
    states = [(nfa.first, nfa.empty_matches)]
    state_ids, transitions = {states[0]: 0}, []
    for candidates, _ in states:
        transitions.append([])
        for class_positions in classes:
            reached = candidates & class_positions
            follow_set = _union(
                [nfa.first if restart else (), *(nfa.follow[p] for p in reached)]
            )
            target = (
                follow_set,
                sum({nfa.ends.get(position, 0) for position in reached}),
            )
            if state_ids.setdefault(target, len(states)) == len(states):
                states.append(target)
            transitions[-1].append(state_ids[target])
        if len(states) > MAX_STATES:
            raise ValueError(
                "The patterns need too many states; replace counted repeats by +"
            )
    accepts = np.array([accept_mask for _, accept_mask in states], np.uint64)
    return (
        np.array(transitions),
        accepts,
        np.array([classes.index(p) for p in positions_by_byte]),
    )


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray, byte_classes: np.ndarray
) -> Automaton:
    """Minimise a DFA with Moore's partition refinement, merging indistinguishable states."""
    block_ids = np.unique(accepts, return_inverse=True)[1]
    while True:
        signatures = np.column_stack([block_ids, block_ids[transitions]])
        _, states, refined = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        is_stable = len(states) == block_ids.max() + 1
        block_ids = refined.ravel()
        if is_stable:
            break
    new_state_ids = np.argsort(np.argsort(states))[block_ids]
    states = np.sort(states)
    merged = np.ascontiguousarray(
        new_state_ids[transitions[states]][:, byte_classes], np.int32
    )
    is_dead = (merged == np.arange(len(states))[:, None]).all(axis=1) & (
        accepts[states] == 0
    )
    return Automaton(
        merged, accepts[states], int(is_dead.argmax()) if is_dead.any() else -1
    )
