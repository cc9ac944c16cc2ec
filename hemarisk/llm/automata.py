"""A minimal finite-state word acceptor and its composition with a single-edit transducer."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from os.path import commonprefix

# Label of an arc that consumes no input.
EPSILON = ""

# Composed state: (upper acceptor state, whether the edit has been applied, lower acceptor state).
State = tuple[int, bool, int]
Arc = tuple[str, str, State]


class Acceptor:
    """A minimal acyclic automaton with an initial state per set of words (Daciuk et al. 2000)."""

    def __init__(self):
        self.arcs: list[dict[str, int]] = []
        self.is_final: list[bool] = []
        self._register: dict[tuple, int] = {}

    def _state(self, is_final: bool, arcs: dict[str, int]) -> int:
        """Get or create the unique state with the given finality and outgoing arcs."""
        state = self._register.setdefault((is_final, *arcs.items()), len(self.arcs))
        if state == len(self.arcs):
            self.arcs.append(arcs)
            self.is_final.append(is_final)
        return state

    def add(self, words: Iterable[str]) -> int:
        """Add a set of words and return the initial state that accepts exactly those words."""
        path, previous = [[False, {}]], ""

        def minimize_suffix(start: int) -> None:
            for char in reversed(previous[start:]):
                state = self._state(*path.pop())
                path[-1][1][char] = state

        for word in sorted(words):
            prefix_length = len(commonprefix([previous, word]))
            minimize_suffix(prefix_length)
            path += ([False, {}] for _ in word[prefix_length:])
            path[-1][0], previous = True, word
        minimize_suffix(0)
        return self._state(*path[0])


class OneEditComposition:
    """Composition of an acceptor with the single-edit transducer and itself, without dead states.

    The transducer copies its input with exactly one edit. An edit either inserts a character or
    substitutes a greater one, so each word pair is matched in one direction only.
    """

    def __init__(self, acceptor: Acceptor, upper: int, lower: int):
        self._acceptor = acceptor
        self.initial = (upper, False, lower)
        self.arcs: dict[State, list[Arc]] = {}
        dead_states: set[State] = set()
        stack: list[tuple[State, list[Arc] | None]] = [(self.initial, None)]
        while stack:
            state, arcs = stack.pop()
            if arcs is not None:
                arcs = [arc for arc in arcs if arc[2] in self.arcs]
                if arcs or self._accepts(state):
                    self.arcs[state] = arcs
                else:
                    dead_states.add(state)
            elif state not in self.arcs and state not in dead_states:
                arcs = list(self._arcs_from(state))
                stack += [(state, arcs), *((target, None) for _, _, target in arcs)]

    def _accepts(self, state: State) -> bool:
        upper, edited, lower = state
        return (
            edited and self._acceptor.is_final[upper] and self._acceptor.is_final[lower]
        )

    def _arcs_from(self, state: State) -> Iterator[Arc]:
        upper, edited, lower = state
        upper_arcs = self._acceptor.arcs[upper]
        lower_arcs = self._acceptor.arcs[lower]
        for label in upper_arcs.keys() & lower_arcs.keys():
            yield label, label, (upper_arcs[label], edited, lower_arcs[label])
        for output_label, next_lower in () if edited else lower_arcs.items():
            yield EPSILON, output_label, (upper, True, next_lower)
            for input_label, next_upper in upper_arcs.items():
                if input_label < output_label:
                    yield input_label, output_label, (next_upper, True, next_lower)

    def pairs(self) -> Iterator[tuple[str, str]]:
        """Yield each accepted word pair exactly once."""
        path: list[Arc] = []
        stack = [(0, arc) for arc in self.arcs.get(self.initial, ())]
        while stack:
            depth, arc = stack.pop()
            input_label, output_label, state = arc
            path[depth:] = [arc]
            if self._accepts(state):
                yield "".join(step[0] for step in path), "".join(
                    step[1] for step in path
                )
            # Inserting a character anywhere in a run of that character produces the same word.
            # Follow only the path that inserts it at the end of the run, to avoid duplicates.
            inserted = output_label if input_label == EPSILON else None
            stack += (
                (depth + 1, step) for step in self.arcs[state] if step[0] != inserted
            )
