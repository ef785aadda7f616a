"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping
from typing import NamedTuple, Self


class Arc(NamedTuple):
    writes: Hashable
    weight: float
    state: Hashable


class Transducer:
    """A transition table of all states reachable from ``start`` via ``step(state, symbol)``."""

    def __init__(
        self,
        alphabet: Iterable[Hashable],
        start: Hashable,
        step: Callable[[Hashable, Hashable], Iterable[Arc]],
        is_final: Callable[[Hashable], bool] = lambda state: True,
    ):
        self.alphabet, self.start = tuple(alphabet), start
        self.arcs: dict[Hashable, dict[Hashable, list[Arc]]] = {}
        pending = [start]
        while pending:
            state = pending.pop()
            if state not in self.arcs:
                self.arcs[state] = {
                    symbol: list(step(state, symbol)) for symbol in self.alphabet
                }
                pending += [
                    arc.state for arcs in self.arcs[state].values() for arc in arcs
                ]
        self.finals = set(filter(is_final, self.arcs))

    def compose(self, other: Self) -> Self:
        """Return the composition that feeds this transducer's output into ``other``."""

        def step(states, symbol):
            for first in self.arcs[states[0]][symbol]:
                for second in other.arcs[states[1]][first.writes]:
                    yield Arc(
                        second.writes,
                        first.weight * second.weight,
                        (first.state, second.state),
                    )

        def is_final(states):
            return states[0] in self.finals and states[1] in other.finals

        return Transducer(self.alphabet, (self.start, other.start), step, is_final)

    def weigh(self, weighted_inputs: Iterable[Mapping[Hashable, float]]) -> float:
        """Sum the weights of all accepting paths, given a symbol-to-weight map per position."""
        state_weights = {self.start: 1.0}
        for symbol_weights in weighted_inputs:
            next_weights = defaultdict(float)
            for state, state_weight in state_weights.items():
                for symbol, weight in symbol_weights.items():
                    for arc in self.arcs[state][symbol]:
                        next_weights[arc.state] += state_weight * weight * arc.weight
            state_weights = next_weights
        return sum(
            weight for state, weight in state_weights.items() if state in self.finals
        )
