"""Weighted finite-state transducers with one input and one output symbol per arc.

Weights are multiplied along a path and summed across paths.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

# (output symbol, weight, destination state)
type Arc = tuple[int, float, Hashable]


@dataclass(frozen=True)
class Transducer:
    """A transducer with integer state IDs. ``arcs[state][symbol]`` lists the outgoing arcs for an input symbol."""

    starts: list[int]
    arcs: list[list[list[Arc]]]
    finals: set[int]

    @classmethod
    def build(
        cls,
        symbols: Sequence[int],
        starts: Sequence[Hashable],
        step: Callable[[Hashable, int], Iterable[Arc]],
        is_final: Callable[[Hashable], bool] = lambda state: True,
    ) -> Transducer:
        """Build a transducer from the states reachable from ``starts`` via ``step``. Symbols are numbered from 0."""
        states = list(starts)
        state_ids = {state: state_id for state_id, state in enumerate(states)}

        def intern_state(state: Hashable) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        arcs = [
            [
                [
                    (output, weight, intern_state(dst))
                    for output, weight, dst in step(state, symbol)
                ]
                for symbol in symbols
            ]
            for state in states
        ]
        return cls(
            list(range(len(starts))),
            arcs,
            {state_ids[state] for state in states if is_final(state)},
        )

    def then(self, other: Transducer) -> Transducer:
        """Compose two transducers, feeding this one's output into ``other``."""

        def step(pair: tuple[int, int], symbol: int) -> Iterator[Arc]:
            for intermediate, weight, dst in self.arcs[pair[0]][symbol]:
                for output, other_weight, other_dst in other.arcs[pair[1]][
                    intermediate
                ]:
                    yield output, weight * other_weight, (dst, other_dst)

        starts = [
            (start, other_start)
            for start in self.starts
            for other_start in other.starts
        ]
        return self.build(
            self._symbols,
            starts,
            step,
            lambda pair: pair[0] in self.finals and pair[1] in other.finals,
        )

    def union(self, other: Transducer) -> Transducer:
        """Return a transducer containing the paths of both operands."""
        operands = (self, other)

        def step(state: tuple[int, int], symbol: int) -> list[Arc]:
            side, inner_state = state
            return [
                (output, weight, (side, dst))
                for output, weight, dst in operands[side].arcs[inner_state][symbol]
            ]

        starts = [(side, start) for side in (0, 1) for start in operands[side].starts]
        return self.build(
            self._symbols,
            starts,
            step,
            lambda state: state[1] in operands[state[0]].finals,
        )

    def total_weight(
        self, symbols: Iterable[int], marker: int, factors: Iterable[float]
    ) -> float:
        """Sum the weights of all accepting paths, scaling arcs that output ``marker`` by their position's factor."""
        forward = dict.fromkeys(self.starts, 1.0)
        for symbol, factor in zip(symbols, factors):
            next_forward: dict[Hashable, float] = {}
            for state, acc in forward.items():
                for output, weight, dst in self.arcs[state][symbol]:
                    next_forward[dst] = next_forward.get(dst, 0.0) + acc * weight * (
                        factor if output == marker else 1.0
                    )
            forward = next_forward
        return sum(weight for state, weight in forward.items() if state in self.finals)

    @property
    def _symbols(self) -> range:
        return range(len(self.arcs[0]))
