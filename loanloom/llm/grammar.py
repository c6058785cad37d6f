"""A pattern grammar for abusive clauses, implemented as a cascade of weighted finite-state transducers.

Each transducer consumes one symbol per word and emits one weighted symbol. The transducers are composed
into a single machine by multiplying their weights. The weight of an arc that emits ``MATCH`` is the
strength of that match, and a clause's score is the sum of its match weights.
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import reduce


class Symbol(IntEnum):
    WORD = 0
    # Input symbols from the lexicon.
    INSULT = auto()
    INTENSIFIER = auto()
    INTENT = auto()
    HARM = auto()
    DOOM = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    STOP = auto()
    # Intermediate symbols passed between transducers.
    SLUR = auto()
    THREAT = auto()
    CURSE = auto()
    MATCH = auto()


Arc = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer with start state 0. ``arcs[state][symbol]`` is ``(next_state, output, weight)``."""

    arcs: tuple[tuple[Arc, ...], ...]

    @classmethod
    def of(
        cls, start: Hashable, transition: Callable[[Hashable, Symbol], Arc]
    ) -> "Transducer":
        """Build a transducer by tabulating ``transition`` over all states reachable from ``start``."""
        state_ids, states, arcs = {start: 0}, [start], []
        for state in states:
            outgoing_arcs = [transition(state, symbol) for symbol in Symbol]
            for next_state, _, _ in outgoing_arcs:
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            arcs.append(
                tuple(
                    (state_ids[next_state], output, weight)
                    for next_state, output, weight in outgoing_arcs
                )
            )
        return cls(tuple(arcs))

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that applies ``other`` to this transducer's output."""

        def transition(states: tuple[int, int], symbol: Symbol) -> Arc:
            next_state, intermediate, weight = self.arcs[states[0]][symbol]
            other_next_state, output, other_weight = other.arcs[states[1]][intermediate]
            return (next_state, other_next_state), output, weight * other_weight

        return Transducer.of((0, 0), transition)

    def score(self, clause: Iterable[int]) -> float:
        state, total = 0, 0.0
        for symbol in clause:
            state, output, weight = self.arcs[state][symbol]
            if output == Symbol.MATCH:
                total += weight
        return total


@dataclass(frozen=True)
class Grammar:
    """Pattern weights (a standalone insult has weight 1) and the context window of each cue, in words."""

    intensified: float = 1.5
    threat: float = 1.5
    targeted: float = 4.0
    negated: float = 0.1
    reported: float = 0.15
    intent_reach: int = 4
    target_reach: int = 5
    negation_reach: int = 4

    def transducer(self) -> Transducer:
        cascade = [
            Transducer.of(False, self._insults),
            Transducer.of(0, self._threats),
            Transducer.of((0, 0), self._targets),
            Transducer.of(0, self._negations),
            Transducer.of((False, False), self._reported_speech),
        ]
        return reduce(Transducer.compose, cascade)

    def _insults(self, is_intensified: bool, symbol: Symbol) -> Arc:
        """Detect insults, upweighting those that follow an intensifier or another insult."""
        if symbol == Symbol.INSULT:
            return True, Symbol.SLUR, self.intensified if is_intensified else 1
        return symbol == Symbol.INTENSIFIER, symbol, 1

    def _threats(self, reach: int, symbol: Symbol) -> Arc:
        """Detect threats ("will hurt") and curses ("should die")."""
        if symbol == Symbol.INTENT:
            return self.intent_reach, Symbol.WORD, 1
        if reach and symbol in (Symbol.HARM, Symbol.DOOM):
            return 0, Symbol.THREAT if symbol == Symbol.HARM else Symbol.CURSE, 1
        return _decrement_reach(reach, symbol), symbol, 1

    def _targets(self, state: tuple[int, int], symbol: Symbol) -> Arc:
        """Emit matches, upweighting insults after a target. Curses must follow a target; threats must precede one."""
        target_reach, threat_reach = state
        if symbol == Symbol.TARGET:
            return (self.target_reach, 0), *(
                (Symbol.MATCH, self.threat * self.targeted)
                if threat_reach
                else (symbol, 1)
            )
        if symbol == Symbol.THREAT:
            return (0, 2), Symbol.WORD, 1
        next_state = max(target_reach - 1, 0), _decrement_reach(threat_reach, symbol)
        if symbol == Symbol.SLUR:
            return next_state, Symbol.MATCH, self.targeted if target_reach else 1
        if symbol == Symbol.CURSE and target_reach:
            return next_state, Symbol.MATCH, self.threat * self.targeted
        return next_state, symbol, 1

    def _negations(self, reach: int, symbol: Symbol) -> Arc:
        if symbol == Symbol.NEGATION:
            return self.negation_reach, symbol, 1
        if symbol == Symbol.MATCH and reach:
            return reach, symbol, self.negated
        return _decrement_reach(reach, symbol), symbol, 1

    def _reported_speech(self, state: tuple[bool, bool], symbol: Symbol) -> Arc:
        """Downweight matches after a reporting verb or inside quotes, since they are attributed to someone else."""
        is_reported, is_quoted = state
        if symbol == Symbol.QUOTE:
            return (False, not is_quoted), symbol, 1
        weight = (
            self.reported
            if symbol == Symbol.MATCH and (is_reported or is_quoted)
            else 1
        )
        return (is_reported or symbol == Symbol.REPORT, is_quoted), symbol, weight


def _decrement_reach(reach: int, symbol: Symbol) -> int:
    """Return a cue's remaining context window after consuming one word. A pause resets it to 0."""
    return 0 if symbol == Symbol.PAUSE else max(reach - 1, 0)
