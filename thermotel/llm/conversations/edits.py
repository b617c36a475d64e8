"""The grammar of a valid conversation and the edits that repair an invalid one, expressed as Viterbi steps.

Each turn is encoded as one symbol: its role's initial (``s``, ``u`` or ``a``, or ``x`` for any other role), in upper
case if the text is truncated. Blank turns are encoded as ``b`` and duplicates as ``d``.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

from thermotel.llm.conversations.viterbi import Transition, Step, SurvivorPaths

BLANK, DUPLICATE, OTHER_ROLE = "b", "d", "x"
ROLE_INITIALS = ("s", "u", "a")
VALID_ROLE_PAIRS = ("su", "ua", "au")

STATES = START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
# The expected role and the next state, indexed by current state.
_EXPECTED_TRANSITIONS = [
    ("user", _AFTER_USER),
    ("user", _AFTER_USER),
    ("assistant", _AFTER_ASSISTANT),
    ("user", _AFTER_USER),
]
# Short conversations have few distinct symbol sequences, so each task caches their repairs.
_REMEMBERED_TURNS, _REMEMBERED_SHAPES = 32, 20_000


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free; ``truncated`` is a penalty for retaining a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert < 1:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )

    @property
    def margin(self) -> int:
        """Pruning margin: any state can follow another's path with at most two insertions and a system turn deletion."""
        return 2 * self.insert + self.delete


class Edit(NamedTuple):
    """A single edit. ``letter`` is K (keep), R (rerole), D (delete) or I (insert); ``role`` is the new role, if any."""

    letter: str
    role: str | None = None


class Repair(NamedTuple):
    """A repair plan. ``messages`` holds each output turn's input index (None if inserted) and new role (None if kept)."""

    cost: int
    audit: str
    messages: list[tuple[int | None, str | None]]


class EditPlanner:
    """Finds the minimum-cost edit sequence, breaking ties by the ASCII order of the edit codes."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        roles = "".join([*ROLE_INITIALS, OTHER_ROLE])
        self.steps = {
            symbol: [
                sorted(self._moves(symbol, state), key=_edit_codes) for state in STATES
            ]
            for symbol in roles + roles.upper() + BLANK + DUPLICATE
        }
        self.closing: Step = [[self._closing_move(state)] for state in STATES]
        self._remembered = lru_cache(_REMEMBERED_SHAPES)(self._repair)

    def repair(
        self, symbols: str, entry_state: int = START, exit_state: int | None = None
    ) -> Repair:
        """Return the cheapest repair from ``entry_state`` to ``exit_state``, or to any accepting state if it is None."""
        return (
            self._remembered if len(symbols) <= _REMEMBERED_TURNS else self._repair
        )(symbols, entry_state, exit_state)

    def passages(self, symbols: str) -> list[list[tuple[int, int]]]:
        """Collapse the turns into one step: the (exit state, cost) pairs for each entry state, in tie-break order."""
        decoders = [
            SurvivorPaths(entry_state, self._costs.margin) for entry_state in STATES
        ]
        for decoder in decoders:
            deque(decoder.decode(map(self.steps.get, symbols)), maxlen=0)
        return [decoder.costs for decoder in decoders]

    def _repair(self, symbols: str, entry_state: int, exit_state: int | None) -> Repair:
        final_step = (
            self.closing
            if exit_state is None
            else [
                [Transition(state, 0, ())] * (state == exit_state) for state in STATES
            ]
        )
        decoder = SurvivorPaths(entry_state, self._costs.margin)
        codes = []
        messages = []
        turn_index = 0
        for code, role in chain.from_iterable(
            decoder.decode(chain(map(self.steps.get, symbols), [final_step]))
        ):
            codes.append(code)
            if code != "D":
                messages.append((None if code == "I" else turn_index, role))
            turn_index += code != "I"
        ((_, cost),) = decoder.costs
        return Repair(cost, "".join(codes), messages)

    def _insertions(self, state: int) -> Iterator[Transition]:
        """Yield the transitions for zero, one and two insertions. More would only revisit a state."""
        edits: tuple[Edit, ...] = ()
        for count in range(3):
            yield Transition(state, count * self._costs.insert, edits)
            role, state = _EXPECTED_TRANSITIONS[state]
            edits += (Edit("I", role),)

    def _moves(self, symbol: str, source_state: int) -> Iterator[Transition]:
        """Yield a turn's transitions, including prior insertions so no survivor's codes are a prefix of another's."""
        for state, cost, insertions in self._insertions(source_state):
            yield Transition(state, cost + self._costs.delete, (*insertions, Edit("D")))
            if symbol in (BLANK, DUPLICATE):
                continue
            cost += self._costs.truncated * symbol.isupper()
            role, next_state = _EXPECTED_TRANSITIONS[state]
            if symbol.lower() == role[0]:
                yield Transition(next_state, cost, (*insertions, Edit("K")))
            else:
                yield Transition(
                    next_state,
                    cost + self._costs.rerole,
                    (*insertions, Edit("R", role)),
                )
            if symbol.lower() == "s" and state == START:
                yield Transition(_AFTER_SYSTEM, cost, (Edit("K"),))

    def _closing_move(self, state: int) -> Transition:
        final_move = next(
            move
            for move in self._insertions(state)
            if move.target in (START, _AFTER_ASSISTANT)
        )
        return final_move._replace(target=START)


def _edit_codes(move: Transition) -> str:
    return "".join(edit.letter for edit in move.label)
