"""Online Viterbi decoding that emits a step's label as soon as all survivor paths agree on it.

The survivors' backpointers form a tree of reference-counted links. Once the oldest step has a single link left, all
survivors descend from it, so its label is final and the link is released (Šrámek, Brejová and Vinař, "On-line Viterbi
algorithm", 2007). Memory use is therefore proportional to the unresolved suffix rather than the whole input.

Cost ties are broken lexicographically over the paths' entire unresolved suffixes, however early they diverged.
Survivors are kept sorted by suffix, so a tie needs no traceback: extensions are generated in the same order, and the
earlier one is the smaller.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple


class Transition(NamedTuple):
    target: int
    cost: int
    label: Any


# The outgoing transitions of each state, in tie-break order.
Step = Sequence[Sequence[Transition]]


@dataclass(eq=False, slots=True)
class _Link:
    label: Any
    parent: "_Link | None"
    same_step: list["_Link"]
    references: int = 1


class SurvivorPaths:
    """Tracks the best path from ``start`` to each state that can still be part of an optimal path.

    ``margin`` is an upper bound on the difference in remaining cost between any two states, for any input. Survivors
    that trail the best by more are pruned; otherwise one stuck in a state that no other can enter would block all output.
    """

    def __init__(self, start: int, margin: int):
        self._margin = margin
        self._paths: list[tuple[int, int, _Link | None]] = [(start, 0, None)]
        self._unresolved: deque[list[_Link]] = deque()

    @property
    def costs(self) -> list[tuple[int, int]]:
        """Each survivor's state and cost, in tie-break order."""
        return [(state, cost) for state, cost, _ in self._paths]

    @property
    def links(self) -> int:
        """The number of backpointers in memory."""
        return sum(map(len, self._unresolved))

    def decode(self, steps: Iterable[Step]) -> Iterator[Any]:
        """Consume ``steps`` and yield each label once it is final. A step with a single survivor flushes all labels."""
        for step in steps:
            self._advance(step)
            while self._unresolved and len(self._unresolved[0]) == 1:
                (ancestor,) = self._unresolved.popleft()
                ancestor.parent, ancestor.same_step = None, []
                yield ancestor.label

    def _advance(self, step: Step) -> None:
        best: dict[int, tuple[int, _Link | None, Any]] = {}
        for state, path_cost, link in self._paths:
            for target, cost, label in step[state]:
                if target not in best or path_cost + cost < best[target][0]:
                    # Remove and reinsert the key so the dict's insertion order matches the suffix order.
                    best.pop(target, None)
                    best[target] = path_cost + cost, link, label

        prev_paths, self._paths, step_links = self._paths, [], []
        prune_threshold = min(cost for cost, _, _ in best.values()) + self._margin
        for target, (cost, parent, label) in best.items():
            if cost > prune_threshold:
                continue
            step_links.append(_Link(label, parent, step_links))
            self._paths.append((target, cost, step_links[-1]))
            if parent is not None:
                parent.references += 1
        self._unresolved.append(step_links)
        for _, _, link in prev_paths:
            _release(link)


def _release(link: _Link | None) -> None:
    while link is not None:
        link.references -= 1
        if link.references:
            return
        link.same_step.remove(link)
        link = link.parent
