"""The cheapest edits that make the roles of some turns alternate, inside a task.

A sound conversation is empty, or is an optional system turn followed by pairs of a user and an
assistant turn. Four states recognise that. The edit lattice has a node for each position between
the turns and each state, and an edge for each edit. An *audit* spells a path by the initials of its
edits: Delete, Insert, Keep and Rerole.

Turns are given as one *mark* each: the role's initial, or ``x`` for any other role, in upper case
if the turn is truncated, and ``-`` for a turn that has to go.
"""

import heapq
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

START, PROMPTED, ASKED, ANSWERED = STATES = range(4)
# Stands for either of the states in which a conversation may end.
END_STATE = len(STATES)
NEXT_STATE = {
    (START, "s"): PROMPTED,
    (START, "u"): ASKED,
    (PROMPTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}
EDIT_COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
TRUNCATION_COST = 5
UNWANTED = "-"

Node = tuple[int, int]
Edge = tuple[str, int, Node]
# A cost and an audit. As a tuple it orders the cheapest first, and among those the least audit.
Label = tuple[float, str]
UNREACHED: Label = (math.inf, "")


class Route(NamedTuple):
    """The best way through consecutive stretches of turns, with the ``states`` at their borders."""

    cost: int
    states: tuple[int, ...]


def find_min_cost_edits(
    marks: str, entry: int = START, leave: int = END_STATE
) -> Label:
    """The least label of a path through all ``marks`` between two states, or ``UNREACHED``.

    Dijkstra's search runs from both ends. It goes on until the two nearest open nodes together are
    dearer than the best crossing, so every crossing of equal cost has been seen by then.
    """
    lattice = _EditLattice(marks, closing=leave == END_STATE)
    source = (0, entry)
    targets = [
        (len(marks), state)
        for state in ((START, ANSWERED) if leave == END_STATE else (leave,))
    ]
    forward = _SearchFrontier([source], lattice.after, +1)
    reverse = _SearchFrontier(targets, lattice.before, -1)
    best = (0, "") if source in targets else UNREACHED
    while forward.heap and reverse.heap and forward.reach + reverse.reach <= best[0]:
        front, other = (
            (forward, reverse) if forward.reach <= reverse.reach else (reverse, forward)
        )
        for node, label in front.advance():
            if node in other.labels:
                best = min(best, front.extended(label, *other.labels[node]))
    return best


def apply_edits(
    marks: str, audit: str, state: int = START
) -> Iterator[tuple[int | None, str | None]]:
    """The turns that an audit leaves: each one's number unless inserted, and role unless kept."""
    turn = 0
    for edit in audit:
        if edit != "D":
            role = None if edit == "K" else _get_expected_role(state)
            yield None if edit == "I" else turn, role
            state = NEXT_STATE[state, (role or marks[turn].lower())[0]]
        turn += edit != "I"


def routes_through(marks: str, is_last: bool) -> list[Route]:
    """The routes through one stretch between any two states, in the order of their audits."""
    borders = [
        (entry, leave)
        for entry in STATES
        for leave in ([END_STATE] if is_last else STATES)
    ]
    labels = {states: find_min_cost_edits(marks, *states) for states in borders}
    possible = sorted((audit, cost, states) for states, (cost, audit) in labels.items())
    return [Route(cost, states) for _, cost, states in possible if cost < math.inf]


def compose_routes(stretches: Iterable[Sequence[Route]]) -> list[Route]:
    """The routes through several stretches in a row, again in the order of their audits.

    A turn is inserted only in front of another one or at the very end, so no audit of a stretch
    begins with another. The earliest stretch in which two routes differ thus decides their order.
    """
    chained = [Route(0, (state,)) for state in STATES]
    for routes in stretches:
        longer = [
            Route(so_far.cost + route.cost, (*so_far.states, route.states[-1]))
            for so_far in chained
            for route in routes
            if route.states[0] == so_far.states[-1]
        ]
        best: dict[tuple[int, int], Route] = {}
        for route in sorted(longer, key=lambda route: route.cost):
            best.setdefault((route.states[0], route.states[-1]), route)
        chained = [
            route
            for route in longer
            if route is best[route.states[0], route.states[-1]]
        ]
    return chained


class _EditLattice(NamedTuple):
    """``closing`` allows turns to be inserted after the last one."""

    marks: str
    closing: bool

    def after(self, node: Node) -> Iterator[Edge]:
        position, state = node
        due = NEXT_STATE[state, _get_expected_role(state)[0]]
        mark = self.marks[position : position + 1]
        if mark or self.closing:
            yield "I", EDIT_COSTS["I"], (position, due)
        if mark:
            yield "D", EDIT_COSTS["D"], (position + 1, state)
        if mark and mark != UNWANTED:
            penalty = TRUNCATION_COST * mark.isupper()
            yield "R", EDIT_COSTS["R"] + penalty, (position + 1, due)
            if (state, mark.lower()) in NEXT_STATE:
                yield "K", EDIT_COSTS["K"] + penalty, (
                    position + 1,
                    NEXT_STATE[state, mark.lower()],
                )

    def before(self, node: Node) -> Iterator[Edge]:
        for position in range(max(node[0] - 1, 0), node[0] + 1):
            for state in STATES:
                for edit, cost, target in self.after((position, state)):
                    if target == node:
                        yield edit, cost, (position, state)


class _SearchFrontier:
    """One side of the search, which moves along the turns in a ``direction`` of +1 or -1.

    Keeping a turn is free, so equally dear nodes are settled in that direction. Each then has its
    least audit by the time it is settled.
    """

    def __init__(
        self,
        starts: list[Node],
        edges: Callable[[Node], Iterator[Edge]],
        direction: int,
    ):
        self.labels: dict[Node, Label] = dict.fromkeys(starts, (0, ""))
        self.heap = sorted((0, direction * node[0], node) for node in starts)
        self._edges = edges
        self._direction = direction

    @property
    def reach(self) -> int:
        return self.heap[0][0]

    def extended(self, label: Label, cost: float, edits: str) -> Label:
        return label[0] + cost, (
            label[1] + edits if self._direction > 0 else edits + label[1]
        )

    def advance(self) -> Iterator[tuple[Node, Label]]:
        """Settle the nearest open node, and yield each neighbour with its label by way of it."""
        reach, _, node = heapq.heappop(self.heap)
        if reach > self.labels[node][0]:
            return
        for edit, cost, neighbour in self._edges(node):
            label = self.extended(self.labels[node], cost, edit)
            known = self.labels.get(neighbour, UNREACHED)
            if label[0] < known[0]:
                heapq.heappush(
                    self.heap, (label[0], self._direction * neighbour[0], neighbour)
                )
            self.labels[neighbour] = min(label, known)
            yield neighbour, label


def _get_expected_role(state: int) -> str:
    return "assistant" if state == ASKED else "user"
