"""Minimum-cost repair of conversation role sequences, using dynamic programming over a finite automaton.

The state is the role of the last message. Each turn transitions to its repaired role, at the cost of any
relabelling plus the cost of the transition: an allowed step, inserting empty messages, or merging the turn
into the previous message. Each turn is therefore a state-to-state cost matrix, and a sequence of turns is the
min-plus product of those matrices, which allows long conversations to be solved in chunks.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np

START, END = "start", "end"

# A valid conversation is an optional system prompt followed by exchanges in which the assistant may call tools.
ALLOWED_TRANSITIONS = {
    START: ("user", "system"),
    "user": ("assistant",),
    "assistant": ("user", "tool", END),
    "system": ("user",),
    "tool": ("assistant",),
}

ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "developer": "system",
    "function": "tool",
}


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions and the cost of each repair operation.

    Attributes:
        legal: The roles that may follow each role, from ``START`` to ``END``.
        aliases: Maps lowercase aliases to canonical roles. Resolving an alias has no cost.
        relabel_to: The roles that a turn may be relabelled to.
        merge_cost: Cost of merging a turn into the previous message, in addition to any relabelling.
        insert_cost: Cost of inserting an empty message.
        relabel_cost: Cost of changing a turn's role, or of assigning one when its role is unknown.
    """

    legal: Mapping[str, Sequence[str]] = field(default_factory=ALLOWED_TRANSITIONS.copy)
    aliases: Mapping[str, str] = field(default_factory=ROLE_ALIASES.copy)
    relabel_to: Sequence[str] = ("user", "assistant")
    merge_cost: int = 1
    insert_cost: int = 2
    relabel_cost: int = 3


class Automaton:
    """Transition cost matrices for a set of rules. States are indexed from ``START`` (0) to ``END`` (last)."""

    def __init__(self, rules: TurnRules):
        self.states = [START, *(role for role in rules.legal if role != START), END]
        self.end = len(self.states) - 1
        self._aliases = rules.aliases
        # Roles of the empty messages to insert for each transition, or None if the turn is merged instead.
        self.fillers: dict[tuple[int, int], Sequence[str] | None] = {}
        transition_costs = np.full((len(self.states), len(self.states)), np.inf)
        for source, role in enumerate(self.states):
            for target_role, fillers in _find_shortest_role_paths(
                rules.legal, role
            ).items():
                transition = source, self.states.index(target_role)
                self.fillers[transition], transition_costs[transition] = (
                    fillers,
                    len(fillers) * rules.insert_cost,
                )
            if (
                role not in (START, END)
                and rules.merge_cost < transition_costs[source, source]
            ):
                self.fillers[source, source], transition_costs[source, source] = (
                    None,
                    rules.merge_cost,
                )
        relabel_costs = np.array(
            [
                rules.relabel_cost if role in rules.relabel_to else np.inf
                for role in self.states
            ]
        )
        # Turns with an unknown role use the START matrix. No turn can keep that role, so they are always relabelled.
        self.costs = np.array(
            [
                transition_costs + np.where(is_same_role, 0, relabel_costs)
                for is_same_role in np.eye(len(self.states), dtype=bool)
            ]
        )
        self.costs[self.end, :, : self.end] = np.inf

    def given_state(self, role: str | None) -> int:
        """Return the state index for a turn's original role, or 0 if the role is unknown."""
        name = (role or "").strip().lower()
        name = self._aliases.get(name, name)
        return self.states.index(name) if name in self.states[1:-1] else 0


def min_plus_product(matrices: np.ndarray) -> np.ndarray:
    """Return the minimum cost between every pair of states after applying the matrices in order."""
    return reduce(lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), matrices)


def find_min_cost_path(
    matrices: np.ndarray, start_state: int, end_state: int
) -> list[int]:
    """Return the states on a minimum-cost path (Viterbi), including both endpoints. Ties go to the lower state index."""
    path_costs = np.where(np.arange(matrices.shape[1]) == start_state, 0, np.inf)
    backpointers = []
    for matrix in matrices:
        candidate_costs = path_costs[:, None] + matrix
        backpointers.append(candidate_costs.argmin(axis=0))
        path_costs = candidate_costs.min(axis=0)
    path = [end_state]
    for predecessors in reversed(backpointers):
        path.append(int(predecessors[path[-1]]))
    return path[::-1]


def _find_shortest_role_paths(
    transitions: Mapping[str, Sequence[str]], source_role: str
) -> dict[str, tuple[str, ...]]:
    """Map each role reachable from ``source_role`` to the shortest sequence of intermediate roles."""
    paths = {}
    frontier = deque((role, ()) for role in transitions.get(source_role, ()))
    while frontier:
        role, intermediate_roles = frontier.popleft()
        if role not in paths:
            paths[role] = intermediate_roles
            frontier.extend(
                (next_role, (*intermediate_roles, role))
                for next_role in transitions.get(role, ())
            )
    return paths
