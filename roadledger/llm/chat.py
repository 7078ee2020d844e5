"""Chat formatting with minimum-cost repair of role sequences.

A valid conversation has an optional system message, then alternating user and assistant turns, where a
tool may respond to the assistant, and ends with the assistant. Dynamic programming over this automaton
finds the minimum-cost repair by merging a turn into the previous one, relabelling it, or inserting empty turns.

Conversations are processed in parts of bounded size. In a multi-part conversation, each part is first
reduced to a small matrix of minimum state-to-state costs. The boundary states are then chosen from these
matrices, so the repair remains optimal for the whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.sources.workspace import materialize

START, SYSTEM, USER, ASSISTANT, TOOL = STATES = range(5)
ROLES = (None, "system", "user", "assistant", "tool")
_ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}
_FILLER_ROLES = {
    START: USER,
    SYSTEM: USER,
    USER: ASSISTANT,
    ASSISTANT: USER,
    TOOL: ASSISTANT,
}
_TIEBREAK_BITS = 36
_PART_KEY = ["conv_id", "span", "tied_turn", "share"]
_RENDERED_SCHEMA = (
    "part int, n_turns int, n_merged int, n_relabelled int, n_inserted int, "
    "cost double, roles array<string>, text string"
)


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each repair operation. `label` applies to a turn whose role is null or unknown."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.0
    label: float = 1.0


@dataclass(frozen=True)
class ChatTemplate:
    """Message prefix, message suffix and the separator between merged turns."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"


def _find_filler_roles(state: int, role: int) -> list[int] | None:
    """Return the shortest sequence of filler roles needed to reach `role` from `state`, or None if unreachable."""
    filler_roles = []
    while role not in _ALLOWED_TRANSITIONS[state]:
        if len(filler_roles) == len(STATES):
            return None
        filler_roles.append(state := _FILLER_ROLES[state])
    return filler_roles


class RoleAutomaton:
    """Weighted automaton. `steps[role][a, b]` is the minimum cost of moving from state a to b on a `role` turn."""

    def __init__(self, costs: RepairCosts) -> None:
        self.costs = costs
        self.fillers = [
            [_find_filler_roles(state, role) for role in STATES] for state in STATES
        ]
        transition_costs = np.array(
            [
                [np.inf if f is None else len(f) * costs.insert for f in row]
                for row in self.fillers
            ]
        )
        self.merges = [
            state != START and costs.merge <= transition_costs[state, state]
            for state in STATES
        ]
        transition_costs[np.diag(self.merges)] = costs.merge
        label_costs = np.where(np.eye(len(STATES)), 0.0, costs.relabel)
        label_costs[START] = costs.label
        self.steps = transition_costs + label_costs[:, None, :]
        self.endings = [
            [] if state == ASSISTANT else [*self.fillers[state][ASSISTANT], ASSISTANT]
            for state in STATES
        ]
        self.ending_costs = costs.insert * np.array(
            [len(ending) for ending in self.endings]
        )

    def across(self, roles: Sequence[int]) -> np.ndarray:
        """Return the matrix of minimum state-to-state costs for a sequence of turns (a min-plus product)."""
        cost_matrix = self.steps[roles[0]]
        for role in roles[1:]:
            cost_matrix = (cost_matrix[:, :, None] + self.steps[role]).min(axis=1)
        return cost_matrix

    def cheapest(
        self,
        cost_matrices: Sequence[np.ndarray],
        start_state: int,
        end_state: int | None,
    ) -> list[int]:
        """Return the state after each step of the Viterbi path to `end_state`, or to any valid ending if it is None."""
        costs = np.where(np.arange(len(STATES)) == start_state, 0.0, np.inf)
        backpointers = []
        for cost_matrix in cost_matrices:
            candidate_costs = costs[:, None] + cost_matrix
            backpointers.append(candidate_costs.argmin(axis=0))
            costs = candidate_costs.min(axis=0)
        states = [
            (
                int((costs + self.ending_costs).argmin())
                if end_state is None
                else end_state
            )
        ]
        for predecessors in reversed(backpointers[1:]):
            states.append(int(predecessors[states[-1]]))
        return states[::-1]

    def render(
        self,
        turns: list[dict],
        start_state: int,
        end_state: int | None,
        template: ChatTemplate,
    ) -> dict:
        """Repair and render one part, returning its text and repair statistics.

        A message's suffix is written when the next message starts, which may be in the next part.
        """
        input_roles = [turn["role"] for turn in turns]
        states = self.cheapest(self.steps[input_roles], start_state, end_state)
        fragments, roles, state, n_merged, n_inserted = [], [], start_state, 0, 0

        def start_message(role: int) -> None:
            fragments.append(
                (template.closing if roles or start_state != START else "")
                + template.opening.format(role=ROLES[role])
            )
            roles.append(ROLES[role])

        for turn, role in zip(turns, states):
            if role == state and self.merges[role]:
                n_merged += 1
                fragments.append(template.joint)
            else:
                n_inserted += len(self.fillers[state][role])
                for message_role in (*self.fillers[state][role], role):
                    start_message(message_role)
            fragments.append(turn.get("text") or "")
            state = role
        cost = self.steps[input_roles, [start_state, *states[:-1]], states].sum()
        if end_state is None:
            cost += self.ending_costs[state]
            n_inserted += len(self.endings[state])
            for message_role in self.endings[state]:
                start_message(message_role)
            fragments.append(template.closing)
        n_relabelled = sum(role != state for role, state in zip(input_roles, states))
        stats = {
            "n_turns": len(turns),
            "n_merged": n_merged,
            "n_relabelled": n_relabelled,
            "n_inserted": n_inserted,
        }
        return stats | {"cost": float(cost), "roles": roles, "text": "".join(fragments)}


def format_chats(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Repair and render conversations from the `conv_id`, `turn`, `role` and `text` columns.

    Returns one row per `conv_id` and `part`, with the rendered `text`, the `roles` of the messages that
    start in it, `n_turns`, the repair counts `n_merged`, `n_relabelled` and `n_inserted`, and the repair
    `cost`. A part covers `part_turns` turn numbers, so most conversations have only part 0. Concatenate
    a longer conversation's parts in order to get its full text. Turn text is never dropped or modified.

    Roles are trimmed and matched case-insensitively. A null text is treated as empty, a null turn number
    as -1, and all rows with a null `conv_id` as one conversation. Identical rows are deduplicated, and
    remaining ties on turn number are broken by a hash. Other columns are ignored. Empty input returns
    an empty result.
    """
    automaton = RoleAutomaton(costs)
    keyed_turns = _assign_parts(turns, part_turns)
    boundary_states = _compute_boundary_states(keyed_turns, automaton)
    parts = _collect_turns(keyed_turns, "text")
    parts = parts.join(
        boundary_states, F.struct(*_PART_KEY) == boundary_states["key"], "left"
    )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                automaton.render(row["turns"], row["first"], row["last"], template)
                | {"part": row["part"]}
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema).add_column(
                0, "conv_id", batch["conv_id"]
            )

    int_fields = dict.fromkeys(
        ["part", "n_turns", "n_merged", "n_relabelled", "n_inserted"], pa.int32()
    )
    arrow_schema = pa.schema(
        int_fields
        | {"cost": pa.float64(), "roles": pa.list_(pa.string()), "text": pa.string()}
    )
    schema = (
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {_RENDERED_SCHEMA}"
    )
    parts = parts.select("conv_id", "turns", "part", "first", "last").fillna(
        {"part": 0, "first": START}
    )
    return parts.mapInArrow(render_batches, schema)


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add the part key to each turn. Spans skewed by duplicate turn numbers are split further, preserving order."""
    role = F.array_position(F.lit(list(ROLES[1:])), F.lower(F.trim("role")))
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    normalized = turns.select(
        "conv_id",
        turn.alias("turn"),
        F.pmod(F.xxhash64("role", "text"), F.lit(1 << _TIEBREAK_BITS)).alias("draw"),
        F.coalesce(role, F.lit(START)).cast("int").alias("role"),
        "text",
        F.call_function("div", turn, F.lit(part_turns)).alias("span"),
    )
    skewed_spans = (
        normalized.groupBy(F.struct("conv_id", "span").alias("key"))
        .count()
        .filter(F.col("count") > 2 * part_turns)
    )
    split_counts = materialize(
        skewed_spans.select("key", F.ceil(F.col("count") / part_turns).alias("shares"))
    )
    normalized = normalized.join(
        split_counts, F.struct("conv_id", "span") == split_counts["key"], "left"
    )
    return normalized.withColumns(
        {
            "tied_turn": F.when(F.col("shares").isNotNull(), F.col("turn")).otherwise(
                0
            ),
            "share": F.coalesce(
                F.shiftright(F.col("draw") * F.col("shares"), _TIEBREAK_BITS), F.lit(0)
            ),
        }
    )


def _collect_turns(keyed_turns: DataFrame, *extra_columns: str) -> DataFrame:
    return keyed_turns.groupBy(*_PART_KEY).agg(
        F.sort_array(
            F.collect_set(F.struct("turn", "draw", "role", *extra_columns))
        ).alias("turns")
    )


def _compute_boundary_states(
    keyed_turns: DataFrame, automaton: RoleAutomaton
) -> DataFrame:
    """Return the `key`, `part` number and `first` and `last` states for each part of a multi-part conversation."""
    conv_key = F.struct("conv_id")
    multipart_convs = (
        keyed_turns.select(*_PART_KEY)
        .distinct()
        .groupBy(conv_key.alias("long"))
        .count()
        .filter("count > 1")
    )
    parts = _collect_turns(
        keyed_turns.join(
            materialize(multipart_convs.select("long")), conv_key == F.col("long")
        )
    )
    key_type = parts.select(F.struct(*_PART_KEY)).schema[0].dataType.simpleString()

    def compute_cost_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cost_matrices = [
                automaton.across(roles).ravel() for roles in batch["roles"].to_pylist()
            ]
            yield batch.drop_columns("roles").append_column(
                "costs", pa.array(cost_matrices, pa.list_(pa.float64()))
            )

    def select_boundary_states(part_costs: pa.Table) -> pa.Table:
        sort_keys = pa.Table.from_struct_array(part_costs["key"]).append_column(
            "row", [np.arange(len(part_costs))]
        )
        part_costs = part_costs.take(
            sort_keys.sort_by([(column, "ascending") for column in _PART_KEY[1:]])[
                "row"
            ]
        )
        cost_matrices = (
            part_costs["costs"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(STATES), len(STATES))
        )
        boundary_states = automaton.cheapest(cost_matrices, START, None)[:-1]
        int_columns = {
            "part": range(len(part_costs)),
            "first": [START, *boundary_states],
            "last": [*boundary_states, None],
        }
        return pa.table(
            {"key": part_costs["key"]}
            | {
                name: pa.array(values, pa.int32())
                for name, values in int_columns.items()
            }
        )

    part_costs = parts.select(
        F.struct(*_PART_KEY).alias("key"), F.col("turns.role").alias("roles")
    )
    part_costs = part_costs.mapInArrow(
        compute_cost_matrices, f"key {key_type}, costs array<double>"
    )
    by_conversation = part_costs.withColumn("conv_id", F.col("key.conv_id")).groupBy(
        "conv_id"
    )
    return materialize(
        by_conversation.applyInArrow(
            select_boundary_states, f"key {key_type}, part int, first int, last int"
        )
    )
