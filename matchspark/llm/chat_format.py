"""Render conversations as training text after a minimum-cost repair of their role sequence.

Each task holds only a bounded part of a conversation. Long conversations are split into parts, each part is
reduced to a cost matrix, and the same shortest-path problem is solved over those matrices. This gives the start
and end state of every part, so the per-part repairs combine into a minimum-cost repair of the whole conversation.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    isnull,
    lit,
    sort_array,
    struct,
)

from matchspark.errors import InputError
from matchspark.llm.batches import flat_map_rows
from matchspark.llm.joins import join_groups_skew_aware
from matchspark.llm.turn_repair import (
    Automaton,
    TurnRules,
    find_min_cost_path,
    min_plus_product,
)
from matchspark.operators.ordered import with_row_number
from matchspark.sources.workspace import write_scratch_table

_COUNT_FIELDS = [
    (name, pa.int64())
    for name in (
        "n_turns",
        "n_messages",
        "n_merged",
        "n_relabelled",
        "n_inserted",
        "cost",
    )
]
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_PART_KEY_FIELDS = [("conv_id", pa.int64()), ("part", pa.int64())]
_FLAG_FIELDS = [("continues_message", pa.bool_()), ("is_last_part", pa.bool_())]
_RENDERED_SCHEMA = pa.schema(
    [
        *_PART_KEY_FIELDS,
        *_COUNT_FIELDS,
        ("text", pa.string()),
        ("spans", pa.list_(_SPAN_TYPE)),
        *_FLAG_FIELDS,
    ]
)
_MATRIX_SCHEMA = pa.schema(
    [*_PART_KEY_FIELDS, ("matrix", pa.list_(pa.list_(pa.float64())))]
)
_BOUNDARY_SCHEMA = pa.schema(
    [*_PART_KEY_FIELDS, ("first_state", pa.int64()), ("last_state", pa.int64())]
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering messages. Defaults to ChatML.

    Attributes:
        opening: Message prefix, with a ``{role}`` placeholder.
        closing: Message suffix.
        joiner: Separator between merged turns.
        reserved: Special tokens, escaped in turn text to prevent injection by adding a space after the first character.
        trained_roles: Roles whose messages, including the suffix, are training targets.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    reserved: Sequence[str] = ("<|im_start|>", "<|im_end|>")
    trained_roles: Sequence[str] = ("assistant",)

    def defused(self, text: str) -> str:
        """Return the text with all reserved tokens escaped."""
        for token in self.reserved:
            text = text.replace(token, f"{token[0]} {token[1:]}")
        return text


def format_chats(
    turns: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Repair and render conversations from ``conv_id``, ``turn``, ``role`` and ``text``. Repairs never drop text.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Identical rows are deduplicated. Null
    text is treated as empty, and a null or unknown role is relabelled. Rows with a null ``conv_id`` are
    filtered out. Ties between equal-cost repairs are broken deterministically. Text is never split or
    truncated, extra columns are ignored, and empty input produces empty output.

    Returns:
        One row per conversation and zero-based ``part`` of at most ``part_turns`` turns, whose ``text`` contains
        only terminated messages. Each row has ``n_turns``, ``n_messages`` (messages starting in the part), ``n_merged``,
        ``n_relabelled``, ``n_inserted``, the repair ``cost``, and the training ``spans`` as end-exclusive code
        point offsets. Inserted messages are excluded from the spans. ``continues_message`` is true if the first
        message continues a merged message from the previous part, and ``is_last_part`` marks the final part.
    """
    if part_turns < 2:
        raise InputError(f"A part needs room for at least 2 turns, not {part_turns}.")
    automaton = Automaton(rules)
    turn_struct = struct(
        isnull("turn").alias("is_unplaced"),
        "turn",
        "role",
        coalesce("text", lit("")).alias("text"),
    )
    valid_turns = turns.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long"), turn_struct.alias("turn")
    )
    long_conversations = write_scratch_table(
        valid_turns.groupBy("conv_id").count().filter(col("count") > part_turns)
    )
    flagged_turns = join_groups_skew_aware(
        valid_turns, long_conversations, ["conv_id"], "count", "left"
    )
    parts = (
        flagged_turns.filter(col("count").isNull())
        .groupBy("conv_id")
        .agg(sort_array(collect_set("turn")).alias("turns"))
        .withColumns(
            {"part": lit(0), "first_state": lit(0), "last_state": lit(automaton.end)}
        )
    )
    if not long_conversations.isEmpty():
        long_conversation_turns = flagged_turns.filter(col("count").isNotNull()).drop(
            "count"
        )
        parts = parts.unionByName(
            _split_long_conversations(long_conversation_turns, automaton, part_turns)
        )
    return flat_map_rows(
        parts, lambda part: [_render_part(part, automaton, template)], _RENDERED_SCHEMA
    )


def _split_long_conversations(
    turns: DataFrame, automaton: Automaton, part_turns: int
) -> DataFrame:
    """Split long conversations into parts, each with its start and end state on the minimum-cost repair path."""
    numbered_turns = with_row_number(turns.distinct(), ["conv_id"], ["turn"], "place")
    parts = write_scratch_table(
        numbered_turns.groupBy(
            "conv_id", floor((col("place") - 1) / part_turns).alias("part")
        ).agg(sort_array(collect_list("turn")).alias("turns"))
    )
    last_parts = write_scratch_table(
        parts.groupBy("conv_id").agg(F.max("part").alias("last_part"))
    )

    def compute_part_matrix(part: dict) -> list[dict]:
        observed_states = _get_observed_states(
            part["roles"], automaton, part["part"] == part["last_part"]
        )
        return [
            part
            | {"matrix": min_plus_product(automaton.costs[observed_states]).tolist()}
        ]

    roles = parts.select("conv_id", "part", col("turns.role").alias("roles"))
    matrices = flat_map_rows(
        join_groups_skew_aware(roles, last_parts, ["conv_id"], "last_part"),
        compute_part_matrix,
        _MATRIX_SCHEMA,
    )
    boundary_states = _solve_boundary_states(
        matrices,
        last_parts.agg(F.max("last_part")).first()[0],
        automaton.end,
        part_turns,
    )
    return parts.join(boundary_states, ["conv_id", "part"])


def _solve_boundary_states(
    matrices: DataFrame, last_part: int, end_state: int, fan_in: int
) -> DataFrame:
    """Recursively solve the boundary states of groups of ``fan_in`` parts, then of the parts within each group."""
    if last_part == 0:
        return matrices.select(
            "conv_id",
            "part",
            lit(0).alias("first_state"),
            lit(end_state).alias("last_state"),
        )
    groups = write_scratch_table(
        matrices.withColumn("member", struct("part", "matrix"))
        .groupBy("conv_id", floor(col("part") / fan_in).alias("part"))
        .agg(sort_array(collect_list("member")).matrix.alias("matrices"))
    )

    def compute_group_matrix(group: dict) -> list[dict]:
        return [
            group | {"matrix": min_plus_product(np.array(group["matrices"])).tolist()}
        ]

    def solve_part_boundaries(group: dict) -> Iterator[dict]:
        path = find_min_cost_path(
            np.array(group["matrices"]), group["first_state"], group["last_state"]
        )
        for part, (first_state, last_state) in enumerate(
            pairwise(path), start=group["part"] * fan_in
        ):
            yield {
                "conv_id": group["conv_id"],
                "part": part,
                "first_state": first_state,
                "last_state": last_state,
            }

    group_boundaries = _solve_boundary_states(
        flat_map_rows(groups, compute_group_matrix, _MATRIX_SCHEMA),
        last_part // fan_in,
        end_state,
        fan_in,
    )
    return flat_map_rows(
        groups.join(group_boundaries, ["conv_id", "part"]),
        solve_part_boundaries,
        _BOUNDARY_SCHEMA,
    )


def _get_observed_states(
    roles: Iterable[str | None], automaton: Automaton, is_last_part: bool
) -> list[int]:
    """Map the input roles to automaton states, appending the end state for a conversation's last part."""
    return [*map(automaton.given_state, roles), *[automaton.end] * is_last_part]


def _render_part(part: dict, automaton: Automaton, template: ChatTemplate) -> dict:
    turns = part["turns"]
    observed_states = _get_observed_states(
        (turn["role"] for turn in turns), automaton, part["last_state"] == automaton.end
    )
    path = find_min_cost_path(
        automaton.costs[observed_states], part["first_state"], part["last_state"]
    )
    counts = Counter(
        n_turns=len(turns),
        cost=int(automaton.costs[observed_states, path[:-1], path[1:]].sum()),
    )
    messages: list[tuple[str, list[str]]] = []
    for (prev_state, state), observed_state, turn in zip(
        pairwise(path), observed_states, [*turns, None]
    ):
        inserted_roles = automaton.fillers[prev_state, state]
        messages += ((role, []) for role in inserted_roles or ())
        if turn is not None:
            if inserted_roles is not None or not messages:
                messages.append((automaton.states[state], []))
            messages[-1][1].append(template.defused(turn["text"]))
        counts.update(
            n_merged=int(inserted_roles is None),
            n_inserted=len(inserted_roles or ()),
            n_relabelled=int(state != observed_state),
        )
    counts["n_messages"] = counts["n_turns"] - counts["n_merged"] + counts["n_inserted"]
    segments = list(_pieces(messages, template))
    flags = dict(
        continues_message=automaton.fillers[path[0], path[1]] is None,
        is_last_part=path[-1] == automaton.end,
    )
    return {
        **part,
        **counts,
        **flags,
        "text": "".join(text for text, _ in segments),
        "spans": _get_training_spans(segments),
    }


def _pieces(
    messages: Iterable[tuple[str, list[str]]], template: ChatTemplate
) -> Iterator[tuple[str, bool]]:
    """Render ``(role, turn texts)`` messages as ``(text, is_training_target)`` segments."""
    for role, texts in messages:
        yield template.opening.format(role=role), False
        yield template.joiner.join(texts) + template.closing, bool(
            texts
        ) and role in template.trained_roles


def _get_training_spans(segments: Iterable[tuple[str, bool]]) -> list[tuple[int, int]]:
    spans, offset = [], 0
    for is_training_target, group in groupby(segments, key=lambda segment: segment[1]):
        start = offset
        offset = offset + sum(len(text) for text, _ in group)
        if is_training_target and offset > start:
            spans.append((start, offset))
    return spans
