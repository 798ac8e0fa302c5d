"""Cutting an ordered corpus into shards such that the largest is as small as it can be.

Groups of rows that must stay together are laid end to end. A capacity is *feasible* if a greedy walk, which
closes a shard only when the next group no longer fits, ends within the given number of shards. Bisection finds
the least feasible capacity, and that capacity's walk makes the cuts.

The borders between groups are stored in blocks of bounded size, and a walk jumps from cut to cut inside the
block that it has reached. It thus takes at most one small job per shard or per block, whichever are fewer, and
only the walks' positions and the final cuts are collected. Everything runs on built-in functions.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    desc,
    floor,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from matchspark.errors import InputError
from matchspark.functions.numbers import array_literal
from matchspark.llm.joins import join_groups_skew_aware
from matchspark.operators.ordered import with_running_totals
from matchspark.sources.workspace import write_scratch_table

# What a stored document takes beside its text: an id and a length.
RECORD_OVERHEAD_BYTES = 16

# A block holds the borders of the groups that begin within so many rows.
BLOCK_ROWS = 2**14

# All midpoints that so many halvings could ask for are walked side by side, since they share their reads.
HALVINGS_AT_ONCE = 7

_WALKS = "array<struct<capacity: long, closed: long, row: long, offset: long, cuts: array<long>>>"


def plan_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Place documents (``doc_id``, ``text``) in shards of nearly equal bytes, with equal texts in the same shard.

    Texts are read once and never shuffled, so their length does not matter. A null text is an empty one, and other
    columns are ignored. For order, ties and empty tables, see :func:`assign_shards`.

    Returns:
        Per row: ``doc_id``, its ``size`` when stored, ``text_crc32``, ``text_digest``, ``shard`` and ``slot``.
    """
    described = docs.select(
        "doc_id",
        (length(_text_bytes()).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(_text_bytes()).alias("text_crc32"),
        _text_digest(),
    )
    return assign_shards(
        described, shards, size="size", group="text_digest", order="doc_id"
    )


def write_shards(docs: DataFrame, path: str, shards: int) -> DataFrame:
    """Write ``doc_id``, ``slot`` and ``text`` to a new folder, one subfolder per shard, and return the plan.

    A shard's files are in slot order, and a large shard is written by several tasks.
    """
    plan = write_scratch_table(plan_shards(docs, shards))
    groups = write_scratch_table(
        docs.groupBy(_text_digest()).agg(
            F.max(coalesce("text", lit(""))).alias("text"), count("*").alias("rows")
        )
    )
    placed = join_groups_skew_aware(plan, groups, ["text_digest"], "rows").select(
        "shard", "slot", "doc_id", "text"
    )
    placed.orderBy("shard", "slot").write.parquet(path, partitionBy="shard")
    return plan


def assign_shards(
    rows: DataFrame, shards: int, size: str, group: str, order: str
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, both from 0 and without gaps.

    Groups follow each other by their least ``order``, and so do the rows of a group, with nulls first. No other
    cut of that sequence has a smaller largest shard. A group beyond the capacity gets a shard of its own, so one
    huge group does not unbalance the others. A shard stays empty only if there are fewer groups than shards.

    Null groups are one group, a null or negative size is 0, repeated rows take a slot each, and an empty table gives
    an empty one. All columns pass through but those named ``shard`` and ``slot``, so pass narrow rows.
    """
    if shards < 1:
        raise InputError(f"There must be at least one shard, not {shards}.")
    entries = rows.select(
        struct("*").alias("given"),
        struct(col(group).alias("value")).alias("group"),
        struct(col(order).alias("value")).alias("order"),
        greatest(col(size).cast("long"), lit(0)).alias("size"),
    )
    laid = write_scratch_table(_with_cumulative_offsets(write_scratch_table(entries)))
    starts = array_literal(_ShardBoundaries.of(laid).shard_starts(shards), "long")
    placed = laid.select(
        "given",
        "row",
        _binary_search_last_at_most(starts, col("row"), shards).alias("shard"),
    )
    given = (
        col("given")[name].alias(name) for name in rows.drop("shard", "slot").columns
    )
    return placed.select(
        *given, "shard", (col("row") - starts[col("shard")]).alias("slot")
    )


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _text_digest() -> Column:
    return unhex(sha2(_text_bytes(), 256)).alias("text_digest")


def _with_cumulative_offsets(entries: DataFrame) -> DataFrame:
    """Add ``row`` and ``offset``, the rows and the bytes before each. A huge group spans many slices of the sort."""
    groups = entries.groupBy("group").agg(
        F.min("order").alias("first"), count("*").alias("rows")
    )
    led = join_groups_skew_aware(
        entries,
        write_scratch_table(groups.filter(col("rows") > 1)),
        ["group"],
        "rows",
        "left",
    )
    led = led.withColumns(
        {"first": coalesce("first", "order"), "rows": lit(1), "tie": xxhash64("given")}
    )
    return with_running_totals(
        led, [], ["first", "group", "order", "tie"], ["rows", "size"]
    ).select(
        "given",
        "group",
        "size",
        (col("running_rows") - 1).alias("row"),
        (col("running_size") - col("size")).alias("offset"),
    )


@dataclass(frozen=True)
class _ShardBoundaries:
    """The places at which a shard may begin.

    Attributes:
        groups: The ``row`` and ``offset`` at which each group begins.
        blocks: The same in the sorted arrays ``rows`` and ``offsets``, from byte ``start`` up to and with byte ``end``.
        total_rows: The rows of all groups.
        total_bytes: Their size.
    """

    groups: DataFrame
    blocks: DataFrame
    total_rows: int
    total_bytes: int

    @classmethod
    def of(cls, laid: DataFrame) -> _ShardBoundaries:
        groups = write_scratch_table(
            laid.groupBy("group")
            .agg(
                F.min("row").alias("row"),
                F.min("offset").alias("offset"),
                (F.max("row") + 1).alias("end_row"),
                F.max(col("offset") + col("size")).alias("end"),
            )
            .drop("group")
        )
        blocks = groups.groupBy(floor(col("row") / BLOCK_ROWS).alias("block")).agg(
            F.min("offset").alias("start"),
            F.max("end").alias("end"),
            array_append(sort_array(collect_list("row")), F.max("end_row")).alias(
                "rows"
            ),
            array_append(sort_array(collect_list("offset")), F.max("end")).alias(
                "offsets"
            ),
        )
        blocks = write_scratch_table(blocks.orderBy("block"))
        return cls(
            groups,
            blocks,
            *groups.agg(F.max("end_row"), F.max("end")).fillna(0).first(),
        )

    def shard_starts(self, shards: int) -> list[int]:
        """The first row of each shard. Where the walk needs fewer shards, the last groups take one each."""
        [walk] = self._walk([self._least_capacity(shards)], shards, note_cuts=True)
        starts = {0, *walk["cuts"]} - {self.total_rows}
        if len(starts) < shards:
            last = (
                found.row
                for found in self.groups.orderBy(desc("row")).limit(shards).collect()
            )
            starts.update(
                [row for row in last if row not in starts][: shards - len(starts)]
            )
        return sorted(starts) or [0]

    def _least_capacity(self, shards: int) -> int:
        # Two shards in a row hold more than the capacity, so twice an even share is enough.
        too_small = -1
        enough = 2 * self.total_bytes // shards + 1
        while enough - too_small > 1:
            for walk in self._walk(
                _bisection_midpoints(too_small, enough, HALVINGS_AT_ONCE), shards
            ):
                if walk["closed"] + (walk["row"] < self.total_rows) <= shards:
                    enough = min(enough, walk["capacity"])
                else:
                    too_small = max(too_small, walk["capacity"])
        return enough

    def _walk(
        self, capacities: Iterable[int], shards: int, note_cuts: bool = False
    ) -> list[dict]:
        """Close shards greedily at each capacity, until the rest fits into one or none is left."""
        walks = {
            size: {"capacity": size, "closed": 0, "row": 0, "offset": 0, "cuts": []}
            for size in capacities
        }
        through_block = _advance_walks_through_block(shards, note_cuts)

        def is_under_way(walk: dict) -> bool:
            return (
                walk["closed"] < shards
                and walk["offset"] + walk["capacity"] < self.total_bytes
            )

        while moving := [
            walk | {"cuts": []} for walk in walks.values() if is_under_way(walk)
        ]:
            reached = self._blocks_around(
                walk["offset"] + walk["capacity"] for walk in moving
            )
            visited = reached.withColumn(
                "walks", from_json(lit(json.dumps(moving)), _WALKS)
            )
            for moved in visited.select(inline(through_block)).collect():
                walks[moved.capacity] = moved.asDict() | {
                    "cuts": walks[moved.capacity]["cuts"] + moved.cuts
                }
        return list(walks.values())

    def _blocks_around(self, offsets: Iterable[int]) -> DataFrame:
        """The blocks that hold these bytes, by a filter that lets the scan skip all files without any."""
        block_bytes = self.total_bytes * BLOCK_ROWS // self.total_rows + 1
        stretches = (
            list(near)
            for _, near in groupby(
                sorted(offsets), lambda offset: offset // block_bytes
            )
        )
        return self.blocks.filter(
            " OR ".join(
                f"start <= {near[-1]} AND end > {near[0]}" for near in stretches
            )
        )


def _bisection_midpoints(low: int, high: int, halvings: int) -> list[int]:
    """Every number strictly between the two that a bisection can try in so many steps."""
    middle = (low + high) // 2
    if halvings == 0 or middle == low:
        return []
    return [
        *_bisection_midpoints(low, middle, halvings - 1),
        middle,
        *_bisection_midpoints(middle, high, halvings - 1),
    ]


def _advance_walks_through_block(shards: int, note_cuts: bool) -> Column:
    """The ``walks`` whose next cut falls into a block, after the cuts that they make there."""
    rows, offsets, start, end = map(col, ("rows", "offsets", "start", "end"))

    def reach(walk: Column) -> Column:
        return walk.offset + walk.capacity

    def close_shard(walk: Column, _: Column) -> Column:
        def closed_at(fitting: Column) -> Column:
            border = when(rows[fitting] > walk.row, fitting).otherwise(fitting + 1)
            return struct(
                walk.capacity.alias("capacity"),
                (walk.closed + 1).alias("closed"),
                rows[border].alias("row"),
                offsets[border].alias("offset"),
                (
                    array_append(walk.cuts, rows[border]) if note_cuts else walk.cuts
                ).alias("cuts"),
            )

        closed = _binary_search_last_at_most(
            offsets, reach(walk), BLOCK_ROWS + 1, closed_at
        )
        return when((reach(walk) < end) & (walk.closed < shards), closed).otherwise(
            walk
        )

    def onward(walk: Column) -> Column:
        most_cuts = least(
            floor(2 * (end - start) / (walk.capacity + 1)) + 3, lit(shards)
        )
        return aggregate(sequence(lit(1), most_cuts), walk, close_shard)

    return transform(
        F.filter("walks", lambda walk: (start <= reach(walk)) & (reach(walk) < end)),
        onward,
    )


def _binary_search_last_at_most(
    rising: Column,
    limit: Column,
    max_length: int,
    finish: Callable[[Column], Column] | None = None,
) -> Column:
    """The last index of a sorted array whose value is at most ``limit``, found one bit at a time."""

    def with_bit(index: Column, bit: Column) -> Column:
        return when(get(rising, index + bit) <= limit, index + bit).otherwise(index)

    bits = array_literal(
        (1 << shift for shift in reversed(range(max_length.bit_length()))), "int"
    )
    return aggregate(bits, lit(0), with_bit, finish)
