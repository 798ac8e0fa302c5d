"""Merkle trees over ordered leaves, with an inclusion proof for every leaf, built using a butterfly exchange.

A tree's leaves are split into aligned *partitions*, each of which hashes its own subtree. In step r of the exchange,
partitions whose indices differ only in digit r (in base fanout) exchange their current roots. Each records the other
roots as siblings and computes the parent hash locally. After the last step every partition has the tree's root and
the upper part of its leaves' proofs, so no top-down pass is needed and no exchange group exceeds fanout rows.
Each tree is padded to a power of the fanout with empty partitions that only relay hashes.

A parent is the SHA-256 of its children's concatenated hex digests, even if it has only one child. A *proof* has one
step per level, holding the siblings ``before`` and ``after`` the node, each side concatenated into one string.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    ceil,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    floor,
    inline,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from matchspark.functions.numbers import array_literal
from matchspark.llm.joins import join_groups_skew_aware
from matchspark.operators.ordered import with_row_number
from matchspark.sources.workspace import LoopState, write_scratch_table

# The number of leaves per partition is the largest power of the fanout up to this limit, and at least the fanout.
PARTITION_LEAVES = 1024

_STEPS_PER_TABLE = 4


@dataclass(frozen=True)
class MerkleForest:
    """A set of Merkle trees, represented as two tables with one row per ``tree`` and ``partition``.

    Attributes:
        subtrees: The ``keys`` of the partition's leaves and its ``levels`` of digests, from the leaves upwards.
        paths: The tree's ``root``, the ``proof`` from the partition to that root, and the tree's number of ``partitions``.
        fanout: The maximum number of children per node.
    """

    subtrees: DataFrame
    paths: DataFrame
    fanout: int

    @classmethod
    def grow(cls, leaves: DataFrame, fanout: int) -> MerkleForest:
        """Build trees from a materialized table of ``tree`` (not null), ``key`` and ``leaf``, ordered by key and leaf."""
        height = max(len(_powers_below(PARTITION_LEAVES + 1, fanout)) - 1, 1)
        partition_size = fanout**height
        tree_sizes = write_scratch_table(
            leaves.groupBy("tree").agg(
                ceil(count("*") / partition_size).alias("partitions")
            )
        )
        partition_leaves = (
            with_row_number(leaves, ["tree"], ["key", "leaf"], "place")
            .groupBy(
                "tree", floor((col("place") - 1) / partition_size).alias("partition")
            )
            .agg(
                sort_array(collect_list(struct("place", "key", "leaf"))).alias(
                    "members"
                )
            )
        )
        subtrees = join_groups_skew_aware(
            partition_leaves, tree_sizes, ["tree"], "partitions"
        ).select(
            "tree",
            "partition",
            "partitions",
            col("members.key").alias("keys"),
            _build_levels(col("members.leaf"), height, fanout).alias("levels"),
        )
        partition_roots = subtrees.select(
            "tree", "partition", "partitions", element_at("levels", -1)[0].alias("root")
        )
        strides = _powers_below(
            tree_sizes.agg(F.max("partitions")).first()[0] or 0, fanout
        )
        return cls(
            subtrees.drop("partitions"),
            _butterfly_merge_roots(partition_roots, strides, fanout),
            fanout,
        )

    def roots(self) -> DataFrame:
        """Return the ``root`` and the number of ``partitions`` of each ``tree``."""
        return self.paths.filter(col("partition") == 0).select(
            "tree", "root", "partitions"
        )

    def under_one_root(self) -> MerkleForest:
        """Build a top-level tree over the roots, ordered by ``tree``. The previous ``root`` becomes ``subroot``."""
        subroots = self.roots().select(
            lit("").alias("tree"),
            struct("tree", "partitions").alias("key"),
            col("root").alias("leaf"),
        )
        upper_paths = (
            MerkleForest.grow(subroots, self.fanout)
            .proofs()
            .select("key.*", "root", col("proof").alias("above"))
        )
        lower_paths = self.paths.withColumnRenamed("root", "subroot").drop("partitions")
        paths = join_groups_skew_aware(
            lower_paths, write_scratch_table(upper_paths), ["tree"], "partitions"
        )
        return replace(
            self,
            paths=paths.withColumn("proof", concat("proof", "above")).drop("above"),
        )

    def proofs(self) -> DataFrame:
        """Return one row per leaf with its ``key``, ``leaf``, full ``proof``, ``tree`` and the roots above it."""
        levels, fanout = col("levels"), self.fanout

        def build_entry(key: Column, leaf_index: Column) -> Column:
            def build_step(nodes: Column, level: Column) -> Column:
                return _proof_step(
                    nodes,
                    floor(leaf_index / F.pow(lit(fanout), level)).cast("int"),
                    fanout,
                )

            subtree_proof = transform(
                F.slice(levels, 1, F.size(levels) - 1), build_step
            )
            return struct(
                key.alias("key"),
                levels[0][leaf_index].alias("leaf"),
                subtree_proof.alias("below"),
            )

        passthrough_columns = self.paths.drop("partition", "partitions").columns
        joined = self.subtrees.join(self.paths, ["tree", "partition"])
        entries = joined.select(
            *passthrough_columns, inline(transform("keys", build_entry))
        )
        return entries.withColumn("proof", concat("below", "proof")).drop("below")


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf and its proof. The result is null if either is null."""
    return aggregate(
        proof, leaf, lambda node, step: sha2(concat(step.before, node, step.after), 256)
    )


def _powers_below(limit: int, base: int) -> list[int]:
    return [
        base**exponent
        for exponent in range(limit.bit_length())
        if base**exponent < limit
    ]


def _parent_hash(children: Column) -> Column:
    return sha2(array_join(children, ""), 256)


def _proof_step(nodes: Column, index: Column, fanout: int) -> Column:
    """Return the siblings before and after the node at ``index`` within a level."""
    child_index = index % fanout
    before = F.slice(nodes, index - child_index + 1, child_index)
    after = F.slice(nodes, index + 2, fanout - 1 - child_index)
    return struct(
        array_join(before, "").alias("before"), array_join(after, "").alias("after")
    )


def _build_levels(leaves: Column, height: int, fanout: int) -> Column:
    """Build a partition's levels bottom-up. A single-partition tree stops at its root; others are built to full height."""

    def append_parent_level(levels: Column, _: Column) -> Column:
        nodes = element_at(levels, -1)
        group_starts = sequence(lit(1), F.size(nodes), lit(fanout))
        parents = transform(
            group_starts, lambda start: _parent_hash(F.slice(nodes, start, fanout))
        )
        is_at_root = (F.size(nodes) == 1) & (col("partitions") == 1)
        return when(is_at_root, levels).otherwise(array_append(levels, parents))

    return aggregate(
        sequence(lit(1), lit(height)),
        array(leaves).cast("array<array<string>>"),
        append_parent_level,
    )


def _butterfly_merge_roots(
    partition_roots: DataFrame, strides: list[int], fanout: int
) -> DataFrame:
    """Replace each partition's ``root`` with the tree's root, and add the ``proof`` that links the two."""
    partition = col("partition")
    num_partitions = col("partitions")
    padded_sizes = array_literal([1, *(stride * fanout for stride in strides)], "long")
    padded_ids = sequence(
        partition,
        array_min(F.filter(padded_sizes, lambda size: size >= num_partitions)) - 1,
        num_partitions,
    )
    rows = partition_roots.withColumn("partition", explode(padded_ids)).withColumns(
        {
            "root": when(partition < num_partitions, col("root")),
            "proof": array().cast("array<struct<before: string, after: string>>"),
        }
    )
    loop_state = LoopState()
    for step, stride in enumerate(strides):
        rows = _exchange_roots(
            loop_state.advance(rows) if step % _STEPS_PER_TABLE == 0 else rows,
            stride,
            fanout,
        )
    return loop_state.advance(rows.filter(partition < num_partitions))


def _exchange_roots(rows: DataFrame, stride: int, fanout: int) -> DataFrame:
    """Run one butterfly step, in which partitions ``stride`` apart exchange roots. Completed trees are left unchanged."""
    child_index = (floor(col("partition") / stride) % fanout).cast("int")
    sibling_window = Window.partitionBy(
        "tree", col("partition") - child_index.cast("long") * stride
    )
    sibling_roots = array_compact(
        sort_array(collect_list(struct(child_index, "root")).over(sibling_window))[
            "root"
        ]
    )
    children = col("children")
    should_merge = (col("partitions") > stride) & (F.size("children") > 0)
    merged = {
        "root": _parent_hash(children),
        "proof": array_append("proof", _proof_step(children, child_index, fanout)),
    }
    updates = {
        name: when(should_merge, value).otherwise(col(name))
        for name, value in merged.items()
    }
    return (
        rows.withColumn("children", sibling_roots).withColumns(updates).drop("children")
    )
