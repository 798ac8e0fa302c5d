"""Verify near-duplicate candidate pairs in tiles of bounded size.

Candidates arrive as groups of documents, keyed by the ``arena`` column, in which some documents are *probes*.
Each probe must be compared with every other document in its group. A group is split into blocks, and a tile pairs
a probe block with one other block, so a text is shuffled once per tile rather than once per pair. A tile returns
only edges that merge two components, so it never emits more edges than it has documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from matchspark.llm.joins import join_groups_skew_aware
from matchspark.llm.minhash import SequentialTest, SimilarityConfig
from matchspark.llm.words import RaggedArray, TokenizedTexts
from matchspark.sources.workspace import create_lookup_table, write_scratch_table

# Block size in shingles. Each document adds a fixed overhead, which also bounds the number of documents per block.
BLOCK_SHINGLES = 500_000
_DOCUMENT_OVERHEAD_SHINGLES = 500

_TILE_KEYS = ["arena", "probe_block", "other_block"]


def verify_candidate_pairs(
    group_members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough exactly verified edges to connect every probe to all near-duplicates in its groups.

    Args:
        group_members: One row per ``arena`` and ``doc_id``, with ``is_probe``, ``n_shingles`` and ``component``.
            Documents in the same component are already connected and are not compared.
        texts: The ``signature`` and ``text`` of each ``doc_id``.
        similarity: The similarity settings that define a near-duplicate.
    """
    sequential_test = SequentialTest(similarity)

    def verify_tile(tile: pa.Table) -> pa.Table:
        edges = np.array(
            list(_find_tile_links(tile, similarity, sequential_test)), np.int64
        ).reshape(-1, 2)
        return pa.table(
            {
                "first": tile["doc_id"].take(edges[:, 0]),
                "second": tile["doc_id"].take(edges[:, 1]),
            }
        )

    tiled_texts = texts.join(
        create_lookup_table(_assign_tiles(write_scratch_table(group_members))), "doc_id"
    )
    return tiled_texts.groupBy(*_TILE_KEYS).applyInArrow(
        verify_tile, "first long, second long"
    )


def find_oversized_groups(group_members: DataFrame) -> DataFrame:
    """Return the ``arena`` key of groups whose probes span several blocks, so their tile count grows quadratically."""
    return (
        group_members.groupBy("arena")
        .agg(_num_blocks(col("is_probe")).alias("blocks"))
        .filter("blocks > 1")
        .drop("blocks")
    )


def _num_blocks(condition: Column) -> Column:
    return ceil(
        F.sum(
            condition.cast("long") * (col("n_shingles") + _DOCUMENT_OVERHEAD_SHINGLES)
        )
        / BLOCK_SHINGLES
    )


def _assign_tiles(group_members: DataFrame) -> DataFrame:
    """Return one row per group member and tile. Probes occupy a group's first blocks and non-probes the rest."""
    is_probe = col("is_probe")
    block = col("block")
    probe_blocks = col("probe_blocks")
    group_stats = write_scratch_table(
        group_members.groupBy("arena").agg(
            _num_blocks(is_probe).alias("probe_blocks"),
            _num_blocks(~is_probe).alias("other_blocks"),
            count("*").alias("seats"),
        )
    )
    doc_hash = xxhash64("doc_id")
    assigned_block = when(is_probe, pmod(doc_hash, probe_blocks)).otherwise(
        probe_blocks + pmod(doc_hash, "other_blocks")
    )
    blocks_to_compare = probe_blocks + when(is_probe, col("other_blocks")).otherwise(0)
    return (
        join_groups_skew_aware(group_members, group_stats, ["arena"], "seats")
        .withColumn("block", assigned_block)
        .withColumn("met", explode(sequence(lit(0), blocks_to_compare - 1)))
        # Probes in the same block are compared in the tile that pairs it with the first non-probe block.
        .filter(col("met") != block)
        .select(
            "arena",
            least(block, "met").alias("probe_block"),
            greatest(block, "met").alias("other_block"),
            (block < col("met")).alias("asks"),
            ((block > col("met")) | (col("met") == probe_blocks)).alias("answers"),
            "doc_id",
            "component",
            "n_shingles",
        )
    )


def _find_tile_links(
    tile: pa.Table, similarity: SimilarityConfig, sequential_test: SequentialTest
) -> Iterator[tuple[int, int]]:
    """Yield the row index pairs of near-duplicates that are not already connected."""
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint8
    ).reshape(len(tile), -1)
    bands = signatures.view(f"S{similarity.band_values}")
    sizes = tile["n_shingles"].to_numpy()
    is_target = tile["answers"].to_numpy()
    components = tile["component"].to_numpy().copy()
    shingle_sets = None
    for probe in np.flatnonzero(tile["asks"].to_numpy()):
        passes_size_filter = 100 * np.minimum(
            sizes, sizes[probe]
        ) >= similarity.min_percent * np.maximum(sizes, sizes[probe])
        candidates = np.flatnonzero(
            is_target & passes_size_filter & (components != components[probe])
        )
        candidates = sequential_test.survivors(
            signatures[probe],
            signatures,
            candidates[(bands[candidates] == bands[probe]).any(axis=1)],
        )
        if not len(candidates):
            continue
        if shingle_sets is None:
            shingle_sets = TokenizedTexts.of(
                pc.ascii_lower(tile["text"].combine_chunks())
            ).shingle_codes(similarity.shingle_words)
        candidates = candidates[
            _meets_jaccard_threshold(
                shingle_sets, probe, candidates, similarity.min_percent
            )
        ]
        matched_components, first_indices = np.unique(
            components[candidates], return_index=True
        )
        components[np.isin(components, matched_components)] = components[probe]
        yield from ((probe, candidate) for candidate in candidates[first_indices])


def _meets_jaccard_threshold(
    shingle_sets: RaggedArray, probe: int, candidates: np.ndarray, min_percent: int
) -> np.ndarray:
    probe_set = shingle_sets.run(probe)
    candidate_sets = shingle_sets.take(candidates)
    intersection_sizes = candidate_sets.sums(
        np.isin(candidate_sets.values, probe_set, kind="table")
    )
    return 100 * intersection_sizes >= min_percent * (
        len(probe_set) + candidate_sets.sizes - intersection_sizes
    )
