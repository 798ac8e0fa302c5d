"""Exact prefix filtering for documents that collide under MinHash only because they share a template.

Shingles are ordered by ascending frequency. The first shingle that two near-duplicates share must be followed by
enough shingles in both to reach the threshold, so it lies in the prefix of both (Xiao et al., 2008). Template
shingles sort last, so pages that share nothing else are never compared.

This holds for any fixed order, so frequencies are estimated in a fixed-size hash table, which each task uses to
select its documents' prefixes. A hash collision can enlarge a bucket but cannot cause a false negative.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from matchspark.llm.batches import limit_batch_bytes
from matchspark.llm.joins import join_groups_skew_aware
from matchspark.llm.minhash import SimilarityConfig
from matchspark.llm.sharing import share
from matchspark.llm.words import RaggedArray, TokenizedTexts
from matchspark.sources.workspace import write_scratch_table

_FREQUENCY_TABLE_SIZE = 2**20


def build_prefix_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``n_shingles`` rows such that any two near-duplicates share a bucket."""
    size = col("n_shingles")
    min_percent = similarity.min_percent

    def can_reach_threshold(other_size: Column) -> Column:
        return (100 + min_percent) * col("remaining") >= min_percent * (
            size + other_size
        )

    prefix_shingles = write_scratch_table(
        _get_prefix_shingles(texts.select("doc_id", "text"), similarity)
    )
    # The smaller document in a pair needs at least as much overlap as it would with a document of its own size.
    min_size = F.min(when(can_reach_threshold(size), size)).alias("smallest")
    buckets = (
        prefix_shingles.groupBy("bucket")
        .agg(min_size, count("*").alias("members"))
        .dropna()
        .filter("members > 1")
    )
    bucket_members = join_groups_skew_aware(
        prefix_shingles, write_scratch_table(buckets), ["bucket"], "members"
    )
    return bucket_members.filter(can_reach_threshold(col("smallest"))).select(
        "bucket", "doc_id", "n_shingles"
    )


def _get_prefix_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's prefix shingles, with the number of shingles from that position on as ``remaining``."""
    frequencies = share(
        texts.sparkSession, _estimate_shingle_frequencies(texts, similarity)
    )

    def extract_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, 2**20):
            shingle_sets = _shingles(batch, similarity)
            text_indices = shingle_sets.owners
            counts = frequencies.value[shingle_sets.values % _FREQUENCY_TABLE_SIZE]
            order = np.lexsort((shingle_sets.values, counts, text_indices))
            sizes = shingle_sets.sizes[text_indices]
            remaining = shingle_sets.offsets[text_indices + 1] - np.arange(
                len(text_indices)
            )
            columns = [
                batch["doc_id"].take(text_indices),
                sizes,
                shingle_sets.values[order].view(np.int64),
                remaining,
            ]
            in_prefix = (100 * remaining >= similarity.min_percent * sizes) & (
                counts[order] > 0
            )
            yield pa.record_batch(
                columns, names=["doc_id", "n_shingles", "bucket", "remaining"]
            ).filter(in_prefix)

    return texts.mapInArrow(
        extract_prefixes, "doc_id long, n_shingles long, bucket long, remaining long"
    )


def _estimate_shingle_frequencies(
    texts: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    """Count shingles per hash table cell. A count of 1 is stored as 0, since no other document shares that shingle."""

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_FREQUENCY_TABLE_SIZE, np.int64)
        for batch in limit_batch_bytes(batches, 2**20):
            np.add.at(
                counts, _shingles(batch, similarity).values % _FREQUENCY_TABLE_SIZE, 1
            )
        cells = np.flatnonzero(counts)
        yield pa.record_batch(
            [cells.astype(np.int32), counts[cells]], names=["cell", "n"]
        )

    cell_counts = (
        texts.mapInArrow(count_shingles, "cell int, n long")
        .groupBy("cell")
        .agg(F.sum("n").cast("float").alias("n"))
    )
    shared_cells = cell_counts.filter(col("n") > 1).toArrow()
    frequencies = np.zeros(_FREQUENCY_TABLE_SIZE, np.float32)
    frequencies[shared_cells["cell"].to_numpy()] = shared_cells["n"].to_numpy()
    return frequencies


def _shingles(batch: pa.RecordBatch, similarity: SimilarityConfig) -> RaggedArray:
    return TokenizedTexts.of(pc.ascii_lower(batch["text"])).shingle_hashes(
        similarity.shingle_words
    )
