"""Cluster near-duplicate documents without materializing all pairs in a cluster.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. The remaining signatures are banded into LSH buckets. Each member is compared with its bucket's first member,
   which connects most of even the largest cluster with a few comparisons per document.
3. If a bucket's other members still span several components, every member outside the largest component is
   compared with all the rest. No candidate pair is skipped, regardless of bucket size.
4. Where that would compare a large group pairwise, as with pages that share a template, its members are first
   re-bucketed by their rarest shingles using exact prefix filtering.

Texts are only stored or compared for documents that share a bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    max_by,
    sequence,
    struct,
    substring,
    to_json,
    xxhash64,
)

from matchspark.llm.batches import limit_batch_bytes
from matchspark.llm.components import connected_components
from matchspark.llm.joins import join_groups_skew_aware, exclude_documents
from matchspark.llm.minhash import SimilarityConfig, compute_signatures
from matchspark.llm.pair_verification import (
    find_oversized_groups,
    verify_candidate_pairs,
)
from matchspark.llm.prefix_filter import build_prefix_buckets
from matchspark.llm.words import TokenizedTexts
from matchspark.sources.workspace import (
    broadcast_if_small,
    create_lookup_table,
    write_scratch_table,
)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their word shingles, after ASCII lowercasing.

    Every edge is verified against the actual words, and the threshold is inclusive. A null, empty or blank
    text has no shingles and no edges. Rows that share a ``doc_id`` are treated as one document, represented
    by the text with the most shingles. Rows with a null id are dropped. Texts are compared in full regardless
    of length, other columns are ignored, and empty input gives empty output.

    Returns:
        One row per document, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
        cluster) and ``kept`` (whether ``doc_id`` equals ``component_id``).
    """
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), xxhash64("text").alias("version"), "text"
    )
    sketches = write_scratch_table(_build_sketches(texts, similarity))
    canonicalized = _with_canonical_id(sketches)
    distinct_sketches = canonicalized.filter(
        (col("doc_id") == col("node")) & (col("n_shingles") > 0)
    )
    bucket_members = write_scratch_table(
        _get_bucket_members(distinct_sketches, similarity)
    )
    candidates = write_scratch_table(
        _get_candidate_texts(texts, sketches, bucket_members)
    )
    initial_components = connected_components(
        verify_candidate_pairs(
            _build_initial_candidate_groups(bucket_members), candidates, similarity
        )
    )
    remaining_edges = verify_candidate_pairs(
        _build_remaining_candidate_groups(
            bucket_members, initial_components, candidates, similarity
        ),
        candidates,
        similarity,
    )
    components = connected_components(initial_components.union(remaining_edges))
    return (
        canonicalized.join(broadcast_if_small(components), "node", "left")
        .select("doc_id", "n_shingles", coalesce("root", "node").alias("component_id"))
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all its columns, for each document that :func:`find_near_duplicates` keeps.

    Among rows that share a ``doc_id``, the one with the longest text is kept. That step shuffles only those rows.
    """
    near_duplicates = find_near_duplicates(docs, similarity).filter(~col("kept"))
    rows = exclude_documents(docs, near_duplicates).select(
        "doc_id", struct("*").alias("row")
    )
    duplicate_ids = create_lookup_table(
        docs.groupBy("doc_id").count().filter(col("count") > 1)
    )
    if duplicate_ids.isEmpty():
        return rows.select("row.*")
    sort_key = struct(length("row.text"), to_json("row"))
    deduplicated = (
        rows.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by("row", sort_key))
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def _build_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per document with the size, 128-bit digest and MinHash signature of its shingle set."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, 2**20):
            shingles = TokenizedTexts.of(pc.ascii_lower(batch["text"])).shingle_hashes(
                similarity.shingle_words
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": shingles.sizes,
                "version": batch["version"],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.run(row))
                    for row in range(len(batch))
                ],
                "signature": [
                    row.tobytes()
                    for row in compute_signatures(shingles, similarity.signature_values)
                ],
            }
            yield pa.RecordBatch.from_pydict(columns)

    sketches = texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, version long, digest binary, signature binary",
    )
    return (
        sketches.groupBy("doc_id")
        .agg(F.max(struct(*sketches.columns[1:])).alias("fullest"))
        .select("doc_id", "fullest.*")
    )


def _with_canonical_id(sketches: DataFrame) -> DataFrame:
    """Add ``node``, the smallest id among documents with the same shingle set."""
    duplicate_digests = write_scratch_table(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    joined = join_groups_skew_aware(
        sketches, duplicate_digests, ["digest"], "copies", "left"
    )
    return joined.withColumn("node", coalesce("node", "doc_id"))


def _get_bucket_members(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per member of each non-singleton LSH bucket, with the bucket's smallest id as ``first``."""
    band_width = similarity.band_values
    banded = sketches.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.bands - 1)))
    ).select(
        xxhash64(
            "band", substring("signature", col("band") * band_width + 1, band_width)
        ).alias("bucket"),
        "doc_id",
        "n_shingles",
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), count("*").alias("members")
    )
    return join_groups_skew_aware(
        banded,
        write_scratch_table(buckets.filter(col("members") > 1)),
        ["bucket"],
        "members",
    )


def _get_candidate_texts(
    texts: DataFrame, sketches: DataFrame, bucket_members: DataFrame
) -> DataFrame:
    candidate_ids = create_lookup_table(bucket_members.select("doc_id").distinct())
    candidate_texts = texts.join(candidate_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id", "version"]
    )
    candidate_sketches = sketches.join(candidate_ids, "doc_id", "left_semi")
    return candidate_texts.join(candidate_sketches, ["doc_id", "version"]).select(
        "doc_id", "signature", "text"
    )


def _build_initial_candidate_groups(bucket_members: DataFrame) -> DataFrame:
    """Build a candidate group for each document that is first in a bucket, with the members of all such buckets."""
    group_members = bucket_members.select(
        col("first").alias("arena"), "doc_id", "n_shingles"
    ).distinct()
    return group_members.withColumns(
        {"is_probe": col("doc_id") == col("arena"), "component": col("doc_id")}
    )


def _build_remaining_candidate_groups(
    bucket_members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build candidate groups for the pairs left after comparing each member with its bucket's first member."""
    remaining_members = bucket_members.filter(
        (col("doc_id") != col("first")) & (col("members") > 2)
    )
    group_members = write_scratch_table(
        _group_unresolved_buckets(remaining_members, components)
    )
    oversized_groups = create_lookup_table(find_oversized_groups(group_members))
    if oversized_groups.isEmpty():
        return group_members

    def lookup_distinct(keys: DataFrame, column: str) -> DataFrame:
        return create_lookup_table(
            group_members.join(keys, keys.columns, "left_semi")
            .select(column)
            .distinct()
        )

    # Members of an oversized group also appear in many smaller groups, so re-bucket those groups as well.
    replaced_groups = lookup_distinct(
        lookup_distinct(oversized_groups, "doc_id"), "arena"
    )
    texts_to_rebucket = texts.join(
        lookup_distinct(replaced_groups, "doc_id"), "doc_id", "left_semi"
    )
    rebucketed = _group_unresolved_buckets(
        build_prefix_buckets(texts_to_rebucket, similarity), components
    )
    return (
        group_members.join(replaced_groups, "arena", "left_anti")
        .unionByName(rebucketed)
        .distinct()
    )


def _group_unresolved_buckets(
    bucket_members: DataFrame, components: DataFrame
) -> DataFrame:
    """Merge buckets that span several components into candidate groups, keyed by each bucket's largest component.

    The many buckets of one duplicate cluster thus become a single group, in which each pair is compared only once.
    """
    labels = components.select(
        col("node").alias("doc_id"), col("root").alias("component")
    )
    component_sizes = write_scratch_table(
        labels.groupBy("component").agg(count("*").alias("size"))
    )
    labelled = bucket_members.join(broadcast_if_small(labels), "doc_id", "left").select(
        "bucket",
        "doc_id",
        "n_shingles",
        coalesce("component", "doc_id").alias("component"),
    )
    members_with_sizes = write_scratch_table(
        join_groups_skew_aware(labelled, component_sizes, ["component"], "size", "left")
    )
    unresolved_buckets = write_scratch_table(
        members_with_sizes.groupBy("bucket")
        .agg(
            F.max(struct("size", "component")).component.alias("arena"),
            count("*").alias("members"),
            (F.min("component") < F.max("component")).alias("is_mixed"),
        )
        .filter("is_mixed")
    )
    group_members = join_groups_skew_aware(
        members_with_sizes, unresolved_buckets, ["bucket"], "members"
    ).select("arena", "doc_id", "n_shingles", "component")
    return group_members.distinct().withColumn(
        "is_probe", col("component") != col("arena")
    )
