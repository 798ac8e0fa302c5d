"""From raw documents to token shards: filter, deduplicate, decontaminate, mix and encode.

Run it as ``spark-submit --conf spark.checkpoint.dir=FOLDER corpus_pipeline.py DATA_DIR STORE_PATH``.

Each stage takes the session, the previous stage's output, and the data directory, which also contains
``labels`` and ``benchmark``. All but the last return rows of ``docs`` unchanged, with all their columns.
The three filters are keyed on ``doc_id``: they drop rows with a null id and treat rows with the same id alike.
Empty input produces empty output, text is never truncated, and extra columns may have any name. For the
handling of nulls, empty values and ties, see the operator that each stage calls.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from matchspark.llm.decontamination import find_contained_items
from matchspark.llm.joins import plan_document_buckets, exclude_documents
from matchspark.llm.mixing import mix_sources
from matchspark.llm.near_duplicates import drop_near_duplicates
from matchspark.llm.quality_classifier import classify_quality
from matchspark.llm.queries import (
    DOCUMENT_SITE_COLUMNS,
    PRODUCTION_MIXTURE,
    read_corpus_table,
    write_and_describe_token_store,
)
from matchspark.session import build_session
from matchspark.sources import files
from matchspark.sources.workspace import LoopState, new_scratch_path, temporary_tables


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words."""
    predictions = classify_quality(
        docs, read_corpus_table(spark, sf_dir, "labels"), **DOCUMENT_SITE_COLUMNS
    )
    return exclude_documents(docs, predictions.filter(~col("kept")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row from each cluster of near-duplicates, which share 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return exclude_documents(
        docs, find_contained_items(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights."""
    return mix_sources(docs, PRODUCTION_MIXTURE)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store_path: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, to a token store and return each row's location in it."""
    return write_and_describe_token_store(
        docs, store_path or new_scratch_path(spark, "tokens")
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_shards", encode),
]


def run(spark: SparkSession, sf_dir: str, store_path: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and write the token store to ``store_path`` or the shared scratch directory.

    Each stage's output is checkpointed to Parquet. Its temporary tables and the previous checkpoint are then
    deleted. A large corpus is bucketed by ``doc_id`` up front and stays bucketed, so joins shuffle each stage's
    decisions rather than the document text. Rows with a null id, which the first stage would drop, are filtered
    out before bucketing.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    state = LoopState()
    checkpoint = state.advance
    if buckets := plan_document_buckets(
        docs, files.size_in_bytes(spark, f"{sf_dir}/documents.parquet")
    ):
        checkpoint = partial(state.advance_in, buckets)
        docs = checkpoint(docs.filter(col("doc_id").isNotNull()))
    *selection_stages, encode_stage = (stage for _, stage in STAGES)
    for stage in selection_stages:
        with temporary_tables(spark):
            docs = checkpoint(stage(spark, docs, sf_dir))
    options = {"store_path": store_path} if store_path else {}
    with temporary_tables(spark):
        return state.advance(encode_stage(spark, docs, sf_dir, **options))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("store_path", help="a new folder for the token store")
    arguments = parser.parse_args()
    session = build_session()
    with temporary_tables(session):
        stored = run(session, arguments.data_dir, arguments.store_path)
        stored.agg(
            count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        ).show()
