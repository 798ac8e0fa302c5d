"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from matchspark.llm.chat_format import format_chats
from matchspark.llm.decontamination import flag_contaminated
from matchspark.llm.line_dedup import drop_common_lines
from matchspark.llm.minhash import SimilarityConfig
from matchspark.llm.mixing import MixtureConfig, plan_mixture
from matchspark.llm.near_duplicates import find_near_duplicates
from matchspark.llm.quality_classifier import classify_quality
from matchspark.llm.quality_rules import apply_quality_rules, fit_log_ratios
from matchspark.llm.secret_scan import PATTERN_KINDS, RANDOM_KIND, find_secrets
from matchspark.llm.sharding import plan_shards
from matchspark.llm.token_encoding import TokenEncoder
from matchspark.llm.token_store import TokenStore, write_token_store
from matchspark.llm.vocabularies import read_vocabulary
from matchspark.llm.warc_reader import read_archives, resolve_revisits
from matchspark.llm.warc_writer import write_archives
from matchspark.sources.workspace import (
    create_lookup_table,
    new_scratch_path,
    write_scratch_table,
)

PRODUCTION_MIXTURE = MixtureConfig(weights=(5, 2, 1), budget=1.5, max_copies=2)
PRODUCTION_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
PRODUCTION_SHARDS = 40

# Documents have no URL, so use the source as the host and the language as the path.
DOCUMENT_SITE_COLUMNS = {"host": "source", "path": "lang"}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as valid ChatML, reporting the repairs applied and the training spans."""
    chats_df = format_chats(read_corpus_table(spark, data_dir, "conversations"))
    return chats_df.withColumn("spans", _format_spans(col("spans"), "start", "end"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items."""
    return flag_contaminated(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, their counts by kind and a digest of the pattern-matched spans."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_secrets(
        read_corpus_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(
            _format_spans(filter_spans_by_kind(*PATTERN_KINDS), "kind", "start", "end"),
            256,
        ).alias("base_sha256"),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
        size(filter_spans_by_kind(RANDOM_KIND)).cast("long").alias("n_random"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by two-word shingles and flag the one to keep in each cluster."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail flags, using documents labelled good as the trusted corpus."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    good_ids_df = create_lookup_table(
        labels_df.filter(col("quality") == 1)
        .select("doc_id", lit(True).alias("is_good"))
        .distinct()
    )
    flagged_df = docs_df.select("doc_id", "text").join(good_ids_df, "doc_id", "left")
    return apply_quality_rules(docs_df, fit_log_ratios(col("is_good"), flagged_df))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read each back by key and return its metadata."""
    return write_and_describe_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "tokens"),
    )


def write_and_describe_token_store(docs_df: DataFrame, path: str) -> DataFrame:
    """Write a token store with the production tokenizer and return each document's location and checksum."""
    encoder = TokenEncoder(
        read_vocabulary(PRODUCTION_TOKENIZER), END_OF_DOCUMENT, by_word=True
    )
    write_token_store(docs_df, path, encoder)
    store = TokenStore.open(docs_df.sparkSession, path)
    stored_df = store.fetch(store.keys(docs_df.sparkSession))
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "copy"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of common lines dropped from each document and a digest of the remaining text."""
    cleaned_df = drop_common_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the production mixture samples from each document."""
    return plan_mixture(
        read_corpus_table(spark, data_dir, "documents"), PRODUCTION_MIXTURE
    ).drop("draw")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality from its text, source and language."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    return classify_quality(docs_df, labels_df, **DOCUMENT_SITE_COLUMNS)


def warc_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each record's metadata."""
    path = new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), path)
    metadata_cols = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    records_df = read_archives(spark, path).withColumn(
        "payload_bytes", length("payload").cast("long")
    )
    resolved_df = resolve_revisits(
        write_scratch_table(records_df.select(*metadata_cols, "problem")),
        ["payload_bytes"],
    )
    return resolved_df.select(*metadata_cols, "refers_to")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts.

    Adding a shard recomputes all boundaries, so ``grown_shard`` is always null.
    """
    plan_df = plan_shards(
        read_corpus_table(spark, data_dir, "documents"), PRODUCTION_SHARDS
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return plan_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
