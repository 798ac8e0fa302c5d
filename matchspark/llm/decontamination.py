"""Benchmark contamination detection in training documents, using size-partitioned MinHash containment search.

Jaccard similarity cannot detect a short item in a long document, so the search uses *containment*: the
fraction of the item's shingles that occur in the document. As in LSH Ensemble (Zhu et al., 2016), the indexed
sets are partitioned by size, and each partition's upper bound tunes its MinHash filter.

An item's sketch is its k smallest shingle hashes (bottom-k). A document that contains the item is missing at most
a known number of its shingles, and k is set slightly above that number for the partition's largest size. The
document must then match the remaining few sketch values, so the filter has no false negatives at any document
length. Candidates are verified against the actual words. Items shorter than one shingle get their own
partitions, for which documents are also shingled at the item's width.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    least,
    log2,
    md5,
    pmod,
    shiftright,
    struct,
    unhex,
)

from matchspark.errors import InputError
from matchspark.llm.batches import limit_batch_bytes
from matchspark.llm.joins import join_groups_skew_aware
from matchspark.llm.sharing import share
from matchspark.llm.words import RaggedArray, TokenizedTexts
from matchspark.operators.skew import SkewedTable
from matchspark.sources.workspace import (
    broadcast_if_small,
    create_lookup_table,
    write_scratch_table,
)

# Sketch values beyond the number a document may be missing, so that a coincidental phrase does not create a candidate.
_EXTRA_SKETCH_VALUES = 3

# Shingles shared by more items than this, such as those of a question template, are picked last for a sketch.
_TEMPLATE_ITEM_THRESHOLD = 8

_ITEMS_PER_BUNDLE = 1024

# The bitmap sent to tasks has one 64-bit word per sketch value, capped at this many (32 MB).
_MAX_FILTER_WORDS = 2**22

# Scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

_WORD_BYTE_TABLE = np.frombuffer(
    bytes(code if code > 127 or chr(code).isalnum() else 32 for code in range(256)),
    np.uint8,
)


@dataclass(frozen=True)
class ContainmentConfig:
    """A document contains an item if it has at least ``min_percent`` of the item's shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise InputError(
                f"The containment must be above 0 and at most 100 percent, not {self.min_percent}."
            )

    def may_lack(self, num_shingles: Column) -> Column:
        """Return how many of an item's shingles may be missing from a document that contains it."""
        return floor(num_shingles * (100 - self.min_percent) / 100)


class _SketchFilter(NamedTuple):
    """A bounded-size summary of all sketches, used by tasks to discard hashes that occur in no sketch.

    Attributes:
        least_sizes: Per partition, ascending, the minimum number of shingles a document needs to contain an item.
        ceilings: The running maximum of the sketch values across partitions.
        bits: A bitmap with one bit set per sketch value, indexed by the value's low bits.
        widths: The distinct shingle widths of the items, in words.
    """

    least_sizes: np.ndarray
    ceilings: np.ndarray
    bits: np.ndarray
    widths: list[int]

    def passes(self, shingles: RaggedArray) -> np.ndarray:
        """Return a mask of the hashes that may be in the sketch of an item their document is large enough to contain."""
        hashes = shingles.values.view(np.int64)
        num_eligible_partitions = np.searchsorted(
            self.least_sizes, shingles.sizes, side="right"
        )
        max_hashes = np.repeat(
            np.append(np.iinfo(np.int64).min, self.ceilings)[num_eligible_partitions],
            shingles.sizes,
        )
        is_set = self.bits[(hashes >> 6) % len(self.bits)] >> (hashes & 63) & 1
        return (hashes <= max_hashes) & is_set.astype(bool)


def find_contained_items(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Find all pairs in which a document (``doc_id``, ``text``) contains an item (``item_id``, ``text``).

    Texts are lowercased, tokenized into runs of letters and digits, and never truncated; in scripts without spaces,
    such as Chinese, each character is a word. The threshold is inclusive. An item shorter than one shingle matches
    wherever its words occur consecutively, so exclude trivial items such as "Yes". Texts without words match nothing.
    Rows with duplicate ids are searched separately, and each pair keeps its best match. Items with a null id are
    reported under a null id; documents with a null id are dropped. Other columns are ignored, and the result is empty
    if either input is empty.

    Returns:
        ``doc_id``, ``item_id`` and ``containment``, the exact fraction of the item's shingles found in the document.
    """
    docs = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )
    items = write_scratch_table(
        items.select("item_id", unhex(md5("text")).alias("item"), "text").distinct()
    )
    sketches = write_scratch_table(
        _build_item_sketches(items.select("item", "text").distinct(), config)
    )
    candidates = write_scratch_table(
        SkewedTable(_prefilter_shingle_hashes(docs, _build_sketch_filter(sketches)))
        .join(hash=sketches.select("hash", "item", "needed"))
        .groupBy("doc_id", "item", "needed")
        .count()
        .filter(col("count") >= col("needed"))
        .select("doc_id", "item")
    )
    candidate_docs = docs.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    verified = _verify_candidates(
        candidate_docs.join(_bundle_candidates(candidates, items), "doc_id"), config
    )
    return verified.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Aggregate the matches from :func:`find_contained_items` for every row with a non-null ``doc_id``.

    Returns:
        ``doc_id``, ``n_items``, their maximum ``containment`` (0 if there are none) and ``contaminated``.
    """
    matches = find_contained_items(docs, items, config)
    doc_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    flagged = (
        docs.select("doc_id")
        .dropna()
        .join(create_lookup_table(doc_stats), "doc_id", "left")
        .fillna(0)
    )
    return flagged.withColumn("contaminated", col("n_items") > 0)


def _tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase runs of letters and digits. For speed, a lookup table maps ASCII punctuation to spaces."""
    texts = pc.utf8_lower(
        pc.replace_substring_regex(
            pc.fill_null(texts, ""), r"[^\x00-\x7F\pL\pM\pN]+", " "
        )
    )
    texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    _, offsets, data = texts.buffers()
    normalized = pa.py_buffer(_WORD_BYTE_TABLE.take(np.frombuffer(data, np.uint8)))
    return TokenizedTexts.of(
        pa.Array.from_buffers(
            texts.type, len(texts), [None, offsets, normalized], offset=texts.offset
        )
    )


def _group_by_shingle_width(
    word_counts: np.ndarray, config: ContainmentConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shingle width with the indices of the items that use it, given the items' word counts."""
    widths = np.minimum(word_counts, config.shingle_words)
    return (
        (width, np.flatnonzero(widths == width))
        for width in np.unique(widths[widths > 0]).tolist()
    )


def _build_item_sketches(items: DataFrame, config: ContainmentConfig) -> DataFrame:
    """Return one row per item and sketch value; ``needed`` is the number of values a candidate must match."""

    def hash_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            tokens = _tokenize_normalized(batch["text"])
            for width, item_indices in _group_by_shingle_width(
                tokens.codes.sizes, config
            ):
                shingles = tokens.shingle_hashes(width).take(item_indices)
                parent_indices = shingles.owners
                hashes = shingles.values.view(np.int64)
                columns = [
                    batch["item"].take(item_indices[parent_indices]),
                    shingles.sizes[parent_indices],
                    hashes,
                ]
                yield pa.record_batch(
                    [*columns, np.full_like(hashes, width)],
                    names=["item", "size", "hash", "width"],
                )

    shingles = write_scratch_table(
        items.mapInArrow(hash_shingles, "item binary, size long, hash long, width long")
    )
    template_hashes = write_scratch_table(
        shingles.groupBy("hash").count().filter(col("count") > _TEMPLATE_ITEM_THRESHOLD)
    )
    size = col("size")
    upper_bound = F.pow(2, ceil(log2("size"))).cast("long")
    sketch_size = least(config.may_lack(upper_bound) + _EXTRA_SKETCH_VALUES, size)
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(asc_nulls_first("count"), "hash")
    )
    return (
        join_groups_skew_aware(shingles, template_hashes, ["hash"], "count", "left")
        .withColumn("place", rank)
        .filter(col("place") <= sketch_size)
        .select(
            "hash",
            "item",
            "width",
            upper_bound.alias("partition"),
            (size - config.may_lack(size)).alias("least_size"),
            (sketch_size - config.may_lack(size)).alias("needed"),
        )
    )


def _build_sketch_filter(sketches: DataFrame) -> _SketchFilter:
    # Safe to collect: there is only one partition per power of two.
    partition_stats = (
        sketches.groupBy("partition")
        .agg(F.min("least_size"), F.max("hash"), count("*"))
        .collect()
    )
    _, min_sizes, max_hashes, counts = (
        np.array(sorted(partition_stats), np.int64).reshape(-1, 4).T
    )
    bitmap = np.zeros(np.clip(counts.sum(), 2**16, _MAX_FILTER_WORDS), np.int64)
    nonzero_words = (
        sketches.groupBy(pmod(shiftright("hash", 6), len(bitmap)).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(hash & 63))")).alias("bits"))
        .toArrow()
    )
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return _SketchFilter(
        min_sizes,
        np.maximum.accumulate(max_hashes),
        bitmap,
        sketches.agg(collect_set("width")).first()[0],
    )


def _prefilter_shingle_hashes(
    docs: DataFrame, sketch_filter: _SketchFilter
) -> DataFrame:
    shared_filter = share(docs.sparkSession, sketch_filter)

    def filter_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            for shingles in map(
                _tokenize_normalized(batch["text"]).shingle_hashes,
                shared_filter.value.widths,
            ):
                mask = shared_filter.value.passes(shingles)
                columns = [
                    batch["doc_id"].take(shingles.owners[mask]),
                    shingles.values[mask].view(np.int64),
                ]
                yield pa.record_batch(columns, names=["doc_id", "hash"])

    return docs.mapInArrow(filter_hashes, "doc_id long, hash long")


def _bundle_candidates(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Bundle each document's candidate ``items``, so a document with an entire benchmark is not reread for each item."""
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("item"))
    return (
        SkewedTable(candidates)
        .join(item=items)
        .withColumn("bundle", floor(row_number / _ITEMS_PER_BUNDLE))
        .groupBy("doc_id", "bundle")
        .agg(collect_list(struct("item_id", "text")).alias("items"))
    )


def _verify_candidates(
    candidate_docs: DataFrame, config: ContainmentConfig
) -> DataFrame:
    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            item_ids, item_texts = batch["items"].flatten().flatten()
            parent_indices = np.repeat(
                np.arange(len(batch)), batch["items"].value_lengths().to_numpy()
            )
            tokens = _tokenize_normalized(pa.concat_arrays([batch["text"], item_texts]))
            for width, item_indices in _group_by_shingle_width(
                tokens.codes.sizes[len(batch) :], config
            ):
                shingle_sets = tokens.shingle_codes(width)
                doc_indices = parent_indices[item_indices]
                doc_sets = shingle_sets.take(np.arange(len(batch)))
                item_sets = shingle_sets.take(len(batch) + item_indices)
                # Pack each (document, shingle) pair into one key: row index in the high bits, shingle code in the low bits.
                in_doc = np.isin(
                    doc_indices[item_sets.owners] << 32 | item_sets.values,
                    doc_sets.owners << 32 | doc_sets.values,
                )
                overlap = item_sets.sums(in_doc)
                id_columns = [
                    batch["doc_id"].take(doc_indices),
                    item_ids.take(item_indices),
                ]
                scores = pa.record_batch(
                    [*id_columns, overlap / item_sets.sizes],
                    names=["doc_id", "item_id", "containment"],
                )
                yield scores.filter(
                    100 * overlap >= config.min_percent * item_sets.sizes
                )

    ids = candidate_docs.select("doc_id", explode("items.item_id").alias("item_id"))
    return candidate_docs.mapInArrow(
        verify_batches, ids.schema.add("containment", "double")
    )
