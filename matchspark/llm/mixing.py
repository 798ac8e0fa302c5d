"""Resample sources to target weights by deciding how many copies of each document to include."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    md5,
    regexp_count,
    rint,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from matchspark.errors import InputError
from matchspark.functions.numbers import array_literal, ratio_or_zero, sum_or_zero
from matchspark.llm.cube import balanced_sample
from matchspark.llm.joins import join_groups_skew_aware
from matchspark.llm.words import WORD_PATTERN
from matchspark.operators.ordered import with_position
from matchspark.sources.workspace import fits_broadcast, write_scratch_table


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration of the target mixture. Sizes are measured in words.

    Attributes:
        weights: Either a mapping from source name to weight, where unlisted sources get weight 0, or a sequence
            of weights assigned round-robin to the sources in code point order, nulls last.
        budget: The size of the mixture as a multiple of the corpus size.
        max_copies: The maximum number of copies of a document. If a source cannot meet its target, the shortfall
            is redistributed to the other sources in proportion to their weights.
        seed: The random seed for balanced sampling.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_copies) < 0:
            raise InputError(
                "A mixture needs at least one weight, and none of its numbers may be negative."
            )


def plan_mixture(
    docs: DataFrame, mixture: MixtureConfig, block_rows: int = 4096
) -> DataFrame:
    """Compute the number of copies of each row to include in the mixture.

    All documents in a source have the same expected number of copies. The integer part is always included, and
    the fractional part is sampled with :func:`balanced_sample`, so each source matches both its target word count
    and its expected document count to within half a document. The result is independent of partitioning.

    A null text has size 0. Null is treated as a separate source, and sources with no words are not sampled.
    Rows with null or duplicate ids are sampled like any other row. Texts are never truncated, so a very long one
    increases its source's deviation from the target. Other columns are ignored, and empty input gives empty output.

    Returns:
        One row per input row, with ``doc_id``, ``size``, ``source_size``, ``target`` (the source's target word
        count), ``taken`` (words sampled), ``copies``, ``source`` and ``draw`` (a hash that identifies the row).
    """
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long")
    stratum = coalesce(unhex(md5("source")), lit(b""))
    doc_stats = write_scratch_table(
        docs.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            stratum.alias("stratum"),
            _sampling_hash(mixture).alias("draw"),
        )
    )
    source_stats = doc_stats.groupBy("stratum", "source").agg(
        F.sum("size").alias("source_size"), count("*").alias("rows")
    )
    targets = write_scratch_table(
        _with_targets(
            _with_weights(write_scratch_table(source_stats), mixture), mixture
        ).drop("source")
    )
    rate = least(ratio_or_zero("target", "source_size"), lit(mixture.max_copies))
    sampling_frame = (
        join_groups_skew_aware(doc_stats, targets, ["stratum"], "rows")
        .drop("rows")
        .withColumn("chance", rate - floor(rate))
    )
    return (
        balanced_sample(sampling_frame, block_rows)
        .withColumn("copies", floor(rate) + col("chance").cast("long"))
        .withColumn("taken", col("copies") * col("size"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "copies",
            "source",
            "draw",
        )
    )


def mix_sources(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Replicate each row of ``docs``, with all its columns, as many times as :func:`plan_mixture` specifies.

    Rows with the same id, source and text are indistinguishable, so each gets their mean number of copies, rounded
    to the nearest integer. Texts are not shuffled if the plan can be broadcast, or if the ids are unique and the
    input is bucketed by id.
    """
    copy_counts = (
        plan_mixture(docs, mixture)
        .groupBy("doc_id", "draw")
        .agg(rint(avg("copies")).alias("copies"))
    )
    sampled = write_scratch_table(copy_counts.filter(col("copies") > 0))
    keyed_rows = docs.select(
        struct("*").alias("row"),
        col("doc_id").alias("own_id"),
        _sampling_hash(mixture).alias("own_draw"),
    )
    join_condition = col("own_id").eqNullSafe(col("doc_id")) & (
        col("own_draw") == col("draw")
    )
    if fits_broadcast(sampled):
        sampled = broadcast(sampled)
    elif docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        join_condition = col("own_id") == col("doc_id")
    copy_index = explode(sequence(lit(1), col("copies").cast("int")))
    # Select the id from the top-level column rather than the struct, so Spark knows the bucketing is preserved.
    mixed = keyed_rows.join(sampled, join_condition).select("row", "own_id", copy_index)
    columns = {name: col("row")[name] for name in docs.columns} | {
        "doc_id": col("own_id")
    }
    return mixed.select(*(columns[name].alias(name) for name in docs.columns))


def _sampling_hash(mixture: MixtureConfig) -> Column:
    return xxhash64(lit(mixture.seed), "doc_id", isnull("source"), "source", "text")


def _with_weights(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    if isinstance(mixture.weights, Mapping):
        weight_rows = [
            (source, float(weight)) for source, weight in mixture.weights.items()
        ]
        weights = sources.sparkSession.createDataFrame(
            weight_rows, "listed string, weight double"
        )
        joined = sources.join(weights, col("source").eqNullSafe(col("listed")), "left")
        return write_scratch_table(joined.drop("listed").fillna({"weight": 0}))
    indexed = with_position(sources, [asc_nulls_last("source")], "place")
    weight = array_literal(mixture.weights)[
        (col("place") % len(mixture.weights)).cast("int")
    ]
    return indexed.withColumn("weight", weight).drop("place")


def _with_targets(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add each source's ``target``, raising the words per unit weight until uncapped sources cover any shortfall."""
    weight = col("weight")
    capacity = col("source_size") * mixture.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight > capacity)
        total_words, capped_words, uncapped_weight = sources.agg(
            sum_or_zero("source_size"),
            sum_or_zero(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (mixture.budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight * (1 + 1e-12):
            return sources.withColumn(
                "target", least(weight * words_per_weight, capacity)
            ).drop("weight")
        words_per_weight = next_words_per_weight
