"""Fuzzy name matching that suggests alias entries, replacing manually maintained name mappings.

To avoid an all-pairs comparison, each name generates *blocking keys*. A blocking key links two names
only if it identifies exactly one team in the results and exactly one in the source. This excludes
common words such as "Republic" and keeps every join many-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    flatten,
    greatest,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from matchspark.conventions import ERA_START
from matchspark.functions.dates import parse_mixed_date
from matchspark.functions.text import normalize_name_words, remove_whitespace
from matchspark.operators.aliases import ELO_STAGE, RANKING_STAGE, TeamAliases
from matchspark.operators.matches import filter_by_period, explode_sides
from matchspark.operators.ordered import top_n_per_group
from matchspark.sources.tables import union_all
from matchspark.sources.workspace import materialize

# Evidence types for a suggested alias, from strongest to weakest.
EVIDENCE_SPELLING = "spelling"
EVIDENCE_SHARED_WORDS = "shared_words"
EVIDENCE_TYPO = "typo"
EVIDENCE_RANKING_ALIAS = "follows_ranking_alias"
EVIDENCE_TYPES = (
    EVIDENCE_SPELLING,
    EVIDENCE_SHARED_WORDS,
    EVIDENCE_TYPO,
    EVIDENCE_RANKING_ALIAS,
)

MIN_SIMILARITY = 0.4

# Shorter names that differ by one letter are often different teams: Iran and Iraq, Gambia and Zambia.
MIN_TYPO_LENGTH = 8

_RESULTS_SOURCE = "results"


def suggest_aliases(
    matches: DataFrame,
    rankings: DataFrame,
    elo: DataFrame,
    aliases: TeamAliases,
    min_similarity: float = MIN_SIMILARITY,
    min_typo_length: int = MIN_TYPO_LENGTH,
) -> DataFrame:
    """Suggest entries to upsert into the alias table, based on the raw tables.

    Each row has ``stage``, ``name``, ``replacement``, ``evidence``, the ``similarity`` of the two names
    (0 to 1) and the number of affected ``appearances``. A new ranking alias also changes the input to
    the Elo mapping, so the Elo entry needed to keep that lookup working is suggested with it.

    Names with a similarity below ``min_similarity`` are never linked, and a one-letter difference counts
    as a typo only in names of at least ``min_typo_length`` letters.
    """
    names = materialize(_count_source_names(matches, rankings, elo))
    reference_names = names.filter(col("source") != _RESULTS_SOURCE)
    teams = aliases.with_lookup_names(
        names.filter(col("source") == _RESULTS_SOURCE).drop("source"), "team"
    )
    lookup_name_by_stage = create_map(
        lit(RANKING_STAGE), "ranking_name", lit(ELO_STAGE), "final_name"
    )
    lookup_keys = teams.select(
        "*", explode(lookup_name_by_stage).alias("source", "target")
    )
    lookups = materialize(
        lookup_keys.join(
            _to_match_targets(reference_names), ["source", "target"], "left"
        )
    )
    links = _find_best_links(lookups, reference_names, min_similarity, min_typo_length)
    return _build_alias_entries(lookups.join(links, ["source", "key"], "left"), aliases)


def _count_source_names(
    matches: DataFrame, rankings: DataFrame, elo: DataFrame
) -> DataFrame:
    """Return each source's cleaned names with their count ``n``, normalized ``words`` and concatenated ``key``."""
    valid_elo = elo.filter(parse_mixed_date(remove_whitespace("date")).isNotNull())
    names_by_source = {
        _RESULTS_SOURCE: explode_sides(filter_by_period(matches, ERA_START)).select(
            "team"
        ),
        RANKING_STAGE: rankings.select(col("country_full").alias("team")),
        ELO_STAGE: valid_elo.select("team"),
    }
    all_names = union_all(
        df.withColumn("source", lit(source)) for source, df in names_by_source.items()
    )
    return (
        all_names.dropna()
        .groupBy("source", col("team").alias("raw"))
        .count()
        .groupBy("source", remove_whitespace("raw").alias("team"))
        .agg(
            F.sum("count").alias("n"),
            F.max(struct("count", "raw"))["raw"].alias("usual"),
        )
        .select("source", "team", "n", normalize_name_words("usual").alias("words"))
        .withColumn("key", when(size("words") > 0, array_join("words", "")))
    )


def _to_match_targets(reference_names: DataFrame) -> DataFrame:
    """Project reference names to the lookup target schema, with each name's row count as ``entries``."""
    return reference_names.select("source", "team", "key", "n").toDF(
        "source", "target", "target_key", "entries"
    )


def _find_best_links(
    lookups: DataFrame,
    reference_names: DataFrame,
    min_similarity: float,
    min_typo_length: int,
) -> DataFrame:
    """Return the best-matching reference name for each source and each ``key`` in the results."""
    resolved = lookups.filter(col("entries").isNotNull()).select(
        "source", "key", "target", "target_key", "entries"
    )
    top_spellings = _to_match_targets(
        top_n_per_group(reference_names, ["source", "key"], [desc("n"), "team"])
    )
    same_key = top_spellings.withColumn("key", col("target_key")).join(
        lookups, ["source", "key"], "left_semi"
    )
    exact_links = resolved.unionByName(same_key).withColumns(
        {"evidence": lit(EVIDENCE_SPELLING), "similarity": lit(1.0)}
    )
    max_length = greatest(length("key"), length("target_key"))
    target_blocking_keys = _build_unique_blocking_keys(
        reference_names, min_typo_length
    ).withColumnRenamed("key", "target_key")
    fuzzy_links = (
        _build_unique_blocking_keys(lookups, min_typo_length)
        .join(target_blocking_keys, ["source", "evidence", "clue"])
        .join(
            exact_links.select("source", "target_key"),
            ["source", "target_key"],
            "left_anti",
        )
        .join(top_spellings, ["source", "target_key"])
        .withColumn("similarity", 1 - levenshtein("key", "target_key") / max_length)
        .filter(col("similarity") >= min_similarity)
        .drop("clue")
    )
    evidence_rank = array_position(lit(list(EVIDENCE_TYPES)), col("evidence"))
    order = [evidence_rank, desc("similarity"), desc("entries"), "target"]
    best_links = top_n_per_group(
        exact_links.unionByName(fuzzy_links), ["source", "key"], order
    )
    return best_links.select(
        "source", "key", struct("target", "evidence", "similarity").alias("link")
    )


def _build_unique_blocking_keys(names: DataFrame, min_typo_length: int) -> DataFrame:
    """Return the hashed blocking keys (``clue``) that map to exactly one ``key`` within a source.

    Blocking keys are a name's individual words, word-level prefixes and suffixes, and single-letter deletions.
    """
    words, key = col("words"), col("key")

    def hash_phrases(word: Column, index: Column) -> Column:
        prefix = F.slice(words, 1, index + 1)
        suffix = F.slice(words, index + 1, size(words))
        return array(
            *map(xxhash64, (word, array_join(prefix, ""), array_join(suffix, "")))
        )

    def hash_deletion(position: Column) -> Column:
        return xxhash64(overlay(key, lit(""), position, 1))

    positions = when(length(key) >= min_typo_length, sequence(lit(1), length(key) + 1))
    phrase_hashes = flatten(transform(words, hash_phrases))
    typo_hashes = transform(positions, hash_deletion)
    blocking_keys = create_map(
        lit(EVIDENCE_SHARED_WORDS), phrase_hashes, lit(EVIDENCE_TYPO), typo_hashes
    )
    return (
        names.select("source", "key", explode(blocking_keys).alias("evidence", "clues"))
        .withColumn("clue", explode("clues"))
        .groupBy("source", "evidence", "clue")
        .agg(F.min("key").alias("key"), F.max("key").alias("other_key"))
        .filter(col("key") == col("other_key"))
        .drop("other_key")
    )


def _build_alias_entries(lookups: DataFrame, aliases: TeamAliases) -> DataFrame:
    """Convert the links for unmatched lookups into ranking and Elo alias entries."""
    is_ranking = col("source") == RANKING_STAGE
    is_unmatched = col("entries").isNull()
    existing_link = struct(
        "target",
        lit(EVIDENCE_RANKING_ALIAS).alias("evidence"),
        lit(1.0).alias("similarity"),
    )
    teams = materialize(
        lookups.groupBy("team", "ranking_name", "n").agg(
            F.max(when(is_ranking & is_unmatched, col("link"))).alias(RANKING_STAGE),
            F.max(
                when(
                    ~is_ranking,
                    when(is_unmatched, col("link")).otherwise(existing_link),
                )
            ).alias(ELO_STAGE),
        )
    )
    # Spellings with the same ranking name share one Elo entry, so use the most frequent spelling's link.
    elo_inputs = (
        teams.filter(col(ELO_STAGE).isNotNull())
        .groupBy(coalesce(col(RANKING_STAGE)["target"], "ranking_name").alias("team"))
        .agg(
            F.max(struct("n", ELO_STAGE))[ELO_STAGE].alias(ELO_STAGE),
            F.sum("n").alias("n"),
        )
    )
    elo_mismatches = aliases.apply(elo_inputs, ELO_STAGE, "team", "now").filter(
        col("now") != col(ELO_STAGE)["target"]
    )
    return (
        teams.dropna(subset=[RANKING_STAGE])
        .select(_entry(RANKING_STAGE))
        .union(elo_mismatches.select(_entry(ELO_STAGE)))
    )


def _entry(stage: str) -> list[Column]:
    link = col(stage)
    return [
        lit(stage).alias("stage"),
        col("team").alias("name"),
        link["target"].alias("replacement"),
        link["evidence"].alias("evidence"),
        link["similarity"].alias("similarity"),
        col("n").alias("appearances"),
    ]
