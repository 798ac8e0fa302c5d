"""Removal of lines that many documents share, such as licences and menus, in built-in functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from matchspark.llm.joins import join_groups_skew_aware
from matchspark.sources.workspace import create_lookup_table, write_scratch_table

# Two 64-bit hashes stand for a line: one alone would confuse some of a trillion lines.
_LINE_HASH_COLUMNS = ["hash_1", "hash_2"]


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_chars: int = 40
) -> DataFrame:
    """Drop every common line from all documents but the one with the largest ``doc_id`` that holds it.

    Texts are split at line feeds. Lines are compared without ASCII white space at their ends and with
    A-Z in lower case. One that then has ``min_chars`` code points and occurs in ``min_documents``
    documents is common. Lines are counted as hashes, and texts are shuffled only if the list of
    dropped positions is too large to broadcast.

    A null or empty text is one empty line, and a text that loses all its lines becomes empty. Rows that
    share a ``doc_id`` count as one document but are each returned; a null id is the smallest id. Texts
    and lines of any length are read whole, other columns are ignored, and an empty table gives an empty one.

    Returns:
        Per row: ``doc_id``, the remaining ``text``, ``n_lines`` (before dropping) and ``n_dropped``.
    """
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    rows = texts.select(
        "doc_id", xxhash64("text").alias("version"), split("text", "\n").alias("lines")
    )
    drops = create_lookup_table(_find_positions_to_drop(rows, min_documents, min_chars))
    same_row = col("doc_id").eqNullSafe(col("owner")) & (
        col("version") == col("owner_version")
    )
    lines, dropped = col("lines"), col("dropped")
    remaining = transform(
        array_except(sequence(lit(0), size(lines) - 1), dropped), lambda at: lines[at]
    )
    return rows.join(drops, same_row, "left").select(
        "doc_id",
        array_join(when(dropped.isNull(), lines).otherwise(remaining), "\n").alias(
            "text"
        ),
        size(lines).cast("long").alias("n_lines"),
        coalesce(array_size(dropped), lit(0)).cast("long").alias("n_dropped"),
    )


def _find_positions_to_drop(
    rows: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    """One row per text that loses lines, with their positions."""
    hashed = write_scratch_table(
        rows.select(
            "doc_id", "version", posexplode_outer("lines").alias("position", "line")
        )
        .withColumn("line", btrim("line", lit(string.whitespace)))
        .filter(length("line") >= min_chars)
        .withColumn("line", _ascii_lower(col("line")))
        .withColumns(
            {
                name: xxhash64(lit(seed), "line")
                for seed, name in enumerate(_LINE_HASH_COLUMNS)
            }
        )
        .drop("line")
    )
    common = write_scratch_table(
        hashed.select(*_LINE_HASH_COLUMNS, "doc_id")
        .distinct()
        .groupBy(*_LINE_HASH_COLUMNS)
        .agg(count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(col("documents") >= min_documents)
    )
    return (
        join_groups_skew_aware(hashed, common, _LINE_HASH_COLUMNS, "documents")
        .filter(~col("doc_id").eqNullSafe(col("keeper")))
        .groupBy(col("doc_id").alias("owner"), col("version").alias("owner_version"))
        .agg(collect_set("position").alias("dropped"))
    )


def _ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else. ``lower`` does just that to ASCII text, and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
