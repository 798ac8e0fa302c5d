"""Build a manifest that commits to every row of a dataset with one Merkle root, and audit a dataset against it.

Given a trusted root, any row, or any section via its subroot, can be verified without access to the rest of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    least,
    lit,
    octet_length,
    sha2,
    struct,
    substr,
    when,
)

from matchspark.errors import InputError
from matchspark.functions.text import column_named
from matchspark.llm.joins import join_groups_skew_aware
from matchspark.llm.merkle_forest import MerkleForest, folded_root
from matchspark.sources.workspace import write_scratch_table

INTACT = "intact"
CHANGED = "changed"
MISSING = "missing"
ADDED = "added"


@dataclass(frozen=True)
class ManifestLayout:
    """The hashed columns and tree structure of a manifest.

    Attributes:
        fields: The columns hashed into each leaf, in order. They must include ``doc_id``.
        section: The column to group by. Each value gets its own subtree, with leaves sorted by ascending ``doc_id``.
        fanout: The maximum number of children per node.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    section: str = "lang"
    fanout: int = 2

    def __post_init__(self) -> None:
        if self.fanout < 2 or "doc_id" not in self.fields:
            raise InputError(
                "A manifest needs a fanout of at least 2, and doc_id among its fields."
            )

    def leaf(self) -> Column:
        """Return the SHA-256 of the fields, each encoded as ``<UTF-8 byte length>:<text>``, or as ``-`` if null."""
        values = (column_named(name).cast("string") for name in self.fields)
        length_prefixed = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return sha2(
            concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256
        )


def build_manifest(
    docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Compute each row's leaf hash and its Merkle proof, which runs through the section's subroot to the root.

    Sections are sorted bytewise as strings, and null sections and ids sort first. Rows with the same id are sorted by
    leaf hash, and duplicate rows each get their own leaf. Null and empty fields hash differently. Texts are hashed before
    any shuffle, so their length does not matter. Other columns are ignored, and an empty input gives an empty manifest.

    Returns:
        ``doc_id``, ``section``, ``leaf``, ``subroot``, ``root`` and ``proof``; see :mod:`.merkle_forest` for the proof format.
    """
    tree_id = coalesce(
        concat(lit("="), column_named(layout.section).cast("string")), lit("")
    )
    leaves = write_scratch_table(
        docs.select(
            tree_id.alias("tree"),
            col("doc_id").alias("key"),
            layout.leaf().alias("leaf"),
        )
    )
    entries = MerkleForest.grow(leaves, layout.fanout).under_one_root().proofs()
    section = when(col("tree") != "", substr("tree", lit(2)))
    return entries.select(
        col("key").alias("doc_id"),
        section.alias("section"),
        "leaf",
        "subroot",
        "root",
        "proof",
    )


def audit_documents(
    docs: DataFrame, manifest: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Verify each current row against its Merkle proof in a stored manifest.

    An entry is ``intact`` if its row occurs at least once. Otherwise it is ``changed`` if a row not in the manifest has
    the same id (the smallest leaf hash is used if there are several), or ``missing`` if none does. Every other row not in
    the manifest is reported once as ``added``, with nulls for the manifest's columns. Null ids compare equal. Only the
    differences are joined to the proofs.

    Returns:
        The manifest's columns, ``status``, the row's current hash ``found_leaf``, the ``folded_root`` recomputed from it,
        and ``verified``, which is true if that equals the root. A corrupt proof fails verification even for an intact row.
    """
    expected = manifest.select("doc_id", "leaf", lit(True).alias("is_listed"))
    actual = docs.select(
        "doc_id", layout.leaf().alias("leaf"), lit(False).alias("is_listed")
    )
    unmatched = write_scratch_table(
        expected.union(actual)
        .groupBy("doc_id", "leaf")
        .agg(
            count_if("is_listed").alias("entries"),
            count_if(~col("is_listed")).alias("rows"),
        )
        .filter(least("entries", "rows") == 0)
        .withColumn("id", struct("doc_id"))
    )
    docs_only = unmatched.filter(col("entries") == 0).select(
        "id", "doc_id", col("leaf").alias("found_leaf")
    )
    replacements = docs_only.groupBy("id").agg(F.min("found_leaf").alias("found_leaf"))
    manifest_only = (
        unmatched.filter(col("rows") == 0)
        .join(replacements, "id", "left")
        .select("leaf", "entries", "found_leaf")
    )
    manifest_only = write_scratch_table(manifest_only)
    is_intact = col("entries").isNull()
    entries = join_groups_skew_aware(
        manifest, manifest_only, ["leaf"], "entries", "left"
    ).select(
        *manifest.columns,
        when(is_intact, INTACT)
        .when(col("found_leaf").isNull(), MISSING)
        .otherwise(CHANGED)
        .alias("status"),
        when(is_intact, col("leaf")).otherwise(col("found_leaf")).alias("found_leaf"),
    )
    added = (
        docs_only.join(manifest_only, "found_leaf", "left_anti")
        .drop("id")
        .withColumn("status", lit(ADDED))
    )
    return (
        entries.unionByName(added, allowMissingColumns=True)
        .withColumn("folded_root", folded_root("found_leaf", "proof"))
        .withColumn("verified", coalesce(col("folded_root") == col("root"), lit(False)))
    )
