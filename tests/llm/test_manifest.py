"""Test manifests against reference Merkle trees built level by level in pure Python."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, reverse, when

from matchspark.errors import InputError
from matchspark.llm import merkle_forest
from matchspark.llm.manifest import ManifestLayout, audit_documents, build_manifest
from matchspark.sources.workspace import write_scratch_table
from tests.llm.corpora import prose, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def build_merkle_tree(nodes, fanout):
    proofs, leaves_per_node = [() for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for leaf in range(len(proofs)):
            group, offset = divmod(leaf // leaves_per_node, fanout)
            proofs[leaf] += (
                (
                    "".join(sibling_groups[group][:offset]),
                    "".join(sibling_groups[group][offset + 1 :]),
                ),
            )
        nodes, leaves_per_node = (
            list(map(digest, sibling_groups)),
            leaves_per_node * fanout,
        )
    return nodes[0], proofs


def reference_manifest(rows, fanout=2):
    sections = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    ):
        sections[row[2]].append(row)
    names = sorted(sections, key=lambda name: (name is not None, (name or "").encode()))
    trees = [
        build_merkle_tree(list(map(leaf_of, sections[name])), fanout) for name in names
    ]
    root, section_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return [
        (row[0], name, leaf_of(row), subroot, root, leaf_proof + section_proof)
        for name, (subroot, leaf_proofs), section_proof in zip(
            names, trees, section_proofs
        )
        for row, leaf_proof in zip(sections[name], leaf_proofs)
    ]


def collect_entries(manifest):
    return Counter(
        (*entry[:-1], tuple(map(tuple, entry.proof))) for entry in manifest.collect()
    )


@pytest.mark.parametrize(("fanout", "partition_leaves"), [(2, 4), (3, 10)])
def test_matches_reference_for_uneven_trees_across_partitions(
    spark, nothing_is_small, monkeypatch, fanout, partition_leaves
):
    monkeypatch.setattr(merkle_forest, "PARTITION_LEAVES", partition_leaves)
    sizes = [1, 2, 3, 4, 5, 8, 9, 10, 16, 17, 27, 28, 33, 82, 129]
    rows = [
        (i * 1000 - size, "web", f"l{size}", i, f"text {i}")
        for size in sizes
        for i in range(size)
    ]
    manifest = build_manifest(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), ManifestLayout(fanout=fanout)
    )
    assert collect_entries(manifest) == Counter(reference_manifest(rows, fanout))


def test_edge_case_rows_are_listed_and_verified(spark):
    rows = [
        (None, None, None, None, None),
        (1, "", "", 0, ""),
        *[(2, "web", "😀", 1, "é")] * 3,
        (2, "web", "😀", 1, "-"),
        (None, "web", "😀", 1, None),
        (3, "web", "￿", 5, prose(1, 100_000)),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        "leaf",
        "tree",
        "key",
        "root",
        "is_listed",
    )
    manifest = write_scratch_table(build_manifest(docs))
    assert collect_entries(manifest) == Counter(reference_manifest(rows))
    assert audit_documents(docs, manifest).select("status", "verified").collect() == [
        ("intact", True)
    ] * len(rows)


def test_single_row_and_empty_manifests(spark):
    row = (7, "web", "en", 1, "a")
    docs = spark.createDataFrame([row], DOCUMENT_SCHEMA)
    assert build_manifest(docs).collect() == [(7, "en", *[leaf_of(row)] * 3, [])]
    empty_manifest = write_scratch_table(build_manifest(docs.limit(0)))
    assert audit_documents(docs, empty_manifest).select(
        "doc_id", "status", "verified"
    ).collect() == [(7, "added", False)]


def test_audit_detects_changed_missing_and_added_rows_and_corrupted_proofs(spark):
    rows = [(i, "web", "en" if i % 3 else "de", 4, f"text {i}") for i in range(20)]
    manifest = write_scratch_table(
        build_manifest(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    )
    corrupted_manifest = manifest.withColumn(
        "proof", when(col("doc_id") == 9, reverse("proof")).otherwise(col("proof"))
    )
    changed_rows = [(0, "web", "de", 4, "edited"), (1, "web", "fr", 4, "text 1")]
    current_rows = [*changed_rows, *rows[3:], (5, *rows[6][1:]), (50, *rows[6][1:])]
    audited = audit_documents(
        spark.createDataFrame(current_rows, DOCUMENT_SCHEMA), corrupted_manifest
    ).collect()
    failed = sorted((row.doc_id, row.status) for row in audited if not row.verified)
    assert failed == [
        (0, "changed"),
        (1, "changed"),
        (2, "missing"),
        (5, "added"),
        (9, "intact"),
        (50, "added"),
    ]
    assert len(audited) == 22 and all(
        row.folded_root == row.root for row in audited if row.verified
    )


def test_layout_rejects_invalid_fanout_or_missing_id_field():
    for kwargs in ({"fanout": 1}, {"fields": ["text"]}):
        with pytest.raises(InputError, match="A manifest needs"):
            ManifestLayout(**kwargs)
