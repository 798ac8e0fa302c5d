"""Test line deduplication against a pure-Python reference implementation."""

import random
from collections import Counter, defaultdict

import pytest

from matchspark.llm.line_dedup import drop_common_lines
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    ascii_lower,
    physical_plan,
    rows_of,
    with_conflicting_columns,
)


def reference_line_dedup(rows, min_documents, min_chars):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    def nulls_first_key(doc_id):
        return doc_id is not None, doc_id

    doc_ids_by_line = defaultdict(set)
    result = Counter()
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    common_lines = (
        line
        for line, ids in doc_ids_by_line.items()
        if len(line) >= min_chars and len(ids) >= min_documents
    )
    canonical_doc_ids = {
        line: max(doc_ids_by_line[line], key=nulls_first_key) for line in common_lines
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        result[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


@pytest.mark.parametrize("is_huge", [False, True])
def test_matches_reference_on_edge_case_rows_and_lines(spark, request, is_huge):
    if is_huge:
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(0)
    lines = [
        "All rights",
        " all RIGHTS\r",
        "\x0ball rights\x0c",
        "\xa0all rights",
        "ÉCOLE",
        "école",
    ]
    lines += [
        "École",
        "😀😀😀",
        "",
        "tiny",
        "TINY ",
        "five!",
        *(f"line {i}" for i in range(40)),
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(6))))
        for doc_id in range(-5, 60)
    ]
    rows += [
        (None, "all rights\nonly null"),
        (None, "only null"),
        (70, None),
        (71, "\n"),
        (3, "all rights\nother"),
    ]
    rows += [(72, "twice\ntwice\ntwice")] * 3 + [
        (-9, "\n".join(["all rights", "own line"] * 30_000))
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        "lines",
        "position",
        "dropped",
        "keeper",
    )
    cleaned = drop_common_lines(docs, min_documents=3, min_chars=5)
    assert rows_of(cleaned) == reference_line_dedup(rows, 3, 5)
    assert not any(
        name in physical_plan(cleaned)
        for name in ("Python", "Arrow", "Pandas", "NestedLoop")
    )


def test_empty_input(spark):
    assert drop_common_lines(spark.createDataFrame([], DOCUMENT_SCHEMA)).isEmpty()
