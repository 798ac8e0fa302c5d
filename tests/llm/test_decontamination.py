"""Test the containment search against a brute-force comparison of all document and benchmark item pairs."""

import pytest
import regex

from matchspark.llm.decontamination import (
    ContainmentConfig,
    find_contained_items,
    flag_contaminated,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    prose,
    rows_of,
    make_shingles,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force_overlaps(docs, items, config):
    def tokenize(text):
        return regex.findall(
            r"\p{Han}|(?:(?!\p{Han})[\p{L}\p{M}\p{N}])+", (text or "").lower()
        )

    max_containment = {}
    for doc_id, padded_text in (
        (doc_id, f" {' '.join(tokenize(text))} ")
        for doc_id, text in docs
        if doc_id is not None
    ):
        for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
            shingles = make_shingles(words, config.shingle_words)
            num_matched = sum(
                f" {' '.join(shingle)} " in padded_text for shingle in shingles
            )
            if shingles and 100 * num_matched >= config.min_percent * len(shingles):
                max_containment[doc_id, item_id] = max(
                    max_containment.get((doc_id, item_id), 0),
                    num_matched / len(shingles),
                )
    return max_containment


def run_overlap_search(docs, items, config):
    overlaps = find_contained_items(docs, items, config).collect()
    return {(doc_id, item_id): containment for doc_id, item_id, containment in overlaps}


@pytest.mark.usefixtures("nothing_is_small")
def test_matches_brute_force_for_exact_edited_and_split_items(spark):
    template = "which of the following is the best answer to this question"
    items = [
        (size, prose(size, size)) for size in (5, 6, 9, 14, 20, 21, 37, 68, 69, 300)
    ]
    items += [(1000 + i, f"{template} {prose(1000 + i, 2 + i)}") for i in range(12)]
    docs = [
        (0, f"{prose(-1, 40_000)} {items[3][1]} {prose(-2, 10_000)}"),
        (1, f"{template} is left open"),
    ]
    for _, text in items:
        words = text.split()
        split_item = " ".join(
            [*words[: len(words) // 2], prose(-3, 200), *words[len(words) // 2 :]]
        )
        variants = [
            text,
            replace_random_words(text, 1, 1),
            replace_random_words(text, 2, 3),
            " ".join(words[1:]),
            " ".join(words[2:]),
            split_item,
        ]
        docs += [
            (len(docs) + i, f"{prose(-len(docs), 50)} {variant} end")
            for i, variant in enumerate(variants)
        ]
    expected = brute_force_overlaps(docs, items, ContainmentConfig())
    assert (
        0.8 in expected.values()
        and (0, 14) in expected
        and len(expected) < len(docs) - 30
    )
    dfs = spark.createDataFrame(docs, DOCUMENT_SCHEMA), spark.createDataFrame(
        items, ITEM_SCHEMA
    )
    assert run_overlap_search(*dfs, ContainmentConfig()) == expected


def test_finds_short_and_unsegmented_items_in_long_documents(spark):
    texts = [
        "Zugzwang",
        "Ohm's",
        "Name three moons.",
        "Who painted this ceiling?",
        "这条河有多长？",
        "这条河",
    ]
    near_misses = [
        "zugzwangs",
        "name the three moons",
        "who painted this",
        "这条路有多长",
    ]
    items = list(enumerate(texts))
    docs = [
        (i, f"{prose(i, 3000)} 请问{text}谢谢 {prose(-i, 99)}")
        for i, text in enumerate(texts + near_misses)
    ]
    expected = dict.fromkeys([*((i, i) for i, _ in items), (4, 5)], 1.0)
    dfs = spark.createDataFrame(docs, DOCUMENT_SCHEMA), spark.createDataFrame(
        items, ITEM_SCHEMA
    )
    assert (
        run_overlap_search(*dfs, ContainmentConfig())
        == brute_force_overlaps(docs, items, ContainmentConfig())
        == expected
    )


def test_handles_edge_case_rows_and_ignores_case_and_punctuation(spark):
    item = "Über die Brücke — she said: “it’s 42 metres”, didn't she?"
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, "so short"),
        (3, None),
        (4, " ?! "),
        (5, "x " * 9),
        (5, "y y y"),
    ]
    docs = [
        (1, "!! ".join(item.upper().split())),
        (1, "clean"),
        (2, "So, short."),
        (3, "not so short"),
        (None, item),
    ]
    docs += [(4, None), (5, ""), (6, "x x x y y y"), (6, "x x x y y y")]
    dfs = spark.createDataFrame(docs, DOCUMENT_SCHEMA), spark.createDataFrame(
        items, ITEM_SCHEMA
    )
    conflicting_dfs = (
        with_conflicting_columns(
            df, "item", "hash", "count", "containment", "item_text"
        )
        for df in dfs
    )
    expected = brute_force_overlaps(docs, items, ContainmentConfig(3, 50))
    assert set(expected) == {(1, 1), (1, 2), (2, None), (3, None), (6, 5)}
    assert run_overlap_search(*conflicting_dfs, ContainmentConfig(3, 50)) == expected


def test_empty_inputs(spark):
    docs = spark.createDataFrame([(1, "a b c")], DOCUMENT_SCHEMA)
    items = spark.createDataFrame([(1, "a b c")], ITEM_SCHEMA)
    assert rows_of(flag_contaminated(docs, items.limit(0))) == {(1, 0, 0.0, False): 1}
    assert flag_contaminated(docs.limit(0), items).isEmpty()
