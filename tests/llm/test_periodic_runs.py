"""Test periodic run detection against a brute-force search over all periods. The repetitive texts are synthetic."""

import random
from itertools import groupby, product

import numpy as np
import pytest

from matchspark.errors import InputError
from matchspark.llm.periodic_runs import RunRule, collapse_runs, longest_run
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    physical_plan,
    prose,
    with_conflicting_columns,
    split_words,
)


def brute_force_periodic_runs(words, rule=RunRule()):
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // rule.min_copies + 1):
        match_positions = np.flatnonzero(
            word_ids[:-period] == word_ids[period:]
        ).tolist()
        for _, consecutive in groupby(
            enumerate(match_positions), key=lambda pair: pair[1] - pair[0]
        ):
            positions = [position for _, position in consecutive]
            if len(positions) + period >= max(rule.min_words, rule.min_copies * period):
                min_periods.setdefault((positions[0], len(positions) + period), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_runs(words, runs):
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def generate_nested_repeats(rng, depth):
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = generate_nested_repeats(rng, depth - 1)
    return (
        rng.choices("abc", k=rng.randint(0, 2))
        + (unit * 6)[: rng.randint(len(unit), 6 * len(unit))]
    )


@pytest.mark.parametrize(
    "rule",
    [
        RunRule(),
        RunRule(min_words=1, min_copies=3),
        RunRule(min_words=20, min_copies=5),
    ],
)
def test_finds_each_run_exactly_once(spark, rule):
    rng, fibonacci = random.Random(0), ["a", "ab"]
    while len(fibonacci[-1]) < 500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        *product("ab", repeat=12),
        *(generate_nested_repeats(rng, i % 5) for i in range(400)),
        *fibonacci,
    ]
    result = collapse_runs(
        spark.createDataFrame(list(enumerate(map(" ".join, texts))), DOCUMENT_SCHEMA),
        rule,
    ).collect()
    assert len(result) == len(texts) and any(len(row.runs) > 3 for row in result)
    for row in result:
        words = list(texts[row.doc_id])
        runs = brute_force_periodic_runs(words, rule)
        assert (row.n_words, row.runs, row.text) == (
            len(words),
            runs,
            remove_runs(words, runs),
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (None, "é é é"),
        (5, "é é\x0bé\r\né é é x"),
        (5, "a\xa0a A a a a a a"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows * 2, DOCUMENT_SCHEMA).coalesce(1), "runs", "n_words"
    )
    assert collapse_runs(docs).collect() == 2 * [
        *((doc_id, 0, [], "") for doc_id in (1, 2, 3)),
        (None, 3, [], "é é é"),
        (5, 7, [(0, 6, 1)], "é x"),
        (5, 7, [], "a\xa0a A a a a a a"),
    ]
    assert collapse_runs(docs.filter("text IS NULL")).collect() == 2 * [(1, 0, [], "")]
    assert collapse_runs(
        docs.limit(0)
    ).collect() == [] and "Exchange" not in physical_plan(collapse_runs(docs))


def test_collapses_very_long_texts_with_short_and_long_periods(spark):
    unit = " ".join(f"w{i}" for i in range(70_001))
    rows = [
        (1, "ha " * 300_000),
        (2, f"first {f'{unit} ' * 4}last"),
        (3, " ".join([prose(1, 9)] * 3)),
    ]
    result = (
        collapse_runs(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
        .select("runs", "text")
        .collect()
    )
    assert result == [
        ([(0, 300_000, 1)], "ha"),
        ([(1, 280_004, 70_001)], f"first {unit} last"),
        ([], rows[2][1]),
    ]


def test_longest_run_breaks_ties_by_earliest_start(spark):
    texts = ["x " * 6 + "a b " * 4 + "c " * 8, "no loop"]
    assert len(brute_force_periodic_runs(split_words(texts[0]))) == 3
    result = collapse_runs(
        spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
    )
    assert result.select(longest_run("runs")).collect() == [((6, 8, 2),), (None,)]


def test_rejects_min_copies_below_three():
    with pytest.raises(InputError, match="at least 3 copies"):
        RunRule(min_copies=2)
