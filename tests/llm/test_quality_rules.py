"""Test quality metrics against a pure-Python reference and the likelihood ratio on held-out text."""

import math
import random
from collections import Counter
from statistics import fmean

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftleft, xxhash64

from matchspark.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    fit_log_ratios,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    junk,
    physical_plan,
    prose,
    rows_of,
    with_conflicting_columns,
    split_words,
)


def measured(text, width=5):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "😀#", "<é>", "\xa0", " ", " ", " ", "\n", "\x0b", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(100)]
    boundary_text = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    texts += [
        None,
        "",
        " \n \n",
        "a a a a a",
        "a a a a a a",
        boundary_text,
        "ab c d e f 0 a bc d e f",
    ]
    texts.append(prose(0, 20_000) * 2)
    rows = [*enumerate(texts), (None, "x"), (0, texts[0])]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        "words",
        "n_words",
        "kept",
        "log_ratio",
    )
    scored = apply_quality_rules(docs, [0.0])
    expected = Counter(
        (doc_id, *measured(text), not measured(text)[-1], 0.0) for doc_id, text in rows
    )
    assert rows_of(scored) == expected and measured(boundary_text)[-2:] == (10, False)
    assert not any(
        name in physical_plan(scored)
        for name in ("Python", "Arrow", "Pandas", "Exchange")
    )


@pytest.mark.parametrize("width", [1, 2, 3, 8, 13])
def test_counts_words_in_repeated_ngrams_of_any_width(spark, width):
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices("abc"[: 2 + i % 2], k=rng.randrange(300)))
        for i in range(40)
    ]
    scored = apply_quality_rules(
        spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA),
        [0.0],
        QualityRules(1, width),
    )
    expected = Counter((i, measured(text, width)[-2]) for i, text in enumerate(texts))
    assert rows_of(scored.select("doc_id", "n_repeat_words")) == expected


def test_accepts_trusted_rows_as_dataframe_or_predicate(spark):
    rows = [
        *((seed, prose(seed, 40)) for seed in range(30)),
        (None, junk(0, 40)),
        (1, None),
        (2, ""),
        (3, "one"),
    ]
    docs = spark.createDataFrame(rows * 2, DOCUMENT_SCHEMA)
    is_trusted = col("doc_id") < 10
    conflicting_df = with_conflicting_columns(
        docs, "is_trusted", "is_raw", "token", "tokens", "at", "bucket"
    )
    ratios = fit_log_ratios(is_trusted, conflicting_df, 100)
    assert ratios == fit_log_ratios(docs.where(is_trusted), docs, 100) and min(
        ratios
    ) < 0 < max(ratios)


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    original_hash = xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda ngram: shiftleft(original_hash(ngram), 62)
    )
    texts = [prose(0, 60), f"{prose(1, 7)} {prose(2, 60)} {prose(1, 7)}"]
    scored = apply_quality_rules(
        spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA), [0.0]
    )
    assert rows_of(scored.select("doc_id", "n_repeat_words")) == {(0, 0): 1, (1, 14): 1}


def test_log_ratio_matches_smoothed_multinomial_reference(spark):
    def extract_ngrams(text):
        tokens = regex.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *zip(tokens, tokens[1:])]

    good = ["the cat sat.", "the dog sat."] * 400
    bad = ["buy now!! buy", "the end"] * 300
    buckets = 2**14
    trusted, raw = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for texts in (good, good + bad)
    )
    training_dfs = [
        spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA)
        for texts in (good, [*good, *bad, None])
    ]
    texts = ["the cat sat.", "buy now!!", "never seen"]
    ratios = fit_log_ratios(*training_dfs, buckets)
    scored = apply_quality_rules(
        spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA),
        ratios,
        QualityRules(1, 5, 20, 0),
    )
    for row in scored.collect():
        raw_probs = {
            ngram: (raw[ngram] + 1) / (raw.total() + buckets)
            for ngram in extract_ngrams(texts[row.doc_id])
        }
        smoothed = [
            (trusted[ngram] + buckets * prob, prob) for ngram, prob in raw_probs.items()
        ]
        expected = fmean(
            math.log(count / (trusted.total() + buckets) / prob)
            for count, prob in smoothed
        )
        assert row.log_ratio == pytest.approx(expected) and row.kept == (
            row.doc_id == 0
        )


def test_keeps_held_out_prose_and_drops_junk(spark):
    rows = [(seed, prose(seed, 15 + seed % 200)) for seed in range(400)]
    docs = spark.createDataFrame(
        rows + [(seed, junk(seed, 90)) for seed in range(400, 480)], DOCUMENT_SCHEMA
    )
    scored = apply_quality_rules(
        docs, fit_log_ratios(docs.where("doc_id < 250"), docs, buckets=2**10)
    )
    assert {row.doc_id for row in scored.where("kept").collect()} == set(range(400))


def test_handles_empty_input(spark):
    docs = spark.createDataFrame([(1, prose(1, 50))], DOCUMENT_SCHEMA)
    assert (
        set(fit_log_ratios(docs.limit(0), docs, 64))
        == set(fit_log_ratios(docs.limit(0), docs.limit(0), 64))
        == {0}
    )
    assert apply_quality_rules(docs.limit(0), [0.0]).isEmpty()
