"""Quality rules and a likelihood ratio against trusted text, in built-in functions only.

The ratio follows importance resampling with hashed n-grams (Xie et al., 2023). Tokens and token pairs
are hashed into a fixed number of buckets, whose frequencies are counted over all trusted and all raw
text. Only those counts are shuffled, and each document is then judged where it is read.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    replace,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from matchspark.functions.numbers import array_literal
from matchspark.llm.words import WORD_PATTERN

# Runs of ASCII punctuation, and runs of anything else but white space. Listed characters match fastest.
_PUNCTUATION = re.escape(string.punctuation)
_TOKEN_PATTERN = f"[^{string.whitespace}{_PUNCTUATION}]+|[{_PUNCTUATION}]+"

_SYMBOL_PATTERN = r"[#*$%&|<>]"

# A run of words is sorted as one number: its hash, with its start in place of so many low bits.
_START_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """What a document must meet.

    Attributes:
        min_words: The fewest words.
        repeat_width: The length of the runs of words that count as repeated if they occur twice.
        max_repeat_percent: The largest share of words that may lie in repeated runs.
        min_log_ratio: The lowest mean log-likelihood ratio per n-gram. At 0, text is as typical of the
            trusted corpus as of the raw one; the default leaves room for the noise of short texts.
    """

    min_words: int = 10
    repeat_width: int = 5
    max_repeat_percent: int = 20
    min_log_ratio: float = -0.5


def fit_log_ratios(
    trusted: DataFrame | Column, raw: DataFrame, buckets: int = 2**14
) -> list[float]:
    """Each bucket's log of its probability in the trusted text over that in the raw text.

    The trusted counts are smoothed towards the raw distribution by one n-gram per bucket, so without
    any trusted text all ratios are 0. Null texts add nothing, and repeated rows count each time.

    Args:
        trusted: Rows with ``text``, or a condition that holds for the trusted rows of ``raw``. These then
            count on both sides and are read only once. Where the condition is null, a row is not trusted.
        raw: Rows with ``text``.
        buckets: The number of buckets, which is all that is collected.
    """
    if isinstance(trusted, Column):
        texts = raw.select("text", trusted, lit(True))
    else:
        texts = trusted.select("text", lit(True), lit(False)).union(
            raw.select("text", lit(False), lit(True))
        )
    sides = ["is_trusted", "is_raw"]
    follower = get("tokens", col("at") + 1)
    hashes = {
        "token": xxhash64("token"),
        "follower": when(follower.isNotNull(), xxhash64(follower)),
    }
    grams = (
        texts.toDF("text", *sides)
        .select(*sides, _tokenize(col("text")).alias("tokens"))
        .select("*", posexplode_outer("tokens").alias("at", "token"))
        .filter(col("token").isNotNull())
        .withColumns(hashes)
        .select(*sides, *_ngram_buckets(col("token"), col("follower"), buckets))
        .toDF(*sides, "single", "pair")
        .unpivot(sides, ["single", "pair"], "kind", "bucket")
        .filter(col("bucket").isNotNull())
    )
    counted = grams.groupBy("bucket").agg(*map(count_if, sides))
    in_trusted, in_raw = [0] * buckets, [0] * buckets
    for bucket, trusted_count, raw_count in counted.collect():
        in_trusted[bucket], in_raw[bucket] = trusted_count, raw_count
    trusted_total = sum(in_trusted) + buckets
    raw_total = sum(in_raw) + buckets
    raw_shares = ((count + 1) / raw_total for count in in_raw)
    return [
        math.log((count / share + buckets) / trusted_total)
        for count, share in zip(in_trusted, raw_shares)
    ]


def apply_quality_rules(
    docs: DataFrame, log_ratios: Sequence[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Measure and judge every row by its own text, so null and repeated ids pass through.

    A null text counts as empty: all its measures are 0, and it has too few words. A document exactly at
    a limit is kept. A text of any length is measured whole, other columns are ignored, and an empty table
    gives an empty one.

    Returns:
        ``doc_id``; ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``,
        the lines with a word that equal an earlier one; ``n_repeat_words``, the words in repeated runs,
        first occurrence included; ``base_failed``, whether it is too short or too repetitive; ``kept``;
        and ``log_ratio``, the mean of ``log_ratios`` over its n-grams.
    """
    text = col("text")
    pieces = col("pieces")
    words = col("words")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(text) - (size(pieces) - 1),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": _bind_once(lines, _count_repeats),
        "n_repeat_words": _count_repeated_words(words, rules.repeat_width),
    }
    measures = struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        _mean_log_ratio(text, log_ratios).alias("log_ratio"),
    )
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    failed = (col("n_words") < rules.min_words) | repetitive
    return (
        docs.select("doc_id", coalesce(text, lit("")).alias("text"))
        .withColumn("pieces", _split_on_whitespace(text))
        .withColumn("words", array_remove(pieces, ""))
        # No filter is pushed through a generator, so filtering on the verdict does not measure twice.
        .select("doc_id", inline(array(measures)))
        .withColumns(
            {
                "base_failed": failed,
                "kept": ~failed & (col("log_ratio") >= rules.min_log_ratio),
            }
        )
        .select("doc_id", *counts, "base_failed", "kept", "log_ratio")
    )


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, computing the value once however often the body or its lambdas read it."""
    return transform(array(value), lambda held: body(held))[0]


def _split_on_whitespace(text: Column) -> Column:
    """Split at every white space character. Splitting at a single character needs no pattern, which is faster."""
    for character in string.whitespace.replace(" ", ""):
        text = replace(text, lit(character), lit(" "))
    return split(text, " ")


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _ngram_buckets(
    token: Column, follower: Column, buckets: int
) -> tuple[Column, Column]:
    """From their hashes, the bucket of a token and that of its pair with the next token, if there is one."""
    return pmod(token, buckets), pmod(
        shiftright(token, 40).bitwiseXOR(shiftright(follower, 20)), buckets
    )


def _mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    table = array_literal(log_ratios)

    def log_ratio_at(token: Column, follower: Column) -> Column:
        single, pair = _ngram_buckets(token, follower, len(log_ratios))
        return table[single] + coalesce(table[pair], lit(0.0))

    def mean(hashes: Column) -> Column:
        grams = greatest(2 * size(hashes) - 1, lit(1))
        return (
            _total(zip_with(hashes, F.slice(hashes, 2, size(hashes)), log_ratio_at))
            / grams
        )

    return _bind_once(transform(_tokenize(text), lambda token: xxhash64(token)), mean)


def _total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda total, number: total + number)


def _count_repeats(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """The values that share their key with another. They must sort by that key first."""

    def beside_an_equal(ordered: Column) -> Column:
        def has_twin(value: Column, at: Column) -> Column:
            return (key(value) == key(get(ordered, at - 1))) | (
                key(value) == key(get(ordered, at + 1))
            )

        return F.filter(ordered, has_twin)

    return _bind_once(sort_array(values), beside_an_equal)


def _count_repeated_words(words: Column, width: int) -> Column:
    """The number of words covered by runs of ``width`` words that occur more than once.

    Runs are first told apart by their hashes. Only those that share one are spelled out and compared.
    """
    start_mask = 2**_START_BITS - 1

    def spelled_out(packed: Column) -> Column:
        start = packed.bitwiseAND(start_mask).cast("int")
        text = concat_ws(" ", *(words[start + step] for step in range(width)))
        return struct(text.alias("text"), start.alias("start"))

    def covered(starts: Column) -> Column:
        return _total(
            transform(
                starts, lambda start, at: least(start - get(starts, at - 1), lit(width))
            )
        )

    def count(hashes: Column) -> Column:
        packed = transform(
            hashes, lambda hashed, at: hashed.bitwiseAND(~start_mask) + at
        )
        suspects = transform(
            _filter_duplicates_by_key(packed, lambda run: shiftright(run, _START_BITS)),
            spelled_out,
        )
        starts = sort_array(
            _filter_duplicates_by_key(suspects, lambda run: run.text).start
        )
        return when(_count_repeats(hashes) > 0, _bind_once(starts, covered)).otherwise(
            0
        )

    n_runs = greatest(size(words) - width + 1, lit(0))
    runs = arrays_zip(*(F.slice(words, step + 1, n_runs) for step in range(width)))
    return _bind_once(transform(runs, lambda run: xxhash64(run)), count)
