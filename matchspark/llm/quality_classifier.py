"""A document quality classifier that combines a text score with a prior for the document's site.

The classifier is a logistic regression on repetition and word shape features, and on features from hashed words and
character trigrams (see :mod:`.lexicon`). Labelled data rarely includes well-formed gibberish, so a second regression
is trained to distinguish good texts from copies with shuffled letters. A text must pass both models.
"""

from __future__ import annotations

import math
import sys
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, length, lit, log, when, xxhash64

from matchspark.llm.batches import flat_map_rows, limit_batch_bytes
from matchspark.llm.lexicon import LEXICAL_FEATURES, Lexicon, assign_fold
from matchspark.llm.sharing import share
from matchspark.llm.site_priors import with_site_priors
from matchspark.llm.words import TokenizedTexts
from matchspark.sources.workspace import create_lookup_table, write_scratch_table

# Each word shape feature is the fraction of a text's words that match its pattern.
_WORD_SHAPE_PATTERNS = {
    "without_letters": r"^\PL+$",
    "upper_case": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalized": r"^\p{Lu}\p{Ll}",
    "with_digits": r"\pN",
    "with_symbols": r"[\pS#%&*@_\\]",
    "with_stacked_marks": r"[\pP\pS]{2}",
    "ending_clause": r"\pL[.,;:?!]$",
    "short": r"^\pL{1,3}$",
    "overlong": r"^.{25}",
}
TEXT_FEATURES = (
    "echoed_words",
    "reused_words",
    "reused_pairs",
    *_WORD_SHAPE_PATTERNS,
    *LEXICAL_FEATURES,
)

# Added to the word count in the denominator of each feature, so very short texts do not get extreme values.
_SMOOTHING_WORDS = 5

_GIBBERISH, _BAD, _GOOD = -1, 0, 1

# One in every _GOOD_PER_SHUFFLED good examples also yields a gibberish example, if it is long enough to tell apart.
# With fewer than _MIN_SHUFFLED_EXAMPLES of these, the lexicon is too small to distinguish real from shuffled words.
_GOOD_PER_SHUFFLED = 5
_MIN_SHUFFLED_CHARACTERS = 100
_MIN_SHUFFLED_EXAMPLES = 5


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    min_probability: float = 0.5,
    regularization: float = 1e-3,
    max_examples: int = 20_000,
) -> DataFrame:
    """Compute the posterior probability that each row is of good quality.

    The classifier's likelihood ratio for a text updates a prior estimated from all other documents with the same path
    and host (see :func:`with_site_priors`). Texts are scored in full, regardless of length, without being shuffled. The
    good examples should cover every language to be kept, since any other language looks like gibberish.

    A text with no words has probability 0. Null hosts form one group, as do the null paths within a host. Rows with null
    or duplicate ids are scored like any other row. Other columns are ignored, and empty input gives empty output. Labels
    other than 0 and 1 are ignored, and duplicate labels count once. If no document is labelled good, unlabelled ones are
    used as good examples. If the examples are still all good or all bad, every text gets probability 1 or 0 respectively.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        labels: ``doc_id`` and ``quality`` (1 for good, 0 for bad) for a subset of the documents.
        host: The document's site, such as ``url_host("url")`` or its source name.
        path: The document's section within the site.
        min_probability: The minimum probability (inclusive) for a document to be kept.
        regularization: The strength of the classifier's L2 penalty.
        max_examples: The maximum number of labelled documents to train on, sampled by a hash of the id.

    Returns:
        ``doc_id``, ``text_probability`` (the classifier score without priors), ``host_prior``, ``path_prior``,
        ``probability`` and ``kept``.
    """
    site_keys = [xxhash64(host).alias("host"), xxhash64(path).alias("path")]
    examples = _select_training_examples(docs, labels, max_examples)
    lexicon = Lexicon.fit(examples.withColumn("fold", assign_fold("text")))
    log_odds, training_log_odds = _fit_classifier(examples, lexicon, regularization)
    features = write_scratch_table(
        extract_text_features(docs.select("doc_id", *site_keys, "text"), lexicon)
    )
    log_odds = when(col("has_words"), log_odds).otherwise(-math.inf)
    scored = features.select("doc_id", "host", "path", log_odds.alias("log_odds"))
    scored_with_priors = with_site_priors(
        scored.withColumn("text_probability", _sigmoid(col("log_odds"))),
        "text_probability",
    )
    prior_log_odds = log(col("path_prior") / (1 - col("path_prior")))
    probability = _sigmoid(col("log_odds") - training_log_odds + prior_log_odds)
    prediction_columns = [
        probability.alias("probability"),
        (probability >= min_probability).alias("kept"),
    ]
    return scored_with_priors.select(
        "doc_id", "text_probability", "host_prior", "path_prior", *prediction_columns
    )


def extract_text_features(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` with ``has_words`` and the ``TEXT_FEATURES`` columns, each a fraction of the text's words."""
    schema = docs.drop("text").schema.add("has_words", "boolean")
    shared_lexicon = share(docs.sparkSession, lexicon)
    for name in TEXT_FEATURES:
        schema.add(name, "float")

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            words = TokenizedTexts.of(batch["text"])
            counts = [
                *_count_word_shapes(words),
                *shared_lexicon.value.counts(words, batch["fold"].to_numpy()),
            ]
            feature_batch = batch.drop_columns(["text", "fold"]).append_column(
                "has_words", pa.array(words.codes.sizes > 0)
            )
            for name, count in zip(TEXT_FEATURES, counts):
                fractions = count / (words.codes.sizes + _SMOOTHING_WORDS)
                feature_batch = feature_batch.append_column(
                    name, pa.array(fractions, pa.float32())
                )
            yield feature_batch

    return docs.withColumn("fold", assign_fold("text")).mapInArrow(
        featurize_batches, schema
    )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return the ``label`` and a single ``text`` for each training document."""

    def sample_texts(labelled: DataFrame) -> DataFrame:
        sampled_labels = create_lookup_table(
            labelled.distinct().orderBy(xxhash64("doc_id"), "label").limit(limit)
        )
        rows = write_scratch_table(
            docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        )
        grouped = rows.groupBy("doc_id", "label")
        if not grouped.count().filter(col("count") > 1).isEmpty():
            rows = write_scratch_table(grouped.agg(F.max("text").alias("text")))
        return rows.select("label", "text")

    valid_labels = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").cast("long").alias("label")
    )
    examples = sample_texts(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    if examples.filter(col("label") == _GOOD).isEmpty():
        unlabelled = docs.select("doc_id").join(valid_labels, "doc_id", "left_anti")
        return examples.union(sample_texts(unlabelled.withColumn("label", lit(_GOOD))))
    return examples


def _generate_gibberish_examples(examples: DataFrame) -> DataFrame:
    """Generate gibberish from a sample of good examples by permuting only their lowercase letters."""

    def shuffle_letters(row: dict) -> list[dict]:
        characters = np.frombuffer(row["text"].encode("utf-32-le"), "<U1").copy()
        is_lower = np.strings.islower(characters)
        rng = np.random.default_rng(zlib.crc32(row["text"].encode()))
        characters[is_lower] = rng.permutation(characters[is_lower])
        text = characters.tobytes().decode("utf-32-le")
        return [{"label": _GIBBERISH, "text": text}] if is_lower.mean() > 0.5 else []

    is_sampled = (length("text") >= _MIN_SHUFFLED_CHARACTERS) & (
        F.hash("text") % _GOOD_PER_SHUFFLED == 0
    )
    schema = pa.schema([("label", pa.int64()), ("text", pa.string())])
    return flat_map_rows(
        examples.filter((col("label") == _GOOD) & is_sampled), shuffle_letters, schema
    )


def _count_word_shapes(words: TokenizedTexts) -> Iterator[np.ndarray]:
    codes = words.codes
    yield codes.sums(codes.repeats())
    yield codes.sizes - codes.distinct().sizes
    yield np.maximum(codes.sizes - 1 - words.shingle_hashes(2).sizes, 0)
    for pattern in _WORD_SHAPE_PATTERNS.values():
        matches_pattern = pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )
        yield codes.sums(matches_pattern[codes.values])


def _fit_classifier(
    examples: DataFrame, lexicon: Lexicon, regularization: float
) -> tuple[Column, float]:
    """Return a column of the fitted log odds of good versus bad or gibberish, and the training set's base log odds."""
    # Materialize the first Python step, since two in one stage would double the Python workers on every executor.
    gibberish = write_scratch_table(_generate_gibberish_examples(examples))
    train = write_scratch_table(
        extract_text_features(examples.union(gibberish), lexicon).filter("has_words")
    )
    label_counts = Counter(dict(train.groupBy("label").count().collect()))
    features_by_negative_label = {_BAD: TEXT_FEATURES} if label_counts[_BAD] else {}
    if label_counts[_GIBBERISH] >= _MIN_SHUFFLED_EXAMPLES:
        features_by_negative_label[_GIBBERISH] = ("rare_words", "rare_spellings")
    if not (label_counts[_GOOD] and features_by_negative_label):
        return lit(-math.inf if features_by_negative_label else math.inf), 0.0

    def fit_odds(negative_label: int, features: Sequence[str]) -> Column:
        label = (col("label") == negative_label).cast("double").alias("label")
        rows = train.filter(col("label").isin(_GOOD, negative_label))
        vectors = rows.select(
            label, array_to_vector(array(*features)).alias("features")
        )
        model = LogisticRegression(regParam=regularization).fit(vectors)
        terms = (
            float(weight) * col(name)
            for name, weight in zip(features, model.coefficients.toArray())
        )
        return exp(sum(terms, lit(model.intercept)))

    odds_against = sum(
        fit_odds(negative_label, features)
        for negative_label, features in features_by_negative_label.items()
    )
    return -log(odds_against + sys.float_info.min), math.log(
        label_counts[_GOOD] / sum(map(label_counts.get, features_by_negative_label))
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
