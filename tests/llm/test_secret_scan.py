"""Test secret spans against reference regexes and the token efficiency check on generated strings.

All credentials in this file are fake test data.
"""

import base64
import hashlib
import random
import re
import string
import uuid
from itertools import pairwise

import pytest
from pyspark.sql.functions import array_contains, col

from matchspark.errors import InputError
from matchspark.llm.secret_scan import TokenEfficiencyTest, find_secrets, redact
from matchspark.llm.vocabularies import read_vocabulary
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    physical_plan,
    prose,
    with_conflicting_columns,
)


def find_pattern_spans(text, whole_matches=False):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    candidates = [
        (
            "assign",
            2,
            6,
            re.finditer(assignment_pattern, text or "", re.IGNORECASE | re.ASCII),
        ),
        ("access", 0, 20, re.finditer("AKIA[A-Z0-9]+", text or "")),
        ("hex", 0, 24, re.finditer("[0-9a-f]+", text or "")),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, group, min_length, matches in candidates
        for match in matches
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_secret_detection_rate(spark, strings):
    docs = spark.createDataFrame(
        [(0, f"😀 see {text} here") for text in strings], DOCUMENT_SCHEMA
    )
    return find_secrets(docs).filter(
        array_contains("spans.kind", "random")
    ).count() / len(strings)


def test_pattern_spans_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "apiKey",
        "Passwd",
        "ſecret",
        "toKen",
        "=",
        ":",
        " ",
        "'",
        '"',
        "AKIA",
        "😀",
        "\n",
    ]
    fragments += ["EXAMPLE0", "0123456789ab", "abc", "x.y"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(400)]
    texts += [
        None,
        "",
        "token=token = abcdefg",
        "AKIA" + "X" * 15,
        prose(0, 100_000) + " secret:" + "a" * 300_000,
    ]
    rows = [
        *enumerate(texts),
        (None, "token=" + "a" * 24),
        (None, "token=AKIA" + "X" * 16),
        (0, texts[0]),
    ]
    scanned = find_secrets(
        with_conflicting_columns(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA), "spans", "kind"
        )
    )
    actual = [
        (row.doc_id, [tuple(span) for span in row.spans if span.kind != "random"])
        for row in scanned.collect()
    ]
    assert actual == [(doc_id, find_pattern_spans(text)) for doc_id, text in rows]
    assert "Exchange" not in physical_plan(scanned)


@pytest.mark.parametrize(
    ("alphabet", "least_share"),
    [
        (string.ascii_letters + string.digits + "+/", 0.99),
        (string.ascii_uppercase + string.digits, 0.97),
        (string.ascii_letters, 0.95),
    ],
)
def test_detects_random_strings(spark, alphabet, least_share):
    rng = random.Random(1)
    strings = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 64))) for _ in range(500)
    ]
    assert random_secret_detection_rate(spark, strings) >= least_share


def reference_bpe_tokens(text, ranks):
    """Tokenize with naive BPE: merge the lowest-rank adjacent pair until no pair is in the vocabulary."""
    tokens = [bytes([byte]) for byte in text.encode()]
    while candidates := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(tokens)) if a + b in ranks
    ]:
        i = min(candidates)[1]
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


def test_random_spans_match_reference_token_counts(spark):
    lines = read_vocabulary(TokenEfficiencyTest().vocabulary).splitlines()
    rng = random.Random(2)
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)
    }
    fragments = ["station", "Report", "ing", "_x", "zq", "X", "7", "Kw", "40", "j"]
    strings = [
        "q1" + "".join(rng.choices(fragments, k=rng.randint(5, 25))) for _ in range(600)
    ]
    expected, start = [], 2
    for text in strings:
        runs = re.findall("[A-Za-z]+|[0-9]+", text)
        n_chars = sum(map(len, runs))
        n_tokens = sum(len(reference_bpe_tokens(run, ranks)) for run in runs)
        expected += [("random", start, start + len(text))] * (
            20 <= n_chars < 1.9 * n_tokens
        )
        start += len(text) + 1
    [row] = find_secrets(
        spark.createDataFrame([(1, " ".join(["😀", *strings]))], DOCUMENT_SCHEMA)
    ).collect()
    assert row.spans == expected and 100 < len(expected) < 400


def test_digests_identifiers_and_words_are_not_flagged_as_random(spark):
    seeds = [bytes([i]) for i in range(30)]
    benign = [
        hashlib.new(name, seed).hexdigest()
        for seed in seeds
        for name in ("md5", "sha1", "sha256", "sha512")
    ]
    benign += [
        f"org/project/commit/{hashlib.sha1(seed).hexdigest().upper()}" for seed in seeds
    ]
    benign += [
        f"sha384-{base64.b64encode(hashlib.sha384(seed).digest()).decode()}"
        for seed in seeds
    ]
    benign += [f"job-{uuid.uuid5(uuid.NAMESPACE_URL, str(seed))}" for seed in seeds]
    benign += [
        "AbstractSingletonProxyFactoryBean",
        "DEFAULT_MAX_CONNECTIONS_PER_ROUTE",
        "usr/lib/x86_64-linux-gnu",
    ]
    benign += [
        "Donaudampfschifffahrtsgesellschaft",
        "lentokonesuihkuturbiinimoottori",
        "2024-01-15T10",
        "9" * 40,
    ]
    benign += ["01ARZ3NDEKTSV4RRFFQ69G5FAV", "-" * 80, "31415926535897932384626433"]
    assert random_secret_detection_rate(spark, benign) == 0


def test_random_span_has_correct_offsets_and_can_be_redacted(spark):
    key = "q7Zr0XvK2mWp9LtB4hYd8NcJ"
    rows = [
        (1, f"😀 {key} and token={'ab12' * 7}.x end"),
        (2, None),
        (3, "clean"),
        (4, key),
    ]
    scanned = find_secrets(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    redacted = scanned.select(
        "spans", redact(col("text"), col("spans"), "*").alias("text")
    ).collect()
    assert tuple(redacted[0].spans[0]) == ("random", 2, 26)
    assert [row.text for row in redacted] == [
        "😀 * and token=* end",
        None,
        "clean",
        "*",
    ]


def test_handles_empty_input_and_rejects_missing_vocabulary(spark):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert find_secrets(empty_df).isEmpty()
    with pytest.raises(InputError, match="No vocabulary"):
        find_secrets(empty_df, TokenEfficiencyTest(vocabulary="absent.tiktoken"))
