"""Detect credentials in text using regex patterns and token efficiency.

A byte-pair encoding (BPE) vocabulary contains common subwords, so words and names encode to few tokens.
Random strings lack those subwords and need about one token for every one or two characters.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    greatest,
    lit,
    struct,
    substr,
    substring,
    when,
)

from matchspark.llm.sharing import share
from matchspark.llm.vocabularies import read_vocabulary

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

# One entry per kind in PATTERN_KINDS: (regex, capture group of the secret, minimum secret length).
_PATTERNS = (
    (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    (r"AKIA[A-Z0-9]{16,}", 0, 20),
    (r"[0-9a-f]{24,}", 0, 24),
)

# Known false positives: strings that tokenize inefficiently but are not secrets.
_ALLOWLIST_PATTERN = "|".join(
    [
        r"(?i:(0x)?([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}))",  # digests
        r"(?i:md5|sha-?(1|224|256|384|512))-[A-Za-z0-9+/]+",  # digests with an algorithm prefix
        r"(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})",  # UUIDs
        r"[0-7][0-9A-HJKMNP-TV-Z]{25}",  # ULIDs
        r"[A-Z]{2}[0-9]{13,32}",  # bank account numbers
        r"[0-9]+(T[0-9]+Z?)?",  # numbers and date/time components
    ]
)
_DELIMITED_ALLOWLIST_PATTERN = (
    rf"(?<![A-Za-z0-9])(?:{_ALLOWLIST_PATTERN})(?![A-Za-z0-9])"
)

# Pre-tokenization regex that the rank files assume is applied before BPE merges.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in input length, so long strings are tokenized in chunks of this size.
_PART_CHARS = 512

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


@dataclass(frozen=True)
class TokenEfficiencyTest:
    """Classifies a string as random based on its characters-per-token ratio.

    Attributes:
        vocabulary: Path to a tiktoken rank file, or its name in ``TOKENIZER_DIR``.
        min_chars: Minimum number of alphanumeric characters, excluding allowlisted digests and identifiers.
        max_chars_per_token: Strings below this ratio are classified as random. Random base64 scores about 1.4,
            random hexadecimal 1.7 and source code identifiers 3 to 5.
    """

    vocabulary: str = "byte_bpe_50k.tiktoken"
    min_chars: int = 20
    max_chars_per_token: float = 1.9

    @property
    def candidate(self) -> str:
        """Regex for candidate strings: long runs of standard or URL-safe base64 characters, without padding."""
        return rf"[A-Za-z0-9+/_-]{{{self.min_chars},}}"

    def is_random(
        self, candidate: str, get_encoding: Callable[[], tiktoken.Encoding]
    ) -> bool:
        """Return whether the candidate tokenizes inefficiently after removing allowlisted substrings and separators."""
        chunks = re.findall(
            rf"[A-Za-z0-9]{{1,{_PART_CHARS}}}",
            re.sub(_DELIMITED_ALLOWLIST_PATTERN, "", candidate),
        )
        char_count = sum(map(len, chunks))
        if char_count < self.min_chars or _looks_like_identifier(chunks):
            return False
        return char_count < self.max_chars_per_token * sum(
            len(get_encoding().encode_ordinary(chunk)) for chunk in chunks
        )


def find_secrets(
    docs_df: DataFrame,
    efficiency_test: TokenEfficiencyTest = TokenEfficiencyTest(),
    whole_matches: bool = False,
) -> DataFrame:
    """Scan the full text of each document for secrets, without a shuffle.

    Detects four kinds of span: ``assign``, a value assigned to a password, secret, token or API key;
    ``access``, a cloud access key; ``hex``, a long hexadecimal string; and ``random``, a string that fails
    the token efficiency test. Spans of the same kind never overlap. With ``whole_matches``, an ``assign``
    span starts at the key name instead of the value.

    Null or empty text has no spans. Rows are scanned independently, so null and duplicate ids pass through.
    Text length is unlimited, other columns are ignored, and empty input produces empty output.

    Returns:
        ``doc_id``, ``text`` and ``spans``. Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code
        points. Spans are sorted by start, then by kind in the order listed above.
    """
    vocab_broadcast = share(
        docs_df.sparkSession, read_vocabulary(efficiency_test.vocabulary)
    )
    prefilter_pattern = "|".join(
        [*(pattern for pattern, _, _ in _PATTERNS), efficiency_test.candidate]
    )

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_encoding = cache(lambda: _load_encoding(vocab_broadcast.value))
        for batch in batches:
            # Prefilter with a single Arrow regex pass so most texts are never converted to Python strings.
            match_flags = pc.match_substring_regex(
                batch["text"], prefilter_pattern
            ).to_pylist()
            spans = [
                (
                    _find_secret_spans(
                        text.as_py(), efficiency_test, get_encoding, whole_matches
                    )
                    if has_match
                    else []
                )
                for text, has_match in zip(batch["text"], match_flags)
            ]
            yield batch.append_column("spans", pa.array(spans, _SPANS_TYPE))

    texts_df = docs_df.select(col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        scan_batches,
        "doc_id long, text string, spans array<struct<kind: string, start: int, end: int>>",
    )


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace each group of overlapping spans in the text with a single mask."""

    def mask_span(acc: Column, span: Column) -> Column:
        with_mask = concat(
            acc.done, substring(text, acc.at + 1, span.start - acc.at), lit(mask)
        )
        redacted = when(span.start >= acc.at, with_mask).otherwise(acc.done)
        return struct(redacted.alias("done"), greatest(acc.at, span.end).alias("at"))

    initial_state = struct(lit("").alias("done"), lit(0).alias("at"))
    return aggregate(
        spans,
        initial_state,
        mask_span,
        lambda acc: concat(acc.done, substr(text, acc.at + 1)),
    )


def _find_secret_spans(
    text: str,
    efficiency_test: TokenEfficiencyTest,
    get_encoding: Callable[[], tiktoken.Encoding],
    whole_matches: bool,
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_chars) in zip(PATTERN_KINDS, _PATTERNS)
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_chars
    ]
    candidates = re.finditer(efficiency_test.candidate, text)
    spans += [
        (RANDOM_KIND, *match.span())
        for match in candidates
        if efficiency_test.is_random(match[0], get_encoding)
    ]
    return sorted(spans, key=lambda span: span[1])


def _looks_like_identifier(chunks: list[str]) -> bool:
    """Return whether the chunks are pronounceable words, as in an identifier from an out-of-vocabulary language."""
    letters = "".join(chunks).lower()
    has_word_casing = all(
        re.fullmatch(r"[A-Z]+|[a-z]*([A-Z][a-z]{2,})*", chunk) for chunk in chunks
    )
    return has_word_casing and 3 * sum(map(letters.count, "aeiouy")) >= len(letters)


def _load_encoding(rank_file_text: str) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, rank_file_text.splitlines())
    }
    return tiktoken.Encoding(
        "secret-scan",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
