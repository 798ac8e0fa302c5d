"""Synthetic text generators and DataFrame helpers for the corpus tests."""

import random
import re
from collections import Counter

DOCUMENT_SCHEMA = "doc_id long, text string"

_SYLLABLES = ["ka", "lo", "mi", "ter", "sun", "é", "ba", "ñu", "ri", "des", "on", "vel"]


def prose(seed, words):
    """Generate synthetic sentences. Texts from different seeds almost never share a word 5-gram."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    ]
    return " ".join(
        word.capitalize() if i % 9 == 0 else word + "." * (i % 9 == 8)
        for i, word in enumerate(tokens)
    )


def junk(seed, words):
    """Generate deliberately corrupted text in one of four synthetic styles, selected by the seed."""
    tokens = prose(seed, words).split()
    styles = [
        " ".join(f"{word.upper()}!!" for word in tokens),
        " ".join(f"{word}###" for word in tokens),
        " | ".join(tokens),
        " ".join(word for word in tokens[:3] for _ in range(words // 3)),
    ]
    return styles[seed % len(styles)]


def as_gibberish(text):
    """Corrupt the text by replacing every letter with a random consonant of the same case."""
    rng = random.Random(text)
    consonants = "bcdfghjklmnpqrstvwxz"
    return re.sub(
        r"[^\W\d_]",
        lambda match: rng.choice(
            consonants.upper() if match[0].isupper() else consonants
        ),
        text,
    )


def replace_random_words(text, seed, num_edits):
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def make_shingles(words, width):
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def with_conflicting_columns(df, *names):
    """Add string columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'clash' AS {name}" for name in names))


def rows_of(df):
    """Collect the rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
