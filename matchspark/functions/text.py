"""String cleaning and name normalization."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
)

# The Unicode White_Space characters and the separators U+001C to U+001F. Java's \s is ASCII only.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1C-\x1F]"


def remove_whitespace(text: Column | str) -> Column:
    """Remove all whitespace, including internal, so that names match across sources with different spacing."""
    return regexp_replace(text, WHITESPACE_PATTERN, "")


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_replace(text, rf"\A{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+\z", "")


def normalize_name_words(name: Column | str) -> Column:
    """Tokenize a name into case-folded words, removing accents, punctuation and invisible characters."""

    @pandas_udf("string")
    def normalize_unicode(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKD").str.casefold()

    normalized = regexp_replace(normalize_unicode(name), r"[\p{M}\p{Cf}]", "")
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def format_percent(pct: Column | str) -> Column:
    """Format a percentage with two decimal places, such as ``41.25%``."""
    return format_string("%.2f%%", pct)


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches ``pattern``. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def column_named(name: str) -> Column:
    """Reference a column by its exact name, quoting it because CSV headers may contain dots or spaces."""
    return col("`" + name.replace("`", "``") + "`")
