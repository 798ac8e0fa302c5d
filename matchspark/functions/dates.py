"""Date parsing for strings in mixed formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    replace,
    substring_index,
    trunc,
    unix_seconds,
    when,
)

from matchspark.functions.text import is_full_match, remove_whitespace

_YEAR_PATTERN = "((?!0000)[0-9]{4})"
_ISO_PATTERN = _YEAR_PATTERN + "-([0-9]{2})-([0-9]{2})"
_MONTH_FIRST_PATTERN = "(0?[1-9]|1[0-2])/([0-9]{1,2})/" + _YEAR_PATTERN
_DAY_FIRST_PATTERN = "([0-9]{2})/([0-9]{1,2})/" + _YEAR_PATTERN

# Capture groups in unmatched alternatives are empty, so one replacement handles all three formats.
_MIXED_DATE_PATTERN = (
    rf"(?s)\A(?:{_ISO_PATTERN}|{_MONTH_FIRST_PATTERN}|{_DAY_FIRST_PATTERN}|.*)\z"
)
_ISO_REPLACEMENT = "$1$6$9-$2$4$8-$3$5$7"

_SECONDS_PER_DAY = 86_400


def parse_iso_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date. Return null for any other input."""
    return when(is_full_match(text, _ISO_PATTERN), text.try_cast("date"))


def parse_mixed_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, month/day/year or day/month/year, in that order. Return null for any other input.

    The format is detected by regex, because trying each parser in turn throws an exception on
    every failed attempt. Day-first applies only when the first number cannot be a month.
    """
    return regexp_replace(text, _MIXED_DATE_PATTERN, _ISO_REPLACEMENT).try_cast("date")


def parse_date_ignoring_whitespace(text: Column) -> Column:
    """Parse like :func:`parse_mixed_date`, ignoring whitespace. ISO and month-first dates skip the regex rewrite."""
    year = substring_index(text, "/", -1)
    month_and_day = substring_index(text, "/", 2)
    year_first = concat_ws("-", year, replace(month_and_day, lit("/"), lit("-")))
    return (
        when(is_full_match(text, _ISO_PATTERN), text.try_cast("date"))
        .when(is_full_match(text, _MONTH_FIRST_PATTERN), year_first.try_cast("date"))
        .otherwise(parse_mixed_date(remove_whitespace(text)))
    )


def detect_date_format(text: Column, parsed: Column) -> Column:
    """Return the name of the format that :func:`parse_mixed_date` used to parse ``text`` into ``parsed``."""
    return (
        when(parsed.isNull(), "unreadable")
        .when(text.contains("-"), "iso")
        .when(is_full_match(text, _MONTH_FIRST_PATTERN), "month_first")
        .otherwise("day_first")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its UTC month, regardless of the session time zone."""
    epoch_day = floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    return trunc(date_from_unix_date(epoch_day), "month")
