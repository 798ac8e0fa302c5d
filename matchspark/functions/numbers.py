"""Numeric parsing and validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when

from matchspark.functions.text import is_full_match


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinite values. Spark orders NaN above infinity, so one comparison covers both."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null, the only missing value used downstream of ingestion."""
    return when(is_finite(value), value)


def parse_count(text: Column) -> Column:
    """Parse a count such as ``2``, or ``2.0`` as spreadsheets export it. Return null for any other input."""
    return when(
        is_full_match(text, r"[0-9]{1,9}(\.0)?"),
        text.try_cast("double").try_cast("int"),
    )


def parse_decimal(text: Column) -> Column:
    """Parse an unsigned number such as ``1245.97``. Return null for any other input."""
    return when(is_full_match(text, r"[0-9]+(\.[0-9]+)?"), text.try_cast("double"))


def array_literal(values: Iterable[float], element_type: str = "double") -> Column:
    """Build a numeric array literal, avoiding the per-element JVM calls that ``lit`` would make."""
    return expr(
        f"CAST(split('{' '.join(map(repr, values))}', ' ') AS ARRAY<{element_type}>)"
    )


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
