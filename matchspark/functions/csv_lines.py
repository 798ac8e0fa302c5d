"""Column expressions for parsing a single CSV line.

``from_csv`` pads short lines and accepts unclosed quotes. Ingestion needs to detect these malformed
lines, and to select fields by an index that varies between files.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Field values treated as null.
MISSING_MARKERS = ("", "NA")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if a quoted field is not closed properly."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        array_join(fields, ",") == line, fields
    )


def unquote(field: Column) -> Column:
    """Strip a field's surrounding quotes and unescape doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def get_field(fields: Column, index: Column | int) -> Column:
    """Return the unquoted field at a zero-based index, or null if it is absent or a missing-value marker."""
    text = unquote(get(fields, index))
    return when(~text.isin(*MISSING_MARKERS), text)
