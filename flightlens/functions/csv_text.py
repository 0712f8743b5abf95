"""Column expressions for parsing CSV lines and validating headers.

Fields are comma-delimited. Double-quoted fields may contain commas, and embedded quotes are escaped
by doubling them.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one field and its trailing comma; the capture group excludes enclosing quotes. Possessive
# quantifiers allow fields of any length to be matched without recursion.
FIELD_PATTERN = r'"?((?<=")(?:[^"]++|"")*+(?=",)|[^,]*+)"?,'


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes. Embedded quotes remain escaped."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1)


def parse_field_values(line: Column) -> Column:
    """Parse a line into unescaped field values, converting empty fields to null."""
    return F.transform(
        split_fields(line), lambda field: F.when(field != "", _unescape_quotes(field))
    )


def parse_header_names(header: Column) -> Column:
    """Parse a header into trimmed column names, returning an empty array for a null header."""
    names = F.transform(
        split_fields(header), lambda name: F.trim(_unescape_quotes(name))
    )
    return F.coalesce(names, F.array())


def parse_column_keys(header: Column) -> Column:
    """Parse a header into lowercase column names for case-insensitive matching."""
    # Avoid lower() for ASCII headers: its first use in each JVM takes seconds to load Unicode tables.
    is_ascii = F.length(header) == F.octet_length(header)
    ascii_lower = F.translate(header, string.ascii_uppercase, string.ascii_lowercase)
    return parse_header_names(F.when(is_ascii, ascii_lower).otherwise(F.lower(header)))


def column_name_array(names: Sequence[str]) -> Column:
    """Build a constant array of column names."""
    return F.split(F.lit("\n".join(names)), "\n")


def find_missing_columns(header_keys: Column, required_cols: Sequence[str]) -> Column:
    """Return the required columns missing from the header, in ``required_cols`` order."""
    return F.array_except(column_name_array(required_cols), header_keys)


def find_duplicate_columns(header_keys: Column, required_cols: Sequence[str]) -> Column:
    """Return the required columns duplicated in the header, in ``required_cols`` order."""
    return F.filter(
        column_name_array(required_cols),
        lambda name: count_occurrences(header_keys, name) > 1,
    )


def has_each_column_once(header_keys: Column, required_cols: Sequence[str]) -> Column:
    """Check that the header contains every required column exactly once."""
    matched_keys = F.filter(
        header_keys, lambda key: F.array_contains(column_name_array(required_cols), key)
    )
    return F.sort_array(matched_keys) == F.sort_array(column_name_array(required_cols))


def count_occurrences(header_keys: Column, name: Column) -> Column:
    """Count the occurrences of a column name in the header."""
    return F.size(header_keys) - F.size(F.array_remove(header_keys, name))


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def _unescape_quotes(field: Column) -> Column:
    return F.replace(field, F.lit('""'), F.lit('"'))
