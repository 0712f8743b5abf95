"""File path parsing and glob matching.

In a glob pattern, ``*`` matches any characters within a path segment, ``?`` matches one such
character and ``**`` matches across directories. Everything else, including brackets, is literal.
Matching is case-sensitive.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_WILDCARDS = {"**/": "(?:.*/)?", "**": ".*", "*": "[^/]*", "?": "[^/]"}


def has_wildcard(pattern: str) -> bool:
    return "*" in pattern or "?" in pattern


def glob_to_regex(pattern: str) -> str:
    """Convert a glob pattern to a full-path regex that is valid in both Python and Java."""
    tokens = re.split(r"(\*\*/|\*\*|\*|\?)", pattern)
    body = "".join(_WILDCARDS.get(token, re.escape(token)) for token in tokens)
    return rf"(?s)\A{body}(?!.)"


def matches_pattern(path_col: str, pattern: str) -> Column:
    """Return whether the full path in ``path_col`` matches the glob pattern."""
    return F.col(path_col).rlike(glob_to_regex(pattern))


def base_name(path_col: str) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path_col, "/", -1)


def file_name(path_col: str) -> Column:
    """Return the base name up to its first dot."""
    return F.substring_index(base_name(path_col), ".", 1)


def extension(path_col: str) -> Column:
    """Return the part of the base name after the last dot, or null if there is no dot."""
    name = base_name(path_col)
    return F.when(name.contains("."), F.substring_index(name, ".", -1))
