"""Text helpers that follow the service's own string rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's String.trim strips every character up to and including U+0020 (spaces, tabs,
# newlines and other control characters), which Spark's trim does not.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def java_trim(text: str) -> str:
    """Strip leading and trailing characters up to U+0020 from a Python string."""
    start, end = 0, len(text)
    while start < end and text[start] <= " ":
        start += 1
    while end > start and text[end - 1] <= " ":
        end -= 1
    return text[start:end]


def java_trim_col(c: Column) -> Column:
    """Strip leading and trailing characters up to U+0020 from a string column."""
    return F.regexp_replace(c, _EDGE_CONTROL, "")


def like_pattern_contains(c: Column, pattern: str) -> Column:
    """True when the LIKE pattern occurs anywhere in ``c``.

    ``%`` and ``_`` are wildcards; a backslash stands for itself.
    """
    escaped = pattern.replace("\\", "\\\\")
    return c.like(f"%{escaped}%")
