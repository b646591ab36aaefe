"""Whitespace, blank and message helpers as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with UNICODE_CHARACTER_CLASS, so \s also covers no-break and other Unicode spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def utrim(c: Column) -> Column:
    """Trim Unicode whitespace from both ends (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank_to_null(c: Column) -> Column:
    """Trimmed text, NULL when the text is NULL or only whitespace."""
    t = utrim(c)
    return F.when(t != "", t)


def is_blank(c: Column) -> Column:
    """True when the value is NULL or only whitespace."""
    return F.coalesce(utrim(c) == "", F.lit(True))


def collapse_spaces(c: Column) -> Column:
    """Collapse each run of whitespace (line breaks included) to one space."""
    return F.regexp_replace(c, r"(?U)\s+", " ")


def clean_message(c: Column) -> Column:
    """One line of plain words: links and ``url=`` values are cut up to the next whitespace."""
    words = collapse_spaces(F.regexp_replace(c, r"(?iU)(?:https?://|\burl=)\S*", ""))
    return F.btrim(words, F.lit(" |-"))


def contains_word(c: Column, word: str) -> Column:
    """Case-insensitive term match: ``word`` bounded by non-alphanumerics or the ends."""
    return c.rlike(r"(?i)(?<![\p{L}\p{N}])" + _quote(word) + r"(?![\p{L}\p{N}])")


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in text)
