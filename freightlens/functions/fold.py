"""Repair of double-encoded text and folding of names for matching.

Spark has no NFKD normalization or cp1252 codec, so the two steps run as one Arrow-batched
``pandas_udf``; callers apply it to the rows that hold non-ASCII characters only, and
pure ASCII text is folded with built-in expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

from freightlens.functions.text import collapse_spaces, utrim

# Characters that betray UTF-8 text decoded as cp1252 or latin-1.
SUSPECT_CHARACTERS = "ÃÂâÐð"


def _suspects(text: str) -> int:
    return sum(text.count(ch) for ch in SUSPECT_CHARACTERS)


def repair_text(text: str) -> str:
    """The text re-read as UTF-8 from its cp1252 (else latin-1) bytes, when that lowers the suspect count."""
    for codec in ("cp1252", "latin-1"):
        try:
            raw = text.encode(codec)
        except UnicodeEncodeError:
            continue
        try:
            fixed = raw.decode("utf-8")
        except UnicodeDecodeError:
            return text
        return fixed if _suspects(fixed) < _suspects(text) else text
    return text


def fold_text(text: str) -> str:
    """NFKD, combining marks removed, non-ASCII dropped, lower case, whitespace runs as one space, trimmed."""
    decomposed = unicodedata.normalize("NFKD", text)
    ascii_text = "".join(ch for ch in decomposed if not unicodedata.combining(ch)).encode("ascii", "ignore").decode()
    return " ".join(ascii_text.lower().split())


_REPAIRED_FOLDED = StructType([StructField("repaired", StringType()), StructField("folded", StringType())])


@pandas_udf(_REPAIRED_FOLDED)
def _repair_and_fold(texts: pd.Series) -> pd.DataFrame:
    repaired = [None if t is None else repair_text(t) for t in texts]
    folded = [None if t is None else fold_text(t) for t in repaired]
    return pd.DataFrame({"repaired": repaired, "folded": folded})


def is_ascii(c: Column) -> Column:
    return ~c.rlike(r"[^\x00-\x7F]")


def repaired_and_folded(c: Column) -> Column:
    """Struct (repaired, folded) of text; Python sees only text with non-ASCII characters."""
    ascii_fold = utrim(collapse_spaces(F.lower(c)))
    # Spark calls a Python function for every row, whatever the condition around it, so ASCII text goes in as NULL.
    other = F.when(~is_ascii(c), c)
    return F.when(
        is_ascii(c), F.struct(c.alias("repaired"), ascii_fold.alias("folded"))
    ).otherwise(_repair_and_fold(other))
