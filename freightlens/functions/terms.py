"""Route ids, flags, transit time and free time as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from freightlens.functions.amounts import MONEY, decimal_text
from freightlens.functions.text import blank_to_null, collapse_spaces, utrim

_NUMBER_WITH_MARK = r"^-?\d+([.,]\d+)?$"


def clean_route_id(c: Column, source_type: DataType | None = None) -> Column:
    """Route id as join text.

    Text ids are trimmed only (``'12.0'`` stays ``'12.0'``); blank is NULL. Numeric ids
    from typed sources that are whole print without a fraction (12.0 as ``'12'``).
    """
    if isinstance(source_type, NumericType):
        d = c.cast("double")
        return F.when(d == F.floor(d), d.cast("long").cast("string")).otherwise(c.cast("string"))
    return blank_to_null(c.cast("string"))


def import_flag(c: Column) -> Column:
    """Import flag: the text as a number, truncated and clipped to 0..1; invalid is 0; true when 1."""
    t = utrim(c)
    num = F.when(t.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"), t.try_cast("double"))
    return F.coalesce(num >= 1, F.lit(False))


def filled_flag(c: Column) -> Column:
    """Flag that is true for any non-blank cell, whatever it says (``'0'`` and ``'no'`` too)."""
    return F.coalesce(utrim(c) != "", F.lit(False))


def plain_number(c: Column) -> Column:
    """A plain number (``-12``, ``1.5``) as ``decimal(20,6)``; NULL otherwise."""
    t = utrim(c)
    return F.when(t.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"), t.try_cast(MONEY))


def clean_free_time(c: Column) -> Column:
    """Free time: numbers without trailing zeros (``'14.0'`` to ``'14'``, ``'7,5'`` to ``'7.5'``), other text trimmed."""
    t = blank_to_null(c)
    num = F.translate(t, ",", ".").try_cast(MONEY)
    return F.when(t.rlike(_NUMBER_WITH_MARK) & num.isNotNull(), decimal_text(num)).otherwise(t)


def format_transit_time(c: Column) -> Column:
    """Client transit time: a number becomes ``'<n> days'``; other text has whitespace collapsed.

    Whole numbers print without a fraction; others with at most 6 significant digits.
    """
    t = blank_to_null(c)
    x = F.translate(t, ",", ".").try_cast("double")
    whole = x == F.floor(x)
    sig6 = F.regexp_replace(
        F.regexp_replace(F.format_string("%.6g", x), r"(\.\d*?)0+$", "$1"), r"\.$", ""
    )
    n = F.when(whole, x.cast("long").cast("string")).otherwise(sig6)
    return F.when(t.rlike(_NUMBER_WITH_MARK) & x.isNotNull(), F.concat(n, F.lit(" days"))).otherwise(
        collapse_spaces(t)
    )
