"""Amount, money, currency and DTHC parsing as Spark column expressions.

Sources write numbers in several locales. Four dialects are supported:

* ``sheet``   hand-kept rate sheets: spaces are not removed; a single comma or dot with
              one or two digits after it is a decimal mark, any other is a thousands mark.
* ``hapag``   grouped charge tables: spaces removed; a trailing ``,dd`` makes commas
              decimal; dots are thousands marks only before exactly three final digits.
* ``maersk``  itemized breakdowns: spaces removed; a trailing ``,dd`` or ``.dd`` is the
              decimal mark, other separators of that kind are thousands marks.
* ``cma``     rate rows: spaces and commas removed, dots kept.

With both ``.`` and ``,`` present the later one is the decimal mark (cma still only
deletes commas). The result must be an optional ``-``, digits and at most one ``.``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from freightlens.functions.text import utrim

MONEY = DecimalType(20, 6)
DIALECTS = ("sheet", "hapag", "maersk", "cma")

_PLAIN_NUMBER = r"^-?(\d+(\.\d*)?|\.\d+)$"


def _pick(dialect: str | Column, per_dialect: dict[str, Column]) -> Column:
    """The expression of ``dialect``: a fixed name, or a column naming the dialect per row."""
    if isinstance(dialect, str):
        if dialect not in DIALECTS:
            raise ValueError(f"unknown amount dialect {dialect!r}; expected one of {DIALECTS}")
        return per_dialect[dialect]
    out = F.lit(None)
    for name in DIALECTS:
        out = F.when(dialect == name, per_dialect[name]).otherwise(out)
    return out


def compact_text(c: Column, dialect: str | Column) -> Column:
    """Trimmed text; every dialect but ``sheet`` also drops inner (Unicode) whitespace."""
    squeezed = F.regexp_replace(c, r"(?U)\s", "")
    return _pick(dialect, {"sheet": utrim(c), "hapag": squeezed, "maersk": squeezed, "cma": squeezed})


# Characters handed to ``translate(t, chars, ".")``: the first becomes the decimal point and
# the others are deleted. NUL never occurs in amount text, so it stands for "nothing".
_KEEP = "\u0000"
_DROP_COMMAS = "\u0000,"
_DROP_DOTS = ",."


def _separator_chars(t: Column, dialect: str | Column) -> Column:
    """Which separators of compacted text ``t`` to rewrite, as ``translate`` characters.

    Keep the text, delete commas (dot is the decimal mark), or delete dots and turn the
    comma into the decimal point.
    """
    ends_comma_dd = t.rlike(r",\d{1,2}$")
    comma_decimal = _pick(
        dialect,
        {"sheet": t.rlike(r"^[^,]*,\d{1,2}$"), "hapag": ends_comma_dd, "maersk": ends_comma_dd, "cma": F.lit(False)},
    )
    dot_keep = _pick(
        dialect,
        {
            "sheet": t.rlike(r"^[^.]*\.\d{1,2}$"),
            "hapag": ~t.rlike(r"\.\d{3}$"),
            "maersk": t.rlike(r"\.\d{1,2}$"),
            "cma": F.lit(True),
        },
    )
    has_dot = t.contains(".")
    has_comma = t.contains(",")
    chars = (
        F.when(has_dot & has_comma, F.when(t.rlike(r"\.[^,]*$"), F.lit(_DROP_COMMAS)).otherwise(F.lit(_DROP_DOTS)))
        .when(has_comma, F.when(comma_decimal, F.lit(_DROP_DOTS)).otherwise(F.lit(_DROP_COMMAS)))
        .when(has_dot, F.when(dot_keep, F.lit(_KEEP)).otherwise(F.lit(_DROP_DOTS)))
        .otherwise(F.lit(_KEEP))
    )
    if isinstance(dialect, str):
        return F.lit(_DROP_COMMAS) if dialect == "cma" else chars
    return F.when(dialect == "cma", F.lit(_DROP_COMMAS)).otherwise(chars)


def rewrite_separators(t: Column, dialect: str | Column, chars: Column | None = None) -> Column:
    """Rewrite compacted text into plain ``-123.45`` form (no validation).

    The rules only decide which separator is the decimal mark, so the rewrite is one
    ``translate``.
    """
    return F.call_function("translate", t, _separator_chars(t, dialect) if chars is None else chars, F.lit("."))


def plain_to_money(s: Column) -> Column:
    """``decimal(20,6)`` of plain number text (optional '-', digits, at most one '.'), else NULL."""
    return F.regexp_extract(s, _PLAIN_NUMBER, 0).try_cast(MONEY)


def normalize_number_text(c: Column, dialect: str | Column) -> Column:
    """Rewrite amount text into plain ``-123.45`` form under ``dialect`` (no validation)."""
    return rewrite_separators(compact_text(c, dialect), dialect)


def parse_amount(c: Column, dialect: str | Column) -> Column:
    """Parse amount text into ``decimal(20,6)`` under ``dialect``; NULL when it is not a number.

    For one column of plain text this is a compact expression. Inside larger plans prefer
    ``with_amount``, which evaluates the intermediate text once per row.
    """
    return plain_to_money(normalize_number_text(c, dialect))


def with_amount(df: DataFrame, out: str, text: Column, dialect: str | Column) -> DataFrame:
    """Add ``out``: ``text`` parsed under ``dialect`` (a name, or a column of names per row).

    The compacted and rewritten texts are projected as their own columns, so each regular
    expression runs once per row and the generated code stays small.
    """
    t = f"_{out}_text"
    return (
        df.withColumn(t, compact_text(text, dialect))
        .withColumn(out, plain_to_money(rewrite_separators(F.col(t), dialect)))
        .drop(t)
    )


# The first number-like run of money text, with an adjacent minus: '-', U+2212 or U+2013.
_MONEY_RUN = r"([-\u2212\u2013]?\d[\d.,\s]*)"


def money_number_text(c: Column) -> Column:
    """The number-like run of money text with its sign as ``-``; ``''`` when there is none."""
    return F.translate(F.regexp_extract(c, _MONEY_RUN, 1), "\u2212\u2013", "--")


def with_money(df: DataFrame, currency_out: str, amount_out: str, text: Column) -> DataFrame:
    """Add the currency and amount of money text (see ``split_money_currency`` / ``split_money_amount``)."""
    run = f"_{amount_out}_run"
    return with_amount(
        df.withColumn(currency_out, split_money_currency(text)).withColumn(run, money_number_text(text)),
        amount_out,
        F.col(run),
        "maersk",
    ).drop(run)


def split_money_currency(c: Column) -> Column:
    """Currency of money text: three letters at the start followed by whitespace, else NULL."""
    cur = F.regexp_extract(F.upper(utrim(c)), r"(?U)^([A-Z]{3})\s", 1)
    return F.when(cur != "", cur)


def split_money_amount(c: Column) -> Column:
    """Amount of money text: the first number-like run, an adjacent minus sign kept, maersk dialect.

    U+2212 (minus sign) and U+2013 (en dash) count as a minus as well as ``-``.
    """
    return parse_amount(money_number_text(c), "maersk")


def currency_loose(c: Column) -> Column:
    """First run of three letters A-Z anywhere in the upper-cased text, else NULL."""
    cur = F.regexp_extract(F.upper(c), r"([A-Z]{3})", 1)
    return F.when(cur != "", cur)


def currency_strict(c: Column) -> Column:
    """First whole word of exactly three letters A-Z in the upper-cased text, else NULL."""
    cur = F.regexp_extract(F.upper(c), r"(?<!\p{L})([A-Z]{3})(?!\p{L})", 1)
    return F.when(cur != "", cur)


def decimal_text(amount: Column) -> Column:
    """Render a decimal with at most 6 decimals, without trailing zeros or a trailing dot."""
    s = amount.cast(MONEY).cast("string")
    s = F.regexp_replace(s, r"(\.\d*?)0+$", "$1")
    return F.regexp_replace(s, r"\.$", "")


def render_dthc(amount: Column, currency: Column) -> Column:
    """``'<amount> <CUR>'``; NULL when either part is missing."""
    return F.when(
        amount.isNotNull() & currency.isNotNull(),
        F.concat(decimal_text(amount), F.lit(" "), currency),
    )


def clean_dthc(c: Column) -> Column:
    """Normalize free-text DTHC such as ``'$ 1.234,50 usd'`` to ``'1234.5 USD'``.

    The amount is the first run of digits with '.' or ',' inside, in the sheet dialect;
    the currency is the first three-letter word. NULL when either is missing.
    """
    run = F.regexp_extract(c, r"(\d+(?:[.,]\d+)*)", 1)
    amount = F.when(run != "", parse_amount(run, "sheet"))
    return render_dthc(amount, currency_strict(c))
