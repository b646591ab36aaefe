from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from freightlens.functions import amounts as A
from freightlens.functions import terms as T
from freightlens.functions import text as X


def _eval(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


AMOUNT_CASES = [
    # text, sheet, hapag, maersk, cma
    ("1,234.56", "1234.56", "1234.56", "1234.56", "1234.56"),
    ("1.234,50", "1234.5", "1234.5", "1234.5", "1.2345"),
    ("12,5", "12.5", "12.5", "12.5", "125"),
    ("1.837", "1837", "1837", "1837", "1.837"),
    ("1.2345", "12345", "1.2345", "12345", "1.2345"),
    ("1,234,56", "123456", None, None, "123456"),
    ("0.125", "125", "125", "125", "0.125"),
    ("26 000", None, "26000", "26000", "26000"),
    ("  ", None, None, None, None),
    ("abc", None, None, None, None),
    ("-50", "-50", "-50", "-50", "-50"),
]


@pytest.mark.parametrize("idx,dialect", [(1, "sheet"), (2, "hapag"), (3, "maersk"), (4, "cma")])
def test_amount_dialects(spark, idx, dialect):
    got = _eval(spark, [c[0] for c in AMOUNT_CASES], lambda c: A.parse_amount(c, dialect))
    want = [Decimal(c[idx]) if c[idx] is not None else None for c in AMOUNT_CASES]
    assert got == want


def test_unknown_dialect_fails():
    with pytest.raises(ValueError):
        A.parse_amount(F.col("x"), "excel")


def test_split_money(spark):
    vals = ["USD 1,200.00", "1,200.00 USD", "EUR −50,00", "COP 400.000", "n/a", "USD"]
    cur = _eval(spark, vals, A.split_money_currency)
    amt = _eval(spark, vals, A.split_money_amount)
    assert cur == ["USD", None, "EUR", "COP", None, None]
    assert amt == [Decimal("1200"), Decimal("1200"), Decimal("-50"), Decimal("400000"), None, None]


def test_currencies(spark):
    vals = ["usd", " eur ", "R$", "US Dollar", "xUSDx", "THC 150 USD"]
    assert _eval(spark, vals, A.currency_loose) == ["USD", "EUR", None, "DOL", "XUS", "THC"]
    assert _eval(spark, vals, A.currency_strict) == ["USD", "EUR", None, None, None, "THC"]


def test_clean_dthc(spark):
    vals = ["$ 1.234,50 usd", "THC 150 USD", "150", "R$ 900", "EUR 180", "incluso", "150 USD"]
    assert _eval(spark, vals, A.clean_dthc) == [
        "1234.5 USD", "150 THC", None, None, "180 EUR", None, "150 USD"
    ]


def test_free_time(spark):
    vals = ["14.0", "7,5", "21.0", "on request", "  ", " 10 days "]
    assert _eval(spark, vals, T.clean_free_time) == ["14", "7.5", "21", "on request", None, "10 days"]


def test_transit_time(spark):
    vals = ["26.0", "26,5", "25-30", "22  days", "  ", "12.3456789", "30"]
    assert _eval(spark, vals, T.format_transit_time) == [
        "26 days", "26.5 days", "25-30", "22 days", None, "12.3457 days", "30 days"
    ]


def test_route_flags(spark):
    vals = ["1", "0", "1.0", "2", "0.9", "yes", "", None]
    assert _eval(spark, vals, T.import_flag) == [True, False, True, True, False, False, False, False]
    assert _eval(spark, vals, T.filled_flag) == [True, True, True, True, True, True, False, False]


def test_route_ids(spark):
    assert _eval(spark, ["12.0", " 12 ", "  ", None, "A-7"], T.clean_route_id) == [
        "12.0", "12", None, None, "A-7"
    ]
    df = spark.createDataFrame([(12.0,), (12.5,)], "v double")
    got = [r[0] for r in df.select(T.clean_route_id(F.col("v"), df.schema["v"].dataType)).collect()]
    assert got == ["12", "12.5"]


def test_clean_message(spark):
    vals = [
        "timeout at https://example.test/a?b=1 | retry url=abc ",
        "- line one\n\nline two -",
        "|||",
        "URL = x see HTTP://X.TEST/y",
        "curl=1 url= end",
    ]
    assert _eval(spark, vals, X.clean_message) == ["timeout at | retry", "line one line two", "", "URL = x see", "curl=1 end"]


def test_utrim_unicode(spark):
    assert _eval(spark, ["  Santos  ", "x"], X.utrim) == ["Santos", "x"]
