"""Charge ledger, daily exchange rates and charge trends on made-up rows."""

import os
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from freightlens.functions.clock import SAO_PAULO
from freightlens.operators import fx, ledger, queue
from freightlens.plans import backfill
from freightlens.sources.tables import Tables

LINES = "capture_id long, line_no int, charge_group string, charge_name string, size string, currency string, amount string"


def test_ledger_shows_both_currencies(spark):
    day = datetime(2026, 2, 3, 10)
    captures = spark.createDataFrame(
        [(1, "hapag", "A-B", day), (2, "maersk", "C|D", day), (3, "cma", None, day + timedelta(days=1))],
        "capture_id long, carrier string, lane_key string, captured_at timestamp_ntz",
    )
    lines = [
        (1, 1, "g", "Ocean", "20STD", " eur ", "1.234,50"), (1, 1, "g", "Ocean", "20STD", " eur ", "1.234,50"),
        (1, 2, "g", "Fuel", "20STD", "USD", "10,05"), (1, 3, "g", "Seal", "20STD", None, "7"), (1, 4, "g", "Tax", "20STD", "EUR", None),
        (2, 1, "Charges", "Haulage", "20DRY", "COP", "400,000.00"), (2, 2, "Charges", "Basic", "20DRY", "USD", "EUR 10.00"),
        (3, 1, None, "Rate", "20ST", "EUR", "100"), (9, 1, None, "Unknown capture", "20ST", "USD", "1"),
    ]
    rates = spark.createDataFrame([(date(2026, 2, 3), "EUR", 0.9), (date(2026, 2, 3), "USD", 1.0)], "day date, currency string, rate double")
    found = ledger.charge_ledger(captures, spark.createDataFrame(lines, LINES), rates).collect()
    assert {(r.capture_id, r.line_no): (r.original_currency, r.rate, r.amount_usd) for r in found} == {
        (1, 1): ("EUR", 0.9, 1371.67), (1, 2): ("USD", 1.0, 10.05), (1, 3): (None, None, None), (1, 4): ("EUR", 0.9, None),
        (2, 1): ("COP", 4000.0, 100.0), (2, 2): ("EUR", 0.9, 10 / 0.9), (3, 1): ("EUR", None, None),
    }
    assert len(found) == 7


def test_medians_of_a_common_charge_equal_plain_ones(spark):
    rng = random.Random(1)
    rows = [("a", "Fuel", "20", date(2026, 1, 5) + timedelta(days=rng.randrange(40)), rng.choice([1.5, 2.0, 7.25, None])) for _ in range(900)]
    rows = [row for row in rows if row[3].isocalendar().week != 4]
    rows += [("a", "Seal", "20", date(2026, 1, 7), 0.0), ("a", "Seal", "20", date(2026, 1, 20), 3.0), (None, "x", None, date(2026, 1, 11), 1.0)]
    weeks = {}
    for *charge, day, amount in rows:
        if amount is not None:
            weeks.setdefault(tuple(charge), {}).setdefault(day - timedelta(days=day.weekday()), []).append(amount)
    expected = {}
    for charge, found in weeks.items():
        before = None
        for week in sorted(found):
            now = median(found[week])
            expected[(*charge, week)] = (len(found[week]), now, before, 100 * (now - before) / before if before else None)
            before = now
    table = spark.createDataFrame(rows, "carrier string, charge_name string, size string, day date, amount_usd double")
    found = {tuple(r[:4]): tuple(r[4:]) for r in ledger.surcharge_trends(table).collect()}
    assert found.keys() == expected.keys()
    assert all(found[key] == pytest.approx(expected[key]) for key in expected)


def test_daily_rates_equal_those_loaded_each_morning(spark, small_dir):
    payloads = Tables(spark, small_dir).fx_payloads
    first, last = date(2026, 1, 3), date(2026, 4, 6)
    daily = backfill.daily_fx_rates(payloads, backfill.period_days(spark, first, last)).collect()
    for day in (first, date(2026, 1, 20), date(2026, 2, 11), date(2026, 3, 29), last):
        before = datetime(day.year, day.month, day.day, 4, tzinfo=SAO_PAULO) - timedelta(microseconds=1)
        try:
            expected = {(r.currency, r.rate, r.provider) for r in fx.load_fx_rates(payloads, before).collect()}
        except fx.NoUsableFxProvider:
            expected = set()
        assert {(r.currency, r.rate, r.provider) for r in daily if r.day == day} == expected


def test_no_usable_provider_fails(spark, small_dir):
    with pytest.raises(fx.NoUsableFxProvider):
        fx.load_fx_rates(Tables(spark, small_dir).fx_payloads.limit(0), datetime(2026, 2, 1))


def test_conversion_depends_on_currency_alone(spark):
    rates = spark.createDataFrame([("EUR", 0.5)], "currency string, rate double")
    lines = spark.createDataFrame([(None, "EUR", "x"), (Decimal(3), "EUR", "x")], "amount decimal(20,6), currency string, charge_name string")
    for convert in (fx.convert_base, fx.convert_direct):
        found = {(r.amount and float(r.amount), r.currency, r.converted) for r in convert(lines, rates).collect()}
        assert found == {(None, "USD", True), (6.0, "USD", True)}


def test_freshness_counts_each_lane_once(spark):
    as_of = datetime(2026, 3, 10, 12)
    rows = [("A", 48, "success"), ("A", 1, "error"), ("B", 49, " OK"), ("C", 5, "no_quote"), ("D", 1, "ok"), ("E", -1, "ok"), (" ", 1, "ok")]
    captures = [("hapag", lane, lane, "X", as_of - timedelta(hours=age), status) for lane, age, status in rows]
    sheet = [("hapag", route, lane, "X", i) for i, (route, lane) in enumerate([("1", "A"), ("2", "A"), ("3", "B"), ("4", "C"), ("5", "E")])]
    found = queue.lane_freshness(
        spark.createDataFrame(captures, "carrier string, lane_key string, origin string, destination string, captured_at timestamp_ntz, status string"),
        spark.createDataFrame(sheet, "carrier string, route_id string, origin string, destination string, row_no long"), as_of,
    ).collect()
    assert [tuple(r) for r in found] == [("hapag", 3, 1, 1, 1, 1 / 3)]


def test_changes_lead_back_to_earlier_days(spark, data_root):
    tables = Tables(spark, os.path.join(data_root, "sf0.001"))
    days = backfill.backfill_comparisons(tables, date(2026, 2, 2), date(2026, 2, 20)).collect()
    table = spark.createDataFrame(days)
    changes = backfill.price_changes(table).collect()
    states = {}
    for r in days:
        states.setdefault(r.day, {})[r.route_id, r.origin, r.destination] = (r.best_price, r.best_carrier)
    present = dict(states[max(states)])
    for day in sorted(states, reverse=True):
        assert present == states[day]
        for r in changes:
            if r.day == day:
                assert (r.previous_price, r.previous_carrier) != (r.best_price, r.best_carrier)
                present[r.route_id, r.origin, r.destination] = (r.previous_price, r.previous_carrier)
    shares = backfill.carrier_win_share(table).groupBy("day").agg(F.sum("wins").alias("wins"), F.count("*").alias("n")).collect()
    assert {r.day: (r.wins, r.n) for r in shares} == {d: (sum(x[0] is not None for x in s.values()), 5) for d, s in states.items()}
