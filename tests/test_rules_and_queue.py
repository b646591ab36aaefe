"""Pricing rules of any number, refresh ranks over many partitions, and zone-free log windows."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from freightlens import jobs
from freightlens.operators.queue import number_rows, refresh_queue
from freightlens.operators.rules import categorize
from freightlens.sources.snapshots import unpivot_charges

RULES = "carrier string, charge_group string, charge_name string, size string, currency string, category string"
CHARGES = "id int, carrier string, charge_group string, charge_name string, size string, currency string"


def _categories(spark, rules, charges):
    tagged = categorize(spark.createDataFrame(charges, CHARGES), spark.createDataFrame(rules, RULES))
    return {r.id: r.category for r in tagged.collect()}


def test_rules_pick_the_most_specific_and_dthc_beats_group_rules(spark):
    rules = [
        ("h", "Freight", None, None, None, "freight"),
        ("h", "Freight", "Sea", None, None, "ocean"),
        ("h", None, "THC", None, None, "dthc"),
        ("h", "Import", "THC", "20", None, "import"),
        ("h", None, "Doc", None, None, "export"),
        ("h", None, "Doc", None, None, "dthc"),
    ]
    charges = [
        (1, "h", "Freight", "Fuel", "20", "USD"),
        (2, "h", "Freight", "Sea", "20", "USD"),
        (3, "h", "Import", "THC", "20", "USD"),
        (4, "h", None, "THC", "20", None),
        (5, "h", None, "Doc", "20", "USD"),
        (6, "h", None, "Sea", "20", "USD"),
        (7, "m", "Freight", "Sea", "20", "USD"),
    ]
    expected = {1: "freight", 2: "ocean", 3: "dthc", 4: "dthc", 5: "dthc", 6: None, 7: None}
    assert _categories(spark, rules, charges) == expected
    more = [("h", None, f"Other {i}", None, None, "export") for i in range(600)]
    assert _categories(spark, rules + more, charges) == expected
    assert set(_categories(spark, [], charges).values()) == {None}


def test_ranks_run_from_one_without_gaps(spark):
    rows = spark.range(200_000, numPartitions=7).withColumn("day", F.col("id") % 31)
    ranked = number_rows(rows, F.col("day"), [F.col("day"), F.col("id")])
    assert ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first() == (200_000, 1, 200_000)
    assert ranked.where("day = 1 and id = 1").first()["rank"] == 200_000 // 31 + 2


def test_refresh_order_follows_each_carriers_policy(spark):
    lanes, captures = [], []
    history = {"A": [], "B": [(1, True)], "C": [(2, True)], "D": [(3, True), (4, False)]}
    number = 0
    for carrier, good in (("hapag", "success"), ("maersk", "ok"), ("cma", "success")):
        for lane, attempts in history.items():
            number += 1
            lanes.append((carrier, "1", f"PORT {lane}", "GOAL", number))
            key = f"PORT {lane}-GOAL" if carrier != "maersk" else f"PORT {lane}|GOAL"
            for day, success in attempts:
                number += 1
                captures.append((number, carrier, key, datetime(2026, 1, day), good if success else "error"))
    lane_sheet = spark.createDataFrame(lanes, "carrier string, route_id string, origin string, destination string, row_no long")
    quotes = spark.createDataFrame(
        captures, "capture_id long, carrier string, lane_key string, captured_at timestamp_ntz, status string"
    )
    for carrier, order in {"hapag": "ACBD", "maersk": "ADCB", "cma": "ABCD"}.items():
        rows = refresh_queue(lane_sheet, quotes, carrier).orderBy("rank").collect()
        assert "".join(r.lane_key.split("PORT ")[1][0] for r in rows) == order


def test_log_windows_end_at_the_latest_line_in_utc(spark):
    logs = spark.sql("select timestamp '2026-02-03 04:05:06 UTC' as logged_at")
    assert jobs.logs_as_of(logs) == datetime(2026, 2, 3, 4, 5, 6, tzinfo=timezone.utc)
    assert jobs.logs_as_of(logs).utcoffset() == timedelta(0)
