"""Quote-state folding: merge and replace modes, upserts and replays."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from freightlens.operators import state

CAPTURES = "capture_id bigint, carrier string, lane_key string, origin string, destination string, captured_at timestamp_ntz, landed_at timestamp_ntz, status string, message string, transit_time string"
LINES = "capture_id bigint, line_no int, charge_group string, charge_name string, size string, currency string, amount string"


def _frames(spark, carrier):
    def t(d):
        return datetime(2026, 3, d, 10, 0)

    caps = spark.createDataFrame(
        [
            (1, carrier, "A-B", "A", "B", t(1), t(1), "success", None, "20"),
            (2, carrier, "A-B", "A", "B", t(2), t(2), "success", None, "21"),
            (3, carrier, "A-B", "A", "B", t(3), t(3), "error", "boom https://x.test/y", None),
        ],
        CAPTURES,
    )
    lines = spark.createDataFrame(
        [
            (1, 1, "G", "a", "20STD", "USD", "1"),
            (1, 2, "G", "b", "20STD", "USD", "2"),
            (2, 1, "G", "a", "20STD", "USD", "3"),
            (2, 1, "G", "a", "20STD", "USD", "3"),  # a line delivered twice
        ],
        LINES,
    )
    return caps, lines


def _charges(df):
    return {r["charge_name"]: float(r["amount"]) for r in df.collect() if r["charge_name"] is not None}


@pytest.mark.parametrize("mode,expected", [("merge", {"a": 3.0, "b": 2.0}), ("replace", {"a": 3.0})])
def test_success_success_error(spark, mode, expected):
    caps, lines = _frames(spark, "hapag")
    out = state.ingest_quotes(caps, lines, None, {"hapag": mode})
    assert _charges(out) == expected
    assert {r["status"] for r in out.collect()} == {"error"}
    assert {r["message"] for r in out.collect()} == {"boom"}


@pytest.mark.parametrize("cut", [1, 2, 3, 4])
def test_upsert_equals_full_build_for_any_cutoff(spark, cut):
    caps, lines = _frames(spark, "hapag")
    full = state.ingest_quotes(caps, lines, None, {"hapag": "merge"})
    before = caps.filter(F.col("capture_id") < cut)
    batch = caps.filter(F.col("capture_id") >= cut)
    lanes, charges = state.build_state(before, lines)
    lanes, charges = state.upsert_state(lanes, charges, batch, lines)
    # Applying the same batch again changes nothing.
    lanes, charges = state.upsert_state(lanes, charges, batch, lines)
    inc = state.current_quotes(lanes, charges, None, {"hapag": "merge"}).select(*state.QUOTE_COLUMNS)
    assert sorted(map(tuple, inc.collect())) == sorted(map(tuple, full.collect()))


def test_result_ignores_partitioning(spark):
    caps, lines = _frames(spark, "maersk")
    a = state.ingest_quotes(caps.repartition(3), lines.repartition(2), None)
    b = state.ingest_quotes(caps.coalesce(1), lines.coalesce(1), None)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
