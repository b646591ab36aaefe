"""Streams that stop and resume, and what one append to the attempt log reads.

Captures and charge lines are made up for the test.
"""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from freightlens.operators import state
from freightlens.streaming import attempts

CAPTURES = (
    "capture_id bigint, carrier string, lane_key string, origin string, destination string, "
    "captured_at timestamp_ntz, status string, message string, transit_time string"
)
LINES = "capture_id bigint, line_no int, charge_group string, charge_name string, size string, currency string, amount string"


def capture(number, day, status="success", carrier="hapag", lane="A-B"):
    return (number, carrier, lane, "A", "B", datetime(2026, 3, day, 10), status, f"attempt {number}", "20")


def line(number, name, amount, line_no=1):
    return (number, line_no, "G", name, "20STD", "USD", amount)


# Landings in order. Lines of capture 1 come after it, those of capture 4 before it, capture 2 is late,
# and captures 1 and 3 with their lines come twice.
LANDED = [
    ([capture(1, 3), capture(3, 5, carrier="maersk")], [line(3, "sea", "USD 7"), line(4, "sea", "9")]),
    ([capture(2, 1), capture(1, 3)], [line(1, "sea", "1"), line(1, "port", "2", 2), line(2, "sea", "5"), line(2, "old", "6", 2)]),
    ([capture(4, 8), capture(3, 5, carrier="maersk"), capture(5, 9, "error")], [line(3, "sea", "USD 7"), line(99, "sea", "1")]),
    ([capture(6, 9, carrier="maersk"), capture(7, 9, lane=" ")], [line(6, "port", "USD 3"), line(7, "sea", "8")]),
]


def rows(table):
    return Counter(map(tuple, table.collect()))


def land(spark, folder, landings):
    for captures, lines in landings:
        spark.createDataFrame(captures, CAPTURES).coalesce(1).write.mode("append").parquet(f"{folder}/captures")
        spark.createDataFrame(lines, LINES).coalesce(1).write.mode("append").parquet(f"{folder}/lines")


def all_rows(spark, landings):
    captures = spark.createDataFrame([c for landed, _ in landings for c in landed], CAPTURES).dropDuplicates()
    return captures, spark.createDataFrame([x for _, landed in landings for x in landed], LINES)


def test_resumed_attempt_stream_logs_each_capture_once(spark, scratch_dir):
    for until in (2, 4):
        land(spark, scratch_dir, LANDED[until - 2 : until])
        log = attempts.stream_attempt_log(spark, f"{scratch_dir}/captures", f"{scratch_dir}/log", f"{scratch_dir}/checkpoint")
        expected = state.attempt_rows(all_rows(spark, LANDED[:until])[0])
        assert rows(log.select(*expected.columns)) == rows(expected)


def test_append_reads_only_the_dates_of_the_batch(spark, scratch_dir):
    log = f"{scratch_dir}/log"
    assert state.append_attempts(spark, spark.createDataFrame([capture(1, 3), capture(2, 4)], CAPTURES), log) == 2
    for file in Path(log, "date=2026-03-04").glob("*.parquet"):
        # Unreadable on purpose: an append that opened this file would fail.
        Path(file.parent, f".{file.name}.crc").unlink()
        file.write_bytes(b"not a table")
    batch = spark.createDataFrame([capture(1, 3), capture(3, 3), capture(3, 3), capture(4, 5)], CAPTURES)
    assert state.append_attempts(spark, batch, log) == 2
    logged = state.logged_attempts(spark, log, [datetime(2026, 3, 3).date(), datetime(2026, 3, 5).date()])
    assert sorted(row["capture_id"] for row in logged.collect()) == [1, 3, 4]
