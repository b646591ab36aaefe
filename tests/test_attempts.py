"""Causes of failed attempts. The captures and their messages are made up for the test."""

from datetime import datetime

from freightlens.functions.fold import repaired_and_folded
from freightlens.operators import attempts

CAPTURES = "capture_id bigint, carrier string, lane_key string, captured_at timestamp_ntz, status string, message string"


def test_next_attempt_of_the_lane_decides_recovery(spark):
    def at(day, hour=0):
        return datetime(2026, 3, day, hour)

    rows = [
        (1, "cma", "A-B", at(1), " Error", "\n  Timeout after 30 s - see https://x.test/1\nmore"),
        (2, "cma", "A-B", at(1), "error", "timeout after 5  s | URL=abc"),  # same time: the id decides
        (3, "cma", "A-B", at(4), "OK", None),  # days later, and the next one all the same
        (4, "cma", "A-B", at(4, 1), "error", "Timeout after 7 s"),
        (5, "cma", "C-D", at(5), "success", None),  # another lane
        (6, "cma", " ", at(5), "error", " "),
        (7, "cma", " ", at(6), "success", None),
        (8, "cma", "C-D", at(6), "no_quote", "no offers"),
    ]
    found = attempts.failure_causes(spark.createDataFrame(rows, CAPTURES)).orderBy("cause").collect()
    assert [tuple(row)[1:] for row in found] == [
        ("", 1, 0, 0, 0, at(5), at(5)),
        ("timeout after # s", 2, 1, 1, 1, at(1), at(4, 1)),
        ("timeout after # s - see", 1, 1, 1, 0, at(1), at(1)),
    ]


def test_text_is_repaired_and_folded(spark):
    texts = {"SÃ£o  Paulo": ("São  Paulo", "sao paulo"), " Le  Havre ": (" Le  Havre ", "le havre"), "Itajaí": ("Itajaí", "itajai"), None: (None, None)}
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    found = rows.select("text", repaired_and_folded(rows.text).alias("t")).select("text", "t.*").collect()
    assert {row[0]: (row[1], row[2]) for row in found} == texts
