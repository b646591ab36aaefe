"""What the failed quote attempts have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.text import collapse_spaces, utrim
from freightlens.operators.state import has_lane, is_success


def failure_cause(message: Column) -> Column:
    """The message's first line with words, without links and numbers, so that equal faults read alike."""
    line = F.lower(F.regexp_extract(F.coalesce(message, F.lit("")), r"(?U)\S[^\r\n]*", 0))
    words = F.regexp_replace(line, r"(?s)(?:https?://|url=).*", "")
    return F.btrim(collapse_spaces(F.regexp_replace(words, "[0-9]+", "#")), F.lit(" |-"))


def with_next_outcome(quote_captures: DataFrame) -> DataFrame:
    """Add ``next_success``: whether the lane's next attempt succeeds; NULL without one or without a lane.

    Attempts are put in order within each day of a lane, and the days of a lane by one row each, so the
    attempts of a busy lane are spread over its days.
    """
    attempts = quote_captures.withColumn("_day", F.to_date("captured_at")).withColumn("_success", is_success(F.col("status")))
    lanes = attempts.filter(has_lane(F.col("lane_key")))
    order = F.struct("captured_at", "capture_id")
    day = Window.partitionBy("carrier", "lane_key", "_day").orderBy("captured_at", "capture_id")
    days = lanes.groupBy("carrier", "lane_key", "_day").agg(F.min_by("_success", order).alias("_first"))
    next_day = F.lead("_first").over(Window.partitionBy("carrier", "lane_key").orderBy("_day"))
    days = days.select("carrier", "lane_key", "_day", next_day.alias("_next_day"))
    followed = (
        lanes.withColumn("_next", F.lead("_success").over(day))
        .join(days, ["carrier", "lane_key", "_day"])
        .withColumn("next_success", F.coalesce("_next", "_next_day"))
    )
    without_lane = attempts.filter(~has_lane(F.col("lane_key"))).withColumn("next_success", F.lit(None).cast("boolean"))
    columns = [*quote_captures.columns, "next_success"]
    return followed.select(*columns).unionByName(without_lane.select(*columns))


def failure_causes(quote_captures: DataFrame) -> DataFrame:
    """Per carrier and cause: failed attempts, their lanes, how many were tried again and how many of
    those succeeded at once. A cause that rarely recovers needs someone to look at it."""
    captures = quote_captures.select("capture_id", "carrier", "lane_key", "captured_at", "status", "message")
    failed = with_next_outcome(captures).filter(F.lower(utrim(F.col("status"))) == "error")
    return failed.groupBy("carrier", failure_cause(F.col("message")).alias("cause")).agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct(F.when(has_lane(F.col("lane_key")), F.col("lane_key"))).alias("lanes"),
        F.count("next_success").alias("retried"),
        F.count_if("next_success").alias("recovered"),
        F.min("captured_at").alias("first_at"),
        F.max("captured_at").alias("last_at"),
    )
