"""Refresh queue: which lanes to quote next, under each carrier's policy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.carriers import setting
from freightlens.functions.clock import ntz_micros, wall_literal
from freightlens.operators import catalog, state
from freightlens.operators.cleaning import clean_lanes
from freightlens.operators.state import lane_history

ROWS_PER_BUCKET = 100_000
DAY_MICROS = 86_400_000_000


def number_rows(rows: DataFrame, bucket: Column, order: list[Column], out: str = "rank") -> DataFrame:
    """Number rows 1..n in ``order`` without moving them into one partition.

    ``bucket`` must rise with ``order``. Rows are numbered within their bucket and continue after
    the rows of all buckets before it, so the numbers depend on values alone. Only the bucket
    counts, a small table, pass through one task.
    """
    rows = rows.withColumn("_bucket", bucket)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("_bucket").agg(F.count("*").alias("_n"))
    starts = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    numbered = rows.withColumn("_inside", inside).join(starts, "_bucket")
    return numbered.withColumn(out, (F.col("_start") + F.col("_inside")).cast("bigint")).drop("_bucket", "_inside", "_start")


def lane_freshness(quote_captures: DataFrame, lane_sheet: DataFrame, as_of) -> DataFrame:
    """Per carrier: mapped lanes, and how many have a success at most 48 hours before ``as_of``.

    A lane counts once, however many routes it serves; later failures don't age its quote.
    """
    captures = quote_captures.filter(state.has_lane(F.col("lane_key")) & (F.col("captured_at") <= wall_literal(as_of)))
    mapped = catalog.mapped_lanes(captures, lane_sheet).filter(F.col("route_id").isNotNull())
    quoted = F.max(F.when(state.is_success(F.col("status")), F.col("captured_at"))).alias("quoted_at")
    lanes = captures.groupBy("carrier", "lane_key").agg(quoted)
    lanes = state.expire_quotes(lanes.join(mapped.select("carrier", "lane_key"), ["carrier", "lane_key"], "left_semi"), as_of)
    return (
        lanes.groupBy("carrier")
        .agg(
            F.count(F.lit(1)).alias("lanes"),
            F.count_if(F.col("quoted_at").isNotNull() & ~F.col("expired")).alias("fresh"),
            F.count_if("expired").alias("stale"),
            F.count_if(F.col("quoted_at").isNull()).alias("never_quoted"),
        )
        .withColumn("fresh_share", F.col("fresh") / F.col("lanes"))
    )


def refresh_queue(lane_sheet: DataFrame, quote_captures: DataFrame, carrier: str, k: int | None = None) -> DataFrame:
    """Rank a carrier's lanes: never tried, then successful, then failing.

    Successful lanes go newest success first (or oldest first for carriers with the
    ``oldest`` policy); failing lanes oldest attempt first; ties by lane-sheet row.
    With ``k``, only the first k ranks are returned (a top-k, not a full sort).
    """
    policy = setting(carrier, "queue")
    lanes = clean_lanes(lane_sheet).filter((F.col("carrier") == carrier) & F.col("valid"))
    hist = lane_history(quote_captures.filter(F.col("carrier") == carrier)).drop("carrier")
    joined = lanes.select("row_no", "lane_key").join(hist, "lane_key", "left")
    if policy == "newest_any":
        successful = F.col("successes") > 0
    else:
        successful = F.col("last_status") == "success"
    tier = F.when(F.col("attempts").isNull(), 0).when(successful, 1).otherwise(2)
    success_us = ntz_micros(F.col("last_success_at"))
    ts_key = (
        F.when(tier == 1, -success_us if policy != "oldest" else success_us)
        .when(tier == 2, ntz_micros(F.col("last_attempt_at")))
        .otherwise(F.lit(0))
    )
    keyed = joined.withColumn("tier", tier.cast("int")).withColumn("_ts", ts_key)
    order = [F.col("tier").asc(), F.col("_ts").asc(), F.col("row_no").asc()]
    rows = keyed if k is None else keyed.orderBy(*order).limit(int(k))
    # By day where time decides; lanes never tried all share one time, so by sheet row.
    never = F.when(F.col("tier") == 0, F.floor(F.col("row_no") / ROWS_PER_BUCKET)).otherwise(0)
    bucket = F.struct("tier", F.floor(F.col("_ts") / DAY_MICROS).alias("day"), never.alias("rows"))
    ranked = number_rows(rows, bucket, order)
    return ranked.select("rank", "row_no", "lane_key", "tier")
