"""Ordered scans that stay parallel when one key holds a large share of the rows.

A window partitioned only by a hot key sends all of that key's rows to one task. These
helpers split each key into chunks of its ordering column, scan each chunk in its own
window, and fix up chunk boundaries from a small per-chunk summary table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_forward(df: DataFrame, key: str, order: Column, value: Column, chunk: Column, out: str) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` at or before each row in ``order`` within ``key``.

    ``chunk`` must be non-decreasing in ``order`` (e.g. ``floor(seq / 100000)``).
    """
    d = df.withColumn("_o", order).withColumn("_c", chunk).withColumn("_v", value)
    local = d.withColumn(
        "_local",
        F.last("_v", ignorenulls=True).over(
            Window.partitionBy(key, "_c").orderBy("_o").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    summary = d.groupBy(key, "_c").agg(F.max_by("_v", F.when(F.col("_v").isNotNull(), F.col("_o"))).alias("_last"))
    carry = summary.withColumn(
        "_carry",
        F.last("_last", ignorenulls=True).over(
            Window.partitionBy(key).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(key, "_c", "_carry")
    return (
        local.join(carry, [key, "_c"], "left")
        .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
        .drop("_o", "_c", "_v", "_local", "_carry")
    )


def running_sum(df: DataFrame, key: str, order: Column, value: Column, chunk: Column, out: str) -> DataFrame:
    """Add ``out``: the running sum of ``value`` up to each row in ``order`` within ``key``."""
    d = df.withColumn("_o", order).withColumn("_c", chunk).withColumn("_v", value)
    local = d.withColumn(
        "_local",
        F.sum("_v").over(Window.partitionBy(key, "_c").orderBy("_o").rowsBetween(Window.unboundedPreceding, 0)),
    )
    summary = d.groupBy(key, "_c").agg(F.sum("_v").alias("_total"))
    carry = summary.withColumn(
        "_carry",
        F.sum("_total").over(Window.partitionBy(key).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)),
    ).select(key, "_c", "_carry")
    return (
        local.join(carry, [key, "_c"], "left")
        .withColumn(out, F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0)))
        .drop("_o", "_c", "_v", "_local", "_carry")
    )
