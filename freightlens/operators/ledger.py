"""Every landed charge in its own currency and in USD at that day's rate, and how charges develop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.carriers import carriers_with
from freightlens.functions.text import blank_to_null
from freightlens.operators import fx, state


def charge_ledger(quote_captures: DataFrame, charge_lines: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """One row per charge line of a known capture, repeated deliveries counted once.

    ``daily_rates(day, currency, rate)`` are units per USD. Charges without an amount or a rate stay,
    without a USD amount.
    """
    captures = quote_captures.select("capture_id", "carrier", "lane_key", F.to_date("captured_at").alias("day"))
    lines = charge_lines.select(
        "capture_id", "line_no", "charge_group", "charge_name", "size", "currency", F.col("amount").alias("amount_text")
    ).dropDuplicates(["capture_id", "line_no"])
    parsed = state.parsed_charges(lines.join(captures, "capture_id")).select(
        "capture_id", "line_no", "day", "carrier", "lane_key", "charge_group", "charge_name", "size",
        F.upper(blank_to_null(F.col("orig_currency"))).alias("original_currency"), F.col("orig_amount").alias("original_amount"),
    )
    rates = daily_rates.select("day", F.col("currency").alias("original_currency"), F.col("rate").alias("_rate"))
    fallback = F.col("carrier").isin(*carriers_with("fx", "direct")) & (F.col("original_currency") == "COP")
    rate = (
        F.when(F.col("original_currency") == "USD", F.lit(1.0))
        .when(F.col("_rate").isNotNull(), F.col("_rate"))
        .when(fallback, F.lit(1 / fx.COP_USD_FALLBACK))
    )
    usd = F.col("original_amount").cast("double") / F.col("rate")
    rounded = F.col("carrier").isin(*carriers_with("fx", "base")) & (F.col("original_currency") != "USD")
    return (
        parsed.join(rates, ["day", "original_currency"], "left")
        .withColumn("rate", rate)
        .withColumn("amount_usd", F.when(rounded, F.rint(usd * 100) / 100).otherwise(usd))
        .select(
            "capture_id", "line_no", "day", "carrier", "lane_key", "charge_group", "charge_name", "size",
            "original_currency", "original_amount", "rate", "amount_usd",
        )
    )


def surcharge_trends(ledger: DataFrame) -> DataFrame:
    """Weekly median of each carrier's charges in USD, and its change since the week before that has any.

    Equal amounts are counted before the median is taken, so a common charge travels as one row for
    each amount it ever had in a week.
    """
    charge = ("carrier", "charge_name", "size")
    week = F.date_trunc("week", "day").cast("date").alias("week")
    counted = ledger.filter(F.col("amount_usd").isNotNull()).groupBy(*charge, week, "amount_usd").agg(F.count(F.lit(1)).alias("n"))
    weekly = counted.groupBy(*charge, "week").agg(
        F.sum("n").alias("lines"), F.percentile("amount_usd", 0.5, F.col("n")).alias("median_usd")
    )
    before = F.lag("median_usd").over(Window.partitionBy(*charge).orderBy("week"))
    change = 100 * F.try_divide(F.col("median_usd") - F.col("previous_median_usd"), F.col("previous_median_usd"))
    return weekly.withColumn("previous_median_usd", before).withColumn("change_pct", change)
