"""Rows the pricing jobs cannot use, each with a reason, kept apart for review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.carriers import CARRIER_SETTINGS
from freightlens.functions import amounts as A
from freightlens.functions.text import utrim
from freightlens.operators.cleaning import conformed_rate_rows, rejected_lanes
from freightlens.functions.terms import clean_route_id
from freightlens.operators.state import carrier_dialect


def quarantine_bad_rows(
    route_sheet: DataFrame,
    lane_sheet: DataFrame,
    rate_sheet: DataFrame,
    quote_captures: DataFrame,
    charge_lines: DataFrame,
) -> DataFrame:
    """One row per rejected input row and reason: (table, ref, reason)."""
    routes = route_sheet.filter(clean_route_id(F.col("route_id"), route_sheet.schema["route_id"].dataType).isNull()).select(
        F.lit("route_sheet").alias("table"), F.col("row_no").cast("string").alias("ref"), F.lit("blank route id").alias("reason")
    )
    rates = conformed_rate_rows(rate_sheet)
    rate_rej = rates.filter(F.col("route_id").isNull()).select(
        F.lit("rate_sheet").alias("table"), F.col("row_no").cast("string").alias("ref"), F.lit("blank route id").alias("reason")
    ).unionByName(
        rates.filter(F.col("price_raw").isNotNull() & F.col("price").isNull()).select(
            F.lit("rate_sheet").alias("table"), F.col("row_no").cast("string").alias("ref"), F.lit("bad price").alias("reason")
        )
    )
    lanes = rejected_lanes(lane_sheet).select(
        F.lit("lane_sheet").alias("table"), F.col("row_no").cast("string").alias("ref"), F.col("reason")
    )
    key = utrim(F.col("lane_key"))
    caps = quote_captures.filter(F.coalesce((key == "") | key.startswith("nan-"), F.lit(True))).select(
        F.lit("quote_captures").alias("table"), F.col("capture_id").cast("string").alias("ref"), F.lit("blank lane").alias("reason")
    )
    lines = (
        charge_lines.filter(F.col("amount").isNotNull())
        .select("capture_id", "line_no", "amount")
        .join(quote_captures.select("capture_id", "carrier"), "capture_id")
    )
    direct = F.col("carrier").isin(*[c for c, cfg in CARRIER_SETTINGS.items() if cfg["fx"] == "direct"])
    text = F.when(direct, A.money_number_text(F.col("amount"))).otherwise(F.col("amount"))
    parsed = A.with_amount(lines.withColumn("_src", text), "_parsed", F.col("_src"), carrier_dialect(F.col("carrier")))
    bad = parsed.filter(F.col("_parsed").isNull()).select(
        F.lit("charge_lines").alias("table"),
        F.concat_ws(":", F.col("capture_id").cast("string"), F.col("line_no").cast("string")).alias("ref"),
        F.lit("bad amount").alias("reason"),
    )
    return routes.unionByName(rate_rej).unionByName(lanes).unionByName(caps).unionByName(bad).distinct()
