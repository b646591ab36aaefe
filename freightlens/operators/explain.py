"""What a route's price is made of, and how far it rests on charges that are no longer quoted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.carriers import CARRIERS, ITEMIZED
from freightlens.functions.amounts import MONEY
from freightlens.operators import pricing

ROUTE = ("route_id", "origin", "destination")
LATEST_ONLY = "hapag"  # keeps charges of earlier quotes that a newer one lacks


def winning_lanes(compared: DataFrame, prices: DataFrame) -> DataFrame:
    """``route_id, carrier, lane_key`` of the itemized lane that sets each route's best price.

    ``prices`` are the rows the comparison was made from; of several lanes at that price, the first
    by name counts.
    """
    best = compared.filter(F.col("best_carrier").isin(*ITEMIZED)).select(
        "route_id", F.col("best_carrier").alias("carrier"), F.col("best_price").alias("price")
    )
    return (
        prices.filter(F.col("source") == "itemized")
        .join(best.distinct(), ["route_id", "carrier", "price"])
        .groupBy("route_id", "carrier")
        .agg(F.min("ref").alias("lane_key"))
    )


def price_breakdown(compared: DataFrame, lanes: DataFrame, quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """The charges behind each route's best price, which they add up to.

    ``lanes`` are the winning lanes and ``quotes`` their current quotes. A flat rate is a single row.
    """
    flat = compared.filter(F.col("best_price").isNotNull() & ~F.col("best_carrier").isin(*ITEMIZED)).select(
        *ROUTE,
        F.col("best_carrier").alias("carrier"),
        *(F.lit(None).cast("string").alias(name) for name in ("lane_key", "charge_group")),
        F.lit("Flat rate").alias("charge_name"),
        F.lit(None).cast("string").alias("size"),
        F.lit("flat").alias("category"),
        F.lit("USD").alias("currency"),
        F.col("best_price").alias("amount"),
        F.lit(None).cast("timestamp_ntz").alias("captured_at"),
    )
    tagged, is_base, is_import = pricing.counted_charges(quotes, rules)
    charges = tagged.filter(F.col("amount").isNotNull() & (is_base | is_import)).select(
        "carrier", "lane_key", "charge_group", "charge_name", "size", "category", "currency",
        F.col("amount").cast(MONEY).alias("amount"), "captured_at", (~is_base).alias("import_only"),
    )
    routes = compared.select(*ROUTE, F.col("best_carrier").alias("carrier"), "include_import").join(lanes, ["route_id", "carrier"])
    itemized = routes.join(charges, ["carrier", "lane_key"]).filter(F.col("include_import") | ~F.col("import_only"))
    return itemized.select(flat.columns).unionByName(flat)


def latest_lane_totals(quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """Lane totals of the latest quote alone, beside those of all current charges.

    Charges are added up per capture first; the newest of a lane's captures then gives its latest
    quote. Columns as ``lane_totals``, once as they are and once with the prefix ``latest_``.
    """
    values = ("base", "import", "base_unconverted", "import_unconverted")
    per_capture = pricing.lane_totals(quotes, rules, by=("captured_at", "capture_id"))
    newest = F.max_by(F.struct(*values), F.struct("captured_at", "capture_id")).alias("latest")
    return (
        per_capture.groupBy("carrier", "lane_key")
        .agg(F.sum("base").alias("base"), F.sum("import").alias("import"),
             *(F.bool_or(name).alias(name) for name in values[2:]), newest)
        .select("carrier", "lane_key", *values, *(F.col(f"latest.{name}").alias(f"latest_{name}") for name in values))
    )


def retained_charge_impact(compared: DataFrame, lanes: DataFrame, totals: DataFrame, expiry: DataFrame) -> DataFrame:
    """Routes whose price would differ if only the charges of each lane's latest quote counted.

    ``compared`` is the comparison; ``totals`` are ``latest_lane_totals`` of the carrier concerned and
    ``lanes`` its mapped lanes. Shows price, best price and best carrier both ways.
    """
    names = {f"latest_{name}": name for name in ("base", "import", "base_unconverted", "import_unconverted")}
    latest = totals.select("carrier", "lane_key", *(F.col(old).alias(new) for old, new in names.items()))
    prices = (
        pricing.route_totals(lanes.filter(F.col("carrier") == LATEST_ONLY), latest)
        .join(expiry.filter(~F.col("expired")).select("carrier", "lane_key"), ["carrier", "lane_key"])
        .groupBy("route_id")
        .agg(F.max("total").alias("latest_price"))
    )
    both = compared.join(prices, "route_id").filter(F.col(LATEST_ONLY) != F.col("latest_price"))
    best = pricing.cheapest({c: F.col("latest_price") if c == LATEST_ONLY else F.col(c) for c in CARRIERS})
    return both.withColumn("_best", best).select(
        *ROUTE, LATEST_ONLY, "best_price", "best_carrier",
        F.col("latest_price").cast(MONEY).alias(f"latest_{LATEST_ONLY}"),
        F.col("_best.price").cast(MONEY).alias("latest_best_price"),
        F.col("_best.carrier").alias("latest_best_carrier"),
        (~F.col("best_carrier").eqNullSafe(F.col("_best.carrier"))).alias("winner_changes"),
    )
