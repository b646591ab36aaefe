"""Carrier prices per route: quote totals, flat rates, the price matrix and the winner.

Plan shape at scale: charge lines are folded once per (lane, charge) in the quote state,
totalled per lane, mapped to routes, then reduced to one row per route with a single
aggregation that carries every carrier's price, transit time and free time. The winner
is then picked row by row, so the comparison needs one shuffle by route after the
quote state, and the route catalog joins on the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.carriers import CARRIER_SETTINGS, CARRIERS, ITEMIZED
from freightlens.functions.amounts import MONEY, currency_strict, render_dthc
from freightlens.functions.terms import clean_free_time, format_transit_time
from freightlens.functions.text import utrim
from freightlens.operators.rules import BASE_CATEGORIES, IMPORT_CATEGORIES, categorize

# Import charges of these carriers whose name contains this text count only in USD.
USD_ONLY_IMPORT_TEXT = {"hapag": "Terminal Handling"}
STANDARD_MARKUP = 100  # USD added to every non-granite route on the client lists

ITEMIZED_PRICE_COLUMNS = ("route_id", "carrier", "source", "ref", "price", "transit_time", "free_time")


def _counted(category: Column) -> tuple[Column, Column]:
    is_base = category.isin(*BASE_CATEGORIES)
    is_import = category.isin(*IMPORT_CATEGORIES)
    return is_base, is_import


def _in_usd() -> Column:
    return F.coalesce(F.upper(utrim(F.col("currency"))) == "USD", F.lit(False))


def counted_charges(quotes: DataFrame, rules: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Itemized charges with their category, and which of them count: always, and on import routes."""
    tagged = categorize(quotes.filter(F.col("carrier").isin(*ITEMIZED)), rules)
    is_base, is_import = _counted(F.col("category"))
    usd_only = F.lit(False)
    for carrier, text in USD_ONLY_IMPORT_TEXT.items():
        usd_only = usd_only | ((F.col("carrier") == carrier) & F.coalesce(F.col("charge_name").contains(text), F.lit(False)))
    return tagged, is_base, is_import & (~usd_only | _in_usd())


def lane_totals(quotes: DataFrame, rules: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per itemized lane: base (ocean + freight), import and whether a counted amount is not in USD.

    ``by`` adds grouping columns (e.g. ``day`` when totalling the state of several days).
    """
    tagged, is_base, is_import = counted_charges(quotes, rules)
    usd = _in_usd()
    has_amount = F.col("amount").isNotNull()
    return tagged.groupBy(*by, "carrier", "lane_key").agg(
        F.sum(F.when(is_base & has_amount, F.col("amount"))).alias("base"),
        F.sum(F.when(is_import & has_amount, F.col("amount"))).alias("import"),
        F.bool_or(is_base & has_amount & ~usd).alias("base_unconverted"),
        F.bool_or(is_import & has_amount & ~usd).alias("import_unconverted"),
    )


def quote_totals(lanes: DataFrame, quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """Total per mapped itemized lane and route: base, import and the total that counts.

    ``lanes`` are mapped lanes with flags (carrier, lane_key, route_id, include_import, ...).
    A lane without counted charges totals 0.
    """
    return route_totals(lanes, lane_totals(quotes, rules))


def route_totals(lanes: DataFrame, totals: DataFrame) -> DataFrame:
    """Lane totals for each route that a lane is mapped to, import charges counted where the route has them."""
    base = F.coalesce(F.col("base"), F.lit(0)).cast(MONEY)
    imp = F.coalesce(F.col("import"), F.lit(0)).cast(MONEY)
    return (
        lanes.filter(F.col("carrier").isin(*ITEMIZED))
        .join(totals, ["carrier", "lane_key"], "left")
        .select(
            *[c for c in lanes.columns],
            base.alias("base"),
            imp.alias("import"),
            F.when(F.col("include_import"), base + imp).otherwise(base).cast(MONEY).alias("total"),
            F.coalesce(
                F.col("base_unconverted") | (F.col("include_import") & F.col("import_unconverted")), F.lit(False)
            ).alias("has_unconverted"),
        )
    )


def itemized_prices(totals: DataFrame, lane_state: DataFrame, expiry: DataFrame) -> DataFrame:
    """Itemized price rows: the lane total, NULL when the lane's quote expired."""
    lane_info = lane_state.select("carrier", "lane_key", "success_transit_time").join(
        expiry.select("carrier", "lane_key", "expired"), ["carrier", "lane_key"]
    )
    return totals.join(lane_info, ["carrier", "lane_key"], "left").select(
        "route_id",
        "carrier",
        F.lit("itemized").alias("source"),
        F.col("lane_key").alias("ref"),
        F.when(~F.coalesce(F.col("expired"), F.lit(False)), F.col("total")).cast(MONEY).alias("price"),
        F.col("success_transit_time").alias("transit_time"),
        F.lit(None).cast("string").alias("free_time"),
        F.struct(F.lit(0).alias("s"), F.col("sheet_row").alias("r")).alias("order_key"),
    )


def flat_prices(rates: DataFrame) -> DataFrame:
    """Flat price rows from conformed rate sheets (never expire)."""
    return rates.select(
        "route_id",
        "carrier",
        F.lit("flat").alias("source"),
        F.col("row_no").cast("string").alias("ref"),
        F.col("price").cast(MONEY).alias("price"),
        "transit_time",
        "free_time",
        F.struct(F.lit(1).alias("s"), F.col("row_no").alias("r")).alias("order_key"),
    )


def all_carrier_prices(itemized: DataFrame, flat: DataFrame) -> DataFrame:
    return itemized.unionByName(flat)


def _first_by_order(value: Column) -> Column:
    """The first non-blank value in sheet order (the value itself is returned as written)."""
    return F.min_by(value, F.when(utrim(value) != "", F.col("order_key")))


def carrier_route_prices(prices: DataFrame) -> DataFrame:
    """Per (route, carrier): the highest price, the first transit time and the first clean free time."""
    return prices.filter(F.col("route_id").isNotNull()).groupBy("route_id", "carrier").agg(
        F.max("price").alias("price"),
        _first_by_order(F.col("transit_time")).alias("transit_time"),
        _first_by_order(clean_free_time(F.col("free_time"))).alias("free_time"),
    )


def route_prices_wide(prices: DataFrame) -> DataFrame:
    """One row per route with each carrier's price, transit time and free time (one aggregation)."""
    aggs = []
    for c in CARRIERS:
        mine = F.col("carrier") == c
        aggs.append(F.max(F.when(mine, F.col("price"))).alias(c))
        t = F.when(mine, F.col("transit_time"))
        aggs.append(F.min_by(t, F.when(utrim(t) != "", F.col("order_key"))).alias(f"_{c}_transit"))
        f = F.when(mine, clean_free_time(F.col("free_time")))
        aggs.append(F.min_by(f, F.when(f.isNotNull(), F.col("order_key"))).alias(f"_{c}_free"))
    return prices.filter(F.col("route_id").isNotNull()).groupBy("route_id").agg(*aggs)


def cheapest(prices: dict[str, Column]) -> Column:
    """``price`` and ``carrier`` of the lowest price above 0, ties by carrier rank; NULL without one."""
    offers = [
        F.struct(price.cast(MONEY).alias("price"), F.lit(CARRIER_SETTINGS[c]["rank"]).alias("rank"), F.lit(c).alias("carrier"))
        for c, price in prices.items()
    ]
    return F.array_min(F.filter(F.array(*offers), lambda offer: offer["price"] > 0))


def _winner(df: DataFrame) -> DataFrame:
    """Pick the lowest price above 0 (ties by carrier rank) with its transit and free time."""
    offers = [
        F.struct(
            F.col(c).alias("price"),
            F.lit(CARRIER_SETTINGS[c]["rank"]).alias("rank"),
            F.lit(c).alias("carrier"),
            F.col(f"_{c}_transit").alias("transit_time"),
            (F.lit(CARRIER_SETTINGS[c]["free_days"]) if CARRIER_SETTINGS[c]["free_days"] else F.col(f"_{c}_free"))
            .cast("string")
            .alias("free_time"),
        )
        for c in CARRIERS
    ]
    best = F.array_min(F.filter(F.array(*offers), lambda o: o["price"] > 0))
    return df.withColumn("_best", best).select(
        *[c for c in df.columns if not c.startswith("_")],
        F.col("_best.price").cast(MONEY).alias("best_price"),
        F.col("_best.carrier").alias("best_carrier"),
        F.col("_best.transit_time").alias("transit_time"),
        F.col("_best.free_time").alias("free_time"),
    )


def carrier_price_matrix(catalog: DataFrame, prices: DataFrame) -> DataFrame:
    """Every catalog route with one price column per carrier (NULL when none)."""
    wide = route_prices_wide(prices)
    return catalog.join(wide, "route_id", "left")


def compare_carriers(catalog: DataFrame, prices: DataFrame) -> DataFrame:
    """For every catalog route: each carrier's price, the cheapest carrier and its transit and free time."""
    compared = _winner(carrier_price_matrix(catalog, prices))
    return compared.select(
        "route_id",
        "origin",
        "destination",
        "include_import",
        *[F.col(c).cast(MONEY).alias(c) for c in CARRIERS],
        "best_price",
        "best_carrier",
        "transit_time",
        "free_time",
    )


def dthc_by_route(lanes: DataFrame, quotes: DataFrame, rules: DataFrame, rates: DataFrame) -> DataFrame:
    """First valid destination terminal charge per (route, carrier).

    Flat-rate carriers: the first clean DTHC of the route's sheet rows. Itemized carriers:
    among the route's lanes in lane-sheet order, the first current DTHC charge in line
    order, rendered from its original amount and currency. Quotes never expire here.
    """
    q = quotes.filter(F.col("carrier").isin(*ITEMIZED)).select(
        "carrier", "lane_key", "charge_group", "charge_name", "size", "line_no",
        F.col("orig_currency").alias("currency"), "orig_amount",
    )
    tagged = categorize(q, rules).filter("is_dthc")
    rendered = tagged.select(
        "carrier", "lane_key", "line_no", render_dthc(F.col("orig_amount"), currency_strict(F.col("currency"))).alias("dthc")
    ).filter(F.col("dthc").isNotNull())
    itemized = rendered.join(lanes.select("carrier", "lane_key", "route_id", "sheet_row"), ["carrier", "lane_key"]).select(
        "route_id", "carrier", "dthc", F.struct(F.col("sheet_row"), F.col("line_no").cast("long").alias("line_no")).alias("o")
    )
    flat = rates.filter(F.col("dthc").isNotNull()).select(
        "route_id", "carrier", "dthc", F.struct(F.col("row_no").alias("sheet_row"), F.lit(0).cast("long").alias("line_no")).alias("o")
    )
    return itemized.unionByName(flat).groupBy("route_id", "carrier").agg(F.min_by("dthc", "o").alias("dthc"))


def winner_dthc(compared: DataFrame, dthc: DataFrame) -> DataFrame:
    d = dthc.select("route_id", F.col("carrier").alias("best_carrier"), "dthc")
    return compared.join(d, ["route_id", "best_carrier"], "left")


def client_price_lists(
    compared: DataFrame, dthc: DataFrame, markups: DataFrame, special_dests: DataFrame
) -> DataFrame:
    """Standard, granite and special client lists in one table keyed by ``list_name``.

    Each comparison row lands on exactly one of standard (price + 100) or granite (price +
    the route's markup); standard rows whose trimmed destination is flagged special are
    repeated on the special list.
    """
    rows = (
        winner_dthc(compared, dthc)
        .join(markups, "route_id", "left")
        .join(special_dests.withColumn("_special", F.lit(True)), utrim(F.col("destination")) == F.col("dest_key"), "left")
    )
    granite = F.col("markup").isNotNull()
    special = F.coalesce(F.col("_special"), F.lit(False))
    lists = F.when(granite, F.array(F.lit("granite"))).when(
        special, F.array(F.lit("standard"), F.lit("special"))
    ).otherwise(F.array(F.lit("standard")))
    exploded = rows.select("*", F.explode(lists).alias("list_name"))
    price = F.when(F.col("list_name") == "granite", F.col("best_price") + F.col("markup")).otherwise(
        F.col("best_price") + F.lit(STANDARD_MARKUP)
    )
    return exploded.select(
        "list_name",
        "route_id",
        "origin",
        "destination",
        "dthc",
        price.cast(MONEY).alias("price"),
        F.col("best_carrier").alias("carrier"),
        format_transit_time(F.col("transit_time")).alias("transit_time"),
        "free_time",
    )
