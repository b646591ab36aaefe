"""Carrier comparisons for every morning of a period, as they would have looked each day.

For day ``d`` the comparison runs as of ``d`` 04:00 São Paulo time, over the captures made
before then and the FX payloads fetched by then. Rather than re-running the pricing plan
once per day, the whole period is one plan:

* **Fresh lanes.** An itemized price counts only while its quote is at most 48 hours old,
  so each success capture matters to at most three mornings. Captures are expanded to
  those mornings and folded per (lane, day); a busy lane collapses map-side.
* **Charges in force.** In merge mode a charge stays until a later success carries the same
  charge, however old. Charge rows are folded per (lane, charge, first morning that sees
  them); each (lane, charge) then has at most one row per day of data, so a window over it
  is bounded whatever the lane's traffic, and each row is expanded to the mornings it is in
  force and its lane is fresh. Replace-mode lanes take the charges of the latest fresh success.
* **FX per day.** Each morning uses the latest UTC fetch date at or before it and the
  best-ranked provider with enough valid rates; a morning with none has no rows.

Everything then joins on (lane, day) and (route, day), and rows stay linear in the data:
at most (lanes x charges x days in the period) plus the input rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.carriers import CARRIERS, ITEMIZED, carriers_with
from freightlens.functions.amounts import MONEY
from freightlens.functions.clock import to_datetime, utc_date
from freightlens.operators import catalog, cleaning, fx, pricing, state
from freightlens.plans.comparison import DAILY_RUN_HOUR
from freightlens.sources.tables import Tables

FRESH_HOURS = 48
SAO_PAULO_ZONE = "America/Sao_Paulo"


def _as_of_wall(day: Column) -> Column:
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(DAILY_RUN_HOUR), F.lit(0), F.lit(0))


def _as_of_utc(day: Column) -> Column:
    return F.make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(DAILY_RUN_HOUR), F.lit(0), F.lit(0), F.lit(SAO_PAULO_ZONE)
    )


def _first_morning(ts: Column) -> Column:
    """The first morning whose 04:00 run comes strictly after wall time ``ts``."""
    return F.date_add(F.to_date(ts - F.expr(f"INTERVAL {DAILY_RUN_HOUR} HOURS")), 1)


def period_days(spark: SparkSession, start: date, end: date) -> DataFrame:
    s, e = to_datetime(start).date(), to_datetime(end).date()
    return spark.createDataFrame([(s, e)], "s date, e date").select(F.explode(F.sequence("s", "e")).alias("day"))


def daily_fx_rates(fx_payloads: DataFrame, days: DataFrame) -> DataFrame:
    """``day, currency, rate, provider``: the rates that each morning's comparison would have used.

    A morning sees the payloads fetched before it. Of these the latest UTC fetch date counts, and of
    that date's payloads the one that ``load_fx_rates`` would choose. A day for which no provider
    qualifies has no rows. Payloads are reduced to one row per morning before the ordered step.
    """
    fetch_date = utc_date(F.col("fetched_at"))
    payloads = fx_payloads.select("payload_id", "provider", "provider_rank", "fetched_at", fetch_date.alias("fetch_date"))
    seen_from = F.when(F.col("fetched_at") < _as_of_utc(fetch_date), fetch_date).otherwise(F.date_add(fetch_date, 1))
    news = payloads.groupBy(seen_from.alias("day")).agg(F.max("fetch_date").alias("fetch_date"), F.lit(False).alias("wanted"))
    mornings = news.unionByName(days.select("day", F.lit(None).cast("date").alias("fetch_date"), F.lit(True).alias("wanted")))
    mornings = mornings.groupBy("day").agg(F.max("fetch_date").alias("fetch_date"), F.max("wanted").alias("wanted"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    latest = mornings.select("day", "wanted", F.max("fetch_date").over(so_far).alias("fetch_date")).filter("wanted")
    counts = fx.fx_entries(fx_payloads).groupBy("payload_id").agg(F.count_distinct("currency").alias("n"))
    usable = payloads.join(counts.filter(F.col("n") >= fx.MIN_VALID_RATES), "payload_id")
    order = F.struct("provider_rank", (-F.unix_micros("fetched_at")).alias("t"), "payload_id")
    chosen = (
        latest.join(usable, "fetch_date")
        .filter(F.col("fetched_at") < _as_of_utc(F.col("day")))
        .groupBy("day")
        .agg(F.min_by(F.struct("payload_id", "provider"), order).alias("x"))
        .select("day", "x.*")
    )
    entries = fx.fx_entries(fx_payloads).drop("provider").join(chosen, "payload_id")
    rates = entries.filter(F.col("currency") != "USD").groupBy("day", "currency", "provider").agg(F.min("rate").alias("rate"))
    usd = chosen.select("day", F.lit("USD").alias("currency"), F.lit(1.0).alias("rate"), "provider")
    return rates.select("day", "currency", "rate", "provider").unionByName(usd)


def fresh_lane_days(captures: DataFrame, days: DataFrame) -> DataFrame:
    """(day, carrier, lane_key, success_capture_id) of itemized lanes whose latest success before
    the morning is at most 48 hours old."""
    ok = captures.filter(state.is_success(F.col("status")) & state.has_lane(F.col("lane_key")) & F.col("carrier").isin(*ITEMIZED))
    first = _first_morning(F.col("captured_at"))
    expanded = ok.select(
        "carrier", "lane_key", "capture_id", "captured_at",
        F.explode(F.sequence(first, F.date_add(first, 2))).alias("day"),
    ).filter(
        (F.col("captured_at") < _as_of_wall(F.col("day")))
        & (F.col("captured_at") >= _as_of_wall(F.col("day")) - F.expr(f"INTERVAL {FRESH_HOURS} HOURS"))
    )
    in_period = expanded.join(days, "day", "left_semi")
    return in_period.groupBy("day", "carrier", "lane_key").agg(
        F.max_by("capture_id", F.struct("captured_at", "capture_id")).alias("success_capture_id")
    )


def charges_in_force(captures: DataFrame, charge_lines: DataFrame, lane_days: DataFrame, last_day: date) -> DataFrame:
    """Charges of each fresh (lane, day): merge-mode charges in force that morning, replace-mode
    charges of the latest fresh success. Columns as the charge state plus ``day``."""
    rows = state.charge_rows(captures.filter(F.col("carrier").isin(*ITEMIZED)), charge_lines)
    replace = list(carriers_with("upsert", "replace"))
    is_replace = F.col("carrier").isin(*replace) if replace else F.lit(False)
    value = F.struct("capture_id", "captured_at", "line_no", "currency", "amount_text")
    order = F.struct("captured_at", "capture_id", "line_no")
    # Latest row per (lane, charge, first morning that sees it): at most one per day of data.
    folded = (
        rows.filter(~is_replace)
        .withColumn("_from", _first_morning(F.col("captured_at")))
        .groupBy(*state.CHARGE_KEY, "_from")
        .agg(F.max_by(value, order).alias("v"))
        .select(*state.CHARGE_KEY, "_from", "v.*")
        .filter(F.col("_from") <= F.lit(last_day))
    )
    nxt = F.lead("_from").over(Window.partitionBy(*state.CHARGE_KEY).orderBy("_from"))
    until = F.coalesce(F.date_sub(nxt, 1), F.lit(last_day))
    # At most one day for each morning of the period, so a lane's days fit in its row.
    fresh = lane_days.groupBy("carrier", "lane_key").agg(F.collect_set("day").alias("_days"))
    merged = folded.withColumn("_until", until).join(fresh, ["carrier", "lane_key"]).select(
        *state.CHARGE_KEY, "capture_id", "captured_at", "line_no", "currency", "amount_text",
        F.explode(F.filter("_days", lambda day: day.between(F.col("_from"), F.col("_until")))).alias("day"),
    )
    latest = lane_days.select("day", "carrier", "lane_key", F.col("success_capture_id").alias("capture_id"))
    replaced = (
        rows.filter(is_replace)
        .join(latest, ["carrier", "lane_key", "capture_id"])
        .groupBy("day", *state.CHARGE_KEY)
        .agg(F.max_by(value, order).alias("v"))
        .select("day", *state.CHARGE_KEY, "v.*")
    )
    return merged.unionByName(replaced)


def backfill_comparisons(tables: Tables, start: date, end: date) -> DataFrame:
    """(day, route_id, origin, destination, best_price, best_carrier) for every morning in [start, end]."""
    spark = tables.route_sheet.sparkSession
    days = period_days(spark, start, end)
    rates = daily_fx_rates(tables.fx_payloads, days)
    fx_days = rates.select("day").distinct()
    lane_days = fresh_lane_days(tables.quote_captures, days)
    charges = charges_in_force(tables.quote_captures, tables.charge_lines, lane_days, to_datetime(end).date())
    priced = state.usd_charges(state.parsed_charges(charges), rates, keys=("day",))
    totals = pricing.lane_totals(priced, tables.charge_rules, by=("day",))
    lanes = catalog.lanes_with_flags(tables.quote_captures, tables.lane_sheet, tables.route_sheet)
    base = F.coalesce(F.col("base"), F.lit(0)).cast(MONEY)
    imp = F.coalesce(F.col("import"), F.lit(0)).cast(MONEY)
    itemized = (
        lane_days.join(fx_days, "day", "left_semi")
        .join(lanes, ["carrier", "lane_key"])
        .join(totals, ["day", "carrier", "lane_key"], "left")
        .groupBy("day", "route_id")
        .pivot("carrier", list(ITEMIZED))
        .agg(F.max(F.when(F.col("include_import"), base + imp).otherwise(base)))
    )
    flat = (
        cleaning.conform_rate_sheets(tables.rate_sheet)
        .groupBy("route_id")
        .pivot("carrier", [c for c in CARRIERS if c not in ITEMIZED])
        .agg(F.max("price"))
    )
    routes = catalog.route_catalog(tables.route_sheet).select("route_id", "origin", "destination")
    per_day = routes.join(flat, "route_id", "left").select("*", F.explode(F.sequence(F.lit(to_datetime(start).date()), F.lit(to_datetime(end).date()))).alias("day"))
    grid = per_day.join(fx_days, "day", "left_semi").join(itemized, ["day", "route_id"], "left")
    best = pricing.cheapest({c: F.col(c) for c in CARRIERS})
    return grid.select(
        "day", "route_id", "origin", "destination",
        best["price"].cast(MONEY).alias("best_price"), best["carrier"].alias("best_carrier"),
    )


def price_changes(comparisons: DataFrame) -> DataFrame:
    """Routes whose best price or carrier differs from the day before that has rows.

    Every day with rows has one for each route, so a route's previous row is the day to compare with.
    Going back through the changes of a route gives its price and carrier on any earlier day.
    """
    route = Window.partitionBy("route_id", "origin", "destination").orderBy("day")
    before = comparisons.select(
        "*",
        F.lag("best_price").over(route).alias("previous_price"),
        F.lag("best_carrier").over(route).alias("previous_carrier"),
        F.lag("day").over(route).alias("_day_before"),
    )
    same = F.col("best_price").eqNullSafe(F.col("previous_price")) & F.col("best_carrier").eqNullSafe(F.col("previous_carrier"))
    return before.filter(F.col("_day_before").isNotNull() & ~same).select(
        "day", "route_id", "origin", "destination", "previous_price", "best_price",
        (F.col("best_price") - F.col("previous_price")).cast(MONEY).alias("change"), "previous_carrier", "best_carrier",
    )


def carrier_win_share(comparisons: DataFrame) -> DataFrame:
    """Per day and carrier, also one that wins nothing: routes compared, routes won and their share."""
    won = [F.count_if(F.col("best_carrier") == c).alias(c) for c in CARRIERS]
    daily = comparisons.groupBy("day").agg(F.count(F.lit(1)).alias("routes"), *won)
    return daily.unpivot(["day", "routes"], list(CARRIERS), "carrier", "wins").select(
        "day", "carrier", "routes", "wins", (F.col("wins") / F.col("routes")).alias("share")
    )


def write_backfill(comparisons: DataFrame, path: str) -> None:
    """One partition per day, of few files: without the hint every task would write a file for every day."""
    comparisons.hint("rebalance", "day").write.partitionBy("day").parquet(path)
