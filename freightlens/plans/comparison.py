"""The pricing run: quote state, carrier prices, the comparison and the client price lists.

``PricingRun`` wires the operators over one set of tables and one ``as_of`` time. Its
properties are lazy DataFrames; nothing runs until a result is written or collected,
except two tiny driver-side steps: choosing the FX payload and compiling the pricing
rules into an expression.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.clock import SAO_PAULO, to_datetime, utc_instant
from freightlens.operators import catalog, cleaning, fx, pricing, state
from freightlens.sources.tables import Tables

DAILY_RUN_HOUR = 4  # the daily run starts at 04:00 São Paulo time


def morning_after(ts: datetime) -> datetime:
    """04:00 on the day after ``ts`` (São Paulo wall time): when the next daily run sees the data."""
    day = to_datetime(ts).date() + timedelta(days=1)
    return datetime(day.year, day.month, day.day, DAILY_RUN_HOUR)


def default_as_of(quote_captures: DataFrame) -> datetime:
    """The morning run after the latest capture (one scalar aggregate)."""
    latest = quote_captures.agg(F.max("captured_at")).first()[0]
    if latest is None:
        raise ValueError("no captures to price")
    return morning_after(latest)


class PricingRun:
    """All pricing frames for one ``as_of`` (São Paulo wall time)."""

    def __init__(self, tables: Tables, as_of=None, captures: DataFrame | None = None, fx_payloads: DataFrame | None = None):
        self.t = tables
        self.captures = captures if captures is not None else tables.quote_captures
        self.fx_payloads = fx_payloads if fx_payloads is not None else tables.fx_payloads
        self.as_of = to_datetime(as_of) if as_of is not None else default_as_of(self.captures)

    @property
    def as_of_utc(self):
        return utc_instant(self.as_of, SAO_PAULO)

    @cached_property
    def rates(self) -> DataFrame:
        return fx.load_fx_rates(self.fx_payloads, self.as_of_utc)

    @cached_property
    def state(self) -> tuple[DataFrame, DataFrame]:
        return state.build_state(self.captures, self.t.charge_lines)

    @property
    def lane_state(self) -> DataFrame:
        return self.state[0]

    @cached_property
    def quotes(self) -> DataFrame:
        """Current quotes with internal pricing columns (USD amounts, original values, line order)."""
        lanes, charges = self.state
        return state.current_quotes(lanes, charges, self.rates)

    @cached_property
    def original_quotes(self) -> DataFrame:
        """Current quotes with amounts as captured (no FX join), for lookups of original values."""
        lanes, charges = self.state
        return state.current_quotes(lanes, charges, None)

    @cached_property
    def lanes(self) -> DataFrame:
        return catalog.lanes_with_flags(self.captures, self.t.lane_sheet, self.t.route_sheet)

    @cached_property
    def catalog(self) -> DataFrame:
        return catalog.route_catalog(self.t.route_sheet)

    @cached_property
    def flat_rates(self) -> DataFrame:
        return cleaning.conform_rate_sheets(self.t.rate_sheet)

    @cached_property
    def expiry(self) -> DataFrame:
        return state.expire_quotes(self.lane_state, self.as_of)

    @cached_property
    def totals(self) -> DataFrame:
        return pricing.quote_totals(self.lanes, self.quotes, self.t.charge_rules)

    @cached_property
    def prices(self) -> DataFrame:
        itemized = pricing.itemized_prices(self.totals, self.lane_state, self.expiry)
        return pricing.all_carrier_prices(itemized, pricing.flat_prices(self.flat_rates))

    @cached_property
    def comparison(self) -> DataFrame:
        return pricing.compare_carriers(self.catalog, self.prices)

    @cached_property
    def dthc(self) -> DataFrame:
        return pricing.dthc_by_route(self.lanes, self.original_quotes, self.t.charge_rules, self.flat_rates)

    @cached_property
    def price_lists(self) -> DataFrame:
        return pricing.client_price_lists(
            self.comparison,
            self.dthc,
            catalog.granite_markups(self.t.route_sheet),
            catalog.special_destinations(self.t.route_sheet),
        )


def write_comparison(comparison: DataFrame, path: str) -> None:
    """Write the comparison table as Parquet to a new folder."""
    comparison.write.parquet(path)


def publish_price_lists(price_lists: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write the client lists, one partition per ``list_name``.

    Clients never see the route id, so it is dropped and the columns get client headers.
    """
    client = price_lists.select(
        "list_name",
        F.col("origin").alias("Origem"),
        F.col("destination").alias("Porto de Destino"),
        F.col("dthc").alias("DTHC"),
        F.col("price").alias("Frete para 20'Dry (USD)"),
        F.col("carrier").alias("Armador"),
        F.col("transit_time").alias("Transit Time"),
        F.col("free_time").alias("Free Time"),
    )
    writer = client.write.partitionBy("list_name")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
