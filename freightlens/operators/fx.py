"""FX rates from landed payloads, and the two USD conversion modes.

Payloads are JSON objects with either a ``rates`` or a ``usd`` object mapping currency
codes to units per USD. The rates table is one payload's entries; Spark sees its size when
it runs a conversion and then joins it the cheapest way.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions import amounts as A
from freightlens.functions.clock import SAO_PAULO, instant_literal, utc_date
from freightlens.functions.text import utrim

MIN_VALID_RATES = 10
COP_USD_FALLBACK = 0.00025  # USD per COP when no COP rate is published
UNCONVERTED_DIRECT_NAMES = ("Terminal Handling Service - Destination",)

_PAYLOAD_SCHEMA = "struct<rates: map<string,string>, usd: map<string,string>>"
_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


class NoUsableFxProvider(RuntimeError):
    """No provider published at least the minimum number of valid rates on the chosen day."""


def fx_entries(fx_payloads: DataFrame) -> DataFrame:
    """Valid (payload, currency, rate) entries: codes trimmed and upper-cased, rates numeric and above 0."""
    parsed = fx_payloads.select(
        "payload_id",
        "provider",
        "provider_rank",
        "fetched_at",
        F.from_json("payload", _PAYLOAD_SCHEMA).alias("p"),
    )
    entries = parsed.select(
        "payload_id",
        "provider",
        "provider_rank",
        "fetched_at",
        F.explode(F.coalesce(F.col("p.rates"), F.col("p.usd"))).alias("code", "value"),
    )
    value = utrim(F.col("value"))
    rate = F.when(value.rlike(_NUMBER), value.try_cast("double"))
    return (
        entries.select(
            "payload_id",
            "provider",
            "provider_rank",
            "fetched_at",
            F.upper(utrim(F.col("code"))).alias("currency"),
            rate.alias("rate"),
        )
        .filter((F.col("rate") > 0) & (F.col("currency") != ""))
    )


def choose_fx_payload(fx_payloads: DataFrame, as_of_utc) -> int:
    """Payload id to use at ``as_of_utc``: the latest UTC fetch date at or before it, then the
    best-ranked provider with enough valid rates, then its latest payload that day.

    Runs one small aggregation and raises ``NoUsableFxProvider`` when none qualifies.
    """
    cutoff = instant_literal(as_of_utc)
    eligible = fx_payloads.filter(F.col("fetched_at") <= cutoff).withColumn("day", utc_date(F.col("fetched_at")))
    latest_day = eligible.agg(F.max("day").alias("day"))
    day_payloads = eligible.join(F.broadcast(latest_day), "day", "left_semi")
    counts = (
        fx_entries(day_payloads)
        .groupBy("payload_id", "provider_rank", "fetched_at")
        .agg(F.count_distinct("currency").alias("n"))
        .filter(F.col("n") >= MIN_VALID_RATES)
    )
    pick = counts.agg(
        F.min_by(
            "payload_id",
            F.struct(F.col("provider_rank"), (-F.unix_micros("fetched_at")), F.col("payload_id")),
        ).alias("payload_id")
    ).first()
    if pick is None or pick["payload_id"] is None:
        raise NoUsableFxProvider(
            f"no FX provider has {MIN_VALID_RATES} valid rates on the latest day at or before {as_of_utc}"
        )
    return int(pick["payload_id"])


def load_fx_rates(fx_payloads: DataFrame, as_of_utc) -> DataFrame:
    """One rate (units per USD) per currency from the first usable provider; USD is 1."""
    payload_id = choose_fx_payload(fx_payloads, as_of_utc)
    entries = fx_entries(fx_payloads.filter(F.col("payload_id") == F.lit(payload_id)))
    rates = entries.groupBy("currency").agg(
        F.min_by("rate", "rate").alias("rate"), F.first("provider").alias("provider")
    )
    usd = entries.agg(F.lit("USD").alias("currency"), F.lit(1.0).alias("rate"), F.first("provider").alias("provider"))
    return rates.filter(F.col("currency") != "USD").unionByName(usd)


def fx_as_of_for_wall_time(as_of_wall: datetime | date | str):
    """UTC instant of a São Paulo wall time, for choosing FX payloads."""
    from freightlens.functions.clock import utc_instant

    return utc_instant(as_of_wall, SAO_PAULO)


def attach_rate(df: DataFrame, rates: DataFrame, currency: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Left-join the rate of each row's currency (trimmed, upper-cased) as ``_fx_cur`` / ``_fx_rate``.

    ``keys`` are further columns both sides share (e.g. ``day`` for rates that change daily).
    """
    r = rates.select(*[F.col(k).alias(f"_fx_{k}") for k in keys], F.col("currency").alias("_fx_cur"), F.col("rate").alias("_fx_rate"))
    cond = F.upper(utrim(F.col(currency))) == F.col("_fx_cur")
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_fx_{k}"))
    return df.join(r, cond, "left").drop(*[f"_fx_{k}" for k in keys])


def base_conversion(amount: Column, currency: Column, rate: Column) -> tuple[Column, Column]:
    """(converted?, USD amount) for the divide-and-round mode; a missing amount stays missing, in USD."""
    cur = F.upper(utrim(currency))
    ok = F.coalesce((cur != "USD") & (cur != "") & rate.isNotNull(), F.lit(False))
    usd = (F.rint(amount.cast("double") / rate * 100) / 100).cast(A.MONEY)
    return ok, usd


def direct_conversion(amount: Column, currency: Column, rate: Column, name: Column) -> tuple[Column, Column]:
    """(converted?, USD amount as double) for the multiply mode with the COP fallback."""
    cur = F.upper(utrim(currency))
    factor = F.when(rate.isNotNull(), F.lit(1.0) / rate).when(cur == "COP", F.lit(COP_USD_FALLBACK))
    exempt = F.coalesce(name.isin(*UNCONVERTED_DIRECT_NAMES), F.lit(False))
    ok = F.coalesce((cur != "USD") & factor.isNotNull() & ~exempt, F.lit(False))
    return ok, amount.cast("double") * factor


def convert_base(lines: DataFrame, rates: DataFrame, amount: str = "amount", currency: str = "currency") -> DataFrame:
    """Divide by units per USD and round to cents (half to even, in double).

    Applies when the trimmed, upper-cased currency is not USD, not blank and has a rate;
    otherwise amount and currency stay as they are. Adds ``converted``.
    """
    joined = attach_rate(lines, rates, currency)
    ok, usd = base_conversion(F.col(amount), F.col(currency), F.col("_fx_rate"))
    return (
        joined.withColumn("converted", ok)
        .withColumn(amount, F.when(F.col("converted"), usd).otherwise(F.col(amount)))
        .withColumn(currency, F.when(F.col("converted"), F.lit("USD")).otherwise(F.col(currency)))
        .drop("_fx_cur", "_fx_rate")
    )


def convert_direct(
    lines: DataFrame, rates: DataFrame, amount: str = "amount", currency: str = "currency", name: str = "charge_name"
) -> DataFrame:
    """Multiply by USD per unit (1 / rate), unrounded; COP falls back to a fixed factor.

    Destination terminal handling lines and lines without a factor keep their currency.
    Adds ``converted``; the amount becomes a double.
    """
    joined = attach_rate(lines, rates, currency)
    ok, usd = direct_conversion(F.col(amount), F.col(currency), F.col("_fx_rate"), F.col(name))
    return (
        joined.withColumn("converted", ok)
        .withColumn(amount, F.when(F.col("converted"), usd).otherwise(F.col(amount).cast("double")))
        .withColumn(currency, F.when(F.col("converted"), F.lit("USD")).otherwise(F.col(currency)))
        .drop("_fx_cur", "_fx_rate")
    )


def converted_count(converted: DataFrame) -> int:
    """Number of converted cells, reported after a conversion run."""
    return int(converted.agg(F.count_if(F.col("converted"))).first()[0])
