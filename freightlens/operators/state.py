"""Quote state per carrier lane: fold captures and charge lines into the current quote.

State is kept in two tables that fold associatively, so a full build, an incremental
upsert and a streaming micro-batch all run the same aggregation:

* lane state, one row per (carrier, lane_key): the latest attempt (status, message,
  time) and the latest success (time, capture, transit time);
* charge state, one row per (carrier, lane_key, charge_group, charge_name, size): the
  charge from the latest success that has it, with its original currency and amount text.

Folding is a ``max_by`` over (captured_at, capture_id[, line_no]): replaying rows
changes nothing and arrival order does not matter. A carrier in ``replace`` mode keeps
only the charges of its latest success; that is a filter on the charge state applied
when the current quotes are read, so both modes share one state.

Aggregations are keyed by lane and partially aggregated before the shuffle, so a hot
lane with a large share of the captures collapses to one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.carriers import CARRIER_SETTINGS, carriers_with
from freightlens.functions import amounts as A
from freightlens.functions.clock import ntz_micros, wall_literal
from freightlens.functions.text import clean_message, utrim
from freightlens.operators import fx
from freightlens.sources.versions import read_if_written

LANE_STATE_COLUMNS = (
    "carrier",
    "lane_key",
    "last_attempt_at",
    "last_capture_id",
    "status",
    "message_raw",
    "quoted_at",
    "success_capture_id",
    "success_transit_time",
)
CHARGE_KEY = ("carrier", "lane_key", "charge_group", "charge_name", "size")
CHARGE_STATE_COLUMNS = CHARGE_KEY + ("capture_id", "captured_at", "line_no", "currency", "amount_text")
QUOTE_COLUMNS = (
    "carrier",
    "lane_key",
    "status",
    "message",
    "last_attempt_at",
    "quoted_at",
    "charge_group",
    "charge_name",
    "size",
    "currency",
    "amount",
    "capture_id",
)


def normalized_status(c: Column) -> Column:
    """Trimmed, lower-case status with ``ok`` read as ``success``."""
    s = F.lower(utrim(c))
    return F.when(s == "ok", F.lit("success")).otherwise(s)


def is_success(c: Column) -> Column:
    return F.coalesce(normalized_status(c) == "success", F.lit(False))


def has_lane(c: Column) -> Column:
    return F.coalesce(utrim(c) != "", F.lit(False))


def lane_rows(quote_captures: DataFrame) -> DataFrame:
    """One lane-state row per capture with a non-blank lane key (the fold input)."""
    ok = is_success(F.col("status"))
    return quote_captures.filter(has_lane(F.col("lane_key"))).select(
        "carrier",
        "lane_key",
        F.col("captured_at").alias("last_attempt_at"),
        F.col("capture_id").alias("last_capture_id"),
        normalized_status(F.col("status")).alias("status"),
        F.col("message").alias("message_raw"),
        F.when(ok, F.col("captured_at")).alias("quoted_at"),
        F.when(ok, F.col("capture_id")).alias("success_capture_id"),
        F.when(ok, F.col("transit_time")).alias("success_transit_time"),
    )


def fold_lanes(rows: DataFrame) -> DataFrame:
    """Fold lane-state rows (from captures or an earlier state) into one row per lane."""
    last = F.struct("last_attempt_at", "last_capture_id", "status", "message_raw")
    succ = F.struct("quoted_at", "success_capture_id", "success_transit_time")
    succ_order = F.when(
        F.col("success_capture_id").isNotNull(), F.struct("quoted_at", "success_capture_id")
    )
    return (
        rows.groupBy("carrier", "lane_key")
        .agg(
            F.max_by(last, F.struct("last_attempt_at", "last_capture_id")).alias("l"),
            F.max_by(succ, succ_order).alias("s"),
        )
        .select("carrier", "lane_key", "l.*", "s.*")
    )


def charge_rows(quote_captures: DataFrame, charge_lines: DataFrame) -> DataFrame:
    """Charge-state rows: every line of a successful capture with a lane, tagged with its capture."""
    caps = quote_captures.filter(is_success(F.col("status")) & has_lane(F.col("lane_key"))).select(
        "capture_id", "carrier", F.col("lane_key").alias("_lane"), "captured_at"
    )
    lines = charge_lines.select(
        "capture_id", "line_no", "charge_group", "charge_name", "size", "currency", F.col("amount").alias("amount_text")
    )
    return lines.join(caps, "capture_id").select(
        "carrier",
        F.col("_lane").alias("lane_key"),
        "charge_group",
        "charge_name",
        "size",
        "capture_id",
        "captured_at",
        "line_no",
        "currency",
        "amount_text",
    )


def fold_charges(rows: DataFrame) -> DataFrame:
    """Keep, per lane and charge, the row of the latest success having it (greatest line_no within it)."""
    value = F.struct("capture_id", "captured_at", "line_no", "currency", "amount_text")
    order = F.struct("captured_at", "capture_id", "line_no")
    return rows.groupBy(*CHARGE_KEY).agg(F.max_by(value, order).alias("v")).select(*CHARGE_KEY, "v.*")


def build_state(quote_captures: DataFrame, charge_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lane state and charge state from all captures and lines."""
    return fold_lanes(lane_rows(quote_captures)), fold_charges(charge_rows(quote_captures, charge_lines))


def upsert_state(
    lanes: DataFrame,
    charges: DataFrame,
    batch_captures: DataFrame,
    batch_lines: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of captures (with their lines) to an existing state; idempotent on replay."""
    new_lanes = fold_lanes(lanes.select(*LANE_STATE_COLUMNS).unionByName(lane_rows(batch_captures)))
    new_charges = fold_charges(
        charges.select(*CHARGE_STATE_COLUMNS).unionByName(charge_rows(batch_captures, batch_lines))
    )
    return new_lanes, new_charges


def _mode_filter(modes: dict[str, str] | None) -> Column:
    """Join condition keeping, for replace-mode carriers, only the latest success's charges."""
    replace = [c for c, m in (modes or {}).items() if m == "replace"] if modes else list(carriers_with("upsert", "replace"))
    if modes is not None:
        default_replace = [c for c in carriers_with("upsert", "replace") if c not in modes]
        replace = replace + default_replace
    if not replace:
        return F.lit(True)
    in_replace = F.col("l.carrier").isin(*replace)
    return ~in_replace | (F.col("c.capture_id") == F.col("l.success_capture_id"))


def carrier_dialect(carrier: Column) -> Column:
    """Amount dialect of each row's carrier."""
    out = F.lit(None).cast("string")
    for name, cfg in CARRIER_SETTINGS.items():
        out = F.when(carrier == name, F.lit(cfg["dialect"])).otherwise(out)
    return out


def parsed_charges(df: DataFrame) -> DataFrame:
    """Add original ``orig_currency`` and ``orig_amount`` by each carrier's dialect.

    Itemized money text (``'USD 1,234.56'``) is split into currency and amount; the
    currency column is used when the text has none.
    """
    direct = carriers_with("fx", "direct")
    is_direct = F.col("carrier").isin(*direct) if direct else F.lit(False)
    text = F.when(is_direct, A.money_number_text(F.col("amount_text"))).otherwise(F.col("amount_text"))
    currency = F.when(
        is_direct, F.coalesce(A.split_money_currency(F.col("amount_text")), F.upper(utrim(F.col("currency"))))
    ).otherwise(F.col("currency"))
    with_text = df.withColumn("_amount_src", text).withColumn("_dialect", carrier_dialect(F.col("carrier")))
    return (
        A.with_amount(with_text, "orig_amount", F.col("_amount_src"), F.col("_dialect"))
        .withColumn("orig_currency", currency)
        .drop("_amount_src", "_dialect")
    )


def usd_charges(df: DataFrame, rates: DataFrame | None, keys: tuple[str, ...] = ()) -> DataFrame:
    """Convert ``orig_amount`` to USD by each carrier's FX mode into ``currency`` / ``amount``.

    ``keys`` are columns shared with ``rates`` besides the currency (e.g. ``day``).
    """
    base = carriers_with("fx", "base")
    direct = carriers_with("fx", "direct")
    if rates is None:
        return df.withColumn("currency", F.col("orig_currency")).withColumn("amount", F.col("orig_amount")).withColumn(
            "converted", F.lit(False)
        )
    joined = fx.attach_rate(df, rates, "orig_currency", keys)
    rate = F.col("_fx_rate")
    ok_b, usd_b = fx.base_conversion(F.col("orig_amount"), F.col("orig_currency"), rate)
    ok_d, usd_d = fx.direct_conversion(F.col("orig_amount"), F.col("orig_currency"), rate, F.col("charge_name"))
    is_b = F.col("carrier").isin(*base) if base else F.lit(False)
    is_d = F.col("carrier").isin(*direct) if direct else F.lit(False)
    converted = F.when(is_b, ok_b).when(is_d, ok_d).otherwise(F.lit(False))
    amount = (
        F.when(is_b & ok_b, usd_b)
        .when(is_d & ok_d, usd_d.cast(A.MONEY))
        .when(is_d, F.col("orig_amount").cast("double").cast(A.MONEY))
        .otherwise(F.col("orig_amount"))
    )
    return (
        joined.withColumn("converted", converted)
        .withColumn("amount", amount)
        .withColumn("currency", F.when(converted, F.lit("USD")).otherwise(F.col("orig_currency")))
        .drop("_fx_cur", "_fx_rate")
    )


def current_quotes(
    lanes: DataFrame,
    charges: DataFrame,
    rates: DataFrame | None,
    modes: dict[str, str] | None = None,
) -> DataFrame:
    """Current quote per lane with its charges in USD, plus internal columns for pricing.

    A lane without charges gives one row with NULL charge columns. ``modes`` overrides the
    carriers' merge/replace setting (e.g. ``{"maersk": "merge"}``).
    """
    l = lanes.alias("l")
    c = charges.alias("c")
    cond = (F.col("l.carrier") == F.col("c.carrier")) & (F.col("l.lane_key") == F.col("c.lane_key")) & _mode_filter(modes)
    joined = l.join(c, cond, "left").select(
        "l.*",
        *[F.col(f"c.{k}") for k in ("charge_group", "charge_name", "size", "capture_id", "captured_at", "line_no", "currency", "amount_text")],
    )
    return usd_charges(parsed_charges(joined), rates).withColumn("message", clean_message(F.col("message_raw")))


def ingest_quotes(
    quote_captures: DataFrame,
    charge_lines: DataFrame,
    rates: DataFrame | None,
    modes: dict[str, str] | None = None,
) -> DataFrame:
    """Current quote state per carrier lane with amounts in USD (one row per lane and charge)."""
    lanes, charges = build_state(quote_captures, charge_lines)
    return current_quotes(lanes, charges, rates, modes).select(*QUOTE_COLUMNS)


def all_modes(mode: str) -> dict[str, str]:
    return {c: mode for c in CARRIER_SETTINGS}


def write_state(lanes: DataFrame, charges: DataFrame, path: str) -> None:
    """Write the lane state and charge state tables under ``path`` (``lanes``/``charges``).

    ``path`` is new for each run; the same input gives the same rows.
    """
    lanes.write.parquet(f"{path}/lanes")
    charges.write.parquet(f"{path}/charges")


def read_state(spark, path: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{path}/lanes"), spark.read.parquet(f"{path}/charges")


def expire_quotes(lanes: DataFrame, as_of) -> DataFrame:
    """Per lane: quoted_at and whether it is strictly more than 48 hours before ``as_of``.

    ``as_of`` is São Paulo wall time, like ``quoted_at``. A lane never quoted never expires.
    """
    limit = wall_literal(as_of) - F.expr("INTERVAL 48 HOURS")
    return lanes.select(
        "carrier",
        "lane_key",
        "quoted_at",
        F.coalesce(F.col("quoted_at") < limit, F.lit(False)).alias("expired"),
    )


def lane_history(quote_captures: DataFrame) -> DataFrame:
    """Per lane: attempts, successes, last status, last attempt and last success time."""
    caps = quote_captures.filter(has_lane(F.col("lane_key")))
    st = normalized_status(F.col("status"))
    last_status = F.when(st.isin("success", "no_quote"), st).otherwise(F.lit("error"))
    return caps.groupBy("carrier", "lane_key").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(is_success(F.col("status"))).alias("successes"),
        F.max_by(last_status, F.struct("captured_at", "capture_id")).alias("last_status"),
        F.max("captured_at").alias("last_attempt_at"),
        F.max(F.when(is_success(F.col("status")), F.col("captured_at"))).alias("last_success_at"),
    )


def compact_quote_state(quote_captures: DataFrame) -> DataFrame:
    """One row per lane naming the capture that sets its status and the one that sets its charges.

    Blank or ``nan-`` lane keys are rebuilt from the trimmed endpoints; rows with a blank
    endpoint are dropped. Ties on captured_at go to the earlier row in landing order.
    Carriers in merge-last mode (cma) take the last row in landing order for both.
    """
    o = F.coalesce(utrim(F.col("origin")), F.lit(""))
    d = F.coalesce(utrim(F.col("destination")), F.lit(""))
    sep = F.when(F.col("carrier") == "maersk", F.lit("|")).otherwise(F.lit("-"))
    raw = utrim(F.col("lane_key"))
    rebuild = F.coalesce((raw == "") | raw.startswith("nan-"), F.lit(True))
    key = F.when(rebuild, F.when((o != "") & (d != ""), F.concat(o, sep, d))).otherwise(F.col("lane_key"))
    caps = quote_captures.withColumn("_lane", key).filter(F.col("_lane").isNotNull())
    landed = ntz_micros(F.col("landed_at"))
    captured = ntz_micros(F.col("captured_at"))
    is_cma = F.col("carrier") == "cma"
    # Newest capture first; on equal capture times the earlier landing wins. cma: last landed row.
    status_order = F.when(
        is_cma, F.struct(F.lit(0).cast("long").alias("a"), landed.alias("b"), F.col("capture_id").alias("c"))
    ).otherwise(F.struct(captured.alias("a"), (-landed).alias("b"), (-F.col("capture_id")).alias("c")))
    charges_order = F.when(is_success(F.col("status")) | is_cma, status_order)
    return caps.groupBy("carrier", F.col("_lane").alias("lane_key")).agg(
        F.max_by("capture_id", status_order).alias("status_capture"),
        F.max_by("capture_id", charges_order).alias("charges_capture"),
    )


def attempt_rows(quote_captures: DataFrame) -> DataFrame:
    """One cleaned attempt-log row per capture."""
    return quote_captures.select(
        "capture_id",
        F.to_date("captured_at").alias("date"),
        F.col("captured_at").alias("attempted_at"),
        "carrier",
        "origin",
        "destination",
        F.lower(utrim(F.col("status"))).alias("status"),
        clean_message(F.col("message")).alias("message"),
    )


def logged_attempts(spark, log_path: str, dates: list) -> DataFrame | None:
    """``capture_id`` and ``date`` of the log's attempts of ``dates``; other dates' partitions are not read."""
    log = read_if_written(spark, log_path, "capture_id bigint, date date")
    return None if log is None else log.filter(F.col("date").isin(dates))


def append_attempts(spark, quote_captures: DataFrame, log_path: str) -> int:
    """Append attempts not yet logged to the date-partitioned attempt log at ``log_path``.

    ``capture_id`` identifies an attempt, and its time never changes, so a capture that was logged
    before is found among the attempts of its date. Appending captures twice adds nothing, and earlier
    contents stay. The new rows are staged to a checkpoint before the append, so that the log is not
    read while it is being written. Returns the number of rows appended.
    """
    new = attempt_rows(quote_captures).dropDuplicates(["capture_id"])
    dates = [row["date"] for row in new.select("date").distinct().collect()]
    logged = logged_attempts(spark, log_path, dates)
    if logged is not None:
        new = new.join(logged, ["capture_id", "date"], "left_anti").select(*new.columns)
    staged = new.checkpoint(eager=True)
    # Few files per date, and several tasks for a date with many attempts.
    staged.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(log_path)
    return staged.count()
