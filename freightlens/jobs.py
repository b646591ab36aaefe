"""Job entry points: one function per job, taking ``(spark, data_dir)``.

Each reads the landed tables of ``data_dir`` and returns the job's result DataFrame with
default parameters: pricing jobs run as of the morning run after the latest capture
(04:00 São Paulo time), log reports as of the latest console line. Library functions in
``operators`` and ``plans`` take every parameter explicitly.

Jobs whose tables others build on (quote state, comparison, price lists, rejected rows) also
write them, each run to a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions import amounts as A
from freightlens.operators import (
    attempts, catalog, charges, cleaning, explain, extract, fx, ledger, logs, offers, pricing, quarantine, queue, rules, state,
)
from freightlens.plans import backfill
from freightlens.sources import files, pages, snapshots, workspace
from freightlens.plans.comparison import PricingRun, default_as_of, publish_price_lists
from freightlens.sources.tables import Tables

LOG = logging.getLogger(__name__)


def _run(spark: SparkSession, data_dir: str) -> PricingRun:
    return PricingRun(Tables(spark, data_dir))


def _capture_period(captures: DataFrame) -> tuple[datetime, datetime]:
    first, last = captures.agg(F.min("captured_at"), F.max("captured_at")).first()
    if last is None:
        raise ValueError("no captures")
    return first, last


def _run_with_stored_state(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> PricingRun:
    """A pricing run whose quote state is computed once and stored, for jobs that use it more than once."""
    run = PricingRun(Tables(spark, data_dir), as_of=as_of)
    lanes, charge_state = run.state
    stored = workspace.store(spark, "quote_state", lanes=lanes, charges=charge_state)
    run.state = stored["lanes"], stored["charges"]
    return run


def _run_for_price_lists(spark: SparkSession, data_dir: str) -> PricingRun:
    """A pricing run with stored quote state and amounts as quoted, which terminal charges are looked up in.

    The lookup's rules test the parsed currency many times; on stored values its code stays small enough
    for Spark to compile.
    """
    run = _run_with_stored_state(spark, data_dir)
    run.original_quotes = workspace.store(spark, "original_quotes", quotes=run.original_quotes)["quotes"]
    return run


def _run_at_latest_capture(spark: SparkSession, data_dir: str) -> PricingRun:
    latest = _capture_period(Tables(spark, data_dir).quote_captures)[1]
    return _run_with_stored_state(spark, data_dir, latest)


def logs_as_of(console_logs: DataFrame):
    """Latest console line time (UTC), the default end of the log reports' windows."""
    # As a number, so that the time zone of this process has no part in it.
    latest = console_logs.agg(F.unix_micros(F.max("logged_at").cast("timestamp"))).first()[0]
    if latest is None:
        raise ValueError("no console lines")
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=latest)


# ---- cleaning -------------------------------------------------------------------------

def clean_route_ids(spark, data_dir):
    t = Tables(spark, data_dir)
    return cleaning.clean_route_ids(t.route_sheet, t.lane_sheet, t.rate_sheet)


def clean_route_flags(spark, data_dir):
    return cleaning.clean_route_flags(Tables(spark, data_dir).route_sheet)


def clean_lanes(spark, data_dir):
    """Trimmed lanes; those with a blank endpoint are also written apart, as ``rejected``."""
    sheet = Tables(spark, data_dir).lane_sheet
    workspace.store(spark, "clean_lanes", rejected=cleaning.rejected_lanes(sheet))
    return cleaning.clean_lanes(sheet)


def conform_rate_sheets(spark, data_dir):
    """Typed flat rates; rows without a route id or a readable price are written as ``rejected``."""
    sheet = Tables(spark, data_dir).rate_sheet
    workspace.store(spark, "conform_rate_sheets", rejected=cleaning.rejected_rate_rows(sheet))
    return cleaning.conform_rate_sheets(sheet)


def clean_amounts(spark, data_dir):
    t = Tables(spark, data_dir)
    return cleaning.amount_texts(t.charge_lines, t.rate_sheet)


def split_money(spark, data_dir):
    t = Tables(spark, data_dir)
    return cleaning.money_texts(t.charge_lines, t.quote_captures)


def clean_currencies(spark, data_dir):
    t = Tables(spark, data_dir)
    return cleaning.currency_texts(t.charge_lines, t.quote_captures)


def clean_dthc(spark, data_dir):
    return cleaning.dthc_texts(Tables(spark, data_dir).rate_sheet)


def clean_free_time(spark, data_dir):
    return cleaning.free_time_texts(Tables(spark, data_dir).rate_sheet)


def clean_transit_time(spark, data_dir):
    t = Tables(spark, data_dir)
    return cleaning.transit_time_texts(t.rate_sheet, t.quote_captures)


def clean_messages(spark, data_dir):
    return cleaning.clean_messages(Tables(spark, data_dir).quote_captures)


def quarantine_bad_rows(spark, data_dir):
    """Write the rows that pricing can't use, with their reasons, and return them."""
    t = Tables(spark, data_dir)
    bad = quarantine.quarantine_bad_rows(t.route_sheet, t.lane_sheet, t.rate_sheet, t.quote_captures, t.charge_lines)
    return workspace.store(spark, "quarantine", rows=bad)["rows"]


# ---- catalog and lanes ----------------------------------------------------------------

def route_catalog(spark, data_dir):
    return catalog.route_catalog(Tables(spark, data_dir).route_sheet)


def granite_markups(spark, data_dir):
    return catalog.granite_markups(Tables(spark, data_dir).route_sheet)


def attach_route_ids(spark, data_dir):
    t = Tables(spark, data_dir)
    return catalog.attach_route_ids(t.quote_captures, t.lane_sheet)


def attach_route_flags(spark, data_dir):
    t = Tables(spark, data_dir)
    return catalog.attach_route_flags(t.quote_captures, t.lane_sheet, t.route_sheet)


# ---- FX and quote state ---------------------------------------------------------------

def load_fx_rates(spark, data_dir):
    run = _run(spark, data_dir)
    return run.rates


def _daily_rates(t: Tables) -> DataFrame:
    first, last = _capture_period(t.quote_captures)
    return backfill.daily_fx_rates(t.fx_payloads, backfill.period_days(t.spark, first.date(), last.date()))


def daily_fx_rates(spark, data_dir):
    """The exchange rates that the comparison of each morning of the captured period would have used."""
    return _daily_rates(Tables(spark, data_dir))


def charge_ledger(spark, data_dir):
    """Every landed charge with its original amount beside its USD amount at that day's rate."""
    t = Tables(spark, data_dir)
    return ledger.charge_ledger(t.quote_captures, t.charge_lines, _daily_rates(t))


def surcharge_trends(spark, data_dir):
    """Weekly median of each carrier's charges in USD, and how it changed."""
    return ledger.surcharge_trends(charge_ledger(spark, data_dir))


def _lines_of(t: Tables, carrier: str) -> DataFrame:
    caps = t.quote_captures.filter(F.col("carrier") == carrier).select("capture_id", "carrier")
    return t.charge_lines.join(caps, "capture_id").dropDuplicates(["capture_id", "line_no"])


def convert_usd_base(spark, data_dir):
    """Hapag charges in USD; the number of converted ones goes to the log."""
    run = _run(spark, data_dir)
    lines = A.with_amount(_lines_of(run.t, "hapag"), "_amt", F.col("amount"), "hapag").select(
        "capture_id", "line_no", "currency", F.col("_amt").alias("amount")
    )
    converted = fx.convert_base(lines, run.rates).select("capture_id", "line_no", "currency", "amount", "converted")
    stored = workspace.store(spark, "convert_usd_base", charges=converted)["charges"]
    LOG.info("converted %d charges to USD", fx.converted_count(stored))
    return stored


def convert_usd_direct(spark, data_dir):
    run = _run(spark, data_dir)
    lines = charges.maersk_money(_lines_of(run.t, "maersk")).select(
        "capture_id", "line_no", "charge_name", F.col("_cur").alias("currency"), F.col("_amt").alias("amount")
    )
    return fx.convert_direct(lines, run.rates).select("capture_id", "line_no", "currency", "amount", "converted")


def ingest_quotes(spark, data_dir):
    """Write the state of all lanes and their charges, and return the current quotes in USD."""
    run = _run(spark, data_dir)
    lanes, charge_state = run.state
    stored = workspace.store(spark, "quote_state", lanes=lanes, charges=charge_state)
    return state.current_quotes(stored["lanes"], stored["charges"], run.rates).select(*state.QUOTE_COLUMNS)


def _upsert(spark, data_dir, mode):
    """Store the state before the last 14 days, apply those days' captures to it and store the result."""
    run = _run(spark, data_dir)
    cutoff = run.as_of - timedelta(days=14)
    caps = run.captures
    before = caps.filter(F.col("landed_at") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
    batch = caps.filter(F.col("landed_at") >= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
    lanes, charge_state = state.build_state(before, run.t.charge_lines)
    old = workspace.store(spark, "quote_state", lanes=lanes, charges=charge_state)
    lanes, charge_state = state.upsert_state(old["lanes"], old["charges"], batch, run.t.charge_lines)
    new = workspace.store(spark, "quote_state", lanes=lanes, charges=charge_state)
    return state.current_quotes(new["lanes"], new["charges"], run.rates, state.all_modes(mode)).select(*state.QUOTE_COLUMNS)


def upsert_quotes_merge(spark, data_dir):
    return _upsert(spark, data_dir, "merge")


def upsert_quotes_replace(spark, data_dir):
    return _upsert(spark, data_dir, "replace")


def expire_quotes(spark, data_dir):
    run = _run(spark, data_dir)
    return run.expiry


def lane_history(spark, data_dir):
    return state.lane_history(Tables(spark, data_dir).quote_captures)


def failure_causes(spark, data_dir):
    """Causes of failed quote attempts, and how often the lane's next attempt succeeds."""
    return attempts.failure_causes(Tables(spark, data_dir).quote_captures)


def compact_quote_state(spark, data_dir):
    return state.compact_quote_state(Tables(spark, data_dir).quote_captures)


def refresh_queue(spark, data_dir, carrier: str = "hapag", k: int | None = None):
    t = Tables(spark, data_dir)
    return queue.refresh_queue(t.lane_sheet, t.quote_captures, carrier, k)


def lane_freshness(spark, data_dir):
    """Per carrier, the share of mapped lanes with a live quote at the time of the latest capture."""
    t = Tables(spark, data_dir)
    return queue.lane_freshness(t.quote_captures, t.lane_sheet, _capture_period(t.quote_captures)[1])


# ---- charges --------------------------------------------------------------------------

def categorize_charges(spark, data_dir):
    t = Tables(spark, data_dir)
    return rules.categorize_charges(t.charge_lines, t.quote_captures, t.charge_rules)


def charge_group_totals(spark, data_dir):
    t = Tables(spark, data_dir)
    return charges.charge_group_totals(t.charge_lines, t.quote_captures)


def currency_totals(spark, data_dir):
    t = Tables(spark, data_dir)
    return charges.currency_totals(t.charge_lines, t.quote_captures)


def pivot_charges(spark, data_dir):
    t = Tables(spark, data_dir)
    return charges.pivot_charges(t.charge_lines, t.quote_captures)


# ---- pricing --------------------------------------------------------------------------

def quote_totals(spark, data_dir):
    run = _run(spark, data_dir)
    return run.totals.select("carrier", "lane_key", "route_id", "base", "import", "total", "has_unconverted")


def all_carrier_prices(spark, data_dir):
    run = _run(spark, data_dir)
    return run.prices.select(*pricing.ITEMIZED_PRICE_COLUMNS)


def carrier_route_prices(spark, data_dir):
    return pricing.carrier_route_prices(_run(spark, data_dir).prices)


def carrier_price_matrix(spark, data_dir):
    run = _run(spark, data_dir)
    m = pricing.carrier_price_matrix(run.catalog, run.prices)
    return m.select("route_id", "origin", "destination", *[F.col(c).cast(A.MONEY).alias(c) for c in ("hapag", "cma", "one", "zim", "maersk")])


def best_carrier(spark, data_dir):
    return _run(spark, data_dir).comparison.select("route_id", "origin", "destination", "best_price", "best_carrier")


def winner_terms(spark, data_dir):
    c = _run(spark, data_dir).comparison
    return c.filter(F.col("best_carrier").isNotNull()).select(
        "route_id", "origin", "destination", "best_carrier", "transit_time", "free_time"
    )


def compare_carriers(spark, data_dir):
    """Write the comparison table and return it."""
    return workspace.store(spark, "compare_carriers", comparison=_run(spark, data_dir).comparison)["comparison"]


def dthc_by_route(spark, data_dir):
    return _run_for_price_lists(spark, data_dir).dthc


def winner_dthc(spark, data_dir):
    run = _run_for_price_lists(spark, data_dir)
    return pricing.winner_dthc(run.comparison, run.dthc).select("route_id", "origin", "destination", "best_carrier", "dthc")


def client_price_lists(spark, data_dir):
    """Publish one output per client list; return all lists with their route ids, for checking."""
    lists = workspace.store(spark, "client_price_lists", lists=_run_for_price_lists(spark, data_dir).price_lists)["lists"]
    publish_price_lists(lists, workspace.run_folder(spark, "published_lists"))
    return lists


def price_breakdown(spark, data_dir):
    """The charges that make up each route's best price at the time of the latest capture."""
    run = _run_at_latest_capture(spark, data_dir)
    stored = workspace.store(spark, "price_breakdown", prices=run.prices)
    run.prices = stored["prices"]
    compared = workspace.store(spark, "price_breakdown", comparison=run.comparison)["comparison"]
    lanes = explain.winning_lanes(compared, run.prices)
    won = run.lane_state.join(lanes, ["carrier", "lane_key"], "left_semi")
    quotes = state.current_quotes(won, run.state[1], run.rates)
    return explain.price_breakdown(compared, lanes, quotes, run.t.charge_rules)


def retained_charge_impact(spark, data_dir):
    """Routes whose price rests on charges that the carrier's latest quote no longer lists."""
    run = _run_at_latest_capture(spark, data_dir)
    totals = explain.latest_lane_totals(run.quotes, run.t.charge_rules)
    totals = workspace.store(spark, "retained_charge_impact", totals=totals)["totals"]
    run.totals = pricing.route_totals(run.lanes, totals)
    return explain.retained_charge_impact(run.comparison, run.lanes, totals, run.expiry)


def _one_list(spark, data_dir, name):
    return _run_for_price_lists(spark, data_dir).price_lists.filter(F.col("list_name") == name).drop("list_name")


def standard_price_list(spark, data_dir):
    return _one_list(spark, data_dir, "standard")


def granite_price_list(spark, data_dir):
    return _one_list(spark, data_dir, "granite")


def special_price_list(spark, data_dir):
    return _one_list(spark, data_dir, "special")


# ---- offers ---------------------------------------------------------------------------

def resolve_offer_dates(spark, data_dir):
    return offers.resolve_offer_dates(Tables(spark, data_dir).offer_cards)


def select_sailing(spark, data_dir):
    return offers.select_sailing(Tables(spark, data_dir).offer_cards)


def select_product(spark, data_dir):
    return offers.select_product(Tables(spark, data_dir).offer_cards)


def match_locations(spark, data_dir):
    t = Tables(spark, data_dir)
    return offers.match_locations(t.location_options, t.quote_captures)


def build_quote_requests(spark, data_dir):
    t = Tables(spark, data_dir)
    as_of = default_as_of(t.quote_captures).date()
    lo, hi = offers.default_request_window(as_of)
    return offers.build_quote_requests(t.lane_sheet, as_of, lo, hi, 28000)


# ---- logs -----------------------------------------------------------------------------

def _logs(spark, data_dir):
    t = Tables(spark, data_dir)
    return t.console_logs, logs_as_of(t.console_logs)


def recent_run_logs(spark, data_dir):
    lines, as_of = _logs(spark, data_dir)
    return logs.recent_run_logs(lines, as_of)


def failures_by_stage(spark, data_dir):
    lines, as_of = _logs(spark, data_dir)
    return logs.failures_by_stage(lines, as_of)


def run_success_rate(spark, data_dir):
    lines, as_of = _logs(spark, data_dir)
    return logs.run_success_rate(lines, as_of)


def run_durations(spark, data_dir):
    lines, as_of = _logs(spark, data_dir)
    return logs.run_durations(lines, as_of)


def upload_events(spark, data_dir):
    lines, as_of = _logs(spark, data_dir)
    return logs.upload_events(lines, as_of)


def run_kpis(spark, data_dir):
    return logs.run_kpis(Tables(spark, data_dir).console_logs)


def approx_run_duration_percentiles(spark, data_dir):
    return logs.approx_run_duration_percentiles(Tables(spark, data_dir).console_logs)


def classify_log_lines(spark, data_dir):
    return logs.classify_log_lines(Tables(spark, data_dir).console_logs)


def log_transitions(spark, data_dir):
    return logs.log_transitions(Tables(spark, data_dir).console_logs)


# ---- saved pages ----------------------------------------------------------------------

def _page_rows(spark, data_dir, carrier):
    return pages.carrier_page_rows(Tables(spark, data_dir).capture_pages, carrier)


def extract_grouped_charges(spark, data_dir):
    return extract.extract_grouped_charges(_page_rows(spark, data_dir, "hapag"))


def extract_itemized_charges(spark, data_dir):
    return extract.extract_itemized_charges(_page_rows(spark, data_dir, "maersk"))


def extract_rate_table(spark, data_dir):
    return extract.extract_rate_table(_page_rows(spark, data_dir, "cma"))


def extract_quote_details(spark, data_dir):
    t = Tables(spark, data_dir)
    return extract.extract_quote_details(_page_rows(spark, data_dir, "hapag"), t.capture_pages, t.quote_captures)


def classify_captures(spark, data_dir):
    return extract.classify_captures(Tables(spark, data_dir).capture_pages)


def ingest_page_charges(spark, data_dir):
    """Charge lines of saved pages; pages without any are written with their reason."""
    t = Tables(spark, data_dir)
    lines, without = extract.ingest_page_charges(t.capture_pages, t.quote_captures)
    workspace.store(spark, "ingest_page_charges", without_charges=without)
    return lines


def clean_text(spark, data_dir):
    t = Tables(spark, data_dir)
    return cleaning.text_values(t.route_sheet, t.quote_captures, t.location_options)


# ---- wide snapshots -------------------------------------------------------------------

def _snapshot_cells(run: PricingRun) -> DataFrame:
    return snapshots.snapshot_cells(run.quotes.select(*state.QUOTE_COLUMNS), snapshots.latest_lane_places(run.captures))


def write_quote_snapshot(spark, data_dir):
    """Publish the current quote state as one wide CSV folder per carrier, in place of the previous
    snapshot; return its long cells."""
    cells = workspace.store(spark, "quote_snapshot_cells", cells=_snapshot_cells(_run(spark, data_dir)))["cells"]
    snapshots.publish_snapshot(cells, workspace.job_folder(spark, "quote_snapshot"))
    return cells


def unpivot_charges(spark, data_dir):
    """Charges read back from the wide snapshot files written from the current quote state."""
    folder = workspace.run_folder(spark, "unpivot_charges")
    cells = workspace.store(spark, "quote_snapshot_cells", cells=_snapshot_cells(_run(spark, data_dir)))["cells"]
    snapshots.write_snapshot(cells, folder)
    scanned = snapshots.scan_quote_csv(spark, folder)
    carrier = F.regexp_extract(F.col("file"), r"/([^/]+)/[^/]+$", 1)
    return snapshots.unpivot_charges(scanned.select(carrier.alias("carrier"), F.col("key").alias("lane_key"), "column", "value"))


def comparison_csv_roundtrip(spark, data_dir):
    """Write the comparison as a semicolon CSV with decimal commas and read it back."""
    compared = _run(spark, data_dir).comparison
    folder = workspace.run_folder(spark, "comparison_csv")
    files.write_semicolon_csv(compared, folder)
    return files.read_semicolon_csv(spark, folder, compared.schema)


def append_attempts(spark, data_dir):
    """Append every capture to a new attempt log twice and return the log (each attempt once)."""
    captures = Tables(spark, data_dir).quote_captures
    log_path = workspace.run_folder(spark, "attempt_log")
    state.append_attempts(spark, captures, log_path)
    state.append_attempts(spark, captures, log_path)
    return spark.read.parquet(log_path).select(
        "capture_id", "date", "attempted_at", "carrier", "origin", "destination", "status", "message"
    )


def daily_price_run(spark, data_dir):
    """Run the daily pricing and reporting jobs into a new run folder; return the published lists."""
    from freightlens.plans.daily import daily_price_run as run_daily

    out = run_daily(spark, Tables(spark, data_dir), workspace.run_folder(spark, "daily_price_run"))
    return spark.read.parquet(out.price_lists)


def backfill_comparisons(spark, data_dir):
    """Comparisons for every morning from the first capture day to that after the last, one partition per day."""
    t = Tables(spark, data_dir)
    first, last = _capture_period(t.quote_captures)
    out = backfill.backfill_comparisons(t, first.date(), last.date() + timedelta(days=1))
    folder = workspace.run_folder(spark, "backfill_comparisons")
    backfill.write_backfill(out, folder)
    return spark.read.parquet(folder).select("day", "route_id", "origin", "destination", "best_price", "best_carrier")


def _compared_days(spark, data_dir) -> DataFrame:
    """Stored comparisons of every morning from the first to the last capture day."""
    t = Tables(spark, data_dir)
    first, last = _capture_period(t.quote_captures)
    days = backfill.backfill_comparisons(t, first.date(), last.date())
    return workspace.store(spark, "compared_days", days=days)["days"]


def price_changes(spark, data_dir):
    """Routes whose best price or carrier changed from one morning to the next."""
    return backfill.price_changes(_compared_days(spark, data_dir))


def carrier_win_share(spark, data_dir):
    """Share of catalog routes that each carrier wins per day."""
    return backfill.carrier_win_share(_compared_days(spark, data_dir))
