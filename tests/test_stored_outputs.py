"""Jobs that also write tables: what they store, and that a second run stores the same."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from freightlens import jobs
from freightlens.operators import state
from freightlens.plans.comparison import PricingRun
from freightlens.sources import workspace
from freightlens.sources.tables import Tables


def rows(table):
    return Counter(map(tuple, table.collect()))


def stored(spark, job):
    """The tables of each run of a job, oldest first."""
    root = Path(workspace.shared_root(spark).removeprefix("file:"), "freightlens", job)
    runs = sorted(root.iterdir(), key=lambda run: run.stat().st_mtime_ns)
    return [{p.name: spark.read.parquet(str(p)) for p in run.iterdir()} for run in runs]


def test_rejected_lanes_and_rates_are_written(spark, odd_dir):
    t = Tables(spark, odd_dir)
    lanes = jobs.clean_lanes(spark, odd_dir)
    rejected = stored(spark, "clean_lanes")[-1]["rejected"]
    blank = F.trim(F.coalesce("origin", F.lit(""))).eqNullSafe("") | F.trim(F.coalesce("destination", F.lit(""))).eqNullSafe("")
    assert rejected.count() == t.lane_sheet.where(blank).count() > 0
    assert lanes.where("valid").count() + rejected.count() == t.lane_sheet.count()
    rates = jobs.conform_rate_sheets(spark, odd_dir)
    rejected = stored(spark, "conform_rate_sheets")[-1]["rejected"]
    assert rejected.where("reason = 'blank route id'").count() + rates.count() == t.rate_sheet.count()


def test_quote_state_is_stored_and_runs_repeat(spark, small_dir):
    first, second = (rows(jobs.ingest_quotes(spark, small_dir)) for _ in range(2))
    runs = stored(spark, "quote_state")[-2:]
    assert first == second
    assert all(rows(runs[0][name]) == rows(runs[1][name]) for name in ("lanes", "charges"))


@pytest.mark.parametrize("mode", ["merge", "replace"])
def test_upsert_from_stored_state_equals_full_build(spark, small_dir, mode):
    run = PricingRun(Tables(spark, small_dir))
    full = state.ingest_quotes(run.captures, run.t.charge_lines, run.rates, state.all_modes(mode))
    assert rows(getattr(jobs, f"upsert_quotes_{mode}")(spark, small_dir)) == rows(full)


def test_each_client_list_is_published(spark, small_dir):
    lists = jobs.client_price_lists(spark, small_dir)
    folder = max(Path(workspace.shared_root(spark).removeprefix("file:"), "freightlens", "published_lists").iterdir())
    published = spark.read.parquet(str(folder))
    assert rows(published.groupBy("list_name").count()) == rows(lists.groupBy("list_name").count())
    assert "route_id" not in published.columns
