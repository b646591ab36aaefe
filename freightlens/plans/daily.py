"""The whole daily run: quote state, carrier comparison, client price lists and run health.

Each output is written once to its own folder. The quote state is read back for the comparison
and the terminal charges, and the comparison for the lists, so charges are folded once, the lineage of the lists starts at a stored table and a lost
executor never re-runs the whole pricing plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators import logs, state
from freightlens.plans.comparison import PricingRun, publish_price_lists, write_comparison
from freightlens.sources.tables import Tables


@dataclass
class DailyOutputs:
    folder: str
    comparison: str
    price_lists: str
    lane_state: str
    run_kpis: str


def daily_price_run(spark: SparkSession, tables: Tables, folder: str, as_of=None, logs_as_of=None) -> DailyOutputs:
    """Run the daily pricing and reporting jobs and write their outputs under ``folder``."""
    run = PricingRun(tables, as_of=as_of)
    out = DailyOutputs(
        folder=folder,
        comparison=f"{folder}/comparison",
        price_lists=f"{folder}/price_lists",
        lane_state=f"{folder}/quote_state",
        run_kpis=f"{folder}/run_kpis",
    )
    lanes, charges = run.state
    state.write_state(lanes, charges, out.lane_state)
    run.state = state.read_state(spark, out.lane_state)
    # Terminal charges are looked up in the amounts as quoted; stored, they keep Spark's generated code small.
    run.original_quotes.write.parquet(f"{folder}/original_quotes")
    run.original_quotes = spark.read.parquet(f"{folder}/original_quotes")
    write_comparison(run.comparison, out.comparison)
    stored = spark.read.parquet(out.comparison)
    lists = pricing_lists_from(run, stored)
    publish_price_lists(lists, out.price_lists)
    logs.run_kpis(tables.console_logs).write.parquet(out.run_kpis)
    return out


def pricing_lists_from(run: PricingRun, comparison: DataFrame) -> DataFrame:
    """Client lists from a stored comparison."""
    from freightlens.operators import catalog, pricing

    return pricing.client_price_lists(
        comparison,
        run.dthc,
        catalog.granite_markups(run.t.route_sheet),
        catalog.special_destinations(run.t.route_sheet),
    )
