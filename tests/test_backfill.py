"""The one-plan backfill equals the pricing run computed separately for each morning."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from freightlens.plans import backfill
from freightlens.plans.comparison import PricingRun
from freightlens.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_matches_each_morning(spark, data_root, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    days = [datetime(2026, 2, 2), datetime(2026, 3, 15), datetime(2026, 4, 3)]
    out = backfill.backfill_comparisons(t, days[0].date(), days[-1].date())
    for d in days:
        as_of = d.replace(hour=4)
        caps = t.quote_captures.filter(F.col("captured_at") < F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
        ref = PricingRun(t, as_of=as_of, captures=caps).comparison.select(
            "route_id", "origin", "destination", "best_price", "best_carrier"
        )
        mine = out.filter(F.col("day") == F.lit(d.date())).drop("day")
        assert mine.exceptAll(ref).count() == 0
        assert ref.exceptAll(mine).count() == 0


def test_backfill_writes_few_files_for_a_day(spark, scratch_dir):
    rows = spark.range(0, 400, numPartitions=8).selectExpr("id AS route_id", "date_add(date'2026-03-01', int(id % 5)) AS day")
    backfill.write_backfill(rows, f"{scratch_dir}/days")
    assert len(list(Path(scratch_dir, "days").glob("day=*/*.parquet"))) == 5
    assert spark.read.parquet(f"{scratch_dir}/days").count() == 400
