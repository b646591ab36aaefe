"""Hand-kept rate workbooks of several carriers and layouts into one table of typed rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators import cleaning
from freightlens.sources.workbooks import scan_workbook_tables

REQUIRED = ("route_id", "origin", "destination", "price")


def read_rate_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Raw rate rows of the workbooks under ``path``, which lie in one folder for each carrier.

    Headings match whatever their case, accents and spacing. A row without a number of its own is
    numbered by its place in the worksheet.
    """
    spellings = {name: accepted for name, accepted in cleaning.RATE_SHEET_HEADERS.items() if name != "carrier"}
    rows = scan_workbook_tables(spark, path, spellings, REQUIRED, cleaning.normalize_header)
    number = F.coalesce(F.col("row_no").try_cast("double").cast("bigint"), F.col("sheet_row"))
    return rows.withColumn("row_no", number).withColumnRenamed("folder", "carrier").drop("file", "sheet_row")


def ingest_rate_workbooks(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed flat rates of all workbooks, and the rows set aside with their reason."""
    rows = read_rate_workbooks(spark, path)
    return cleaning.conform_rate_sheets(rows), cleaning.rejected_rate_rows(rows)
