"""Route catalog, route flags, granite markups and the mapping of carrier lanes to routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.amounts import MONEY
from freightlens.functions.terms import clean_route_id
from freightlens.functions.text import utrim
from freightlens.operators.cleaning import clean_route_flags

DEFAULT_GRANITE_MARKUP = 200  # USD added to granite routes without a valid positive markup


def route_rows(route_sheet: DataFrame) -> DataFrame:
    """Catalog rows with clean route id and flags, origin and destination as written (one projection)."""
    flags = clean_route_flags(route_sheet, keep=("origin", "destination"))
    return flags.filter(F.col("route_id").isNotNull())


def route_import_flags(route_sheet: DataFrame) -> DataFrame:
    """Per clean route id: true when any of its rows has the import flag."""
    return route_rows(route_sheet).groupBy("route_id").agg(F.bool_or("include_import").alias("include_import"))


def route_catalog(route_sheet: DataFrame) -> DataFrame:
    """Distinct (route_id, origin, destination) with the first row number and the route's import flag.

    The import flag is taken over every row of the route id (any spelling of the
    endpoints), computed with a window on route_id so the catalog needs one shuffle.
    """
    rows = route_rows(route_sheet).withColumn(
        "_route_import", F.bool_or("include_import").over(Window.partitionBy("route_id"))
    )
    return rows.groupBy("route_id", "origin", "destination").agg(
        F.min("row_no").alias("pos"), F.first("_route_import").alias("include_import")
    )


def granite_markups(route_sheet: DataFrame) -> DataFrame:
    """USD markup per granite route: the largest row markup, a missing or non-positive one counting as 200."""
    rows = route_rows(route_sheet).filter(F.col("is_granite"))
    m = F.when(F.col("granite_markup") > 0, F.col("granite_markup")).otherwise(F.lit(DEFAULT_GRANITE_MARKUP).cast(MONEY))
    return rows.groupBy("route_id").agg(F.max(m).cast(MONEY).alias("markup"))


def special_destinations(route_sheet: DataFrame) -> DataFrame:
    """Trimmed destinations flagged special on any catalog row."""
    return (
        clean_route_flags(route_sheet, keep=("destination",))
        .filter(F.col("is_special"))
        .select(utrim(F.col("destination")).alias("dest_key"))
        .filter(F.col("dest_key").isNotNull())
        .distinct()
    )


def mapped_lanes(quote_captures: DataFrame, lane_sheet: DataFrame) -> DataFrame:
    """Captured lanes mapped to route ids, with the lane-sheet row that lists them (``sheet_row``).

    A lane listed under several route ids fans out; one without a match keeps a NULL
    route id. Endpoints are compared trimmed and case-sensitive; blank ones never match.
    """
    lanes = quote_captures.select("carrier", "lane_key", "origin", "destination").distinct()
    dtype = lane_sheet.schema["route_id"].dataType
    sheet = (
        lane_sheet.select(
            F.col("carrier").alias("_s_carrier"),
            utrim(F.col("origin")).alias("_s_origin"),
            utrim(F.col("destination")).alias("_s_destination"),
            clean_route_id(F.col("route_id"), dtype).alias("_s_route"),
            F.col("row_no").cast("bigint").alias("_s_row"),
        )
        .filter((F.col("_s_origin") != "") & (F.col("_s_destination") != ""))
    )
    cond = (
        (F.col("carrier") == F.col("_s_carrier"))
        & (utrim(F.col("origin")) == F.col("_s_origin"))
        & (utrim(F.col("destination")) == F.col("_s_destination"))
    )
    joined = lanes.join(sheet, cond, "left")
    return joined.groupBy("carrier", "lane_key", "origin", "destination", F.col("_s_route").alias("route_id")).agg(
        F.min("_s_row").alias("sheet_row")
    )


def attach_route_ids(quote_captures: DataFrame, lane_sheet: DataFrame) -> DataFrame:
    return mapped_lanes(quote_captures, lane_sheet).select("carrier", "lane_key", "origin", "destination", "route_id")


def lanes_with_flags(quote_captures: DataFrame, lane_sheet: DataFrame, route_sheet: DataFrame) -> DataFrame:
    """Mapped lanes with a route id and the route's import flag (false when unknown), with ``sheet_row``."""
    mapped = (
        mapped_lanes(quote_captures, lane_sheet)
        .filter(F.col("route_id").isNotNull())
        .groupBy("carrier", "lane_key", "route_id")
        .agg(F.min("sheet_row").alias("sheet_row"))
    )
    flags = route_import_flags(route_sheet)
    return mapped.join(flags, "route_id", "left").select(
        "carrier",
        "lane_key",
        "route_id",
        F.coalesce(F.col("include_import"), F.lit(False)).alias("include_import"),
        "sheet_row",
    )


def attach_route_flags(quote_captures: DataFrame, lane_sheet: DataFrame, route_sheet: DataFrame) -> DataFrame:
    return lanes_with_flags(quote_captures, lane_sheet, route_sheet).drop("sheet_row")
