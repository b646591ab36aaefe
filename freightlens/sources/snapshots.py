"""Wide quote snapshots: one row per lane, one column per charge.

The engine keeps charges long (one row per lane and charge). The wide layout is only an
exchange format for people and spreadsheets, so it is produced and read here:

* ``snapshot_cells``   long (carrier, lane_key, column, value) rows in snapshot naming
* ``write_snapshot``   one wide CSV folder per carrier
* ``publish_snapshot`` the same as the current snapshot, in place of the previous one
* ``scan_quote_csv``   wide CSV files of any layout back to long cells
* ``unpivot_charges``  snapshot charge columns back to charge rows
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from math import ceil
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from freightlens.carriers import CARRIER_SETTINGS
from freightlens.functions.amounts import MONEY
from freightlens.functions.text import utrim
from freightlens.operators.charges import OCEAN_ALIAS, snapshot_cells as charge_cells
from freightlens.sources import versions

# Fixed columns of every snapshot, in order; charge columns follow.
BASE_COLUMNS = ("key", "origin", "destination", "last_attempt_at", "quoted_at", "status", "message")
TIME_COLUMNS = ("last_attempt_at", "quoted_at")
CURRENCY_SUFFIX = " | Curr"
SUMMARY_COLUMNS = (OCEAN_ALIAS[1], OCEAN_ALIAS[1] + " Curr")
# Carriers whose snapshot sorts charge columns by name (the others keep first-seen order).
SORTED_CHARGE_COLUMNS = ("hapag", "cma")
BYTE_ORDER_MARK = "\ufeff"
CELLS_PER_TASK = 250_000  # laid out in wide rows, which take far more memory than the same rows compressed


def _text(c: Column) -> Column:
    return c.cast("string")


def snapshot_cells(quotes: DataFrame, lane_places: DataFrame) -> DataFrame:
    """Long snapshot cells of current quotes: fixed columns plus charge columns.

    ``quotes`` are rows of the current quote state (one per lane and charge, amounts as
    stored); ``lane_places`` gives (carrier, lane_key, origin, destination) per lane.
    """
    lanes = (
        quotes.select("carrier", "lane_key", "last_attempt_at", "quoted_at", "status", "message")
        .dropDuplicates(["carrier", "lane_key"])
        .join(lane_places, ["carrier", "lane_key"], "left")
    )
    base = lanes.select(
        "carrier",
        "lane_key",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("column"), _text(F.col("lane_key" if name == "key" else name)).alias("value"))
                    for name in BASE_COLUMNS
                ]
            )
        ),
    )
    charged = quotes.filter(F.col("charge_name").isNotNull()).select(
        "carrier", "lane_key", "charge_group", "charge_name", "size", "currency",
        _text(F.col("amount")).alias("amount"), F.lit(0).alias("line_no"),
    )
    charges = charge_cells(charged).select("carrier", "lane_key", "column", "value")
    return base.unionByName(charges).filter(F.col("value").isNotNull())


def latest_lane_places(quote_captures: DataFrame) -> DataFrame:
    """Origin and destination of each lane's latest capture."""
    order = F.struct("captured_at", "capture_id")
    return quote_captures.groupBy("carrier", "lane_key").agg(
        F.max_by("origin", order).alias("origin"), F.max_by("destination", order).alias("destination")
    )


def _charge_columns(cells: DataFrame, carrier: str) -> list[str]:
    names = (
        cells.filter((F.col("carrier") == carrier) & ~F.col("column").isin(*BASE_COLUMNS))
        .groupBy("column")
        .agg(F.min("lane_key").alias("first_lane"))
    )
    rows = names.collect()
    if carrier in SORTED_CHARGE_COLUMNS:
        return sorted(r["column"] for r in rows)
    return [r["column"] for r in sorted(rows, key=lambda r: (r["first_lane"], r["column"]))]


def wide_snapshot(cells: DataFrame, carrier: str) -> DataFrame:
    """One carrier's wide snapshot: fixed columns, then its charge columns; rows by lane key."""
    columns = list(BASE_COLUMNS) + _charge_columns(cells, carrier)
    mine = cells.filter(F.col("carrier") == carrier)
    dealt = mine.repartitionByRange(max(1, ceil(mine.count() / CELLS_PER_TASK)), "lane_key")
    wide = dealt.groupBy("lane_key").pivot("column", columns).agg(F.first("value"))
    return wide.orderBy("lane_key").select(*[F.col(f"`{c}`") for c in columns])


def write_snapshot(
    cells: DataFrame, path: str, carriers: tuple[str, ...] | None = None, byte_order_mark: bool = False
) -> list[str]:
    """Write one wide CSV folder per carrier to new folders under ``path`` (``<path>/<carrier>``).

    Cells are quoted when needed, so messages with quotes and line breaks survive. Some spreadsheet
    programs read UTF-8 only after a byte-order mark. Returns the folders written.
    """
    carriers = carriers or tuple(r["carrier"] for r in cells.select("carrier").distinct().collect())
    out = []
    for carrier in carriers:
        target = f"{path.rstrip('/')}/{carrier}"
        wide = wide_snapshot(cells, carrier)
        if byte_order_mark:
            wide = wide.withColumnRenamed(BASE_COLUMNS[0], BYTE_ORDER_MARK + BASE_COLUMNS[0])
        (
            wide.write
            .option("header", True)
            .option("escape", '"')
            .option("quoteAll", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(target)
        )
        out.append(target)
    return out


def publish_snapshot(cells: DataFrame, root: str) -> str:
    """Replace the current snapshot under ``root``; return the folder of the new one.

    ``versions.current_version`` names the folder to read. It holds the previous snapshot until
    the files of all carriers are written.
    """
    folder = versions.new_version(root)
    write_snapshot(cells, folder)
    versions.publish(cells.sparkSession, root, folder)
    return folder


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"')


def header_layouts(spark: SparkSession, path: str, pattern: str = "*.csv") -> list[tuple[list[str], list[str]]]:
    """(column names, files) of each header found in the files under ``path``.

    A first line with an open quote goes on in the next line, so such a file is a layout by itself.
    """
    lines = (
        spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", True).text(path)
        .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
        .withColumn("order", F.monotonically_increasing_id())
    )
    first = lines.filter("start = 0").groupBy("file").agg(F.min_by("value", "order").alias("header"))
    files_by_header = defaultdict(list)
    for row in first.collect():
        open_quote = row["header"].count('"') % 2
        files_by_header[row["header"], row["file"] if open_quote else None].append(unquote(row["file"]))
    layouts = []
    for files in files_by_header.values():
        names = _csv_reader(spark).csv(files[0]).columns
        layouts.append(([name.removeprefix(BYTE_ORDER_MARK) for name in names], sorted(files)))
    return layouts


def _scan_layout(spark: SparkSession, names: list[str], files: list[str]) -> DataFrame:
    """Cells of all files with one header, read together."""
    schema = StructType([StructField(name, StringType()) for name in names])
    # A file with line breaks in its cells is read by one task, so its rows have consecutive numbers in file
    # order. Only the first number of each file is looked up; the wide rows are neither moved nor sorted.
    rows = _csv_reader(spark).schema(schema).csv(files).select(
        F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_order"), F.struct("*").alias("_row")
    )
    starts = rows.groupBy("_file").agg(F.min("_order").alias("_start"))

    def cell(name: str) -> Column:
        return F.col("_row").getField(name) if name in names else F.lit(None).cast("string")

    cells = [F.struct(F.lit(name).alias("column"), cell(name).alias("value")) for name in names if name not in BASE_COLUMNS]
    return rows.join(F.broadcast(starts), "_file").select(
        F.col("_file").alias("file"),
        (F.col("_order") - F.col("_start") + 1).alias("pos"),
        *[cell(name).try_cast("timestamp_ntz").alias(name) if name in TIME_COLUMNS else cell(name).alias(name) for name in BASE_COLUMNS],
        F.inline(F.array(*cells) if cells else F.expr("CAST(array() AS array<struct<column: string, value: string>>)")),
    ).filter("value <> ''")


def scan_quote_csv(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Long cells of every wide snapshot file under ``path``, whatever its charge columns.

    One row per file row and non-empty charge cell, with the fixed columns as text (a
    fixed column missing from a file is NULL) and ``pos``, the row's position in its file
    from 1. Header names are kept exactly; values are the cell text unchanged. Files with the
    same header are read in one scan.
    """
    layouts = header_layouts(spark, path, pattern)
    if not layouts:
        raise FileNotFoundError(f"no snapshot files under {path}")
    return reduce(DataFrame.unionByName, [_scan_layout(spark, names, files) for names, files in layouts])


def unpivot_charges(cells: DataFrame) -> DataFrame:
    """Charge rows from snapshot cells (carrier, lane_key, column, value).

    hapag ``group | item | size`` columns pair with their ``| Curr`` column; maersk
    ``CUR name`` columns carry the currency before the first space; cma columns are the
    names. Fixed and summary columns are not charges. Group and size that the layout does
    not carry come from the carrier's page defaults.
    """
    charge = cells.filter(~F.col("column").isin(*BASE_COLUMNS, *SUMMARY_COLUMNS))
    is_curr = F.col("column").endswith(CURRENCY_SUFFIX)
    amounts = charge.filter(~is_curr | (F.col("carrier") != "hapag"))
    currencies = charge.filter(is_curr & (F.col("carrier") == "hapag")).select(
        "carrier", "lane_key",
        F.expr(f"substring(column, 1, length(column) - {len(CURRENCY_SUFFIX)})").alias("column"),
        F.col("value").alias("_curr"),
    )
    joined = amounts.join(currencies, ["carrier", "lane_key", "column"], "left")
    parts = F.split(F.col("column"), r" \| ")
    maersk_cur = F.regexp_extract(F.col("column"), r"^(\S+) ", 1)
    maersk_name = F.regexp_extract(F.col("column"), r"^\S+ (.*)$", 1)
    group = F.lit(None).cast("string")
    size = F.lit(None).cast("string")
    for carrier, cfg in CARRIER_SETTINGS.items():
        if cfg.get("page_group") is not None:
            group = F.when(F.col("carrier") == carrier, F.lit(cfg["page_group"])).otherwise(group)
        if cfg.get("page_size") is not None:
            size = F.when(F.col("carrier") == carrier, F.lit(cfg["page_size"])).otherwise(size)
    is_hapag = F.col("carrier") == "hapag"
    is_maersk = F.col("carrier") == "maersk"
    return joined.select(
        "carrier",
        "lane_key",
        F.when(is_hapag, F.nullif(parts[0], F.lit(""))).otherwise(group).alias("charge_group"),
        F.when(is_hapag, parts[1]).when(is_maersk, maersk_name).otherwise(F.col("column")).alias("charge_name"),
        F.when(is_hapag, parts[2]).otherwise(size).alias("size"),
        F.when(is_hapag, F.col("_curr")).when(is_maersk, F.when(maersk_cur != "UNK", maersk_cur)).alias("currency"),
        utrim(F.col("value")).try_cast(MONEY).alias("amount"),
    )
