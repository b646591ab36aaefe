"""Cleaning jobs over the landed sheets and captures.

Each job keeps the raw value beside the clean one where that helps to find rejected
values, and works row by row with built-in expressions (no shuffle) unless it reports
distinct texts.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from freightlens.functions import amounts as A
from freightlens.functions import terms as T
from freightlens.functions.text import blank_to_null, clean_message, utrim

SHEETS = ("route_sheet", "lane_sheet", "rate_sheet")

# Lanes are keyed "origin-destination"; maersk writes "origin|destination".
LANE_SEPARATOR = {"maersk": "|"}
DEFAULT_LANE_SEPARATOR = "-"


def lane_key(carrier: Column, origin: Column, destination: Column) -> Column:
    sep = F.when(carrier == "maersk", F.lit("|")).otherwise(F.lit(DEFAULT_LANE_SEPARATOR))
    return F.concat(origin, sep, destination)


def clean_route_ids(route_sheet: DataFrame, lane_sheet: DataFrame, rate_sheet: DataFrame) -> DataFrame:
    """Every sheet row with its raw and join-ready route id."""
    parts = []
    for name, df in zip(SHEETS, (route_sheet, lane_sheet, rate_sheet)):
        dtype = df.schema["route_id"].dataType
        parts.append(
            df.select(
                F.lit(name).alias("sheet"),
                F.col("row_no").cast("bigint").alias("row_no"),
                F.col("route_id").cast("string").alias("route_id_raw"),
                T.clean_route_id(F.col("route_id"), dtype).alias("route_id"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_route_flags(route_sheet: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Import, special and granite flags of every catalog row, as the pricing rules read them."""
    dtype = route_sheet.schema["route_id"].dataType
    return route_sheet.select(
        F.col("row_no").cast("bigint").alias("row_no"),
        *keep,
        T.clean_route_id(F.col("route_id"), dtype).alias("route_id"),
        T.import_flag(F.col("import_flag")).alias("include_import"),
        T.filled_flag(F.col("special_flag")).alias("is_special"),
        T.filled_flag(F.col("granite_flag")).alias("is_granite"),
        T.plain_number(F.col("granite_markup")).alias("granite_markup"),
    )


def _lanes_with_validity(lane_sheet: DataFrame) -> DataFrame:
    dtype = lane_sheet.schema["route_id"].dataType
    o = F.coalesce(utrim(F.col("origin")), F.lit(""))
    d = F.coalesce(utrim(F.col("destination")), F.lit(""))
    valid = (o != "") & (d != "")
    return lane_sheet.select(
        F.col("row_no").cast("bigint").alias("row_no"),
        F.col("carrier"),
        T.clean_route_id(F.col("route_id"), dtype).alias("route_id"),
        o.alias("origin"),
        d.alias("destination"),
        F.when(valid, lane_key(F.col("carrier"), o, d)).alias("lane_key"),
        valid.alias("valid"),
        F.when(~valid, F.lit("blank lane")).alias("reason"),
    )


def clean_lanes(lane_sheet: DataFrame) -> DataFrame:
    """Trimmed lanes with their lane key.

    Blank maersk lanes stay with ``valid`` false and reason ``'blank lane'`` (they become
    error attempts); blank lanes of other carriers are dropped (see ``rejected_lanes``).
    """
    lanes = _lanes_with_validity(lane_sheet)
    return lanes.filter(F.col("valid") | (F.col("carrier") == "maersk"))


def rejected_lanes(lane_sheet: DataFrame) -> DataFrame:
    """Lanes with a blank endpoint, written apart from the valid ones."""
    return _lanes_with_validity(lane_sheet).filter(~F.col("valid"))


# Canonical rate-sheet columns and the header spellings accepted for them.
RATE_SHEET_HEADERS = {
    "carrier": ("CARRIER", "ARMADOR"),
    "route_id": ("ROUTE ID", "INDEXADOR"),
    "origin": ("ORIGIN", "ORIGEM"),
    "destination": ("DESTINATION", "PORTO DE DESTINO"),
    "price": ("PRICE", "PRECO FINAL (USD)"),
    "transit_time": ("TRANSIT TIME", "TEMPO DE TRANSPORTE"),
    "free_time": ("FREE TIME",),
    "dthc": ("DTHC",),
    "row_no": ("ROW NO",),
}
RATE_SHEET_REQUIRED = ("route_id", "price")


def normalize_header(name: str) -> str:
    """Header text for matching: accents removed, upper case, '_' and whitespace runs as one space."""
    text = unicodedata.normalize("NFKD", str(name).replace("\ufeff", ""))
    text = "".join(ch for ch in text if not unicodedata.combining(ch))
    return " ".join(text.replace("_", " ").upper().split())


def conform_headers(
    df: DataFrame, spec: dict[str, tuple[str, ...]], required: tuple[str, ...]
) -> DataFrame:
    """Rename columns to canonical names, matching case-, accent- and spacing-insensitively.

    The first column that matches a name wins. Missing required columns fail the job;
    missing optional ones are added as NULL text.
    """
    by_norm: dict[str, str] = {}
    for col in df.columns:
        by_norm.setdefault(normalize_header(col), col)
    chosen: dict[str, str] = {}
    for canonical, aliases in spec.items():
        for alias in (canonical,) + aliases:
            hit = by_norm.get(normalize_header(alias))
            if hit is not None:
                chosen[canonical] = hit
                break
    missing = [c for c in required if c not in chosen]
    if missing:
        raise ValueError(f"missing required column(s) {missing}; found {df.columns}")
    cols = []
    for canonical in spec:
        if canonical in chosen:
            cols.append(F.col(f"`{chosen[canonical]}`").alias(canonical))
        else:
            cols.append(F.lit(None).cast("string").alias(canonical))
    return df.select(*cols)


def conformed_rate_rows(rate_sheet: DataFrame) -> DataFrame:
    df = conform_headers(rate_sheet, RATE_SHEET_HEADERS, RATE_SHEET_REQUIRED)
    dtype = df.schema["route_id"].dataType
    if isinstance(df.schema["price"].dataType, NumericType):
        price = F.col("price").cast(A.MONEY)
    else:
        price = A.parse_amount(F.col("price"), "sheet")
    return df.select(
        F.col("row_no").cast("bigint").alias("row_no"),
        F.col("carrier"),
        T.clean_route_id(F.col("route_id"), dtype).alias("route_id"),
        F.col("price").cast("string").alias("price_raw"),
        price.alias("price"),
        blank_to_null(F.col("transit_time")).alias("transit_time"),
        blank_to_null(F.col("free_time")).alias("free_time"),
        A.clean_dthc(F.col("dthc")).alias("dthc"),
    )


def conform_rate_sheets(rate_sheet: DataFrame) -> DataFrame:
    """Typed flat rates: clean route id, USD price (sheet dialect) and trimmed terms.

    Rows without a route id are left out here and reported by ``rejected_rate_rows``;
    a missing route-id or price column fails the job.
    """
    rows = conformed_rate_rows(rate_sheet)
    return rows.filter(F.col("route_id").isNotNull()).select(
        "row_no", "carrier", "route_id", "price", "transit_time", "free_time", "dthc"
    )


def rejected_rate_rows(rate_sheet: DataFrame) -> DataFrame:
    """Rate-sheet rows set aside: blank route id, or a price that does not parse."""
    rows = conformed_rate_rows(rate_sheet)
    blank = rows.filter(F.col("route_id").isNull()).select(
        "row_no", F.lit("blank route id").alias("reason")
    )
    bad = rows.filter(F.col("price_raw").isNotNull() & F.col("price").isNull()).select(
        "row_no", F.lit("bad price").alias("reason")
    )
    return blank.unionByName(bad)


def amount_texts(charge_lines: DataFrame, rate_sheet: DataFrame) -> DataFrame:
    """Each distinct amount text (charge amounts, quantities, sheet prices) in all four dialects."""
    texts = (
        charge_lines.select(F.col("amount").alias("text"))
        .unionByName(charge_lines.select(F.col("quantity").alias("text")))
        .unionByName(rate_sheet.select(F.col("price").cast("string").alias("text")))
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    dialects = F.explode(F.array(*[F.lit(d) for d in A.DIALECTS])).alias("dialect")
    per_dialect = texts.select("text", dialects)
    return A.with_amount(per_dialect, "amount", F.col("text"), F.col("dialect")).select("text", "dialect", "amount")


def money_texts(charge_lines: DataFrame, quote_captures: DataFrame) -> DataFrame:
    """Each distinct money text split into currency and amount."""
    texts = (
        charge_lines.select(F.col("amount").alias("text"))
        .unionByName(charge_lines.select(F.col("unit_price").alias("text")))
        .unionByName(quote_captures.select(F.col("total_amount").alias("text")))
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    return A.with_money(texts, "currency", "amount", F.col("text")).select("text", "currency", "amount")


def currency_texts(charge_lines: DataFrame, quote_captures: DataFrame) -> DataFrame:
    """Each distinct currency cell with its loose and strict three-letter code."""
    texts = (
        charge_lines.select(F.col("currency").alias("text"))
        .unionByName(quote_captures.select(F.col("total_currency").alias("text")))
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    return texts.select(
        "text",
        A.currency_loose(F.col("text")).alias("loose"),
        A.currency_strict(F.col("text")).alias("strict"),
    )


def dthc_texts(rate_sheet: DataFrame) -> DataFrame:
    """Each distinct DTHC text as ``'<amount> <CUR>'``."""
    texts = rate_sheet.select(F.col("dthc").alias("text")).filter(F.col("text").isNotNull()).distinct()
    return texts.select("text", A.clean_dthc(F.col("text")).alias("dthc"))


def free_time_texts(rate_sheet: DataFrame) -> DataFrame:
    texts = rate_sheet.select(F.col("free_time").alias("text")).filter(F.col("text").isNotNull()).distinct()
    return texts.select("text", T.clean_free_time(F.col("text")).alias("free_time"))


def transit_time_texts(rate_sheet: DataFrame, quote_captures: DataFrame) -> DataFrame:
    texts = (
        rate_sheet.select(F.col("transit_time").alias("text"))
        .unionByName(quote_captures.select(F.col("transit_time").alias("text")))
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    return texts.select("text", T.format_transit_time(F.col("text")).alias("transit_time"))


def clean_messages(quote_captures: DataFrame) -> DataFrame:
    """Attempt messages without URLs and clutter, ready for reports."""
    return quote_captures.filter(F.col("message").isNotNull()).select(
        "capture_id", clean_message(F.col("message")).alias("message")
    )


def text_values(route_sheet: DataFrame, quote_captures: DataFrame, location_options: DataFrame) -> DataFrame:
    """Each distinct place name or suggestion text, repaired and folded for matching."""
    from freightlens.functions.fold import repaired_and_folded

    texts = (
        route_sheet.select(F.col("origin").alias("text"))
        .unionByName(route_sheet.select(F.col("destination").alias("text")))
        .unionByName(quote_captures.select(F.col("origin").alias("text")))
        .unionByName(quote_captures.select(F.col("destination").alias("text")))
        .unionByName(location_options.select(F.col("option_text").alias("text")))
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    return texts.select("text", repaired_and_folded(F.col("text")).alias("_t")).select("text", "_t.repaired", "_t.folded")
