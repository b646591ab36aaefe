"""Pricing rules: tag charges ocean, freight, export, import or dthc.

A rule matches a charge when its carrier equals the charge's carrier and each of its
non-NULL ``charge_group``, ``charge_name``, ``size`` and ``currency`` equals the charge's
value exactly. The most specific matching rule wins;
``dthc`` wins ties, and wins over any other rule if one of those that match sets a group.

However many rules there are, tagging takes one lookup per combination of fields that rules
set, at most sixteen. Rule tables of usual size are broadcast by Spark, so charges stay where
they are.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULE_FIELDS = ("charge_group", "charge_name", "size", "currency")
CATEGORIES = ("ocean", "freight", "export", "import", "dthc")

# Which categories count in a quote total: base always, import only on import routes.
BASE_CATEGORIES = ("ocean", "freight")
IMPORT_CATEGORIES = ("import",)


def categorize(charges: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``category`` and ``is_dthc`` to charge rows (columns carrier and the rule fields)."""
    set_fields = F.array_compact(F.array(*(F.when(F.col(f).isNotNull(), F.lit(f)) for f in RULE_FIELDS)))
    shaped = rules.withColumn("_fields", set_fields)
    shapes = sorted((tuple(row[0]) for row in shaped.select("_fields").distinct().collect()), key=lambda x: (-len(x), x))
    tagged, found = charges, []
    for i, fields in enumerate(shapes):
        keys = ("carrier", *fields)
        same = F.col("_fields") == (F.array(*map(F.lit, fields)) if fields else F.array().cast("array<string>"))
        # Of rules with equal conditions, dthc wins, then the first by name.
        best = F.when(F.max(F.col("category") == "dthc"), F.lit("dthc")).otherwise(F.min("category"))
        lookup = shaped.where(same).groupBy(*(F.col(k).alias(f"_{i}_{k}") for k in keys)).agg(best.alias(f"_{i}"))
        condition = reduce(and_, (F.col(k) == F.col(f"_{i}_{k}") for k in keys))
        tagged = tagged.join(lookup, condition, "left").drop(*(f"_{i}_{k}" for k in keys))
        found.append((fields, F.col(f"_{i}")))
    any_dthc = reduce(or_, (F.coalesce(c == "dthc", F.lit(False)) for _, c in found), F.lit(False))
    any_group = reduce(or_, (c.isNotNull() for fields, c in found if "charge_group" in fields), F.lit(False))
    chosen = []
    for size in sorted({len(fields) for fields, _ in found}, reverse=True):
        level = [c for fields, c in found if len(fields) == size]
        chosen += [*(F.when(c == "dthc", c) for c in level), *level]
    category = F.when(any_dthc & any_group, F.lit("dthc")).otherwise(F.coalesce(*chosen, F.lit(None).cast("string")))
    out = tagged.withColumn("category", category).drop(*(f"_{i}" for i in range(len(shapes))))
    return out.withColumn("is_dthc", F.coalesce(F.col("category") == "dthc", F.lit(False)))


def categorize_charges(charge_lines: DataFrame, quote_captures: DataFrame, rules: DataFrame) -> DataFrame:
    """Category of every distinct charge line, the carrier taken from its capture."""
    lines = charge_lines.select("capture_id", "line_no", *RULE_FIELDS).dropDuplicates(["capture_id", "line_no"])
    caps = quote_captures.select("capture_id", "carrier")
    tagged = categorize(lines.join(caps, "capture_id"), rules)
    return tagged.select("capture_id", "line_no", "category", "is_dthc")
