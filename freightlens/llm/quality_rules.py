"""Quality rules whose cutoffs come with a guarantee on how much good text they reject.

Labelled documents are a holdout for a fixed list of rules. For each stratum and rule, cutoffs
are tried from lenient to strict. One is allowed while an exact binomial test rejects that the
rule's false-rejection rate exceeds its share of ``limit``; the first failure ends the
sequence, which needs no correction within it, and the error level is divided by the number of
sequences. With confidence ``1 - error`` the rules together then reject at most ``limit`` of
the good documents in every stratum. Among allowed cutoffs the one that best tells junk from
good text is used, so good text isn't given up for nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm import blocks
from freightlens.llm.tables import settle

#: Rates that are high in junk, with the cutoffs to try.
RULES = {
    "symbol_rate": [round(x, 3) for x in np.geomspace(0.02, 5, 40)],
    "repeat_rate": [round(x, 3) for x in np.geomspace(0.02, 0.5, 40)],
    "duplicate_line_rate": [round(x, 3) for x in np.geomspace(0.02, 1, 40)],
    "word_length": [round(x, 3) for x in np.geomspace(5, 60, 40)],
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_NEWLINE = np.zeros(256, bool)
_NEWLINE[10] = True
_CHARACTER = ~blocks.WHITE_SPACE & ((np.arange(256) & 0xC0) != 0x80)


def text_counts(documents: DataFrame) -> DataFrame:
    """``doc_id, stratum`` and the counts below for every document; a null text has no words.

    ``n_words`` words, ``word_chars`` code points in them, ``n_symbols`` characters of
    ``#*$%&|<>``, ``n_lines`` lines with a word, ``n_dup_lines`` those equal to an earlier line,
    ``n_repeat_words`` words in 3-word windows that the text holds twice or more.
    """
    schema = "doc_id long, stratum string, " + ", ".join(f"{name} long" for name in COUNTS)
    stratum = F.coalesce("lang", F.lit("")) if "lang" in documents.columns else F.lit("")
    return documents.select(F.col("doc_id").cast("long"), stratum.alias("stratum"), "text").mapInArrow(_count, schema)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.zeros((0, len(COUNTS)), np.int64), *map(count_piece, blocks.pieces(batch.column(2)))]
        columns = [pa.array(column) for column in np.concatenate(found).T.copy()]
        yield pa.record_batch([*batch.columns[:2], *columns], ["doc_id", "stratum", *COUNTS])


def count_piece(piece: blocks.Piece) -> np.ndarray:
    """One row of ``COUNTS`` per text."""
    rows = len(piece)

    def per_row(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return np.diff(sums[piece.offsets])

    def distinct(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        _, first = np.unique(_within_row(row, hashes), return_index=True)
        return np.bincount(row[first], minlength=rows)

    words = blocks.words(piece)
    lines = blocks.words(piece, _NEWLINE)
    sums = blocks.prefix_sums(piece.data)
    inside = np.concatenate([[0], np.cumsum(~blocks.WHITE_SPACE[piece.data])])
    worded = inside[lines.end] > inside[lines.start]
    line_row = lines.rows()[worded]
    line_hashes = blocks.range_hashes(sums, lines.start[worded], lines.end[worded])
    n_lines = np.bincount(line_row, minlength=rows)

    word_row = words.rows()
    repeated = np.zeros(len(word_row), bool)
    if len(word_row) > 2:
        triples = blocks.sequence_hashes(blocks.range_hashes(sums, words.start, words.end), 3)
        at = np.flatnonzero(word_row[2:] == word_row[:-2])
        keys = _within_row(word_row[at], triples[at])
        order = np.argsort(keys)
        equal = keys[order[1:]] == keys[order[:-1]]
        again = np.zeros(len(at), bool)
        again[order[1:][equal]] = again[order[:-1][equal]] = True
        for i in range(3):
            repeated[at[again] + i] = True
    return np.stack(
        [
            np.diff(words.row_starts),
            per_row(_CHARACTER[piece.data]),
            per_row(_SYMBOLS[piece.data]),
            n_lines,
            n_lines - distinct(line_row, line_hashes),
            np.bincount(word_row[repeated], minlength=rows),
        ],
        axis=1,
    )


def _within_row(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return blocks.mix(hashes + blocks.mix(row.astype(np.uint64)))


def _with_rates(counts: DataFrame) -> DataFrame:
    words = F.greatest("n_words", F.lit(1))
    return counts.withColumns(
        {
            "symbol_rate": F.col("n_symbols") / words,
            "repeat_rate": F.col("n_repeat_words") / words,
            "duplicate_line_rate": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "word_length": F.col("word_chars") / words,
            "base_failed": F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"),
        }
    )


def rejection_is_rare(rejected: int, total: int, limit: float, error: float) -> bool:
    """Exact binomial test: were the true rate ``limit``, so few rejections had chance <= ``error``."""
    if rejected >= total * limit:
        return False
    steps = np.arange(rejected)
    terms = np.log((total - steps) / (steps + 1)) + np.log(limit / (1 - limit))
    logs = total * np.log1p(-limit) + np.concatenate([[0.0], np.cumsum(terms)])
    top = logs.max()
    return bool(top + np.log(np.exp(logs - top).sum()) <= np.log(error))


def choose_cutoffs(counts: DataFrame, labels: DataFrame, limit: float, error: float) -> list[tuple[str, str, float]]:
    """``(stratum, rule, cutoff)`` wherever the labelled documents allow a cutoff."""
    # How many cutoffs of a rule a document's rate exceeds; only such small histograms are collected.
    levels = ", ".join(
        f"struct('{rule}' as rule, size(filter(array({', '.join(f'{x}D' for x in cutoffs)}), x -> {rule} > x)) as level)"
        for rule, cutoffs in RULES.items()
    )
    rated = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    histogram = (
        _with_rates(counts)
        .where("not base_failed")
        .join(rated, "doc_id")
        .select("stratum", (F.col("quality") > 0).alias("good"), F.expr(f"explode(array({levels})) as x"))
        .groupBy("stratum", "x.rule", "x.level", "good")
        .count()
        .collect()
    )
    found: dict[tuple[str, str], np.ndarray] = defaultdict(lambda: np.zeros((2, 41), np.int64))
    for stratum, rule, level, good, count in histogram:
        found[stratum, rule][int(good), level] += count
    chosen = []
    for (stratum, rule), table in sorted(found.items()):
        # Column i: documents that the i-th cutoff rejects.
        junk, good = table[:, ::-1].cumsum(axis=1)[:, ::-1][:, 1:]
        total, best = int(table[1].sum()), 0
        for i in reversed(range(len(RULES[rule]))):
            if not rejection_is_rare(int(good[i]), total, limit / len(RULES), error / len(found)):
                break
            if junk[i] - good[i] > best:
                best, cutoff = junk[i] - good[i], RULES[rule][i]
        if best:
            chosen.append((stratum, rule, float(cutoff)))
    return chosen


def judge_quality(documents: DataFrame, labels: DataFrame, limit: float = 0.05, error: float = 0.05) -> DataFrame:
    """One row per document: ``doc_id``, the counts, ``base_failed, kept, failed_rules``.

    A document of under 50 words, or with over half of them in repeated 3-word windows, fails
    the base rules. The others face the cutoffs chosen from ``labels(doc_id, quality)`` within
    their stratum, ``lang`` where the table has it. A stratum with too few labelled documents
    for the guarantee has no cutoffs, and neither has any without labels.
    """
    counts = settle(text_counts(documents))
    cutoffs = choose_cutoffs(counts, labels, limit, error)
    table = documents.sparkSession.createDataFrame(cutoffs, "stratum string, rule string, cutoff double")
    table = table.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    failed = F.filter(
        F.array(*(F.when(F.col(rule) > F.col("cutoffs")[rule], F.lit(rule)) for rule in RULES)),
        lambda x: x.isNotNull(),
    )
    return (
        _with_rates(counts)
        .join(table, "stratum", "left")
        .withColumn("failed_rules", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .select("doc_id", *COUNTS, "base_failed", "kept", "failed_rules")
    )
