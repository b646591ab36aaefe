"""Find benchmark passages in documents, with some words replaced, by spaced seeds.

A seed hashes the words of a short window at the positions a fixed mask keeps. A replaced word
at a position that one of the masks ignores leaves that seed intact, so changed passages still
share seeds with their source. Seeds of documents are joined with those of the benchmark, and
each hit is verified by comparing the words around it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm import blocks

#: 1 keeps a word, 0 ignores it. However a fifth of 15 to 26 words is replaced, one of these hits.
MASKS = ("0011111", "0101111", "1110110")
#: Words compared to each side of a hit.
AROUND = 40
#: Size of the filter that spares most documents' seeds the join; it never hides a hit.
FILTER_BITS = 26


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_words: int = 12, percent: int = 80) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, n_equal``: each document's best overlap per item.

    An overlap is a run of ``n_words`` document words from ``first_word`` that stands against as
    many words of the item, ``n_equal`` of them equal. It needs ``least_words`` equal words, or all
    of a shorter item of at least seven, and equality of ``percent``. Up to 40 words to each side
    of a seed are measured. Case of A-Z and punctuation don't matter. Null or empty texts
    and rows without an id have no overlap.
    """
    seeds = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null").mapInArrow(
        lambda batches: _seeds(batches, None), "item_id long, at int, seed long, left int, words binary"
    )
    cells = F.explode(F.array(*_cells("seed")))
    bits = (
        seeds.select(cells.alias("cell"))
        .groupBy(F.shiftright("cell", 5).cast("int").alias("slot"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(cell & 31 as int))")).alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    table[bits["slot"].to_numpy()] = bits["bits"].to_numpy()
    # The filter has a fixed size of 8 MB, whatever the benchmark's.
    shared = documents.sparkSession.sparkContext.broadcast(table)
    hits = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(
        lambda batches: _seeds(batches, shared.value), "doc_id long, at int, seed long, left int, words binary"
    )
    items = seeds.select("item_id", "seed", F.col("left").alias("item_left"), F.col("words").alias("item_words"))
    found = hits.join(items, "seed").select(
        "doc_id", "item_id", "at", "left", "words", "item_left", "item_words"
    )
    overlaps = found.mapInArrow(
        lambda batches: _verified(batches, least_words, percent),
        "doc_id long, item_id long, first_word int, n_words int, n_equal int",
    )
    best = F.max(F.struct("n_equal", F.negative("n_words").alias("n"), F.negative("first_word").alias("at"))).alias("best")
    return (
        overlaps.groupBy("doc_id", "item_id")
        .agg(best)
        .select(
            "doc_id",
            "item_id",
            F.negative("best.at").alias("first_word"),
            F.negative("best.n").alias("n_words"),
            "best.n_equal",
        )
    )


def _cells(seed: str) -> list:
    return [F.expr(f"({seed} >> {shift}) & {(1 << FILTER_BITS) - 1}") for shift in (0, 32)]


_WORD = np.ones(256, bool)
for _low, _high in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _WORD[_low:_high] = False


def _seeds(batches: Iterable[pa.RecordBatch], table: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Seeds that pass the filter, each with the hashed words around it."""
    span = len(MASKS[0])
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for piece in blocks.pieces(batch.column(1)):
            found = blocks.words(piece, _WORD)
            hashes = blocks.word_hashes(piece, found, fold_case=True)
            rows = found.rows()
            starts = np.flatnonzero(rows[span - 1 :] == rows[: len(rows) - span + 1]) if len(rows) >= span else rows[:0]
            ats, seeds = [], []
            for number, mask in enumerate(MASKS):
                kept = [i for i, letter in enumerate(mask) if letter == "1"]
                seed = np.full(len(starts), number + 1, np.uint64)
                for i in kept:
                    seed = blocks.mix(seed + hashes[starts + i])
                passed = slice(None)
                if table is not None:
                    passed = np.ones(len(seed), bool)
                    for shift in (0, 32):
                        cell = (seed >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)
                        passed &= (table[cell >> np.uint64(5)] >> (cell & np.uint64(31)).astype(np.uint32)) & 1 == 1
                ats.append(starts[passed])
                seeds.append(seed[passed])
            at, seed = np.concatenate(ats), np.concatenate(seeds)
            if not len(at):
                continue
            row = rows[at]
            low = np.maximum(at - AROUND, found.row_starts[row])
            high = np.minimum(at + span + AROUND, found.row_starts[row + 1])
            short = (hashes >> np.uint64(32)).astype("<u4")
            yield pa.record_batch(
                [
                    pa.array(ids[piece.first + row]),
                    pa.array((at - found.row_starts[row]).astype(np.int32)),
                    pa.array(seed.view(np.int64)),
                    pa.array((at - low).astype(np.int32)),
                    pa.array([short[a:b].tobytes() for a, b in zip(low, high, strict=True)], pa.binary()),
                ],
                [batch.schema.names[0], "at", "seed", "left", "words"],
            )


def _verified(batches: Iterable[pa.RecordBatch], least_words: int, percent: int) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "item_id", "first_word", "n_words", "n_equal"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
    for batch in batches:
        rows = []
        for doc_id, item_id, at, left, words, item_left, item_words in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            own, other = np.frombuffer(words, "<u4"), np.frombuffer(item_words, "<u4")
            shared = min(left, item_left)
            a, b = own[left - shared :], other[item_left - shared :]
            size = min(len(a), len(b))
            start, length, equal = best_overlap(a[:size] == b[:size], percent)
            if equal >= min(least_words, len(other)):
                rows.append((doc_id, item_id, at - shared + start, length, equal))
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def best_overlap(equal: np.ndarray, percent: int) -> tuple[int, int, int]:
    """Start, length and equal words of the run with most equal words among those of ``percent``.

    An equal word counts ``100 - percent`` and a different one ``-percent``, so a run has at least
    ``percent`` of its words equal exactly if the running sum at its end is no lower than at its
    start. The first start that low has the most equal words for an end; of runs with as many
    equal words the shortest is taken.
    """
    places = np.flatnonzero(equal)
    if not len(places):
        return 0, 0, 0
    sums = np.concatenate([[0], np.cumsum(np.where(equal, 100 - percent, -percent))])
    before = np.concatenate([[0], np.cumsum(equal)])
    ends = places + 1
    skipped = before[np.searchsorted(-np.minimum.accumulate(sums), -sums[ends])]
    counts, lengths = before[ends] - skipped, ends - places[np.minimum(skipped, len(places) - 1)]
    best = int(np.argmax(counts * len(sums) - lengths))
    return int(ends[best] - lengths[best]), int(lengths[best]), int(counts[best])
