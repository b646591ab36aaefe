"""Hashed presence features of whole texts, for small linear models trained with numpy.

A text's features are its distinct lower-cased runs of letters and digits and its distinct
runs of other visible characters, hashed to 32 bits. A model looks at the few hundred that
its training sample shows to matter, so scoring is one table lookup per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm import blocks

_ALPHANUMERIC = np.zeros(256, bool)
for _low, _high in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _ALPHANUMERIC[_low:_high] = True
_NOT_SYMBOL = _ALPHANUMERIC | blocks.WHITE_SPACE


def piece_features(piece: blocks.Piece) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word and symbol run of a piece, repeats included."""
    sums = blocks.prefix_sums(piece.data, blocks.FOLDED_VALUES)
    rows, hashes = [], []
    for separators in (~_ALPHANUMERIC, _NOT_SYMBOL):
        found = blocks.words(piece, separators)
        rows.append(found.rows())
        hashes.append((blocks.range_hashes(sums, found.start, found.end) >> np.uint64(32)).astype(np.uint32))
    return np.concatenate(rows), np.concatenate(hashes)


def share_of(rows: int, limit: int) -> Column:
    """Picks about ``limit`` of ``rows`` rows by a hash of ``doc_id``; all if there are fewer."""
    share = min(1.0, limit / max(rows, 1))
    return F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))


def collect_sample(texts: DataFrame) -> tuple[np.ndarray, list[np.ndarray]]:
    """Targets and distinct features of ``texts(target, text)``, a sample of bounded size."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for piece in blocks.pieces(batch.column(1)):
                row, hashes = piece_features(piece)
                keys = np.unique(row.astype(np.uint64) << np.uint64(32) | hashes)
                cuts = np.searchsorted(keys >> np.uint64(32), np.arange(1, len(piece)))
                packed += [x.astype("<u4").tobytes() for x in np.split(keys, cuts)]
            yield pa.record_batch([batch.column(0), pa.array(packed, pa.binary())], ["target", "features"])

    table = texts.select(F.col("target").cast("int"), "text").mapInArrow(extract, "target int, features binary").toArrow()
    targets = table["target"].to_numpy()
    return targets, [np.frombuffer(x, "<u4") for x in table["features"].to_pylist()]


def telling_features(groups: list[list[np.ndarray]], most: int) -> np.ndarray:
    """Features whose share of texts differs most surely between any group and the rest."""
    every = np.concatenate([x for group in groups for x in group] or [np.zeros(0, "<u4")])
    values, total = np.unique(every, return_counts=True)
    size = max(1, sum(map(len, groups)))
    best = np.zeros(len(values))
    for group in groups:
        own, count = np.unique(np.concatenate(group or [np.zeros(0, "<u4")]), return_counts=True)
        inside = np.zeros(len(values))
        inside[np.searchsorted(values, own)] = count
        expected = total * (len(group) / size)
        spread = np.sqrt(np.maximum(expected * (1 - total / size) * (1 - len(group) / size), 1))
        best = np.maximum(best, np.abs(inside - expected) / spread)
    kept = np.flatnonzero(best > 4.5)
    return np.sort(values[kept[np.argsort(-best[kept], kind="stable")[:most]]])


def presence(samples: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    return np.array([np.isin(features, x, assume_unique=True) for x in samples], np.float32).reshape(len(samples), len(features))


def score_texts(
    documents: DataFrame, features: np.ndarray, weights: np.ndarray, finish: Callable[[np.ndarray], dict], schema: str
) -> DataFrame:
    """Sum the weights of the features each whole text has; ``finish`` turns sums into columns."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [np.zeros(0)]
            for piece in blocks.pieces(batch.column(1)):
                total = np.zeros(len(piece))
                if len(features):
                    row, hashes = piece_features(piece)
                    at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
                    hit = features[at] == hashes
                    found = np.unique(row[hit] * len(features) + at[hit])
                    total = np.bincount(found // len(features), weights[found % len(features)], len(piece))
                sums.append(total)
            columns = finish(np.concatenate(sums))
            yield pa.record_batch([batch.column(0), *map(pa.array, columns.values())], ["doc_id", *columns])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, f"doc_id long, {schema}")


def descend(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Minimise by Adam with a step size that falls to zero."""
    values, mean, square = start.astype(float), np.zeros(len(start)), np.zeros(len(start))
    for step in range(1, steps + 1):
        slope = gradient(values)
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope**2 - square)
        size = rate * (1 - step / (steps + 1))
        values -= size * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return values
