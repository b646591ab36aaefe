"""Near-duplicate documents: banded MinHash candidates, Bayesian pruning, exact confirmation.

1. Every text becomes its set of word shingles; documents with equal sets collapse into one
   representative, so exact copies cost nothing later, however many there are.
2. Representatives that agree in one band of their MinHash signature are candidates. Linking
   each to the least id of its bucket gives neighbourhoods that contain every candidate pair,
   without listing the pairs.
3. Within a neighbourhood, signatures are compared a few positions at a time. A pair is
   dropped once the posterior chance that its similarity reaches the threshold falls below
   ``miss``; pairs that survive are confirmed on their full shingle sets. Pairs already joined
   through others are skipped, so a task returns a spanning forest, not all pairs.
4. Confirmed links are joined into components over all documents.

Neighbourhoods above ``BLOCK_DOCUMENTS`` or ``BLOCK_SHINGLES`` are dealt out as pairs of blocks,
so one of any size still fits in memory and no pair is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm import blocks
from freightlens.llm.components import connected_components
from freightlens.llm.tables import groups, settle

BAND_ROWS = 6
STEP = 24
BLOCK_DOCUMENTS = 4096
BLOCK_SHINGLES = 2_000_000


def band_count(threshold: float, miss: float) -> int:
    """Bands needed for a pair at the threshold to share none with chance ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log1p(-(threshold**BAND_ROWS)))


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """MinHash signature: the least value of the set under each of ``size`` permutations."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 31, (size, 1)).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = rng.integers(0, 1 << 32, (size, 1), dtype=np.uint64).astype(np.uint32)
    least = np.full(size, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 1024):
        values = low[i : i + 1024] * factors
        values ^= values >> np.uint32(15)
        values += offsets
        values *= np.uint32(0x2C1B3C6D)
        np.minimum(least, values.min(axis=1), out=least)
    return least


def least_matches(threshold: float, miss: float, size: int) -> dict[int, int]:
    """By number of compared positions, the matches below which a pair is dropped.

    With a uniform prior and ``k`` of ``n`` matches, the posterior chance of a similarity of
    ``threshold`` or more is the chance of at most ``k`` successes in ``n + 1`` trials.
    """
    bounds = {}
    for n in [*range(STEP, size, STEP), size]:
        chance, k = 0.0, -1
        while chance < miss:
            k += 1
            chance += math.comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k)
        bounds[n] = k
    return bounds


def near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80, miss: float = 1e-4
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Words are runs without ASCII white space, with A-Z lower-cased. Two documents are linked
    if ``100 * |common shingles| >= percent * |all shingles|``. A text with fewer words than a
    shingle forms one shingle; an empty or null text has none and is linked with nothing.
    ``component_id`` is the least ``doc_id`` reachable over links; ``kept`` marks it. Rows with
    a null ``doc_id`` are left out, and a ``doc_id`` that occurs twice gives a row each time.
    """
    threshold = percent / 100
    bands = band_count(threshold, miss)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    sets = settle(
        texts.mapInArrow(
            lambda batches: _describe(batches, shingle_words, bands),
            "doc_id long, n_shingles long, high long, low long, bands binary",
        )
    )
    first = (
        sets.where("n_shingles > 0").groupBy("high", "low").agg(F.min("doc_id").alias("copy_of"))
    )
    members = sets.drop("bands").join(first, ["high", "low"], "left")
    unique = sets.join(first.select(F.col("copy_of").alias("doc_id")), "doc_id", "left_semi")
    near = connected_components(_bucket_links(unique, bands))
    links = _confirmed_links(texts, near, shingle_words, percent, miss, bands * BAND_ROWS)
    roots = connected_components(links).withColumnsRenamed({"id": "copy_of", "root": "near_root"})
    return members.join(roots, "copy_of", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("near_root", "copy_of", "doc_id").alias("component_id"),
        (F.col("doc_id") == F.coalesce("near_root", "copy_of", "doc_id")).alias("kept"),
    )


def _shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for piece in blocks.pieces(column):
        found = blocks.words(piece)
        hashes = blocks.word_hashes(piece, found, fold_case=True)
        for i in range(len(piece)):
            yield blocks.shingles(hashes[found.row_starts[i] : found.row_starts[i + 1]], size)


def _describe(batches: Iterable[pa.RecordBatch], size: int, bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, packed = [], [], []
        for shingles in _shingle_sets(batch.column(1), size):
            counts.append(len(shingles))
            digests.append((np.bitwise_xor.reduce(shingles), blocks.mix(shingles).sum()))
            rows = signature(shingles, bands * BAND_ROWS).reshape(bands, BAND_ROWS)
            keys = rows[:, 0].astype(np.uint64) + np.uint64(1)
            for i in range(1, BAND_ROWS):
                keys = blocks.mix(keys) + rows[:, i]
            packed.append(blocks.mix(keys + np.arange(bands, dtype=np.uint64)).astype(">u8").tobytes())
        digests = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.record_batch(
            [
                batch.column(0),
                pa.array(counts, pa.int64()),
                pa.array(digests[:, 0]),
                pa.array(digests[:, 1]),
                pa.array(packed, pa.binary()),
            ],
            ["doc_id", "n_shingles", "high", "low", "bands"],
        )


def _bucket_links(unique: DataFrame, bands: int) -> DataFrame:
    """Link every document to the least id that shares a band with it."""
    band = F.explode(F.sequence(F.lit(0), F.lit(bands - 1)))
    keys = unique.select("doc_id", "bands", band.alias("band")).select(
        "doc_id", F.expr("substring(bands, 8 * band + 1, 8)").alias("bucket")
    )
    bucket = Window.partitionBy("bucket").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return keys.select(F.col("doc_id").alias("a"), F.first("doc_id").over(bucket).alias("b")).where("a <> b")


def _confirmed_links(
    texts: DataFrame, near: DataFrame, size: int, percent: int, miss: float, positions: int
) -> DataFrame:
    roots = near.select(F.col("root").alias("id"), "root").distinct()
    near = near.unionByName(roots).withColumnRenamed("id", "doc_id")
    held = texts.join(near, "doc_id")
    sizes = (
        held.groupBy("root")
        .agg(F.count("*").alias("documents"), F.sum(F.length("text") / 6).alias("words"))
        .select(
            "root",
            F.ceil(F.greatest(F.col("documents") / BLOCK_DOCUMENTS, F.col("words") / BLOCK_SHINGLES, F.lit(1)))
            .cast("int")
            .alias("blocks"),
        )
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (
        held.join(sizes, "root")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "doc_id", "text")
        .repartition("root", "i", "j")
        .sortWithinPartitions("root", "i", "j")
    )
    bounds = least_matches(percent / 100, miss, positions)
    return dealt.mapInArrow(lambda batches: _link_groups(batches, size, percent, bounds), "a long, b long")


def _link_groups(
    batches: Iterable[pa.RecordBatch], size: int, percent: int, bounds: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    for (_, i, j), rows in groups(batches, 3):
        side, ids, texts = zip(*rows, strict=True)
        sets = list(_shingle_sets(pa.array(texts, pa.large_string()), size))
        found = spanning_links(sets, percent, bounds, np.array(side) if i != j else None)
        if found:
            a, b = zip(*((ids[x], ids[y]) for x, y in found), strict=True)
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def spanning_links(
    sets: list[np.ndarray], percent: int, bounds: dict[int, int], side: np.ndarray | None = None
) -> list[tuple[int, int]]:
    """Links that join the same sets as all links together would; with ``side``, only across sides."""
    sizes = np.array([len(x) for x in sets])
    signatures = np.array([signature(x, max(bounds)) for x in sets])
    group = np.arange(len(sets))
    links = []
    for i in range(1, len(sets)):
        alive = np.flatnonzero(group[:i] != group[i])
        if side is not None:
            alive = alive[side[alive] != side[i]]
        smaller, larger = np.minimum(sizes[alive], sizes[i]), np.maximum(sizes[alive], sizes[i])
        alive = alive[100 * smaller >= percent * larger]
        matches, done = np.zeros(len(alive), np.int64), 0
        for n, least in bounds.items():
            if not len(alive):
                break
            matches += (signatures[alive, done:n] == signatures[i, done:n]).sum(axis=1)
            passed = matches >= least
            alive, matches, done = alive[passed], matches[passed], n
        for j in alive[np.argsort(-matches, kind="stable")]:
            if group[j] == group[i]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links
