"""Substring deduplication by content-defined chunks.

A gear rolling hash over the last 32 bytes decides where chunks end, so borders follow the
content: after an insertion or deletion they fall into step again, and a passage that two
documents share is cut alike in both. Chunks are compared by digest; all but the first
occurrence, by ``doc_id`` and position, are removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm import blocks
from freightlens.llm.spans import cut_spans

WINDOW = 32
SMALLEST = 32
LARGEST = 256
#: A chunk ends where this many leading bits of the hash are zero: 32 bytes on average past SMALLEST.
ZERO_BITS = 5

_GEAR = (blocks.BYTE_VALUES >> np.uint64(32)).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """``h = (h << 1) + gear[byte]`` in 32 bits at every byte, by doubling the covered width."""
    hashes, width = _GEAR[data], 1
    while width < WINDOW:
        longer = hashes.copy()
        longer[width:] += hashes[:-width] << np.uint32(width)
        hashes, width = longer, 2 * width
    return hashes


def chunk_ends(piece: blocks.Piece) -> list[list[int]]:
    """Chunk ends of each text, from its start; the last chunk ends with the text."""
    ends = np.flatnonzero(gear_hashes(piece.data) >> np.uint32(32 - ZERO_BITS) == 0) + 1
    cuts = np.searchsorted(ends, piece.offsets, "right")
    found = []
    for i in range(len(piece)):
        start, size = int(piece.offsets[i]), int(piece.offsets[i + 1] - piece.offsets[i])
        own, last = [], 0
        for end in (ends[cuts[i] : cuts[i + 1]] - start).tolist():
            while end - last > LARGEST:
                last += LARGEST
                own.append(last)
            if end - last >= SMALLEST:
                last = end
                own.append(end)
        while size - last > LARGEST:
            last += LARGEST
            own.append(last)
        if size > last:
            own.append(size)
        found.append(own)
    return found


def deduplicate_chunks(documents: DataFrame, least: int = 64) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept`` (the bytes left).

    Repeated chunks next to each other are removed together if they have ``least`` bytes or
    more; shorter repeats stay. Rows with a null ``doc_id`` are left out. Rows with equal
    ``doc_id`` and text count as one document, each returned with the same result. A null text
    is empty. Other columns are ignored.
    """
    texts = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .where("doc_id is not null")
        .withColumn("key", F.xxhash64("doc_id", "text"))
    )
    chunks = texts.select("doc_id", "key", "text").mapInArrow(
        _chunks, "doc_id long, key long, low int, high int, digest binary"
    )
    place = F.struct("doc_id", "key", "low")
    first = chunks.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = first.where("first < last").select("digest", "first")
    again = chunks.join(repeated, "digest").where(place > F.col("first")).select("key", "low", "high")
    return cut_spans(texts, again, least)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in blocks.pieces(batch.column(2)):
            data = piece.data.tobytes()
            rows, lows, highs, digests = [], [], [], []
            for i, ends in enumerate(chunk_ends(piece)):
                start, low = int(piece.offsets[i]), 0
                rows += [piece.first + i] * len(ends)
                highs += ends
                for high in ends:
                    lows.append(low)
                    digests.append(blake2b(data[start + low : start + high], digest_size=16).digest())
                    low = high
            yield pa.record_batch(
                [
                    *(batch.column(i).take(pa.array(rows, pa.int64())) for i in (0, 1)),
                    pa.array(lows, pa.int32()),
                    pa.array(highs, pa.int32()),
                    pa.array(digests, pa.binary()),
                ],
                ["doc_id", "key", "low", "high", "digest"],
            )
