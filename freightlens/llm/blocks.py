"""Whole texts as flat byte blocks, so that tasks can tokenise and hash them with numpy.

Spark hands a task Arrow batches. A text column is one byte buffer with row offsets; the
functions here work on that buffer half a megabyte at a time, which keeps memory bounded
for any batch. Words are maximal runs of bytes other than ASCII white space, which in UTF-8
equals the same rule over characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any bits of the result can serve as a hash."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: int, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        size = max(size, PIECE_BYTES + 4096)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        _powers[name] = table
    return table


@dataclass
class Piece:
    """Consecutive rows of a batch: ``data[offsets[i]:offsets[i + 1]]`` is row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Split a text column into runs of rows of at most ``limit`` bytes (or one longer row).

    A null text counts as an empty one.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    rows = len(column)
    if not rows:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    low = 0
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        high = min(high, rows)
        yield Piece(low, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        low = high
    release_memory()


def release_memory() -> None:
    """Give back what Arrow keeps of earlier batches; Spark's Python processes outlive their tasks."""
    pa.default_memory_pool().release_unused()


@dataclass
class Words:
    """Words of a piece: byte ranges, row numbers within the piece, first word of each row."""

    start: np.ndarray
    end: np.ndarray
    row_starts: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.row_starts) - 1), np.diff(self.row_starts))


def words(piece: Piece, separators: np.ndarray = WHITE_SPACE) -> Words:
    inside = np.zeros(len(piece.data) + 1, bool)
    np.logical_not(separators[piece.data], out=inside[:-1])
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = piece.offsets[:-1]
    first[edges] = inside[edges]
    last = np.zeros(len(inside), bool)
    last[1:] = inside[:-1] & ~inside[1:]
    inner = piece.offsets[1:][piece.offsets[1:] > 0]
    last[inner] = inside[inner - 1]
    start = np.flatnonzero(first)
    return Words(start, np.flatnonzero(last), np.searchsorted(start, piece.offsets))


def prefix_sums(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Running sums from which ``range_hashes`` hashes any byte range in constant time."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(values[data], _power_table("up", _BASE, len(data))[: len(data)], out=sums[1:])
    np.cumsum(sums, out=sums)
    return sums


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; equal bytes hash alike wherever they stand."""
    down = _power_table("down", _BASE_INVERSE, len(sums))
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def word_hashes(piece: Piece, found: Words, fold_case: bool = False) -> np.ndarray:
    sums = prefix_sums(piece.data, FOLDED_VALUES if fold_case else BYTE_VALUES)
    return range_hashes(sums, found.start, found.end)


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring values; the result is shorter by ``size - 1``."""
    count = max(0, len(hashes) - size + 1)
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total *= np.uint64(_MULTIPLIER)
        total += hashes[i : i + count] ^ np.uint64((i + 1) * _BASE & _MASK)
        total ^= total >> np.uint64(32)
    return mix(total)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of one text; fewer words than ``size`` form one shingle."""
    if not len(hashes):
        return hashes
    return np.unique(sequence_hashes(hashes, min(size, len(hashes))))
