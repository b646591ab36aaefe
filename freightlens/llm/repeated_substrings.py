"""Remove every byte that a string of ``LENGTH`` bytes found twice in the corpus covers.

Sorting all suffixes of a corpus would move each byte hundreds of times. Here only suffixes
that can matter are sorted:

1. Each window of ``LENGTH`` bytes picks an anchor, the ``GRAM``-byte string within it with the
   least hash. Equal windows pick equal anchors, so repeats meet under their anchor's hash.
2. An anchor seen once proves its windows unique. Anchors whose whole surroundings occur
   twice are repeats throughout. Both are settled from hashes alone.
3. For the rest, at the edges of repeats, the text around the anchor is fetched. The suffixes
   that start at an anchor are ordered by a deep-shallow sort: multikey quicksort on the first
   bytes, blind tries for groups with a longer common prefix. Common prefixes of neighbours
   give how far matches reach to the right; sorting the reversed text before the anchor
   within each group of such a prefix gives how far they reach to the left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm import blocks
from freightlens.llm.spans import cut_spans
from freightlens.llm.tables import groups, settle

LENGTH = 200
GRAM = 32
REACH = LENGTH - GRAM
SHALLOW = 16
POSITION_BITS = 30


def remove_repeats(documents: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept`` (the bytes left).

    Matches never cross documents but may lie within one and may overlap; they are judged on
    the input. A null text counts as empty. Rows that repeat a ``doc_id`` count as documents of
    their own, so a row that occurs twice loses everything that is long enough. Columns named in
    ``carry`` come back in a struct ``rest``; others are ignored.
    """
    rest = [F.struct(*carry).alias("rest")] if carry else []
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"), *rest)
    anchors = texts.select("key", "text").mapInArrow(_anchors, "key long, at int, gram long, around long")
    alike = Window.partitionBy("gram", "around")
    gram = Window.partitionBy("gram")
    marks = settle(
        anchors.withColumn("copies", F.count("*").over(alike))
        .withColumn("copy", F.row_number().over(alike.orderBy("key", "at")))
        .withColumn("all", F.count("*").over(gram))
        .withColumn("fewest", F.min("copies").over(gram))
        .where("all > 1")
        .select("key", "at", "gram", (F.col("copies") > 1).alias("whole"), F.expr("fewest = 1 and copy = 1").alias("open"))
    )
    asked = marks.where("open").groupBy("key").agg(F.collect_list(F.struct("at", "gram")).alias("anchors"))
    # Both joins read the same columns of the texts, so Spark shuffles the texts once for the two.
    surroundings = (
        texts.join(asked, "key")
        .select("key", "text", "anchors", *(name for name in texts.columns if name not in ("key", "text")))
        .mapInArrow(_surroundings, "gram long, key long, at int, before binary, after binary")
        .repartition("gram")
        .sortWithinPartitions("gram")
    )
    edges = surroundings.mapInArrow(_edge_spans, "key long, low int, high int")
    inner = marks.where("whole").select("key", (F.col("at") - REACH).alias("low"), (F.col("at") + LENGTH).alias("high"))
    return cut_spans(texts, inner.unionByName(edges))


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for piece in blocks.pieces(batch.column(1), 1 << 19):
            row, at, gram, around = find_anchors(piece)
            if len(row):
                yield pa.record_batch(
                    [
                        pa.array(keys[piece.first + row]),
                        pa.array(at.astype(np.int32)),
                        pa.array(gram.view(np.int64)),
                        pa.array(around.view(np.int64)),
                    ],
                    ["key", "at", "gram", "around"],
                )


def find_anchors(piece: blocks.Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, position, hash and hash of the surroundings of every anchor of a piece."""
    size = len(piece.data)
    if size < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    sums = blocks.prefix_sums(piece.data)
    starts = np.arange(size - GRAM + 1)
    hashes = blocks.range_hashes(sums, starts, starts + GRAM)
    low_bits = np.uint64((1 << POSITION_BITS) - 1)
    least = (hashes & ~low_bits) | starts.astype(np.uint64)
    width, span = 1, REACH + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    row = np.repeat(np.arange(len(piece)), np.diff(piece.offsets))[: len(least)]
    fits = np.arange(len(least)) + LENGTH <= piece.offsets[row + 1]
    at = (least[fits] & low_bits).astype(np.int64)
    row = row[fits]
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1]
    at, row = at[new], row[new]
    low, high = np.maximum(at - REACH, piece.offsets[row]), np.minimum(at + LENGTH, piece.offsets[row + 1])
    around = blocks.mix(blocks.range_hashes(sums, low, high) + (at - low).astype(np.uint64))
    return row, at - piece.offsets[row], hashes[at], around


def _surroundings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["gram", "key", "at", "before", "after"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    for batch in batches:
        rows = []
        for key, text, anchors in zip(*(column.to_pylist() for column in batch.columns[:3]), strict=True):
            data = text.encode()
            for anchor in anchors:
                at = anchor["at"]
                before = data[max(0, at - REACH) : at][::-1]
                rows.append((anchor["gram"], key, at, before, data[at : at + LENGTH]))
        for i in range(0, len(rows), 10_000):
            columns = zip(*rows[i : i + 10_000], strict=True)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _edge_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        types = (pa.int64(), pa.int32(), pa.int32())
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["key", "low", "high"])

    spans = []
    for _, rows in groups(batches, 1):
        if len(rows) > 1:
            reach = repeated_reach([x[2] for x in rows], [x[3] for x in rows])
            spans += [(key, at - left, at + right) for (key, at, _, _), (left, right) in zip(rows, reach, strict=True) if right]
        if len(spans) >= 10_000:
            yield batch(spans)
            spans = []
    if spans:
        yield batch(spans)


def common_prefix(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differ.bit_length() + 7) // 8


def repeated_reach(before: list[bytes], after: list[bytes]) -> list[tuple[int, int]]:
    """How far to each side of its anchor a text is covered by strings that others share.

    ``before`` holds the text before each anchor, reversed; ``after`` starts at the anchor.
    """
    order = sort_suffixes(after)
    shared = [0] + [common_prefix(after[a], after[b]) for a, b in zip(order, order[1:], strict=False)]
    left, right = [0] * len(order), [0] * len(order)
    open_groups = [(0, len(order))]
    while open_groups:
        low, high = open_groups.pop()
        depth = min(shared[low + 1 : high])
        needed = LENGTH - depth
        if needed <= REACH:
            members = sorted(order[low:high], key=before.__getitem__)
            for a, b in zip(members, members[1:], strict=False):
                match = common_prefix(before[a], before[b])
                if match >= needed:
                    for x in (a, b):
                        left[x], right[x] = max(left[x], match), max(right[x], depth)
        edge = low
        for i in range(low + 1, high + 1):
            if i == high or shared[i] == depth:
                if i - edge > 1:
                    open_groups.append((edge, i))
                edge = i
    return list(zip(left, right, strict=True))


def sort_suffixes(strings: list[bytes]) -> list[int]:
    """Order of the strings by their bytes: quicksort to a shallow depth, then blind tries."""
    order, todo = [], [(list(range(len(strings))), GRAM)]
    while todo:
        group, depth = todo.pop()
        if len(group) < 2:
            order += group
        elif depth >= GRAM + SHALLOW:
            order += _BlindTrie(strings, group).order()
        else:
            letters = [strings[i][depth : depth + 8] for i in group]
            pivot = letters[len(letters) // 2]
            parts: tuple[list[int], list[int], list[int]] = ([], [], [])
            for i, letter in zip(group, letters, strict=True):
                parts[(letter >= pivot) + (letter > pivot)].append(i)
            todo += [(parts[2], depth), (parts[1], depth + 8), (parts[0], depth)]
    return order


class _BlindTrie:
    """A trie that keeps only branching positions and the byte of each branch.

    A new string finds some leaf by these bytes alone; one comparison with that leaf then
    tells where it branches off.
    """

    def __init__(self, strings: list[bytes], group: list[int]):
        self.strings = strings
        self.root: tuple = (-1, {}, [group[0]])
        for i in group[1:]:
            self._insert(i)

    def _insert(self, i: int) -> None:
        text, node = self.strings[i], self.root
        while node[1]:
            node = node[1].get(text[node[0] : node[0] + 1]) or next(iter(node[1].values()))
        other = self.strings[node[2][0]]
        branch = common_prefix(text, other)
        if branch == len(text) == len(other):
            node[2].append(i)
            return
        parent, node = None, self.root
        while node[1] and node[0] < branch:
            parent, node = node, node[1][text[node[0] : node[0] + 1]]
        leaf = (-1, {}, [i])
        if node[1] and node[0] == branch:
            node[1][text[branch : branch + 1]] = leaf
            return
        fork = (branch, {other[branch : branch + 1]: node, text[branch : branch + 1]: leaf}, [])
        if parent is None:
            self.root = fork
        else:
            parent[1][text[parent[0] : parent[0] + 1]] = fork

    def order(self) -> list[int]:
        found, todo = [], [self.root]
        while todo:
            _, branches, leaf = todo.pop()
            found += leaf
            todo += [branches[letter] for letter in sorted(branches, reverse=True)]
        return found

