"""Which tokens of two tokenizers cover the same bytes, and how often they meet across a corpus.

A byte-level tokenizer of the tokenizers library (A) and a sentencepiece model (B) encode the
same text after one added space. No token of either crosses from a character to a space before
a word, so texts are cut there and each distinct stretch is encoded and aligned once per slice.

Both libraries report where a token lies in the text. These spans are the coarse cuts; a token
that covers only part of a character has none of its own, and the bytes it decodes to place it.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from freightlens.sources.workspace import store

#: Characters of text aligned at a time (or one longer text); a limit on memory, not on texts.
SLICE_CHARACTERS = 2_000_000
#: Stretches encoded in one call.
TOGETHER = 500

_CUT = re.compile(r"(?<! )(?= \S)")
_OTHER_SPACING = re.compile(r" (?:\s|$)")


def byte_alphabet() -> dict[str, int]:
    """Byte of each character in byte-level vocabularies: visible ones stand for themselves."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices ``starts[i] .. starts[i] + sizes[i]`` for all ``i``, one after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _ends(spans: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(map(itemgetter(1), spans), np.int64, len(spans))


def _digits(size: int, end: str) -> np.ndarray:
    return np.array([f"{i}{end}".encode() for i in range(size)])


class Vocabulary:
    """What each token id of a tokenizer decodes to, and how it is written in a digest."""

    def __init__(self, pieces: list[bytes], last: str):
        self.pieces = pieces
        self.lengths = np.array([len(piece) for piece in pieces])
        self.inner, self.last = _digits(len(pieces), ","), _digits(len(pieces), last)

    def ends(self, ids: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Where each of the tokens of a text ends, in bytes, given the ends its library reports.

        A token whose span is as long as its bytes ends with its span. Others share a character with
        their neighbours, and their bytes are counted on from the last token that doesn't.
        """
        whole = np.diff(spans, prepend=0) == self.lengths[ids]
        last = np.maximum.accumulate(np.where(whole, np.arange(1, len(ids) + 1), 0))
        bytes_before = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        return np.concatenate([[0], spans])[last] + bytes_before[1:] - bytes_before[last]


class Alignment:
    """Aligned stretches: digest text, counts and linked id pairs of each."""

    def __init__(self, texts: list[bytes], counts: np.ndarray, pairs: np.ndarray, times: np.ndarray, owner: np.ndarray):
        self.texts, self.counts, self.pairs, self.times = texts, counts, pairs, times
        self.first = np.searchsorted(owner, np.arange(len(texts) + 1))


@dataclass
class Encoded:
    """Stretches encoded as one text: ids and reported ends (characters for A, bytes for B)."""

    parts: list[str]
    data: bytes
    ids_a: np.ndarray
    spans_a: np.ndarray
    ids_b: np.ndarray
    spans_b: np.ndarray


class Aligner:
    def __init__(self, definition: str, model: bytes):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.processor = SentencePieceProcessor(model_proto=model)
        alphabet = byte_alphabet()
        spelled = {i: token for token, i in json.loads(definition)["model"]["vocab"].items()}
        size = self.tokenizer.get_vocab_size()
        self.a = Vocabulary([bytes(alphabet.get(c, 0) for c in spelled.get(i, "")) for i in range(size)], "|")
        self.b = Vocabulary([self._piece(i) for i in range(self.processor.get_piece_size())], ";")
        self.width = len(self.b.pieces)

    def _piece(self, i: int) -> bytes:
        piece = self.processor.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.processor.is_byte(i) else piece.replace("▁", " ").encode()

    def split(self, text: str) -> list[str]:
        """Stretches of a text, each without the space before it."""
        spaced = " " + text
        if _OTHER_SPACING.search(spaced):
            return [part[1:] for part in _CUT.split(spaced) if part]
        return text.split(" ")

    def encode(self, groups: list[list[str]]) -> tuple[list[Encoded], list[list[str]]]:
        """Encode each group of stretches as one text; also returns groups that don't come back unchanged."""
        good, bad = [], []
        # One text at a time: tasks keep all cores busy, and threads within them only cost time.
        for parts in groups:
            text = " ".join(parts)
            data = (" " + text).encode()
            a = self.tokenizer.encode(" " + text, add_special_tokens=False)
            b = self.processor.encode(text, return_type="offset_mapping", return_bytes=True)
            ids_a, ids_b = a.ids, b["ids"]
            if all(b"".join(map(v.pieces.__getitem__, ids)) == data for v, ids in ((self.a, ids_a), (self.b, ids_b))):
                good.append(Encoded(parts, data, np.array(ids_a), _ends(a.offsets), np.array(ids_b), _ends(b["offsets"]) + 1))
            else:
                bad.append(parts)
        return good, bad

    def align(self, parts: list[str]) -> tuple[dict[str, int], Alignment]:
        """Align distinct stretches; those that a tokenizer doesn't give back unchanged are left out."""
        plain = [part for part in parts if part and part == part.strip()]
        apart = [[part] for part in parts if not part or part != part.strip()]
        encoded, failed = self.encode([plain[i : i + TOGETHER] for i in range(0, len(plain), TOGETHER)])
        encoded += self.encode(apart + [[part] for group in failed for part in group])[0]

        def flat(name: str) -> np.ndarray:
            return np.concatenate([np.zeros(0, np.int64), *(getattr(x, name) for x in encoded)])

        def placed(name: str, sizes: Iterable[int], ids: str) -> np.ndarray:
            """Reported ends, counted from the start of the first group."""
            before = np.cumsum([0, *sizes])[:-1]
            return flat(name) + np.repeat(before, [len(getattr(x, ids)) for x in encoded])

        data = b"".join(x.data for x in encoded)
        # Where each character ends in bytes: before the next byte that begins one.
        first_bytes = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80)
        ids_a, ids_b = flat("ids_a"), flat("ids_b")
        ends_a = self.a.ends(ids_a, first_bytes[placed("spans_a", (len(x.data.decode()) for x in encoded), "ids_a")])
        ends_b = self.b.ends(ids_b, placed("spans_b", (len(x.data) for x in encoded), "ids_b"))
        order = [part for x in encoded for part in x.parts]
        borders = np.cumsum([len(part.encode()) + 1 for part in order], dtype=np.int64)
        return {part: i for i, part in enumerate(order)}, self._link(ids_a, ids_b, ends_a, ends_b, borders)

    def _link(
        self, ids_a: np.ndarray, ids_b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, borders: np.ndarray
    ) -> Alignment:
        """Group the tokens of stretches that end at ``borders`` and link those within a group."""
        number = len(borders)
        sizes_a, sizes_b = (np.bincount(np.searchsorted(borders, x), minlength=number) for x in (ends_a, ends_b))
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        owner = np.searchsorted(borders, cuts)
        in_a, in_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))

        # Digest text: the tokens of A, then those of B, group by group.
        last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
        written = np.concatenate(
            [np.where(last_a, self.a.last[ids_a], self.a.inner[ids_a]), np.where(last_b, self.b.last[ids_b], self.b.inner[ids_b])]
        )[np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")]
        characters = written.view(np.uint8).reshape(len(written), written.itemsize)
        used = characters != 0
        text = characters[used].tobytes()
        length = np.concatenate([[0], np.cumsum(used.sum(axis=1))])[np.concatenate([[0], np.cumsum(sizes_a + sizes_b)])]
        texts = [text[low:high] for low, high in zip(length[:-1].tolist(), length[1:].tolist(), strict=True)]

        # Linked ids. A group with many tokens on both sides is linked id by id, not token by token.
        links = in_a * in_b
        first_a, first_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        plain = np.flatnonzero(links <= 4096)
        each = np.repeat(plain, in_a[plain])
        left = _ragged(first_a[plain], in_a[plain])
        pairs = [np.repeat(ids_a[left], in_b[each]) * self.width + ids_b[_ragged(first_b[each], in_b[each])]]
        times = [np.ones(len(pairs[0]), np.int64)]
        owners = [np.repeat(owner[each], in_b[each])]
        for group in np.flatnonzero(links > 4096):
            x, m = np.unique(ids_a[first_a[group] : first_a[group] + in_a[group]], return_counts=True)
            y, n = np.unique(ids_b[first_b[group] : first_b[group] + in_b[group]], return_counts=True)
            pairs.append((x[:, None] * self.width + y).ravel())
            times.append((m[:, None] * n).ravel())
            owners.append(np.full(len(pairs[-1]), owner[group]))
        owners = np.concatenate(owners)
        order = np.argsort(owners, kind="stable")
        totals = np.bincount(owner, links, number).astype(np.int64)
        counts = np.stack([sizes_a, sizes_b, np.bincount(owner, minlength=number), totals])
        return Alignment(texts, counts, np.concatenate(pairs)[order], np.concatenate(times)[order], owners[order])

    def describe(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and digest of each text, and its distinct linked pairs with their numbers of links."""
        split = [self.split(text) if text else [] for text in texts]
        index, aligned = self.align(list(dict.fromkeys(chain.from_iterable(split))))
        counts, digests, kept = np.zeros((4, len(texts)), np.int64), [], []
        for row, parts in enumerate(split):
            at = list(map(index.get, parts))
            if not at or None in at:
                digests.append("")
                continue
            digests.append(hashlib.sha256(b"".join([aligned.texts[i] for i in at])[:-1]).hexdigest())
            at = np.array(at)
            counts[:, row] = aligned.counts[:, at].sum(axis=1)
            kept.append(at + (row << 32))
        held, often = np.unique(np.concatenate(kept or [np.zeros(0, np.int64)]), return_counts=True)
        row, part = held >> 32, held & 0xFFFFFFFF
        sizes = np.diff(aligned.first)[part]
        at = _ragged(aligned.first[part], sizes)
        # A row number and a pair fit 64 bits: slices hold under 2**31 texts, vocabularies under 2**32 pairs.
        keys = np.repeat(row << 32, sizes) | aligned.pairs[at]
        order = np.argsort(keys, kind="stable")
        keys, times = keys[order], (np.repeat(often, sizes) * aligned.times[at])[order]
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        offsets = np.searchsorted(keys[new] >> 32, np.arange(len(texts) + 1))
        return counts, digests, keys[new] & 0xFFFFFFFF, np.add.reduceat(times, new) if len(new) else times, offsets


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring texts of at most ``SLICE_CHARACTERS`` (or one longer text), as start and length."""
    low, size = 0, 0
    for i, length in enumerate(pc.fill_null(pc.utf8_length(texts), 0).to_pylist()):
        if i > low and size + length > SLICE_CHARACTERS:
            yield low, i - low
            low, size = i, 0
        size += length
    if len(texts):
        yield low, len(texts) - low


def align_texts(documents: DataFrame, tokenizer_file: str, model_file: str) -> tuple[DataFrame, int]:
    """Alignment of every whole text, and the number of ids of B.

    Gives ``doc_id, n_a, n_b, n_groups, n_links, groups_sha256`` and the distinct linked ids as
    ``pairs`` (id of A times the number of ids of B, plus the id of B) with their ``times``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    with open(model_file, "rb") as file:
        model = file.read()
    width = SentencePieceProcessor(model_proto=model).get_piece_size()

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition, model)
        for batch in batches:
            for low, length in _slices(batch.column(1)):
                part = batch.slice(low, length)
                counts, digests, pairs, times, offsets = aligner.describe(part.column(1).to_pylist())
                lists = (pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x, pa.int64())) for x in (pairs, times))
                yield pa.record_batch(
                    [part.column(0), *map(pa.array, counts), pa.array(digests, pa.string()), *lists],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
                )

    schema = (
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,"
        " pairs array<long>, times array<long>"
    )
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, schema), width


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair, docs``: how many documents hold each linked pair of ids."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, docs = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            yield pa.record_batch([pa.array(pairs), pa.array(docs)], ["pair", "docs"])

    found = aligned.select("pairs").mapInArrow(count, "pair long, docs long")
    return found.groupBy("pair").agg(F.sum("docs").alias("docs"))


def align_tokenizers(
    documents: DataFrame, tokenizer_file: str, model_file: str, most_known: int = 1 << 20
) -> DataFrame:
    """How the tokens of every document correspond, and how usual its links are in the corpus.

    Byte offsets where a token of A and one of B both end cut a text into groups, and all tokens
    of A and B within a group are linked. A pair of ids counts once for every document that links
    it. ``count_sum`` adds these counts over a document's links, and ``n_best`` is the number of
    links whose count is the highest that their id of A has anywhere, ties included.
    ``groups_sha256`` digests the ids as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that either tokenizer doesn't give back byte for byte, have no
    tokens: all numbers are zero and the digest is empty. Repeated rows count as documents of
    their own. Other columns are ignored.

    Tasks hold the counts of frequent pairs in memory, ``most_known`` at most; others are joined.
    """
    aligned, width = align_texts(documents, tokenizer_file, model_file)
    spark = documents.sparkSession
    aligned = store(spark, "token_alignment", texts=aligned.withColumn("row", F.monotonically_increasing_id()))["texts"]
    counts = store(spark, "token_alignment", pairs=count_pairs(aligned))["pairs"]
    owner = F.floor(F.col("pair") / width).cast("int").alias("a")
    # One row for each id of A: bounded by its vocabulary.
    best = counts.groupBy(owner).agg(F.max("docs").alias("most"))
    highest = best.toArrow()
    most = np.zeros(max(highest["a"].to_pylist(), default=0) + 1, np.int64)
    most[highest["a"].to_numpy()] = highest["most"].to_numpy()
    # At most ``most_known`` pairs can each make up that part of all.
    total = counts.agg(F.coalesce(F.sum("docs"), F.lit(0))).first()[0]
    frequent = counts.where(F.col("docs") * most_known >= total).toArrow()
    order = np.argsort(frequent["pair"].to_numpy())
    known = spark.sparkContext.broadcast(
        (frequent["pair"].to_numpy()[order], frequent["docs"].to_numpy()[order], most)
    )

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, docs, most = known.value
        for batch in batches:
            lists, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            flat = lists.flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(pairs, flat), max(len(pairs) - 1, 0))
            hit = pairs[at] == flat if len(pairs) else np.zeros(len(flat), bool)
            value = docs[at[hit]]
            top = value == most[flat[hit] // width]
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            np.add.at(sums[0], row[hit], times[hit] * top)
            np.add.at(sums[1], row[hit], times[hit] * value)
            offsets = pa.array(np.searchsorted(row[~hit], np.arange(batch.num_rows + 1)), pa.int32())
            rare = [pa.ListArray.from_arrays(offsets, pa.array(x[~hit])) for x in (flat, times)]
            yield pa.record_batch(
                [batch.column("row"), *map(pa.array, sums), *rare], ["row", "n_best", "count_sum", "pairs", "times"]
            )

    added = aligned.select("row", "pairs", "times").mapInArrow(
        add_up, "row long, n_best long, count_sum long, pairs array<long>, times array<long>"
    )
    added = store(spark, "token_alignment", sums=added)["sums"]
    rare = added.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select(
        "row", F.col("x.pairs").alias("pair"), F.col("x.times").alias("times")
    )
    rare = rare.join(counts.where(F.col("docs") * most_known < total), "pair").join(F.broadcast(best), owner == F.col("a"))
    sums = added.select("row", "n_best", "count_sum").unionByName(
        rare.select("row", F.when(F.col("docs") == F.col("most"), F.col("times")).otherwise(0).alias("n_best"),
                    (F.col("times") * F.col("docs")).alias("count_sum"))
    ).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
