"""Language model whose contexts are as long as the corpus gives reason for: a probabilistic suffix tree.

A context of one or more words is a state of the tree if the words after it are distributed
differently from those after its own shorter suffix. A word is scored in the longest state that
its history ends with. Each state lists the words that often follow it; the rest of its chance
goes to the next shorter state and at last to smoothed word counts, so chances add up to one.

The score of a text is a sum over its words and grams (runs of words), each with a weight that the
tree gives it. The tree is a table, as large as the corpus makes it. Tasks hold the weights of the most
frequent grams in memory and look up all others through a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm import blocks
from freightlens.sources.workspace import store

END = np.uint64(0x9D5C1E3B7F2A4685)  # stands for the end of a text among word hashes
GATHERED_GRAMS = 1_500_000  # counted before a task passes them on
TOKENS_PER_TASK = 2_000_000  # whose grams one task adds up
LEAST_COUNT = 3  # of contexts and of the words they list
SIEVE_BITS, SEGMENT_BITS = 27, 20
COLUMNS = ["row", "name", "times", "doc_id", "n_tokens", "n_known", "base", "chance"]


@dataclass
class Tokens:
    """Words of consecutive texts, each text followed by its end: hashes, text numbers, places in the text."""

    values: np.ndarray
    row: np.ndarray
    place: np.ndarray


def tokens(piece: blocks.Piece) -> Tokens:
    found = blocks.words(piece)
    sizes = np.diff(found.row_starts) + 1
    row = np.repeat(np.arange(len(piece)), sizes)
    ends = np.cumsum(sizes)
    values = np.full(len(row), END)
    is_word = np.ones(len(row), bool)
    is_word[ends - 1] = False
    values[is_word] = blocks.word_hashes(piece, found, fold_case=True)
    return Tokens(values, row, np.arange(len(row)) - np.repeat(ends - sizes, sizes))


def longer_grams(shorter: np.ndarray) -> np.ndarray:
    """Name of the gram that ends at each token, from those one word shorter; the first has none."""
    return blocks.mix(np.concatenate([[END], shorter[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + shorter)


def find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def sieve(names: DataFrame) -> np.ndarray:
    """Bits that are set for every ``name``, and for few others unless there are very many names."""

    def mark(segment: tuple, found: pa.Table) -> pa.Table:
        marks = np.zeros(1 << SEGMENT_BITS, bool)
        marks[found["slot"].to_numpy() & ((1 << SEGMENT_BITS) - 1)] = True
        return pa.table({"segment": [segment[0].as_py()], "bits": [np.packbits(marks).tobytes()]})

    slots = names.select(F.shiftrightunsigned("name", 64 - SIEVE_BITS).alias("slot"))
    segments = slots.groupBy(F.shiftright("slot", SEGMENT_BITS).alias("segment")).applyInArrow(mark, "segment long, bits binary")
    bits = np.zeros((1 << SIEVE_BITS - SEGMENT_BITS, 1 << SEGMENT_BITS - 3), np.uint8)
    for row in segments.toLocalIterator():
        bits[row.segment] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def passes(bits: np.ndarray, names: np.ndarray) -> np.ndarray:
    slots = names >> np.uint64(64 - SIEVE_BITS)
    return (bits[slots >> np.uint64(3)] << (slots & np.uint64(7)).astype(np.uint8) & 128).astype(bool)


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts, words as hashes; ends of texts count as a word."""

    return texts.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in blocks.pieces(batch.column(0)):
            words, n = np.unique(tokens(piece).values, return_counts=True)
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def add_up(context: np.ndarray, shorter: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in order, with the sums of their counts."""
    order = np.lexsort((shorter, context))
    context, shorter = context[order], shorter[order]
    new = np.ones(len(order), bool)
    new[1:] = (context[1:] != context[:-1]) | (shorter[1:] != shorter[:-1])
    new = np.flatnonzero(new)
    return context[new], shorter[new], np.add.reduceat(n[order], new) if len(new) else n


def packed(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values), "zstd", asbytes=True)


def unpacked(column: pa.Array, sizes: pa.Array, kind: type) -> np.ndarray:
    """Values of all rows of a packed column that has so many in each row."""
    width = np.dtype(kind).itemsize
    parts = (pa.decompress(x.as_buffer(), width * size.as_py(), "zstd") for x, size in zip(column, sizes))
    return np.concatenate([np.frombuffer(part, kind) for part in parts])


def count_grams(texts: DataFrame, length: int, frequent: np.ndarray, busy: np.ndarray, tasks: int) -> DataFrame:
    """``name, context, shorter, n`` of grams one word longer than ``length`` that occur ``LEAST_COUNT`` times.

    ``context`` names the gram without its last word and ``shorter`` the one without its first. Both must
    be as frequent, so grams that the sieve ``frequent`` holds back are not counted. Grams of one context
    are added up in one task, those of the ``busy`` contexts in several.
    """
    known = texts.sparkSession.sparkContext.broadcast(frequent)
    buckets = np.uint64(4 * tasks)

    def dealt(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        context, shorter = map(np.concatenate, zip(*parts))
        context, shorter, n = add_up(context, shorter, np.ones(len(context), np.int32))
        spread = np.where(find(busy, context)[1], shorter, np.uint64(0))
        bucket = (blocks.mix(context + spread) % buckets).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        first = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        runs = np.split(order, first[1:])
        lists = ([packed(x[run]) for run in runs] for x in (context, shorter, n.astype(np.int32)))
        columns = map(pa.array, (bucket[order][first], np.diff(first, append=len(order)), *lists))
        return pa.record_batch([*columns], ["bucket", "size", "context", "shorter", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for piece in blocks.pieces(batch.column(0)):
                found = tokens(piece)
                grams = found.values
                for _ in range(length - 1):
                    grams = longer_grams(grams)
                usual = passes(known.value, grams)
                last = np.flatnonzero(usual[1:] & usual[:-1] & (found.place[1:] >= length)) + 1
                parts.append((grams[last - 1], grams[last]))
                size += len(last)
                if size > GATHERED_GRAMS:
                    yield dealt(parts)
                    parts, size = [], 0
        if size:
            yield dealt(parts)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (np.uint64, np.uint64, np.int32)
        parts = [[unpacked(x, batch.column(1), kind) for x, kind in zip(batch.columns[2:], kinds)] for batch in batches if len(batch)]
        if parts:
            context, shorter, n = map(np.concatenate, zip(*parts))
            context, shorter, n = add_up(context, shorter, n.astype(np.int64))
            kept = n >= LEAST_COUNT
            context, shorter, n = context[kept], shorter[kept], n[kept]
            name = blocks.mix(context * np.uint64(0x9E3779B97F4A7C15) + shorter)
            for at in range(0, len(n), 100_000):
                columns = (name.view(np.int64), context.view(np.int64), shorter.view(np.int64), n)
                yield pa.record_batch([pa.array(x[at : at + 100_000]) for x in columns], ["name", "context", "shorter", "n"])

    return (
        texts.select("text")
        .mapInArrow(count, "bucket int, size long, context binary, shorter binary, n binary")
        .repartition(tasks, "bucket")
        .mapInArrow(merge, "name long, context long, shorter long, n long")
    )


def choose_states(grams: DataFrame, before: DataFrame, divergence: float) -> DataFrame:
    """Test each context against its suffix: ``grams`` with ``chance``, ``gain`` (null: context is no state) and ``left``.

    ``before`` has ``name, n, chance`` of the grams one word shorter. A context becomes a state if it raises
    the log-likelihood of the texts by over ``divergence`` for each word it lists and one more.
    """
    backed = before.select(F.col("name").alias("shorter"), F.col("chance").alias("backed"))
    seen = before.select(F.col("name").alias("context"), F.col("n").alias("seen"))
    same = Window.partitionBy("context")
    n, left = F.col("n"), F.col("left")
    return (
        grams.join(backed, "shorter")
        .join(seen, "context")
        .withColumn("rest", F.col("seen") - F.sum("n").over(same))
        .withColumn("left", (F.col("rest") + 1) / (F.col("seen") + 1))
        .withColumn("own", n / (F.col("seen") + 1) + left * F.col("backed"))
        .withColumn("gain", F.sum(n * F.log(F.col("own") / F.col("backed"))).over(same) + F.col("rest") * F.log(left))
        .withColumn("is_state", F.col("gain") > divergence * (F.count("*").over(same) + 1))
        .withColumn("first", F.col("shorter") == F.min("shorter").over(same))
        .select(
            "name",
            "context",
            "n",
            "seen",
            F.when(F.col("is_state"), F.col("own")).otherwise(F.col("backed")).alias("chance"),
            F.when(F.col("is_state"), F.log10(F.col("own") / left / F.col("backed"))).alias("weight"),
            F.when(F.col("is_state") & F.col("first"), F.log10(left)).alias("left"),
        )
    )


def weigh_grams(texts: DataFrame, counts: DataFrame, total: int, distinct: int, longest: int, divergence: float) -> DataFrame:
    """``name, n, known, weight`` of every word and of the grams that the suffix tree gives a weight.

    ``n`` is the count of the gram and ``known`` that of a word, 0 in other rows. A gram that is also a
    state has a second row, whose weight is added. The weights of all grams in a text, less the
    logarithm of ``total + distinct + 1`` for each token, add up to its score.
    """
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, ceil(total / TOKENS_PER_TASK))
    weights = [counts.select(F.col("word").alias("name"), "n", F.col("n").alias("known"), F.log10(F.col("n") + 1).alias("weight"))]
    before = counts.where(F.col("n") >= LEAST_COUNT).select(
        F.col("word").alias("name"), "n", ((F.col("n") + 1) / (total + distinct + 1)).alias("chance")
    )
    none = F.lit(0).cast("long")
    for length in range(1, longest + 1):
        busy = before.where(F.col("n") > total / (16 * tasks)).select("name").toArrow()["name"].to_numpy()
        grams = count_grams(texts, length, sieve(before), np.sort(busy.view(np.uint64)), tasks)
        before = store(texts.sparkSession, "suffix_tree", grams=choose_states(grams, before, divergence))["grams"]
        weights.append(before.where("weight IS NOT NULL").select("name", "n", none.alias("known"), "weight"))
        # What a state leaves to shorter ones counts wherever its context occurs.
        weights.append(before.where("left IS NOT NULL").select(F.col("context").alias("name"), "seen", none.alias("known"), "left"))
    return reduce(DataFrame.union, weights)


def score_texts(
    documents: DataFrame,
    learn_from: Column | None = None,
    longest: int = 2,
    share: float = 1 / 5_000_000,
    divergence: float = 3.0,
) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every whole text.

    Scores are log10 probabilities of the text's lower-cased words and its end: ``base_score`` by word
    counts with one added to each, ``score`` by the suffix tree. The model learns from all texts for
    which ``learn_from``, a condition on the columns of ``documents``, holds. Contexts have up to
    ``longest`` words; they and the words they list occur three times or more. Grams that make up
    ``share`` of all tokens are looked up in memory and the others through a join, with the same result.

    Null and empty texts consist of their end alone. Repeated rows count and are scored each time.
    Without texts to learn from all scores are 0.
    """
    spark = documents.sparkSession
    texts = documents.where(F.lit(True) if learn_from is None else learn_from)
    counts = store(spark, "suffix_tree", words=count_words(texts))["words"]
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    weights = weigh_grams(texts, counts, total, distinct, longest, divergence)
    common = F.col("n") >= max(LEAST_COUNT, ceil(share * total))
    # At most ``1 / share`` grams of each length.
    in_memory = weights.where(common).groupBy("name").agg(F.max("known"), F.sum("weight"))
    names, known, weight = (x.to_numpy() for x in in_memory.toArrow().columns)
    order = np.argsort(names.view(np.uint64))
    rare = weights.where(~common).select("name", "known", "weight")
    unit = float(np.log10(total + distinct + 1))
    model = spark.sparkContext.broadcast(
        (names.view(np.uint64)[order], np.log10(known[order] + 1), weight[order], sieve(rare.where("known = 0")))
    )

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, base_weights, weights, others = model.value
        for batch in batches:
            for piece in blocks.pieces(batch.column(2)):
                found, rows = tokens(piece), len(piece)
                gram, left = found.values, []
                n_tokens = np.bincount(found.row, minlength=rows)
                base, chance = -unit * n_tokens, -unit * n_tokens
                for length in range(1, longest + 2):
                    if length > 1:
                        gram = longer_grams(gram)
                    at, there = find(names, gram)
                    inside = found.place >= length - 1
                    there &= inside
                    at, row = at[there], found.row[there]
                    if len(at):
                        chance += np.bincount(row, weights[at], rows)
                    if length == 1:
                        n_known = np.bincount(row, minlength=rows)
                        if len(at):
                            base += np.bincount(row, base_weights[at], rows)
                        missing = ~there
                    else:
                        missing = inside & ~there & passes(others, gram)
                    left.append((found.row[missing], gram[missing]))
                row, name, times = add_up(*map(np.concatenate, zip(*left)), np.ones(sum(len(x) for x, _ in left), np.int64))
                ids = batch.column(0).slice(piece.first, rows)
                nothing = [pa.nulls(len(row), kind) for kind in (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                yield pa.record_batch([ids.take(pa.array(row)), pa.array(name.view(np.int64)), pa.array(times), *nothing], COLUMNS)
                # A text's own row finds nothing that counts, whatever its name.
                name = blocks.mix(ids.to_numpy().view(np.uint64)).view(np.int64)
                texts = [batch.column(1).slice(piece.first, rows), *map(pa.array, (n_tokens, n_known, base, chance))]
                yield pa.record_batch([ids, pa.array(name), pa.array(np.zeros(rows, np.int64)), *texts], COLUMNS)

    parts = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "row long, name long, times long, doc_id long, n_tokens long, n_known long, base double, chance double"
    )
    times = F.col("times")
    return (
        parts.join(rare, "name", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            (F.sum("n_known") + F.sum(F.when(F.col("known") > 0, times).otherwise(0))).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.sum("base") + F.sum(F.coalesce(times * F.log10(F.col("known") + 1), F.lit(0.0)))).alias("base_score"),
            (F.sum("chance") + F.sum(F.coalesce(times * F.col("weight"), F.lit(0.0)))).alias("score"),
        )
        .drop("row")
    )
