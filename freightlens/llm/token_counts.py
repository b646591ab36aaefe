"""Document lengths of flat token files that have no index.

A token stream is one folder of shards, in the order of their names, cut without regard for
documents; each document ends with a separator token. Tasks search ranges of a few megabytes for
separators with numpy, so a shard may have any size. A prefix scan over one small summary per range,
a running sum of lengths and a running maximum of the last separator, then places every range in its
stream and joins documents across borders.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.llm.tables import settle

RANGE_BYTES = 8 << 20
RANGES_PER_TASK = 16
FOUND = "path string, at long, size long, ends array<int>"


def count_tokens(
    spark: SparkSession, folder: str, separator: int, dtype: str = "<u2", range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """``stream, ordinal, n_tokens, ended`` for every document under ``folder/<stream>/``.

    ``ordinal`` counts from 0 within a stream; ``n_tokens`` leaves out the separator. Two
    separators in a row enclose an empty document. Tokens after the last separator form a last
    document with ``ended`` false. Empty shards are fine; one whose size isn't a whole number of
    tokens is an error. In a store that only Spark can open, shards are read whole, which Spark
    limits to 2 GB each.
    """
    # Read once: the positions of separators are needed beside their summaries.
    ranges = settle(_ranges(spark, folder, separator, dtype, range_bytes))
    summaries = ranges.select(
        F.element_at(F.split("path", "/"), -2).alias("stream"),
        "path",
        "at",
        "size",
        F.size("ends").alias("count"),
        F.when(F.size("ends") > 0, F.element_at("ends", -1)).alias("last"),
    )
    order = Window.partitionBy("stream").orderBy("path", "at")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        summaries.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .withColumn("first", F.coalesce(F.sum("count").over(before), F.lit(0)))
        .withColumn("last_end", F.col("start") + F.col("last"))
        .withColumn("previous", F.coalesce(F.max("last_end").over(before), F.lit(-1)))
        .withColumn("closing", F.lead("path").over(order).isNull())
        .withColumn("open", F.expr("closing and start + size - 1 > greatest(previous, coalesce(last_end, -1))"))
        .select("stream", "path", "at", "start", "first", "previous", "open")
    )
    joined = (
        ranges.join(placed, ["path", "at"])
        .withColumn("ends", F.expr("if(open, concat(ends, array(cast(size as int))), ends)"))
        .where("size(ends) > 0")
        .withColumn("befores", F.expr("concat(array(cast(null as int)), slice(ends, 1, size(ends) - 1))"))
    )
    # Each end goes with the one before it, so that no row carries its range's whole list.
    documents = joined.select(
        "stream", "start", "first", "previous", "open", "size", F.posexplode(F.arrays_zip("ends", "befores")).alias("nth", "pair")
    )
    previous = F.coalesce(F.col("start") + F.col("pair.befores"), F.col("previous"))
    return documents.select(
        "stream",
        (F.col("first") + F.col("nth")).alias("ordinal"),
        (F.col("start") + F.col("pair.ends") - previous - 1).alias("n_tokens"),
        (~(F.col("open") & (F.col("pair.ends") == F.col("size")))).alias("ended"),
    )


def _ranges(spark: SparkSession, folder: str, separator: int, dtype: str, range_bytes: int) -> DataFrame:
    """Every range of every shard: its first byte, its number of tokens and where separators stand."""
    shards = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    width = np.dtype(dtype).itemsize
    step = max(1, range_bytes // width) * width
    total = shards.where("length > 0").agg(F.sum(F.ceil(F.col("length") / step)).alias("n"), F.min("path").alias("path")).first()
    if total.path is None or not _opens(total.path):
        whole = shards.select("path", F.lit(0).cast("long").alias("at"), "content")
        return whole.mapInArrow(lambda batches: _separators(batches, separator, dtype), FOUND)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part = batch.slice(i, 1)
                store, name = _locate(part.column(0)[0].as_py())
                at, length = part.column(1)[0].as_py(), part.column(2)[0].as_py()
                with store.open_input_file(name) as file:
                    content = file.read_at(min(step, length - at), at)
                yield pa.record_batch([part.column(0), part.column(1), pa.array([content], pa.binary())], ["path", "at", "content"])

    tasks = max(min(total.n, spark.sparkContext.defaultParallelism), total.n // RANGES_PER_TASK)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(step).cast("long")))
    parts = shards.where("length > 0").select("path", starts.alias("at"), "length").repartition(tasks)
    return parts.mapInArrow(lambda batches: _separators(read(batches), separator, dtype), FOUND)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path as Spark writes it, unescaped, and the file's name there."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    host, _, name = rest.removeprefix("//").partition("/")
    store, root = fs.FileSystem.from_uri(f"{scheme}://{host}/")
    return store, f"{root.rstrip('/')}/{name}"


def _opens(path: str) -> bool:
    try:
        store, name = _locate(path)
        return store.get_file_info(name).is_file
    except (pa.ArrowException, OSError):
        return False


def _separators(batches: Iterable[pa.RecordBatch], separator: int, dtype: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            tokens = np.frombuffer(batch.column(2)[i].as_buffer() or b"", dtype)
            ends = np.flatnonzero(tokens == separator).astype(np.int32)
            row = batch.slice(i, 1)
            yield pa.record_batch(
                [row.column(0), row.column(1), pa.array([len(tokens)], pa.int64()), pa.array([ends], pa.list_(pa.int32()))],
                ["path", "at", "size", "ends"],
            )
