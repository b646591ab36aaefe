"""Cutting byte ranges out of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cut_spans(texts: DataFrame, spans: DataFrame, least: int = 1) -> DataFrame:
    """Remove ``spans(key, low, high)`` from the UTF-8 bytes of ``texts(key, doc_id, text)``.

    Spans that touch or overlap are cut as one; runs shorter than ``least`` bytes stay. Gives
    ``doc_id, n_bytes, n_removed, n_spans, kept``, a row for every text, nulls counting as empty,
    and passes on a column ``rest`` if there is one.
    """
    rest = [field for field in texts.schema if field.name == "rest"]
    listed = spans.groupBy("key").agg(F.collect_set(F.struct("low", "high")).alias("spans"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, kept = [], [], [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                data = (text or "").encode()
                merged: list[list[int]] = []
                for low, high in sorted((max(0, x["low"]), min(x["high"], len(data))) for x in found or ()):
                    if merged and low <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], high)
                    else:
                        merged.append([low, high])
                merged = [run for run in merged if run[1] - run[0] >= least]
                edges = [0, *(edge for run in merged for edge in run), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                runs.append(len(merged))
            numbers = (pa.array(x, pa.int64()) for x in (sizes, removed, runs))
            yield pa.record_batch(
                [batch.column(0), *numbers, pa.array(kept, pa.binary()), *batch.columns[3:]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", *batch.schema.names[3:]],
            )

    schema = T.StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return (
        texts.join(listed, "key", "left")
        .select(F.col("doc_id").cast("long"), "text", "spans", *(field.name for field in rest))
        .mapInArrow(cut, T.StructType(schema.fields + rest))
    )
