"""Text tables of a data folder and lineage cuts in the shared folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from freightlens.sources.workspace import shared_root


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def settle(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once into reliable shared storage and go on from there."""
    shared_root(frame.sparkSession)
    return frame.checkpoint(eager=True)


def groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Runs of neighbouring rows that agree in their first ``keys`` columns.

    The rows must arrive sorted by these columns; a run may span batches.
    """
    current, rows = None, []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if row[:keys] != current:
                if rows:
                    yield current, rows
                current, rows = row[:keys], []
            rows.append(row[keys:])
    if rows:
        yield current, rows
