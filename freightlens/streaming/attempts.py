"""Streaming upkeep of the attempt log and of daily stage-failure counts.

Both run as Structured Streaming queries over folders of landed files, with a checkpoint
so a stopped query resumes where it left off. Writes are idempotent per micro-batch id,
so a batch replayed after a failure never adds rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.clock import utc_date
from freightlens.operators.logs import failure_stage, is_failure_line
from freightlens.operators.state import append_attempts


def _run_available(query_builder, checkpoint: str):
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_attempt_log(
    spark: SparkSession, captures_path: str, log_path: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Append cleaned attempts of captures landing under ``captures_path`` to the attempt log.

    Each micro-batch skips captures already in the log, so replays and late duplicates add
    nothing. Runs until the available files are processed; returns the log.
    """
    schema = spark.read.parquet(captures_path).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(captures_path)

    def fold(batch: DataFrame, batch_id: int) -> None:
        append_attempts(spark, batch, log_path)

    _run_available(stream.writeStream.foreachBatch(fold), checkpoint)
    return spark.read.parquet(log_path)


def stream_failures_by_stage(
    spark: SparkSession, logs_path: str, out_path: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Daily failure-line counts per stage, kept current as console lines land.

    A streaming aggregation keyed by (day, stage) keeps its counts in the checkpoint's state
    store; every micro-batch writes the complete table to its own ``batch_id`` folder, so a
    replayed batch rewrites the same folder. Returns the latest complete table.
    """
    schema = spark.read.parquet(logs_path).schema
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(logs_path)
    counts = (
        lines.filter(is_failure_line(F.col("message")))
        .select(utc_date(F.col("logged_at")).alias("day"), failure_stage(F.col("message")).alias("stage"))
        .groupBy("day", "stage")
        .agg(F.count(F.lit(1)).alias("failures"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    _run_available(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return latest_complete(spark, out_path)


def latest_complete(spark: SparkSession, out_path: str) -> DataFrame:
    """The table written by the newest micro-batch under ``out_path``."""
    ids = spark.read.parquet(out_path).select("batch_id").distinct()
    newest = ids.agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(f"{out_path}/batch_id={newest}")
