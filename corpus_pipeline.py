"""Raw documents to training tokens, in stages that each read what the one before wrote.

Documents need a ``doc_id``; rows without one end with the first stage. Every stage but the last
returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.decontamination import find_leaks
from freightlens.llm.near_duplicates import near_duplicates
from freightlens.llm.quality_rules import judge_quality
from freightlens.llm.queries import tokenizer_file
from freightlens.llm.repeated_substrings import remove_repeats
from freightlens.llm.tables import read
from freightlens.llm.word_bpe import encode_texts
from freightlens.sources.workspace import run_folder


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    kept = judge_quality(docs, read(spark, sf_dir, "labels")).where("kept")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its 5-word shingles; of a repeated row, one."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    # Two copies of a row would have each other's passages cut in the next stage.
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without strings of 200 bytes that stand elsewhere too; broken characters go."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    left = F.col("kept").cast("string")
    # A cut may split a character; what is left of it isn't text.
    whole = F.replace(F.make_valid_utf8(left), F.lit("\uFFFD"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, whole).otherwise(left)
    cut = remove_repeats(docs, carry=others).select("doc_id", text.alias("text"), "rest.*")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    leaks = find_leaks(docs, read(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to."""
    return encode_texts(docs, tokenizer_file())


STAGES = [
    ("quality rules", drop_poor_text),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet before the next one reads it."""
    folder = run_folder(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
