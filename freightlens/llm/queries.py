"""Corpus jobs over the text tables of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm import (
    chunk_dedup,
    conversation_trie,
    decontamination,
    graded_quality,
    near_duplicates,
    quality_rules,
    repeated_substrings,
    suffix_tree_model,
    token_alignment,
    toxicity,
    word_bpe,
)
from freightlens.llm.tables import read

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A file, by default the word tokenizer, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(number: str, of: int) -> Column:
    """A pseudo-random share of rows, fixed by the decimal text of a number."""
    return F.crc32(F.col(number).cast("string").cast("binary")) % of


def grade_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether to keep it."""
    grades = graded_quality.grade_labels(read(spark, data_dir, "labels"))
    return graded_quality.grade_texts(read(spark, data_dir, "documents"), grades)


def encode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    encoded = word_bpe.encode_texts(read(spark, data_dir, "documents"), tokenizer_file())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their 3-word shingles, directly or through others."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, percent=85)


def remove_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes found twice in the corpus."""
    cut = repeated_substrings.remove_repeats(read(spark, data_dir, "documents"))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, some words replaced or not."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts of the quality rules, cut off where labelled documents allow it."""
    return quality_rules.judge_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def remove_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without content-defined chunks seen before."""
    cut = chunk_dedup.deduplicate_chunks(read(spark, data_dir, "documents"))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def flag_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of all documents is held out to measure it on."""
    held_out = _remainder("doc_id", 4) == 2
    scored = toxicity.score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def build_conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix trie of the conversations, each opening with up to three turns of the first of its twenty."""
    donor = F.col("conv_id") - F.col("conv_id") % 20
    return conversation_trie.build_trie(read(spark, data_dir, "conversations"), donor, _remainder("conv_id", 4).cast("int"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of all documents is held out to measure the model on."""
    held_out = _remainder("doc_id", 7) == 2
    scored = suffix_tree_model.score_texts(read(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in every document."""
    return token_alignment.align_tokenizers(
        read(spark, data_dir, "documents"), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_MODEL)
    )
