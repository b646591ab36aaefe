"""Expected quality grade of every document, from ordinal cumulative-link regression.

Grades are ordered but not numbers. The model gives each text one position on a line, the sum
of shared weights of its hashed words, and cuts the line by ordered thresholds: the chance of
a grade above ``k`` is the logistic function of position less the ``k``-th threshold. That gives the
expected grade and, for selection, the chance of at least some grade.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.text_features import (
    collect_sample,
    descend,
    presence,
    score_texts,
    share_of,
    telling_features,
)

FEATURES = 512


def grade_labels(labels: DataFrame) -> DataFrame:
    """Grades from two review flags: 0 poor text, 1 sound but toxic text, 2 sound and clean text."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    return labels.select("doc_id", grade.alias("grade")).where("quality is not null and grade is not null")


def _chances(position: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Chance of a grade above each threshold, one column per threshold."""
    return 1 / (1 + np.exp(-np.clip(position[:, None] - thresholds, -30, 30)))


def _ordered(free: np.ndarray) -> np.ndarray:
    """Thresholds from free numbers: the first as it is, then positive gaps."""
    return np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))


def fit_ordinal(x: np.ndarray, grade: np.ndarray, top: int, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of greatest likelihood for grades ``0..top``."""
    width = x.shape[1]
    rows = np.arange(len(x))

    def gradient(values: np.ndarray) -> np.ndarray:
        weights, free = values[:width], values[width:]
        above = np.hstack([np.ones((len(x), 1)), _chances(x @ weights.astype(np.float32), _ordered(free)), np.zeros((len(x), 1))])
        slope = above * (1 - above)
        chance = np.maximum(above[rows, grade] - above[rows, grade + 1], 1e-12)
        lower, upper = slope[rows, grade] / chance, slope[rows, grade + 1] / chance
        by_threshold = np.zeros(top + 2)
        np.add.at(by_threshold, grade, lower)
        np.add.at(by_threshold, grade + 1, -upper)
        by_threshold = by_threshold[1:-1] / max(1, len(x))
        tail = by_threshold[::-1].cumsum()[::-1]
        tail[1:] *= np.exp(free[1:])
        return np.concatenate([(upper - lower) @ x / max(1, len(x)) + decay * weights, tail])

    values = descend(gradient, np.zeros(width + top), 800, 0.05)
    return values[:width], _ordered(values[width:])


def grade_texts(
    documents: DataFrame, grades: DataFrame, at_least: int = 1, chance: float = 0.5, sample: int = 20_000
) -> DataFrame:
    """``doc_id, expected_grade, tail_probability, kept`` for every document, from its whole text.

    ``grades(doc_id, grade)`` holds whole numbers from 0; about ``sample`` graded texts, picked by
    a hash of ``doc_id``, train the model. ``tail_probability`` is the chance of a grade of
    ``at_least`` or more, and ``kept`` says whether it reaches ``chance``. Null and empty texts are
    scored as texts without any telling word. Without two grades there is nothing to tell apart:
    all documents are then kept, with nulls for the rest.
    """
    known = grades.where("grade is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    total, low, top = known.agg(F.count("*"), F.min("grade"), F.max("grade")).first()
    if not total or low == top or top < at_least:
        return documents.select(
            F.col("doc_id").cast("long"),
            F.lit(None).cast("double").alias("expected_grade"),
            F.lit(None).cast("double").alias("tail_probability"),
            F.lit(True).alias("kept"),
        )
    # The sample of ids is bounded by ``sample``, so each task can hold it.
    chosen = F.broadcast(known.where(share_of(total, sample)))
    target, found = collect_sample(
        documents.select("doc_id", "text").join(chosen, "doc_id").select(F.col("grade").alias("target"), "text")
    )
    groups = [[x for x, y in zip(found, target, strict=True) if y == grade] for grade in range(top + 1)]
    features = telling_features(groups, FEATURES)
    weights, thresholds = fit_ordinal(presence(found, features), target, top)

    def finish(sums: np.ndarray) -> dict:
        above = _chances(sums, thresholds)
        tail = above[:, at_least - 1] if at_least else np.ones(len(sums))
        return {"expected_grade": above.sum(axis=1), "tail_probability": tail, "kept": tail >= chance}

    return score_texts(
        documents, features, weights, finish, "expected_grade double, tail_probability double, kept boolean"
    )
