"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Confirmed toxic texts are reliable; that a text was never flagged says little. So the
classifier sees toxic texts and unlabelled text only. With ``prior`` the share of toxic texts
in the corpus, the risk on clean text is the risk on unlabelled text less what toxic texts
contribute to it. A flexible model can push that estimate below zero, which a real risk can't be;
whenever it falls there, the step undoes the overfitting instead (non-negative PU learning).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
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


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, decay: float = 1e-4) -> np.ndarray:
    """Weights, intercept last, that minimise the non-negative PU risk of a logistic model."""

    def with_one(x: np.ndarray) -> np.ndarray:
        return np.hstack([x, np.ones((len(x), 1), x.dtype)])

    positive, unlabelled = with_one(positive), with_one(unlabelled)

    def gradient(weights: np.ndarray) -> np.ndarray:
        p, u = (x @ weights.astype(np.float32) for x in (positive, unlabelled))
        chance_p, chance_u = (1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in (p, u))
        clean_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        clean = chance_u @ unlabelled / max(1, len(u)) - prior * (chance_p @ positive) / max(1, len(p))
        if clean_risk < 0:
            return -clean
        toxic = prior * ((chance_p - 1) @ positive) / max(1, len(p))
        return toxic + clean + decay * np.append(weights[:-1], 0)

    start = np.zeros(positive.shape[1])
    start[-1] = np.log(prior / (1 - prior))
    return descend(gradient, start, 800, 0.05)


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    learn_from: Column | None = None,
    cutoff: float = 0.3,
    positives: int = 8_000,
    unlabelled: int = 16_000,
) -> DataFrame:
    """``doc_id, score, predicted`` for every document, from its whole text alone.

    Training uses about ``positives`` toxic texts and ``unlabelled`` texts, picked by a hash of
    ``doc_id``; ``learn_from``, a condition on ``doc_id``, keeps others out of it. The prior is
    the toxic share of usable labels. Null and empty texts get the score of a text without any
    telling word. With no toxic label to learn from, every score is 0.
    """
    usable = F.lit(True) if learn_from is None else learn_from
    known = labels.where("toxic is not null").where(usable).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic:
        return score_texts(
            documents,
            np.zeros(0, "<u4"),
            np.zeros(0),
            lambda sums: {"score": sums, "predicted": np.zeros(len(sums), np.int32)},
            "score double, predicted int",
        )
    prior = min(0.99, toxic / total)
    confirmed = known.where("toxic = 1").where(share_of(toxic, positives)).select("doc_id")
    texts = documents.select("doc_id", "text")
    free = texts.where(usable)
    # The sample of ids is bounded by ``positives``, so each task can hold it.
    sample = texts.join(F.broadcast(confirmed), "doc_id").select(F.lit(1).alias("target"), "text")
    sample = sample.unionAll(free.where(share_of(free.count(), unlabelled)).select(F.lit(0).alias("target"), "text"))
    target, found = collect_sample(sample)
    groups = [[x for x, y in zip(found, target, strict=True) if y == side] for side in (1, 0)]
    features = telling_features(groups, FEATURES)
    weights = fit_positive_unlabelled(*(presence(group, features) for group in groups), prior)

    def finish(sums: np.ndarray) -> dict:
        score = 1 / (1 + np.exp(-np.clip(sums + weights[-1], -30, 30)))
        return {"score": score, "predicted": (score >= cutoff).astype(np.int32)}

    return score_texts(documents, features, weights[:-1], finish, "score double, predicted int")
