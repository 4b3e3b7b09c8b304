"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Features are words and word beginnings, which also catch inflected forms. Those
far more frequent in toxic texts than in unlabelled ones enter a logistic
model, trained with the non-negative positive-unlabelled risk: unlabelled texts
count as clean, less the share that the class prior says is toxic, and that
clean part of the risk may not fall below zero.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import in_small_batches
from tidemark.session import cut_lineage

_WORD = re.compile(r"[^\W_]+")
_BEGINNINGS = range(3, 7)
_KEPT_WORDS = 100_000


def distinct_words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def features_of(word: str) -> list[str]:
    """The word itself and its beginnings of 3 to 6 letters, which end in ``*``."""
    return [word, *(word[:n] + "*" for n in _BEGINNINGS if n <= len(word))]


@dataclass
class ToxicityModel:
    """Weights of features and a constant; a score is the logistic function of their sum."""

    weights: dict[str, float]
    constant: float

    def word_weights(self) -> dict[str, float]:
        """A memo from word to the sum of its features' weights."""
        return _WordWeights(self.weights)


class _WordWeights(dict):
    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= _KEPT_WORDS:
            self.clear()
        total = self[word] = sum(self.weights.get(feature, 0.0) for feature in features_of(word))
        return total


class _KnownFeatures(dict):
    """A bounded memo from word to those of its features that are known."""

    def __init__(self, known: frozenset[str]):
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> list[str]:
        if len(self) >= _KEPT_WORDS:
            self.clear()
        own = self[word] = [feature for feature in features_of(word) if feature in self.known]
        return own


def fit_non_negative(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400,
                     rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and constant that minimise the non-negative risk with the logistic loss (Adam steps)."""
    rows = np.concatenate([toxic, unlabelled]).astype(np.float32)
    rows = np.concatenate([rows, np.ones((len(rows), 1), np.float32)], axis=1)
    split = len(toxic)
    weights = np.zeros(rows.shape[1])
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        margin = (rows @ weights.astype(np.float32)).astype(float)
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        softplus = np.logaddexp(0, margin)                       # the loss of calling a row clean
        clean_risk = softplus[split:].mean() - prior * softplus[:split].mean()
        as_clean = np.concatenate([-prior * chance[:split] / split, chance[split:] / (len(rows) - split)])
        as_toxic = np.concatenate([prior * (chance[:split] - 1) / split, np.zeros(len(rows) - split)])
        slope = rows.T @ (as_toxic + as_clean if clean_risk >= 0 else -as_clean).astype(np.float32)
        slope = slope.astype(float) + decay * np.append(weights[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _often_copied(texts: DataFrame) -> DataFrame:
    """``digest`` and number of the texts that over a thousandth of all rows repeat: a thousand at most."""
    counts = texts.groupBy(F.xxhash64("text").alias("digest")).agg(F.count("*").alias("copies"))
    return counts.filter(F.col("copies") > max(1, texts.count() // 1000))


def _document_counts(texts: DataFrame, features: list[str]) -> tuple[dict[str, float], float]:
    """In how many texts each feature occurs, and how many texts there are. Copies of a frequent text count as one."""
    known = frozenset(features)

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = _KnownFeatures(known)
        found = Counter()
        for batch in batches:
            for text, copies in zip(batch["text"], batch["copies"]):
                share = 1 / copies
                found[""] += share              # no feature is empty
                for feature in {f for word in distinct_words(text) for f in own[word]}:
                    found[feature] += share
        if found:
            yield pd.DataFrame({"feature": list(found), "n": list(found.values())})

    rows = texts.join(F.broadcast(_often_copied(texts)), F.xxhash64("text") == F.col("digest"), "left").select(
        "text", F.coalesce("copies", F.lit(1)).alias("copies"))
    sums = rows.mapInPandas(counts, "feature string, n double").groupBy("feature").agg(F.sum("n").alias("n"))
    totals = {row["feature"]: row["n"] for row in sums.collect()}       # one row per known feature
    return totals, totals.pop("", 0.0)


def train_toxicity(documents: DataFrame, toxic_ids: DataFrame, prior: float, most_toxic: int = 3000,
                   most_unlabelled: int = 9000, most_features: int = 1000) -> ToxicityModel:
    """Learn from the texts whose ids are in ``toxic_ids`` and from unlabelled texts.

    ``documents`` (``doc_id``, ``text``) are the texts to learn from. How common a
    feature is among unlabelled texts is counted over all of them. The weights are
    fitted on at most ``most_toxic`` toxic and ``most_unlabelled`` unlabelled texts,
    drawn by a hash of their ids; equal texts count once. ``prior`` is the expected
    share of toxic texts. Without toxic texts every score is the prior.
    """
    prior = min(max(prior, 1e-4), 0.5)
    documents = in_small_batches(documents).select("doc_id", "text")

    def drawn(ids: DataFrame, most: int, kind: int) -> DataFrame:
        return (ids.select("doc_id").dropna().orderBy(F.xxhash64("doc_id", F.lit(kind)), "doc_id").limit(most)
                .withColumn("toxic", F.lit(kind)))

    ids = drawn(toxic_ids, most_toxic, 1).union(drawn(documents, most_unlabelled, 0))   # bounded, hence broadcast
    sample = cut_lineage(documents.join(F.broadcast(ids), "doc_id").dropDuplicates(["toxic", "text"]).select("toxic", "text"))
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))

    @F.pandas_udf("array<string>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: sorted({f for word in distinct_words(text) for f in features_of(word)}))

    in_toxic = {row["feature"]: row["count"] for row in
                sample.filter("toxic = 1").select(F.explode(features("text")).alias("feature")).groupBy("feature").count()
                .filter(F.col("count") >= max(3, sizes[1] // 100)).collect()}
    in_any, texts = _document_counts(documents, list(in_toxic))
    # A feature of toxic texts alone is 1 / prior times as frequent there as in unlabelled ones.
    telling = [f for f, n in in_toxic.items() if n / sizes[1] >= 0.4 / prior * in_any.get(f, 0.0) / texts]
    telling = sorted(telling, key=lambda f: (-in_toxic[f], f))[:most_features]
    names = {feature: i for i, feature in enumerate(telling)}

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[names[f] for word in distinct_words(text) for f in features_of(word) if f in names]
                     for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "found": found})

    table = sample.mapInPandas(rows, "toxic int, found array<int>").toPandas()
    matrix = np.zeros((len(table), len(names)), np.float32)
    for row, found in enumerate(table["found"]):
        np.add.at(matrix[row], np.asarray(found, int), 1)
    toxic = table["toxic"].to_numpy() == 1
    weights, constant = fit_non_negative(matrix[toxic], matrix[~toxic], prior)
    return ToxicityModel(dict(zip(names, weights.tolist())), constant)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to the documents, from their whole ``text`` alone.

    Null and empty texts get the score of a text without any telling feature.
    All other columns pass through; a column named ``toxicity`` is replaced.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weight = model.word_weights()
        for texts in batches:
            margin = np.array([sum(map(weight.__getitem__, distinct_words(text))) for text in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(margin + model.constant, -500, 500))))

    return in_small_batches(documents).withColumn("toxicity", score("text"))
