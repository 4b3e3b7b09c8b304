"""Secrets in texts: patterns propose candidates, a random forest removes false positives.

The forest sees a candidate's length, its character transitions, how much of it
dictionary words cover, the path of the text and the neighbouring words, with
what each word told in the labelled findings. It is trained with Spark's
``RandomForestClassifier`` on those findings and then applied to whole texts
inside the tasks that read them.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import in_small_batches
from tidemark.session import stored

# Long runs of letters, digits and the signs of encodings, with a digit among them.
_RUN = re.compile(r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*[0-9])[A-Za-z0-9+/_\-]{16,}={0,2}")
_NAMED = re.compile(r"(?:token|secret|passw(?:or)?d|api_?key|credential)\w*[ \t]*[=:][ \t]*[\"']?([^\s\"']{8,})", re.IGNORECASE)
_KEY_BLOCK = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----.*?(?:-----END [A-Z ]*PRIVATE KEY-----|\Z)", re.DOTALL)
_WORD = re.compile(r"[^\W\d_]+")

_SAMPLE_PATH = re.compile(r"test|example|sample|fixture|demo|doc", re.IGNORECASE)
_AROUND, _NEAR_WORDS = 80, 8    # characters before a candidate, and words among them, that are its neighbours
_TASK_FINDINGS = 20_000          # findings that a task describes
_TELLING_WORDS = 2000           # the most frequent neighbouring words are kept in a model

FEATURES = ["length", "digits", "capitals", "signs", "transitions", "surprise", "variety", "dictionary", "sample_path",
            "assigned", "last_word", "word_before", "least_word", "most_word", "all_words"]


@lru_cache(maxsize=2)
def dictionary(path: str) -> tuple[frozenset[str], dict[str, float]]:
    """Words of four letters and more in a tokenizer's vocabulary, and how usual their letter pairs are."""
    with open(path, encoding="utf-8") as file:
        vocab = json.load(file)["model"]["vocab"]
    words = frozenset(word for token in vocab if len(word := token[1:].lower()) >= 4 and word.isascii() and word.isalpha())
    pairs = Counter(a + b for word in words for a, b in zip(word, word[1:]))
    starts = Counter(a for word in words for a in word[:-1])
    return words, {pair: -math.log2(n / starts[pair[0]]) for pair, n in pairs.items()}


def _covered(value: str, words: frozenset[str]) -> float:
    """The share of a value that dictionary words cover, taken greedily from the left."""
    value, at, covered = value.lower(), 0, 0
    while at < len(value) - 3:
        size = next((n for n in range(min(12, len(value) - at), 3, -1) if value[at : at + n] in words), 0)
        covered += size
        at += size or 1
    return covered / max(1, len(value))


def neighbours_of(before: str) -> list[str]:
    """The last words before a candidate, lower-cased, in order."""
    return [word.lower() for word in _WORD.findall(before[-_AROUND:])[-_NEAR_WORDS:]]


def _traits(text: str, start: int, end: int, path: str, words: frozenset[str], surprise: dict[str, float]) -> list[float]:
    """The features of a candidate that need no labels."""
    value = text[start:end]
    size = len(value) or 1
    kinds = ["d" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else "-" for c in value]
    pairs = [surprise.get(pair, 10.0) if pair.isalpha() else 7.0
             for pair in (value[i : i + 2].lower() for i in range(size - 1))]
    before = text[max(0, start - _AROUND) : start]
    return [size, kinds.count("d") / size, kinds.count("A") / size, kinds.count("-") / size,
            sum(a != b for a, b in zip(kinds, kinds[1:])) / size, sum(pairs) / max(1, len(pairs)), len(set(value)),
            _covered(value, words), float(bool(_SAMPLE_PATH.search(path))), float(before.rstrip("\"' \t")[-1:] in ("=", ":"))]


def _told(neighbours: Iterable[str], telling: dict[str, float]) -> list[float]:
    """The features that say what the neighbouring words told in labelled findings."""
    told = [0.0, 0.0, *(telling.get(word, 0.0) for word in neighbours)]
    return [told[-1], told[-2], min(told), max(told), sum(told)]


def _described(text: str, start: int, end: int, path: str, known: tuple) -> list[float]:
    words, surprise, telling = known
    return _traits(text, start, end, path, words, surprise) + _told(neighbours_of(text[max(0, start - _AROUND) : start]), telling)


def candidates(text: str, path: str, known: tuple) -> list[tuple[int, int, list[float] | None]]:
    """Places that may hold a secret, in order and apart; private key blocks need no further test."""
    spans = [(*m.span(), True) for m in _KEY_BLOCK.finditer(text)] if "-----BEGIN" in text else []
    spans += [(*m.span(1), False) for m in _NAMED.finditer(text)] + [(*m.span(), False) for m in _RUN.finditer(text)]
    out, free = [], 0
    for start, end, sure in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start >= free:
            out.append((start, end, None if sure else _described(text, start, end, path, known)))
            free = end
    return out


@dataclass
class SecretForest:
    """A trained forest as arrays: per tree and node the feature, threshold, children and vote.

    ``telling`` says for neighbouring words how much more often they stand before a secret.
    """

    dictionary_path: str
    telling: dict[str, float]
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    vote: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model in a new folder, without its dictionary file."""
        own = {name: value.tolist() if isinstance(value, np.ndarray) else value for name, value in asdict(self).items()}
        spark.createDataFrame([(json.dumps(own | {"dictionary_path": None}),)], "value string").coalesce(1).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, dictionary_path: str) -> SecretForest:
        own = json.loads(spark.read.text(path).first()[0]) | {"dictionary_path": dictionary_path}
        return cls(**{name: np.array(value) if isinstance(value, list) else value for name, value in own.items()})

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The mean vote of all trees for each row of features."""
        trees = np.arange(len(self.feature))[:, None]
        node = np.zeros((len(trees), len(rows)), int)
        while (inner := self.feature[trees, node] >= 0).any():
            value = rows[np.arange(len(rows)), self.feature[trees, node]]
            node = np.where(inner, self.children[trees, node, (value > self.threshold[trees, node]).astype(int)], node)
        return self.vote[trees, node].mean(axis=0)

    def find(self, text: str | None, path: str | None) -> list[tuple[int, int, float]]:
        """Candidates of a whole text as (start, end, score)."""
        found = candidates(text or "", path or "", (*dictionary(self.dictionary_path), self.telling))
        tested = [features for *_, features in found if features]
        scores = iter(self.scores(np.array(tested)) if tested else ())
        return [(start, end, float(next(scores)) if features else 1.0) for start, end, features in found]


def telling_words(findings: DataFrame) -> dict[str, float]:
    """Log odds of a secret after each frequent neighbouring word, against those of all findings."""
    secrets, n = findings.agg(F.sum("secret"), F.count("secret")).first()
    usual = math.log((secrets + 1) / (n - secrets + 1)) if n else 0.0
    words = (findings.select(F.explode(F.array_distinct("neighbours")).alias("word"), "secret").groupBy("word")
             .agg(F.count("secret").alias("n"), F.sum("secret").alias("secrets")).orderBy(F.desc("n"), "word").limit(_TELLING_WORDS))
    share = math.exp(usual) / (1 + math.exp(usual))     # of four more findings that count as usual ones
    return {r.word: math.log((r.secrets + 4 * share) / (r.n - r.secrets + 4 * (1 - share))) - usual for r in words.collect()}


def described_findings(findings: DataFrame, dictionary_path: str) -> DataFrame:
    """``findings`` with their ``traits`` and ``neighbours`` in place of the texts; nulls count as empty texts."""
    @F.pandas_udf("traits array<double>, neighbours array<string>")
    def described(before: pd.Series, found: pd.Series, after: pd.Series, paths: pd.Series) -> pd.DataFrame:
        known = dictionary(dictionary_path)
        rows = [*zip(*(column.fillna("") for column in (before, found, after, paths)))]
        return pd.DataFrame({"traits": [_traits(b + f + a, len(b), len(b) + len(f), path, *known) for b, f, a, path in rows],
                             "neighbours": [neighbours_of(b) for b, *_ in rows]})

    tasks = -(-findings.count() // _TASK_FINDINGS)
    path = F.col("path") if "path" in findings.columns else F.lit("")
    rows = in_small_batches(findings.repartition(tasks) if tasks > 1 else findings)
    return rows.withColumn("_own", described("before", "found", "after", path)).select(
        *(name for name in findings.columns if name not in ("before", "found", "after", "path")), "_own.*")


@contextmanager
def described_once(findings: DataFrame, dictionary_path: str) -> Iterator[DataFrame]:
    """:func:`described_findings`, stored for the length of a ``with`` block; described ones stay as they are."""
    if "traits" in findings.columns:
        yield findings
    else:
        with stored(described_findings(findings, dictionary_path), "described-findings") as rows:
            yield rows


def with_features(findings: DataFrame, telling: dict[str, float]) -> DataFrame:
    """Described findings with their ``features`` as a vector."""
    from pyspark.ml.functions import array_to_vector

    @F.pandas_udf("array<double>")
    def features(traits: pd.Series, neighbours: pd.Series) -> pd.Series:
        return pd.Series([[*own, *_told(near, telling)] for own, near in zip(traits, neighbours)], dtype=object)

    return findings.withColumn("features", array_to_vector(features("traits", "neighbours")))


def fit_findings(findings: DataFrame, trees: int = 40, depth: int = 8):
    """What the neighbouring words tell and Spark's forest model; none if the labels are all alike or absent.

    ``findings`` are described (:func:`described_once`) and say whether each is ``secret`` (0 or 1).
    """
    from pyspark.ml.classification import RandomForestClassifier

    if findings.select("secret").distinct().count() < 2:
        return {}, None
    telling = telling_words(findings)
    forest = RandomForestClassifier(labelCol="secret", numTrees=trees, maxDepth=depth, seed=5)
    rows = with_features(findings, telling).select("features", "secret").persist()     # read several times
    try:
        return telling, forest.fit(rows)
    finally:
        rows.unpersist()


def train_forest(findings: DataFrame, dictionary_path: str, trees: int = 40, depth: int = 8) -> SecretForest:
    """Train on labelled findings. Without labels of both kinds every candidate is a secret.

    ``findings`` hold the text ``before``, ``found`` and ``after``, whether it
    is ``secret`` (0 or 1) and, if known, the ``path`` of the text, or are described.
    """
    with described_once(findings, dictionary_path) as described:
        telling, model = fit_findings(described, trees, depth)
    if model is None:
        return SecretForest(dictionary_path, {}, np.array([[-1]]), np.zeros((1, 1)), np.zeros((1, 1, 2), int), np.ones((1, 1)))
    nodes = []
    for tree in model.trees:
        flat, waiting = [], [tree._call_java("rootNode")]
        while waiting:
            node = waiting.pop(0)
            if node.subtreeDepth():
                here = len(flat) + len(waiting) + 1
                flat.append((node.split().featureIndex(), node.split().threshold(), here, here + 1, 0.0))
                waiting += [node.leftChild(), node.rightChild()]
            else:
                flat.append((-1, 0.0, 0, 0, node.prediction()))
        nodes.append(flat)
    most = max(map(len, nodes))
    table = np.array([flat + [(-1, 0.0, 0, 0, 0.0)] * (most - len(flat)) for flat in nodes])
    return SecretForest(dictionary_path, telling, table[..., 0].astype(int), table[..., 1], table[..., 2:4].astype(int), table[..., 4])


def _path(documents: DataFrame, column: str | None):
    return (F.col(column).cast("string") if column else F.lit("")).alias("path")


def find_secrets(documents: DataFrame, forest: SecretForest, path: str | None = None, least: float = 0.5) -> DataFrame:
    """One row per secret: ``doc_id``, ``start`` and ``length`` in code points, and ``score``.

    ``path`` names a column that says where a text comes from. Null and empty
    texts hold nothing; repeated rows are reported each; an empty table gives
    an empty result.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, start, end - start, score) for doc_id, text, own in zip(batch["doc_id"], batch["text"], batch["path"])
                    for start, end, score in forest.find(text, own) if score >= least]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "score"]).astype({"doc_id": "Int64"})

    return in_small_batches(documents.select(F.col("doc_id").cast("long"), "text", _path(documents, path))).mapInPandas(
        run, "doc_id long, start long, length long, score double")


def redact_secrets(documents: DataFrame, forest: SecretForest, path: str | None = None, least: float = 0.5,
                   mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; other texts and all other columns stay as they are."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series, paths: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, paths):
            for start, end, score in reversed(forest.find(text, own)):
                if score >= least:
                    text = text[:start] + mark + text[end:]
            out.append(text)
        return pd.Series(out, dtype=object)

    return in_small_batches(documents).withColumn("text", clean("text", _path(documents, path)))
