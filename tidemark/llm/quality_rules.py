"""Documents whose rule statistics look unlike those of ordinary text, found by an isolation forest.

Trees split a sample of documents at random values of random statistics until
each is alone. A document that few splits isolate is an anomaly. How few is
decided from labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import in_small_batches
from tidemark.llm.shingles import mixed
from tidemark.session import cut_lineage

SPACES, SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"
WINDOW = 8                  # words of a repeated passage
SCORE_STEPS = 10_000        # scores are compared with the threshold in steps of this part of one
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
TRAITS = ["word_length", "symbols_per_word", "distinct_words"]       # what the forest sees, alike for short and long texts
_KEPT_WORDS = 250_000


class _Codes(dict):
    """A bounded memo of word hashes."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KEPT_WORDS:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


_codes = _Codes()


def _repeated(codes: np.ndarray) -> int:
    """How many words lie in a window that the text holds twice or more."""
    if len(codes) <= WINDOW:
        return 0
    rolled = np.zeros(len(codes) - WINDOW + 1, np.uint64)
    for at in range(WINDOW):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + codes[at : at + len(rolled)]
    rolled = mixed(rolled)
    ordered = np.sort(rolled)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(rolled, twice))
    ends = np.zeros(len(codes) + 1, np.int64)
    ends[starts] += 1
    ends[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(ends)))


def rule_statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of a whole text, then its ``TRAITS``."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    codes = np.fromiter(map(_codes.__getitem__, words), np.uint64, len(words))
    chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    size = max(1, len(words))
    # Vocabularies grow more slowly than texts, hence the power.
    return [len(words), chars, symbols, len(lines) - len(set(lines)), _repeated(codes),
            chars / size, symbols / size, len(set(words)) / size**0.8]


def _usual_depth(size: float) -> float:
    """The mean number of splits that isolate one of ``size`` rows in a random tree."""
    return 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size if size > 2 else float(size == 2)


@dataclass
class IsolationForest:
    """Random trees as arrays: per tree and node the statistic, the split, the left child and a leaf's path length."""

    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    depth: np.ndarray
    usual: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Per row a score from 0 to 1: the shorter its mean path, the higher."""
        trees, node = np.arange(len(self.feature))[:, None], np.zeros((len(self.feature), len(rows)), int)
        while (inner := self.feature[trees, node] >= 0).any():
            right = rows[np.arange(len(rows)), self.feature[trees, node]] >= self.split[trees, node]
            node = np.where(inner, self.child[trees, node] + right, node)
        return 2.0 ** (-self.depth[trees, node].mean(axis=0) / self.usual)


def grow_forest(rows: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7) -> IsolationForest:
    """Grow each tree on a random ``sample`` of the rows."""
    draw = np.random.default_rng(seed)
    sample = min(sample, len(rows))
    most, forest = math.ceil(math.log2(max(2, sample))), []
    for _ in range(trees):
        nodes, waiting = [], [(rows[draw.choice(len(rows), sample, replace=False)], 0)]
        while waiting:
            own, depth = waiting.pop(0)
            low, high = (own.min(axis=0), own.max(axis=0)) if len(own) else (np.zeros(1), np.zeros(1))
            open_ = np.flatnonzero(high > low)
            if depth >= most or not len(open_):
                nodes.append((-1, 0.0, 0, depth + _usual_depth(len(own))))
                continue
            feature = draw.choice(open_)
            split = draw.uniform(low[feature], high[feature])
            nodes.append((feature, split, len(nodes) + len(waiting) + 1, 0.0))
            right = own[:, feature] >= split
            waiting += [(own[~right], depth + 1), (own[right], depth + 1)]
        forest.append(nodes)
    size = max(map(len, forest))
    table = np.array([nodes + [(-1, 0.0, 0, 0.0)] * (size - len(nodes)) for nodes in forest])
    return IsolationForest(table[..., 0].astype(int), table[..., 1], table[..., 2].astype(int), table[..., 3],
                           max(_usual_depth(sample), 1.0))


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``STATISTICS`` and ``TRAITS`` of every whole text; null texts are empty."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.array([rule_statistics(text) for text in batch["text"]], float).reshape(len(batch), -1)
            table = pd.DataFrame(rows, columns=STATISTICS + TRAITS).astype(dict.fromkeys(STATISTICS, "int64"))
            yield pd.concat([batch["doc_id"].astype("Int64"), table], axis=1)

    schema = ", ".join(["doc_id long", *(f"{name} long" for name in STATISTICS), *(f"{name} double" for name in TRAITS)])
    return in_small_batches(documents.select(F.col("doc_id").cast("long"), "text")).mapInPandas(run, schema)


def with_anomaly(measured: DataFrame, forest: IsolationForest) -> DataFrame:
    """Add ``anomaly``, the forest's score in whole steps of 1 / ``SCORE_STEPS``."""
    @F.pandas_udf("int")
    def score(*traits: pd.Series) -> pd.Series:
        return pd.Series((forest.scores(np.stack(traits, axis=1)) * SCORE_STEPS).astype(np.int32))

    return measured.withColumn("anomaly", score(*TRAITS))


def best_threshold(counts: list[tuple[int, int, int]], otherwise: int = 6 * SCORE_STEPS // 10) -> int:
    """The score from which rows count as bad so that good and bad ones are told apart best.

    ``counts`` holds scores with their numbers of good and bad rows. Of equally good
    thresholds the middle one is taken; without good or bad rows it is ``otherwise``.
    """
    score, good, bad = np.array(sorted(counts), float).reshape(-1, 3).T
    if not good.sum() or not bad.sum():
        return otherwise
    gain = np.cumsum(good) / good.sum() - np.cumsum(bad) / bad.sum()    # of a threshold above each score
    best = int(gain.argmax())
    return int(score[best] + score[min(best + 1, len(score) - 1)]) // 2 + 1


def quality_verdicts(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000, fewest_words: int = 20,
                     most_repeated: int = 30) -> DataFrame:
    """Say of every document whether its quality is good enough to keep.

    Reads ``doc_id`` and ``text``, and from ``labels`` ``doc_id`` and ``quality`` (1 good, 0
    bad). Returns ``doc_id``, the ``STATISTICS`` and:

    * ``base_failed``: fewer than ``fewest_words`` words, or more than ``most_repeated``
      per cent of them in repeated passages;
    * ``kept``: false for those and for anomalies among the others.

    The forest grows on at most ``most_rows`` labelled documents, drawn by a hash of
    their ids; the threshold comes from all labelled ones. Null and empty texts
    fail; repeated rows get the same verdict each; without labels no document
    is called an anomaly; an empty table gives an empty result.
    """
    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = cut_lineage(measure(documents).withColumn("base_failed", failed))
    labelled = measured.join(labels.select(F.col("doc_id").cast("long"), "quality").filter("quality IS NOT NULL"), "doc_id")
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id", *TRAITS).select(*TRAITS).limit(most_rows).collect()
    kept = ~F.col("base_failed")
    if sample:
        forest = grow_forest(np.array(sample, float))
        counts = (with_anomaly(labelled.filter(kept), forest).groupBy("anomaly")
                  .agg(F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)).collect())
        measured = with_anomaly(measured, forest)
        kept = kept & (F.col("anomaly") < best_threshold([tuple(row) for row in counts]))
    return measured.select("doc_id", *STATISTICS, "base_failed", kept.alias("kept"))
