"""Nearest neighbours by cosine with collision counting on single projections.

Vectors are scaled to length one and projected on random lines. For each line
a block of vectors keeps one sorted array. A query looks at a window around
its own projection on every line and counts how often each vector falls inside.
Vectors that reach the collision threshold are compared exactly. The windows
then widen (virtual rehashing) until enough neighbours lie within the radius
that the windows stand for.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


LINES = 64
WIDEN = 1.25
FIRST_RADIUS = 0.7
# A vector exactly at the radius falls into a window with this chance (normal within one deviation).
INSIDE = 0.6827
# Share of boundary vectors that may stay below the threshold: 1.7 deviations, about one in 22.
THRESHOLD = int(LINES * INSIDE - 1.7 * (LINES * INSIDE * (1 - INSIDE)) ** 0.5)
BLOCK, QUERY_BLOCK = 30_000, 4_096


def _exact(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Cosines in double precision; equal vectors get equal values."""
    return (rows * query).sum(axis=1) / np.sqrt((rows * rows).sum(axis=1) * (query * query).sum())


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                 k: int) -> list[tuple[int, int, float]]:
    """The ``k`` best rows of one block found for each query, as (query id, row id, cosine)."""
    lines = np.random.default_rng(977).standard_normal((rows.shape[1], LINES))
    unit, asked = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (rows, queries))
    values, centres = (unit @ lines).T, (asked @ lines).T
    kind = np.uint16 if len(rows) < 2**16 else np.uint32
    places = np.empty(values.shape, kind)           # of every row in the sorted array of each line
    for line, own in zip(places, values):
        order = np.argsort(own)
        line[order] = np.arange(len(own), dtype=kind)
        own[:] = own[order]
    unit, asked = unit.astype(np.float32), asked.astype(np.float32)
    windows = []        # per radius: where the window of each query begins on each line, and its length

    def window(level: int) -> tuple[np.ndarray, np.ndarray]:
        while len(windows) <= level:
            half = FIRST_RADIUS * WIDEN ** len(windows)
            low, high = (np.array([np.searchsorted(line, at + side * half) for line, at in zip(values, centres)]).T
                         for side in (-1, 1))
            windows.append((low.astype(kind), (high - low).astype(kind)))
        return windows[level]

    found = []
    for q, own in enumerate(query_ids):
        near, open_rows = np.full(len(rows), -2, np.float32), ids != own
        for level in range(100):
            radius = FIRST_RADIUS * WIDEN**level
            if radius >= 2:                 # nothing on the unit sphere is farther away
                fresh = np.flatnonzero(open_rows)
            else:
                lows, lengths = window(level)
                counts = np.zeros(len(rows), np.uint8)
                for line, low, length in zip(places, lows[q], lengths[q]):
                    counts += (line - low < length).view(np.uint8)    # places before the window wrap around
                fresh = np.flatnonzero((counts >= THRESHOLD) & open_rows)
            near[fresh] = unit[fresh] @ asked[q]
            open_rows[fresh] = False
            if radius >= 2 or np.count_nonzero(near >= 1 - radius**2 / 2) >= k:
                break
        seen = np.flatnonzero(near > -2)
        if len(seen) > k:                   # single precision leaves out only what can't be among the k best
            seen = seen[near[seen] >= np.partition(near[seen], -k)[-k] - 1e-5]
        score = _exact(queries[q], rows[seen])
        best = np.lexsort((ids[seen], -score))[:k]
        found += [(int(own), int(ids[seen[b]]), float(score[b])) for b in best]
    return found


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` rows of ``vectors`` with the largest cosine that the search finds.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id, and a
    row never matches its own id. Vectors that are null, empty, all zero or
    hold a null or non-finite number take no part, nor do rows without an id.
    Only vectors of equal length are compared. Empty tables give an empty result.
    """
    def usable(table: DataFrame) -> DataFrame:
        vector = F.transform("embedding", lambda x: x.cast("double"))
        bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (table.select("vec_id", vector.alias("vector"))
                .filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
                .filter(~bad & F.exists("vector", lambda x: x != 0)).withColumn("width", F.size("vector")))

    vectors, queries = usable(vectors), usable(queries)
    blocks, query_blocks = (max(1, -(-table.count() // size)) for table, size in
                            ((vectors, BLOCK), (queries, QUERY_BLOCK)))

    def placed(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))))

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = search_block(np.stack(asked["vector"]), asked["vec_id"].to_numpy(), np.stack(stored["vector"]),
                             stored["vec_id"].to_numpy(), k) if len(asked) and len(stored) else []
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["width", "block", "query_block"]
    found = (placed(queries, "query_block", query_blocks, "block", blocks).groupBy(*keys)
             .cogroup(placed(vectors, "block", blocks, "query_block", query_blocks).groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
