"""Packing documents into fixed-length training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the
sum of squared piece lengths, as attention stays within a piece). Each piece
goes to the open sequence that can take it under every capacity and is left
with the smallest residual, by weighted norm or by dot product.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import in_small_batches
from tidemark.llm.tokens import encoder, end_and_width
from tidemark.session import fresh_dir

GROUP_PIECES = 20_000   # pieces packed together in one task

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = f"{_PIECE}, piece_key long, sequence_id long, offset long"


def cut_points(length: int, capacity: int) -> list[int]:
    """Where the pieces of a document start: full pieces, preceded by the rest if there is one."""
    return [0, *range(length % capacity or capacity, length, capacity)]


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Per piece of each document: place in the document, length, CRC-32 of its ids, and the ``ids``.

    A document is the ids of its whole text (null counts as empty) and then
    ``end_id``. Only documents longer than ``capacity`` are cut. ``ids`` are
    little-endian unsigned numbers of 2 bytes, or of 4 if the vocabulary needs
    them; the CRC-32 is that of 4-byte numbers in any case.
    """
    end = int(end_id).to_bytes(4, "little")
    width = 4 if end_id >= 2**16 else end_and_width(tokenizer_path)[1]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = memoryview(own.encode(text) + end)
                kept = memoryview(np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes())
                starts = cut_points(len(ids) // 4, capacity)
                for piece, (low, high) in enumerate(zip(starts, [*starts[1:], len(ids) // 4])):
                    rows.append((doc_id, piece, low, high - low, zlib.crc32(ids[4 * low : 4 * high]),
                                 bytes(kept[width * low : width * high])))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
            yield out.astype({"doc_id": "Int64"})

    return in_small_batches(documents.select(F.col("doc_id").cast("long"), "text")).mapInPandas(run, f"{_PIECE}, ids binary")


def best_fit(sizes: np.ndarray, capacities: np.ndarray, weights: np.ndarray, rule: str = "norm") -> np.ndarray:
    """The bin of each item, items taken largest first.

    ``sizes`` has a row per item and a column per capacity. ``rule`` "norm"
    takes the bin with the smallest weighted norm of what stays free, "dot"
    the one whose free space points most along the item. Ties go to the
    oldest bin. An item larger than a capacity gets a bin of its own.
    """
    scale = np.sqrt(weights) / capacities
    scaled = sizes * scale
    order = np.lexsort((np.arange(len(sizes)), -scaled.max(axis=1)))
    bins = np.empty(len(sizes), np.int64)
    free = np.empty((1024, sizes.shape[1]))
    names = np.empty(1024, np.int64)
    smallest = np.minimum.accumulate(sizes[order][::-1], axis=0)[::-1]
    count, made = 0, 0
    for step, item in enumerate(order):
        size = sizes[item]
        if step % 512 == 0:   # bins that can't take any later item are closed
            usable = (free[:count] >= smallest[step]).all(axis=1)
            kept = int(usable.sum())
            free[:kept], names[:kept] = free[:count][usable], names[:count][usable]
            count = kept
        fits = np.flatnonzero((free[:count] >= size).all(axis=1))
        if len(fits):
            if rule == "norm":
                cost = (((free[fits] - size) * scale) ** 2).sum(axis=1)
            else:
                cost = -((free[fits] * scale) @ scaled[item])
            at = fits[np.argmin(cost)]
        else:
            if count == len(free):
                free, names = np.concatenate([free, free]), np.concatenate([names, names])
            at, count = count, count + 1
            free[at], names[at] = capacities, made
            made += 1
        free[at] -= size
        bins[item] = names[at]
    return bins


def pack(pieces: DataFrame, capacity: int = 2048, most_documents: int | None = None,
         most_attention: int | None = None, weights: tuple = (1.0, 1.0, 1.0), rule: str = "norm") -> DataFrame:
    """Give every piece a sequence and a place in it, without gaps from 0; the ids of a sequence are those of its pieces.

    ``pieces`` are rows of :func:`token_pieces`. Limits left out never bind.
    Pieces are dealt by hash into groups of about ``GROUP_PIECES``, each
    packed on its own, which costs about one partly filled sequence a group.
    Only their lengths go through the packing; the ids are joined to the result.
    An empty table gives an empty result.
    """
    spark, out = pieces.sparkSession, fresh_dir(pieces.sparkSession, "token-pieces")
    pieces.withColumn("piece_key", F.monotonically_increasing_id()).write.parquet(out)     # stored, so that keys stay
    pieces = spark.read.parquet(out)
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    capacities = np.array([capacity, most_documents or capacity, most_attention or capacity**2], float)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        lengths = group["length"].to_numpy(float)
        sizes = np.stack([lengths, np.ones(len(lengths)), lengths**2], axis=1)
        bins = best_fit(sizes, capacities, np.array(weights), rule)
        group["sequence_id"] = int(group["part"].iloc[0]) * 2**32 + bins
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group.drop(columns="part").astype({"doc_id": "Int64"})

    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    placed = pieces.drop("ids").withColumn("part", part).groupBy("part").applyInPandas(run, _PLACED)
    return pieces.select("piece_key", "ids").join(placed.hint("shuffle_hash"), "piece_key").select(
        *placed.drop("piece_key").columns, "ids")


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   **limits) -> DataFrame:
    """Encode, cut and pack all documents; see :func:`token_pieces` and :func:`pack`."""
    return pack(token_pieces(documents, tokenizer_path, capacity, end_id), capacity, **limits)
