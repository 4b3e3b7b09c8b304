"""Writing token ids in training order: fixed-stride shard files in a keyed random order.

All documents form one long stream of ids, cut into sequences of equal
length. A keyed Feistel network permutes the sequence numbers, so every
sequence gets its own slot without sorting or a stored shuffle. Each shard
file holds a range of slots: slot ``s`` starts at byte ``s % per_shard *
stride * width`` of shard ``s // per_shard``, so a reader resumes anywhere.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import in_small_batches
from tidemark.llm.shingles import mixed
from tidemark.llm.tokens import encoder
from tidemark.session import cut_lineage

_ROUNDS = 6
_PART = "shard long, slot long, at int, length int, packed binary"
_SLOT = "slot long, shard long, position long, sequence long, ids_crc32 long"


def _feistel(values: np.ndarray, half: int, keys: np.ndarray) -> np.ndarray:
    mask, bits = np.uint64(2**half - 1), np.uint64(half)
    left, right = values >> bits, values & mask
    for key in keys:
        left, right = right, left ^ (mixed(right + key) & mask)
    return left << bits | right


def _inverse(values: np.ndarray, half: int, keys: np.ndarray) -> np.ndarray:
    mask, bits = np.uint64(2**half - 1), np.uint64(half)
    left, right = values >> bits, values & mask
    for key in keys[::-1]:
        left, right = right ^ (mixed(left + key) & mask), left
    return left << bits | right


def permuted(numbers, total: int, key: str, back: bool = False) -> np.ndarray:
    """The slot of each sequence number below ``total``; with ``back``, the number of each slot.

    Results outside the range are sent through the network again until they
    fall inside (cycle walking), which keeps the mapping one to one.
    """
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    keys = np.frombuffer(hashlib.blake2b(key.encode(), digest_size=8 * _ROUNDS).digest(), "<u8")
    step = _inverse if back else _feistel
    out = step(np.asarray(numbers, np.uint64), half, keys)
    while (outside := out >= total).any():
        out[outside] = step(out[outside], half, keys)
    return out.astype(np.int64)


def token_ids(documents: DataFrame, tokenizer_path: str, end_id: int, width: int = 2) -> DataFrame:
    """The ids of each whole ``text`` and then ``end_id``, as a column ``ids`` of ``width`` bytes an id.

    A null text counts as empty. Store the result before it is put in order,
    so that texts are encoded once.
    """
    end = int(end_id).to_bytes(width, "little")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(tokenizer_path)
        for batch in batches:
            yield pd.DataFrame({"ids": [np.frombuffer(own.encode(text), "<u4").astype(f"<u{width}").tobytes() + end
                                        for text in batch["text"]]})

    return in_small_batches(documents.select("text")).mapInPandas(run, "ids binary")


def write_training_order(tokens: DataFrame, out_dir: str, key: str, width: int = 2, stride: int = 2048,
                         per_shard: int = 4096, pad: bytes | None = None) -> DataFrame:
    """Write all ids of ``tokens`` below ``out_dir`` and return where each sequence went.

    ``tokens`` has a binary column ``ids`` with ``width`` bytes an id; end
    marks are the caller's. It must be read from stored files, whose
    partitions are the same on every read; a difference raises an error
    instead of writing a wrong stream. Null ids count as empty. Only the last
    sequence is filled up, with ``pad`` (zero bytes by default). Files are
    written whole under another name and then renamed, so a task may be
    repeated. An empty stream writes nothing and gives an empty result.

    Returns per sequence its ``slot``, ``shard``, byte ``position`` there,
    ``sequence`` number in the stream and ``ids_crc32``.
    """
    size, pad = stride * width, pad or bytes(width)
    tokens = tokens.select(F.coalesce("ids", F.lit(b"")).alias("ids"))
    counted = tokens.groupBy(F.spark_partition_id().alias("part")).agg(F.sum(F.octet_length("ids")).alias("n"))
    lengths = {row["part"]: row["n"] for row in counted.collect()}   # one number per input partition
    begins, total = {}, 0
    for part in sorted(lengths):
        begins[part], total = total, total + lengths[part]
    sequences = -(-total // size)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        at = begin = begins.get(part, 0)
        rest = b""
        for batch in batches:
            stream = rest + b"".join(batch["ids"])
            cuts = [0, *range(size - at % size, len(stream), size)]
            rest = stream[cuts[-1] :] if len(cuts) > 1 else stream
            whole = [stream[a:b] for a, b in zip(cuts, cuts[1:])]
            yield placed(at, whole)
            at += len(stream) - len(rest)
        if rest:
            yield placed(at, [rest])
        if at + len(rest) - begin != lengths.get(part, 0):
            raise RuntimeError("the partitions of the tokens changed between two reads; store them first")

    def placed(at: int, pieces: list[bytes]) -> pd.DataFrame:
        starts = at + np.concatenate([[0], np.cumsum([len(p) for p in pieces])[:-1]]).astype(np.int64) if pieces else np.empty(0, np.int64)
        slots, codec = permuted(starts // size, sequences, key), pa.Codec("zstd", compression_level=6)
        return pd.DataFrame({"shard": slots // per_shard, "slot": slots, "at": (starts % size).astype(np.int32),
                             "length": np.array([len(p) for p in pieces], np.int32),
                             "packed": [codec.compress(p, asbytes=True) for p in pieces]})     # to shuffle less

    def write(group: pd.DataFrame) -> pd.DataFrame:
        from pyarrow import fs

        group = group.sort_values(["slot", "at"])
        group["ids"] = [pa.decompress(own, length, "zstd", asbytes=True) for own, length in zip(group["packed"], group["length"])]
        joined = group.groupby("slot", sort=True)["ids"].agg(b"".join)
        shard, slots = int(group["shard"].iloc[0]), joined.index.to_numpy()
        blobs = [blob + pad * ((size - len(blob)) // width) for blob in joined]
        store, root = fs.FileSystem.from_uri(out_dir if "://" in out_dir or out_dir.startswith("/") else out_dir.replace(":/", ":///", 1))
        store.create_dir(root, recursive=True)
        name = f"{root}/shard-{shard:08d}.bin"
        part = f"{name}.{TaskContext.get().taskAttemptId()}"
        with store.open_output_stream(part) as file:
            for blob in blobs:
                file.write(blob)
        store.move(part, name)
        return pd.DataFrame({"slot": slots, "shard": shard, "position": slots % per_shard * size,
                             "sequence": permuted(slots, sequences, key, back=True),
                             "ids_crc32": [zlib.crc32(blob) for blob in blobs]})

    return cut_lineage(tokens.mapInPandas(cut, _PART).groupBy("shard").applyInPandas(write, _SLOT))
