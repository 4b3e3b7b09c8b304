"""SentencePiece models in the ``tokenizers`` library: encoding and decoding whole texts.

The model file is parsed here and its parts are rebuilt: normaliser, word
marker, scores (unigram models) or merges (BPE models), and byte fallback.
Every run of text that is new to a worker is also encoded by the
``sentencepiece`` library, and documents on which both differ are marked.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import in_small_batches

MARK = chr(0x2581)
_UNIGRAM, _BPE = 1, 2
_UNKNOWN, _CONTROL, _OWN, _BYTE = 2, 3, 4, 6     # kinds of pieces besides normal ones
_RUN = re.compile(" *[^ ]+| +")
_KEPT_RUNS, _KEPT_LENGTH = 500_000, 64
_JOINED_RUNS = 100      # new runs that are encoded in one call of each library


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protobuf message, in file order."""
    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = message[at]
            value, shift, at = value | (byte & 0x7F) << shift, shift + 7, at + 1
            if byte < 0x80:
                return value, at

    at = 0
    while at < len(message):
        tag, at = number(at)
        if tag & 7 == 0:
            value, at = number(at)
        else:
            size, at = number(at) if tag & 7 == 2 else ({1: 8, 5: 4}[tag & 7], at)
            value, at = message[at : at + size], at + size
        yield tag >> 3, value


class PieceModel:
    """What a SentencePiece model file says: pieces with scores and kinds, and its settings."""

    def __init__(self, data: bytes):
        self.pieces: list[tuple[str, float, int]] = []
        trainer, normaliser = {}, {}
        for field, value in _fields(data):
            if field == 1:
                piece = dict(_fields(value))
                self.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, 1)))
            elif field == 2:
                trainer = dict(_fields(value))
            elif field == 3:
                normaliser = dict(_fields(value))
        self.kind = trainer.get(3, _UNIGRAM)
        self.byte_fallback = bool(trainer.get(35, 0))
        self.charsmap = normaliser.get(2, b"")
        self.dummy_prefix, self.squeeze = bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1))


def build_tokenizer(data: bytes):
    """A ``tokenizers.Tokenizer`` that equals the SentencePiece model in ``data``."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    model = PieceModel(data)
    vocab = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == _UNKNOWN)
    if model.kind == _UNIGRAM:
        core = models.Unigram([(piece, score) for piece, score, _ in model.pieces], unknown, model.byte_fallback)
    elif model.kind == _BPE:
        merges = []
        for piece, score, kind in model.pieces:
            if kind not in (_UNKNOWN, _CONTROL, _BYTE, _OWN):
                merges += [(-score, vocab[piece[:at]], vocab[piece[at:]], piece[:at], piece[at:])
                           for at in range(1, len(piece)) if piece[:at] in vocab and piece[at:] in vocab]
        core = models.BPE(vocab, [m[3:] for m in sorted(merges)], unk_token=model.pieces[unknown][0],
                          fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
                                           *[decoders.Strip(" ", 1, 0)] * model.dummy_prefix])
    return tokenizer


class PieceEncoder:
    """Encodes and decodes texts with a model file, and compares new runs with ``sentencepiece``."""

    def __init__(self, path: str):
        import sentencepiece

        with open(path, "rb") as file:
            data = file.read()
        self.model, self.tokenizer = PieceModel(data), build_tokenizer(data)
        self.check = sentencepiece.SentencePieceProcessor(model_proto=data)
        # Texts may be cut before spaces if spaces stay as they are and no piece has one after another character.
        self.by_run = (not self.model.charsmap and not self.model.squeeze and self.model.dummy_prefix
                       and not any(MARK in piece.lstrip(MARK) for piece, _, _ in self.model.pieces))
        self.known: dict[str, bytes] = {}
        self.differing: set[str] = set()
        self.bytes_of = pa.array([bytes([int(p[3:5], 16)]) if kind == _BYTE else b"" if kind == _CONTROL else
                                  p.replace(MARK, " ").encode() for p, _, kind in self.model.pieces], pa.binary())
        self.marked = np.array([piece.startswith(MARK) for piece, _, _ in self.model.pieces])

    def _runs(self, text: str) -> list[str]:
        if not self.by_run:
            return [text] if text else []
        if text and text[0] != " " and "  " not in text:
            return text.split(" ")
        runs = _RUN.findall(text)   # the marker before a text stands where other runs have their first space
        return runs[:1] + [run[1:] for run in runs[1:]]

    def _learn(self, runs: list[str]) -> None:
        """Encode new runs with both libraries: many at once if each has one marker, its first character, and else alone."""
        alone = [run for run in runs if not self.by_run or not run or " " in run]
        joined = [run for run in runs if run and " " not in run] if alone else runs
        for group, ours, theirs in self._both([joined[at : at + _JOINED_RUNS] for at in range(0, len(joined), _JOINED_RUNS)]
                                              if self.by_run else []):
            ids = np.array(ours, np.int32)
            starts = (4 * np.flatnonzero(self.marked[ids])).tolist()
            if ours == theirs and len(starts) == len(group) and not any(MARK in run for run in group):
                packed = ids.tobytes()
                self.known.update(zip(group, [packed[a:b] for a, b in zip(starts, [*starts[1:], len(packed)])]))
            else:
                alone += group
        for (run,), ours, theirs in self._both([[run] for run in alone]):
            if ours != theirs:
                self.differing.add(run)
            self.known[run] = array("I", ours).tobytes()

    def _both(self, groups: list[list[str]]) -> Iterator[tuple[list[str], list[int], list[int]]]:
        """Groups of runs with the ids of their joined text in either library."""
        texts = [" ".join(group) for group in groups]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return zip(groups, (own.ids for own in found), self.check.encode(texts, num_threads=1))

    def encode(self, texts: list[str]) -> list[tuple[bytes, bool]]:
        """Per text its ids as little-endian 32-bit numbers, and whether both libraries agree."""
        cut = [self._runs(text) for text in texts]
        needed = set().union(*cut)
        new = [run for run in needed if run not in self.known]
        if len(self.known) + len(new) > _KEPT_RUNS:
            self.known, self.differing, new = {}, set(), list(needed)
        self._learn(new)
        if "" in needed:            # a single space at the end of a text is a marker of its own
            self.known[""] = array("I", [self.check.piece_to_id(MARK)]).tobytes()
        out = [(b"".join(map(self.known.__getitem__, own)), self.differing.isdisjoint(own)) for own in cut]
        for run in [run for run in new if len(run) > _KEPT_LENGTH]:
            del self.known[run]
        return out

    def decode(self, packed: list[bytes]) -> list[str]:
        """The texts of packed ids."""
        pieces = self.bytes_of.take(pa.array(np.frombuffer(b"".join(packed), np.int32)))
        ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)]).astype(np.int32)
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), pieces), b"").to_pylist()
        return [text.decode("utf-8", "replace")[int(self.model.dummy_prefix and text[:1] == b" "):] for text in texts]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_documents(documents: DataFrame, model_path: str, batch: int = 256) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns per row ``doc_id``, ``ids`` (array of int), ``n_tokens``,
    ``agrees`` (equal to the ``sentencepiece`` library) and ``restored`` (the
    decoded ids are the text). A null text counts as empty and has no ids.
    Repeated rows stay; an empty table gives an empty result.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = piece_encoder(model_path)
        for rows in batches:
            for at in range(0, len(rows), batch):
                part = rows.iloc[at : at + batch]
                texts = [text or "" for text in part["text"]]
                encoded = own.encode(texts)
                restored = own.decode([ids for ids, _ in encoded])
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].astype("Int64").array, "ids": [np.frombuffer(ids, np.int32) for ids, _ in encoded],
                    "n_tokens": [len(ids) // 4 for ids, _ in encoded], "agrees": [agrees for _, agrees in encoded],
                    "restored": [back == text for back, text in zip(restored, texts)]})

    return in_small_batches(documents.select(F.col("doc_id").cast("long"), "text")).mapInPandas(
        run, "doc_id long, ids array<int>, n_tokens long, agrees boolean, restored boolean")
