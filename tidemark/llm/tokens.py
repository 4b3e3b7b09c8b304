"""Token ids of whole texts as packed little-endian bytes, by a byte-level BPE file."""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable
from functools import lru_cache

# How byte-level BPE files of this kind cut a text before merging: the files' own pattern, written without backtracking.
_WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def _byte_of_sign() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others as signs from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _plain_encoder(path: str):
    """A function from text to ids that equals the ``tokenizers`` library on this file.

    Where the file's ids follow its merge order, as is usual, ``tiktoken`` gives
    the same ids in a third of the time; any other file runs in ``tokenizers``.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, cut = spec["model"], spec.get("pre_tokenizer") or {}
    special = {token["content"] for token in spec.get("added_tokens", [])}
    merges = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model.get("merges", [])]
    ids = [model["vocab"].get(m, -1) for m in merges]
    usual = (model.get("type", "BPE") == "BPE" and spec.get("normalizer") is None and cut.get("type") == "ByteLevel"
             and not cut.get("add_prefix_space") and cut.get("use_regex", True) and ids == list(range(256, 256 + len(ids))))
    if usual:
        import tiktoken

        signs = _byte_of_sign()
        ranks = {bytes(map(signs.__getitem__, token)): i for token, i in model["vocab"].items() if token not in special}
        if sorted(ranks.values()) == list(range(len(ranks))):
            own = tiktoken.Encoding("file", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
            return own.encode_ordinary
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def end_and_width(path: str) -> tuple[int, int]:
    """The id that ends a text (``<|endoftext|>``, or the first free id) and the bytes that hold any id: 2 or 4."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
    largest = max([*spec["model"]["vocab"].values(), *special.values()])
    end = special.get("<|endoftext|>", largest + 1)
    return end, 2 if max(largest, end) < 2**16 else 4


class TextEncoder:
    """Encodes texts; special tokens written in a text are ordinary text."""

    def __init__(self, path: str):
        self.ids_of: Callable[[str], list[int]] = _plain_encoder(path)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers; none for null."""
        return array("I", self.ids_of(text or "")).tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per file and worker process."""
    return TextEncoder(path)
