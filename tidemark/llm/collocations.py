"""Phrases whose words occur together far more often than their parts do apart.

Texts are gathered in shards of bounded size, and an FM-index of each shard
lists its phrases with their counts. Most phrases are rare, so the shards are
read twice: first they send hashed phrases and counts only, and the sums say
which hashes can belong to a frequent phrase. Then they send the words and
counts of phrases with such a hash, whose sums are exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import in_small_batches
from tidemark.llm.phrase_index import STOP, phrases
from tidemark.llm.shingles import mixed
from tidemark.session import cut_lineage

SHARD_WORDS = 2_000_000     # words indexed at a time; a text is never cut
HASH_BITS = 40              # of a phrase, while counts of hashes are summed
FILTER_BITS = 27            # of the filter that all tasks hold: 16 MB, whatever the data
SENT_ROWS = 200_000         # phrases handed over at a time

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Signs that end a piece of text become a byte that UTF-8 never holds; tabs become blanks.
_SIGNS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\xff" * 10 + b" ")


def symbols_of(text: str | None) -> list[bytes]:
    """The words of a text, A to Z in lower case, with ``\\xff`` between pieces."""
    plain = (text or "").encode("utf-8", "surrogatepass").lower().translate(_SIGNS)
    return plain.replace(b"\xff", b" \xff ").split()


class _Shard:
    """Texts as word numbers. Equal words of different languages have different numbers."""

    def __init__(self):
        number = count(STOP + 1).__next__
        self.numbers = defaultdict(lambda: defaultdict(number, {b"\xff": STOP}))
        self.texts: list[np.ndarray] = []
        self.size = 0

    def add(self, lang: str, text: str | None) -> None:
        words = symbols_of(text)
        self.texts.append(np.fromiter(map(self.numbers[lang].__getitem__, words), np.int32, len(words)))
        self.texts.append(np.array([STOP], np.int32))
        self.size += len(words)

    def vocabulary(self) -> tuple[list[str], list[bytes]]:
        """Language and word of every number; those of ``STOP`` are empty."""
        size = 1 + sum(len(own) - 1 for own in self.numbers.values())
        langs, words = [""] * size, [b""] * size
        for lang, own in self.numbers.items():
            for word, number in own.items():
                if number != STOP:
                    langs[number], words[number] = lang, word
        return langs, words


def _by_shard(describe: Callable[[_Shard], Iterator[dict]]):
    most = SHARD_WORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard()
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shard.add(lang, text)
                if shard.size >= most:
                    yield from sent(shard)
                    shard = _Shard()
        yield from sent(shard)

    def sent(shard: _Shard) -> Iterator[pa.RecordBatch]:
        if shard.size:
            for columns in describe(shard):
                yield from pa.table(columns).to_batches(max_chunksize=SENT_ROWS)
    return run


def _hashes(words: list[np.ndarray], codes: np.ndarray) -> np.ndarray:
    out = np.full(len(words[0]), len(words), np.uint64)
    for column in words:
        out = mixed(out * _FACTOR + codes[column])
    return (out >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _word_codes(langs: list[str], words: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(lang.encode() + b"\n" + word) for lang, word in zip(langs, words)),
                       np.uint64, len(words))


def phrase_counts(documents: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """How often each phrase of 1 to ``longest`` words occurs in the texts of a language.

    Reads ``lang`` and ``text``. Returns ``lang``, ``phrase`` (its words joined by
    blanks) and ``n`` for every phrase found ``least`` times or more, and one row per
    language with an empty phrase, whose ``n`` counts all words. Overlapping
    occurrences count; none crosses one of ``.,;:!?`` or a line break.
    """
    texts = in_small_batches(documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text"))

    def hashed(shard: _Shard) -> Iterator[dict]:
        codes = _word_codes(*shard.vocabulary())
        for words, n in phrases(np.concatenate(shard.texts), longest):
            yield {"hash": _hashes(words, codes), "n": n.astype(np.int64)}

    frequent = (texts.mapInArrow(_by_shard(hashed), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
                .filter(F.col("n") >= least))
    place = F.pmod("hash", F.lit(1 << FILTER_BITS)) + 1
    marks = np.zeros((1 << FILTER_BITS) // 8, np.uint8).reshape(-1, 4096)      # Spark's bitmaps have 4096 bytes
    for row in (frequent.groupBy(F.bitmap_bucket_number(place).alias("part"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toLocalIterator()):
        marks[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    known = texts.sparkSession.sparkContext.broadcast(marks.ravel())

    def named(shard: _Shard) -> Iterator[dict]:
        langs, words_of = shard.vocabulary()
        codes, names, langs = _word_codes(langs, words_of), pa.array(words_of, pa.binary()), pa.array(langs)
        for words, n in phrases(np.concatenate(shard.texts), longest):
            if len(words) == 1:
                total = pa.table({"lang": langs.take(pa.array(words[0])), "n": n}).group_by("lang").aggregate([("n", "sum")])
                yield {"lang": total["lang"], "phrase": pa.array([b""] * len(total)), "n": total["n_sum"]}
            place = _hashes(words, codes) & ((1 << FILTER_BITS) - 1)
            hits = np.flatnonzero(known.value[place >> 3] >> (place & 7).astype(np.uint8) & 1)
            own = [pa.array(column[hits]) for column in words]
            yield {"lang": langs.take(own[0]), "phrase": pc.binary_join_element_wise(*map(names.take, own), b" "),
                   "n": n[hits].astype(np.int64)}

    return (texts.mapInArrow(_by_shard(named), "lang string, phrase binary, n long").groupBy("lang", "phrase")
            .agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.length("phrase") == 0))
            .select("lang", F.col("phrase").cast("string").alias("phrase"), "n"))


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, most: int = 2000) -> DataFrame:
    """The phrases of each language whose words belong together most.

    A phrase found ``a`` times is cut in two parts, found ``l`` and ``r`` times; its
    ``score`` is ``a * a / (l * r)`` in millionths, rounded down, at the cut where that
    is lowest (the first of equals). A phrase is left out if a longer one that holds
    it occurs in at least ``covered`` per cent of its places. Returns per language the
    first ``most`` by score, count and phrase: ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (all words of the language) and ``score``.

    A null language is ``und``; null and empty texts hold no words; each of
    several equal rows counts; an empty table gives an empty result.
    """
    counts = cut_lineage(phrase_counts(documents, longest, least))
    words = F.split("phrase", " ", -1)

    def part(start, size):
        return F.array_join(F.slice(words, start, size), " ")

    found = counts.filter("phrase != ''").withColumn("size", F.size(words))
    several = found.filter("size > 1").withColumnRenamed("n", "a")
    cuts = several.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"),
        part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    exact = {name: F.col(name).cast("decimal(18,0)") for name in "alr"}
    scored = (cuts.join(found.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(found.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumns({"square": exact["a"] * exact["a"] * 1_000_000, "parts": exact["l"] * exact["r"]})
              .withColumn("score", F.expr("square DIV parts"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))
    longer = several.filter("size > 2")
    if longest > 2:
        longer = (longer.withColumn("part_size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
                  .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part_size") + 1)))
                  .select("lang", part(F.col("start"), F.col("part_size")).alias("phrase"), "a"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    apart = scored.join(longer, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    totals = counts.filter("phrase = ''").select("lang", "n")      # one row per language
    return (apart.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"))
