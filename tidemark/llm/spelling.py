"""Groups of spelling variants: frequent words beside rarer ones that differ by one letter.

All words form a trie, kept as a table of edges between the places where words
part. Each edge carries the letters up to the next such place, so long words
without branches take one step. A search state is a word, the position reached
in it, a trie node and the edits made. States join the edge table level by
level; those that reach a word's end after one edit have found a neighbour.
States without an edit are the words' own paths, known from building the trie.

Two words that differ by one edit agree before or after it for half their
length. So words are searched forwards and backwards, and an edit is only tried
in the second half, where few branches are left. An edit is made at the first
difference, and only towards the shorter word or the smaller letter: the other
direction of each pair follows by symmetry.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import in_small_batches
from tidemark.llm.shingles import mixed
from tidemark.session import cut_lineage, stored

LETTERS = "A-Za-zÀ-ÿ"
_END = "\0"             # follows the last letter of a word


def lower_ascii(text: str | None) -> str:
    """The text with A to Z in lower case, everything else as it is."""
    return (text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(documents: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """Words of Latin letters in the whole ``text`` of all rows, A to Z in lower case, with their number ``n``."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = re.compile(f"[{LETTERS}]{{{shortest},}}")
        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                found.update(words.findall(lower_ascii(text)))
            yield pd.DataFrame({"word": list(found), "n": list(found.values())}, columns=["word", "n"])

    return (in_small_batches(documents.select("text")).mapInPandas(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))


def _places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every beginning of a word, and of the word backwards, from half its length on: its hash and the next letters."""
    for batch in batches:
        columns = []
        for number, word in zip(batch["id"], batch["word"]):
            forwards = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.int64)
            for backwards, letters in enumerate((forwards, forwards[::-1])):
                half = (len(letters) + backwards) // 2
                turns = np.arange(1, len(letters) + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(backwards)
                nodes = np.cumsum(mixed(mixed(turns) + letters.astype(np.uint64)))[half - 1 :]
                ahead = np.concatenate([letters[half:], [0, -1, -1]])
                size = len(nodes)
                columns.append(np.stack([np.full(size, number), np.full(size, backwards), np.arange(half, half + size),
                                         nodes.view(np.int64), ahead[:size], ahead[1 : size + 1], ahead[2 : size + 2]]))
        table = np.concatenate(columns, axis=1) if columns else np.empty((7, 0), np.int64)
        yield pd.DataFrame(dict(zip(["id", "backwards", "at", "node", "letter", "second", "third"], table)))


def _edges(places: DataFrame, texts: DataFrame, ahead: DataFrame) -> DataFrame:
    """The trie's edges: ``node``, first ``letter``, all letters up to the next place where words part, and the node there."""
    parting = ahead.groupBy("node").agg(F.min("letter").alias("low"), F.max("letter").alias("high")).filter("low != high")
    paths = (places.join(parting, "node", "left_semi").groupBy("id", "backwards")
             .agg(F.array_sort(F.collect_list(F.struct("at", "node", "letter"))).alias("path")))
    return paths.join(texts, ["id", "backwards"]).selectExpr("""INLINE(TRANSFORM(path, (p, i) -> STRUCT(
        p.node AS node, p.letter AS letter, GET(path, i + 1).node AS child,
        SUBSTRING(text, p.at + 1, COALESCE(GET(path, i + 1).at, LENGTH(text)) - p.at) AS label)))""").distinct()


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words that one inserted, deleted or replaced letter turns into each other.

    ``words`` has distinct ``word`` values of two letters or more up to U+00FF. Returns
    ``word`` and ``near``, each pair in both directions.
    """
    words = cut_lineage(words.select(F.monotonically_increasing_id().alias("id"), "word"))
    end = F.lit(_END)
    texts = words.select("id", F.lit(0).alias("backwards"), F.concat("word", end).alias("text")).union(
        words.select("id", F.lit(1), F.concat(F.reverse("word"), end)))
    places = words.mapInPandas(_places, "id long, backwards int, at int, node long, letter int, second int, third int")
    with stored(places, "word-places") as places:      # read several times
        ahead = cut_lineage(places.select("node", "letter", "second").distinct())
        edges = cut_lineage(_edges(places, texts, ahead))

        # Only edits whose next two letters the trie holds are tried.
        own = places.filter("letter > 0")
        replaced = own.join(ahead.withColumnRenamed("letter", "put"), ["node", "second"]).filter("put > 0 AND put < letter")
        removed = (own.filter("letter != second").select("id", "backwards", "at", "node", F.col("second").alias("letter"), F.col("third").alias("second"))
                   .join(ahead, ["node", "letter", "second"]))
        edits = replaced.select("id", "backwards", "at", "node", F.col("put").alias("letter"), F.lit(1).alias("kept")).union(
            removed.select("id", "backwards", "at", "node", "letter", F.lit(0)))
        states = edits.join(texts, ["id", "backwards"]).select("id", "backwards", "at", "node", "letter", F.expr(
            "CONCAT(SUBSTRING(text, 1, at), IF(kept = 1, CHR(letter), ''), SUBSTRING(text, at + 2)) AS text"))

        found = None
        while True:
            moved = cut_lineage(states.join(edges, ["node", "letter"]).filter("SUBSTRING(text, at + 1, LENGTH(label)) = label")
                                .selectExpr("id", "backwards", "at + LENGTH(label) AS at", "child AS node", "text"))
            ended = moved.filter("node IS NULL").select("id", "backwards", "text")
            found = ended if found is None else found.union(ended)
            states = moved.filter("node IS NOT NULL").withColumn("letter", F.ascii(F.expr("SUBSTRING(text, at + 1, 1)")))
            if states.isEmpty():
                break
    near = F.expr("SUBSTRING(text, 1, LENGTH(text) - 1)")
    pairs = (found.select("id", F.when(F.col("backwards") == 1, F.reverse(near)).otherwise(near).alias("near")).distinct()
             .join(words, "id").select("word", "near"))
    return pairs.union(pairs.select("near", "word"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word to the last one, ``root``; each pass doubles the steps taken."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(roots.join(further, "root", "left"))
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.filter("next IS NOT NULL").isEmpty():
            return roots


def spelling_variants(documents: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Group the words of all texts by the frequent word they are a variant of.

    Reads ``text``. Words are runs of Latin letters of at least ``shortest`` letters
    found ``least`` times or more. Of the words one edit away, the most frequent one
    (the first in code-point order among equals) is a word's ``form`` if it is at least
    ``times`` as frequent as the word. Returns ``word``, ``form`` (null if none), ``root``
    (the last word reached from form to form, or the word itself), ``n``, ``n_near``
    (words one edit away) and ``form_n``.

    Null and empty texts hold no words; repeated rows count each; an empty
    table gives an empty result.
    """
    words = cut_lineage(count_words(documents, shortest, least))
    best = (near_words(words).join(words.toDF("near", "near_n"), "near").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n")))
    rows = words.join(best, "word", "left")
    frequent = F.col("form_n") >= times * F.col("n")
    rows = cut_lineage(rows.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                   F.when(frequent, F.col("form")).alias("form"), F.when(frequent, F.col("form_n")).alias("form_n")))
    return rows.join(_last_forms(rows.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
