"""Rule statistics compared with plain counting, and the forest on held-out documents. All texts are made up for the tests."""

import random
import re

import numpy as np

from tidemark.llm.quality_rules import best_threshold, grow_forest, quality_verdicts, rule_statistics

SCHEMA = "doc_id long, text string, kept int, anomaly string"


def _counted(text: str) -> list[int]:
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(twice)]


def test_statistics_equal_plain_counting():
    draw = random.Random(2)
    texts = ["", " \n\t", "a", "　\n　", "one two three four five six seven eight " * 3, "x\r\nx\r\nx\n \n \n", "é$ | <b>\x1c b"]
    for _ in range(200):
        texts.append("".join(draw.choice(["a", "b", "Ü|", "c#", " "]) + draw.choice(["", " ", " ", "\n", "\x0b"]) for _ in range(draw.randint(1, 90))))
    for text in texts:
        assert rule_statistics(text)[:5] == _counted(text), text


def _documents() -> list[tuple]:
    draw = random.Random(6)
    words = ["".join(draw.choices("aeioumnrst", k=draw.randint(2, 9))) for _ in range(3000)]
    rows = []
    for i in range(900):
        own = draw.choices(words, k=draw.randint(25, 300))
        if i % 10 == 0:
            own = [word + draw.choice(["$$$", "%%%", "###"]) for word in own]
        rows.append((i, " ".join(own), i, "x"))
    return rows


def test_bad_documents_are_found_without_their_labels(spark):
    rows = _documents()
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(0, 900) if i % 3], "doc_id long, quality int")
    odd = [(900, None, 0, "x"), (901, "", 0, "x"), (None, "few words", 0, "x"), (902, "round and round it goes and then again " * 9, 0, "x"), rows[0]]
    got = quality_verdicts(spark.createDataFrame(rows + odd, SCHEMA), labels).collect()
    assert len(got) == len(rows) + len(odd)
    held_out = [r for r in got if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 3 == 0]
    assert sum(r.kept == (r.doc_id % 10 != 0) for r in held_out) >= 0.97 * len(held_out)
    assert all(r.base_failed and not r.kept for r in got if r.doc_id is None or r.doc_id >= 900)


def test_without_labels_only_the_rules_decide(spark):
    documents, none = spark.createDataFrame(_documents()[:50], SCHEMA), spark.createDataFrame([], "doc_id long, quality int")
    assert all(r.kept for r in quality_verdicts(documents, none).collect())
    assert quality_verdicts(documents.limit(0), none).count() == 0


def test_isolated_rows_score_higher():
    draw = np.random.default_rng(1)
    rows = np.concatenate([draw.normal(size=(2000, 3)), [[9, 9, 9], [-9, 0, 9]]])
    scores = grow_forest(rows).scores(rows)
    assert scores[-2:].min() > 0.7 > 0.5 > np.median(scores)
    alike = grow_forest(np.ones((5, 3))).scores(np.ones((2, 3)))
    assert alike[0] == alike[1] and 0 <= alike[0] <= 1


def test_threshold_parts_good_from_bad():
    assert 30 < best_threshold([(10, 5, 0), (30, 3, 0), (50, 0, 2), (60, 0, 1)]) <= 50
    assert best_threshold([(10, 5, 0)], otherwise=7) == best_threshold([], otherwise=7) == 7
