"""Phrases that belong together, compared with counting by hand. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

import tidemark.llm.collocations as collocations_module
from tidemark.llm.collocations import collocations, phrase_counts
from tidemark.llm.phrase_index import phrases

SCHEMA = "phrase int, lang string, text string, n int"


def _rows() -> list[tuple]:
    draw = random.Random(4)
    words = ["Red", "fox", "the", "a", "New", "York", "é", "b\x1cc", "É"]
    rows = []
    for i in range(300):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ". ", "\n", "!"]) for _ in range(draw.randint(0, 40)))
        rows.append((i, draw.choice(["en", "en", "de", None]), text + draw.choice(["", "strong tea here", "New York City"]), i))
    return [*rows, rows[0], (1, "en", None, 0), (1, "en", "", 0), (None, "xx", " .. \n", None)]


def _by_hand(rows, longest, least, covered, most):
    counts, total = Counter(), Counter()
    for _, lang, text, _ in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {phrase: a for phrase, a in counts.items() if len(phrase) > 2 and a >= least}
    covering = {(lang, *words[i:j]) for (lang, *words), a in found.items() for i in range(len(words)) for j in range(i + 2, len(words) + 1)
                if j - i < len(words) and 100 * a >= covered * counts[(lang, *words[i:j])]}
    listed = {}
    for (lang, *words), a in found.items():
        if (lang, *words) not in covering:
            score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k in range(1, len(words))
                                 for l, r in [(counts[(lang, *words[:k])], counts[(lang, *words[k:])])])
            listed.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, rank, phrase.decode(), -a, l, r, total[lang], -score) for lang, own in listed.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:most], 1)}


@pytest.mark.parametrize("shard_words, longest", [(2_000_000, 3), (100, 3), (100, 4), (100, 2)])
def test_collocations_equal_counting_by_hand(spark, monkeypatch, shard_words, longest):
    monkeypatch.setattr(collocations_module, "SHARD_WORDS", shard_words)
    rows = _rows()
    got = [tuple(r) for r in collocations(spark.createDataFrame(rows, SCHEMA), longest, least=10, covered=50, most=20).collect()]
    assert len(got) > 30 and len(got) == len(set(got)) and set(got) == _by_hand(rows, longest, 10, 50, 20)


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    many = 3_000_000_000
    counted = spark.createDataFrame([("en", "", 9 * many), ("en", "a", many), ("en", "b", many + 1), ("en", "a b", many)],
                                    "lang string, phrase string, n long")
    monkeypatch.setattr(collocations_module, "phrase_counts", lambda *_: counted)
    assert [tuple(r) for r in collocations(counted).collect()] == [("en", 1, "a b", many, many, many + 1, 9 * many, 999_999)]


def test_both_directions_list_every_phrase():
    symbols = np.r_[np.random.default_rng(0).integers(0, 6, 300), np.arange(6), 0]
    for words, n in phrases(symbols, 5):
        size, text = len(words), symbols.tolist()
        expected = Counter(tuple(text[i : i + size]) for i in range(len(text) - size + 1) if 0 not in text[i : i + size])
        assert dict(zip(zip(*(column.tolist() for column in words)), n.tolist())) == expected


def test_no_texts_have_no_phrases(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert collocations(none).count() == phrase_counts(none).count() == 0
