"""Spelling variants, compared with trying every edit of every word. All words are made up for the tests."""

import random
import re
from collections import Counter

from tidemark.llm.spelling import near_words, spelling_variants

SCHEMA = "word int, text string, n string"


def _edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {
        a + c + b for a, b in cuts for c in letters}


def _texts() -> list[str]:
    draw = random.Random(8)
    common = ["".join(draw.choices("abé", k=draw.randint(6, 9))) for _ in range(60)] + ["aaaaaaa", "b" * 3000]
    texts = []
    for i in range(900):
        word = draw.choice(common[: draw.randint(1, len(common))])
        if i % 3 == 0:
            at = draw.randrange(len(word))
            word = draw.choice([word[:at] + word[at + 1 :], word[:at] + "ab"[i % 2] + word[at:], word[:at] + "É" + word[at + 1 :]])
        texts.append(f"{word.title() if i % 7 == 0 and word.isascii() else word}{'- .7_'[i % 5]}")
    return [*texts, *["b" * 3000] * 30, *["b" * 2999 + " "] * 5, *["a" * 8 + "!"] * 50, *["a" * 9] * 300]


def test_variants_equal_trying_every_edit(spark):
    texts = _texts()
    counts = Counter(w for t in texts for w in re.findall("[a-zà-ÿÀ-Þ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) if len(w) >= 6)
    words = {w: n for w, n in counts.items() if n >= 5}
    near = {w: [x for x in _edits(w, "abéÉ") if x in words and x != w] for w in words}
    form = {w: max(sorted(own), key=words.get) for w, own in near.items() if own and max(map(words.get, own)) >= 5 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, None, None), (0, "", "y")]
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    assert len(form) > 3 and any(form.get(f) for f in form.values()) and "b" * 3000 in got


def test_near_words_of_a_dense_vocabulary(spark):
    draw = random.Random(1)
    words = sorted({"".join(draw.choices("abcÿ", k=draw.randint(2, 7))) for _ in range(3000)})
    got = [tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    known = set(words)
    assert len(got) == len(set(got)) and set(got) == {(w, x) for w in words for x in _edits(w, "abcÿ") if x in known and x != w}


def test_no_texts_have_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
