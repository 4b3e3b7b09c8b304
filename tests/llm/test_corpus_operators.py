"""Corpus operators on small rows, compared with brute force, exact round trips or hand-made results.

All texts, chats and secrets here are made up for the tests.
"""

import glob
import os
import random
import zlib

import numpy as np
import pytest

import tidemark.llm.near_duplicates as near_duplicates_module
from tidemark.llm.fingerprints import add_fingerprint, likeness
from tidemark.llm.html_text import extract_main_text
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.neighbours import nearest_neighbours
from tidemark.llm.packing import best_fit, pack_documents
from tidemark.llm.sentence_pieces import encode_documents
from tidemark.llm.shingles import words_of
from tidemark.llm.tokens import encoder
from tidemark.llm.tool_calls import link_tool_calls
from tidemark.llm.toxicity import fit_non_negative, score_toxicity, train_toxicity
from tidemark.llm.training_order import permuted, write_training_order
from tidemark.session import shared_root

DOCS = "doc_id long, text string, component string"
BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ODD_TEXTS = ["", " ", "a  b", "a   b \n\n c \t", "\n \n x", "I'm  don't 123abc  ", "<|endoftext|> <s>", "x" * 9000,
             "".join(map(chr, [0xE9, 0x3000, 0x1F600, 0x20, 0x2581, 0x1C])) + "!", None]


def _sample_documents() -> list[tuple]:
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(40):
        base = draw.choices(words, k=draw.randint(3, 120))
        for _ in range(draw.randint(1, 5)):
            own = [w if draw.random() > 0.02 else draw.choice(words) for w in base]
            rows.append((len(rows), " ".join(own), "other"))
    return rows + [(len(rows), None, None), (len(rows) + 1, " \n", "x"), (None, rows[0][1], "x")]


def _shingles(text, size):
    words = words_of(text)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    rows = _sample_documents()
    sets = {i: _shingles(text, 4) for i, text, _ in rows if i is not None}
    component = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = {k: low if v == high else v for k, v in component.items()}
    got = near_duplicates(spark.createDataFrame(rows, DOCS), size=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]


def test_a_large_family_is_compared_in_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 4)
    reps = spark.range(2000).selectExpr("id AS doc_id", "CAST(CAST(id AS STRING) AS BINARY) AS digest", "50L AS n_shingles",
                                        "CAST(REPEAT('a', 120) AS BINARY) AS minima", "ARRAY(7L) AS bands")
    places = near_duplicates_module._leader_places(reps, 80).filter("not seeks")
    sizes = [r["count"] for r in places.groupBy("pair_group").count().collect()]
    assert sum(sizes) == 1999 and max(sizes) <= 20


def test_texts_alike_but_not_enough_are_not_grouped(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 50)
    monkeypatch.setattr(near_duplicates_module, "SENT_BYTES", 10_000)
    common, draw = " ".join(f"c{i}" for i in range(100)), random.Random(4)
    rows = [(i, common + " " + " ".join(f"w{draw.randrange(10**6)}" for _ in range(30)), "x") for i in range(400)]
    rows += [(400, rows[3][1] + " more", "x"), (401, rows[3][1], "x")]
    got = near_duplicates(spark.createDataFrame(rows, DOCS), size=4).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i if i < 400 else 3 for i in range(402)}


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    from corpus_pipeline import drop_near_duplicates

    first, other = (" ".join(f"{word}{i}" for i in range(30)) for word in "ab")
    rows = [(1, first, "x"), (1, first, "x"), (2, first, "x"), (2, other, "x")]
    got = drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(r.text for r in got) == [first, other]


def test_packing_restores_every_document(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(BPE)
    library.encode_special_tokens = True
    rows = [(i, text, "x") for i, text in enumerate([*ODD_TEXTS, *(text for _, text, _ in _sample_documents())])]
    placed = pack_documents(spark.createDataFrame(rows, DOCS), BPE, capacity=64).toPandas()
    for doc_id, text, _ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = placed[placed.doc_id == doc_id].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 64).all()
        for piece in own.itertuples():
            assert zlib.crc32(ids[piece.start : piece.start + piece.length].tobytes()) == piece.ids_crc32
    for _, own in placed.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.length.sum() <= 64 and own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
    assert placed.sequence_id.nunique() <= -(-placed.length.sum() // 64) + 1


def test_packed_sequences_hold_the_ids(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(BPE)
    texts = ["one text of seven words or more " * 9, "another", "", "a last one"]
    for end_id, width in ((0, 2), (2**16, 4)):
        placed = pack_documents(spark.createDataFrame([(7, text, "x") for text in texts], DOCS), BPE, capacity=32, end_id=end_id)
        sequences = placed.toPandas().sort_values(["sequence_id", "offset"])
        assert (sequences.ids.map(len) == width * sequences.length).all()
        held = [np.frombuffer(ids, f"<u{width}").tolist() for ids in sequences.ids]
        for text in texts[1:]:
            assert [*library.encode(text).ids, end_id] in held
        first = [*library.encode(texts[0]).ids, end_id]
        own = sequences[sequences.length + sequences.start <= len(first)]
        assert all(first[start : start + 32] in held for start in own.start[own.start > 0])


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_limit(rule):
    sizes = np.random.default_rng(1).integers(1, 60, (500, 3)).astype(float)
    bins = best_fit(sizes, np.array([100.0, 90.0, 110.0]), np.ones(3), rule)
    assert (np.stack([np.bincount(bins, own) for own in sizes.T], axis=1) <= [100, 90, 110]).all()


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((300, 8)).astype(np.float32)
    vectors[100:110] = vectors[50]          # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, [1.0] * 8), (904, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest_neighbours(table.filter("vec_id % 50 = 0"), table, k=3).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 300, 50):
        near = sorted((-round(float(s), 9), i) for i, s in enumerate(unit @ unit[query]) if i != query)[:3]
        hits += len({r.vec_id for r in got if r.query_id == query} & {i for _, i in near})
    assert hits >= 17 and [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 50] == [100, 101, 102]


def test_main_text_of_pages(spark):
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>"
            "<div class=ad>Buy</div><article><h1>Title &amp; more</h1><p>One<br>line <b>bold</b><p>Two {n}<form>Name</form>"
            "<div class='comments'><p>First!</p></div></article><aside>See also</aside><footer>Imprint</footer>")
    plain = "<body><div><a href=/a>Home</a></div><div id=x><p>Story {n} is long</p></div><p>All rights reserved</p></body>"
    rows = [(i, f"http://a.example/{i}", page.replace("{n}", str(i))) for i in range(4)]
    rows += [(10 + i, f"http://b.example/{i}", plain.replace("{n}", str(i))) for i in range(4)]
    rows += [(20, None, None), (21, "no address", "")]
    got = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2].text == "Title & more\n\nOne line bold\n\nTwo 2" and got[2].n_chars == len(got[2].text)
    assert got[11].text == "Story 1 is long"
    assert (got[20].text, got[21].text, len(got)) == ("", "", 10)


def _main_texts(spark, sources: list[str]) -> list[str]:
    rows = [(i, f"http://c.example/{i}", source) for i, source in enumerate(sources)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in sorted(extract_main_text(table).collect(), key=lambda r: r.page_id)]


STORIES = ["Rain fell on the hills all night", "A baker opened her shop at dawn", "Two ships met in the narrow strait",
           "The old bridge was closed to carts", "Nobody had seen the comet before"]


def test_fixed_text_inside_an_article_is_the_templates(spark):
    page = "<body><article><p>{}</p><div>Printed on recycled paper</div></article>"
    assert _main_texts(spark, [page.format(story) for story in STORIES]) == STORIES


def test_names_do_not_hide_an_article(spark):
    page = "<div class='layout has-sidebar'><article><h2 id='related-work'>On {0}</h2><section id='search'>{0}</section></article></div>"
    assert _main_texts(spark, [page.format(story) for story in STORIES]) == [f"On {story}\n\n{story}" for story in STORIES]


def test_comments_adverts_and_sidebars_are_left_out_wherever_they_stand(spark):
    inside = "<article><p>{0}</p><div class='comments'><p>{0}, says reader {1}</p></div><article class=comment>Reply {1}</article></article>"
    without = "<body><div class='layout has-sidebar'><div><p>{0}</p></div><div class=sidebar>Offer {1}</div><div class='ad box'>Buy {1}</div></div>"
    for page in (inside, without):
        assert _main_texts(spark, [page.format(story, i) for i, story in enumerate(STORIES)]) == STORIES


def test_a_heading_that_articles_share_stays(spark):
    page = "<body><article><h2>Summary</h2><p>{}</p><h2>Printed matter</h2></article>"
    assert _main_texts(spark, [page.format(story) for story in STORIES]) == [f"Summary\n\n{story}" for story in STORIES]


def test_an_element_that_is_not_closed_ends_with_its_parent():
    from tidemark.llm.html_text import parse

    def texts(source):
        return [text for _, text, _ in parse(source).blocks]

    assert texts("<div>a <button>Menu</div><p>b <select><option>1</select> c</p>") == ["a", "b c"]
    assert texts("<p>a</p><svg><g>x</g></svg><div><button>1<button>2</button>b</div>") == ["a", "b"]


def test_a_page_cut_off_in_a_tag_is_read_at_once():
    import time

    from tidemark.llm.html_text import parse

    start = time.monotonic()
    page = parse("<p>a</p>b <div " + " ".join(f'a{i}="{i} > \'0"' for i in range(1000)))
    assert [text for _, text, _ in page.blocks] == ["a", "b"] and time.monotonic() - start < 1


def test_copies_of_an_article_keep_their_text(spark):
    page = "<body><div><p>" + " ".join(STORIES) + "</p></div><span></span><div id=day>{} May</div>"
    assert _main_texts(spark, [page.format(i) for i in range(1, 5)]) == [" ".join(STORIES) + f"\n\n{i} May" for i in range(1, 5)]


def test_the_template_comes_from_all_pages_of_a_host(spark):
    page = "<body><div><p>{} {}</p></div><h6>All rights reserved</h6>"
    stories = [(STORIES[i % 5], i) for i in range(201)]
    assert _main_texts(spark, [page.format(*story) for story in stories]) == [f"{story} {i}" for story, i in stories]


def test_sentence_pieces_agree_and_restore(spark):
    rows = [(i, text, "x") for i, text in enumerate(ODD_TEXTS) if text is None or chr(0x2581) not in text]
    got = encode_documents(spark.createDataFrame(rows, DOCS), PIECES).collect()
    assert len(got) == len(rows) and all(r.agrees and r.restored for r in got)


def test_new_words_are_encoded_many_at_once():
    from tidemark.llm.sentence_pieces import PieceEncoder

    class Counting:
        def __init__(self, own):
            self.own, self.texts = own, 0

        def encode_batch_fast(self, texts, **settings):
            self.texts += len(texts)
            return self.own.encode_batch_fast(texts, **settings)

    mark, encoder_ = chr(0x2581), PieceEncoder(PIECES)
    texts = [" ".join(f"word{i}s" for i in range(2000)), "  two  spaces ", f"a{mark} b {mark}c {mark}", " ", ""]
    expected = encoder_.check.encode(texts)
    encoder_.tokenizer = counting = Counting(encoder_.tokenizer)
    got = encoder_.encode(texts)
    assert [np.frombuffer(ids, np.int32).tolist() for ids, _ in got] == expected and all(agrees for _, agrees in got)
    assert counting.texts < 500


def test_a_text_is_encoded_in_one_call(monkeypatch):
    own, calls = encoder(BPE), []
    plain = own.ids_of
    monkeypatch.setattr(own, "ids_of", lambda text: calls.append(text) or plain(text))
    text = " ".join(f"word{i}s" for i in range(2000))
    assert own.encode(text) and calls == [text]


def test_run_encoder_equals_the_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(BPE)
    library.encode_special_tokens = True
    for text in ODD_TEXTS[:-1]:
        assert np.frombuffer(encoder(BPE).encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_training_order_round_trip(spark, tmp_path):
    texts = [b"ab\xff", b"", b"c" * 1000 + b"\xff", None, b"d\xff"]
    spark.createDataFrame([(t,) for t in texts], "ids binary").write.parquet(str(tmp_path / "ids"))
    got = write_training_order(spark.read.parquet(str(tmp_path / "ids")), str(tmp_path / "out"), "key", width=1, stride=16,
                               per_shard=8, pad=b"\xff").collect()
    assert sorted(r.slot for r in got) == list(range(len(got)))
    stream = b""
    for row in sorted(got, key=lambda r: r.sequence):
        with open(tmp_path / "out" / f"shard-{row.shard:08d}.bin", "rb") as file:
            file.seek(row.position)
            stream += file.read(16)
    assert sorted(filter(None, stream.split(b"\xff"))) == sorted(t.strip(b"\xff") for t in texts if t)
    assert permuted(permuted(np.arange(1001), 1001, "k"), 1001, "k", back=True).tolist() == list(range(1001))


def test_stored_documents_are_ordered_as_token_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    from tidemark.llm.queries import ordered_training_ids

    library = Tokenizer.from_file(BPE)
    library.encode_special_tokens = True
    rows = [(i, text, "x") for i, text in enumerate([*ODD_TEXTS, *(text for _, text, _ in _sample_documents())])]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    before = set(glob.glob(f"{shared_root(spark)}/tidemark/training-order/*"))
    got = ordered_training_ids(spark, str(tmp_path)).collect()
    (out,) = set(glob.glob(f"{shared_root(spark)}/tidemark/training-order/*")) - before
    stream = []
    for row in sorted(got, key=lambda r: r.sequence):
        ids = np.fromfile(f"{out}/shards/shard-{row.shard:08d}.bin", "<u2", 2048, offset=row.position)
        assert zlib.crc32(ids.tobytes()) == row.ids_crc32
        stream += ids.tolist()
    end = library.token_to_id("<|endoftext|>")
    texts = [[]]
    for number in stream:
        texts[-1].append(number) if number != end else texts.append([])
    expected = [library.encode(text or "", add_special_tokens=False).ids for _, text, _ in rows]
    assert sorted(filter(None, texts)) == sorted(filter(None, expected))


def test_training_ids_are_stored_and_shuffled_compressed(spark, tmp_path):
    import pyarrow.parquet as pq

    from tidemark.llm.queries import ordered_training_ids

    spark.createDataFrame([(1, "a text", "x")], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    before = set(glob.glob(f"{shared_root(spark)}/tidemark/training-order/*"))
    assert ordered_training_ids(spark, str(tmp_path)).count() == 1
    (out,) = set(glob.glob(f"{shared_root(spark)}/tidemark/training-order/*")) - before
    groups = [pq.ParquetFile(name).metadata for name in glob.glob(f"{out}/ids/*.parquet")]
    assert {own.row_group(0).column(0).compression for own in groups if own.num_row_groups} == {"ZSTD"}


def test_fingerprints_follow_edits(spark):
    text = " ".join(f"word{i * 7 % 101}" for i in range(300))
    rows = [(text, text), (text, text[:-400] + " new" * 100), (text, " ".join(reversed(text.split()))), ("", None), ("a a a a", "a a a a")]
    table = add_fingerprint(add_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "fa"), "b", "fb")
    same, edited, moved, empty, short = (r[0] for r in table.select(likeness("fa", "fb")).collect())
    assert (same, empty, short) == (1, 1, 1) and 0.2 < edited < 0.95 and moved < 0.1


def test_tool_calls_are_linked_ordered_and_validated(spark):
    schema = {"find": {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}}}}
    calls = [(1, 0, "a", "find", '{"q": "x"}'), (1, 2, "b", "find", '{"w": {"result_of": "a"}, "q": "y"}'), (1, 3, "c", "find", "{"),
             (2, 0, "a", "none", '{"x": {"result_of": "b"}}'), (2, 1, "b", "find", '{"q": {"result_of": "a"}}'), (None, 0, "a", "find", "{}")]
    results = [(1, 1, "a", "found"), (1, 1, "a", "found"), (1, 9, "z", "lost")]
    got = link_tool_calls(spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
                          spark.createDataFrame(results, "conv_id long, turn long, call_id string, text string"), schema).collect()
    assert {(r.conv_id, r.call_id): (r.step, r.status, r.problem) for r in got} == {
        (1, "a"): (0, "linked", None), (1, "b"): (1, "no result", None), (1, "c"): (0, "no result", "arguments are no JSON"),
        (1, "z"): (None, "no call", None), (2, "a"): (None, "cycle", "unknown tool"),
        (2, "b"): (None, "cycle", "arguments.q is no string")}
    assert '{"arguments":{"q":"x"},"id":"a","name":"find","result":"found"}' in {r.message for r in got}


def test_tool_calls_with_odd_arguments_and_lists_of_types(spark):
    schema = {"find": {"type": "object", "properties": {"q": {"type": ["string", "null"]}}}}
    arguments = ['{"q": "\\ud83d"}', '{"q": null}', '{"q": 1}', '{"\\udc00": {"result_of": "\\ud83d"}}']
    columns = "conv_id long, turn long, call_id string, name string, arguments string"
    calls = spark.createDataFrame([(1, i, f"c{i}", "find", text) for i, text in enumerate(arguments)], columns)
    none = spark.createDataFrame([], "conv_id long, turn long, call_id string, text string")
    got = {r.call_id: r for r in link_tool_calls(calls, none, schema).collect()}
    assert [got[f"c{i}"].problem for i in range(4)] == [None, None, "arguments.q is no string or null", None]
    assert '"q":"\\ud83d"' in got["c0"].message and {r.step for r in got.values()} == {0}
    assert link_tool_calls(calls.limit(0), none, schema).count() == 0


def test_toxicity_learns_from_toxic_and_unlabelled_texts(spark):
    draw = random.Random(2)
    words = [f"{a}{b}" for a in "bcdfgh" for b in ("ara", "olo", "umi", "eke")]
    rows = [(i, " ".join(draw.choices(words, k=30) + (["vile", "rotten"] if i % 5 == 0 else [])), None) for i in range(600)]
    documents = spark.createDataFrame([*rows, (600, None, None), (601, "", None)], DOCS)
    model = train_toxicity(documents.filter("doc_id < 400"), documents.filter("doc_id < 400 and doc_id % 10 = 0"), prior=0.2)
    got = {r.doc_id: r.toxicity for r in score_toxicity(documents, model).collect()}
    assert all((got[i] >= 0.3) == (i % 5 == 0) for i in range(400, 600)) and got[600] == got[601] < 0.3
    weights, _ = fit_non_negative(np.ones((50, 1)), np.r_[np.zeros((160, 1)), np.ones((40, 1))], 0.2)
    assert weights[0] > 1


def test_toxicity_learns_when_every_text_has_a_task_of_its_own(spark):
    words = "rain fell on hills while ships met in narrow straits".split()
    rows = [(i, " ".join(words[i % 5 :] + (["vile"] if i % 4 == 0 else [])) + f" n{i}", None) for i in range(60)]
    documents = spark.createDataFrame(rows, DOCS).repartition(60, "doc_id")
    model = train_toxicity(documents, documents.filter("doc_id % 8 = 0"), prior=0.25)
    got = {r.doc_id: r.toxicity for r in score_toxicity(documents, model).collect()}
    assert min(got[i] for i in range(0, 60, 4)) > max(v for i, v in got.items() if i % 4)


def test_copies_of_a_toxic_text_do_not_make_its_words_common(spark):
    from tidemark.llm.toxicity import _document_counts

    rows = [(i, "vile rain", None) for i in range(40)] + [(40 + i, f"calm rain {i}", None) for i in range(60)]
    counts, texts = _document_counts(spark.createDataFrame(rows, DOCS).select("text"), ["vile", "calm", "rain"])
    assert {k: round(v, 6) for k, v in counts.items()} == {"vile": 1, "calm": 60, "rain": 61} and round(texts, 6) == 61


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_duplicates(none).count() == pack_documents(none, BPE).count() == encode_documents(none, PIECES).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(vectors, vectors).count() == 0
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert score_toxicity(none, train_toxicity(none, none, 0.1)).count() == 0
