"""Main text of web pages by deducing the template that pages of one host share.

The tags of each page, told apart by their place in the page, are counted.
Tags with equal counts on all pages of a host (equal occurrence vectors) form
one equivalence class. Tags found on most pages, whose class keeps its order,
nest into the template. Text between template tags fills slots. A slot that
says the same on different pages is the template's own text and is dropped, one
that changes is kept unless it is links or its tags and names speak against it.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import in_small_batches
from tidemark.session import fresh_dir

ALIKE_PAGES = 3             # equal text on so many different pages and no other text: the template's
_KEPT_PARTS = 100_000       # partial counts a task holds before it hands them on

# Quotes count after an equals sign alone, and no part can be read in two ways. A tag may be cut off at the page's end.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that end a line of text; table cells and line breaks only separate words.
_BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary
    table tbody tfoot thead tr ul""".split())
_SPACES = frozenset("br td th wbr img".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text of the page.
_RAW = frozenset("script style title textarea noscript template iframe svg object canvas select button audio video".split())
_WITHOUT_THEIR_LIKE = frozenset("button select".split())       # a second one inside means that the first was not closed
_CLOSED_BY = {"p": _BLOCKS - {"html", "body"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}

_OUTSIDE_TAGS = frozenset("head nav aside footer form menu dialog".split())
_OUTSIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu".split())
# Words in class and id names of page parts that are not the article.
_OUTSIDE_NAMES = frozenset("""ad ads advert adverts advertisement sponsor sponsored promo promotion banner sidebar nav
    navbar navigation menu breadcrumb breadcrumbs cookie cookies consent notice notices alert popup modal overlay
    newsletter subscribe subscription share sharing social related recommended comment comments commentlist respond
    disqus replies footer masthead pagination pager widget widgets login search skip""".split())
# Of these, names that hold wherever they stand, unless they say what the part around them has.
_NEVER_TEXT = frozenset("""ad ads advert adverts advertisement sponsor sponsored sidebar comment comments commentlist
    disqus replies respond""".split())
_HAVING = frozenset("has with no without".split())
_ARTICLE_TAGS = frozenset(["article", "main"])
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose names are anchors or looks of the text itself.
_UNNAMED = frozenset("html body article main h1 h2 h3 h4 h5 h6 p".split())


def _never_text(names: list[str]) -> bool:
    """Whether a class or id calls its element an advert, a sidebar or comments."""
    for name in " ".join(names).split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if words and words[0] not in _HAVING and not _NEVER_TEXT.isdisjoint(words):
            return True
    return False


def _part(tag: str, attributes: str) -> tuple[str, bool, bool, bool, bool]:
    """A tag's label in a path, whether it starts an article, leads out of one, is named like a part outside, and never holds text."""
    names, role, hidden = [], "", False
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        value = "".join(values)
        if name.lower() == "role":
            role = value.lower()
        elif name.lower() == "hidden":
            hidden = True
        else:
            names.append(value)
    words = {word.lower() for word in _NAME_WORD.findall(" ".join(names))}
    outside = hidden or tag in _OUTSIDE_TAGS or role in _OUTSIDE_ROLES
    named = tag not in _UNNAMED and not words.isdisjoint(_OUTSIDE_NAMES)
    label = tag + "".join(f".{re.sub(r'[0-9]+', '0', name)}" for name in sorted(names))
    return label, tag in _ARTICLE_TAGS or role in ("main", "article"), outside, named, tag not in _UNNAMED - {"article"} and _never_text(names)


@dataclass
class Page:
    """The blocks of text of a page, each with the path of tags around it."""

    tags: Counter = field(default_factory=Counter)
    order: dict[str, int] = field(default_factory=dict)
    blocks: list[tuple[str, str, int]] = field(default_factory=list)     # path, text, characters in links
    article: set[str] = field(default_factory=set)                       # paths inside an article
    outside: set[str] = field(default_factory=set)                       # paths of other page parts
    named: set[str] = field(default_factory=set)                         # paths named like other page parts
    never: set[str] = field(default_factory=set)                         # paths of adverts, sidebars and comments


def _end_of(tag: str, parent: str, source: str, at: int) -> int:
    """Where an element without text of the page ends. One that is not closed ends with the element around it."""
    found = re.compile(f"<(/?){re.escape(tag)}(?![a-z0-9])[^>]*>?", re.IGNORECASE).search(source, at)
    while found and not found[1] and tag not in _WITHOUT_THEIR_LIKE:
        found = re.compile(f"<(/){re.escape(tag)}(?![a-z0-9])[^>]*>?", re.IGNORECASE).search(source, found.end())
    if found and found[1]:
        return found.end()
    end = found.start() if found else len(source)
    outer = parent and re.compile(f"</{re.escape(parent)}(?![a-z0-9])", re.IGNORECASE).search(source, at, end)
    return outer.start() if outer else end


def parse(source: str | None) -> Page:
    page, stack, texts = Page(), [("", "", False, False, False, False)], []
    at, links, in_link = 0, 0, False
    source = source or ""

    def end_block() -> None:
        nonlocal links
        text = " ".join("".join(texts).split())
        if text:
            page.blocks.append((stack[-1][1], text, links))
        texts.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        text = html.unescape(text)
        links += len(text) if in_link else 0
        texts.append(text)

    while match := _MARKUP.search(source, at):
        if match.start() > at:
            add(source[at : match.start()])
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3]
        if not tag:
            continue
        if tag in _RAW:
            if not closing and not attributes.endswith("/"):
                at = _end_of(tag, stack[-1][0], source, at)
        elif tag == "a":
            in_link = not closing
        elif tag in _SPACES:
            texts.append(" ")
        elif tag in _BLOCKS:
            end_block()
            if closing:
                if any(name == tag for name, *_ in stack):
                    while stack.pop()[0] != tag:
                        pass
                continue
            while stack[-1][0] in _CLOSED_BY and tag in _CLOSED_BY[stack[-1][0]]:
                stack.pop()
            label, article, outside, named, never = _part(tag, attributes)
            _, above, in_article, is_outside, is_named, is_never = stack[-1]
            path = f"{above}/{label}"
            # The header of a page is no part of its article, that of an article is.
            outside = is_outside or outside or (tag == "header" and not in_article)
            # Names around an article say nothing about it.
            named = named or (is_named and not (article and not in_article))
            never = (never and (in_article or not article)) or (is_never and not (article and not in_article))
            in_article = in_article or article
            page.tags[path] += 1
            page.order.setdefault(path, len(page.order))
            if in_article:
                page.article.add(path)
            if outside:
                page.outside.add(path)
            if named:
                page.named.add(path)
            if never:
                page.never.add(path)
            if tag not in _VOID:
                stack.append((tag, path, in_article, outside, named, never))
    if at < len(source) and not source.startswith("<", at):
        add(source[at:])
    end_block()
    return page


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def content_key(page: Page) -> int:
    """Equal for copies of a page that differ in a date or counter: made of the longest blocks, two thirds of the text."""
    blocks = sorted((text for _, text, links in page.blocks if 2 * links <= len(text)), key=lambda text: (-len(text), text))
    left, longest = 2 * sum(map(len, blocks)) / 3, []
    for text in blocks:
        if left <= 0:
            break
        longest.append(text)
        left -= len(text)
    return _hash("\n".join(longest))


def slot_of(path: str, template) -> str:
    """The innermost template tag around a path; the page itself is the empty path."""
    while path and path not in template:
        path = path.rpartition("/")[0]
    return path


def _nested(paths: set[str]) -> set[str]:
    """Without tags that stand inside a tag which is not among them."""
    return {path for path in paths if all(path[:at] in paths for at in range(1, len(path)) if path[at] == "/")}


@lru_cache(maxsize=256)
def _classes(tags: str | None) -> dict[str, tuple]:
    """The equivalence class of each tag that most pages of a host have."""
    found = {tag["path"]: (tag["n"], tag["vector"]) for tag in json.loads(tags or "[]")}
    return {path: found[path] for path in _nested(set(found))}


@dataclass
class Slot:
    fixed: bool = True          # one text on several different pages
    repeated: bool = True       # one text on several pages, which may be copies
    chars: int = 0
    links: int = 0

    @property
    def linked(self) -> bool:
        return 2 * self.links > self.chars


@lru_cache(maxsize=256)
def _template(slots: str | None) -> dict[str, Slot]:
    """The slots of a host. Those of tags that change their order belong to the slot around them."""
    found = {slot["slot"]: slot for slot in json.loads(slots or "[]")}
    template = _nested({path for path, slot in found.items() if not slot["moved"]} | {""})
    merged = defaultdict(Slot)
    for path, own in found.items():
        if own["pages"]:
            slot = merged[slot_of(path, template)]
            slot.fixed &= own["same"] and own["contents"] >= ALIKE_PAGES
            slot.repeated &= own["same"] and own["pages"] >= ALIKE_PAGES
            slot.chars += own["chars"]
            slot.links += own["links"]
    return {path: merged.get(path, Slot(False, False)) for path in template}


def count_tags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per host and tag: the pages that have it and a checksum of its occurrence vector."""
    parts = defaultdict(lambda: [0, 0])

    def done() -> pd.DataFrame:
        out = pd.DataFrame([(*key, n, vector % 2**62) for key, (n, vector) in parts.items()],
                           columns=["host", "path", "n", "vector"])
        parts.clear()
        return out

    for batch in batches:
        for host, source in zip(batch["host"], batch["html"]):
            page, own = parse(source), _hash(source or "")
            for path, count in [("", 1), *page.tags.items()]:
                part = parts[host, path]
                part[0] += 1
                part[1] += count * own
            if len(parts) >= _KEPT_PARTS:
                yield done()
    yield done()


def describe_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per host and slot: what it says on the pages and where its tag stands in its class."""
    parts = {}
    names = ["host", "slot", "pages", "low", "high", "contents", "chars", "links", "first", "last"]

    def done() -> pd.DataFrame:
        out = pd.DataFrame([(*key, *part[:3], sorted(part[3]), *part[4:]) for key, part in parts.items()], columns=names)
        parts.clear()
        return out.astype({"low": "Int64", "high": "Int64"})

    for batch in batches:
        for host, source, tags in zip(batch["host"], batch["html"], batch["tags"]):
            page, classes = parse(source), _classes(tags)
            content, texts, ranks, said = content_key(page), defaultdict(list), {}, Counter()
            for path in page.order:
                if path in classes:
                    ranks[path] = said[classes[path]]
                    said[classes[path]] += 1
            for path, text, links in page.blocks:
                texts[slot_of(path, classes)].append((text, links))
            for slot in ranks.keys() | texts.keys():
                part = parts.setdefault((host, slot), [0, None, None, set(), 0, 0, ranks.get(slot, 0), ranks.get(slot, 0)])
                part[6], part[7] = min(part[6], ranks.get(slot, 0)), max(part[7], ranks.get(slot, 0))
                if slot in texts:
                    text = _hash("\n".join(text for text, _ in texts[slot]))
                    part[0] += 1
                    part[1] = text if part[1] is None else min(part[1], text)
                    part[2] = text if part[2] is None else max(part[2], text)
                    if len(part[3]) < ALIKE_PAGES:
                        part[3].add(content)
                    part[4] += sum(len(text) for text, _ in texts[slot])
                    part[5] += sum(links for _, links in texts[slot])
            if len(parts) >= _KEPT_PARTS:
                yield done()
    yield done()


def main_text(page: Page, template: dict[str, Slot]) -> str:
    """The text of the slots that are the page's own, blocks joined by an empty line.

    A heading that all pages share stays if it heads text that is the page's own.
    """
    has_article = any(path in page.article and path not in page.outside for path, *_ in page.blocks)

    def kept(path: str) -> bool:
        slot = template[slot_of(path, template)]
        if slot.fixed or path in page.outside or path in page.never:
            return False
        if path in page.article:
            return not (path in page.named and (slot.linked or slot.repeated))
        return not slot.linked and not (path in page.named and has_article)

    texts, below = [], ""           # from the last block to the first; the path of the kept block that follows
    for path, text, links in reversed(page.blocks):
        above, _, tag = path.rpartition("/")
        heads = (tag.partition(".")[0] in _HEADINGS and path in page.article and not links and below.startswith(f"{above}/")
                 and path not in page.outside | page.never)
        if kept(path) or heads:
            texts.append(text)
            below = path
        elif tag.partition(".")[0] not in _HEADINGS:
            below = ""
    return "\n\n".join(reversed(texts))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the columns ``text`` and ``n_chars`` (code points) to ``page_id`` and ``url``.

    Reads ``html`` whole; a null or empty page has an empty text. The template
    of a host comes from all its pages, counted in parts by every task, so the
    result does not depend on partitions. It is stored in the shared folder and
    joined to the pages. Pages without a usable address share a host. Repeated
    rows stay; an empty table gives an empty result.
    """
    spark, out = pages.sparkSession, fresh_dir(pages.sparkSession, "page-templates")
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1), F.lit("")))
    pages = in_small_batches(pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host")))

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    counts = stored(pages.select("host", "html").mapInPandas(count_tags, "host string, path string, n long, vector long")
                    .groupBy("host", "path").agg(F.sum("n").alias("n"), F.sum(F.col("vector").cast("decimal(20,0)")).alias("vector")), "counts")
    most = counts.join(counts.filter("path = ''").select("host", F.col("n").alias("total")), "host").filter("2 * n > total")
    tags = stored(most.groupBy("host").agg(F.to_json(F.collect_list(F.struct(
        "path", "n", F.col("vector").cast("string").alias("vector")))).alias("tags")), "tags")

    described = pages.select("host", "html").join(tags, "host", "left").mapInPandas(
        describe_slots, "host string, slot string, pages long, low long, high long, contents array<long>, chars long, links long, first int, last int")
    slots = described.groupBy("host", "slot").agg(
        F.sum("pages").alias("pages"), F.coalesce(F.min("low") == F.max("high"), F.lit(False)).alias("same"),
        F.size(F.array_distinct(F.flatten(F.collect_list("contents")))).alias("contents"), F.sum("chars").alias("chars"),
        F.sum("links").alias("links"), (F.min("first") < F.max("last")).alias("moved"))
    template = stored(slots.groupBy("host").agg(F.to_json(F.collect_list(F.struct(
        "slot", "pages", "same", "contents", "chars", "links", "moved"))).alias("slots")), "slots")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(parse(source), _template(slots)) for source, slots in zip(batch["html"], batch["slots"])]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(text) for text in texts]).astype({"page_id": "Int64"})

    return (pages.join(template, "host", "left").select("page_id", "url", "html", "slots")
            .mapInPandas(run, "page_id long, url string, text string, n_chars long"))
