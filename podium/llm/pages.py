"""Main text of web pages, with the pages of a host agreeing on where it stands.

Every page scores its containers by the running text they hold and votes for
the smallest one that holds nearly all of it, with the title and lead around it. Containers are named by the path
of their tags and classes, with numbers generalised, so pages built from one
layout vote for one path. The path with most votes wins the host, and its pages
are extracted again below it; a page without it uses its own best container.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Share of a page's running text that its container has to hold.
ENOUGH = 0.9
# Parts into which each host's pages are dealt, so that no host fills one task.
HOST_PARTS = 32

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-z][^>]*>", re.I | re.S)
# A comment or an element without text that nothing closes.
_TO_THE_END = re.compile(r"<(?:!--(?!.*-->\Z)|(?=[a-z])(?!.*</[a-z]+\s*>\Z))", re.I | re.S)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = set("html body main article section div td center".split())
BLOCKS = CONTAINERS | set(
    "address aside blockquote dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li "
    "menu nav ol p pre summary table tbody tfoot th thead tr ul dialog button head".split())
# What never belongs to the article, by tag and by words of class, id and role.
NOISE_TAGS = set("head nav footer aside form menu dialog button".split())
NOISE_WORDS = set(
    "ad ads advert advertisement advertising sponsor sponsored promo banner cookie cookies consent notice alert popup "
    "modal newsletter subscribe signup sidebar menu nav navbar navigation breadcrumb breadcrumbs footer header masthead "
    "comment comments respond disqus share sharing social related recommended widget toolbar login search".split())
# Of these, the words that also name layouts, as in sidebar-left. The others name
# content that may outgrow the article, so its length says nothing.
LAYOUT_WORDS = set("sidebar menu nav navbar navigation breadcrumb breadcrumbs footer header masthead banner widget toolbar "
                   "login search".split())
# Words that go with noise words in the names of noise inside an article, as in
# related-posts. With any other word, as in related-work, a name is about content.
PLAIN_WORDS = set("area article articles bar block body box btn button buttons container content entry form icon icons id inner "
                  "item items js left link links list main module more news outer page panel post posts right row section slot "
                  "stories text title top bottom unit up widget widgets wrap wrapper".split())
# Headings and paragraphs are often named after what they say.
TEXT_TAGS = set("h1 h2 h3 h4 h5 h6 p".split())
# Elements inside more others than this belong to the innermost of these.
DEEPEST = 256
# Class names about a layout, such as no-sidebar, and about the head of an article.
_NO_NOISE = re.compile(r"^(?:has|no|with|without)[-_]|^(?:article|entry|post|story|content)[-_]+header$", re.I)
# Tags that an opening tag of the same group closes.
_CLOSES = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
           "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}


class Suspect:
    """An element that its class, id or role calls noise.

    ``content`` if a word names content, and ``whole`` if a word is a name by itself, as in class="sidebar".
    """

    def __init__(self, words: set[str], label: str):
        self.content = not words <= LAYOUT_WORDS
        self.whole = not words.isdisjoint(label.lower().split())


def _noise_words(label: str, inside: bool, strict: bool) -> set[str]:
    """The noise words of a class, id and role; ``inside`` an article a header is none.

    If ``strict``, only names made of nothing but noise and plain words count.
    """
    found = set()
    for name in label.split():
        words = set(re.split(r"[^a-z]+", name.lower())) - {""}
        if not _NO_NOISE.match(name) and (not strict or words <= NOISE_WORDS | PLAIN_WORDS):
            found |= words & NOISE_WORDS
    return found - ({"header"} if inside else set())


def _cleared(found: list[tuple]) -> set[Suspect]:
    """Suspects that hold the article: its element or, on a page without one, most of the running text."""
    clean, total = 0, 0
    held: dict[Suspect, int] = defaultdict(int)
    articles: dict[object, int] = defaultdict(int)
    around: dict[object, tuple[Suspect, ...]] = {}
    for _, noise, suspects, article, links, text, _ in found:
        if noise:
            continue
        running = max(0, len(text) - links)
        clean += running * (not suspects)
        if article:
            # What is noise inside the article counts for none of it.
            articles[article[0]] += running * (len(suspects) == len(article[1]))
            around[article[0]] = article[1]
        if not any(s.content for s in suspects):
            total += running
            for suspect in suspects:
                held[suspect] += running
    longest = max(articles, key=articles.get, default=None)
    if longest is not None and articles[longest] and articles[longest] >= clean:
        return set(around[longest])
    return {suspect for suspect, n in held.items() if 2 * n > total and not (suspect.whole and clean)}


def blocks(page: str | None) -> list[tuple[tuple[str, ...], bool, int, str, bool]]:
    """(containers, noise, characters in links, text, whether a title) of each text block in page order.

    ``containers`` holds the path of every container around the block, outermost first.
    """
    found = list(_parsed(page))
    cleared = _cleared(found) if any(suspects for _, _, suspects, *_ in found) else set()
    return [(containers, noise or not cleared.issuperset(suspects), links, text, title)
            for containers, noise, suspects, _, links, text, title in found]


def _parsed(page: str | None) -> Iterator[tuple]:
    """As ``blocks``, with the suspects around each block, and its article element with those around that, after noise."""
    page = page or ""
    # Tag, noise from here on, path if a container, suspects, article element
    stack: list[tuple[str, bool, str | None, tuple[Suspect, ...], tuple | None]] = []
    parts: list[str] = []
    state = {"links": 0, "in_link": False}

    def text_block():
        text = " ".join(html.unescape("".join(parts)).split())
        links, state["links"] = state["links"], 0
        parts.clear()
        if text:
            _, noise, _, suspects, article = stack[-1] if stack else ("", False, None, (), None)
            yield tuple(p for _, _, p, *_ in stack if p), noise, suspects, article, links, text, any(t == "h1" for t, *_ in stack)

    at, unclosed = 0, False
    # Without an end there is no tag, so nothing after the last one is searched.
    end = page.rfind(">") + 1
    for tag in _TAG.finditer(page, 0, end):
        text = page[at:tag.start()]
        at = tag.end()
        if text:
            parts.append(text)
            state["links"] += len(text) * state["in_link"]
        unclosed = at == end and not tag[3] and _TO_THE_END.match(tag[0])
        name = (tag[3] or "").lower()
        if name == "a":
            state["in_link"] = not tag[2]
        elif name == "br":
            parts.append(" ")
        if name not in BLOCKS:
            continue
        yield from text_block()
        if tag[2]:
            if any(t == name for t, *_ in stack):
                while stack.pop()[0] != name:
                    pass
            continue
        closes = _CLOSES.get(name, {"p"})
        while stack and stack[-1][0] in closes:
            stack.pop()
        if name in VOID or len(stack) >= DEEPEST:
            continue
        label = " ".join(a or b or c for a, b, c in _CLASS.findall(tag[4]))
        inside = any(t in ("article", "main") for t, *_ in stack)
        noise = bool(stack and stack[-1][1]) or name in NOISE_TAGS or (name == "header" and not inside)
        suspects, article = stack[-1][3:] if stack else ((), None)
        words = _noise_words(label, inside, inside or name in TEXT_TAGS) if label and name not in ("html", "body") else set()
        if name in ("main", "article"):
            if not words:
                article = (object(), suspects)
        elif words:
            suspects += (Suspect(words, label),)
        path = None
        if name in CONTAINERS:
            above = next((p for _, _, p, *_ in reversed(stack) if p), "")
            path = f"{above}/{name}" + "".join(f".{c}" for c in sorted(re.sub(r"\d+", "0", label).split()))
        stack.append((name, noise, path, suspects, article))
    if not unclosed:
        parts.append(page[at:].split("<!--")[0])
    yield from text_block()


def best_container(found: list[tuple[tuple[str, ...], bool, int, str, bool]]) -> str:
    """Path of the container with the whole article.

    The smallest container with nearly all running text (text outside links and
    noise) may be the body of an article alone. From there it goes up to the
    article or main element around it, to the title before it, and on as long as
    the next container has running text of its own, such as a lead.
    """
    score: dict[str, int] = defaultdict(int)
    own: dict[str, int] = defaultdict(int)
    total = 0
    for containers, noise, links, text, _ in found:
        if not noise:
            running = max(0, len(text) - links)
            total += running
            for path in set(containers):
                score[path] += running
            if containers:
                own[containers[-1]] += running
    enough = [path for path, s in score.items() if s >= ENOUGH * total]
    best = max(enough, key=lambda path: (path.count("/"), path), default="")
    if not best:
        return best
    first = next(i for i, block in enumerate(found) if not block[1] and best in block[0])
    around = found[first][0][:found[first][0].index(best) + 1]
    top = len(around) - 1
    tags = [path.rsplit("/", 1)[1].split(".")[0] for path in around]
    top = next((i for tag in ("article", "main") for i in range(top, -1, -1) if tags[i] == tag), top)
    if not any(title and not noise and around[top] in containers for containers, noise, _, _, title in found):
        before = next((block[0] for block in reversed(found[:first]) if block[4] and not block[1]), around)
        top = min(top, max((i for i, path in enumerate(around) if path in before), default=top))
    return around[min([top, *(i for i in range(top) if own[around[i]])])]


def main_text(page: str | None, host_path: str | None) -> str:
    """Text below ``host_path``, or below the page's own best container if it has no such text."""
    found = blocks(page)
    below = lambda path: " ".join(t for containers, noise, _, t, _ in found
                                  if not noise and (path in containers or not path))
    return (below(host_path) if host_path else "") or below(best_container(found))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col``, text and n_chars of every page.

    A null or empty page gives an empty text. Pages without a readable host
    vote together. Votes are counted per host before they are shuffled.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).alias("_html"), host.alias("_host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [best_container(blocks(page.as_py())) for page in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], ["_host", "_path"])

    votes = (rows.select("_host", "_html").mapInArrow(vote, "_host string, _path string")
             .where("_path != ''").groupBy("_host", "_path").count())
    winners = votes.groupBy("_host").agg(F.max_by("_path", F.struct("count", "_path")).alias("_path"))

    @F.pandas_udf("string")
    def text_of(texts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([main_text(text, path) for text, path in zip(texts, paths)], dtype=object)

    rows = rows.withColumn("_part", F.pmod(F.xxhash64("_html"), F.lit(HOST_PARTS)).cast("int"))
    winners = winners.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    return (rows.join(winners, ["_host", "_part"], "left").withColumn("text", text_of("_html", "_path"))
            .select(id_col, url_col, "text", F.length("text").cast("long").alias("n_chars")))
