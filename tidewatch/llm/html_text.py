"""The main text of web pages, found through the template that the pages of a host share.

A page is read as blocks, the texts that stand directly in one container.
Blocks that say the same around most articles of a host were printed by its
template and go, as do those of links alone and elements named as boilerplate.
An article element that most articles of the host have is the slot of the
text; without one, all blocks that are left are the article, however it is
divided.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import broadcast_if_small, checkpointed
from tidewatch.llm.url_filter import url_host

# Attributes of a tag: a quote opens a value only right after its equals sign.
INSIDE = r"(?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b{INSIDE}>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)({INSIDE})>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTES = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?")
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article body div main section td".split())
ASIDE_TAGS = frozenset("aside button dialog footer head header menu nav select title".split())
ASIDE_NAMES = frozenset("""
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header menu nav navbar
    navigation newsletter notice notices popup promo promotion related share sharing sidebar social sponsor sponsored sponsors subscribe widget widgets
""".split())
# Words that name what a part of a page is made of; a class such as comment-list is a comment by its first word.
PARTS = frozenset("area articles bar block bottom box buttons container content form icons inner item items left links list main menu panel posts right section signup slot stories top unit wrap wrapper".split())
COMMENTS = frozenset("comment comments disqus".split())


def aside_name(names: str) -> str:
    """The word by which one of an element's ``names`` marks it as boilerplate, or ''.

    A name counts by its last word (site-header), or by its first if the others
    say only what it is made of (comment-list). So has-sidebar and related-work
    are no boilerplate, nor is a name that says the element is without it.
    """
    for name in names.lower().split():
        words = [w for w in re.split("[-_]+", name) if w]
        if not words or words[0] in ("has", "is", "no", "not", "with", "without"):
            continue
        if words[-1] in ASIDE_NAMES:
            return words[-1]
        if words[0] in ASIDE_NAMES and PARTS.issuperset(w for w in words[1:] if not w.isdigit()):
            return words[0]
    return ""


# The open elements around a text: name with classes, and the word that marks it as boilerplate, if any.
Path = tuple[tuple[str, str], ...]


def text_nodes(page: str) -> Iterator[tuple[Path, str]]:
    """The texts of a page between its tags, each with its open elements.

    Missing end tags are made up for: a block ends an open paragraph, and an
    end tag ends all that its element holds. An element without text has ''.
    """
    path: Path = ()
    at = 0
    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            yield path, page[at:tag.start()]
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        tags = [n.partition(".")[0] for n, _ in path]
        if tag[2]:
            if name in tags:
                path = path[: len(tags) - 1 - tags[::-1].index(name)]
        elif name not in EMPTY:
            if name not in INLINE and "p" in tags:
                path = path[: tags.index("p")]
            if name == "li" and tags and tags[-1] == "li":
                path = path[:-1]
            names = " ".join(a or b or c for key, a, b, c in ATTRIBUTES.findall(tag[4]) if key.lower() in ("class", "id", "role")) if tag[4] else ""
            why = name if name in ASIDE_TAGS else aside_name(names) or ("form" if name == "form" else "")
            path = (*path, (f"{name}.{names}" if names else name, why))
        yield path, "" if name in INLINE else " "
    if at < len(page):
        yield path, page[at:]


def _place(path: Path) -> str:
    return ">".join(n for n, _ in path)


def _hashed(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


class Block(NamedTuple):
    """The texts directly in one container, and those of them outside of links."""

    path: Path
    texts: list[str]
    unlinked: list[str]

    def text(self) -> str:
        return " ".join("".join(self.texts).split())

    def token(self) -> int:
        """A hash of where the block stands and what it says."""
        return _hashed(f"{_place(self.path)}\n{self.text()}")


def page_blocks(nodes: list[tuple[Path, str]]) -> dict[int, Block]:
    """The texts that stand directly in each container of a page, by the identity of its open element."""
    blocks: dict[int, Block] = {}
    for path, text in nodes:
        depth = next((d for d in range(len(path), 0, -1) if path[d - 1][0].partition(".")[0] in CONTAINERS), 0)
        key = id(path[depth - 1]) if depth else 0
        block = blocks.setdefault(key, Block(path[:depth], [], []))
        block.texts.append(text)
        if not any(n.partition(".")[0] == "a" for n, _ in path[depth:]):
            block.unlinked.append(text)
    return blocks


def _own_nodes(page: str) -> list[tuple[Path, str]]:
    """The texts of a page that aren't boilerplate.

    Names and forms can deceive: an element that holds most of the page's text
    is left out only for its tag, or as readers' comments.
    """
    nodes = [(path, text) for path, text in text_nodes(page) if not any(why in ASIDE_TAGS and name.partition(".")[0] == why for name, why in path)]
    within: Counter[int] = Counter()
    for path, text in nodes:
        size = len(text.strip())
        within[0] += size
        for element in path:
            if element[1]:
                within[id(element)] += size
    gone = lambda element: element[1] and (element[1] in COMMENTS or 2 * within[id(element)] <= within[0])
    return [(path, text) for path, text in nodes if not any(gone(e) for e in path)]


def _in_article(path: Path) -> bool:
    return any(n.partition(".")[0] in ("article", "main") for n, _ in path)


def page_tokens(page: str) -> dict:
    """What a template may have printed on a page: its article elements, and the blocks of text outside of them.

    ``content`` is a hash of the longest block, by which copies of an article
    are known even if what surrounds it differs.
    """
    blocks = page_blocks(_own_nodes(page)).values()
    articles = Counter(_place(b.path) for b in blocks if b.path and b.path[-1][0].partition(".")[0] in ("article", "main"))
    outside = {b.token() for b in blocks if not _in_article(b.path) and b.text()}
    return {
        "content": _hashed(max((b.text() for b in blocks), key=len, default="")),
        "tokens": [{"path": path, "block": None, "times": n} for path, n in articles.items()]
        + [{"path": None, "block": token, "times": 1} for token in outside],
    }


def main_text(page: str, slot: str | None, fixed: frozenset[int]) -> str:
    """The text of a page's article without boilerplate, white space folded.

    The article is what the template's ``slot`` holds, or else the page's own
    article elements, or else all blocks but the ``fixed`` ones and those of
    links alone. Such blocks stay where a container around them has other text,
    as the cells of a table in an article do.
    """
    nodes = _own_nodes(page)
    inside = [t for p, t in nodes if slot and f"{_place(p)}>".startswith(f"{slot}>")] or [t for p, t in nodes if _in_article(p)]
    if not inside:
        blocks = page_blocks(nodes)
        telling = {k for k, b in blocks.items() if "".join(b.unlinked).strip() and b.token() not in fixed}
        around = telling - {k for k, b in blocks.items() if not b.path or b.path[-1][0].partition(".")[0] == "body"}
        for path, text in nodes:
            holders = [id(e) for e in path if id(e) in blocks]
            if (holders[-1] if holders else 0) in telling or not around.isdisjoint(holders):
                inside.append(text)
            else:
                inside.append(" ")
    return " ".join("".join(html.unescape(t) for t in inside).split())


def host_templates(pages: DataFrame) -> DataFrame:
    """For each host of ``pages`` (host, html): the path of the article element, ``slot``, and the ``fixed`` blocks.

    Both are what over half of the host's articles have around them. Copies of
    an article count once, so that its text is never taken for the template's;
    of fewer than three articles no block is. No task gathers a host.
    """

    @F.pandas_udf("struct<content:long,tokens:array<struct<path:string,block:long,times:int>>>")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([page_tokens(page) for page in batch], columns=["content", "tokens"])

    read = checkpointed(pages.select("host", tokens("html").alias("page")).select("host", "page.*"))
    counts = read.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("articles"))
    seen = read.select("host", "content", F.explode("tokens").alias("t")).groupBy("host", "content", "t.path", "t.block").agg(F.max("t.times").alias("times"))
    common = seen.groupBy("host", "path", "block").agg(F.count("*").alias("on"), F.max("times").alias("most"))
    frequent = common.where((F.col("on") > 1) | F.col("path").isNotNull()).join(counts, "host").where((F.col("on") * 2 > F.col("articles")) & (F.col("most") == 1))
    return frequent.groupBy("host").agg(
        F.min(F.when(F.col("path").isNotNull(), F.struct(F.length("path"), "path")))["path"].alias("slot"),
        F.collect_list(F.when(F.col("articles") >= 3, F.col("block"))).alias("fixed"),
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, ``text`` and n_chars, its length in code points.

    A null html is an empty page, a null url belongs to the host ''. A page that
    is alone on its host makes its own template. Repeated pages are each
    extracted.
    """
    read = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    templates = broadcast_if_small(checkpointed(host_templates(read)), 20_000)

    @F.pandas_udf("string")
    def main_texts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, slots, fixed in batches:
            yield pd.Series([
                main_text(page, slot, frozenset(texts if texts is not None else ())) for page, slot, texts in zip(htmls, slots, fixed, strict=True)
            ], dtype="object")

    found = read.join(templates, "host", "left").select("page_id", "url", main_texts("html", "slot", "fixed").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
