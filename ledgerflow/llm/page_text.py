"""The main text of web pages, with templates learned from all pages of the same host."""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerflow.llm.common import cut_lineage, read_table, share_code

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# An opening tag of these ends an open element of the same set: their end tags may be left out.
ENDS_ITSELF = {tag: group for group in (("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for tag in group}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
NOT_ARTICLE = frozenset(
    "head script style noscript template svg iframe object nav footer aside form button select textarea dialog menu".split()
)
# Text in these belongs to their list or table, which is template or content as a whole.
ITEMS = frozenset("li dt dd caption thead tbody tfoot tr td th option".split())
# Elements that tell one layout of a host from another, with their classes, down to this many levels.
LAYOUT = frozenset("article aside div footer form header main nav section table".split())
LAYOUT_LEVELS = 5
# Words in class, id or role that hint at menus, notices, adverts, reader comments and the like.
ASIDE_WORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer
    masthead menu modal nav navbar navigation newsletter notice popup promo related replies respond search share sharing
    sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Names with these words tell what a page has or lacks, not what an element is.
STATE_WORDS = frozenset("has no with without".split())
# These hold or head the article, whatever they are called.
NEVER_ASIDE = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
# A text is template if this share of the pages has it at the same place, and a name is
# confirmed if this share of the pages has an element of that name there.
TEMPLATE_SHARE = 0.7
NAME_SHARE = 0.05
# With fewer different pages, a layout is judged by its whole host only.
LAYOUT_PAGES = 3
# Counted once for every page; keys of texts are even, keys of names odd.
PAGE_KEY = 0


def number(text: str) -> int:
    """A signed 64-bit digest."""
    return xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - 2**63


def aside_words(tag: str, attributes: dict[str, str | None]) -> list[str]:
    """The words in an element's names that hint at something beside the article."""
    if tag in NEVER_ASIDE:
        return []
    # The id of a section is the target of links to a part of the text.
    names = ("class", "role") if tag == "section" else ("class", "id", "role")
    found: set[str] = set()
    for name in " ".join(attributes.get(n) or "" for n in names).lower().split():
        words = set(re.split(r"[^a-z]+", name))
        if not words & STATE_WORDS:
            found |= words & ASIDE_WORDS
    return sorted(found)


class Element:
    """An open element, with what holds for the text in it."""

    __slots__ = ("tag", "path", "block", "skipped", "hint", "rank", "beside")

    def __init__(self, tag: str, outer: Element | None):
        self.tag = tag
        self.path = outer.path if outer else 0
        self.block = outer.block if outer else 0
        self.skipped = outer.skipped if outer else False
        self.hint = outer.hint if outer else 0
        self.rank = outer.rank if outer else 0
        self.beside = outer.beside if outer else False


class PageReader(HTMLParser):
    """Reads any markup, closed properly or not, into pieces of text in page order.

    ``pieces`` are lists of block, hint, rank and text.  ``blocks`` has the path
    of tags to each block; ``hints`` has, for each element with a telling name,
    its key and the hint around it.  Ranks: 4 in an article, 3 in a main part, 2
    and 1 the same inside an element with a telling name, 0 elsewhere.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", None)]
        self.places: dict[str, list[int]] = {}
        self.solid = [0]
        self.blocks = [0]
        self.hints: list[list[int]] = [[0, 0]]
        self.pieces: list[list] = []
        self.layout: set[str] = set()
        self.apart = False

    def handle_starttag(self, tag: str, pairs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_PARAGRAPH:
            self.end_open(("p",))
        elif tag in ENDS_ITSELF:
            self.end_open(ENDS_ITSELF[tag])
        if tag not in INLINE:
            self.apart = True
        if tag in VOID:
            return
        outer, attributes = self.open[-1], dict(pairs)
        element = Element(tag, outer)
        if tag in LAYOUT and not outer.rank and len(self.open) <= LAYOUT_LEVELS:
            self.layout.add(tag + " " + re.sub(r"\d+", "", attributes.get("class") or ""))
        if not outer.skipped:
            self.place(element, attributes)
        if tag not in INLINE:
            self.solid.append(len(self.open))
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(element)

    def place(self, element: Element, attributes: dict[str, str | None]) -> None:
        tag = element.tag
        if tag not in INLINE and tag not in ITEMS:
            element.path = number(f"{element.path} {tag}")
            element.block = len(self.blocks)
            self.blocks.append(element.path)
        element.skipped = tag in NOT_ARTICLE or (tag == "header" and not element.rank)
        words = aside_words(tag, attributes)
        if words:
            self.hints.append([number(f"{element.path} {words}") | 1, element.hint])
            element.hint = len(self.hints) - 1
        if tag in ("article", "main"):
            if not element.rank and element.hint:
                element.beside, element.hint = True, 0
            element.rank = max(element.rank, (4 if tag == "article" else 3) - 2 * element.beside)
        elif tag == "h1":
            # What holds the page's heading holds its text.
            at = element.hint
            while at and self.hints[at][0]:
                self.hints[at][0] = 0
                at = self.hints[at][1]

    def handle_endtag(self, tag: str) -> None:
        if self.places.get(tag):
            self.close_from(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if element.skipped:
            return
        if self.apart:
            data, self.apart = " " + data, False
        self.pieces.append([element.block, element.hint, element.rank, data])

    def end_open(self, tags: tuple[str, ...]) -> None:
        """Close the nearest open element of ``tags`` that only inline elements stand in."""
        if self.open[self.solid[-1]].tag in tags:
            self.close_from(self.solid[-1])

    def close_from(self, at: int) -> None:
        while len(self.open) > at:
            tag = self.open.pop().tag
            self.places[tag].pop()
            if tag not in INLINE:
                self.solid.pop()
                self.apart = True


def read_page(html: str | None) -> tuple[PageReader, list[int]]:
    """The pieces of a page and the key of each block: its path and all text directly in it."""
    page = PageReader()
    page.feed(html or "")
    page.close()
    texts: dict[int, list[str]] = {}
    for block, _, _, text in page.pieces:
        texts.setdefault(block, []).append(text)
    keys = [PAGE_KEY] * len(page.blocks)
    for block, parts in texts.items():
        text = squeeze(parts)
        if text:
            keys[block] = number(f"{page.blocks[block]} {text}") & ~1
    return page, keys


def squeeze(parts: list[str]) -> str:
    return " ".join("".join(parts).split())


def page_keys(html: str | None) -> tuple[int, int, list[int]]:
    """Layout, digest of the text outside elements with telling names, and the keys to count."""
    page, keys = read_page(html)
    own = squeeze([text for _, hint, _, text in page.pieces if not hint])
    names = {key for key, _ in page.hints}
    return number(" ".join(sorted(page.layout))), number(own), sorted({PAGE_KEY, *keys, *names})


def page_pieces(html: str | None) -> tuple[int, str]:
    """Layout, and as JSON all that :func:`main_text` needs: whether an article is marked, hints and pieces."""
    page, keys = read_page(html)
    rank = max((rank for _, _, rank, text in page.pieces if text.strip()), default=0)
    pieces = [[keys[block], hint, text] for block, hint, at, text in page.pieces if at == rank]
    return number(" ".join(sorted(page.layout))), json.dumps([rank > 0, page.hints, pieces], ensure_ascii=False)


def main_text(stored: str, n_pages: int | None, template: set[int]) -> str:
    """The article of a page, given how many different pages its host has and their template.

    What is template goes, and so do elements with telling names that the other
    pages confirm; without other pages the names decide alone.  A marked article
    that would lose everything stays, and so does one that would lose more than
    half to a single other page: that page carries a copy of it.
    """
    marked, hints, pieces = json.loads(stored)
    beside = [False]
    for key, outer in hints[1:]:
        beside.append(beside[outer] or (key != 0 and (n_pages is None or key in template)))
    whole = [(key, text) for key, hint, text in pieces if not beside[hint]]
    text = squeeze([text for key, text in whole if key not in template])
    if marked:
        everything = squeeze([text for _, text in whole])
        if not text or (n_pages == 2 and 2 * len(text) < len(everything)):
            return everything
    return text


def learn_templates(hosted: DataFrame) -> DataFrame:
    """The template of every host, and of every layout of a host, counted over all its pages.

    Pages with the same text count once.  Counts are summed per task first, so
    a host's menu does not gather in one task.

    Returns ``_host``, ``_layout`` (NULL for the whole host), ``_pages`` and ``_keys``.
    """

    @F.pandas_udf("layout long, digest long, keys array<long>")
    def keys_of(htmls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([page_keys(html) for html in htmls], columns=["layout", "digest", "keys"])

    different = (
        hosted.where(F.col("_host").isNotNull())
        .select("_host", keys_of("html").alias("_p"))
        .groupBy("_host", "_p.digest")
        .agg(F.max(F.struct("_p.layout", "_p.keys")).alias("_p"))
    )
    counts = cut_lineage(
        different.select("_host", F.explode(F.array(F.lit(None).cast("long"), "_p.layout")).alias("_layout"), "_p.keys")
        .select("_host", "_layout", F.explode("keys").alias("_key"))
        .groupBy("_host", "_layout", "_key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
    )
    pages = counts.where(F.col("_key") == PAGE_KEY).select(
        F.col("_host").alias("_h"), F.col("_layout").alias("_l"), F.col("_n").alias("_pages")
    )
    share = F.when(F.col("_key") % 2 == 0, TEMPLATE_SHARE).otherwise(NAME_SHARE)
    found = (F.col("_key") != PAGE_KEY) & (F.col("_n") >= share * F.col("_pages"))
    return (
        counts.join(pages, (F.col("_host") == F.col("_h")) & F.col("_layout").eqNullSafe(F.col("_l")))
        .where(found | (F.col("_key") == PAGE_KEY))
        .groupBy("_host", "_layout")
        .agg(F.max("_pages").alias("_pages"), F.collect_list(F.when(found, F.col("_key"))).alias("_keys"))
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page, one row per page.

    All pages of a host, and all pages of one layout, tell what is template: the
    texts that most of them have at the same place.  Pages of a host with no
    other page, or with NULL url, are judged by their markup alone.  NULL and
    empty pages have empty text.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``.
    """
    share_code(pages.sparkSession)

    @F.pandas_udf("layout long, pieces string")
    def pieces_of(htmls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([page_pieces(html) for html in htmls], columns=["layout", "pieces"])

    @F.pandas_udf("string")
    def extract(pieces: pd.Series, n_pages: pd.Series, of_host: pd.Series, of_layout: pd.Series) -> pd.Series:
        rows = zip(pieces, n_pages, of_host, of_layout)
        return pd.Series(
            [
                main_text(page, None if pd.isna(n) else int(n), {*(() if a is None else a), *(() if b is None else b)})
                for page, n, a, b in rows
            ],
            dtype=object,
        )

    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    hosted = pages.select("page_id", "url", "html", F.when(host != "", host).alias("_host"))
    templates = learn_templates(hosted)
    of_host = templates.where(F.col("_layout").isNull()).select("_host", "_pages", F.col("_keys").alias("_of_host"))
    of_layout = templates.where(F.col("_layout").isNotNull() & (F.col("_pages") >= LAYOUT_PAGES)).select(
        "_host", "_layout", F.col("_keys").alias("_of_layout")
    )
    return (
        hosted.select("page_id", "url", "_host", pieces_of("html").alias("_p"))
        .select("page_id", "url", "_host", F.col("_p.layout").alias("_layout"), F.col("_p.pieces").alias("_pieces"))
        .join(of_host, "_host", "left")
        .join(of_layout, ["_host", "_layout"], "left")
        .select("page_id", "url", extract("_pieces", "_pages", "_of_host", "_of_layout").alias("text"))
        .select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    return extract_text(read_table(spark, folder, "pages"))
