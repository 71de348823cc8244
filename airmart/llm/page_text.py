"""The main text of web pages, without the parts that a site repeats.

Two passes over the pages.  The first hashes the subtree of every box of a page (lists,
divisions, menus, footers, ...) and Spark counts, per host, on how many different pages
each subtree stands.  The second parses the pages again and deletes the subtrees that
recur, then what its markup shows to be no part of the article, which alone can tell on
sites with few pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

MIN_PAGES = 5
MIN_SHARE = 0.005
HOST_PARTS = 32
"""Tasks that share the pages of one host."""

#: Elements that never hold article text.
DROPPED_TAGS = frozenset("""aside button dialog embed footer form head iframe input menu nav
noscript object script select style svg template textarea title""".split())

#: Names in class, id or role that mark what surrounds an article.
DROPPED_NAMES = frozenset("""ad adbox ads adsense adslot adunit advert advertisement adverts advertorial alert banner
breadcrumb breadcrumbs captcha comment commentlist comments complementary consent contentinfo
cookie cookies dialog disclaimer discussion disqus feedback footer gdpr login menu modal nav navbar navigation
newsletter notice notices notification overlay pagination pager paywall popup promo promoted
promotion recommended related replies reply respond responses search share sharing sidebar signup
skip social sponsor sponsored subscribe subscription teaser toc toolbar topbar widget""".split())

#: Names that mark a site's header, but inside an article the header of the article.
HEADER_NAMES = frozenset(("header", "masthead"))

#: Before one of the names above, these describe a layout: "has-sidebar".
LAYOUT_NAMES = frozenset(("has", "no", "with", "without"))

BOXES = frozenset("""aside blockquote center details div dl fieldset figure footer form header nav
ol section table ul""".split())

BLOCKS = BOXES | frozenset("""address article body caption dd dialog dt figcaption h1 h2 h3 h4 h5 h6
head hr html legend li main menu option p pre summary tbody td tfoot th thead title tr""".split())

#: A start tag inside one of these ends nothing outside it.
SCOPES = BOXES | DROPPED_TAGS - BLOCKS

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: What the start of an element ends, where its end tag was left out.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
        "td": ("td", "th"), "th": ("td", "th"), "option": ("option",), "body": ("head",)}

_NAME = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")


class PageParser(HTMLParser):
    """Collects the text blocks of a page and the hashes of its boxes.

    ``blocks`` has (text, place) for all that is not deleted, where the place is 2 in an
    article, 1 in the main part of the page and 0 elsewhere; ``boxes`` has the hash of
    each box that holds text.  Boxes whose hash is in ``templates`` are cut.
    """

    def __init__(self, templates: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.templates = templates
        self.blocks: list[tuple[str, int]] = []
        self.boxes: list[int] = []
        self.seen: list[str] = []  # tags and texts in page order, to hash subtrees
        self.text: list[str] = []
        self.dropped = 0
        self.hidden = 0  # open inline elements whose text is left out of the block around them
        # Open elements: tag, whether it is dropped, the place of its text, and how many
        # entries ``seen`` and ``blocks`` had at its start.
        self.open: list[tuple[str, bool, int, int, int]] = []

    @property
    def place(self) -> int:
        return self.open[-1][2] if self.open else 0

    def _unwanted(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in ("html", "body", "main"):
            return False
        if (tag in DROPPED_TAGS or tag == "header" and not self.place or "hidden" in attrs
                or re.search(r"display\s*:\s*none", attrs.get("style") or "")):
            return True
        before = ""
        for value in (attrs.get("class"), attrs.get("id"), attrs.get("role")):
            for name in map(str.lower, _NAME.findall(value or "")):
                if before not in LAYOUT_NAMES and (
                        name in DROPPED_NAMES or name in HEADER_NAMES and not self.place):
                    return True
                before = name
            before = ""
        return False

    def flush(self) -> None:
        if self.hidden:
            return
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.seen.append(text)
            if not self.dropped:
                self.blocks.append((text, self.place))

    def _close(self, index: int) -> None:
        """End the open elements from ``index`` on."""
        ended = self.open[index:]
        self.hidden -= sum(dropped and tag not in BLOCKS for tag, dropped, *_ in ended)
        if any(tag in BLOCKS for tag, *_ in ended):
            self.flush()
        while len(self.open) > index:
            tag, dropped, _, seen, blocks = self.open.pop()
            self.dropped -= dropped and tag in BLOCKS
            if tag in BOXES and len(self.seen) > seen + 1:
                box = xxh3_64_intdigest("\0".join(self.seen[seen:])) >> 1
                self.boxes.append(box)
                if box in self.templates:
                    del self.blocks[blocks:]

    def _keep_forms(self) -> None:
        """A form around the article is the page's frame, not something to fill in."""
        for index, (tag, dropped, *rest) in enumerate(self.open):
            if tag == "form" and dropped:
                self.open[index] = (tag, False, *rest)
                self.dropped -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        named = dict(attrs)
        unwanted = not self.hidden and self._unwanted(tag, named)
        if tag not in BLOCKS and (not unwanted or tag in VOID):
            return
        if tag in BLOCKS:
            self.flush()
        for ended in ("p", *ENDS.get(tag, ())) if tag in BLOCKS else ():
            for index in range(len(self.open) - 1, -1, -1):
                if self.open[index][0] == ended:
                    self._close(index)
                    break
                if self.open[index][0] in SCOPES:
                    break
        if tag in VOID:
            return
        if tag in ("article", "main") and self.place < 2:
            self._keep_forms()
        place = 2 if tag == "article" else 1 if tag == "main" or named.get("role") == "main" else 0
        self.open.append((tag, unwanted, max(place, self.place), len(self.seen), len(self.blocks)))
        self.seen.append(f"<{tag}>")
        if tag in BLOCKS:
            self.dropped += unwanted
        else:
            self.hidden += unwanted

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "iframe"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for index in range(len(self.open) - 1, -1, -1):
            if self.open[index][0] == tag:
                self._close(index)
                return
        if tag in BLOCKS:
            self.flush()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)


def parse(html: str | None, templates: frozenset[int] = frozenset()) -> tuple[str, list[int]]:
    """The main text of a page, its blocks apart by an empty line, and the hashes of its boxes.

    If a page marks an article, its main text is in there, or else in its main part.
    """
    page = PageParser(templates)
    page.feed(html or "")
    page.close()
    page._close(0)
    page.flush()
    best = max((place for _, place in page.blocks), default=0)
    return "\n\n".join(text for text, place in page.blocks if place == best), page.boxes


def _boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, boxes, mains = [], [], []
        for host, html in zip(*batch.columns, strict=True):
            text, found = parse(html.as_py())
            hosts.append(host.as_py())
            boxes.append(sorted(set(found)))
            mains.append(xxh3_64_intdigest(text) >> 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(boxes, pa.list_(pa.int64())),
             pa.array(mains, pa.int64())], ["host", "boxes", "main"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str | None, frozenset[int]] = {}
    for batch in batches:
        found = []
        for host, html, boxes in zip(*(batch.column(c) for c in ("host", "html", "templates")),
                                     strict=True):
            host = host.as_py()
            if host not in known:
                known = known if len(known) < 1000 else {}
                known[host] = frozenset(boxes.as_py() or ())
            found.append(parse(html.as_py(), known[host])[0])
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("page_id", "url")), pa.array(found, pa.string())],
            ["page_id", "url", "text"])


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES,
                   min_share: float = MIN_SHARE) -> DataFrame:
    """Per host the hashes of boxes that recur: ``host, templates``.

    A box recurs if it stands beside at least ``min_pages`` different main texts and on
    ``min_share`` of the host's pages.  Copies of one article thus don't make its parts a
    template.  A host has at most (boxes per page) / ``min_share`` templates, however many
    pages it has.
    """
    found = pages.select("host", "html").where("host != ''").mapInArrow(
        _boxes, "host string, boxes array<bigint>, main bigint")
    # One row per host, box and main text; the row without a box counts the host's pages.
    each = (found.select("host", "main", F.explode(F.concat(
        F.array(F.lit(-1).cast("bigint")), "boxes")).alias("box"))
        .groupBy("host", "box", "main").agg(F.count("*").alias("n"))
        .groupBy("host", "box").agg(F.sum("n").alias("n"), F.count("*").alias("texts")))
    total = each.where("box = -1").select("host", F.col("n").alias("n_pages"))
    return (each.where(f"box != -1 and texts >= {int(min_pages)}").join(total, "host")
            .where(F.col("n") >= F.col("n_pages") * min_share)
            .groupBy("host").agg(F.collect_list("box").alias("templates")))


def main_texts(pages: DataFrame, **thresholds: float) -> DataFrame:
    """``page_id, url, text`` for every page; the text is empty where none is found.

    A null or empty page has no text, a page without a host in its address is judged by
    its own markup alone, and repeated pages get a row each.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    part = F.pmod(F.xxhash64("page_id"), F.lit(HOST_PARTS)).cast("int")
    pages = pages.select("page_id", "url", "html", F.coalesce(host, F.lit("")).alias("host"),
                         part.alias("part"))
    templates = site_templates(pages, **thresholds).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    return (pages.join(templates, ["host", "part"], "left")
            .mapInArrow(_texts, pages.select("page_id", "url", F.lit("").alias("text")).schema))


def run_page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = main_texts(spark.read.parquet(f"{source_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
