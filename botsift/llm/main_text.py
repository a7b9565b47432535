"""Main text of web pages, found where most pages of a host have theirs.

A page's containers are scored by the text that they hold directly, links counting against them. The best one may be just
a section, list or table of the article, so the article around it is taken. Each page votes for the path of that container, written with tags and classes but without numbers, so that all pages of a template
share it. The path with most votes on a host is then used for every page there; a page that lacks it uses its own.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsift.llm.batches import limit_batches, text_slices
from botsift.llm.storage import store

CONTAINERS = set("html body main article section div center aside nav header footer form fieldset dialog table thead tbody tfoot tr "
                 "td th ul ol dl figure details".split())
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption address hr summary legend".split())
SILENT = set("script style noscript template title iframe object svg math button select datalist textarea option label canvas audio video".split())
UNCLOSED = {tag: re.compile(rf"<(/?){tag}\b", re.IGNORECASE) for tag in ("button", "option", "label")}  # often without end tag
ASIDE = set("nav aside footer form dialog".split())
HEADINGS = {"h1", "h2", "h3"}
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|nav\w*|menu\w*|side-?bar|comments?|replies|disqus|cookies?|consent|"
    r"notices?|share|social|related|recommend\w*|bread-?crumbs?|footer|masthead|newsletter|subscri\w*|pop-?up|modal|login|search)(?:$|[\s_-])")
LAYOUT = re.compile(r"(?:^|[_-])(?:has|have|no|non|not|with|without|show|hide|near|beside)[_-]")  # says what else the page has
BY_NAME, BY_TAG = 1, 2  # why a container stands beside the article


def named_aside(attributes: dict[str, str | None]) -> bool:
    """Whether classes, id or role name something beside the article, such as `side-bar` but not `has-sidebar`."""
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''} {attributes.get('role') or ''}".lower().split()
    return any(ASIDE_NAMES.search(name) and not LAYOUT.search(name) for name in names)


class Page(HTMLParser):
    """Splits a page into blocks of text: (path of containers, whether it is beside the article, text, characters in links)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[tuple[str, ...], bool, str, int]] = []
        self.open: list[tuple[str, str, int, int]] = []  # tag, tag with classes, why it is beside the article, number
        self.numbers: list[tuple[int, ...]] = []  # which containers each block is in
        self.count, self.block_aside = 0, 0
        self.silent: str | None = None
        self.until_block = False  # the silent element has no end tag
        self.parts: list[str] = []
        self.linked, self.link, self.heading = 0, False, False
        self.feed(html)
        self.close()
        self.flush()
        # Where names leave nothing, as on a page whose template calls everything a banner, only tags count.
        least = BY_NAME if any(not beside for _, beside, _, _ in self.blocks) else BY_TAG
        self.blocks = [(path, beside >= least, text, linked) for path, beside, text, linked in self.blocks]

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            beside = max([self.block_aside, *(x for tag, _, x, _ in self.open if tag != "header" or not self.heading)])
            self.blocks.append((tuple(name for _, name, _, _ in self.open), beside, text, self.linked))
            self.numbers.append(tuple(number for *_, number in self.open))
        self.parts, self.linked = [], 0

    def updatepos(self, i, j) -> int:
        self.at = j  # where the tag at hand begins; lines don't matter
        return j

    def handle_starttag(self, tag, attributes) -> None:
        if self.silent and not (self.until_block and tag in BLOCKS):
            return
        if tag in BLOCKS:
            self.flush()
            self.silent = None
            self.heading = tag in HEADINGS
            self.block_aside = BY_NAME if tag not in CONTAINERS and named_aside(dict(attributes)) else 0
        if tag in SILENT:
            self.silent = tag
            following = UNCLOSED[tag].search(self.rawdata, self.at + 1) if tag in UNCLOSED else None
            self.until_block = tag in UNCLOSED and not (following and following[1])
        elif tag == "a":
            self.link = True
        elif tag in ("br", "img", "wbr"):
            self.parts.append(" ")
        elif tag in CONTAINERS:
            own = dict(attributes)
            classes = ".".join(sorted(set(re.sub(r"\d+", "", own.get("class") or "").split())))
            beside = BY_TAG if tag in ASIDE or tag == "header" or "hidden" in own else BY_NAME if named_aside(own) else 0
            self.count += 1
            self.open.append((tag, f"{tag}.{classes}" if classes else tag, 0 if tag in ("html", "body") else beside, self.count))

    def handle_startendtag(self, tag, attributes) -> None:
        if tag not in SILENT:
            self.handle_starttag(tag, attributes)
            self.handle_endtag(tag)

    def handle_endtag(self, tag) -> None:
        if self.silent and not (self.until_block and tag in BLOCKS):
            self.silent = None if tag == self.silent else self.silent
            return
        self.silent = None
        if tag in BLOCKS:
            self.flush()
            self.heading, self.block_aside = False, 0
        if tag == "a":
            self.link = False
        elif tag in CONTAINERS and any(tag == name for name, *_ in self.open):
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data) -> None:
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) if self.link else 0

    def best(self) -> str:
        """The path of the article around the container that holds most text.

        A container's own blocks count fully, those one level down by half.
        """
        scores: dict[tuple[str, ...], float] = defaultdict(float)
        for path, beside, text, linked in self.blocks:
            if not beside:
                score = len(text) - 2 * linked
                scores[path] += score
                if len(path) > 1:
                    scores[path[:-1]] += score / 2
        return " ".join(self.whole(max(scores, key=lambda path: (scores[path], len(path))))) if scores else ""

    def whole(self, path: tuple[str, ...]) -> tuple[str, ...]:
        """The outermost article element around a container.

        Without one, it is the outermost container with text of its own, if what it adds is mostly not links.
        """
        around = [path[:n] for n in range(1, len(path) + 1)]
        for outer in around:
            if outer[-1].partition(".")[0] == "article":
                return outer
        for outer in around[:-1]:
            added = [(own == outer, len(text) - 2 * linked) for own, beside, text, linked in self.blocks
                     if not beside and own[:len(outer)] == outer and own[:len(path)] != path]
            if sum(n for direct, n in added if direct) > 0 and sum(n for _, n in added) > 0:
                return outer
        return path

    def text(self, path: str) -> str:
        """The blocks in containers of this path, without what stands beside the article.

        Of several article elements with this path the longest counts; the others are teasers.
        """
        names = tuple(path.split())
        inside = [(numbers[:len(names)], text) for (own, beside, text, _), numbers in zip(self.blocks, self.numbers)
                  if not beside and own[:len(names)] == names]
        if names and names[-1].partition(".")[0] == "article":
            lengths: dict[tuple[int, ...], int] = defaultdict(int)
            for number, text in inside:
                lengths[number] += len(text)
            longest = max(lengths, key=lengths.__getitem__, default=())
            inside = [(number, text) for number, text in inside if number == longest]
        return "\n".join(text for _, text in inside)


def host_of(url):
    """The host in a URL, in lower case and without port; what has none counts as the empty host."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page; pages without text, null ones too, have an empty one.

    White space within a block becomes one space and blocks are joined by a line break. Votes tie in favour of the
    longer path, then of the first by name. Other columns are left out.
    """
    limit_batches(pages.sparkSession)
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "html"):
            paths = [Page(html or "").best() for html in rows.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column("host"), pa.array(paths, pa.string())], ["host", "path"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string").where("path != ''").groupBy("host", "path").count()
    ranked = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("count"), F.length("path").desc(), "path"))
    winners = store(votes.withColumn("rank", ranked).where("rank = 1").select("host", "path"), "paths")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "html"):
            texts = []
            for html, path in zip(rows.column("html").to_pylist(), rows.column("path").to_pylist()):
                page = Page(html or "")
                texts.append((path and page.text(path)) or page.text(page.best()))
            yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(winners, "host", "left").select("page_id", "url", "html", "path").mapInArrow(
        extract, f"page_id {kind}, url string, text string")
